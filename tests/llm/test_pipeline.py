"""Each stage of the corpus pipeline on a small table, and all of them in a row."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, odd_docs):
    """Invented documents, their labels, and odd texts without labels.

    Every fifth document shouts, every seventh holds an insult, and those from 300 on are
    copies of earlier ones, with one more word at the end.
    """
    draw = random.Random(5)
    rows = []
    for i in range(300):
        text = " ".join(draw.choice(["river", "stone", "garden", "letter"]) + str(draw.randrange(50))
                        for _ in range(80))
        text = text if i % 7 else text[:200] + " you blockhead " + text[200:]
        rows.append((i, text if i % 5 else (text[:40].upper() + "!! ") * 8))
    rows += [(i + 300, rows[i][1] + " end") for i in range(300) if i % 5 and i % 7]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], COLUMNS)
    odd = odd_docs.select(F.col("doc_id") + 1000, "text", "lang", "source", "n_chars")
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.union(odd).write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 300").select(
        "doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"),
        (F.col("doc_id") % 7 == 0).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


def ids(rows):
    return {r["doc_id"] for r in rows.where("doc_id < 1000").select("doc_id").collect()}


def test_bad_documents_go(spark, corpus, docs):
    kept = corpus_pipeline.keep_good_quality(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert ids(kept) == {i for i in ids(docs) if i % 5}


def test_toxic_documents_go(spark, corpus, docs):
    readable = docs.where("doc_id >= 1000 or doc_id % 5 != 0")
    kept = corpus_pipeline.drop_toxic(spark, readable, corpus)
    assert kept.columns == docs.columns
    assert ids(kept) == {i for i in ids(readable) if i >= 300 or i % 7}


def test_one_document_of_each_group_stays(spark, corpus, docs):
    readable = docs.where("doc_id >= 1000 or doc_id % 5 != 0")
    kept = corpus_pipeline.drop_near_copies(spark, readable, corpus)
    assert kept.columns == docs.columns
    assert ids(kept) == {i for i in ids(readable) if i < 300}
    # Of the odd documents only the second of two equal texts goes, and the repeated row.
    assert sorted(r["doc_id"] for r in kept.where("doc_id >= 1000").collect()) == [
        i for i in range(1000, 1013) if i != 1010]


def test_all_stages(spark, corpus, docs):
    packed = corpus_pipeline.run(spark, corpus)
    assert ids(packed) == {i for i in range(300) if i % 5 and i % 7}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_empty_tables_pass(spark, corpus, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where(F.lit(False)), corpus).count() == 0
