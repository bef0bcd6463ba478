"""Turn raw documents into packed training sequences.

Low-quality and toxic documents go, one document of each group of near copies stays,
and what remains is packed.  Each stage takes the documents that its predecessor kept,
with all their columns; the last returns the packed pieces.

Null and empty texts are documents like any other: the classifiers score them, they are
no copies of each other unless id and text agree, and each is packed as its end token.
An empty table passes through every stage.  Document ids are taken to be unique.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.ngram_join import ngram_join
from ordercraft.llm.numbering import stored
from ordercraft.llm.packing import pack_documents
from ordercraft.llm.quality_classifier import fit_quality, quality_score
from ordercraft.llm.samples import labelled_sample
from ordercraft.llm.toxicity import fit_toxicity, toxicity_score
from ordercraft.sources.tables import read_table

SAMPLE_PER_CLASS = 3000


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.3."""
    labels = read_table(spark, sf_dir, "labels")
    model = fit_quality(labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS))
    return docs.where(quality_score(docs, model) >= 0.3)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier scores 0.5 or more."""
    labels = read_table(spark, sf_dir, "labels")
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", SAMPLE_PER_CLASS))
    return docs.where(toxicity_score(docs, model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that repeat a document, id and text alike, are copies too.
    """
    copies = ngram_join(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("n-gram join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
