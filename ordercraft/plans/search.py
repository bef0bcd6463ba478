"""Natural-language word search over product descriptions.

The index is a postings table (term, product_id, tf) built by tokenizing every
description on the executors; document frequencies come from grouping the
postings by term.  A query is tokenized the same way, joined to the postings
on its terms, and scored with a TF-IDF inner product:

    score = sum over distinct query tokens of tf * log10(N / df) ** 2

where N counts products with a description and df those containing the term.
Matches that score 0 (a term in every description) are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import token_rows
from ..operators.ranking import top_rows
from ..session import new_workspace, shared_dir
from ..sources.snapshots import write_snapshot
from ..sources.tables import Shop


def build_postings(products: DataFrame) -> DataFrame:
    """(term, product_id, tf) for every token of every non-NULL description."""
    words = token_rows(products.filter(F.col("description").isNotNull()), "product_id", "description")
    return words.groupBy("term", "product_id").agg(F.count(F.lit(1)).alias("tf"))


def search_vocabulary(postings: DataFrame) -> DataFrame:
    """(term, doc_freq, total_tf) per indexed word."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                        F.sum("tf").alias("total_tf"))


def described_products(products: DataFrame) -> int:
    """N: products with a non-NULL description."""
    return products.filter(F.col("description").isNotNull()).count()


def query_tokens(queries: DataFrame, id_col: str = "term_id",
                 text_col: str = "query_text") -> DataFrame:
    """Distinct (query id, term) pairs; queries without tokens yield none."""
    return token_rows(queries, id_col, text_col).distinct()


def score_queries(terms: DataFrame, postings: DataFrame, n_docs: int,
                  id_col: str = "term_id") -> DataFrame:
    """(query id, product_id, score) for products matching any query term."""
    hits = postings.join(terms, "term")
    # document frequency of the queried terms only, from the whole index
    freq = (postings.join(terms.select("term").distinct(), "term", "left_semi")
            .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    idf = F.log10(F.lit(float(n_docs)) / F.col("df"))
    scored = hits.join(freq, "term").withColumn(
        "_part", F.col("tf").cast(T.DoubleType()) * idf * idf)
    # Summed in term order, so that equal matches get equal scores to the last digit.
    parts = F.array_sort(F.collect_list(F.struct("term", "_part")))
    return scored.groupBy(id_col, "product_id").agg(parts.alias("_parts")).select(
        id_col, "product_id",
        F.aggregate("_parts", F.lit(0.0), lambda total, part: total + part["_part"]).alias("score"))


def search_products(search_terms: DataFrame, products: DataFrame,
                    postings: DataFrame | None = None) -> DataFrame:
    """Every stored query scored against every product it matches.

    Without a stored postings table, one is built and checkpointed, since it is read twice.
    """
    if postings is None:
        shared_dir(products.sparkSession)
        postings = build_postings(products).checkpoint(eager=True)
    return score_queries(query_tokens(search_terms), postings, described_products(products))


def search_top_products(search_terms: DataFrame, products: DataFrame, k: int = 10,
                        postings: DataFrame | None = None) -> DataFrame:
    """The k best products per stored query (score desc, then product_id)."""
    scored = search_products(search_terms, products, postings)
    return (top_rows(scored, ["term_id"], [F.col("score").desc(), F.col("product_id")], k, "rank")
            .select("term_id", F.col("rank").cast("int").alias("rank"), "product_id", "score"))


def query_postings(products: DataFrame, terms: list[str]) -> DataFrame:
    """Postings restricted to ``terms``: descriptions are tokenized and only
    query terms are exploded, so no vocabulary-wide shuffle is needed."""
    words = token_rows(products.filter(F.col("description").isNotNull()), "product_id", "description")
    return (words.filter(F.col("term").isin(*terms) if terms else F.lit(False))
            .groupBy("term", "product_id").agg(F.count(F.lit(1)).alias("tf")))


def product_search(products: DataFrame, query: str = "wireless",
                   postings: DataFrame | None = None) -> DataFrame:
    """Products whose description matches ``query``, best first.

    With a stored postings table the query is answered from the index;
    without one, the descriptions are scanned once for the query's terms.
    """
    spark = products.sparkSession
    one = spark.createDataFrame([(0, query)], "term_id long, query_text string")
    terms = query_tokens(one)
    if postings is None:
        postings = query_postings(products, [r.term for r in terms.collect()])
    scored = score_queries(terms, postings, described_products(products))
    return (products.join(scored.select("product_id", "score"), "product_id")
            .orderBy(F.col("score").desc(), F.col("product_id"))
            .select("product_id", "name", "price", "description"))


# ---------------------------------------------------------------- entry points

def run_build_search_postings(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Build the postings and write them as a table; returns the written table."""
    target = base or new_workspace(spark, "search_postings")
    path = write_snapshot(build_postings(Shop(spark, root).products), target, "search_postings")
    return spark.read.parquet(path)


def run_search_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return search_vocabulary(build_postings(Shop(spark, root).products))


def run_product_search(spark: SparkSession, root: str, query: str = "wireless") -> DataFrame:
    return product_search(Shop(spark, root).products, query)


def run_search_products(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return search_products(s.table("search_terms"), s.products)


def run_search_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = Shop(spark, root)
    return search_top_products(s.table("search_terms"), s.products, k)
