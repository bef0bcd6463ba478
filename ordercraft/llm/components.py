"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .numbering import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each row (u, v) with the smallest id among u and all its v."""
    least = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(least, "u").withColumn("low", F.least("u", "low"))


def _state(links: DataFrame) -> Row:
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that it can reach.

    ``links`` has columns u and v, in either direction.  Links are rewritten to point
    at ever smaller neighbours until each component is a star around its smallest id,
    which takes about as many steps as the logarithm of its longest path.  Ids that reach
    no smaller id do not appear.  Returns doc_id and component_id.
    """
    links = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    seen = _state(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        small = _lowest(down)
        links = stored(small.select("u", F.col("low").alias("v"))
                       .union(small.select(F.col("v").alias("u"), F.col("low").alias("v")))
                       .where("u != v").distinct(), "links")
        state = _state(links)
        if state == seen:
            return links.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        seen = state
