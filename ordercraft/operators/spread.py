"""Joins in which a few keys hold many of the rows.

A best-selling product may be on a tenth of all order lines.  A plain join sorts these
lines in one task, whose memory grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sketches import heavy_hitters

# A key with this share of the rows is spread over so many parts.
SHARE, PARTS = 0.01, 64


def frequent_keys(df: DataFrame, key: str | list[str]) -> list | dict[str, list]:
    """Keys that hold a large share of the rows, estimated in one pass.

    For a list of columns, which are read together, the keys of each column by its name.
    """
    columns = [key] if isinstance(key, str) else key
    found = {column: [] for column in columns}
    for hit in heavy_hitters(df.select(*columns), columns, SHARE, SHARE / 2).collect():
        found[hit["column"]].append(hit["item"])
    return found[key] if isinstance(key, str) else found


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, by: str, frequent: list, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key``, with the rows of ``frequent`` keys spread by column ``by``.

    ``how`` is inner, left or left_anti.  Rows of ``lookup`` are repeated for frequent keys
    only, once for each part, so the result is that of the plain join whatever the list.
    """
    if not frequent:
        return rows.join(lookup, key, how)
    is_frequent = F.col(key).isin(frequent)
    part = F.when(is_frequent, F.pmod(F.xxhash64(by), F.lit(PARTS))).otherwise(0).cast("int")
    parts = F.when(is_frequent, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return (rows.withColumn("_part", part)
            .join(lookup.withColumn("_part", F.explode(parts)), [key, "_part"], how).drop("_part"))
