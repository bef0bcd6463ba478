"""Shared helpers: stored intermediate tables and gapless numbers per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    This cuts lineage, so a lost executor costs a re-read and not a recomputation.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str,
                  spread: int = 1024, about: DataFrame | None = None) -> DataFrame:
    """Number the rows of every group from 0 without gaps, in column ``name``.

    A group's rows are dealt by a hash of ``order`` into ``spread`` parts, numbered
    within their part, and shifted by the sizes of the parts before it.  One group
    may therefore hold most of the rows.  Group columns must not be null; rows
    equal in ``order`` are numbered in any order.  Read ``df`` from a stored table:
    it is scanned twice.

    ``about`` may hold one row for every group; its other columns are added to the rows.
    It meets the sizes of the parts, not the rows, so large groups do not crowd a task.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(spread)).cast("int")
    dealt = df.withColumn("_part", part)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .drop("_rows"))
    if about is not None:
        offsets = offsets.join(about, groups)
    own = Window.partitionBy(*groups, "_part").orderBy(*order)
    return (dealt.withColumn("_own", F.row_number().over(own))
            .join(offsets, [*groups, "_part"])
            .withColumn(name, (F.col("_before") + F.col("_own") - 1).cast("long"))
            .drop("_part", "_own", "_before"))
