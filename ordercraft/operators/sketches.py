"""Frequent items of a column, estimated in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str | list[str], share: float, error: float) -> DataFrame:
    """Items with an estimated share of rows of at least ``share``.

    The sketch's map has at least ``4 / error`` slots, which keeps each count within
    ``error`` times the number of rows, whatever the skew.  Null items are not reported.
    Several columns of one type are read in one pass.
    Columns: column, item, approx_count, total_rows.
    """
    cols = [col] if isinstance(col, str) else col
    most, tracked = int(1 / (share - error)) + 1, int(4 / error)
    tops = [F.struct(F.lit(c).alias("column"), F.expr(f"approx_top_k(`{c}`, {most}, {tracked})").alias("_top"))
            for c in cols]
    top = df.agg(F.array(*tops).alias("_tops"), F.count(F.lit(1)).alias("total_rows"))
    return (top.select("total_rows", F.inline("_tops"))
            .select("column", "total_rows", F.explode("_top").alias("_hit"))
            .select("column", F.col("_hit.item").alias("item"), F.col("_hit.count").alias("approx_count"), "total_rows")
            .filter(F.col("item").isNotNull() & (F.col("approx_count") >= F.col("total_rows") * share)))
