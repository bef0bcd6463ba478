"""Positions, previous rows and ranks within groups, safe for hot groups.

A window partitioned by a group key sends the whole group to one task; a
buyer holding a third of all orders would then be processed serially.  These
operators instead:

1. range-partition the rows on (group, order) and sort each partition, so a
   hot group is spread over many consecutive partitions;
2. number rows with ``monotonically_increasing_id`` (partition id in the high
   bits, row index in the low bits) and checkpoint, fixing the numbering;
3. summarise each group's rows in each partition (their number and last values),
   which gives every partition the rows of its groups that came before it;
4. join the rows to that summary on (partition, group), keys that no hot group
   can crowd.  For positions, a summary that is short enough is broadcast.

Everything stays in built-in expressions, and groups of every size take this path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir

_LOW_BITS = (1 << 33) - 1

# A summary of partitions and groups is broadcast up to so many rows, a few MB.
BROADCAST_ROWS = 20_000


def _as_sort(col) -> Column:
    return F.col(col).asc_nulls_first() if isinstance(col, str) else col


def _renamed(df: DataFrame, cols, tag: str) -> DataFrame:
    """Copy of ``df`` with ``cols`` renamed to ``<tag><col>`` (for self-joins)."""
    return df.select(*[F.col(c).alias(tag + c) if c in cols else F.col(c) for c in df.columns])


def _null_safe_on(left: DataFrame, right: DataFrame, cols, tag: str) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[tag + c])
        cond = term if cond is None else cond & term
    return cond


def numbered(df: DataFrame, group_cols, order_cols, num_partitions: int | None = None) -> DataFrame:
    """Rows sorted by (group, order) with ``_part`` and ``_local`` numbering, checkpointed."""
    shared_dir(df.sparkSession)  # makes sure the checkpoint folder is known
    keys = [_as_sort(c) for c in group_cols] + [_as_sort(c) for c in order_cols]
    parts = (df.repartitionByRange(num_partitions, *keys) if num_partitions
             else df.repartitionByRange(*keys))
    seq = parts.sortWithinPartitions(*keys).withColumn("_seq", F.monotonically_increasing_id())
    seq = seq.checkpoint(eager=True)
    return (seq.withColumn("_part", F.shiftright("_seq", 33))
               .withColumn("_local", F.col("_seq").bitwiseAND(F.lit(_LOW_BITS))))


def _placed(df: DataFrame, group_cols, order_cols, num_partitions: int | None,
            carried=()) -> DataFrame:
    """Numbered rows with ``_pos``, ``_group_rows`` and, for ``carried`` columns, ``_prev``.

    ``_prev`` is a struct of the carried columns in the group's previous row.
    """
    seq = numbered(df, group_cols, order_cols, num_partitions)
    aggs = [F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first_local")]
    if carried:
        aggs.append(F.max_by(F.struct(*carried), "_local").alias("_last"))
    whole = Window.partitionBy(*group_cols)
    ordered = whole.orderBy("_part")
    cells = (seq.groupBy("_part", *group_cols).agg(*aggs)
             .withColumn("_before", F.sum("_cnt").over(ordered) - F.col("_cnt"))
             .withColumn("_group_rows", F.sum("_cnt").over(whole)))
    if carried:
        cells = cells.withColumn("_last", F.lag("_last").over(ordered))
        here = Window.partitionBy("_part", *group_cols).orderBy("_local")
        seq = seq.withColumn("_prev", F.lag(F.struct(*carried)).over(here))
    else:
        # Stored and counted first, a short summary spares the rows a shuffle.
        cells = cells.checkpoint(eager=True)
        cells = F.broadcast(cells) if cells.count() <= BROADCAST_ROWS else cells
    keys = ["_part", *group_cols]
    cells = _renamed(cells, keys, "_s")
    out = (seq.join(cells, _null_safe_on(seq, cells, keys, "_s"))
           .withColumn("_pos", F.col("_before") + F.col("_local") - F.col("_first_local") + 1))
    if carried:
        out = out.withColumn("_prev", F.coalesce("_prev", "_last"))
    return out.select(*df.columns, "_pos", "_group_rows", *(["_prev"] if carried else []))


def with_positions(df: DataFrame, group_cols, order_cols,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position within the group in order) and ``_group_rows``.

    Ties in ``order_cols`` are numbered in an arbitrary but fixed order.
    """
    return _placed(df, list(group_cols), order_cols, num_partitions)


def with_previous(df: DataFrame, group_cols, order_cols, value_cols,
                  drop_first: bool = False, prefix: str = "prev_",
                  num_partitions: int | None = None) -> DataFrame:
    """Attach the previous row's ``value_cols`` within each group.

    ``drop_first=False``: every row gets its predecessor (``_has_prev`` marks
    rows that have one).  ``drop_first=True``: each group's first row is
    removed first and the remaining rows are linked among themselves, so the
    group's second row has no predecessor.
    """
    rows = _placed(df, list(group_cols), order_cols, num_partitions, list(value_cols))
    if drop_first:
        rows = rows.filter(F.col("_pos") > 1)
    linked = F.col("_pos") >= (3 if drop_first else 2)
    return (rows.select("*", linked.alias("_has_prev"),
                        *[F.when(linked, F.col("_prev")[c]).alias(prefix + c) for c in value_cols])
            .drop("_prev"))


def carry_forward(df: DataFrame, group_cols, order_cols, value: str, name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` of the group up to and including the row.

    With events and facts in one DataFrame this is an as-of join.  A group's events and
    facts may both be many: a partition takes over only the last value from those before it.
    """
    group_cols = list(group_cols)
    seq = numbered(df, group_cols, order_cols, num_partitions)
    keys = ["_part", *group_cols]
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    cells = (seq.groupBy(*keys).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_local"))).alias("_last"))
             .withColumn("_last", F.last("_last", ignorenulls=True).over(earlier)))
    cells = _renamed(cells, keys, "_s")
    here = Window.partitionBy(*keys).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    seq = seq.withColumn("_here", F.last(value, ignorenulls=True).over(here))
    return (seq.join(cells, _null_safe_on(seq, cells, keys, "_s"))
            .select(*df.columns, F.coalesce("_here", "_last").alias(name)))


def group_ranks(df: DataFrame, group_cols, order_cols, tie_cols, buckets: int = 4,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank``, ``percent_rank`` and ``ntile`` within each group.

    ``rank`` is 1 + the number of group rows ordered strictly before the row's
    tie block (rows equal in ``tie_cols``, NULLs equal); ``percent_rank`` is
    (rank - 1) / (rows - 1), 0 for a single row; ``ntile`` splits the group,
    in ``order_cols`` order, into ``buckets`` consecutive buckets whose sizes
    differ by at most one, larger buckets first.
    """
    group_cols, tie_cols = list(group_cols), list(tie_cols)
    keys = group_cols + tie_cols
    pos = with_positions(df, group_cols, order_cols, num_partitions)
    ties = _renamed(pos.groupBy(*keys).agg(F.min("_pos").alias("rank")), keys, "_t")
    ranked = pos.join(ties, _null_safe_on(pos, ties, keys, "_t")).select(
        *[pos[c] for c in pos.columns], ties["rank"])
    n = F.col("_group_rows")
    q = F.floor(n / F.lit(buckets)).cast("bigint")
    r = n - q * buckets
    p = F.col("_pos")
    # groups smaller than ``buckets`` never reach the second branch (q = 0)
    ntile = F.when(p <= r * (q + 1), F.floor((p - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((p - r * (q + 1) - 1) / F.greatest(q, F.lit(1))) + 1)
    return (ranked
            .withColumn("percent_rank",
                        F.when(n > 1, (F.col("rank") - 1).cast(T.DoubleType()) / (n - 1))
                        .otherwise(F.lit(0.0)))
            .withColumn("ntile", ntile.cast(T.IntegerType()))
            .withColumn("rank", F.col("rank").cast(T.IntegerType())))


def dense_index(df: DataFrame, order_cols, start, name: str = "index",
                num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order without one-task windows.

    Rows are range-partitioned and numbered within partitions; per-partition
    row counts (one row per partition, so broadcast is bounded by the
    partition count) give each partition its offset.
    """
    seq = numbered(df, [], order_cols, num_partitions)
    counts = seq.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0).cast("bigint")).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = seq.join(F.broadcast(offsets), seq["_part"] == offsets["_o_part"])
    return (joined.withColumn(name, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_seq", "_part", "_local", "_o_part", "_offset"))
