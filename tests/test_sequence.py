"""Skew-safe positions, predecessors, ranks and numbering against plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordercraft.operators import sequence
from ordercraft.operators.sequence import dense_index, group_ranks, with_positions, with_previous

from .compare import rows_of


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # group 1 is hot (about a third of all rows); values repeat to create ties
        g = 1 if rnd.random() < 0.34 else rnd.randint(2, 60)
        v = rnd.choice([None] + list(range(40)))
        out.append((g, v, i))
    return out


def test_positions_and_previous_match_windows(spark):
    df = spark.createDataFrame(_rows(), "g long, v long, id long").repartition(7)
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    got = with_previous(with_positions(df, ["g"], order, num_partitions=9)
                        .drop("_pos", "_group_rows"),
                        ["g"], order, ["v", "id"], num_partitions=9)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("g", "id", F.row_number().over(w).alias("pos"),
                     F.lag("id").over(w).alias("prev_id"))
    a = {(r.g, r.id): (r._pos, r.prev_id) for r in got.collect()}
    b = {(r.g, r.id): (r.pos, r.prev_id) for r in want.collect()}
    assert a == b


def test_previous_after_dropping_first(spark):
    df = spark.createDataFrame(_rows(500, 3), "g long, v long, id long")
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    got = with_previous(df, ["g"], order, ["id"], drop_first=True, num_partitions=5)
    w = Window.partitionBy("g").orderBy(*order)
    rest = df.withColumn("rn", F.row_number().over(w)).filter("rn > 1")
    want = rest.select("g", "id", F.lag("id").over(w).alias("prev_id"))
    assert {(r.g, r.id, r.prev_id) for r in got.collect()} == \
        {(r.g, r.id, r.prev_id) for r in want.collect()}


def test_group_ranks_match_window_functions(spark):
    df = spark.createDataFrame(_rows(), "g long, v long, id long")
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    got = group_ranks(df, ["g"], order, ["v"], buckets=4, num_partitions=11)
    w_rank = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    w_tile = Window.partitionBy("g").orderBy(*order)
    want = df.select("g", "id", F.percent_rank().over(w_rank).alias("pr"),
                     F.ntile(4).over(w_tile).alias("nt"))
    a = {(r.g, r.id): (round(r.percent_rank, 12), r.ntile) for r in got.collect()}
    b = {(r.g, r.id): (round(r.pr, 12), r.nt) for r in want.collect()}
    assert a == b


def test_positions_shuffle_the_rows_only_to_sort_them(spark, monkeypatch):
    """A short summary of the groups is broadcast, a long one is not; missing groups and no rows work too."""
    df = spark.createDataFrame([*_rows(), (None, 2, -1), (None, None, -2)], "g long, v long, id long")
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    plan = lambda placed: placed._jdf.queryExecution().executedPlan().toString()
    want = df.select("*", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("_pos"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("_group_rows"))
    short = with_positions(df, ["g"], order, num_partitions=9)
    assert "Exchange hashpartitioning" not in plan(short)
    monkeypatch.setattr(sequence, "BROADCAST_ROWS", 3)
    long = with_positions(df, ["g"], order, num_partitions=9)
    assert "Broadcast" not in plan(long)
    assert rows_of(short) == rows_of(long) == rows_of(want)
    assert with_positions(df.limit(0), ["g"], order).count() == 0


def test_dense_index_is_consecutive_in_order(spark):
    df = spark.createDataFrame(_rows(2000, 5), "g long, v long, id long").repartition(6)
    got = dense_index(df, ["g", "id"], 101, "n", num_partitions=8)
    rows = sorted((r.g, r.id, r.n) for r in got.collect())
    assert [r[2] for r in rows] == list(range(101, 101 + len(rows)))


def test_hot_group_is_spread_over_partitions(spark):
    from ordercraft.operators.sequence import numbered
    df = spark.createDataFrame(_rows(), "g long, v long, id long")
    seq = numbered(df, ["g"], [F.col("v").asc_nulls_first(), F.col("id")], num_partitions=9)
    parts = seq.filter("g = 1").select("_part").distinct().count()
    assert parts >= 3


def test_group_ranks_on_groups_smaller_than_the_bucket_count(spark):
    rows = [(1, 5, 1), (2, 5, 2), (2, 6, 3), (3, 1, 4), (3, 1, 5), (3, 2, 6), (3, None, 7)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    got = group_ranks(df, ["g"], order, ["v"], buckets=4, num_partitions=3)
    w_rank = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first())
    w_tile = Window.partitionBy("g").orderBy(*order)
    want = df.select("id", F.percent_rank().over(w_rank).alias("pr"), F.ntile(4).over(w_tile).alias("nt"))
    assert {r.id: (r.percent_rank, r.ntile) for r in got.collect()} == \
        {r.id: (r.pr, r.nt) for r in want.collect()}
