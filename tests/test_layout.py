"""Clustered layouts: same rows as a plain filter, and files a range read can skip."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordercraft.plans import layout
from ordercraft.sources.tables import Shop

from .compare import rows_of, sf_dir


def _file_ranges(folder, column):
    out = []
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        meta = pq.ParquetFile(path).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        lo = min(meta.row_group(i).column(idx).statistics.min for i in range(meta.num_row_groups))
        hi = max(meta.row_group(i).column(idx).statistics.max for i in range(meta.num_row_groups))
        out.append((lo, hi))
    return out


def test_orders_by_day_layout_lets_range_reads_skip_files(spark, scratch):
    orders = Shop(spark, sf_dir("sf0.01")).orders
    got = layout.cluster_orders_by_date(orders, scratch, "2025-01-01", "2025-04-01", file_bytes=20_000)
    want = (orders.filter((F.col("order_date") >= F.lit("2025-01-01").cast("timestamp_ntz"))
                          & (F.col("order_date") < F.lit("2025-04-01").cast("timestamp_ntz")))
            .withColumn("order_day", F.to_date("order_date")))
    assert rows_of(got) == rows_of(want)
    folder = glob.glob(f"{scratch}/shop_orders_by_day/*")[0]
    ranges = [r for r in _file_ranges(folder, "order_day") if r[0] is not None]
    import datetime as dt
    touching = [r for r in ranges if r[1] >= dt.date(2025, 1, 1) and r[0] < dt.date(2025, 4, 1)]
    assert len(ranges) >= 4 and len(touching) <= 2


def test_rewrite_is_repeatable(spark, scratch):
    users = Shop(spark, sf_dir("sf0.01")).users
    a = layout.users_registered_in_range(users, scratch + "/a")
    b = layout.users_registered_in_range(users, scratch + "/b")
    assert rows_of(a) == rows_of(b)


def test_user_history_reads_few_files(spark, scratch):
    orders = Shop(spark, sf_dir("sf0.01")).orders
    got = layout.user_order_history(orders, scratch, 1, file_bytes=20_000).collect()
    assert len(got) == orders.filter("user_id = 1").count()
    assert [r.order_date for r in got if r.order_date] == sorted(r.order_date for r in got if r.order_date)
    folder = glob.glob(f"{scratch}/shop_orders_by_user/*")[0]
    holding = [r for r in _file_ranges(folder, "user_id") if r[0] <= 1 <= r[1]]
    assert len(holding) < len(_file_ranges(folder, "user_id"))


def test_file_count_grows_with_the_data(spark):
    few, many = (layout.files_for(Shop(spark, sf_dir(sf)).orders, 20_000) for sf in ("sf0.001", "sf0.01"))
    assert 5 * few < many
