"""Physical layouts that let range and point reads skip data, and table profiles.

Spark has no secondary indexes; Parquet min/max statistics per file and row
group play their role once rows are clustered.  A range-partitioned, sorted
rewrite on a *date* column lets a date-range filter skip files (statistics on
zone-less timestamp columns are not used for skipping, so the date is stored
as its own column and the reader filters on it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, day_of
from ..session import new_workspace
from ..sources.schemas import DECLARED, SHOP_TABLES
from ..sources.snapshots import write_snapshot
from ..sources.tables import Shop, table_path


# Stored bytes of the source per file of a clustered copy.
FILE_BYTES = 256 << 20


def files_for(df: DataFrame, file_bytes: int) -> int:
    """Files that ``df`` needs at ``file_bytes`` each, from the optimizer's size estimate."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(1, -(-size // file_bytes))


def clustered_write(df: DataFrame, base: str, table: str, cluster_cols,
                    file_bytes: int = FILE_BYTES) -> str:
    """Rewrite ``df`` range-partitioned and sorted on ``cluster_cols``.

    Range partitioning makes each output file cover a narrow, mostly
    disjoint key range; rerunning yields the same rows in the same order.
    """
    keys = [F.col(c).asc_nulls_first() for c in cluster_cols]
    laid = df.repartitionByRange(files_for(df, file_bytes), *keys).sortWithinPartitions(*keys)
    return write_snapshot(laid, base, table)


def with_order_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_day", day_of("order_date"))


def orders_in_day_range(clustered: DataFrame, start, end) -> DataFrame:
    """Rows whose order_day lies in [start, end): the pushed date filter skips files."""
    return clustered.filter((F.col("order_day") >= F.lit(as_date(start)))
                            & (F.col("order_day") < F.lit(as_date(end))))


def cluster_orders_by_date(orders: DataFrame, base: str, start="2025-01-01",
                           end="2025-04-01", file_bytes: int = FILE_BYTES) -> DataFrame:
    spark = orders.sparkSession
    path = clustered_write(with_order_day(orders), base, "shop_orders_by_day", ["order_day", "order_id"],
                           file_bytes)
    return orders_in_day_range(spark.read.parquet(path), start, end)


def users_registered_in_range(users: DataFrame, base: str, start="2024-01-01",
                              end="2024-07-01", file_bytes: int = FILE_BYTES) -> DataFrame:
    spark = users.sparkSession
    laid = users.withColumn("created_day", day_of("created_at"))
    path = clustered_write(laid, base, "shop_users_by_day", ["created_day", "user_id"], file_bytes)
    stored = spark.read.parquet(path)
    return stored.filter((F.col("created_day") >= F.lit(as_date(start)))
                         & (F.col("created_day") < F.lit(as_date(end))))


def user_order_history(orders: DataFrame, base: str, user_id: int = 1,
                       file_bytes: int = FILE_BYTES) -> DataFrame:
    """One user's orders in time order, read from a (user_id, order_date) clustered copy."""
    spark = orders.sparkSession
    path = clustered_write(orders, base, "shop_orders_by_user", ["user_id", "order_date", "order_id"],
                           file_bytes)
    stored = spark.read.schema(DECLARED["shop_orders"]).parquet(path)
    return (stored.filter(F.col("user_id") == F.lit(user_id))
            .select("order_id", "order_date", "status", "amount")
            .orderBy(F.col("order_date").asc_nulls_first(), "order_id"))


# ---------------------------------------------------------------- profiles

PROFILED = {
    "shop_users": ("user_id", "username", "city"),
    "shop_products": ("product_id",),
    "shop_orders": ("order_id", "user_id", "order_date", "status"),
    "shop_order_items": ("order_id", "product_id"),
}


def table_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and exact distinct counts of key and grouping columns.

    One aggregate per table; the distinct counts share a single Expand, so
    each table is scanned once.
    """
    parts = []
    for name, cols in PROFILED.items():
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            aggs += [F.count(c).alias(f"_nn_{c}"), F.countDistinct(c).alias(f"_d_{c}")]
        one = df.agg(*aggs)
        stack = ", ".join(f"'{c}', _rows - _nn_{c}, _d_{c}" for c in cols)
        parts.append(one.selectExpr(
            f"'{name}' as table_name", "_rows as row_count",
            f"stack({len(cols)}, {stack}) as (column_name, null_count, distinct_count)")
            .select("table_name", "column_name", "row_count", "null_count", "distinct_count"))
    return reduce(DataFrame.unionByName, parts)


def table_footprint(spark: SparkSession, root: str, tables=SHOP_TABLES) -> DataFrame:
    """Stored MiB (two places) and row count per table, from file metadata.

    Rows are counted per file from the hidden ``_metadata`` column, so no
    data column is read; the byte size is the sum over distinct files.
    """
    parts = []
    for name in tables:
        files = (spark.read.parquet(table_path(root, name))
                 .select("_metadata.file_path", "_metadata.file_size")
                 .groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("_rows")))
        parts.append(files.agg(F.sum("file_size").alias("_bytes"), F.sum("_rows").alias("table_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.round(F.coalesce(F.col("_bytes"), F.lit(0)) / F.lit(1048576.0), 2)
                             .cast("decimal(12,2)").alias("size_mb"),
                             F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- entry points

def run_cluster_orders_by_date(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    return cluster_orders_by_date(Shop(spark, root).orders, base or new_workspace(spark, "orders_by_day"))


def run_users_registered_in_range(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    return users_registered_in_range(Shop(spark, root).users, base or new_workspace(spark, "users_by_day"))


def run_user_order_history(spark: SparkSession, root: str, base: str | None = None,
                           user_id: int = 1) -> DataFrame:
    return user_order_history(Shop(spark, root).orders, base or new_workspace(spark, "orders_by_user"),
                              user_id)


def run_table_statistics(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return table_statistics({n: s.table(n) for n in SHOP_TABLES})


def run_table_footprint(spark: SparkSession, root: str) -> DataFrame:
    return table_footprint(spark, root)
