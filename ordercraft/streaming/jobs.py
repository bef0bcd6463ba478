"""Streaming maintenance of report tables.

Order and line tables are read as append-only streams; aggregates run without
a watermark, because back-dated rows must be accepted whenever they arrive.
State therefore holds one entry per key (day, hour and status, user,
product), which is bounded by calendar, user and catalog size, not by rows.
Spark checkpoints the source offsets and the aggregate state under
``<base>/checkpoints``; each micro-batch upserts its changed keys into an
``UpsertLog``, so a restart resumes without losing or double-counting rows.

Every job comes in three parts: ``start_<job>`` starts the streaming query
with any trigger (for continuous operation), ``<job>_table`` reads the
maintained table, and ``<job>`` catches up with everything available and
returns the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import day_of
from ..functions.money import line_amount, mean_half_up
from ..functions.text import is_completed, status_key_of
from ..plans.intake import (appended_orders, batch_decisions, check_intake, decided_batches,
                            load_order_intake, max_order_id, number_accepted, orders_after_load)
from ..session import new_workspace
from ..sources.schemas import DECLARED
from ..sources.snapshots import latest_attempts, write_attempt
from ..sources.tables import Shop
from .sinks import UpsertLog, start_stream
from .sources import stream_table


# Fold a maintained table's log into a snapshot after this many micro-batches,
# so reading the table never scans an unbounded number of batch folders.
COMPACT_EVERY = 500


def _base(spark: SparkSession, base: str | None, name: str) -> str:
    return base or new_workspace(spark, name)


# ---------------------------------------------------------------- daily KPI

def _kpi_log(base: str) -> UpsertLog:
    return UpsertLog(f"{base}/daily_kpi", ["report_date"], COMPACT_EVERY)


def start_daily_kpi(spark: SparkSession, root: str, base: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    orders = stream_table(spark, root, "shop_orders", max_files_per_trigger)
    state = (orders.filter(is_completed("status"))
             .groupBy(day_of("order_date").alias("report_date"))
             .agg(F.count(F.lit(1)).alias("total_daily_orders"),
                  F.sum("amount").alias("total_revenue"),
                  F.count("amount").alias("amounts")))
    return start_stream(state, _kpi_log(base).write_batch, f"{base}/checkpoints/daily_kpi",
                        trigger=trigger)


def daily_kpi_table(spark: SparkSession, base: str) -> DataFrame:
    cur = _kpi_log(base).current(spark, "report_date date, total_daily_orders bigint, "
                                        "total_revenue decimal(20,2), amounts bigint")
    return cur.select("report_date", "total_daily_orders", "total_revenue",
                      mean_half_up(F.col("total_revenue"), F.col("amounts")).alias("average_order_value"))


def stream_daily_kpi(spark: SparkSession, root: str, base: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily completed-order KPI current; returns the table after catching up."""
    base = _base(spark, base, "stream_daily_kpi")
    start_daily_kpi(spark, root, base, None, max_files_per_trigger).awaitTermination()
    return daily_kpi_table(spark, base)


# ---------------------------------------------------------------- user spend

def _spend_log(base: str) -> UpsertLog:
    return UpsertLog(f"{base}/user_spend", ["user_id"], COMPACT_EVERY)


def start_user_spend(spark: SparkSession, root: str, base: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    state = (stream_table(spark, root, "shop_orders", max_files_per_trigger)
             .filter(is_completed("status")).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("completed_orders"),
                  F.sum("amount").alias("completed_spend")))
    return start_stream(state, _spend_log(base).write_batch, f"{base}/checkpoints/user_spend",
                        trigger=trigger)


def user_spend_table(spark: SparkSession, base: str) -> DataFrame:
    return _spend_log(base).current(
        spark, "user_id bigint, completed_orders bigint, completed_spend decimal(20,2)")


def stream_user_spend(spark: SparkSession, root: str, base: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every buyer's completed order count and spend current."""
    base = _base(spark, base, "stream_user_spend")
    start_user_spend(spark, root, base, None, max_files_per_trigger).awaitTermination()
    return user_spend_table(spark, base)


# ---------------------------------------------------------------- product sales

def _product_log(base: str) -> UpsertLog:
    return UpsertLog(f"{base}/product_sales", ["product_id"], COMPACT_EVERY)


def start_product_sales(spark: SparkSession, root: str, base: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    state = (stream_table(spark, root, "shop_order_items", max_files_per_trigger)
             .groupBy("product_id")
             .agg(F.sum("quantity").alias("total_quantity_sold"),
                  F.sum(line_amount()).alias("total_revenue")))
    return start_stream(state, _product_log(base).write_batch, f"{base}/checkpoints/product_sales",
                        trigger=trigger)


def product_sales_table(spark: SparkSession, base: str) -> DataFrame:
    return _product_log(base).current(
        spark, "product_id bigint, total_quantity_sold bigint, total_revenue decimal(31,2)")


def stream_product_sales(spark: SparkSession, root: str, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep units sold and exact line revenue per product current."""
    base = _base(spark, base, "stream_product_sales")
    start_product_sales(spark, root, base, None, max_files_per_trigger).awaitTermination()
    return product_sales_table(spark, base)


# ---------------------------------------------------------------- hourly orders

def _hourly_log(base: str) -> UpsertLog:
    return UpsertLog(f"{base}/hourly_orders", ["window_start", "status"], COMPACT_EVERY)


def start_hourly_orders(spark: SparkSession, root: str, base: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    state = (stream_table(spark, root, "shop_orders", max_files_per_trigger)
             .filter(F.col("order_date").isNotNull())
             .groupBy(F.window("order_date", "1 hour").start.alias("window_start"), "status")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))
    return start_stream(state, _hourly_log(base).write_batch, f"{base}/checkpoints/hourly_orders",
                        trigger=trigger)


def hourly_orders_table(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rows per status class; spellings merge over the distinct raw statuses only."""
    raw = _hourly_log(base).current(spark, "window_start timestamp_ntz, status string, "
                                           "orders bigint, amount decimal(20,2)")
    keys = raw.select("status").distinct().withColumn("status_key", status_key_of("status"))
    return (raw.join(keys, raw["status"].eqNullSafe(keys["status"]), "left")
            .groupBy("window_start", "status_key")
            .agg(F.sum("orders").alias("orders"),
                 F.sum("amount").cast("decimal(20,2)").alias("amount")))


def stream_hourly_orders(spark: SparkSession, root: str, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly order counts and amounts per status class.

    The stream keeps state per (hour, raw status), a hash aggregate on the
    binary value; status spellings are merged into ``status_key`` when the
    table is read.
    """
    base = _base(spark, base, "stream_hourly_orders")
    start_hourly_orders(spark, root, base, None, max_files_per_trigger).awaitTermination()
    return hourly_orders_table(spark, base)


# ---------------------------------------------------------------- city updates

def _users_log(base: str) -> UpsertLog:
    return UpsertLog(f"{base}/changed_users", ["user_id"], COMPACT_EVERY)


def start_city_updates_merge(spark: SparkSession, root: str, base: str,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """State keeps each user's winning update (latest updated_at, then largest
    update_id), so arrival order cannot change the result; each micro-batch
    upserts the changed users' full rows."""
    users = Shop(spark, root).users
    log = _users_log(base)
    winners = (stream_table(spark, root, "city_updates", max_files_per_trigger)
               .groupBy("user_id")
               .agg(F.max(F.struct("updated_at", "update_id", "city")).alias("w")))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        rows = (users.drop("city").join(changed.select("user_id", F.col("w.city").alias("city")), "user_id")
                .select(*DECLARED["shop_users"].fieldNames()))
        log.write_batch(rows, batch_id)

    return start_stream(winners, upsert, f"{base}/checkpoints/city_updates", trigger=trigger)


def merged_users_table(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The stored users overridden by the changed rows in the log."""
    users = Shop(spark, root).users
    changed = _users_log(base).current(spark, "user_id bigint, username string, email string, "
                                              "created_at timestamp_ntz, city string")
    renamed = changed.select(F.col("user_id").alias("_uid"), F.col("city").alias("_city"))
    return (users.join(renamed, users["user_id"] == renamed["_uid"], "left")
            .select("user_id", "username", "email", "created_at",
                    F.when(F.col("_uid").isNotNull(), F.col("_city")).otherwise(F.col("city")).alias("city")))


def stream_city_updates_merge(spark: SparkSession, root: str, base: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge streamed city changes into users; a late older change never wins."""
    base = _base(spark, base, "stream_city_updates")
    start_city_updates_merge(spark, root, base, None, max_files_per_trigger).awaitTermination()
    return merged_users_table(spark, root, base)


# ---------------------------------------------------------------- intake loader

def _pending_rows(spark: SparkSession, base: str) -> tuple[DataFrame, int] | None:
    """Staged rows of undecided batches, and the newest batch id staged so far.

    A small index records which batch ids each micro-batch staged, so only
    the staging folders that still hold undecided batches are read.
    """
    index_paths = latest_attempts(spark, f"{base}/staging_index")
    if not index_paths:
        return None
    index = spark.read.parquet(*index_paths.values())
    done = decided_batches(spark, base).select("batch_id")
    pending = index.join(done, "batch_id", "left_anti")
    epochs = sorted(r[0] for r in pending.select("_epoch").distinct().collect())
    if not epochs:
        return None
    staged = latest_attempts(spark, f"{base}/staging")
    rows = spark.read.schema(DECLARED["order_intake"]).parquet(
        *[staged[f"e{e:012d}"] for e in epochs])
    return rows.join(done, "batch_id", "left_anti"), index.agg(F.max("batch_id")).first()[0]


def _load_complete(spark: SparkSession, root: str, base: str, final: bool) -> None:
    """Load staged batches that are complete (all of them when ``final``)."""
    pending = _pending_rows(spark, base)
    if pending:
        rows, newest = pending
        s = Shop(spark, root)
        load_order_intake(rows if final else rows.filter(F.col("batch_id") < F.lit(newest)),
                          s.users, s.orders, base)


def open_batch_orders(spark: SparkSession, root: str, base: str) -> DataFrame:
    """The orders that the still undecided batches would add now; records nothing."""
    pending = _pending_rows(spark, base)
    if not pending:
        return appended_orders(spark, base).limit(0)
    s = Shop(spark, root)
    checked = check_intake(pending[0], s.users)
    return number_accepted(checked, batch_decisions(checked),
                           max_order_id(orders_after_load(s.orders, base)) + 1)


def start_intake_loader(spark: SparkSession, root: str, base: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stage intake rows per micro-batch and load every batch that is complete.

    The feed delivers batches in batch_id order without overlap, so a batch is
    complete once a row of a later batch has arrived.  Loading goes through
    the resumable loader, which skips batches already appended or
    quarantined, so a replayed micro-batch appends nothing twice.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"e{int(batch_id):012d}"
        if name not in latest_attempts(spark, f"{base}/staging"):
            late = batch.join(decided_batches(spark, base), "batch_id", "left_semi").select("batch_id").first()
            if late:
                raise ValueError(f"rows arrived for batch {late[0]}, which is already decided")
        staged = write_attempt(batch, f"{base}/staging", name)
        index = (spark.read.schema(DECLARED["order_intake"]).parquet(staged).select("batch_id")
                 .distinct().withColumn("_epoch", F.lit(int(batch_id)).cast("bigint")))
        write_attempt(index, f"{base}/staging_index", name)
        _load_complete(spark, root, base, final=False)

    stream = stream_table(spark, root, "order_intake", max_files_per_trigger)
    return start_stream(stream, on_batch, f"{base}/checkpoints/intake", output_mode="append",
                        trigger=trigger)


def finish_intake_feed(spark: SparkSession, root: str, base: str) -> DataFrame:
    """At the end of the feed every staged batch is complete: load the rest."""
    _load_complete(spark, root, base, final=True)
    return appended_orders(spark, base)


def stream_intake_loader(spark: SparkSession, root: str, base: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate and append intake batches as their rows stream in.

    More rows of the newest batch may still come, so a run leaves it undecided.  Returns
    the appended rows and those that the newest batch would add as it stands.
    """
    base = _base(spark, base, "stream_intake")
    start_intake_loader(spark, root, base, None, max_files_per_trigger).awaitTermination()
    return appended_orders(spark, base).unionByName(open_batch_orders(spark, root, base))


# ---------------------------------------------------------------- batch completeness

def _completeness_log(base: str) -> UpsertLog:
    return UpsertLog(f"{base}/batch_completeness", ["batch_id"], COMPACT_EVERY)


def start_batch_completeness(spark: SparkSession, root: str, base: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """State keeps each batch's announced rows, arrived rows and latest arrival.

    All three are sums or maxima, so rows and announcements may arrive in any order.
    """
    rows = stream_table(spark, root, "order_intake", max_files_per_trigger).select(
        "batch_id", F.lit(None).cast("bigint").alias("row_count"), F.lit(1).alias("_rows"), "received_at")
    announced = stream_table(spark, root, "intake_manifests", max_files_per_trigger).select(
        "batch_id", "row_count", F.lit(0).alias("_rows"), "received_at")
    state = rows.unionByName(announced).groupBy("batch_id").agg(
        F.max("row_count").alias("announced_rows"), F.sum("_rows").alias("received_rows"),
        F.max("received_at").alias("last_received_at"))
    return start_stream(state, _completeness_log(base).write_batch, f"{base}/checkpoints/batch_completeness",
                        trigger=trigger)


def batch_completeness_table(spark: SparkSession, base: str) -> DataFrame:
    """Every batch seen so far: unannounced, short, complete or over, and since when complete."""
    cur = _completeness_log(base).current(spark, "batch_id bigint, announced_rows bigint, received_rows bigint, "
                                                 "last_received_at timestamp_ntz")
    announced, received = F.col("announced_rows"), F.col("received_rows")
    state = (F.when(announced.isNull(), "unannounced").when(announced == received, "complete")
             .when(announced > received, "short").otherwise("over"))
    return cur.select("batch_id", "announced_rows", "received_rows", state.alias("state"),
                      F.when(announced == received, F.col("last_received_at")).alias("completed_at"))


def stream_batch_completeness(spark: SparkSession, root: str, base: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the order feed and its announcements to tell which batches are complete."""
    base = _base(spark, base, "stream_batch_completeness")
    start_batch_completeness(spark, root, base, None, max_files_per_trigger).awaitTermination()
    return batch_completeness_table(spark, base)
