"""Keeping report tables current after an intake load.

The per-user sales table and the daily KPI table are upsert logs.  The full table is
written once, from the stored orders.  Each later batch covers one committed load: it
adds the load's sums to the stored rows of the users or days that the load touched and
writes only those.  Batch n belongs to the n-th load, so a refresh repeated after a stop
goes on where it ended, and one with nothing new writes no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_of
from ..functions.money import mean_half_up
from ..session import new_workspace
from ..sources.tables import Shop
from ..streaming.sinks import UpsertLog
from .intake import appended_orders, committed_runs, load_order_intake
from .reports import completed_orders, sales_by_user

SALES_COLUMNS = ("user_id", "username", "total_orders", "total_spent")


def _refresh(spark: SparkSession, base: str, table: UpsertLog,
             added: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Write one batch per load not yet covered; ``added`` gets the table and the new orders."""
    for batch, run in enumerate(committed_runs(spark, base), 1):
        if batch >= table.next_batch_id(spark):
            table.write_batch(added(table.current(spark), appended_orders(spark, base, [run])), batch)
    return table.current(spark)


def _add_sales(sales: DataFrame, new_orders: DataFrame) -> DataFrame:
    """New totals of users with new orders.  New order ids are unique, so their counts add up."""
    new = new_orders.groupBy("user_id").agg(F.countDistinct("order_id").alias("_orders"),
                                            F.coalesce(F.sum("amount"), F.lit(0)).alias("_spent"))
    return sales.join(new, "user_id").select(
        "user_id", "username", (F.col("total_orders") + F.col("_orders")).alias("total_orders"),
        (F.col("total_spent") + F.col("_spent")).cast("decimal(20,2)").alias("total_spent"))


def daily_totals(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue and number of known amounts per day; these add up over loads."""
    return completed_orders(orders).groupBy(day_of("order_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_daily_orders"), F.sum("amount").alias("total_revenue"),
        F.count("amount").alias("amounts"))


def _add_days(days: DataFrame, new_orders: DataFrame) -> DataFrame:
    """New totals of days with new completed orders."""
    new, old = daily_totals(new_orders).alias("new"), days.alias("old")
    both = new.join(old, F.col("new.report_date").eqNullSafe(F.col("old.report_date")), "left")

    def total(name, kind):
        stored, added = F.col(f"old.{name}"), F.col(f"new.{name}")
        return F.coalesce(stored + added, stored, added).cast(kind).alias(name)

    return both.select("new.report_date", total("total_daily_orders", "bigint"),
                       total("total_revenue", "decimal(20,2)"), total("amounts", "bigint"))


def run_refresh_sales_by_user_after_load(spark: SparkSession, root: str,
                                         base: str | None = None) -> DataFrame:
    """Build the sales table, load the intake, then upsert the touched users."""
    s = Shop(spark, root)
    base = base or new_workspace(spark, "sales_refresh")
    table = UpsertLog(f"{base}/sales_by_user", ["user_id"])
    if not table.batch_ids(spark):
        table.write_batch(sales_by_user(s.users, s.orders), 0)
    load_order_intake(s.table("order_intake"), s.users, s.orders, base)
    return _refresh(spark, base, table, _add_sales).select(*SALES_COLUMNS)


def run_refresh_daily_kpi_after_load(spark: SparkSession, root: str,
                                     base: str | None = None) -> DataFrame:
    """Build the daily KPI table, load the intake, then upsert the touched days."""
    s = Shop(spark, root)
    base = base or new_workspace(spark, "kpi_refresh")
    table = UpsertLog(f"{base}/daily_sales_kpi", ["report_date"])
    if not table.batch_ids(spark):
        table.write_batch(daily_totals(s.orders), 0)
    load_order_intake(s.table("order_intake"), s.users, s.orders, base)
    return _refresh(spark, base, table, _add_days).select(
        "report_date", "total_daily_orders", "total_revenue",
        mean_half_up(F.col("total_revenue"), F.col("amounts")).alias("average_order_value"))
