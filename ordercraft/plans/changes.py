"""Bring the shop tables up to date with all waiting changes in one all-or-nothing run.

City changes, deletions and new orders are applied in this order, each to what the one
before leaves.  The steps work on unpublished tables; readers see the old four tables
until the new ones are all written.  A run that stops leaves nothing behind that counts,
so running it again gives the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace, shared_dir
from ..sources.schemas import DECLARED, SHOP_TABLES
from ..sources.snapshots import read_latest, write_together
from ..sources.tables import Shop
from .intake import batch_decisions, check_intake, intake_violations, max_order_id, number_accepted
from .integrity import require_table_schemas
from .maintenance import decide_delete_requests, latest_city_updates, upsert_user_cities, without_deleted

LOG = "change_log"


def _log(table: str, change: str, keys: DataFrame) -> DataFrame:
    """Distinct keys, in the first column, as rows of the change log."""
    return keys.select(F.lit(table).alias("table_name"), F.col(keys.columns[0]).alias("row_key"),
                       F.lit(change).alias("change")).distinct()


def apply_shop_changes(tables: dict[str, DataFrame], city_updates: DataFrame, delete_requests: DataFrame,
                       intake: DataFrame, base: str) -> DataFrame:
    """Apply all changes, publish the four tables, and return every key that changed.

    The log follows from the changes, so it costs no comparison of whole tables: a user
    counts as changed only when the new city differs exactly and the user is not deleted.
    The log and the violations of rejected batches are published with the tables.
    """
    spark = intake.sparkSession
    shared_dir(spark)
    moved = (tables["shop_users"].join(latest_city_updates(city_updates), "user_id")
             .where(~F.col("city").eqNullSafe(F.col("new_city"))).select("user_id"))
    now = {**tables, "shop_users": upsert_user_cities(tables["shop_users"], city_updates)}
    outcomes = decide_delete_requests(delete_requests, *(now[t] for t in SHOP_TABLES)).checkpoint(eager=True)
    deleted = outcomes.where("outcome = 'deleted'").select("target_key", "table_name")
    lines = now["shop_order_items"].join(
        deleted.where("table_name = 'shop_orders'").select(F.col("target_key").alias("order_id")), "order_id", "left_semi")
    now = without_deleted(outcomes, now)

    checked = check_intake(intake, now["shop_users"]).checkpoint(eager=True)
    decisions = batch_decisions(checked).checkpoint(eager=True)
    new_orders = number_accepted(checked, decisions, max_order_id(tables["shop_orders"]) + 1).checkpoint(eager=True)
    now["shop_orders"] = now["shop_orders"].unionByName(new_orders.select(*DECLARED["shop_orders"].fieldNames()))
    rejected = intake_violations(checked).join(decisions.where("NOT accepted").select("batch_id"), "batch_id", "left_semi")

    gone_users = deleted.where("table_name = 'shop_users'").select(F.col("target_key").alias("user_id"))
    log = [_log("shop_users", "changed", moved.join(gone_users, "user_id", "left_anti")),
           _log("shop_order_items", "deleted", lines.select("order_item_id")),
           _log("shop_orders", "added", new_orders.select("order_id")),
           *(_log(t, "deleted", deleted.where(F.col("table_name") == t)) for t in SHOP_TABLES[:3])]
    write_together({**now, "intake_quarantine": rejected, LOG: reduce(DataFrame.union, log)}, base)
    return read_latest(spark, base, LOG, "table_name string, row_key bigint, change string")


def run_apply_shop_changes(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    require_table_schemas(spark, root)
    s = Shop(spark, root)
    return apply_shop_changes({t: s.table(t) for t in SHOP_TABLES}, s.table("city_updates"),
                              s.table("delete_requests"), s.table("order_intake"),
                              base or new_workspace(spark, "shop_changes"))
