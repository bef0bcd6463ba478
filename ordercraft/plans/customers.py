"""Reports on who the shop's customers are: linked accounts, scores, and where they lived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import collated, is_completed
from ..operators.keymap import key_components
from ..operators.sequence import carry_forward, group_ranks
from ..session import new_workspace
from ..sources.snapshots import write_snapshot
from ..sources.tables import Shop


# ---------------------------------------------------------------- city at purchase

def orders_with_city_at_purchase(orders: DataFrame, users: DataFrame, updates: DataFrame) -> DataFrame:
    """Every order with the city that its buyer had at the time.

    The stored city holds from the beginning and each update from its time on.  Both are
    events in one sequence with the orders, so each order takes the event before it.
    """
    known = updates.join(users.select("user_id"), "user_id", "left_semi")
    columns = ["user_id", "_at", "_kind", "update_id", "_event", "order_id", "amount"]

    def rows(df, at, kind, update_id, event, order_id, amount):
        return df.select("user_id", at.cast("timestamp_ntz").alias("_at"), F.lit(kind).alias("_kind"),
                         update_id.cast("bigint").alias("update_id"), event.alias("_event"),
                         order_id.cast("bigint").alias("order_id"), amount.cast("decimal(10,2)").alias("amount"))

    none, city = F.lit(None), F.struct("city")
    events = rows(users, none, 0, none, city, none, none).union(
        rows(known, F.col("updated_at"), 1, F.col("update_id"), city, none, none))
    facts = rows(orders, F.col("order_date"), 2, none, F.lit(None).cast("struct<city: string>"),
                 F.col("order_id"), F.col("amount"))
    placed = carry_forward(events.union(facts).select(*columns), ["user_id"], ["_at", "_kind", "update_id"],
                           "_event", "_home")
    return placed.where("_kind = 2").select(
        "order_id", "user_id", F.col("_at").alias("order_date"), "amount",
        F.when(F.col("_at").isNotNull(), F.col("_home.city")).alias("city"))


def run_orders_with_city_at_purchase(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    s = Shop(spark, root)
    found = orders_with_city_at_purchase(s.orders, s.users, s.table("city_updates"))
    path = write_snapshot(found, base or new_workspace(spark, "orders_with_city"), "orders_with_city")
    return spark.read.schema(found.schema).parquet(path)


# ---------------------------------------------------------------- linked accounts

def linked_accounts(users: DataFrame) -> DataFrame:
    """Groups of accounts that share an email or a username, directly or through others.

    All accounts with one value are linked to the smallest user_id among them, which
    takes one link per account however many share the value.
    """
    values = users.select("user_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
        F.struct(F.lit("username").alias("kind"), F.col("username").alias("value")))).alias("_v"))
    values = values.select("user_id", "_v.kind", "_v.value").where(F.rtrim("value") != "")
    same = Window.partitionBy("kind", collated("value"))
    spellings = (values.groupBy("kind", "value").agg(F.min("user_id").alias("_first"))
                 .withColumn("_first", F.min("_first").over(same)))
    links = (values.join(spellings, ["kind", "value"]).where(F.col("user_id") != F.col("_first"))
             .select(F.lit("shop_users").alias("table_name"), F.col("user_id").alias("old_key"),
                     F.col("_first").alias("new_key")))
    groups = key_components(links).select(F.col("key").alias("user_id"), F.col("label").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "accounts")


def run_linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return linked_accounts(Shop(spark, root).users)


# ---------------------------------------------------------------- scores

def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each buyer bought.

    A score depends on the share of buyers with a strictly worse value, so equal values
    score alike.
    """
    bought = orders.where(is_completed("status") & F.col("order_date").isNotNull())
    buyers = bought.groupBy("user_id").agg(
        F.max(F.to_date("order_date")).alias("_last"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("spend"))
    for value, score in (("_last", "recency_score"), ("orders", "frequency_score"), ("spend", "monetary_score")):
        # Many buyers have one order; the user_id spreads such ties over tasks.
        ranked = group_ranks(buyers, [], [value, "user_id"], [value])
        share = F.floor(5 * (F.col("rank") - 1) / F.col("_group_rows"))
        buyers = ranked.select(*buyers.columns, (1 + share).cast("int").alias(score))
    latest = bought.agg(F.max(F.to_date("order_date"))).scalar()
    return buyers.select(
        "user_id", F.date_diff(latest, "_last").alias("recency_days"), "orders", "spend",
        "recency_score", "frequency_score", "monetary_score")


def run_customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customer_rfm_scores(Shop(spark, root).orders)
