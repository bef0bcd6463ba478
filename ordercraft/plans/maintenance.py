"""Bulk table maintenance under the declared integrity rules.

Parquet tables are immutable, so each job computes the new table contents as
DataFrames and writes them as new snapshots; readers switch to a snapshot
only once it is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keymap import apply_key_map, resolve_key_changes
from ..session import new_workspace
from ..sources.schemas import DECLARED, DEFAULT_CITY, PRIMARY_KEY, SHOP_TABLES
from ..sources.snapshots import write_snapshot, write_together
from ..sources.tables import Shop
from .integrity import require_table_schemas


# ---------------------------------------------------------------- migration

def add_column_default(df: DataFrame, name: str, dtype: str, default) -> DataFrame:
    """Add ``name`` with ``default`` for existing rows, only when it is absent.

    Idempotent: a table that already has the column (in any letter case) is
    returned unchanged, so existing values, NULLs included, survive reruns.
    """
    if name.lower() in (c.lower() for c in df.columns):
        return df
    return df.withColumn(name, F.lit(default).cast(dtype))


def add_city_column(users: DataFrame) -> DataFrame:
    return add_column_default(users, "city", "string", DEFAULT_CITY)


def run_add_city_column(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Migrate the users table as it was before it had a city, and write it."""
    before = Shop(spark, root).users.drop("city")
    migrated = add_city_column(before).select(*DECLARED["shop_users"].fieldNames())
    path = write_snapshot(migrated, base or new_workspace(spark, "add_city"), "shop_users")
    return spark.read.schema(DECLARED["shop_users"]).parquet(path)


# ---------------------------------------------------------------- city upsert

def latest_city_updates(updates: DataFrame) -> DataFrame:
    """(user_id, city) of each user's winning update: latest updated_at, then largest update_id.

    A max over a struct is a partial aggregate, so a user with many updates
    costs one running maximum per map task.
    """
    won = updates.groupBy("user_id").agg(F.max(F.struct("updated_at", "update_id", "city")).alias("w"))
    return won.select("user_id", F.col("w.city").alias("new_city"), F.lit(True).alias("_matched"))


def upsert_user_cities(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Users with the city of their winning update; others unchanged (NULL sets NULL)."""
    joined = users.join(latest_city_updates(updates), "user_id", "left")
    return joined.select(
        "user_id", "username", "email", "created_at",
        F.when(F.col("_matched"), F.col("new_city")).otherwise(F.col("city")).alias("city"))


def run_upsert_user_cities(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    require_table_schemas(spark, root)
    s = Shop(spark, root)
    path = write_snapshot(upsert_user_cities(s.users, s.table("city_updates")),
                          base or new_workspace(spark, "city_upsert"), "shop_users")
    return spark.read.schema(DECLARED["shop_users"]).parquet(path)


# ---------------------------------------------------------------- deletes

def decide_delete_requests(requests: DataFrame, users: DataFrame, products: DataFrame,
                          orders: DataFrame, items: DataFrame) -> DataFrame:
    """Outcome per request, decided against the tables as they are.

    'missing' when the key does not exist; 'refused' for a user held by an
    order or a product held by an order line (delete is restricted);
    otherwise 'deleted', with the number of lines deleted with an order.
    """
    targets = requests.select("table_name", "target_key").distinct()

    def flags(table, keys: DataFrame, blockers: DataFrame | None):
        t = targets.filter(F.col("table_name") == table)
        # stream the table's keys against the (small) requested keys
        found = (keys.select(F.col(keys.columns[0]).alias("target_key"))
                 .join(t.select("target_key"), "target_key", "left_semi").distinct()
                 .withColumn("_exists", F.lit(True)))
        out = t.join(found.select("target_key", "_exists"), "target_key", "left")
        if blockers is not None:
            held = (blockers.select(F.col(blockers.columns[0]).alias("target_key"))
                    .join(t.select("target_key"), "target_key", "left_semi").distinct()
                    .withColumn("_blocked", F.lit(True)))
            out = out.join(held, "target_key", "left")
        else:
            out = out.withColumn("_blocked", F.lit(None).cast("boolean"))
        return out

    u = flags("shop_users", users.select("user_id"), orders.select("user_id"))
    p = flags("shop_products", products.select("product_id"), items.select("product_id"))
    o = flags("shop_orders", orders.select("order_id"), None)
    lines = (items.select(F.col("order_id").alias("target_key"))
             .join(o.select("target_key"), "target_key", "left_semi")
             .groupBy("target_key").agg(F.count(F.lit(1)).alias("_lines")))
    o = o.join(lines, "target_key", "left")
    decisions = (u.withColumn("_lines", F.lit(None).cast("bigint"))
                .unionByName(p.withColumn("_lines", F.lit(None).cast("bigint")))
                .unionByName(o))
    outcome = (F.when(F.col("_exists").isNull(), F.lit("missing"))
               .when(F.coalesce(F.col("_blocked"), F.lit(False)), F.lit("refused"))
               .otherwise(F.lit("deleted")))
    decisions = decisions.select(
        "table_name", "target_key", outcome.alias("outcome"),
        F.when(outcome == "deleted", F.coalesce("_lines", F.lit(0).cast("bigint")))
        .otherwise(F.lit(0).cast("bigint")).alias("lines_deleted"))
    return (requests.join(decisions, ["table_name", "target_key"], "left")
            .select("request_id", "table_name", "target_key",
                    F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                    F.coalesce("lines_deleted", F.lit(0).cast("bigint")).alias("lines_deleted")))


def without_deleted(outcomes: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without the rows that ``outcomes`` deletes; an order takes its lines along."""
    deleted = outcomes.filter(F.col("outcome") == "deleted").select("table_name", "target_key").distinct()

    def gone(table, key):
        return deleted.filter(F.col("table_name") == table).select(F.col("target_key").alias(key))

    kept = {t: tables[t].join(gone(t, PRIMARY_KEY[t]), PRIMARY_KEY[t], "left_anti")
            for t in ("shop_users", "shop_products", "shop_orders")}
    kept["shop_order_items"] = tables["shop_order_items"].join(gone("shop_orders", "order_id"), "order_id", "left_anti")
    return {t: kept[t].select(*DECLARED[t].fieldNames()) for t in SHOP_TABLES}


def apply_delete_requests(requests: DataFrame, tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Judge the requests, write all tables without the deleted rows, return outcomes.

    Deleting an order deletes its lines (cascade); users and products still
    referenced are refused (restrict), so no orphan reference is created.
    """
    outcomes = decide_delete_requests(requests, tables["shop_users"], tables["shop_products"],
                                     tables["shop_orders"], tables["shop_order_items"]).checkpoint(eager=True)
    write_together(without_deleted(outcomes, tables), base)
    return outcomes


def run_apply_delete_requests(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    require_table_schemas(spark, root)
    s = Shop(spark, root)
    return apply_delete_requests(s.table("delete_requests"), {n: s.table(n) for n in SHOP_TABLES},
                                 base or new_workspace(spark, "deletes"))


# ---------------------------------------------------------------- key changes

def remap_keys_cascade(changes: DataFrame, tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Resolve key changes, rewrite keys and references, recheck keys, publish all tables.

    Returns (table_name, original_key, final_key, hops) for every key that
    ends under a different value.  Raises, and publishes nothing, when a table ends
    with fewer different keys than before, which means that two keys became one.
    """
    key_sets = {t: tables[t].select(F.col(PRIMARY_KEY[t]).alias("key")) for t in
                ("shop_users", "shop_products", "shop_orders")}
    resolved = resolve_key_changes(changes, key_sets).checkpoint(eager=True)

    def mapping(table):
        return resolved.filter(F.col("table_name") == table).select("original_key", "final_key")

    users_map, products_map, orders_map = (mapping("shop_users"), mapping("shop_products"),
                                           mapping("shop_orders"))
    new = {
        "shop_users": apply_key_map(tables["shop_users"], "user_id", users_map),
        "shop_products": apply_key_map(tables["shop_products"], "product_id", products_map),
        "shop_orders": apply_key_map(apply_key_map(tables["shop_orders"], "order_id", orders_map),
                                     "user_id", users_map),
        "shop_order_items": apply_key_map(apply_key_map(tables["shop_order_items"], "order_id", orders_map),
                                          "product_id", products_map),
    }

    def check_keys(paths: dict[str, str]) -> None:
        for table, path in paths.items():
            before, after = (df.agg(F.countDistinct(PRIMARY_KEY[table])).first()[0]
                             for df in (tables[table], changes.sparkSession.read.parquet(path)))
            if before != after:
                raise RuntimeError(f"key rewrite merged keys in {table}: {before} before, {after} after")

    write_together({t: new[t].select(*DECLARED[t].fieldNames()) for t in SHOP_TABLES}, base, check_keys)
    return resolved


def run_remap_keys_cascade(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    require_table_schemas(spark, root)
    s = Shop(spark, root)
    return remap_keys_cascade(s.table("key_changes"), {n: s.table(n) for n in SHOP_TABLES},
                              base or new_workspace(spark, "key_changes"))
