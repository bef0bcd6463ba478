"""Load raw shop tables so that every declared rule holds, setting single bad rows aside.

A row is set aside when it breaks a rule itself, or when it refers to a row that was set
aside or never existed.  Users and products are judged first, then orders, then lines.
The loaded tables and the quarantine, which keeps whole rows, are published together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import collated
from ..operators.integrity import row_failures
from ..operators.spread import frequent_keys, join_spread
from ..session import new_workspace
from ..sources.schemas import DECLARED, FOREIGN_KEYS, MAX_LENGTH, POSITIVE, PRIMARY_KEY, SHOP_TABLES
from ..sources.snapshots import write_snapshot, write_together
from ..sources.tables import Shop
from .integrity import NOT_NULL, require_table_schemas, typed

# Loading also bounds the city, which reports group by.
LOAD_LENGTH = {**MAX_LENGTH, "shop_users": {**MAX_LENGTH["shop_users"], "city": 50}}
QUARANTINE = "quarantine_"


def _broken(df: DataFrame, table: str) -> DataFrame:
    """One of each row's copies, with ``reason`` 'rule' where the row breaks a rule by itself."""
    failed = row_failures(NOT_NULL[table], POSITIVE.get(table, ()), LOAD_LENGTH.get(table))
    return (df.dropDuplicates([PRIMARY_KEY[table]])
            .withColumn("reason", F.when(F.size(failed) > 0, "rule").cast("string")))


def _without_repeated_names(users: DataFrame) -> DataFrame:
    """Of valid users whose usernames count as equal, only the smallest user_id stays valid."""
    first = users.where("reason IS NULL").groupBy("username").agg(F.min("user_id").alias("user_id"))
    first = (first.groupBy(collated("username").alias("_name")).agg(F.min("user_id").alias("user_id"))
             .select("user_id", F.lit(True).alias("_first")))
    return users.join(first, "user_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_first").isNull(), "rule"))).drop("_first")


def _without_orphans(rows: DataFrame, table: str, raw: DataFrame, judged: dict[str, DataFrame]) -> DataFrame:
    """Rows whose own values are valid but whose parent was not loaded get reason 'parent'.

    ``raw`` is the table as read, where frequent parents are counted.
    """
    references = {column: parent for child, column, parent in FOREIGN_KEYS if child == table}
    frequent = frequent_keys(raw, list(references)) if references else {}
    for column, parent in references.items():
        loaded = judged[parent].where("reason IS NULL").select(
            F.col(PRIMARY_KEY[parent]).alias(column), F.lit(True).alias("_loaded"))
        rows = join_spread(rows, loaded, column, PRIMARY_KEY[table], frequent[column], "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_loaded").isNull(), "parent"))).drop("_loaded")
    return rows


def load_valid_rows(tables: dict[str, DataFrame], base: str) -> DataFrame:
    """Load the valid rows of the four tables and return what was set aside, and why.

    Each table is judged once and stored, so that its references, its loaded rows and
    its quarantine come from one result.  Readers of ``base`` see all new tables or none.
    What is returned is read from the quarantine, which has no other rows.
    """
    spark = next(iter(tables.values())).sparkSession
    judged: dict[str, DataFrame] = {}
    for table in SHOP_TABLES:
        rows = _broken(tables[table], table)
        rows = _without_repeated_names(rows) if table == "shop_users" else _without_orphans(rows, table, tables[table], judged)
        schema = DECLARED[table].fieldNames()
        rows = rows.select(*schema, "reason")
        judged[table] = spark.read.schema(rows.schema).parquet(write_snapshot(rows, f"{base}/judged", table))
    loaded = {t: typed(rows.where("reason IS NULL"), t) for t, rows in judged.items()}
    aside = {t: rows.where("reason IS NOT NULL") for t, rows in judged.items()}
    paths = write_together({**loaded, **{QUARANTINE + t: rows for t, rows in aside.items()}}, base)
    kept = {t: spark.read.schema(rows.schema).parquet(paths[QUARANTINE + t]) for t, rows in aside.items()}
    return reduce(DataFrame.union, [rows.select(F.lit(t).alias("table_name"), F.col(PRIMARY_KEY[t]).alias("row_key"),
                                                "reason") for t, rows in kept.items()])


def run_load_valid_rows(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    require_table_schemas(spark, root)
    s = Shop(spark, root)
    return load_valid_rows({t: s.table(t) for t in SHOP_TABLES}, base or new_workspace(spark, "valid_rows"))
