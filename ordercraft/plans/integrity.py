"""Integrity audit of the four shop tables and typed, audited table writes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.integrity import (check_foreign_key, check_primary_key, check_references, check_rows,
                                   check_unique_collated, key_violations, keys_with_failures, row_rules)
from ..session import new_workspace, shared_dir
from ..sources.schemas import (DECLARED, FOREIGN_KEYS, MAX_LENGTH, POSITIVE, PRIMARY_KEY,
                               SHOP_TABLES)
from ..sources.snapshots import write_snapshot
from ..sources.tables import Shop

# Columns checked for NULL in each table: the key where it is referenced
# elsewhere, plus the declared required columns.
NOT_NULL = {
    "shop_users": ("user_id", "username", "email"),
    "shop_products": ("product_id", "name", "price"),
    "shop_orders": ("order_id", "user_id"),
    "shop_order_items": ("order_id", "product_id", "quantity", "unit_price"),
}


def audit_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct key, uniqueness, required, check, length and reference violation."""
    shared_dir(tables["shop_users"].sparkSession)
    rules = {name: row_rules(NOT_NULL[name], POSITIVE.get(name, ()), MAX_LENGTH.get(name)) for name in SHOP_TABLES}
    keyed = {name: keys_with_failures(tables[name], PRIMARY_KEY[name], rules[name]) for name in SHOP_TABLES}
    # References look up the keys of these tables, which are then not read again.
    for name in {parent for _, _, parent in FOREIGN_KEYS}:
        keyed[name] = keyed[name].checkpoint(eager=False)
    parts = [key_violations(keyed[name], name, PRIMARY_KEY[name], rules[name]) for name in SHOP_TABLES]
    parts.append(check_unique_collated(tables["shop_users"], "shop_users", "user_id", "username").distinct())
    for child in dict.fromkeys(child for child, _, _ in FOREIGN_KEYS):
        parents = {column: keyed[parent] for c, column, parent in FOREIGN_KEYS if c == child}
        parts.append(check_references(tables[child], child, PRIMARY_KEY[child], parents).distinct())
    return reduce(DataFrame.unionByName, parts)


def typed(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of ``name`` (column order included).

    Required columns must hold no NULL.  Falling back to a constant, which never
    happens then, tells Spark so, and the stored column is declared required.
    """
    def column(field):
        value = F.col(field.name).cast(field.dataType)
        if field.name in NOT_NULL[name]:
            value = F.coalesce(value, F.lit("0").cast(field.dataType))
        return value.alias(field.name)

    return df.select(*map(column, DECLARED[name].fields))


def create_typed_tables(tables: dict[str, DataFrame], base: str,
                        violations: DataFrame | None = None) -> DataFrame:
    """Write each table with its declared schema when the audit finds nothing in it.

    Each passing table becomes a new snapshot under ``base``; a failing table
    is not written, so its previous snapshot stays current.  Returns one row
    per table with its row count, violation count and whether it was written.
    """
    spark = next(iter(tables.values())).sparkSession
    violations = violations if violations is not None else audit_integrity(tables)
    counts = {r["table_name"]: r["n"] for r in
              violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for name in SHOP_TABLES:
        bad = int(counts.get(name, 0))
        n = tables[name].count()
        if bad == 0:
            write_snapshot(typed(tables[name], name), base, name)
        rows.append((name, n, bad, bad == 0))
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, violation_count bigint, written boolean")


def run_check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, in each shop table."""
    s = Shop(spark, root)
    return reduce(DataFrame.unionByName, [check_primary_key(s.table(n), n, PRIMARY_KEY[n])
                                          for n in SHOP_TABLES])


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Users whose username equals another's ignoring case, accents and trailing spaces."""
    return check_unique_collated(Shop(spark, root).users, "shop_users", "user_id", "username")


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing a required value."""
    s = Shop(spark, root)
    return reduce(DataFrame.unionByName, [check_rows(s.table(n), n, PRIMARY_KEY[n], NOT_NULL[n])
                                          for n in SHOP_TABLES]).distinct()


def run_check_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Prices, quantities and unit prices at or below zero (NULL passes)."""
    s = Shop(spark, root)
    return reduce(DataFrame.unionByName, [
        check_rows(s.table(n), n, PRIMARY_KEY[n], positive=POSITIVE[n]) for n in POSITIVE]).distinct()


def run_check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared length."""
    s = Shop(spark, root)
    return reduce(DataFrame.unionByName, [
        check_rows(s.table(n), n, PRIMARY_KEY[n], max_length=MAX_LENGTH[n]) for n in MAX_LENGTH]).distinct()


def run_check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """References to a missing user, order or product."""
    s = Shop(spark, root)
    return reduce(DataFrame.unionByName, [
        check_foreign_key(s.table(child), child, PRIMARY_KEY[child], fk, s.table(parent), PRIMARY_KEY[parent])
        for child, fk, parent in FOREIGN_KEYS]).distinct()


def run_audit_integrity(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return audit_integrity({n: s.table(n) for n in SHOP_TABLES})


def run_create_typed_tables(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    require_table_schemas(spark, root)
    s = Shop(spark, root)
    return create_typed_tables({n: s.table(n) for n in SHOP_TABLES},
                               base or new_workspace(spark, "typed_tables"))


def check_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Declared against stored column types of the four shop tables."""
    rows = []
    for name in SHOP_TABLES:
        found = {f.name.lower(): f for f in
                 spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema.fields}
        declared = {f.name.lower(): f for f in DECLARED[name].fields}
        for low, f in declared.items():
            got = found.get(low)
            found_type = got.dataType.simpleString() if got else None
            expected = f.dataType.simpleString()
            rows.append((name, f.name, expected, found_type, expected == found_type))
        for low, f in found.items():
            if low not in declared:
                rows.append((name, f.name, None, f.dataType.simpleString(), False))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, "
              "found_type string, matches boolean")


class SchemaMismatch(RuntimeError):
    """Raised when a shop table does not carry its declared columns and types."""


def require_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Check the schemas and stop the caller when any column does not match."""
    report = check_table_schemas(spark, root)
    bad = report.filter(~F.col("matches")).collect()
    if bad:
        raise SchemaMismatch("; ".join(f"{r.table_name}.{r.column_name}: expected "
                                       f"{r.expected_type}, found {r.found_type}" for r in bad))
    return report


def run_check_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    return check_table_schemas(spark, root)
