"""Integrity rules as bulk DataFrame jobs.

Each rule returns violations ``(table_name, rule, column_name, row_key)``
where ``row_key`` is the offending row's first column.  Row-local rules
(required, positive, length) share one scan that builds an array of failed
rules per row and explodes it; key and reference rules are aggregations and
anti-joins.  An audit of all rules reads a table once for its keys and row rules,
and references look up the keys found then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import collated
from .spread import frequent_keys, join_spread

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key")


def _violation(table: str, rule: str, column: str, key: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"), key.cast("bigint").alias("row_key")]


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row."""
    repeated = (df.filter(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1))
    return repeated.select(*_violation(table, "primary_key", key, F.col(key)))


def check_unique_collated(df: DataFrame, table: str, key: str, col: str) -> DataFrame:
    """Rows whose non-NULL ``col`` equals another row's under the shop collation.

    Rows are first reduced to distinct spellings with their counts; the
    collated comparison runs on those, and offending spellings are joined
    back to find the rows.
    """
    spellings = (df.filter(F.col(col).isNotNull()).groupBy(col)
                 .agg(F.count(F.lit(1)).alias("_n")))
    grouped = spellings.withColumn("_group_n", F.sum("_n").over(Window.partitionBy(collated(col))))
    clashing = grouped.filter(F.col("_group_n") > 1).select(col)
    rows = df.join(clashing, col, "left_semi")
    return rows.select(*_violation(table, "unique", col, F.col(key)))


def row_rules(required=(), positive=(), max_length=None) -> list[tuple[str, str, Column]]:
    """(rule, column, condition under which a row breaks it) for rules on a row's own values."""
    return ([("not_null", c, F.col(c).isNull()) for c in required]
            + [("check", c, F.col(c) <= 0) for c in positive]
            + [("domain", c, F.char_length(c) > n) for c, n in (max_length or {}).items()])


def row_failures(required=(), positive=(), max_length=None) -> Column:
    """The rules (r) and columns (c) that a row breaks by its own values."""
    return F.array_compact(F.array(*(F.when(broken, F.struct(F.lit(rule).alias("r"), F.lit(c).alias("c")))
                                     for rule, c, broken in row_rules(required, positive, max_length))))


def check_rows(df: DataFrame, table: str, key: str, required=(), positive=(),
               max_length=None) -> DataFrame:
    """Required (not_null), positive (check) and length (domain) rules in one scan."""
    if not (required or positive or max_length):
        return df.sparkSession.createDataFrame([], "table_name string, rule string, column_name string, row_key bigint")
    exploded = df.select(F.col(key).alias("_key"), F.explode(row_failures(required, positive, max_length)).alias("_f"))
    return exploded.select(F.lit(table).alias("table_name"), F.col("_f.r").alias("rule"),
                           F.col("_f.c").alias("column_name"), F.col("_key").cast("bigint").alias("row_key"))


def check_foreign_key(child: DataFrame, table: str, key: str, fk: str,
                      parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL ``fk`` matches no parent key (anti-join)."""
    parents = parent.select(F.col(parent_key).alias(fk))
    references = child.filter(F.col(fk).isNotNull()).select(key, fk)
    orphans = join_spread(references, parents, fk, key, frequent_keys(child, fk), "left_anti")
    return orphans.select(*_violation(table, "foreign_key", fk, F.col(key)))


def keys_with_failures(df: DataFrame, key: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per key: its number of rows (_n) and, as bits, the rules that any of them breaks."""
    bits = [F.when(broken, F.lit(1 << i)).otherwise(0) for i, (_, _, broken) in enumerate(rules)]
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                               F.bit_or(reduce(Column.bitwiseOR, bits, F.lit(0))).alias("_broken"))


def key_violations(keyed: DataFrame, table: str, key: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Repeated keys and broken rules from ``keys_with_failures``."""
    found = [("primary_key", key, F.col(key).isNotNull() & (F.col("_n") > 1))]
    found += [(rule, c, F.col("_broken").bitwiseAND(F.lit(1 << i)) != 0) for i, (rule, c, _) in enumerate(rules)]
    failed = F.array_compact(F.array(*(F.when(broken, F.struct(F.lit(rule).alias("r"), F.lit(c).alias("c")))
                                       for rule, c, broken in found)))
    return (keyed.where((F.col("_n") > 1) | (F.col("_broken") != 0)).select(key, F.explode(failed).alias("_f"))
            .select(F.lit(table).alias("table_name"), F.col("_f.r").alias("rule"),
                    F.col("_f.c").alias("column_name"), F.col(key).cast("bigint").alias("row_key")))


def check_references(child: DataFrame, table: str, key: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Rows with a non-NULL reference that its parent lacks, for all references in one scan.

    ``parents`` maps each referring column to a DataFrame whose first column has the
    parent's distinct keys.
    """
    rows, orphans = child.select(key, *parents), []
    for column, keys in parents.items():
        known = keys.select(F.col(keys.columns[0]).alias(column), F.lit(True).alias(f"_has_{column}"))
        rows = join_spread(rows, known, column, key, frequent_keys(child, column), "left")
        orphans.append(F.when(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(), F.lit(column)))
    found = rows.select(key, F.explode(F.array_compact(F.array(*orphans))).alias("_c"))
    return found.select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                        F.col("_c").alias("column_name"), F.col(key).cast("bigint").alias("row_key"))
