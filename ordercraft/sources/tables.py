"""Readers for the shop tables.

Tables live as ``<root>/<name>.parquet``.  Readers apply the declared schema,
so a file written with narrower types is widened on read and every job sees
the same types; column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import DECLARED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               declared: bool = True) -> DataFrame:
    """Read one table; ``declared=False`` returns the types as stored."""
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Shop:
    """Lazy handles on the tables under one root."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("shop_order_items")
