"""Small hand-made shop tables for edge cases (all rows are invented for tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ordercraft.sources.schemas import DECLARED


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, DECLARED[name])


def users(spark, rows):
    return frame(spark, "shop_users", rows)


def orders(spark, rows):
    return frame(spark, "shop_orders", rows)


def items(spark, rows):
    return frame(spark, "shop_order_items", rows)


def products(spark, rows):
    return frame(spark, "shop_products", rows)


__all__ = ["D", "ts", "users", "orders", "items", "products", "frame"]
