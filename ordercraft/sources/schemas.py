"""Declared schemas of the shop tables and the feeds.

Keys are 64-bit, money is decimal(10,2), times are zone-less.  Required columns
are listed in ``plans.integrity.NOT_NULL``: the audit checks them, and typed tables
declare them.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_TABLES = ("shop_users", "shop_products", "shop_orders", "shop_order_items")

MONEY = T.DecimalType(10, 2)

DECLARED = {
    "shop_users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
    ]),
    "shop_products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("description", T.StringType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", MONEY),
    ]),
    "shop_order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]),
    "order_intake": T.StructType([
        T.StructField("intake_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("present_fields", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "intake_manifests": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "city_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "key_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("old_key", T.LongType()),
        T.StructField("new_key", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]),
    "delete_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("target_key", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]),
    "search_terms": T.StructType([
        T.StructField("term_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
    ]),
}

# The first column of each shop table is its key.
PRIMARY_KEY = {name: DECLARED[name].fields[0].name for name in SHOP_TABLES}

# Declared maximum lengths of bounded text columns.
MAX_LENGTH = {
    "shop_users": {"username": 50, "email": 100},
    "shop_products": {"name": 255},
    "shop_orders": {"status": 20},
}

# Columns that must be strictly positive when present.
POSITIVE = {
    "shop_products": ("price",),
    "shop_order_items": ("quantity", "unit_price"),
}

# (child table, child column, parent table): the declared references.
FOREIGN_KEYS = (
    ("shop_orders", "user_id", "shop_users"),
    ("shop_order_items", "order_id", "shop_orders"),
    ("shop_order_items", "product_id", "shop_products"),
)

# Column defaults applied to omitted fields on insert.
DEFAULT_STATUS = "pending"
DEFAULT_CITY = "Unknown"
