"""Approximate summaries stay within their stated bounds; schema checks catch drift."""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordercraft.plans import integrity

from .compare import sf_dir

COMPLETED = "lower(strip_accents(rtrim(status, ' '))) = 'completed'"


@pytest.fixture(scope="module")
def orders_path():
    return os.path.join(sf_dir("sf0.01"), "shop_orders.parquet")


def _within_rank(value, values, target, share=0.01):
    xs = sorted(values)
    tol = max(1, share * len(xs))
    return any(abs(i + 1 - target) <= tol for i, x in enumerate(xs) if x == value)


def test_schema_check_reports_drift_and_stops(spark, scratch):
    for name in ("shop_users", "shop_products", "shop_order_items"):
        src = os.path.join(sf_dir("sf0.001"), f"{name}.parquet")
        pq.write_table(pq.read_table(src), os.path.join(scratch, f"{name}.parquet"))
    orders = pq.read_table(os.path.join(sf_dir("sf0.001"), "shop_orders.parquet"))
    orders = orders.set_column(orders.schema.get_field_index("amount"), "amount",
                               orders.column("amount").cast(pa.float64()))
    orders = orders.append_column("note", pa.array([""] * orders.num_rows))
    pq.write_table(orders, os.path.join(scratch, "shop_orders.parquet"))
    bad = {(r.table_name, r.column_name): (r.expected_type, r.found_type) for r in
           integrity.check_table_schemas(spark, scratch).collect() if not r.matches}
    assert bad == {("shop_orders", "amount"): ("decimal(10,2)", "double"),
                   ("shop_orders", "note"): (None, "string")}
    with pytest.raises(integrity.SchemaMismatch):
        integrity.require_table_schemas(spark, scratch)
    assert integrity.check_table_schemas(spark, sf_dir("sf0.01")).filter("not matches").count() == 0
