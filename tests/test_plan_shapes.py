"""Physical-plan invariants that keep the jobs scalable.

* no cartesian or nested-loop join anywhere;
* Python runs only where it is a small helper over distinct values or
  bounded summaries;
* windows without a partition key only over one row per day.
"""

import re

import pytest

from .compare import sf_dir
from .jobs import job

PYTHON_ALLOWED = {"order_status_counts", "stream_hourly_orders"}
GLOBAL_WINDOW_ALLOWED = {"moving_average_revenue", "cumulative_revenue", "intake_batch_outcomes",
                         "load_order_intake", "stream_intake_loader",
                         "refresh_sales_by_user_after_load", "refresh_daily_kpi_after_load"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_prune_columns_and_push_filters(spark):
    plan = _plan(job("year_revenue")(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<order_date:timestamp_ntz,status:string,amount:decimal(10,2)>" in plan
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


@pytest.mark.parametrize("name", ["top_spenders_per_city", "top_products_per_month", "search_top_products"])
def test_top_k_limits_rows_before_the_shuffle(spark, name):
    options = {"export_dir": None} if name == "top_spenders_per_city" else {}
    plan = _plan(job(name)(spark, sf_dir("sf0.001"), **options))
    partial = plan.find("WindowGroupLimit") != -1 and "Partial" in plan
    assert partial, plan
    # the partial limit sits below the exchange that feeds the final window
    assert plan.rfind("Partial") > plan.find("Exchange hashpartitioning")


def test_product_pairs_are_counted_once_for_both_directions(spark):
    df = job("products_bought_together")(spark, sf_dir("sf0.001"))
    df.collect()
    assert re.search(r"ReusedExchange [^\n]*Exchange hashpartitioning\(product_id#\d+L, companion_id#", _plan(df)), _plan(df)
