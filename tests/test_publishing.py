"""Reporting views and CSV exports: registered names and exact round trips."""

import glob
import os

from ordercraft.plans import reports
from ordercraft.sources.tables import Shop

from .compare import rows_of, sf_dir


def test_daily_kpi_view_and_csv_round_trip(spark, scratch):
    out = os.path.join(scratch, "kpi_csv")
    published = reports.run_daily_sales_kpi(spark, sf_dir("sf0.01"), export_dir=out)
    assert rows_of(spark.table("v_sales_kpi_summary")) == rows_of(published)
    back = spark.read.schema(published.schema).option("header", True).option("nullValue", "NULL") \
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(out)
    assert rows_of(back) == rows_of(published)
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/part-*.csv")))
    assert text.startswith("report_date,total_daily_orders,total_revenue,average_order_value")
    assert "\nNULL," in text  # the NULL-date row is written with a literal NULL


def test_repeat_purchases_csv_keeps_nulls_and_times(spark, scratch):
    out = os.path.join(scratch, "repeat_csv")
    df = reports.run_repeat_purchases(spark, sf_dir("sf0.001"), export_dir=out)
    back = spark.read.schema(df.schema).option("header", True).option("nullValue", "NULL") \
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(out)
    assert rows_of(back) == rows_of(df)


def test_views_of_sales_and_top_products(spark):
    root = sf_dir("sf0.001")
    reports.run_sales_by_user(spark, root)
    reports.run_top_products(spark, root)
    assert spark.table("v_user_spending").count() == Shop(spark, root).users.count()
    assert spark.table("v_top_products").columns == [
        "product_id", "name", "price", "total_quantity_sold", "total_revenue"]


def test_year_predicate_forms_agree_on_tables(spark):
    orders = Shop(spark, sf_dir("sf0.01")).orders
    for year in (2023, 2024, 2025, 2026):
        assert rows_of(reports.year_revenue(orders, year, "range")) == \
            rows_of(reports.year_revenue(orders, year, "year"))
