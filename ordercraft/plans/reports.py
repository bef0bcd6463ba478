"""Sales reports over users, orders and order lines.

Design rules used throughout:

* Facts are aggregated on integer keys before they meet a dimension, so the
  join input is one row per user/product/day, and a hot buyer or product is
  absorbed by the map-side partial aggregate instead of one reducer.
* Dimension joins are left to adaptive execution: it broadcasts a side only
  after measuring it below the threshold and splits skewed partitions.
* Windows run on aggregated rows only (days, months, per-city users), never on
  raw orders; per-user sequences use the skew-safe operators in
  ``operators.sequence``.
* "Completed" is the collated status test, and money means are exact decimal
  sums divided by counts, rounded half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date, day_of, ntz
from ..functions.money import line_amount, mean_half_up
from ..functions.text import collated, is_completed
from ..operators.ranking import top_dense_rank
from ..operators.sequence import group_ranks, with_previous
from ..operators.spelling import spelling_groups
from ..operators.spread import frequent_keys, join_spread
from ..session import new_workspace, shared_dir
from ..sources.export import export_csv
from ..sources.tables import Shop

DEC20 = T.DecimalType(20, 2)


def completed_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_completed("status"))


# ---------------------------------------------------------------- listings

def orders_with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order with its buyer's username, newest first."""
    return (orders.join(users.select("user_id", "username"), "user_id")
            .select("order_id", "username", "order_date", "status", "amount")
            .orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id")))


def order_item_details(items: DataFrame, orders: DataFrame, users: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Every order line with buyer, product name and exact subtotal."""
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price")
    # Orders get their buyer first, so the many lines are never dealt by buyer.
    heads = orders.select("order_id", "user_id").join(users.select("user_id", "username"), "user_id")
    names = products.select("product_id", F.col("name").alias("product_name"))
    # A best-seller's lines are spread over tasks, not sorted in one.
    return (join_spread(lines, names, "product_id", "order_item_id", frequent_keys(items, "product_id"))
            .join(heads, "order_id")
            .select("order_id", "username", "product_name", "quantity", "unit_price",
                    line_amount().alias("subtotal"), "order_item_id")
            .orderBy(F.col("order_id").desc(), F.col("order_item_id"))
            .drop("order_item_id"))


# ---------------------------------------------------------------- per user / product

def sales_by_user(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders and spend per user over all statuses; 0 / 0.00 for none."""
    per_user = orders.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("amount").alias("total_spent"))
    return (users.select("user_id", "username")
            .join(per_user, "user_id", "left")
            .select("user_id", "username",
                    F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
                    F.coalesce("total_spent", F.lit(0).cast(DEC20)).alias("total_spent"))
            .orderBy(F.col("total_spent").desc(), F.col("user_id")))


def product_sales(items: DataFrame) -> DataFrame:
    """Units and exact line revenue per product_id, all statuses."""
    return items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum(line_amount()).alias("total_revenue"))


def top_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Every sold catalog product by revenue; unsold products are absent."""
    return (products.select("product_id", "name", "price")
            .join(product_sales(items), "product_id")
            .orderBy(F.col("total_revenue").desc(), F.col("product_id")))


def integrity_counts(users: DataFrame, products: DataFrame, orders: DataFrame,
                     items: DataFrame) -> DataFrame:
    """Six (metric, count) rows: table sizes and distinct references."""
    u = users.agg(F.count(F.lit(1)).alias("n")).selectExpr(
        "stack(1, 'Total Users', n) as (metric, count)")
    p = products.agg(F.count(F.lit(1)).alias("n")).selectExpr(
        "stack(1, 'Total Products', n) as (metric, count)")
    o = orders.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("d")).selectExpr(
        "stack(2, 'Total Orders', n, 'Orders with Users', d) as (metric, count)")
    i = items.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("d")).selectExpr(
        "stack(2, 'Total Order Items', n, 'Order Items with Products', d) as (metric, count)")
    return u.unionByName(p).unionByName(o).unionByName(i)


def completed_spend_by_user(orders: DataFrame) -> DataFrame:
    """(user_id, total_spent) over completed orders; NULL when all amounts are NULL."""
    return completed_orders(orders).groupBy("user_id").agg(F.sum("amount").alias("total_spent"))


def top_spenders_per_city(users: DataFrame, orders: DataFrame, k: int = 2) -> DataFrame:
    """Users holding the k highest completed-spend levels of their city, ties kept."""
    spend = completed_spend_by_user(orders).join(
        users.select("user_id", "username", "city"), "user_id")
    ranked = top_dense_rank(spend, [collated("city")], [F.col("total_spent").desc_nulls_last()],
                            k, "spend_rank")
    return (ranked.select("city", "username", "total_spent", "spend_rank")
            .orderBy("city", "spend_rank", "username"))


# ---------------------------------------------------------------- time series

def year_revenue(orders: DataFrame, year: int = 2026, form: str = "range") -> DataFrame:
    """Count and revenue of one calendar year's completed orders.

    ``form='range'`` uses a half-open timestamp range, which Parquet can push
    down; ``form='year'`` applies ``year()`` to the column.  Both are equal.
    """
    if form == "range":
        in_year = (F.col("order_date") >= ntz(dt.date(year, 1, 1))) & \
                  (F.col("order_date") < ntz(dt.date(year + 1, 1, 1)))
    elif form == "year":
        in_year = F.year("order_date") == F.lit(year)
    else:
        raise ValueError(f"unknown form {form!r}")
    return (completed_orders(orders).filter(in_year)
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("amount").alias("total_revenue")))


def daily_sales_kpi(orders: DataFrame) -> DataFrame:
    """Per calendar day: completed orders, revenue and exact mean order value."""
    daily = completed_orders(orders).groupBy(day_of("order_date").alias("report_date")).agg(
        F.count(F.lit(1)).alias("total_daily_orders"),
        F.sum("amount").alias("total_revenue"),
        F.count("amount").alias("_amounts"))
    return (daily.select("report_date", "total_daily_orders", "total_revenue",
                         mean_half_up(F.col("total_revenue"), F.col("_amounts"))
                         .alias("average_order_value"))
            .orderBy(F.col("report_date").asc_nulls_first()))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """(report_date, daily_revenue) over completed orders; NULL dates form one row."""
    return completed_orders(orders).groupBy(day_of("order_date").alias("report_date")).agg(
        F.sum("amount").alias("daily_revenue"))


def moving_average_revenue(orders: DataFrame, rows: int = 7) -> DataFrame:
    """Daily revenue with its mean over this and the preceding rows-1 sales days.

    The window is unpartitioned but runs over one row per sales day.
    """
    frame = Window.orderBy(F.col("report_date").asc_nulls_first()).rowsBetween(-(rows - 1), 0)
    daily = daily_revenue(orders)
    return (daily.select(
        "report_date", "daily_revenue",
        mean_half_up(F.sum("daily_revenue").over(frame), F.count("daily_revenue").over(frame),
                     precision=24).alias(f"moving_avg_{rows}day"))
        .orderBy(F.col("report_date").asc_nulls_first()))


def year_over_year(orders: DataFrame) -> DataFrame:
    """Per month number: revenue of its latest and second-latest years with data."""
    monthly = completed_orders(orders).groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("amount").alias("monthly_revenue"))
    by_year = Window.partitionBy("month").orderBy(F.col("year").desc_nulls_last())
    ranked = monthly.withColumn("year_rank", F.row_number().over(by_year))
    pivot = ranked.groupBy("month").agg(
        F.max(F.when(F.col("year_rank") == 1, F.col("monthly_revenue"))).alias("current_year"),
        F.max(F.when(F.col("year_rank") == 2, F.col("monthly_revenue"))).alias("previous_year"))
    return (pivot.withColumn("revenue_growth", F.col("current_year") - F.col("previous_year"))
            .orderBy(F.col("month").asc_nulls_first()))


def cumulative_revenue(orders: DataFrame, since="2026-01-01") -> DataFrame:
    """Daily completed revenue from ``since`` with its running total (no reset)."""
    recent = orders.filter(F.col("order_date") >= ntz(as_date(since)))
    daily = completed_orders(recent).groupBy(day_of("order_date").alias("report_date")).agg(
        F.sum("amount").alias("daily_revenue"))
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.withColumn("cumulative_revenue", F.sum("daily_revenue").over(running))
            .orderBy("report_date"))


# ---------------------------------------------------------------- distributions

def city_user_spend(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed spend per (city, username) pair, both compared under the collation.

    Each pair shows the binary-smallest stored spelling of city and username.
    """
    spend = completed_spend_by_user(orders).join(
        users.select("user_id", "username", "city"), "user_id")
    return spend.groupBy(collated("city").alias("_city_key"),
                         collated("username").alias("_user_key")).agg(
        F.min("city").alias("city"), F.min("username").alias("username"),
        F.sum("total_spent").alias("total_spent"))


def spend_percentiles(users: DataFrame, orders: DataFrame, buckets: int = 4) -> DataFrame:
    """Percent rank and quartile of completed spend within each city."""
    pairs = city_user_spend(users, orders).drop("_user_key")
    ranked = group_ranks(
        pairs, group_cols=["_city_key"],
        order_cols=[F.col("total_spent").asc_nulls_first(), F.col("username").asc_nulls_first()],
        tie_cols=["total_spent"], buckets=buckets)
    return (ranked.select("city", "username", "total_spent",
                          F.col("percent_rank").alias("percentile_rank"),
                          F.col("ntile").alias("quartile"))
            .orderBy(F.col("city").asc_nulls_first(), F.col("total_spent").desc_nulls_last(),
                     F.col("username").asc_nulls_first()))


def _completed_sequence(orders: DataFrame) -> DataFrame:
    return completed_orders(orders).select("user_id", "order_id", "order_date", "amount")


def repeat_purchases(orders: DataFrame) -> DataFrame:
    """Each user's completed orders after the first, against the previous remaining one.

    The user's first order is removed before the comparison, so the second
    order has no predecessor; this is the shop's established repeat-purchase
    report.  ``repeat_purchases_all_gaps`` compares every order with the one
    just before it.
    """
    seq = _completed_sequence(orders)
    order = [F.col("order_date").asc_nulls_first(), F.col("order_id")]
    linked = with_previous(seq, ["user_id"], order, ["order_date", "amount"], drop_first=True)
    return (linked.select(
        "user_id", "order_date", F.col("amount").alias("current_order_amount"),
        F.col("prev_amount").alias("previous_order_amount"),
        F.col("prev_order_date").alias("previous_order_date"),
        F.datediff("order_date", "prev_order_date").alias("days_since_last_order"),
        "order_id")
        .orderBy("user_id", F.col("order_date").asc_nulls_first(), "order_id")
        .drop("order_id"))


def repeat_purchases_all_gaps(orders: DataFrame) -> DataFrame:
    """Every completed order after a user's first against the one just before it."""
    seq = _completed_sequence(orders)
    order = [F.col("order_date").asc_nulls_first(), F.col("order_id")]
    linked = with_previous(seq, ["user_id"], order, ["order_date", "amount"], drop_first=False)
    return (linked.filter(F.col("_has_prev"))
            .select("user_id", "order_date", F.col("amount").alias("current_order_amount"),
                    F.col("prev_amount").alias("previous_order_amount"),
                    F.col("prev_order_date").alias("previous_order_date"),
                    F.datediff("order_date", "prev_order_date").alias("days_since_last_order")))


def repeat_gap_histogram(orders: DataFrame) -> DataFrame:
    """How many repeat orders came a given number of calendar days after the previous."""
    seq = _completed_sequence(orders).filter(F.col("order_date").isNotNull())
    linked = with_previous(seq, ["user_id"], [F.col("order_date"), F.col("order_id")],
                           ["order_date"], drop_first=False)
    return (linked.filter(F.col("_has_prev"))
            .groupBy(F.datediff("order_date", "prev_order_date").alias("gap_days"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("gap_days"))


# ---------------------------------------------------------------- headline row

def summary_statistics(users: DataFrame, products: DataFrame, orders: DataFrame,
                       database_name: str = "shop") -> DataFrame:
    """One row of headline figures; each table is scanned once."""
    done = is_completed("status")
    cities = spelling_groups(users.select("city"), "city", "users")
    parts = [
        cities.agg(F.sum("users").alias("total_users"),
                   F.countDistinct("canonical").alias("total_cities")),
        products.agg(F.count(F.lit(1)).alias("total_products")),
        orders.agg(F.count(F.lit(1)).alias("total_orders"),
                   F.sum(F.when(done, F.col("amount"))).alias("total_revenue"),
                   F.count(F.when(done, F.col("amount"))).alias("_amounts")),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    one = combined.agg(*[F.max(c).alias(c) for c in
                         ("total_users", "total_products", "total_orders", "total_cities",
                          "total_revenue", "_amounts")])
    return one.select(
        F.lit(database_name).alias("database_name"),
        F.coalesce("total_users", F.lit(0)).alias("total_users"), "total_products",
        "total_orders", "total_cities", "total_revenue",
        mean_half_up(F.col("total_revenue"), F.col("_amounts")).alias("avg_order_value"))


# ---------------------------------------------------------------- entry points

AUTO = "auto"


def _export(spark: SparkSession, df: DataFrame, export_dir: str | None, name: str) -> DataFrame:
    """Export ``df`` as CSV and return it, computed once for both.

    ``AUTO`` picks a fresh folder under the shared folder; None exports nothing.
    """
    if export_dir is None:
        return df
    path = new_workspace(spark, f"{name}_csv") if export_dir == AUTO else export_dir
    shared_dir(spark)
    df = df.checkpoint(eager=True)  # keeps the report's row order
    export_csv(df, path)
    return df


def run_orders_with_users(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return orders_with_users(s.orders, s.users)


def run_order_item_details(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return order_item_details(s.items, s.orders, s.users, s.products)


def run_sales_by_user(spark: SparkSession, root: str, view: str = "v_user_spending") -> DataFrame:
    """Publish per-user sales as a reporting view and return the view."""
    s = Shop(spark, root)
    result = sales_by_user(s.users, s.orders)
    result.createOrReplaceTempView(view)
    return spark.table(view)


def run_top_products(spark: SparkSession, root: str, view: str = "v_top_products",
                     export_dir: str | None = AUTO) -> DataFrame:
    """Publish the product ranking as a view and a CSV export; returns the view."""
    s = Shop(spark, root)
    result = _export(spark, top_products(s.products, s.items), export_dir, "top_products")
    result.createOrReplaceTempView(view)
    return spark.table(view)


def run_integrity_counts(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return integrity_counts(s.users, s.products, s.orders, s.items)


def run_top_spenders_per_city(spark: SparkSession, root: str, k: int = 2,
                              export_dir: str | None = AUTO) -> DataFrame:
    s = Shop(spark, root)
    return _export(spark, top_spenders_per_city(s.users, s.orders, k), export_dir, "top_spenders_per_city")


def run_year_revenue(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    return year_revenue(Shop(spark, root).orders, year)


def run_daily_sales_kpi(spark: SparkSession, root: str, view: str = "v_sales_kpi_summary",
                        export_dir: str | None = AUTO) -> DataFrame:
    """Publish the daily KPI as a view and a CSV export (NULL written as NULL); returns the view."""
    result = _export(spark, daily_sales_kpi(Shop(spark, root).orders), export_dir, "daily_sales_kpi")
    result.createOrReplaceTempView(view)
    return spark.table(view)


def run_moving_average_revenue(spark: SparkSession, root: str) -> DataFrame:
    return moving_average_revenue(Shop(spark, root).orders)


def run_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year(Shop(spark, root).orders)


def run_cumulative_revenue(spark: SparkSession, root: str, since="2026-01-01") -> DataFrame:
    return cumulative_revenue(Shop(spark, root).orders, since)


def run_spend_percentiles(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return spend_percentiles(s.users, s.orders)


def run_repeat_purchases(spark: SparkSession, root: str,
                         export_dir: str | None = AUTO) -> DataFrame:
    return _export(spark, repeat_purchases(Shop(spark, root).orders), export_dir, "repeat_purchases")


def run_repeat_purchases_all_gaps(spark: SparkSession, root: str) -> DataFrame:
    return repeat_purchases_all_gaps(Shop(spark, root).orders)


def run_repeat_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    return repeat_gap_histogram(Shop(spark, root).orders)


def run_summary_statistics(spark: SparkSession, root: str, database_name: str = "shop") -> DataFrame:
    s = Shop(spark, root)
    return summary_statistics(s.users, s.products, s.orders, database_name)
