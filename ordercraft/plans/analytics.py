"""Further sales and data-quality analyses over the shop tables.

Same rules as ``reports``: aggregate facts on integer keys first, join
dimensions afterwards, and merge collated spellings over distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_of, month_start
from ..functions.money import line_amount, mean_half_up
from ..functions.text import is_completed, status_key_of
from ..operators.ranking import top_dense_rank
from ..operators.sequence import with_previous
from ..operators.spelling import spelling_groups, with_canonical
from ..session import new_workspace
from ..sources.schemas import DECLARED
from ..sources.snapshots import write_snapshot
from ..sources.tables import Shop
from .reports import completed_orders


def _completed_per_user_and(orders: DataFrame, *keys) -> DataFrame:
    """Completed (rows, revenue) per user and extra keys, before any join."""
    return completed_orders(orders).groupBy("user_id", *keys).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))


def _by_canonical_city(per_user: DataFrame, users: DataFrame, *keys) -> DataFrame:
    """Sum per-user figures per collated city group and keys.

    Grouping runs on a binary key (the group's canonical spelling, found over
    distinct spellings only), so it stays a hash aggregate; each output row
    shows the smallest spelling among its own rows.
    """
    joined = per_user.join(users.select("user_id", "city"), "user_id")
    # the collated class of a spelling depends on the string alone, so the
    # group key comes from the users' distinct cities (a narrow scan)
    spellings = spelling_groups(users.select("city"), "city")
    keyed = with_canonical(joined, "city", spellings=spellings, out="_city_group")
    # hash aggregate on binary keys first; the string minimum then runs over
    # one row per (group, keys, spelling) only
    per_spelling = keyed.groupBy("_city_group", *keys, "city").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return per_spelling.groupBy("_city_group", *keys).agg(
        F.min("city").alias("city"),
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))


def monthly_revenue_by_city(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per (canonical city, year, month)."""
    per_user = _completed_per_user_and(
        orders, F.year("order_date").alias("year"), F.month("order_date").alias("month"))
    return (_by_canonical_city(per_user, users, "year", "month")
            .select("city", "year", "month", "orders", "revenue"))


def city_daily_kpi(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per (canonical city, day)."""
    per_user = _completed_per_user_and(orders, day_of("order_date").alias("report_date"))
    return (_by_canonical_city(per_user, users, "report_date")
            .select("city", "report_date", "orders", "revenue"))


def customer_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """One profile row per user: all orders, completed orders, spend, first/last dates."""
    done = is_completed("status")
    per_user = orders.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.when(done, F.lit(1))).alias("completed_orders"),
        F.sum(F.when(done, F.col("amount"))).alias("completed_spend"),
        F.min(F.when(done, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(done, F.col("order_date"))).alias("last_order_date"))
    return (users.select("user_id", "username", "city").join(per_user, "user_id", "left")
            .select("user_id", "username", "city",
                    F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
                    F.coalesce("completed_orders", F.lit(0).cast("bigint")).alias("completed_orders"),
                    F.coalesce("completed_spend", F.lit(0).cast("decimal(20,2)")).alias("completed_spend"),
                    "first_order_date", "last_order_date"))


def top_products_per_month(items: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """Products with the k highest line-revenue levels per calendar month, all statuses."""
    dates = orders.select("order_id", "order_date").filter(F.col("order_date").isNotNull()).distinct()
    monthly = (items.select("order_id", "product_id", "quantity", "unit_price")
               .join(dates, "order_id")
               .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                        "product_id")
               .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue")))
    return top_dense_rank(monthly, ["year", "month"], [F.col("revenue").desc()], k,
                          "revenue_rank")


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Active buyers per sign-up-month cohort and months since sign-up."""
    cohorts = (users.filter(F.col("created_at").isNotNull())
               .select("user_id", month_start("created_at").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (completed_orders(orders).filter(F.col("order_date").isNotNull())
              .select("user_id", month_start("order_date").alias("order_month")).distinct())
    offsets = (active.join(cohorts, "user_id")
               .withColumn("month_offset",
                           ((F.year("order_month") - F.year("cohort_month")) * 12
                            + F.month("order_month") - F.month("cohort_month")).cast("int"))
               .filter(F.col("month_offset") >= 0)
               .groupBy("cohort_month", "month_offset")
               # (user, order month) pairs are already distinct and a user has one
               # cohort, so counting rows counts distinct users
               .agg(F.count(F.lit(1)).alias("active_users")))
    return (offsets.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_users"))


def user_order_gaps_by_cohort(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Median days between users' consecutive completed orders, per sign-up month.

    Gaps are first counted per user and length, so the median works on counts.
    """
    dated = (completed_orders(orders).filter(F.col("order_date").isNotNull())
             .select("user_id", "order_id", "order_date"))
    linked = with_previous(dated, ["user_id"], ["order_date", "order_id"], ["order_date"])
    gaps = (linked.filter("_has_prev")
            .groupBy("user_id", F.datediff("order_date", "prev_order_date").alias("gap_days"))
            .agg(F.count(F.lit(1)).alias("gaps"), F.count_if(F.col("_pos") == 2).alias("first_gaps")))
    cohorts = (users.filter(F.col("created_at").isNotNull())
               .select("user_id", month_start("created_at").alias("cohort_month")))
    return (gaps.join(cohorts, "user_id").groupBy("cohort_month")
            .agg(F.sum("first_gaps").alias("users"), F.sum("gaps").alias("total"),
                 F.percentile("gap_days", F.lit(0.5), F.col("gaps")).alias("median_gap_days"))
            .select("cohort_month", "users", F.col("total").alias("gaps"), "median_gap_days"))


def revenue_by_product_and_city(items: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Units and line revenue of completed orders per product and buyer's city.

    Lines are summed per product and buyer before they meet the users, and per stored
    spelling before cities are compared.  A city shows its smallest spelling of all users.
    """
    def summed(df, *keys):
        return df.groupBy(*keys).agg(F.sum("units").alias("units"),
                                     F.sum("revenue").cast("decimal(31,2)").alias("revenue"))

    buyers = completed_orders(orders).select("order_id", "user_id").distinct()
    lines = items.select("order_id", "product_id", F.col("quantity").cast("bigint").alias("units"),
                         line_amount().alias("revenue"))
    per_buyer = summed(lines.join(buyers, "order_id"), "product_id", "user_id")
    per_spelling = summed(per_buyer.join(users.select("user_id", "city"), "user_id"), "product_id", "city")
    return summed(with_canonical(per_spelling, "city", spelling_groups(users.select("city"), "city")),
                  "product_id", "city")


def latest_order_per_user(orders: DataFrame) -> DataFrame:
    """Each buyer's most recent order (NULL dates earliest, then largest order_id).

    A max over a struct is a plain partial aggregate, so a hot buyer costs one
    running maximum per map task.
    """
    latest = orders.groupBy("user_id").agg(
        F.max(F.struct("order_date", "order_id", "status", "amount")).alias("o"))
    return latest.select("o.order_id", "user_id", "o.order_date", "o.status", "o.amount")


def first_order_after_signup(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from sign-up to the first dated completed order."""
    first = (completed_orders(orders).filter(F.col("order_date").isNotNull())
             .groupBy("user_id").agg(F.min("order_date").alias("first_order_date")))
    return (users.filter(F.col("created_at").isNotNull()).select("user_id", "created_at")
            .join(first, "user_id")
            .select("user_id", "created_at", "first_order_date",
                    F.datediff("first_order_date", "created_at").alias("days_to_first_order")))


def daily_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Exact distinct buyers and completed rows per dated day."""
    return (completed_orders(orders).filter(F.col("order_date").isNotNull())
            .groupBy(day_of("order_date").alias("report_date"))
            .agg(F.countDistinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("orders")))


def daily_median_order_value(orders: DataFrame) -> DataFrame:
    """Exact median completed amount per dated day (mean of the middle two if even).

    ``median`` keeps a value -> count map per day and merges maps map-side, so
    its state is bounded by the distinct amounts of a day, not its rows.
    """
    return (completed_orders(orders)
            .filter(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
            .groupBy(day_of("order_date").alias("report_date"))
            .agg(F.median("amount").cast("double").alias("median_amount")))


def city_spelling_variants(users: DataFrame) -> DataFrame:
    """Every stored city spelling with its canonical spelling and user counts."""
    groups = spelling_groups(users.select("city"), "city", "users")
    return (groups.filter(F.col("city").isNotNull())
            .select("city", "canonical", "users", F.col("group_users")))


def catalog_price_drift(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalog price against charged unit prices for each sold product.

    Lines are first reduced to (product, unit_price, lines), so the join with
    the catalog sees one row per distinct charged price.
    """
    prices = items.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    joined = prices.join(products.select("product_id", "price"), "product_id")
    off = F.col("price").isNull() | (F.col("unit_price") != F.col("price"))
    per = joined.groupBy("product_id", "price").agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("unit_price") * F.col("n").cast("decimal(20,0)")).alias("_total"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.sum(F.when(off, F.col("n")).otherwise(F.lit(0))).alias("lines_off_catalog"))
    return per.select("product_id", "price", "lines",
                      mean_half_up(F.col("_total"), F.col("lines")).alias("avg_unit_price"),
                      "min_unit_price", "max_unit_price",
                      F.col("lines_off_catalog").cast("bigint").alias("lines_off_catalog"))


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows over all five columns (NULL equal to NULL)."""
    return orders.dropDuplicates()


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Rows and amounts per status, spellings merged under the collation.

    Rows are first aggregated per raw status (a handful of values), and only
    those distinct spellings are normalised into ``status_key``.
    """
    raw = orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_rows"),
                                       F.sum("amount").alias("total_amount"))
    return (raw.withColumn("status_key", status_key_of("status"))
            .groupBy("status_key")
            .agg(F.sum("order_rows").alias("order_rows"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("total_amount")))


def order_amount_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored amount is NULL, has no lines, or differs from its line total."""
    totals = items.groupBy("order_id").agg(F.sum(line_amount()).alias("line_total"))
    heads = orders.select("order_id", "amount").distinct()
    joined = heads.join(totals, "order_id", "left")
    differs = (F.col("amount").isNull() | F.col("line_total").isNull()
               | (F.col("amount") != F.col("line_total")))
    return (joined.filter(differs)
            .select("order_id", "amount", "line_total",
                    (F.col("amount") - F.col("line_total")).alias("difference")))


def users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Users whose user_id appears on no order row.

    Order user_ids are reduced to distinct values first (a partial aggregate
    absorbs a hot buyer), so the anti-join's right side is one row per buyer.
    """
    buyers = orders.select("user_id").distinct()
    return (users.join(buyers, "user_id", "left_anti")
            .select("user_id", "username", "created_at", "city"))


def unsold_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalog products that appear on no order line (sold ids are made distinct first)."""
    sold = items.select("product_id").distinct()
    return (products.join(sold, "product_id", "left_anti")
            .select("product_id", "name", "price"))


def user_listing(users: DataFrame) -> DataFrame:
    """Every user row as stored, by user_id: the shop's user listing."""
    return users.orderBy("user_id")


def product_listing(products: DataFrame) -> DataFrame:
    """Every catalog row as stored, by product_id: the shop's product listing."""
    return products.orderBy("product_id")


# ---------------------------------------------------------------- entry points

def run_user_listing(spark: SparkSession, root: str) -> DataFrame:
    return user_listing(Shop(spark, root).users)


def run_product_listing(spark: SparkSession, root: str) -> DataFrame:
    return product_listing(Shop(spark, root).products)


def run_monthly_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return monthly_revenue_by_city(s.users, s.orders)


def run_city_daily_kpi(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return city_daily_kpi(s.users, s.orders)


def run_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return customer_summary(s.users, s.orders)


def run_top_products_per_month(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return top_products_per_month(s.items, s.orders)


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return cohort_retention(s.users, s.orders)


def run_latest_order_per_user(spark: SparkSession, root: str) -> DataFrame:
    return latest_order_per_user(Shop(spark, root).orders)


def run_first_order_after_signup(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return first_order_after_signup(s.users, s.orders)


def run_daily_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return daily_distinct_buyers(Shop(spark, root).orders)


def run_daily_median_order_value(spark: SparkSession, root: str) -> DataFrame:
    return daily_median_order_value(Shop(spark, root).orders)


def run_city_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return city_spelling_variants(Shop(spark, root).users)


def run_catalog_price_drift(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return catalog_price_drift(s.products, s.items)


def run_order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return order_status_counts(Shop(spark, root).orders)


def run_order_amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return order_amount_reconciliation(s.orders, s.items)


def run_users_without_orders(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return users_without_orders(s.users, s.orders)


def run_unsold_products(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return unsold_products(s.products, s.items)


def run_dedupe_orders(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Write the de-duplicated orders as a new snapshot and read it back."""
    target = base or new_workspace(spark, "dedupe_orders")
    path = write_snapshot(dedupe_orders(Shop(spark, root).orders), target, "shop_orders")
    return spark.read.schema(DECLARED["shop_orders"]).parquet(path)


def run_user_order_gaps_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return user_order_gaps_by_cohort(s.users, s.orders)


def run_revenue_by_product_and_city(spark: SparkSession, root: str) -> DataFrame:
    s = Shop(spark, root)
    return revenue_by_product_and_city(s.items, s.orders, s.users)
