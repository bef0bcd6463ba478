"""Rows of a best-selling product are spread over tasks, with the rows of a plain join."""

import pytest
from pyspark.sql import functions as F

from ordercraft.operators.integrity import check_foreign_key
from ordercraft.operators.sketches import heavy_hitters
from ordercraft.operators.spread import frequent_keys, join_spread
from ordercraft.plans.cleaning import _without_orphans
from ordercraft.plans.reports import order_item_details

from .compare import rows_of
from .fixtures import D, items, orders, products, users


@pytest.fixture()
def sold(spark):
    """Lines of which most name product 1, and some no product."""
    return spark.range(2_000).select(F.col("id").alias("line"), F.expr(
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 4 > 0 THEN 1 ELSE id END").alias("product"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_spread_join_equals_the_plain_join(spark, sold, how):
    known = spark.createDataFrame([(1, "a"), (1, "b"), (8, "c"), (None, "d")], "product long, name string")
    frequent = frequent_keys(sold, "product")
    assert frequent == [1]
    assert rows_of(join_spread(sold, known, "product", "line", frequent, how)) == rows_of(sold.join(known, "product", how))


def test_frequent_keys_of_several_columns_take_one_pass(spark, sold):
    both = sold.withColumn("shop", F.expr("CASE WHEN line % 3 = 0 THEN 7 WHEN line % 3 = 1 THEN 8 END"))
    found = frequent_keys(both, ["product", "shop"])
    assert (found["product"], sorted(found["shop"])) == ([1], [7, 8])
    plan = heavy_hitters(both, ["product", "shop"], 0.01, 0.005)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 1
    assert frequent_keys(both.limit(0), ["product", "shop"]) == {"product": [], "shop": []}


def test_lines_of_one_missing_product_are_spread(spark, sold):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        known = spark.createDataFrame([(8,)], "id long")
        found = check_foreign_key(sold.where("product = 1"), "lines", "line", "product", known, "id")
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == sold.where("product = 1").count() and max(tasks) < sum(tasks) / 2
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_line_listing_spreads_a_best_seller(spark):
    listed = order_item_details(items(spark, [(i, 1, 1, 1, D("1.00")) for i in range(9)]),
                                orders(spark, [(1, 1, None, None, None)]), users(spark, [(1, "Ann", "a", None, None)]),
                                products(spark, [(1, "p", D("1.00"), None)]))
    assert "_part" in listed._jdf.queryExecution().optimizedPlan().toString() and listed.count() == 9


def test_loading_spreads_a_best_sellers_lines(spark):
    lines = items(spark, [(i, 1, 1, 1, D("1.00")) for i in range(9)]).withColumn("reason", F.lit(None).cast("string"))
    judged = {"shop_orders": spark.createDataFrame([(1, None)], "order_id long, reason string"),
              "shop_products": spark.createDataFrame([(1, "rule")], "product_id long, reason string")}
    found = _without_orphans(lines, "shop_order_items", lines, judged)
    assert "_part" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r["reason"] for r in found.collect()] == ["parent"] * 9
