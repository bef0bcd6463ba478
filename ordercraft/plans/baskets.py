"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import Shop

COMPANIONS = 5
# An order with more products than this is paired in slices, in as many tasks.
SLICE = 200


def _pairs(baskets: DataFrame) -> DataFrame:
    """Each pair of an order's products once, the smaller id first.

    Both ids are exploded, so Spark knows that neither is NULL.  Else it would filter
    them in one direction only, and count all pairs again for the other.
    """
    firsts = baskets.select("products", "_from", F.posexplode(F.slice("products", F.col("_from"), SLICE))
                            .alias("_at", "product_id"))
    return firsts.select("product_id", F.explode(
        F.slice("products", F.col("_from") + F.col("_at") + 1, F.size("products"))).alias("companion_id"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """The products found most often in the same orders as each product, with their lift.

    Lift compares the shared orders with what chance would give.  Pairs are counted
    before they are shuffled, and mirrored only after that: both directions read the
    same shuffle, each in its own tasks, which so sort every pair once.
    """
    baskets = (items.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
               .drop("order_id"))
    usual = baskets.where(F.size("products").between(2, SLICE)).withColumn("_from", F.lit(1))
    large = (baskets.where(F.size("products") > SLICE)
             .withColumn("_from", F.explode(F.sequence(F.lit(1), F.size("products"), F.lit(SLICE))))
             .repartition("_from", F.hash("products")))
    pairs = (_pairs(usual).union(_pairs(large)).groupBy("product_id", "companion_id")
             .agg(F.count(F.lit(1)).alias("orders")))
    both = pairs.unionByName(pairs.select(F.col("companion_id").alias("product_id"),
                                          F.col("product_id").alias("companion_id"), "orders"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "companion_id")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= COMPANIONS)
    holding = (baskets.select(F.explode("products").alias("product_id")).groupBy("product_id")
               .agg(F.count(F.lit(1)).alias("_orders")))
    everything = items.agg(F.countDistinct("order_id")).scalar()
    expected = F.col("_orders") * F.col("_companion_orders")
    return (top.join(holding, "product_id")
            .join(holding.select(F.col("product_id").alias("companion_id"),
                                 F.col("_orders").alias("_companion_orders")), "companion_id")
            .select("product_id", "rank", "companion_id", "orders",
                    (F.col("orders") * everything / expected).alias("lift")))


def run_products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(Shop(spark, root).items)
