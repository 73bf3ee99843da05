"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.silver import with_status

# A basket of more products is paired block by block, so that no task pairs all products of a heavy customer.
BLOCK_PRODUCTS = 500


def customer_baskets(silver: DataFrame) -> DataFrame:
    """``customer_id, product_id``: every different product that a customer has confirmed orders of."""
    return with_status(silver).where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()


def product_pairs(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """One row per two products that lie in a customer's basket together, with the customers of both and of each.

    ``lift`` is how much more often the two meet than by chance.
    """
    # Every product row knows into how many blocks its customer's basket is dealt.
    sizes = baskets.groupBy("customer_id").agg(F.ceil(F.count("product_id") / block_products).cast("int").alias("blocks"))
    dealt = baskets.join(sizes, "customer_id").withColumn("block", F.pmod(F.hash("product_id"), F.col("blocks")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("customer_id", F.col("block").alias("block_a"), every_block.alias("block_b"), F.col("product_id").alias("product_a"))
    second = dealt.select("customer_id", every_block.alias("block_a"), F.col("block").alias("block_b"), F.col("product_id").alias("product_b"))
    both = (first.join(second, ["customer_id", "block_a", "block_b"]).where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_both")))
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    everyone = baskets.agg(F.countDistinct("customer_id")).scalar()
    counted = (both.join(each.toDF("product_a", "customers_a"), "product_a").join(each.toDF("product_b", "customers_b"), "product_b")
               .withColumn("all_customers", everyone))
    lift = F.col("customers_both").cast("double") * F.col("all_customers") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return counted.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
