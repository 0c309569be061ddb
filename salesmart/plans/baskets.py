"""Which products the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.tables import Tables

#: Product names of one customer that a task pairs with all names of that customer.
NAMES_AT_ONCE = 500


def purchases(fact: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Each ``customer_id`` with the product names it bought, once for each.

    Sales are reduced to one row for each customer and product before they meet
    the dimensions. Sales whose customer or product isn't found, and products
    without a name, are left out.
    """
    names = product.where("product_name IS NOT NULL").select("product_id", "product_name")
    bought = fact.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id")
    known = bought.distinct().join(customer.select("customer_id"), "customer_id", "left_semi")
    return known.join(names, "product_id").select("customer_id", "product_name").distinct()


def name_pairs(bought: DataFrame) -> DataFrame:
    """``product_a``, ``product_b`` (in this order) and ``customers_both`` for all names that share a customer.

    The names of a customer with very many of them are dealt into parts. Each
    part is paired with all names in a task of its own.
    """
    sizes = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / NAMES_AT_ONCE).alias("parts"))
    sized = bought.join(sizes, "customer_id")
    part = F.pmod(F.xxhash64("product_name"), F.col("parts")).alias("part")
    left = sized.select("customer_id", part, F.col("product_name").alias("product_a"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    right = sized.select("customer_id", every, F.col("product_name").alias("product_b"))
    pairs = left.join(right, ["customer_id", "part"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_both"))


def products_bought_together(fact: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Pairs of product names with their buyers: ``customers_a``, ``customers_b``, ``customers_both`` and ``lift``.

    A lift above 1 means that the two are bought together more often than by
    chance. Repeated sales and quantities change nothing.
    """
    bought = purchases(fact, customer, product)
    buyers = bought.select("customer_id").distinct().count()
    each = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
    first, second = each.toDF("product_a", "customers_a"), each.toDF("product_b", "customers_b")
    counted = name_pairs(bought).join(first, "product_a").join(second, "product_b")
    both = F.col("customers_both").cast("double") * buyers
    lift = both / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return counted.select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return products_bought_together(t.fact_sales, t.dim_customer, t.dim_product)
