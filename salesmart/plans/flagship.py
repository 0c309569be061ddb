"""End to end: the stores with the highest revenue, from raw sale records.

Only the location and store dimensions are built, and a fact with nothing but
its store. Each raw record is one sale there, however many versions of its
customer, seller or product exist, so revenue adds up to the raw totals.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.rules import decimal_rule, integer_rule
from salesmart.operators.lookups import dimension_key, spread_key
from salesmart.plans.reports import top_stores
from salesmart.plans.warehouse import build_dim_location, build_dim_store
from salesmart.sources.tables import Tables


def store_fact(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Store, quantity and total of every raw record."""
    sales = raw.select(
        spread_key("store_name", "file_num", "id").alias("_jk"),
        integer_rule("sale_quantity").alias("quantity"),
        decimal_rule("sale_total_price").alias("total_price"),
    )
    return sales.join(store.select(dimension_key("store_name").alias("_jk"), "store_id"), "_jk", "left").drop("_jk")


def top_stores_from_raw(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top ``k`` stores by revenue, modelled from ``folder``'s raw table."""
    raw = Tables(spark, folder).raw_data
    location = build_dim_location(raw)
    store = build_dim_store(raw, location)
    built = SimpleNamespace(fact_sales=store_fact(raw, store), dim_store=store, dim_location=location)
    return top_stores(built, k)
