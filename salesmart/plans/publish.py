"""Sales and reports in the shapes that other systems take: one wide table, and key-value records."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lookups import attach_dimension
from salesmart.plans.marts import all_marts
from salesmart.session import output_dir
from salesmart.sources.tables import Tables, parquet_store, table_path

WIDE_COLUMNS = [
    "sale_id", "source_id", "sale_date", "sale_year", "quantity", "total_price",
    "product_id", "product_name", "category", "supplier_name", "supplier_country",
    "store_id", "store_name", "store_city", "store_country",
    "customer_id", "customer_first_name", "customer_last_name", "customer_country",
    "seller_id", "seller_first_name", "seller_last_name", "seller_country",
]


def wide_sales(t: Tables) -> DataFrame:
    """Every sale with the details that its keys name; they are NULL where a key on the way names nothing.

    Places and suppliers are joined to the small dimensions first, so each sale
    meets four tables only.
    """

    def located(dim: DataFrame, **parts: str) -> DataFrame:
        places = t.dim_location.select("location_id", *[F.col(part).alias(name) for name, part in parts.items()])
        return attach_dimension(dim, places, "location_id").drop("location_id")

    def person(dim: DataFrame, role: str) -> DataFrame:
        names = [F.col(n).alias(f"{role}_{n}") for n in ("first_name", "last_name")]
        return located(dim.select(f"{role}_id", *names, "location_id"), **{f"{role}_country": "country"})

    supplier = located(t.dim_supplier.select("supplier_id", "supplier_name", "location_id"), supplier_country="country")
    product = t.dim_product.select("product_id", "product_name", "category", "supplier_id")
    details = {
        "product_id": attach_dimension(product, supplier, "supplier_id").drop("supplier_id"),
        "store_id": located(t.dim_store.select("store_id", "store_name", "location_id"), store_city="city", store_country="country"),
        "customer_id": person(t.dim_customer, "customer"),
        "seller_id": person(t.dim_seller, "seller"),
    }
    sales = t.fact_sales.withColumn("sale_year", F.year("sale_date"))
    return reduce(lambda rows, key: attach_dimension(rows, details[key], key), details, sales).select(WIDE_COLUMNS)


def publish_wide_sales(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Store :func:`wide_sales` in ``folder`` with a part for each year, and return the stored table.

    A filter on ``sale_year`` reads the files of that year only. Undated sales
    have a part of their own. A rerun replaces the whole table.
    """
    rows, path = wide_sales(t), table_path(folder, "wide_sales")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("sale_year").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(WIDE_COLUMNS)


#: The columns that identify a row of each mart, in order; all others are measures.
MART_KEYS = {
    "report_product": ["product_name", "category", "rating", "reviews"],
    "report_customer": ["first_name", "last_name", "country"],
    "report_time": ["sale_year", "sale_month"],
    "report_store": ["store_name", "city", "country"],
    "report_supplier": ["supplier_name", "supplier_country"],
    "report_quality": ["product_name", "rating", "reviews"],
}


def mart_records(marts: dict[str, DataFrame]) -> DataFrame:
    """One record for each measure of each mart row: ``mart_name``, ``record_key``, ``measure`` and ``value``."""

    def records(name: str, mart: DataFrame) -> DataFrame:
        keys = MART_KEYS[name]
        measures = F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in mart.columns if c not in keys
        ])
        key = F.array(*[F.col(c).cast("string") for c in keys]).alias("record_key")
        return mart.select(F.lit(name).alias("mart_name"), key, F.inline(measures))

    return reduce(DataFrame.unionByName, [records(name, mart) for name, mart in marts.items()])


def publish_mart_records(t: Tables, save: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Hand the records of all six marts to ``save``, which replaces those stored before and returns them.

    ``t`` has the warehouse tables as attributes, wherever they come from. ``save``
    can be :func:`salesmart.sources.tables.parquet_store` or write to a document
    or key-value store, under ``mart_name``, ``record_key`` and ``measure``, which
    never occur together twice.
    """
    return save("mart_records", mart_records(all_marts(t)))


def publish_wide_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_wide_sales(spark, Tables(spark, folder), output_dir(spark, "published", folder))


def publish_mart_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_mart_records(Tables(spark, folder), parquet_store(spark, output_dir(spark, "published", folder)))
