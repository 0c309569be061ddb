"""Keep the six marts up to date while loads of sales arrive.

For each load, the sums behind every mart row are stored once. A mart is the
total of these sums over all loads, so a new load costs one pass over its own
sales and one over the stored sums, never over the sales history. A load that
is applied again replaces its own sums and so counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from types import SimpleNamespace
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import marts
from salesmart.plans.publish import MART_KEYS
from salesmart.session import output_dir
from salesmart.sources.tables import Tables, parquet_store, table_path

SUMS = ["sales", "revenue", "priced", "units", "price_sum", "price_count"]

#: The measures of each mart, from its sums.
MEASURES: dict[str, dict[str, Callable[[Callable[[str], Column]], Column]]] = {
    "report_product": {"total_quantity": lambda c: c("units"), "total_revenue": lambda c: marts.money(c("revenue"))},
    "report_customer": {
        "total_spent": lambda c: marts.money(c("revenue")),
        "avg_check": lambda c: marts.mean(c("revenue"), c("priced")),
    },
    "report_time": {
        "total_revenue": lambda c: marts.money(c("revenue")),
        "avg_order_size": lambda c: marts.mean(c("revenue"), c("priced")),
    },
    "report_store": {
        "total_revenue": lambda c: marts.money(c("revenue")),
        "avg_check": lambda c: marts.mean(c("revenue"), c("priced")),
    },
    "report_supplier": {
        "total_revenue": lambda c: marts.money(c("revenue")),
        "avg_product_price": lambda c: marts.mean(c("price_sum"), c("price_count")),
    },
    "report_quality": {"total_sold": lambda c: c("units")},
}


def mart_sums(t) -> dict[str, DataFrame]:
    """The keys of each mart with the ``SUMS`` over the sales of ``t``, from which all measures follow."""
    fact = t.fact_sales
    products = marts.product_sales(fact, t.dim_product)
    rows = {
        "report_product": products,
        "report_customer": marts.customer_sales(fact, t.dim_customer, t.dim_location),
        "report_time": marts.monthly_sales(fact),
        "report_store": marts.store_sales(fact, t.dim_store, t.dim_location),
        "report_supplier": marts.supplier_sales(fact, t.dim_product, t.dim_supplier, t.dim_location),
        "report_quality": products,
    }

    def summed(name: str, df: DataFrame) -> DataFrame:
        priced = F.col("price").isNotNull() if name == "report_supplier" else F.lit(False)
        price = F.col("price") if name == "report_supplier" else F.lit(None).cast("decimal(18,2)")
        values = {
            **{c: F.col(f"_{c}") for c in ("sales", "revenue", "priced", "units")},
            "price_sum": F.when(priced, price * F.col("_sales")),
            "price_count": F.when(priced, F.col("_sales")),
        }
        return df.groupBy(*MART_KEYS[name]).agg(*[F.sum(values[c]).alias(c) for c in SUMS])

    return {name: summed(name, df) for name, df in rows.items()}


def refresh_marts(t, folder: str, load: str, save: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Add the sales of ``t``, known as ``load``, to the marts; returns what they changed.

    ``t`` has the warehouse tables as attributes, with only the load's sales in
    ``fact_sales``. The sums of all loads lie in ``folder``. ``save`` stores each
    refreshed mart under its name and returns it as stored; so it does with the
    changes, ``mart_changes``: for every measure of each mart row that has a sale
    of this load, ``sales_added`` and the value without and with them.
    """
    spark, changes = t.fact_sales.sparkSession, []
    for name, sums in mart_sums(t).items():
        keys, path = MART_KEYS[name], table_path(folder, f"sums_{name}")
        sums.write.mode("overwrite").parquet(f"{path}/load={quote(load, safe='')}")
        stored = spark.read.schema(sums.withColumn("load", F.lit("")).schema).parquet(path)
        own = F.col("load") == load
        rows = stored.groupBy(*keys).agg(
            *[F.sum(c).alias(f"new_{c}") for c in SUMS],
            *[F.sum(F.when(~own, F.col(c))).alias(f"old_{c}") for c in SUMS],
            F.sum(F.when(own, F.col("sales"))).alias("added"),
        )

        def measures(age: str) -> dict[str, Column]:
            return {measure: value(lambda c: F.col(f"{age}_{c}")) for measure, value in MEASURES[name].items()}

        old, new = measures("old"), measures("new")
        save(name, rows.select(*keys, *[value.alias(measure) for measure, value in new.items()]))
        values = F.array(*[
            F.struct(
                F.lit(measure).alias("measure"), F.col("added").alias("sales_added"),
                old[measure].cast("double").alias("old_value"), new[measure].cast("double").alias("new_value"),
            )
            for measure in new
        ])
        key = F.array(*[F.col(c).cast("string") for c in keys]).alias("record_key")
        changes.append(rows.where("added > 0").select(F.lit(name).alias("mart_name"), key, F.inline(values)))
    return save("mart_changes", reduce(DataFrame.unionByName, changes))


def latest_shards(fact: DataFrame) -> Column:
    """Whether a sale's shard number exceeds nine tenths of the highest one; sales without a source id don't count as late."""
    shard = F.floor(F.col("source_id") / 10000)
    last = fact.agg(F.max(shard)).first()[0]
    return F.coalesce(shard * 10 > F.lit(last) * 9, F.lit(False))


def refresh_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Marts of all but the latest tenth of the shards, then brought up to date with those."""
    t, target = Tables(spark, folder), output_dir(spark, "refreshed-marts", folder)
    dims = {name: getattr(t, name) for name in ("dim_product", "dim_customer", "dim_store", "dim_supplier", "dim_location")}
    late = latest_shards(t.fact_sales)
    for load, chosen in (("earlier", ~late), ("latest", late)):
        sales = SimpleNamespace(fact_sales=t.fact_sales.where(chosen), **dims)
        changes = refresh_marts(sales, target, load, parquet_store(spark, target))
    return changes
