"""Approximate profiles for very large loads.

Distinct counts use theta sketches, which are exact for small counts, and
quantiles use mergeable summaries. Both are partial aggregates: a task builds
a small fixed-size sketch, and only sketches cross the shuffle, so a column
or key of any size costs the same memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import RAW_COLUMNS
from salesmart.operators.lookups import attach_dimension
from salesmart.sources.tables import Tables

# log2 of the values that a sketch keeps: counts up to 2^14 are exact, and
# beyond that the relative standard error is about 0.8%.
SKETCH_LG_K = 14

# Accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def distinct_estimate(value) -> Column:
    """Estimated number of distinct non-NULL values of a text or number column.

    The sketch ignores empty strings, so every value is prefixed with one
    character first; '' then counts as a value like any other.
    """
    col = F.col(value) if isinstance(value, str) else value
    marked = F.concat(F.lit("v"), col.cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(marked, SKETCH_LG_K))


def approx_distinct_customers_by_country(t: Tables) -> DataFrame:
    """Estimated distinct customer source ids per country (countries with at least one)."""
    located = attach_dimension(
        t.dim_customer.where(F.col("source_customer_id").isNotNull()),
        t.dim_location.select("location_id", "country"),
        "location_id",
    )
    return located.groupBy("country").agg(distinct_estimate("source_customer_id").alias("customers_approx"))


def approx_check_quantiles(t: Tables) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale totals per store."""
    per_store = (
        t.fact_sales.where(F.col("store_id").isNotNull() & F.col("total_price").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(
                F.col("total_price").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("_q"),
        )
    )
    return per_store.join(t.dim_store.select("store_id", "store_name"), "store_id").select(
        "store_id", "store_name", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_column_profile(t: Tables) -> DataFrame:
    """Per raw column: exact NULL count, estimated distinct values and rows.

    One pass fills a sketch for each column; the single row that results is
    then turned into a row for each column.
    """
    counted = t.raw_data.agg(
        F.count(F.lit(1)).alias("_rows"),
        *(F.struct(F.count(c).alias("n"), distinct_estimate(c).alias("d")).alias(c) for c in RAW_COLUMNS),
    )
    columns = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(c)["n"]).alias("null_count"),
            F.coalesce(F.col(c)["d"], F.lit(0)).alias("distinct_approx"),
            F.col("_rows").alias("row_count"),
        )
        for c in RAW_COLUMNS
    ]
    return counted.select(F.inline(F.array(*columns))).where("row_count > 0")


def _job(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Tables(spark, folder))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


approx_distinct_customers_by_country_job = _job(approx_distinct_customers_by_country)
approx_check_quantiles_job = _job(approx_check_quantiles)
approx_column_profile_job = _job(approx_column_profile)
