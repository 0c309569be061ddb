"""Who customers are: persons behind several records, and how their details changed over time.

Customer ids hold only within one shard, so one person has many of them, and a
source id can have several versions of its details.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.rules import date_rule, integer_rule, source_key
from salesmart.operators.components import connected_components, links_by_key
from salesmart.sources.tables import Tables


def email_key(email: Column) -> Column:
    """An email without white space around it and in lower case; NULL for a blank one."""
    return F.nullif(F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def resolve_customers(customer: DataFrame) -> DataFrame:
    """``customer_id``, the ``person_id`` of each record and how many ``records`` that person has.

    Records belong together if they share a source id or an email, directly or
    through other records; the lowest customer id names the person. Blank
    emails and missing source ids connect nothing.
    """
    rows = customer.select("customer_id", "source_customer_id", email_key(F.col("email")).alias("email"))
    edges = links_by_key(rows, "customer_id", "source_customer_id").unionByName(
        links_by_key(rows, "customer_id", "email")
    )
    groups = connected_components(edges)
    persons = rows.join(groups, rows["customer_id"] == groups["node"], "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id")
    )
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "records")


def dated_versions(rows: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Periods in which the attributes of a key didn't change: ``valid_from``, ``valid_to`` and their ``sales``.

    ``rows`` has ``key``, ``sale_date`` (neither NULL), ``id`` and the
    attributes. The row with the highest id decides a day, then the highest
    attributes in order, NULL lowest. A period ends where the next one starts;
    the last has no end. Rows are first reduced to one for each day, so a key
    with very many sales is no more work than its number of days.
    """
    days = rows.groupBy(key, "sale_date").agg(
        F.max(F.struct("id", F.struct(*attributes).alias("values"))).alias("row"), F.count(F.lit(1)).alias("sales")
    )
    days = days.select(key, "sale_date", F.col("row.values").alias("values"), "sales")
    by_day = Window.partitionBy(key).orderBy("sale_date")
    starts = F.lag("values").over(by_day).isNull() | ~F.lag("values").over(by_day).eqNullSafe(F.col("values"))
    numbered = days.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(by_day))
    periods = numbered.groupBy(key, "period").agg(
        F.min("sale_date").alias("valid_from"), F.first("values").alias("values"), F.sum("sales").alias("sales")
    )
    until = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return periods.withColumn("valid_to", until).select(key, "valid_from", "valid_to", "values.*", "sales")


def customer_history(raw: DataFrame) -> DataFrame:
    """The dated versions of every customer of the raw sales; undated sales and those without a customer are left out."""
    rows = raw.select(
        "id",
        source_key("file_num", integer_rule("sale_customer_id")).alias("source_customer_id"),
        date_rule("sale_date").alias("sale_date"),
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        integer_rule("customer_age").alias("age"),
        F.col("customer_email").alias("email"),
        F.nullif("customer_country", F.lit("")).alias("country"),
        F.nullif("customer_postal_code", F.lit("")).alias("postal_code"),
    ).where("source_customer_id IS NOT NULL AND sale_date IS NOT NULL")
    return dated_versions(
        rows, "source_customer_id", ["first_name", "last_name", "age", "email", "country", "postal_code"]
    )


def resolve_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return resolve_customers(Tables(spark, folder).dim_customer)


def customer_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_history(Tables(spark, folder).raw_data)
