"""One row for each real person behind the customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.staging import Staged
from salesmart.plans.customers import resolve_customers
from salesmart.plans.marts import money
from salesmart.session import output_dir
from salesmart.sources.tables import Tables, read_table, write_table


def _favourite(counted: DataFrame, value: str, name: str) -> DataFrame:
    """The most frequent ``value`` of each person, the lowest of equally frequent ones."""
    totals = counted.groupBy("person_id", value).agg(F.sum("n").alias("n"))
    return totals.groupBy("person_id").agg(F.min(F.struct(-F.col("n"), F.col(value).alias("value"))).alias("first")).select(
        "person_id", F.col("first.value").alias(name)
    )


def customer_profiles(persons: DataFrame, t) -> DataFrame:
    """Purchases, spend, pets and favourites of every person in ``persons``, those without sales too.

    ``persons`` is as :func:`resolve_customers` returns it. Sales are added up by
    customer record before they meet the persons, so that a person behind very
    many sales is no more work than one with few.
    """
    of = persons.select("customer_id", "person_id")
    fact = t.fact_sales.where("customer_id IS NOT NULL")
    sales = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("sale_date").alias("first"), F.max("sale_date").alias("last"), F.sum("total_price").alias("spent")
    )
    totals = sales.join(of, "customer_id").groupBy("person_id").agg(
        F.sum("n").alias("sales"), F.min("first").alias("first_sale"), F.max("last").alias("last_sale"), money(F.sum("spent")).alias("total_spent")
    )

    def bought(key: str) -> DataFrame:
        return fact.where(F.col(key).isNotNull()).groupBy("customer_id", key).agg(F.count(F.lit(1)).alias("n"))

    categories = t.dim_product.where("category IS NOT NULL").select("product_id", "category")
    category = bought("product_id").join(categories, "product_id").join(of, "customer_id")
    store = bought("store_id").join(t.dim_store.select("store_id"), "store_id", "left_semi").join(of, "customer_id")
    pets = t.dim_pet.where("pet_type IS NOT NULL").select("customer_id", "pet_type").distinct().join(of, "customer_id")
    details = [
        pets.groupBy("person_id").agg(F.array_sort(F.collect_set("pet_type")).alias("pet_types")),
        totals,
        _favourite(category, "category", "favourite_category"),
        _favourite(store, "store_id", "favourite_store_id"),
    ]
    rows = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("records"))
    for part in details:
        rows = rows.join(part, "person_id", "left")
    return rows.withColumns({
        "pet_types": F.coalesce("pet_types", F.array().cast("array<string>")), "sales": F.coalesce("sales", F.lit(0))
    })


def build_customer_profiles(spark: SparkSession, t, folder: str) -> DataFrame:
    """Store the profiles of all customers of ``t`` in ``folder``, replacing earlier ones, and return them."""
    stage = Staged(spark, "persons")
    write_table(customer_profiles(stage.write(resolve_customers(t.dim_customer)), t), folder, "customer_profiles")
    stage.drop(1)
    return read_table(spark, folder, "customer_profiles")


def customer_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_customer_profiles(spark, Tables(spark, folder), output_dir(spark, "profiles", folder))
