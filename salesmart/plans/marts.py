"""The six report marts, published from the warehouse tables.

Every mart is an aggregate of the sales fact over descriptive labels of one
or more dimensions. The fact is first reduced to one row per foreign key
(partial sums and counts, combined inside each task before the shuffle);
only that reduced table is joined to the dimensions and regrouped by label.
The large join of the fact against a dimension therefore never happens, and
a key that holds a large share of the sales costs no more than any other.
Sums are carried through the two levels, never means.

Sales whose key does not resolve are left out by the inner joins, except in
``report_time``, which sees every sale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lookups import attach_dimension
from salesmart.schemas import MART_NAMES, MONEY_SUM
from salesmart.session import output_dir
from salesmart.sources.tables import Tables, parquet_store


def money(c) -> Column:
    """Money sum as decimal(28,2)."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY_SUM)


def mean(total, count) -> Column:
    """Exact sum divided by a count, as double; NULL when the count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, t.cast("double") / n.cast("double"))


def sales_per_key(fact: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: revenue, priced sales, units and sales count.

    NULL keys are dropped: they resolve to no dimension row.
    """
    return (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.sum("total_price").alias("_revenue"),
            F.count("total_price").alias("_priced"),
            F.sum("quantity").alias("_units"),
            F.count(F.lit(1)).alias("_sales"),
        )
    )


def product_sales(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per-product sales joined to the product attributes (inner)."""
    return sales_per_key(fact, "product_id").join(product, "product_id")


def customer_sales(fact: DataFrame, customer: DataFrame, location: DataFrame) -> DataFrame:
    """Per-customer sales with the customer's country (NULL when unlocated)."""
    countries = location.select("location_id", "country")
    return (
        sales_per_key(fact, "customer_id")
        .join(customer, "customer_id")
        .transform(attach_dimension, countries, "location_id")
    )


def store_sales(fact: DataFrame, store: DataFrame, location: DataFrame) -> DataFrame:
    """Per-store sales with the store's city and country."""
    places = location.select("location_id", "city", "country")
    return sales_per_key(fact, "store_id").join(store, "store_id").transform(attach_dimension, places, "location_id")


def supplier_sales(
    fact: DataFrame, product: DataFrame, supplier: DataFrame, location: DataFrame
) -> DataFrame:
    """Per-product sales of products whose supplier resolves, with supplier name and country."""
    countries = location.select("location_id", F.col("country").alias("supplier_country"))
    suppliers = attach_dimension(
        supplier.select("supplier_id", "supplier_name", "location_id"), countries, "location_id"
    )
    return (
        sales_per_key(fact, "product_id")
        .join(product.select("product_id", "price", "supplier_id"), "product_id")
        .join(suppliers.drop("location_id"), "supplier_id")
    )


def report_product(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Units and revenue per (product_name, category, rating, reviews)."""
    return (
        product_sales(fact, product)
        .groupBy("product_name", "category", "rating", "reviews")
        .agg(
            F.sum("_units").cast("long").alias("total_quantity"),
            money(F.sum("_revenue")).alias("total_revenue"),
        )
    )


def report_customer(fact: DataFrame, customer: DataFrame, location: DataFrame) -> DataFrame:
    """Total spent and mean sale per (first_name, last_name, country); namesakes merge."""
    return (
        customer_sales(fact, customer, location)
        .groupBy("first_name", "last_name", "country")
        .agg(F.sum("_revenue").alias("_revenue"), F.sum("_priced").alias("_priced"))
        .select(
            "first_name", "last_name", "country",
            money("_revenue").alias("total_spent"),
            mean("_revenue", "_priced").alias("avg_check"),
        )
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Per (sale_year, sale_month), undated sales in one NULL row."""
    return fact.groupBy(
        F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month")
    ).agg(
        F.sum("total_price").alias("_revenue"),
        F.count("total_price").alias("_priced"),
        F.sum("quantity").alias("_units"),
        F.count("quantity").alias("_counted"),
        F.count(F.lit(1)).alias("_sales"),
    )


def report_time(fact: DataFrame) -> DataFrame:
    """Revenue and mean sale per calendar (year, month) over every sale."""
    return monthly_sales(fact).select(
        "sale_year", "sale_month",
        money("_revenue").alias("total_revenue"),
        mean("_revenue", "_priced").alias("avg_order_size"),
    )


def report_store(fact: DataFrame, store: DataFrame, location: DataFrame) -> DataFrame:
    """Revenue and mean sale per (store_name, city, country)."""
    return (
        store_sales(fact, store, location)
        .groupBy("store_name", "city", "country")
        .agg(F.sum("_revenue").alias("_revenue"), F.sum("_priced").alias("_priced"))
        .select(
            "store_name", "city", "country",
            money("_revenue").alias("total_revenue"),
            mean("_revenue", "_priced").alias("avg_check"),
        )
    )


def report_supplier(
    fact: DataFrame, product: DataFrame, supplier: DataFrame, location: DataFrame
) -> DataFrame:
    """Revenue and sale-weighted mean product price per (supplier_name, supplier_country)."""
    priced = F.col("price").isNotNull()
    return (
        supplier_sales(fact, product, supplier, location)
        .groupBy("supplier_name", "supplier_country")
        .agg(
            F.sum("_revenue").alias("_revenue"),
            F.sum(F.when(priced, F.col("price") * F.col("_sales"))).alias("_price_sum"),
            F.sum(F.when(priced, F.col("_sales"))).alias("_price_n"),
        )
        .select(
            "supplier_name", "supplier_country",
            money("_revenue").alias("total_revenue"),
            mean("_price_sum", "_price_n").alias("avg_product_price"),
        )
    )


def report_quality(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Units sold per (product_name, rating, reviews)."""
    return (
        product_sales(fact, product)
        .groupBy("product_name", "rating", "reviews")
        .agg(F.sum("_units").cast("long").alias("total_sold"))
    )


def all_marts(t: Tables) -> dict[str, DataFrame]:
    """The six marts over the warehouse tables of ``t``."""
    fact = t.fact_sales
    return {
        "report_product": report_product(fact, t.dim_product),
        "report_customer": report_customer(fact, t.dim_customer, t.dim_location),
        "report_time": report_time(fact),
        "report_store": report_store(fact, t.dim_store, t.dim_location),
        "report_supplier": report_supplier(fact, t.dim_product, t.dim_supplier, t.dim_location),
        "report_quality": report_quality(fact, t.dim_product),
    }


def build_marts(t: Tables, save: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Store the six marts of a warehouse; return their row counts.

    ``t`` has the warehouse tables as attributes, wherever they come from.
    ``save`` stores a mart under a name and returns it as stored, such as
    :func:`salesmart.sources.tables.parquet_store` or a function that writes to
    a database.
    """
    marts = all_marts(t)
    counts = None
    for name in MART_NAMES:
        count = save(name, marts[name]).agg(F.count(F.lit(1)).alias("row_count"))
        count = count.select(F.lit(name).alias("mart_name"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts


def mart_reconciliation(t: Tables) -> DataFrame:
    """Sales, revenue and units each mart covers against the whole fact table."""
    fact = t.fact_sales

    def totals(scope: str, per_key: DataFrame) -> DataFrame:
        return per_key.agg(
            F.sum("_sales").alias("sales"),
            money(F.sum("_revenue")).alias("revenue"),
            F.sum("_units").cast("long").alias("units"),
        ).select(F.lit(scope).alias("scope"), "*")

    def resolved(key: str, parent: DataFrame) -> DataFrame:
        return sales_per_key(fact, key).join(parent.select(key), key, "left_semi")

    products = t.dim_product.select("product_id")
    supplied = (
        t.dim_product.select("product_id", "supplier_id")
        .join(t.dim_supplier.select("supplier_id"), "supplier_id", "left_semi")
        .select("product_id")
    )
    whole = fact.agg(
        F.count(F.lit(1)).alias("_sales"),
        F.sum("total_price").alias("_revenue"),
        F.sum("quantity").alias("_units"),
    )
    parts = [
        totals("fact", whole),
        totals("report_product", resolved("product_id", products)),
        totals("report_customer", resolved("customer_id", t.dim_customer)),
        totals("report_time", whole),
        totals("report_store", resolved("store_id", t.dim_store)),
        totals("report_supplier", resolved("product_id", supplied)),
        totals("report_quality", resolved("product_id", products)),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    fact_sales = whole.select(F.col("_sales").alias("_all"))
    return (
        result.join(F.broadcast(fact_sales))
        .select(
            "scope",
            F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
            "revenue",
            "units",
            (F.col("_all") - F.coalesce("sales", F.lit(0))).cast("long").alias("missing_sales"),
        )
    )


# Jobs over a folder holding the warehouse tables. Each mart job publishes
# its mart as its own table in the session's shared folder, replacing any
# earlier copy, and returns the published table.

def publish_mart(spark: SparkSession, folder: str, name: str, mart: DataFrame) -> DataFrame:
    """Write ``mart`` of the warehouse in ``folder`` as the table ``name`` and return it."""
    return parquet_store(spark, output_dir(spark, "marts", folder))(name, mart)


def report_product_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish_mart(spark, folder, "report_product", report_product(t.fact_sales, t.dim_product))


def report_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    mart = report_customer(t.fact_sales, t.dim_customer, t.dim_location)
    return publish_mart(spark, folder, "report_customer", mart)


def report_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_mart(spark, folder, "report_time", report_time(Tables(spark, folder).fact_sales))


def report_store_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish_mart(spark, folder, "report_store", report_store(t.fact_sales, t.dim_store, t.dim_location))


def report_supplier_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    mart = report_supplier(t.fact_sales, t.dim_product, t.dim_supplier, t.dim_location)
    return publish_mart(spark, folder, "report_supplier", mart)


def report_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return publish_mart(spark, folder, "report_quality", report_quality(t.fact_sales, t.dim_product))


def mart_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return mart_reconciliation(Tables(spark, folder))


def build_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marts of the warehouse in ``folder`` to the session's shared folder."""
    return build_marts(Tables(spark, folder), parquet_store(spark, output_dir(spark, "marts", folder)))


# Reference queries (DuckDB) over the warehouse tables.

REPORT_PRODUCT_SQL = """
SELECT p.product_name, p.category, p.rating, p.reviews,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
  CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY ALL
"""

REPORT_CUSTOMER_SQL = """
SELECT c.first_name, c.last_name, l.country,
  CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_spent,
  CAST(sum(f.total_price) AS DOUBLE) / nullif(count(f.total_price), 0) AS avg_check
FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_location l ON l.location_id = c.location_id
GROUP BY ALL
"""

REPORT_TIME_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0) AS avg_order_size
FROM fact_sales GROUP BY ALL
"""

REPORT_STORE_SQL = """
SELECT s.store_name, l.city, l.country,
  CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(f.total_price) AS DOUBLE) / nullif(count(f.total_price), 0) AS avg_check
FROM fact_sales f JOIN dim_store s ON s.store_id = f.store_id
LEFT JOIN dim_location l ON l.location_id = s.location_id
GROUP BY ALL
"""

REPORT_SUPPLIER_SQL = """
SELECT su.supplier_name, l.country AS supplier_country,
  CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(p.price) AS DOUBLE) / nullif(count(p.price), 0) AS avg_product_price
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_supplier su ON su.supplier_id = p.supplier_id
LEFT JOIN dim_location l ON l.location_id = su.location_id
GROUP BY ALL
"""

REPORT_QUALITY_SQL = """
SELECT p.product_name, p.rating, p.reviews, CAST(sum(f.quantity) AS BIGINT) AS total_sold
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY ALL
"""

_RESOLVED = {
    "fact": "fact_sales f",
    "report_product": "fact_sales f WHERE f.product_id IN (SELECT product_id FROM dim_product)",
    "report_customer": "fact_sales f WHERE f.customer_id IN (SELECT customer_id FROM dim_customer)",
    "report_time": "fact_sales f",
    "report_store": "fact_sales f WHERE f.store_id IN (SELECT store_id FROM dim_store)",
    "report_supplier": (
        "fact_sales f WHERE f.product_id IN (SELECT p.product_id FROM dim_product p "
        "JOIN dim_supplier s ON s.supplier_id = p.supplier_id)"
    ),
    "report_quality": "fact_sales f WHERE f.product_id IN (SELECT product_id FROM dim_product)",
}

MART_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{scope}' AS scope, CAST(count(*) AS BIGINT) AS sales, "
    f"CAST(sum(f.total_price) AS DECIMAL(28,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units, "
    f"CAST((SELECT count(*) FROM fact_sales) - count(*) AS BIGINT) AS missing_sales FROM {src}"
    for scope, src in _RESOLVED.items()
)

# Reference query: row counts of the six published marts.
BUILD_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in [
        ("report_product", REPORT_PRODUCT_SQL),
        ("report_customer", REPORT_CUSTOMER_SQL),
        ("report_time", REPORT_TIME_SQL),
        ("report_store", REPORT_STORE_SQL),
        ("report_supplier", REPORT_SUPPLIER_SQL),
        ("report_quality", REPORT_QUALITY_SQL),
    ]
)
