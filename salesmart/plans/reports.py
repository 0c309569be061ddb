"""Report questions answered on top of the marts.

Rankings order on the measure (NULL last) and then on the grouping columns
(NULL first, text by code point), so every top-k is fully determined.
Shares over a bounded set of groups (countries, months) use a window over
those already-aggregated rows; shares over groups that grow with the data
take their total from a one-row aggregate joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lookups import attach_dimension
from salesmart.operators.ranking import top_k
from salesmart.plans.marts import (
    mean,
    money,
    monthly_sales,
    product_sales,
    report_customer,
    report_product,
    report_quality,
    report_store,
    report_supplier,
    report_time,
    sales_per_key,
    store_sales,
    supplier_sales,
)
from salesmart.sources.tables import Tables


def _asc(*cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def _with_share(df: DataFrame, value: str) -> DataFrame:
    """Add ``share``, value / total over all rows, as double; NULL when the total is 0 or NULL."""
    whole = df.select(F.sum(value)).scalar()
    return df.withColumn("share", F.when(whole != 0, F.col(value).cast("double") / whole.cast("double")))


def top_products(t: Tables, k: int = 10) -> DataFrame:
    """Best sellers by units per (product_name, category)."""
    per_name = (
        report_product(t.fact_sales, t.dim_product)
        .groupBy("product_name", "category")
        .agg(
            F.sum("total_quantity").cast("long").alias("total_quantity"),
            money(F.sum("total_revenue")).alias("total_revenue"),
        )
    )
    return top_k(
        per_name, [F.col("total_quantity").desc_nulls_last(), *_asc("product_name", "category")], k
    )


def category_revenue(t: Tables) -> DataFrame:
    """Revenue and units per product category."""
    return (
        product_sales(t.fact_sales, t.dim_product)
        .groupBy("category")
        .agg(
            money(F.sum("_revenue")).alias("total_revenue"),
            F.sum("_units").cast("long").alias("total_quantity"),
        )
    )


def product_ratings(t: Tables) -> DataFrame:
    """Mean rating and total reviews per sold (product_name, category), one vote per mart row."""
    return (
        report_product(t.fact_sales, t.dim_product)
        .groupBy("product_name", "category")
        .agg(
            mean(F.sum("rating"), F.count("rating")).alias("avg_rating"),
            F.sum("reviews").cast("long").alias("total_reviews"),
            F.count(F.lit(1)).alias("versions"),
        )
    )


def top_customers(t: Tables, k: int = 10) -> DataFrame:
    """Highest total spend per (first_name, last_name, country)."""
    mart = report_customer(t.fact_sales, t.dim_customer, t.dim_location).drop("avg_check")
    return top_k(
        mart,
        [F.col("total_spent").desc_nulls_last(), *_asc("first_name", "last_name", "country")],
        k,
    )


def customers_by_country(t: Tables) -> DataFrame:
    """Count and share of distinct customer source ids per country.

    An id listed under two countries counts in both, but once in the total.
    """
    located = attach_dimension(t.dim_customer, t.dim_location.select("location_id", "country"), "location_id")
    total = t.dim_customer.select(F.countDistinct("source_customer_id")).scalar()
    return located.groupBy("country").agg(F.countDistinct("source_customer_id").alias("customers")).withColumn(
        "share", F.when(total != 0, F.col("customers").cast("double") / total.cast("double"))
    )


def customer_avg_check(t: Tables) -> DataFrame:
    """Mean sale and number of sales per (first_name, last_name, country)."""
    from salesmart.plans.marts import customer_sales

    return (
        customer_sales(t.fact_sales, t.dim_customer, t.dim_location)
        .groupBy("first_name", "last_name", "country")
        .agg(
            F.sum("_revenue").alias("_revenue"),
            F.sum("_priced").alias("_priced"),
            F.sum("_sales").alias("sales"),
        )
        .select(
            "first_name", "last_name", "country",
            mean("_revenue", "_priced").alias("avg_check"),
            F.col("sales").cast("long").alias("sales"),
        )
    )


_LEVELS = {0: "month", 1: "year", 3: "total"}


def sales_trends(t: Tables) -> DataFrame:
    """Revenue per month, per year and overall; levels tell subtotals from NULL dates."""
    # Months first (combined inside each task), then the rollup over at most
    # one row per month, so the fact itself is never multiplied by the rollup.
    rolled = monthly_sales(t.fact_sales).rollup("sale_year", "sale_month").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_sales").cast("long").alias("sales"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("total")
    return rolled.select(
        level.alias("level"), "sale_year", "sale_month",
        money("_revenue").alias("total_revenue"), "sales",
    )


def _month_index(year: str = "sale_year", month: str = "sale_month"):
    return F.col(year) * 12 + F.col(month) - 1


def _change(current: str, previous: str):
    return F.when(
        F.col(previous) != 0, F.col(current).cast("double") / F.col(previous).cast("double") - 1
    )


def period_comparison(t: Tables) -> DataFrame:
    """Each month's revenue against the previous calendar month and the same month a year before.

    Months are matched by index (year * 12 + month), so a missing month is
    never bridged the way ``lag`` would bridge it.
    """
    monthly = (
        monthly_sales(t.fact_sales.where(F.col("sale_date").isNotNull()))
        .select("sale_year", "sale_month", money("_revenue").alias("total_revenue"))
        .withColumn("_m", _month_index())
    )
    prev_month = monthly.select(
        (F.col("_m") + 1).alias("_m"), F.col("total_revenue").alias("prev_month_revenue")
    )
    prev_year = monthly.select(
        (F.col("_m") + 12).alias("_m"), F.col("total_revenue").alias("prev_year_revenue")
    )
    return (
        monthly.join(prev_month, "_m", "left")
        .join(prev_year, "_m", "left")
        .select(
            "sale_year", "sale_month", "total_revenue", "prev_month_revenue", "prev_year_revenue",
            _change("total_revenue", "prev_month_revenue").alias("mom_change"),
            _change("total_revenue", "prev_year_revenue").alias("yoy_change"),
        )
    )


def monthly_order_size(t: Tables) -> DataFrame:
    """Mean sale amount and mean quantity per calendar month (undated sales in one row)."""
    return monthly_sales(t.fact_sales).select(
        "sale_year", "sale_month",
        mean("_revenue", "_priced").alias("avg_order_size"),
        mean("_units", "_counted").alias("avg_quantity"),
    )


def top_stores(t: Tables, k: int = 5) -> DataFrame:
    """Highest revenue per (store_name, city, country)."""
    mart = report_store(t.fact_sales, t.dim_store, t.dim_location).drop("avg_check")
    return top_k(
        mart, [F.col("total_revenue").desc_nulls_last(), *_asc("store_name", "city", "country")], k
    )


def sales_by_geography(t: Tables) -> DataFrame:
    """Store revenue per (country, city) with country subtotals and a grand total."""
    per_store = store_sales(t.fact_sales, t.dim_store, t.dim_location)
    rolled = per_store.rollup("country", "city").agg(
        F.sum("_revenue").alias("_revenue"),
        F.sum("_sales").alias("sales"),
        F.countDistinct("store_id").alias("stores"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(
        level.alias("level"), "country", "city",
        money("_revenue").alias("total_revenue"),
        F.col("sales").cast("long").alias("sales"),
        "stores",
    )


def store_avg_check(t: Tables) -> DataFrame:
    """Mean sale and number of sales per (store_name, city, country)."""
    return (
        store_sales(t.fact_sales, t.dim_store, t.dim_location)
        .groupBy("store_name", "city", "country")
        .agg(
            F.sum("_revenue").alias("_revenue"),
            F.sum("_priced").alias("_priced"),
            F.sum("_sales").alias("sales"),
        )
        .select(
            "store_name", "city", "country",
            mean("_revenue", "_priced").alias("avg_check"),
            F.col("sales").cast("long").alias("sales"),
        )
    )


def top_suppliers(t: Tables, k: int = 5) -> DataFrame:
    """Highest revenue per (supplier_name, supplier_country)."""
    mart = report_supplier(t.fact_sales, t.dim_product, t.dim_supplier, t.dim_location)
    return top_k(
        mart.drop("avg_product_price"),
        [F.col("total_revenue").desc_nulls_last(), *_asc("supplier_name", "supplier_country")],
        k,
    )


def supplier_avg_price(t: Tables) -> DataFrame:
    """Sale-weighted mean product price and distinct products sold per supplier."""
    priced = F.col("price").isNotNull()
    return (
        supplier_sales(t.fact_sales, t.dim_product, t.dim_supplier, t.dim_location)
        .groupBy("supplier_name", "supplier_country")
        .agg(
            F.sum(F.when(priced, F.col("price") * F.col("_sales"))).alias("_price_sum"),
            F.sum(F.when(priced, F.col("_sales"))).alias("_price_n"),
            F.countDistinct(F.when(priced, F.col("product_id"))).alias("products_sold"),
        )
        .select(
            "supplier_name", "supplier_country",
            mean("_price_sum", "_price_n").alias("avg_product_price"),
            "products_sold",
        )
    )


def sales_by_supplier_country(t: Tables) -> DataFrame:
    """Revenue per supplier country and its share of all supplier revenue."""
    per_country = (
        supplier_sales(t.fact_sales, t.dim_product, t.dim_supplier, t.dim_location)
        .groupBy("supplier_country")
        .agg(money(F.sum("_revenue")).alias("total_revenue"))
    )
    return _with_share(per_country.select("supplier_country", "total_revenue"), "total_revenue")


def rating_extremes(t: Tables) -> DataFrame:
    """Quality-mart rows at the highest and the lowest rating, all ties kept.

    The two extremes come from a one-row aggregate and are matched by an
    equi-join on the rating, so the mart is never gathered in one task.
    """
    quality = report_quality(t.fact_sales, t.dim_product)
    bounds = quality.agg(F.max("rating").alias("hi"), F.min("rating").alias("lo"))
    marks = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit("highest").alias("extreme"), F.col("hi").alias("rating")),
                F.struct(F.lit("lowest").alias("extreme"), F.col("lo").alias("rating")),
            )
        ).alias("m")
    ).select("m.extreme", "m.rating").where(F.col("rating").isNotNull())
    return quality.join(F.broadcast(marks), "rating").select(
        "extreme", "product_name", "rating", "reviews", "total_sold"
    )


def rating_sales_correlation(t: Tables) -> DataFrame:
    """Pearson correlation of rating and units over quality-mart rows; NULL if undefined."""
    quality = report_quality(t.fact_sales, t.dim_product).where(
        F.col("rating").isNotNull() & F.col("total_sold").isNotNull()
    )
    x = F.col("rating").cast("double")
    y = F.col("total_sold").cast("double")
    stats = quality.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    return stats.select(
        "pairs",
        F.when(
            (F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
            F.col("_cov") / (F.col("_sx") * F.col("_sy")),
        ).alias("correlation"),
    )


def most_reviewed(t: Tables, k: int = 10) -> DataFrame:
    """Quality-mart rows with the most reviews."""
    quality = report_quality(t.fact_sales, t.dim_product)
    return top_k(
        quality, [F.col("reviews").desc_nulls_last(), *_asc("product_name", "rating")], k
    ).select("rank", "product_name", "rating", "reviews", "total_sold")


def _job(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Tables(spark, folder))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


top_products_job = _job(top_products)
category_revenue_job = _job(category_revenue)
product_ratings_job = _job(product_ratings)
top_customers_job = _job(top_customers)
customers_by_country_job = _job(customers_by_country)
customer_avg_check_job = _job(customer_avg_check)
sales_trends_job = _job(sales_trends)
period_comparison_job = _job(period_comparison)
monthly_order_size_job = _job(monthly_order_size)
top_stores_job = _job(top_stores)
sales_by_geography_job = _job(sales_by_geography)
store_avg_check_job = _job(store_avg_check)
top_suppliers_job = _job(top_suppliers)
supplier_avg_price_job = _job(supplier_avg_price)
sales_by_supplier_country_job = _job(sales_by_supplier_country)
rating_extremes_job = _job(rating_extremes)
rating_sales_correlation_job = _job(rating_sales_correlation)
most_reviewed_job = _job(most_reviewed)


# Reference queries (DuckDB) over the warehouse tables.

_PRODUCT_MART = """
SELECT p.product_name, p.category, p.rating, p.reviews,
  sum(f.quantity) AS total_quantity, sum(f.total_price) AS total_revenue
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id GROUP BY ALL
"""

_QUALITY_MART = """
SELECT p.product_name, p.rating, p.reviews, CAST(sum(f.quantity) AS BIGINT) AS total_sold
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id GROUP BY ALL
"""

_CUSTOMER_SALES = """
SELECT c.first_name, c.last_name, l.country, f.total_price
FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_location l ON l.location_id = c.location_id
"""

_STORE_SALES = """
SELECT s.store_id, s.store_name, l.city, l.country, f.total_price
FROM fact_sales f JOIN dim_store s ON s.store_id = f.store_id
LEFT JOIN dim_location l ON l.location_id = s.location_id
"""

_SUPPLIER_SALES = """
SELECT su.supplier_name, l.country AS supplier_country, f.total_price, p.price, p.product_id
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_supplier su ON su.supplier_id = p.supplier_id
LEFT JOIN dim_location l ON l.location_id = su.location_id
"""

TOP_PRODUCTS_SQL = f"""
WITH m AS ({_PRODUCT_MART}),
g AS (SELECT product_name, category, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
        CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue FROM m GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST,
    product_name NULLS FIRST, category NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""

CATEGORY_REVENUE_SQL = """
SELECT p.category, CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id GROUP BY ALL
"""

PRODUCT_RATINGS_SQL = f"""
WITH m AS ({_PRODUCT_MART})
SELECT product_name, category,
  CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating,
  CAST(sum(reviews) AS BIGINT) AS total_reviews, CAST(count(*) AS BIGINT) AS versions
FROM m GROUP BY ALL
"""

TOP_CUSTOMERS_SQL = f"""
WITH g AS (SELECT first_name, last_name, country,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_spent FROM ({_CUSTOMER_SALES}) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, first_name NULLS FIRST,
    last_name NULLS FIRST, country NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""

CUSTOMERS_BY_COUNTRY_SQL = """
WITH c AS (SELECT l.country, c.source_customer_id FROM dim_customer c
           LEFT JOIN dim_location l ON l.location_id = c.location_id),
total AS (SELECT count(DISTINCT source_customer_id) AS n FROM c)
SELECT country, CAST(count(DISTINCT source_customer_id) AS BIGINT) AS customers,
  CAST(count(DISTINCT source_customer_id) AS DOUBLE) / nullif((SELECT n FROM total), 0) AS share
FROM c GROUP BY country
"""

CUSTOMER_AVG_CHECK_SQL = f"""
SELECT first_name, last_name, country,
  CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0) AS avg_check,
  CAST(count(*) AS BIGINT) AS sales
FROM ({_CUSTOMER_SALES}) GROUP BY ALL
"""

SALES_TRENDS_SQL = """
SELECT CASE grouping(y, m) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level,
  y AS sale_year, m AS sale_month,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS sales
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS y, CAST(month(sale_date) AS INTEGER) AS m,
             total_price FROM fact_sales)
GROUP BY ROLLUP (y, m)
"""

_MONTHLY = """
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY ALL
"""

PERIOD_COMPARISON_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT a.sale_year, a.sale_month, a.total_revenue,
  b.total_revenue AS prev_month_revenue, c.total_revenue AS prev_year_revenue,
  CASE WHEN b.total_revenue <> 0 THEN CAST(a.total_revenue AS DOUBLE) / CAST(b.total_revenue AS DOUBLE) - 1 END AS mom_change,
  CASE WHEN c.total_revenue <> 0 THEN CAST(a.total_revenue AS DOUBLE) / CAST(c.total_revenue AS DOUBLE) - 1 END AS yoy_change
FROM m a
LEFT JOIN m b ON b.sale_year * 12 + b.sale_month = a.sale_year * 12 + a.sale_month - 1
LEFT JOIN m c ON c.sale_year = a.sale_year - 1 AND c.sale_month = a.sale_month
"""

MONTHLY_ORDER_SIZE_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
  CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0) AS avg_order_size,
  CAST(sum(quantity) AS DOUBLE) / nullif(count(quantity), 0) AS avg_quantity
FROM fact_sales GROUP BY ALL
"""

TOP_STORES_SQL = f"""
WITH g AS (SELECT store_name, city, country,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue FROM ({_STORE_SALES}) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, store_name NULLS FIRST,
    city NULLS FIRST, country NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 5
"""

SALES_BY_GEOGRAPHY_SQL = f"""
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
  country, city, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(count(*) AS BIGINT) AS sales, CAST(count(DISTINCT store_id) AS BIGINT) AS stores
FROM ({_STORE_SALES}) GROUP BY ROLLUP (country, city)
"""

STORE_AVG_CHECK_SQL = f"""
SELECT store_name, city, country,
  CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0) AS avg_check,
  CAST(count(*) AS BIGINT) AS sales
FROM ({_STORE_SALES}) GROUP BY ALL
"""

TOP_SUPPLIERS_SQL = f"""
WITH g AS (SELECT supplier_name, supplier_country,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue FROM ({_SUPPLIER_SALES}) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, supplier_name NULLS FIRST,
    supplier_country NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 5
"""

SUPPLIER_AVG_PRICE_SQL = f"""
SELECT supplier_name, supplier_country,
  CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_product_price,
  CAST(count(DISTINCT CASE WHEN price IS NOT NULL THEN product_id END) AS BIGINT) AS products_sold
FROM ({_SUPPLIER_SALES}) GROUP BY ALL
"""

SALES_BY_SUPPLIER_COUNTRY_SQL = f"""
WITH g AS (SELECT supplier_country, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue
           FROM ({_SUPPLIER_SALES}) GROUP BY ALL)
SELECT supplier_country, total_revenue,
  CASE WHEN sum(total_revenue) OVER () <> 0
       THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS share
FROM g
"""

RATING_EXTREMES_SQL = f"""
WITH q AS ({_QUALITY_MART})
SELECT 'highest' AS extreme, * FROM q WHERE rating = (SELECT max(rating) FROM q)
UNION ALL
SELECT 'lowest' AS extreme, * FROM q WHERE rating = (SELECT min(rating) FROM q)
"""

RATING_SALES_CORRELATION_SQL = f"""
WITH q AS (SELECT CAST(rating AS DOUBLE) AS x, CAST(total_sold AS DOUBLE) AS y
           FROM ({_QUALITY_MART}) WHERE rating IS NOT NULL AND total_sold IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS pairs,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM q
"""

MOST_REVIEWED_SQL = f"""
WITH q AS ({_QUALITY_MART})
SELECT CAST(row_number() OVER (ORDER BY reviews DESC NULLS LAST, product_name NULLS FIRST,
    rating NULLS FIRST) AS INTEGER) AS rank, *
FROM q ORDER BY rank LIMIT 10
"""
