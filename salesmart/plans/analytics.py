"""Sales analytics beyond the marts: trends, rankings within groups,
customer behaviour and segment revenue.

Like the marts, these reduce the fact to one row per key (customer, store,
product, month) before joining dimensions, and compute shares against a
scalar subquery or a window over a bounded set of groups (months, years).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.rules import month_start
from salesmart.operators.lookups import attach_dimension
from salesmart.operators.ranking import top_k_per_group
from salesmart.plans.marts import mean, money, sales_per_key
from salesmart.schemas import MONEY
from salesmart.sources.tables import Tables


def _dated(t: Tables) -> DataFrame:
    return t.fact_sales.where(F.col("sale_date").isNotNull())


def _monthly(t: Tables) -> DataFrame:
    return _dated(t).groupBy(
        F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month")
    ).agg(F.sum("total_price").alias("_revenue"), F.count(F.lit(1)).alias("_sales"))


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def monthly_seasonality(t: Tables) -> DataFrame:
    """Revenue per calendar month over all years, with its share of dated revenue.

    At most 12 rows remain after the aggregation, so the share is a window
    over them.
    """
    per_month = _dated(t).groupBy(F.month("sale_date").alias("sale_month")).agg(
        money(F.sum("total_price")).alias("total_revenue"),
        F.countDistinct(F.year("sale_date")).alias("years"),
    )
    whole = F.sum("total_revenue").over(Window.partitionBy())
    return per_month.select(
        "sale_month", "total_revenue", "years", _ratio(F.col("total_revenue"), whole).alias("share")
    )


def _month_index():
    return F.col("sale_year") * 12 + F.col("sale_month") - 1


def revenue_running_total(t: Tables) -> DataFrame:
    """Cumulative revenue month by month; a window over one row per month."""
    monthly = _monthly(t).select(
        "sale_year", "sale_month",
        money(F.coalesce("_revenue", F.lit(0))).alias("total_revenue"),
    )
    w = Window.orderBy("sale_year", "sale_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "sale_year", "sale_month", "total_revenue",
        money(F.sum("total_revenue").over(w)).alias("running_revenue"),
    )


def moving_average_revenue(t: Tables) -> DataFrame:
    """Three-calendar-month moving average of revenue; missing months count 0.

    The frame is a range over the month index, so gaps are counted as empty
    months instead of being skipped.
    """
    monthly = _monthly(t).select(
        "sale_year", "sale_month",
        money(F.coalesce("_revenue", F.lit(0))).alias("total_revenue"),
        _month_index().alias("_m"),
    )
    w = Window.orderBy("_m").rangeBetween(-2, 0)
    return monthly.select(
        "sale_year", "sale_month", "total_revenue",
        (F.sum("total_revenue").over(w).cast("double") / 3.0).alias("avg_3m"),
    )


def year_over_year_growth(t: Tables) -> DataFrame:
    """Yearly revenue and growth over the previous calendar year."""
    yearly = _dated(t).groupBy(F.year("sale_date").alias("sale_year")).agg(
        money(F.sum("total_price")).alias("total_revenue"), F.count(F.lit(1)).alias("sales")
    )
    prev = yearly.select(
        (F.col("sale_year") + 1).alias("sale_year"), F.col("total_revenue").alias("prev_year_revenue")
    )
    return yearly.join(prev, "sale_year", "left").select(
        "sale_year", "total_revenue", "sales", "prev_year_revenue",
        (_ratio(F.col("total_revenue"), F.col("prev_year_revenue")) - 1).alias("growth"),
    )


def top_products_per_category(t: Tables, k: int = 3) -> DataFrame:
    """The k best-selling product names by units within each category."""
    units = (
        sales_per_key(t.fact_sales, "product_id")
        .join(t.dim_product.select("product_id", "category", "product_name"), "product_id")
        .groupBy("category", "product_name")
        .agg(F.sum("_units").cast("long").alias("total_quantity"))
        .where(F.col("total_quantity").isNotNull())
    )
    ranked = top_k_per_group(
        units, ["category"],
        [F.col("total_quantity").desc(), F.col("product_name").asc_nulls_first()], k,
    )
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_name", "total_quantity")


def top_customers_per_country(t: Tables, k: int = 3) -> DataFrame:
    """The k biggest spenders (customer records, namesakes apart) in each country."""
    spend = (
        sales_per_key(t.fact_sales, "customer_id")
        .where(F.col("_revenue").isNotNull())
        .join(t.dim_customer.select("customer_id", "first_name", "last_name", "location_id"), "customer_id")
        .transform(attach_dimension, t.dim_location.select("location_id", "country"), "location_id")
        .select("country", "customer_id", "first_name", "last_name", money("_revenue").alias("total_spent"))
    )
    ranked = top_k_per_group(
        spend, ["country"], [F.col("total_spent").desc(), F.col("customer_id").asc()], k
    )
    return ranked.select(
        "country", F.col("rank").cast("int").alias("rank"),
        "customer_id", "first_name", "last_name", "total_spent",
    )


def store_revenue_share(t: Tables) -> DataFrame:
    """Each store's sales, revenue and share of all store revenue."""
    per_store = (
        sales_per_key(t.fact_sales, "store_id")
        .join(t.dim_store.select("store_id", "store_name"), "store_id")
        .select("store_id", "store_name", F.col("_sales").alias("sales"), money("_revenue").alias("total_revenue"))
    )
    whole = per_store.select(F.sum("total_revenue")).scalar()
    return per_store.select("*", _ratio(F.col("total_revenue"), whole).alias("share"))


def category_year_cube(t: Tables) -> DataFrame:
    """Revenue and units by category and sale year with every subtotal.

    The fact is reduced per (product, year) first; the cube then runs over
    that small table. ``by_category``/``by_year`` tell subtotals from real
    NULL groups.
    """
    per_product_year = (
        t.fact_sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id", F.year("sale_date").alias("sale_year"))
        .agg(F.sum("total_price").alias("_revenue"), F.sum("quantity").alias("_units"))
        .join(t.dim_product.select("product_id", "category"), "product_id")
    )
    cubed = per_product_year.cube("category", "sale_year").agg(
        money(F.sum("_revenue")).alias("total_revenue"),
        F.sum("_units").cast("long").alias("units"),
        F.grouping("category").alias("_gc"),
        F.grouping("sale_year").alias("_gy"),
    )
    return cubed.select(
        "category", "sale_year",
        (F.col("_gc") == 0).alias("by_category"), (F.col("_gy") == 0).alias("by_year"),
        "total_revenue", "units",
    )


def revenue_by_pet_type(t: Tables) -> DataFrame:
    """Revenue from customers owning each kind of pet (NULL: customers without pets).

    A sale counts once under every distinct pet type of its customer.
    """
    per_customer = sales_per_key(t.fact_sales, "customer_id").join(
        t.dim_customer.select("customer_id"), "customer_id", "left_semi"
    )
    types = t.dim_pet.select("customer_id", "pet_type").distinct()
    return (
        per_customer.join(types, "customer_id", "left")
        .groupBy("pet_type")
        .agg(
            F.sum("_sales").cast("long").alias("sales"),
            F.countDistinct("customer_id").alias("customers"),
            money(F.sum("_revenue")).alias("total_revenue"),
        )
    )


def seller_revenue(t: Tables) -> DataFrame:
    """Sales, units and revenue per seller, with the seller's country."""
    return (
        sales_per_key(t.fact_sales, "seller_id")
        .join(t.dim_seller.select("seller_id", "first_name", "last_name", "location_id"), "seller_id")
        .transform(attach_dimension, t.dim_location.select("location_id", "country"), "location_id")
        .select(
            "seller_id", "first_name", "last_name", "country",
            F.col("_sales").alias("sales"),
            F.col("_units").cast("long").alias("units"),
            money("_revenue").alias("total_revenue"),
        )
    )


def customer_purchase_span(t: Tables) -> DataFrame:
    """First and last purchase, number of sales and spend per customer record."""
    per_customer = (
        t.fact_sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.count(F.lit(1)).alias("sales"),
            money(F.sum("total_price")).alias("total_spent"),
        )
    )
    return per_customer.join(t.dim_customer.select("customer_id"), "customer_id", "left_semi")


def _customer_months(t: Tables) -> DataFrame:
    """Distinct (customer, month) pairs of dated sales that resolve to a customer."""
    return (
        _dated(t)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("sale_date").alias("_month"))
        .distinct()
        .join(t.dim_customer.select("customer_id"), "customer_id", "left_semi")
    )


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Per first-purchase month: customers active again n months later."""
    months = _customer_months(t)
    cohorts = months.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    active = (
        months.join(cohorts, "customer_id")
        .withColumn("months_since", F.months_between("_month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(t: Tables) -> DataFrame:
    """Per year, the share of buying customers with two or more sale rows."""
    per_customer_year = (
        _dated(t)
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.year("sale_date").alias("sale_year"), "customer_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(t.dim_customer.select("customer_id"), "customer_id", "left_semi")
    )
    return per_customer_year.groupBy("sale_year").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_n") >= 2, True)).alias("repeat_buyers"),
    ).select("sale_year", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("rate"))


# Lower bounds of the lifetime-spend buckets.
SPEND_BUCKETS = [0, 50, 100, 250, 500, 1000, 2500, 5000]


def customer_spend_distribution(t: Tables) -> DataFrame:
    """Histogram of customer records by lifetime spend; negative spend falls in the first bucket."""
    spend = (
        sales_per_key(t.fact_sales, "customer_id")
        .where(F.col("_revenue").isNotNull())
        .join(t.dim_customer.select("customer_id"), "customer_id", "left_semi")
    )
    bucket = F.lit(SPEND_BUCKETS[0])
    for lower in SPEND_BUCKETS[1:]:
        bucket = F.when(F.col("_revenue") >= lower, F.lit(lower)).otherwise(bucket)
    return spend.groupBy(bucket.cast(MONEY).alias("bucket_from")).agg(
        F.count(F.lit(1)).alias("customers"), money(F.sum("_revenue")).alias("total_spent")
    )


# Customer age bands: (label, lowest age in the band); NULL age is 'unknown'.
AGE_BANDS = [("<18", None), ("18-24", 18), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55), ("65+", 65)]


def revenue_by_age_band(t: Tables) -> DataFrame:
    """Buyers, sales and revenue per customer age band."""
    band = F.when(F.col("age").isNull(), "unknown")
    for label, lower in reversed(AGE_BANDS[1:]):
        band = band.when(F.col("age") >= lower, label)
    band = band.otherwise(AGE_BANDS[0][0])
    return (
        sales_per_key(t.fact_sales, "customer_id")
        .join(t.dim_customer.select("customer_id", "age"), "customer_id")
        .groupBy(band.alias("age_band"))
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.sum("_sales").cast("long").alias("sales"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_priced").alias("_priced"),
        )
        .select("age_band", "customers", "sales", money("_revenue").alias("total_revenue"),
                mean("_revenue", "_priced").alias("avg_check"))
    )


def store_monthly_revenue(t: Tables) -> DataFrame:
    """Revenue of every store in every month it sold, with its previous calendar month."""
    monthly = (
        _dated(t)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id", F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"))
        .agg(F.count(F.lit(1)).alias("sales"), money(F.sum("total_price")).alias("total_revenue"))
        .join(t.dim_store.select("store_id", "store_name"), "store_id")
        .withColumn("_m", _month_index())
    )
    prev = monthly.select(
        "store_id", (F.col("_m") + 1).alias("_m"), F.col("total_revenue").alias("prev_month_revenue")
    )
    return monthly.join(prev, ["store_id", "_m"], "left").select(
        "store_id", "store_name", "sale_year", "sale_month", "sales", "total_revenue", "prev_month_revenue"
    )


# Weekday names in ISO order, Monday (1) to Sunday (7).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def store_weekday_revenue(t: Tables) -> DataFrame:
    """Sales, revenue and mean sale per store and ISO weekday, to plan staffing.

    Dated sales whose store resolves; the fact is reduced per (store, weekday)
    before the store names are attached.
    """
    iso_day = (F.dayofweek("sale_date") + 5) % 7 + 1
    per_day = (
        _dated(t)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id", iso_day.alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("total_price").alias("_revenue"),
            F.count("total_price").alias("_priced"),
        )
    )
    names = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return per_day.join(t.dim_store.select("store_id", "store_name"), "store_id").select(
        "store_id", "store_name", F.col("weekday").cast("int").alias("weekday"),
        names.alias("weekday_name"), "sales",
        money("_revenue").alias("total_revenue"), mean("_revenue", "_priced").alias("avg_check"),
    )


def product_first_sale_lag(t: Tables) -> DataFrame:
    """Days from each product version's release to its first sale; negative if it sold before."""
    firsts = t.fact_sales.groupBy("product_id").agg(F.min("sale_date").alias("first_sale"))
    return t.dim_product.join(firsts, "product_id", "left").select(
        "product_id", "source_product_id", "product_name", "release_date", "first_sale",
        F.datediff("first_sale", "release_date").alias("lag_days"),
    )


def supplier_country_mix(t: Tables) -> DataFrame:
    """Each store's revenue by the country of its products' suppliers, and the shares.

    Sales are summed up per store and product before any join, and a store's
    total is added up from its countries.
    """
    countries = attach_dimension(t.dim_supplier, t.dim_location.select("location_id", "country"), "location_id")
    products = t.dim_product.join(countries, "supplier_id", "left").select(
        "product_id", F.col("country").alias("supplier_country")
    )
    sales = t.fact_sales.groupBy("store_id", "product_id").agg(F.sum("total_price").alias("_revenue"))
    mix = (
        sales.join(t.dim_store.select("store_id", "store_name"), "store_id")
        .join(products, "product_id", "left")
        .groupBy("store_id", "store_name", "supplier_country")
        .agg(F.sum("_revenue").alias("_revenue"))
    )
    whole = F.sum("_revenue").over(Window.partitionBy("store_id"))
    return mix.select(
        "store_id", "supplier_country", "store_name", money("_revenue").alias("total_revenue"),
        (F.col("_revenue").cast("double") / F.nullif(whole.cast("double"), F.lit(0.0))).alias("share"),
    )


def _job(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Tables(spark, folder))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


monthly_seasonality_job = _job(monthly_seasonality)
revenue_running_total_job = _job(revenue_running_total)
moving_average_revenue_job = _job(moving_average_revenue)
year_over_year_growth_job = _job(year_over_year_growth)
top_products_per_category_job = _job(top_products_per_category)
top_customers_per_country_job = _job(top_customers_per_country)
store_revenue_share_job = _job(store_revenue_share)
category_year_cube_job = _job(category_year_cube)
revenue_by_pet_type_job = _job(revenue_by_pet_type)
seller_revenue_job = _job(seller_revenue)
customer_purchase_span_job = _job(customer_purchase_span)
customer_cohort_retention_job = _job(customer_cohort_retention)
repeat_purchase_rate_job = _job(repeat_purchase_rate)
customer_spend_distribution_job = _job(customer_spend_distribution)
revenue_by_age_band_job = _job(revenue_by_age_band)
store_monthly_revenue_job = _job(store_monthly_revenue)
store_weekday_revenue_job = _job(store_weekday_revenue)
product_first_sale_lag_job = _job(product_first_sale_lag)
supplier_country_mix_job = _job(supplier_country_mix)


# Reference queries (DuckDB).

_DATED = "SELECT * FROM fact_sales WHERE sale_date IS NOT NULL"
_YM = "CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month"

MONTHLY_SEASONALITY_SQL = f"""
WITH g AS (SELECT CAST(month(sale_date) AS INTEGER) AS sale_month,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(count(DISTINCT year(sale_date)) AS BIGINT) AS years FROM ({_DATED}) GROUP BY 1)
SELECT *, CASE WHEN sum(total_revenue) OVER () <> 0
  THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS share FROM g
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH g AS (SELECT {_YM}, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS total_revenue
           FROM ({_DATED}) GROUP BY ALL)
SELECT *, CAST(sum(total_revenue) OVER (ORDER BY sale_year, sale_month) AS DECIMAL(28,2)) AS running_revenue
FROM g
"""

MOVING_AVERAGE_REVENUE_SQL = f"""
WITH g AS (SELECT {_YM}, CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS total_revenue
           FROM ({_DATED}) GROUP BY ALL)
SELECT a.sale_year, a.sale_month, a.total_revenue,
  CAST((SELECT sum(b.total_revenue) FROM g b
        WHERE b.sale_year * 12 + b.sale_month BETWEEN a.sale_year * 12 + a.sale_month - 2
          AND a.sale_year * 12 + a.sale_month) AS DOUBLE) / 3.0 AS avg_3m
FROM g a
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH g AS (SELECT CAST(year(sale_date) AS INTEGER) AS sale_year,
  CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue, CAST(count(*) AS BIGINT) AS sales
  FROM ({_DATED}) GROUP BY 1)
SELECT a.*, b.total_revenue AS prev_year_revenue,
  CASE WHEN b.total_revenue <> 0 THEN CAST(a.total_revenue AS DOUBLE) / CAST(b.total_revenue AS DOUBLE) - 1 END AS growth
FROM g a LEFT JOIN g b ON b.sale_year = a.sale_year - 1
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH g AS (SELECT p.category, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id GROUP BY ALL
  HAVING sum(f.quantity) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_quantity DESC,
        product_name NULLS FIRST) AS INTEGER) AS rank FROM g)
SELECT category, rank, product_name, total_quantity FROM r WHERE rank <= 3
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = """
WITH g AS (SELECT l.country, c.customer_id, c.first_name, c.last_name,
    CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_spent
  FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id
  LEFT JOIN dim_location l ON l.location_id = c.location_id GROUP BY ALL
  HAVING sum(f.total_price) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank FROM g)
SELECT country, rank, customer_id, first_name, last_name, total_spent FROM r WHERE rank <= 3
"""

STORE_REVENUE_SHARE_SQL = """
WITH g AS (SELECT s.store_id, s.store_name, CAST(count(*) AS BIGINT) AS sales,
    CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue
  FROM fact_sales f JOIN dim_store s ON s.store_id = f.store_id GROUP BY ALL)
SELECT *, CASE WHEN (SELECT sum(total_revenue) FROM g) <> 0
  THEN CAST(total_revenue AS DOUBLE) / CAST((SELECT sum(total_revenue) FROM g) AS DOUBLE) END AS share FROM g
"""

CATEGORY_YEAR_CUBE_SQL = """
SELECT p.category, CAST(year(f.sale_date) AS INTEGER) AS sale_year,
  grouping(p.category) = 0 AS by_category, grouping(year(f.sale_date)) = 0 AS by_year,
  CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY CUBE (p.category, year(f.sale_date))
"""

REVENUE_BY_PET_TYPE_SQL = """
WITH s AS (SELECT f.* FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id),
t AS (SELECT DISTINCT customer_id, pet_type FROM dim_pet)
SELECT t.pet_type, CAST(count(*) AS BIGINT) AS sales, CAST(count(DISTINCT s.customer_id) AS BIGINT) AS customers,
  CAST(sum(s.total_price) AS DECIMAL(28,2)) AS total_revenue
FROM s LEFT JOIN t ON t.customer_id = s.customer_id GROUP BY t.pet_type
"""

SELLER_REVENUE_SQL = """
SELECT s.seller_id, s.first_name, s.last_name, l.country, CAST(count(*) AS BIGINT) AS sales,
  CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue
FROM fact_sales f JOIN dim_seller s ON s.seller_id = f.seller_id
LEFT JOIN dim_location l ON l.location_id = s.location_id GROUP BY ALL
"""

CUSTOMER_PURCHASE_SPAN_SQL = """
SELECT f.customer_id, min(f.sale_date) AS first_sale, max(f.sale_date) AS last_sale,
  CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_spent
FROM fact_sales f WHERE f.customer_id IN (SELECT customer_id FROM dim_customer) GROUP BY f.customer_id
"""

_CUSTOMER_MONTHS = """
SELECT DISTINCT f.customer_id, CAST(date_trunc('month', f.sale_date) AS DATE) AS mon
FROM fact_sales f WHERE f.sale_date IS NOT NULL AND f.customer_id IN (SELECT customer_id FROM dim_customer)
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS ({_CUSTOMER_MONTHS}),
c AS (SELECT customer_id, min(mon) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.mon) AS INTEGER) AS months_since,
        count(*) AS active FROM m JOIN c USING (customer_id) GROUP BY ALL)
SELECT a.cohort_month, a.months_since, CAST(a.active AS BIGINT) AS active, CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(a.active AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH g AS (SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, customer_id, count(*) AS n
  FROM fact_sales WHERE sale_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM dim_customer) GROUP BY ALL)
SELECT sale_year, CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
  CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rate
FROM g GROUP BY sale_year
"""

CUSTOMER_SPEND_DISTRIBUTION_SQL = """
WITH s AS (SELECT customer_id, sum(total_price) AS spend FROM fact_sales
  WHERE customer_id IN (SELECT customer_id FROM dim_customer) GROUP BY 1 HAVING sum(total_price) IS NOT NULL)
SELECT CAST(CASE WHEN spend >= 5000 THEN 5000 WHEN spend >= 2500 THEN 2500 WHEN spend >= 1000 THEN 1000
  WHEN spend >= 500 THEN 500 WHEN spend >= 250 THEN 250 WHEN spend >= 100 THEN 100 WHEN spend >= 50 THEN 50
  ELSE 0 END AS DECIMAL(18,2)) AS bucket_from,
  CAST(count(*) AS BIGINT) AS customers, CAST(sum(spend) AS DECIMAL(28,2)) AS total_spent
FROM s GROUP BY 1
"""

REVENUE_BY_AGE_BAND_SQL = """
SELECT CASE WHEN c.age IS NULL THEN 'unknown' WHEN c.age < 18 THEN '<18' WHEN c.age < 25 THEN '18-24'
  WHEN c.age < 35 THEN '25-34' WHEN c.age < 45 THEN '35-44' WHEN c.age < 55 THEN '45-54'
  WHEN c.age < 65 THEN '55-64' ELSE '65+' END AS age_band,
  CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS sales,
  CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(f.total_price) AS DOUBLE) / nullif(count(f.total_price), 0) AS avg_check
FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id GROUP BY 1
"""

STORE_MONTHLY_REVENUE_SQL = f"""
WITH g AS (SELECT f.store_id, s.store_name, CAST(year(f.sale_date) AS INTEGER) AS sale_year,
    CAST(month(f.sale_date) AS INTEGER) AS sale_month, CAST(count(*) AS BIGINT) AS sales,
    CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue
  FROM fact_sales f JOIN dim_store s ON s.store_id = f.store_id WHERE f.sale_date IS NOT NULL GROUP BY ALL)
SELECT a.*, b.total_revenue AS prev_month_revenue FROM g a LEFT JOIN g b
  ON b.store_id = a.store_id AND b.sale_year * 12 + b.sale_month = a.sale_year * 12 + a.sale_month - 1
"""

STORE_WEEKDAY_REVENUE_SQL = """
SELECT f.store_id, s.store_name, CAST(isodow(f.sale_date) AS INTEGER) AS weekday,
  ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow(f.sale_date)] AS weekday_name,
  CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.total_price) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(f.total_price) AS DOUBLE) / nullif(count(f.total_price), 0) AS avg_check
FROM fact_sales f JOIN dim_store s ON s.store_id = f.store_id
WHERE f.sale_date IS NOT NULL GROUP BY ALL
"""
