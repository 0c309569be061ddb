"""Integrity audits of the warehouse and data-quality findings on raw records.

Warehouse constraints are declared but never enforced, so they are checked
here as queries that list or count violations. The raw-record findings
(repeats, conflicting source ids, blank-spelled addresses, store name
variants, late records, heavy keys) explain where marts can mislead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.rules import date_rule, month_start
from salesmart.operators.checks import (
    foreign_key_violations,
    primary_key_violations,
    unique_violations,
)
from salesmart.operators.lookups import attach_dimension
from salesmart.operators.ranking import top_k_per_group
from salesmart.plans.warehouse import (
    ADDRESS_PARTS,
    FACT_COLUMNS,
    customer_versions,
    distinct_addresses,
    product_versions,
    seller_versions,
)
from salesmart.schemas import FOREIGN_KEYS, NATURAL_KEYS, PRIMARY_KEYS, RAW_COLUMNS
from salesmart.session import output_dir
from salesmart.sources.tables import Tables, read_table, write_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(t: Tables) -> DataFrame:
    """Primary key values (first column of each table) that are NULL or repeated."""
    return _union(
        [primary_key_violations(getattr(t, table), table, key) for table, key in PRIMARY_KEYS.items()]
    )


def check_unique_natural_keys(t: Tables, nulls_distinct: bool = True) -> DataFrame:
    """Repeated supplier names, store names and full location addresses."""
    return _union(
        [
            unique_violations(getattr(t, table), table, cols, nulls_distinct)
            for table, cols in NATURAL_KEYS
        ]
    )


def check_foreign_keys(t: Tables) -> DataFrame:
    """References that point to no row of their parent table; NULL is allowed."""
    return _union(
        [
            foreign_key_violations(
                getattr(t, child), child, col, getattr(t, parent), PRIMARY_KEYS[parent]
            )
            for child, col, parent in FOREIGN_KEYS
        ]
    )


def audit_warehouse(t: Tables) -> DataFrame:
    """One row per declared constraint (8 primary, 3 unique, 10 foreign) with its violating rows."""

    def total(kind: str, table: str, column: str, violations: DataFrame) -> DataFrame:
        return violations.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("violations")).select(
            F.lit(kind).alias("kind"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), "violations",
        )

    parts = [
        total("primary", table, key, primary_key_violations(getattr(t, table), table, key))
        for table, key in PRIMARY_KEYS.items()
    ]
    parts += [
        total("unique", table, ",".join(cols), unique_violations(getattr(t, table), table, cols))
        for table, cols in NATURAL_KEYS
    ]
    parts += [
        total(
            "foreign", child, col,
            foreign_key_violations(getattr(t, child), child, col, getattr(t, parent), PRIMARY_KEYS[parent]),
        )
        for child, col, parent in FOREIGN_KEYS
    ]
    return _union(parts)


def duplicate_fact_loads(t: Tables) -> DataFrame:
    """Sales loaded more than once: fact rows equal in everything but sale_id.

    Sales are counted by a hash first; ids are gathered only where it repeats.
    """
    hashed = t.fact_sales.withColumn("_hash", F.xxhash64(*FACT_COLUMNS))
    repeated = hashed.groupBy("_hash").count().where(F.col("count") >= 2)
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.collect_list("sale_id").alias("_ids"))
        .where(F.col("copies") >= 2)
        .select("source_id", "sale_date", "copies", F.array_sort("_ids").alias("sale_ids"))
    )


def dedupe_fact_loads(t: Tables) -> DataFrame:
    """The fact with each group of identical loads reduced to its lowest sale_id.

    ``min`` is combined inside each task, so a heavily repeated sale costs
    no more than a unique one.
    """
    fact = t.fact_sales
    kept = fact.groupBy(*FACT_COLUMNS).agg(F.min("sale_id").alias("sale_id"))
    return kept.select(*fact.columns)


def _digest(columns: list[str]):
    """SHA-256 of a record, so that its texts needn't be shuffled to compare it; NULL differs from ''."""
    return F.sha2(F.to_json(F.struct(*columns)), 256).alias("_digest")


def duplicate_raw_rows(t: Tables) -> DataFrame:
    """Raw records repeated exactly (all 51 columns, NULLs equal)."""
    return (
        t.raw_data.groupBy("file_num", "id", _digest(RAW_COLUMNS))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("file_num", "id", "copies")
    )


def source_id_conflicts(t: Tables) -> DataFrame:
    """Shard-local ids seen with more than one set of attributes, per role."""
    raw = t.raw_data
    roles = [
        ("customer", customer_versions(raw), "source_customer_id"),
        ("seller", seller_versions(raw), "source_seller_id"),
        ("product", product_versions(raw), "source_product_id"),
    ]
    return _union(
        [
            versions.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("source_key"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2)
            .select(F.lit(role).alias("role"), "source_key", "versions")
            for role, versions, key in roles
        ]
    )


def location_blank_ambiguity(t: Tables) -> DataFrame:
    """Addresses that differ only by spelling a missing part as NULL or as ''."""
    mapped = [F.coalesce(F.col(p), F.lit("")).alias(p) for p in ADDRESS_PARTS]
    return (
        distinct_addresses(t.raw_data).select(*mapped)
        .groupBy(*ADDRESS_PARTS)
        .agg(F.count(F.lit(1)).alias("tuple_count"))
        .where(F.col("tuple_count") >= 2)
    )


def store_name_variants(t: Tables) -> DataFrame:
    """Store names that differ only in case or surrounding white space."""
    spellings = (
        t.raw_data.where(F.col("store_name").isNotNull())
        .groupBy("store_name")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("normalized", F.lower(F.regexp_replace("store_name", r"^\s+|\s+$", "")))
        .where(F.col("normalized") != "")
    )
    return (
        spellings.groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list("store_name")).alias("variants"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


def customer_namesakes(t: Tables) -> DataFrame:
    """Names in one country held by several customer source ids; the customer mart merges them."""
    located = attach_dimension(t.dim_customer, t.dim_location.select("location_id", "country"), "location_id")
    return (
        located.groupBy("first_name", "last_name", "country")
        .agg(F.countDistinct("source_customer_id").alias("source_ids"))
        .where(F.col("source_ids") >= 2)
    )


def _unpivot(raw: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return raw.select(F.inline(pairs))


def raw_profile(t: Tables) -> DataFrame:
    """Per raw column: NULLs, blanks, exact distinct values and rows.

    Records are unpivoted into (column, value) pairs and counted per pair
    (combined inside each task); the per-column figures come from those
    counts, so every column is profiled in the same single pass.
    """
    raw = t.raw_data
    per_value = _unpivot(raw, RAW_COLUMNS).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    text_cols = F.col("column_name").isin("file_num", "id")
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(
            F.sum(F.when(~text_cols & (F.trim("value") == ""), F.col("n"))), F.lit(0)
        ).cast("long").alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.sum("n").cast("long").alias("row_count"),
    )


def shard_row_counts(t: Tables) -> DataFrame:
    """Per shard: rows, distinct record ids, exact repeats and blank customer ids."""
    blank = F.col("sale_customer_id").isNull() | (F.col("sale_customer_id") == "")
    whole = t.raw_data.groupBy("file_num", "id", blank.alias("_blank"), _digest(RAW_COLUMNS)).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return whole.groupBy("file_num").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.coalesce(F.sum(F.when(F.col("_blank"), F.col("_n"))), F.lit(0)).cast("long").alias("blank_customer"),
    )


SKEW_KEYS = ["store_name", "supplier_name", "product_name", "customer_country", "sale_date"]


def key_skew_report(t: Tables, k: int = 5) -> DataFrame:
    """The k most frequent values of each raw join or grouping key, with their share of rows."""
    raw = t.raw_data
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = (
        _unpivot(raw, SKEW_KEYS)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    best = top_k_per_group(
        counts, ["column_name"], [F.col("rows").desc(), F.col("value").asc()], k
    )
    return best.select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "rows",
        (F.col("rows").cast("double") / total.cast("double")).alias("share"),
    )


def late_raw_rows(t: Tables) -> DataFrame:
    """Raw records dated before the main month of their shard.

    The main month is the month with most dated records of the shard, ties
    going to the later month; ``max`` over (count, month) picks it with a
    partial aggregation.
    """
    dated = t.raw_data.select(
        "file_num", "id", date_rule("sale_date").alias("sale_date")
    ).where(F.col("sale_date").isNotNull())
    months = dated.groupBy("file_num", month_start("sale_date").alias("_month")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    main = months.groupBy("file_num").agg(
        F.max(F.struct("_n", "_month")).getField("_month").alias("main_month")
    )
    late = dated.join(main, "file_num").where(F.col("sale_date") < F.col("main_month"))
    months_late = (
        (F.year("main_month") - F.year("sale_date")) * 12
        + F.month("main_month") - F.month("sale_date")
    )
    return late.select("file_num", "id", "sale_date", "main_month", months_late.cast("int").alias("months_late"))


def _product_sales(t: Tables) -> DataFrame:
    return t.fact_sales.join(t.dim_product, "product_id")


def expired_product_sales(t: Tables) -> DataFrame:
    """Sales dated after the sold product's expiry date."""
    return _product_sales(t).where(F.col("sale_date") > F.col("expiry_date")).select(
        "sale_id", "product_id", "product_name", "sale_date", "expiry_date",
        F.datediff("sale_date", "expiry_date").alias("days_past"),
    )


def sales_before_release(t: Tables) -> DataFrame:
    """Sales dated before the sold product's release date."""
    return _product_sales(t).where(F.col("sale_date") < F.col("release_date")).select(
        "sale_id", "product_id", "product_name", "sale_date", "release_date",
        F.datediff("release_date", "sale_date").alias("days_early"),
    )


def price_consistency_check(t: Tables) -> DataFrame:
    """Sales whose recorded total differs from price times quantity (exact decimals)."""
    expected = (F.col("price") * F.col("quantity")).cast("decimal(28,2)")
    rows = _product_sales(t).where(
        F.col("price").isNotNull() & F.col("quantity").isNotNull() & F.col("total_price").isNotNull()
    ).withColumn("expected", expected)
    return rows.where(F.col("total_price") != F.col("expected")).select(
        "sale_id", "product_id", "quantity", "price", "expected", "total_price",
        (F.col("total_price") - F.col("expected")).cast("decimal(28,2)").alias("difference"),
    )


def _job(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(Tables(spark, folder))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


check_primary_keys_job = _job(check_primary_keys)
check_unique_natural_keys_job = _job(check_unique_natural_keys)
check_foreign_keys_job = _job(check_foreign_keys)
audit_warehouse_job = _job(audit_warehouse)
duplicate_fact_loads_job = _job(duplicate_fact_loads)
duplicate_raw_rows_job = _job(duplicate_raw_rows)
source_id_conflicts_job = _job(source_id_conflicts)
location_blank_ambiguity_job = _job(location_blank_ambiguity)
store_name_variants_job = _job(store_name_variants)
customer_namesakes_job = _job(customer_namesakes)
raw_profile_job = _job(raw_profile)
shard_row_counts_job = _job(shard_row_counts)
key_skew_report_job = _job(key_skew_report)
late_raw_rows_job = _job(late_raw_rows)
expired_product_sales_job = _job(expired_product_sales)
sales_before_release_job = _job(sales_before_release)
price_consistency_check_job = _job(price_consistency_check)


def dedupe_fact_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the de-duplicated fact as a new table in the shared folder and return it."""
    target = output_dir(spark, "clean", folder)
    write_table(dedupe_fact_loads(Tables(spark, folder)), target, "fact_sales_dedup")
    return read_table(spark, target, "fact_sales_dedup")


# Reference queries (DuckDB).

from salesmart.plans.typed import date_sql, dec_sql, int_sql, key_sql

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

CHECK_UNIQUE_NATURAL_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, [{', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}] AS key_parts, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {t} "
    f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in NATURAL_KEYS
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({col} AS BIGINT) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {PRIMARY_KEYS[p]} FROM {p} WHERE {PRIMARY_KEYS[p]} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p in FOREIGN_KEYS
)

AUDIT_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'primary' AS kind, '{t}' AS table_name, '{k}' AS column_name, "
        f"CAST(coalesce((SELECT sum(n) FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k} "
        f"HAVING {k} IS NULL OR count(*) > 1)), 0) AS BIGINT) AS violations"
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        f"SELECT 'unique', '{t}', '{','.join(cols)}', "
        f"CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {t} "
        f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY {', '.join(cols)} "
        f"HAVING count(*) > 1)), 0) AS BIGINT)"
        for t, cols in NATURAL_KEYS
    ]
    + [
        f"SELECT 'foreign', '{c}', '{col}', CAST((SELECT count(*) FROM {c} WHERE {col} IS NOT NULL "
        f"AND {col} NOT IN (SELECT {PRIMARY_KEYS[p]} FROM {p} WHERE {PRIMARY_KEYS[p]} IS NOT NULL)) AS BIGINT)"
        for c, col, p in FOREIGN_KEYS
    ]
)

_FACT_REST = ", ".join(FACT_COLUMNS)

DUPLICATE_FACT_LOADS_SQL = f"""
SELECT source_id, sale_date, CAST(count(*) AS BIGINT) AS copies, list_sort(list(sale_id)) AS sale_ids
FROM fact_sales GROUP BY {_FACT_REST} HAVING count(*) >= 2
"""

DEDUPE_FACT_LOADS_SQL = f"""
SELECT min(sale_id) AS sale_id, {_FACT_REST} FROM fact_sales GROUP BY {_FACT_REST}
"""

DUPLICATE_RAW_ROWS_SQL = f"""
SELECT file_num, id, CAST(count(*) AS BIGINT) AS copies FROM raw_data
GROUP BY {', '.join(RAW_COLUMNS)} HAVING count(*) >= 2
"""


STORE_NAME_VARIANTS_SQL = r"""
WITH s AS (SELECT store_name, count(*) AS n,
             lower(regexp_replace(store_name, '^\s+|\s+$', '', 'g')) AS normalized
           FROM raw_data WHERE store_name IS NOT NULL GROUP BY store_name)
SELECT normalized, list_sort(list(store_name)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM s WHERE normalized <> '' GROUP BY normalized HAVING count(*) >= 2
"""

CUSTOMER_NAMESAKES_SQL = """
SELECT c.first_name, c.last_name, l.country, CAST(count(DISTINCT c.source_customer_id) AS BIGINT) AS source_ids
FROM dim_customer c LEFT JOIN dim_location l ON l.location_id = c.location_id
GROUP BY ALL HAVING count(DISTINCT c.source_customer_id) >= 2
"""

RAW_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    + (
        "CAST(0 AS BIGINT)"
        if c in ("file_num", "id")
        else f"CAST(count(*) FILTER (WHERE trim({c}) = '') AS BIGINT)"
    )
    + f" AS blank_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM raw_data"
    for c in RAW_COLUMNS
)

SHARD_ROW_COUNTS_SQL = f"""
SELECT file_num, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_data r2 WHERE r2.file_num = r.file_num)) AS BIGINT) AS repeats,
  CAST(count(*) FILTER (WHERE sale_customer_id IS NULL OR sale_customer_id = '') AS BIGINT) AS blank_customer
FROM raw_data r GROUP BY file_num
"""

KEY_SKEW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
  CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) AS INTEGER) AS rank,
  CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM raw_data) AS share
FROM raw_data WHERE {c} IS NOT NULL GROUP BY {c}) WHERE rank <= 5"""
    for c in SKEW_KEYS
)

LATE_RAW_ROWS_SQL = f"""
WITH d AS (SELECT file_num, id, {date_sql('sale_date')} AS sale_date FROM raw_data),
dd AS (SELECT * FROM d WHERE sale_date IS NOT NULL),
m AS (SELECT file_num, date_trunc('month', sale_date) AS mon, count(*) AS n FROM dd GROUP BY ALL),
main AS (SELECT file_num, CAST(arg_max(mon, (n, mon)) AS DATE) AS main_month FROM m GROUP BY file_num)
SELECT dd.file_num, dd.id, dd.sale_date, main.main_month,
  CAST((year(main.main_month) - year(dd.sale_date)) * 12 + month(main.main_month) - month(dd.sale_date) AS INTEGER) AS months_late
FROM dd JOIN main USING (file_num) WHERE dd.sale_date < main.main_month
"""

EXPIRED_PRODUCT_SALES_SQL = """
SELECT f.sale_id, f.product_id, p.product_name, f.sale_date, p.expiry_date,
  CAST(f.sale_date - p.expiry_date AS INTEGER) AS days_past
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
WHERE f.sale_date > p.expiry_date
"""

SALES_BEFORE_RELEASE_SQL = """
SELECT f.sale_id, f.product_id, p.product_name, f.sale_date, p.release_date,
  CAST(p.release_date - f.sale_date AS INTEGER) AS days_early
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
WHERE f.sale_date < p.release_date
"""

PRICE_CONSISTENCY_CHECK_SQL = """
SELECT f.sale_id, f.product_id, f.quantity, p.price,
  CAST(p.price * f.quantity AS DECIMAL(28,2)) AS expected, f.total_price,
  CAST(f.total_price - CAST(p.price * f.quantity AS DECIMAL(28,2)) AS DECIMAL(28,2)) AS difference
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
WHERE p.price IS NOT NULL AND f.quantity IS NOT NULL AND f.total_price IS NOT NULL
  AND f.total_price <> CAST(p.price * f.quantity AS DECIMAL(28,2))
"""
