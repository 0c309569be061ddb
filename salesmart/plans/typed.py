"""Typed view of raw sale records and the quarantine of unreadable values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.rules import (
    date_rule,
    decimal_rule,
    integer_rule,
    is_present,
    source_key,
)
from salesmart.session import output_dir
from salesmart.sources.tables import Tables, read_table, write_table

# Raw columns that carry numbers or dates, with the rule that types each.
INTEGER_COLUMNS = [
    "customer_age", "sale_quantity", "product_reviews",
    "sale_customer_id", "sale_seller_id", "sale_product_id",
]
DECIMAL_COLUMNS = ["sale_total_price", "product_price", "product_weight", "product_rating"]
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]


def typed_raw_rows(raw: DataFrame) -> DataFrame:
    """Every raw record with typed numbers, money, dates and global source keys."""
    return raw.select(
        "file_num",
        "id",
        source_key("file_num", "id").alias("source_id"),
        source_key("file_num", integer_rule("sale_customer_id")).alias("source_customer_id"),
        source_key("file_num", integer_rule("sale_seller_id")).alias("source_seller_id"),
        source_key("file_num", integer_rule("sale_product_id")).alias("source_product_id"),
        integer_rule("customer_age").alias("customer_age"),
        date_rule("sale_date").alias("sale_date"),
        integer_rule("sale_quantity").alias("sale_quantity"),
        decimal_rule("sale_total_price").alias("sale_total_price"),
        decimal_rule("product_price").alias("product_price"),
        decimal_rule("product_weight").alias("product_weight"),
        decimal_rule("product_rating").alias("product_rating"),
        integer_rule("product_reviews").alias("product_reviews"),
        date_rule("product_release_date").alias("product_release_date"),
        date_rule("product_expiry_date").alias("product_expiry_date"),
    )


def quarantine_raw_rows(raw: DataFrame) -> DataFrame:
    """One row per raw value that is present but unreadable by its typing rule.

    All typed columns are checked in one pass: each record is unpivoted into
    (column, value, readable) triples by a generator, then filtered.
    """
    checks = (
        [(c, integer_rule(c)) for c in INTEGER_COLUMNS]
        + [(c, decimal_rule(c)) for c in DECIMAL_COLUMNS]
        + [(c, date_rule(c)) for c in DATE_COLUMNS]
    )
    triples = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw_value"),
                (is_present(name) & typed.isNull()).alias("bad"),
            )
            for name, typed in checks
        ]
    )
    return (
        raw.select("file_num", "id", F.inline(F.filter(triples, lambda t: t["bad"])))
        .select("file_num", "id", "column_name", "raw_value")
    )


def typed_raw_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return typed_raw_rows(Tables(spark, folder).raw_data)


def quarantine_raw_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed table and the quarantined values of ``folder``, and return the latter."""
    target = output_dir(spark, "typed", folder)
    write_typed_with_quarantine(Tables(spark, folder).raw_data, target)
    return read_table(spark, target, "quarantine_raw_rows")


def write_typed_with_quarantine(raw: DataFrame, target: str) -> tuple[str, str]:
    """Write the typed table and, beside it, the quarantined values."""
    return (
        write_table(typed_raw_rows(raw), target, "typed_raw_rows"),
        write_table(quarantine_raw_rows(raw), target, "quarantine_raw_rows"),
    )


_INT_SQL = "TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS INTEGER)"
_DEC_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"
)
_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN TRY_CAST(TRY_STRPTIME({c}, '%m/%d/%Y') AS DATE) END"
)


def int_sql(c: str) -> str:
    """DuckDB text of the integer rule, for reference queries."""
    return _INT_SQL.format(c=c)


def dec_sql(c: str) -> str:
    """DuckDB text of the decimal rule, for reference queries."""
    return _DEC_SQL.format(c=c)


def date_sql(c: str) -> str:
    """DuckDB text of the date rule, for reference queries."""
    return _DATE_SQL.format(c=c)


def key_sql(shard: str, value: str) -> str:
    return f"(CAST({shard} AS BIGINT) * 10000 + CAST({value} AS BIGINT))"


# Reference query: typed values of every raw record.
TYPED_RAW_ROWS_SQL = f"""
SELECT file_num, id,
  {key_sql('file_num', 'id')} AS source_id,
  {key_sql('file_num', int_sql('sale_customer_id'))} AS source_customer_id,
  {key_sql('file_num', int_sql('sale_seller_id'))} AS source_seller_id,
  {key_sql('file_num', int_sql('sale_product_id'))} AS source_product_id,
  {int_sql('customer_age')} AS customer_age,
  {date_sql('sale_date')} AS sale_date,
  {int_sql('sale_quantity')} AS sale_quantity,
  {dec_sql('sale_total_price')} AS sale_total_price,
  {dec_sql('product_price')} AS product_price,
  {dec_sql('product_weight')} AS product_weight,
  {dec_sql('product_rating')} AS product_rating,
  {int_sql('product_reviews')} AS product_reviews,
  {date_sql('product_release_date')} AS product_release_date,
  {date_sql('product_expiry_date')} AS product_expiry_date
FROM raw_data
"""

_QUARANTINE_PARTS = (
    [(c, int_sql(c)) for c in INTEGER_COLUMNS]
    + [(c, dec_sql(c)) for c in DECIMAL_COLUMNS]
    + [(c, date_sql(c)) for c in DATE_COLUMNS]
)

# Reference query: present values that their rule cannot read.
QUARANTINE_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_num, id, '{c}' AS column_name, {c} AS raw_value FROM raw_data "
    f"WHERE {c} IS NOT NULL AND trim({c}) <> '' AND ({typed}) IS NULL"
    for c, typed in _QUARANTINE_PARTS
)
