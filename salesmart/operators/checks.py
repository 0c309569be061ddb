"""Key integrity audits: declared constraints re-expressed as queries that
return their violations instead of rejecting rows on insert.

Each check groups by the key first, so a table is reduced to one row per key
value before any join; a very frequent value is combined inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or held by two or more rows."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"),
        F.col("key_value").cast("long").alias("key_value"),
        "row_count",
    )


def unique_violations(
    df: DataFrame, table: str, columns: list[str], nulls_distinct: bool = True
) -> DataFrame:
    """Natural key values held by two or more rows.

    With ``nulls_distinct`` (the SQL default) a key containing any NULL is
    exempt; otherwise NULLs compare equal and such keys are checked too.
    """
    rows = df.select(*columns)
    if nulls_distinct:
        rows = rows.dropna(subset=columns)
    counts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"),
        F.array(*[F.col(c).cast("string") for c in columns]).alias("key_parts"),
        "row_count",
    )


def foreign_key_violations(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Non-NULL references that match no parent key, with the rows holding each."""
    refs = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = parent.select(F.col(parent_key).alias("key_value")).where(F.col("key_value").isNotNull())
    return refs.join(keys, "key_value", "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("key_value").cast("long").alias("key_value"),
        "row_count",
    )
