"""Write a copy of a warehouse that keeps all declared constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.lookups import attach_dimension
from salesmart.operators.staging import Staged
from salesmart.plans.audits import audit_warehouse
from salesmart.schemas import FOREIGN_KEYS, NATURAL_KEYS, PRIMARY_KEYS, WAREHOUSE_TABLES
from salesmart.session import output_dir
from salesmart.sources.tables import Tables, read_table, write_table

#: Of rows that share a natural key, the one lowest in these columns stays; then the lowest primary key decides.
KEPT_FIRST = {"dim_supplier": ["contact_name"], "dim_store": ["phone"], "dim_location": []}


def merged_rows(rows: DataFrame, key: str, names: list[str], order: list[str]) -> DataFrame:
    """``old`` and ``new`` key of each row that gives way to another one with the same ``names``, all of them present."""
    named = rows.dropna(subset=names)
    first = named.groupBy(*names).agg(F.min(F.struct(*order, key)).alias("_first"), F.count(F.lit(1)).alias("_rows"))
    both = named.join(first.where("_rows > 1"), names)
    return both.select(F.col(key).alias("old"), F.col(f"_first.{key}").alias("new")).where("old <> new")


def _changed_values(child: DataFrame, column: str, parent: DataFrame, key: str, merged: DataFrame | None) -> DataFrame:
    """The values of a reference that have to change: ``old``, and ``new`` or NULL if no row has that key."""
    used = child.select(F.col(column).alias("old")).where("old IS NOT NULL").distinct()
    lost = used.join(parent.select(F.col(key).alias("old")), "old", "left_anti").withColumn("new", F.lit(None).cast("long"))
    return lost if merged is None else lost.unionByName(merged)


def repair_warehouse(t, folder: str) -> DataFrame:
    """Store repaired copies of the warehouse tables of ``t`` in ``folder``, which must not hold ``t`` itself.

    Rows that share a natural key become one, and references follow it.
    References to no row become NULL. Returns for each table ``existing_rows``,
    ``merged_rows``, ``moved_references`` and ``cleared_references``. Every changed
    reference is listed in the stored table ``changed_references``, and the audit
    of the copy in ``warehouse_audit``. Repeated or missing primary keys are left
    as they are, and the audit shows them.
    """
    spark = t.fact_sales.sparkSession
    stage = Staged(spark, "repair")
    merged = {
        name: stage.write(merged_rows(getattr(t, name), PRIMARY_KEYS[name], columns, KEPT_FIRST[name]))
        for name, columns in NATURAL_KEYS
    }
    counts, changed = [], []
    for name in WAREHOUSE_TABLES:
        table, key = getattr(t, name), PRIMARY_KEYS[name]
        rows = table
        if name in merged:
            rows = rows.join(merged[name].select(F.col("old").alias(key)), key, "left_anti").select(table.columns)
        columns = {column: parent for child, column, parent in FOREIGN_KEYS if child == name}
        for column, parent in columns.items():
            # Stored, these few values have a known size, and the rows needn't be shuffled to meet them.
            values = stage.write(_changed_values(rows, column, getattr(t, parent), PRIMARY_KEYS[parent], merged.get(parent)))
            rows = attach_dimension(rows, values.select(F.col("old").alias(column), F.struct("new").alias(f"_{column}")), column)
        new = {c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.new")).otherwise(F.col(c)) for c in columns}
        write_table(rows.select(*[new.get(c, F.col(c)).alias(c) for c in table.columns]), folder, name)
        counts.append((name, table.count(), read_table(spark, folder, name).count()))
        for column in columns:
            changed.append(
                rows.where(F.col(f"_{column}").isNotNull()).select(
                    F.lit(name).alias("table_name"), F.col(key).alias("row_key"), F.lit(column).alias("column_name"),
                    F.col(column).alias("old_value"), F.col(f"_{column}.new").alias("new_value"),
                )
            )
    write_table(reduce(DataFrame.unionByName, changed), folder, "changed_references")
    for number in range(1, stage.count + 1):
        stage.drop(number)
    write_table(audit_warehouse(Tables(spark, folder)), folder, "warehouse_audit")
    references = read_table(spark, folder, "changed_references").groupBy("table_name").agg(
        F.count("new_value").alias("moved"), F.count_if(F.col("new_value").isNull()).alias("cleared")
    )
    rows = spark.createDataFrame(counts, "table_name string, existing_rows long, kept long").join(references, "table_name", "left")
    return rows.select(
        "table_name", "existing_rows", (F.col("existing_rows") - F.col("kept")).alias("merged_rows"),
        F.coalesce("moved", F.lit(0)).alias("moved_references"), F.coalesce("cleared", F.lit(0)).alias("cleared_references"),
    )


def repair_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair_warehouse(Tables(spark, folder), output_dir(spark, "repaired-warehouse", folder))
