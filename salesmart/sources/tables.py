"""Reading and writing stored tables.

Tables are Parquet folders (or single files) named ``<folder>/<name>.parquet``.
Reads are lazy, so Spark prunes unused columns and pushes filters into the
scan of each query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).fact_sales``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Make the stored tables queryable by name in ``spark.sql``."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def write_table(df: DataFrame, folder: str, name: str, mode: str = "overwrite", **options) -> str:
    """Write ``df`` as the table ``name``; by default a rerun replaces the table.

    Spark writes in parallel, one file per task; nothing is funnelled through
    a single partition.
    """
    path = table_path(folder, name)
    df.write.mode(mode).options(**options).parquet(path)
    return path


def parquet_store(spark: SparkSession, folder: str) -> Callable[[str, DataFrame], DataFrame]:
    """A function that replaces a named table in ``folder`` and returns the stored one."""

    def save(name: str, df: DataFrame) -> DataFrame:
        write_table(df, folder, name)
        return read_table(spark, folder, name)

    return save


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: dict[str, str],
    num_partitions: int | None = None,
    create_table_options: str | None = None,
) -> None:
    """Write ``df`` to a database table over JDBC.

    ``mode`` must be given explicitly, because appending twice duplicates rows.
    ``num_partitions`` caps the number of concurrent connections.
    """
    writer = df.write.mode(mode)
    opts = dict(properties)
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    if create_table_options:
        opts["createTableOptions"] = create_table_options
    writer.options(**opts).jdbc(url, table)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table over JDBC, in parallel when a numeric column and bounds are given."""
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def write_tables_jdbc(
    tables: dict[str, DataFrame],
    url: str,
    mode: str,
    properties: dict[str, str],
    order: list[str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Write several tables over JDBC in ``order`` (parents before children).

    Each table is written by parallel tasks; ``num_partitions`` caps the
    number of concurrent connections per table.
    """
    for name in order or list(tables):
        write_jdbc(tables[name], url, name, mode, properties, num_partitions=num_partitions)
