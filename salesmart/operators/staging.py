"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from salesmart.session import shared_dir


class Staged:
    """Write results so that what follows reads them instead of computing them again.

    Written tables survive lost executors. ``drop`` removes a table that this
    object wrote and that nothing will read again.
    """

    def __init__(self, spark, name: str):
        self.spark, self.base = spark, shared_dir(spark, name, uuid.uuid4().hex)
        self.count = 0

    def write(self, df: DataFrame, **options: str) -> DataFrame:
        """Store ``df`` and return it as a stored table; ``options`` go to Spark's Parquet writer."""
        self.count += 1
        df.write.options(**options).parquet(f"{self.base}/{self.count}")
        return self.spark.read.schema(df.schema).parquet(f"{self.base}/{self.count}")

    def drop(self, number: int) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{number}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
