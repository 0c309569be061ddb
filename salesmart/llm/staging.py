"""Tell the rows of a table apart, drop some of them where they lie, and send few at once to Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.staging import Staged

#: Rows with long values that go to Python in one Arrow batch.
ROWS_AT_ONCE = 1000


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send at most ``ROWS_AT_ONCE`` rows to Python in one Arrow batch.

    Spark and its Python workers hold whole batches, several at a time, so long
    texts and lists take much memory otherwise. A smaller setting stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= ROWS_AT_ONCE:
        spark.conf.set(name, ROWS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _free_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name += "_"
    return name


def with_row_key(df: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``df`` with a column that tells all rows apart, repeated ones too, and orders them by id, null ids last.

    Rows of a stored table are known by their file and their place in it, which
    stay the same however many executors read it. Rows of anything else are
    numbered and stored first, since numbers given again in another pass could
    mean other rows. Returns the rows and the name of the column.
    """
    name = _free_name(df, "row_key")
    missing = F.col(id_col).isNull().alias("missing")
    try:
        place = df.metadataColumn("_metadata")
        file, row = F.xxhash64(place["file_path"]), place["row_index"]
        return df.withColumn(name, F.struct(missing, F.col(id_col).alias("id"), file.alias("file"), row.alias("row"))), name
    except AnalysisException:  # not read from files
        row = F.monotonically_increasing_id()
        key = F.struct(missing, F.col(id_col).alias("id"), F.lit(0).cast("long").alias("file"), row.alias("row"))
        return Staged(df.sparkSession, "numbered-rows").write(df.withColumn(name, key)), name


def only_rows(df: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``key`` from ``with_row_key`` is in ``dropped``, and without that column.

    The dropped keys are stored first. Their size is known then, and unless there
    are very many, Spark sends them to the rows instead of shuffling the rows.
    """
    column = F.col(dropped.columns[0])
    gone = Staged(df.sparkSession, "dropped-rows").write(dropped.select(column["file"].alias("file"), column["row"].alias("row")))
    file, row = _free_name(df, "gone_file"), _free_name(df, "gone_row")
    gone = gone.toDF(file, row)
    same = (F.col(key)["file"] == F.col(file)) & (F.col(key)["row"] == F.col(row))
    return df.join(gone, same, "left_anti").drop(key)
