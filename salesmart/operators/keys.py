"""Deterministic dense surrogate keys.

``row_number()`` over an unpartitioned window would move every row into one
task. Instead the rows are range-partitioned on the key order and sorted
inside each partition; every row records its partition and position, and
the rows are written once as a staging table in the shared checkpoint
folder. From that table each partition's size is counted (one number per
partition, read from a single column), the running total of the earlier
partitions' sizes becomes the partition's offset, and a row's key is its
offset plus its position inside the partition.

The result equals a global ``row_number`` over the same order for any
partition count, so a key always names the same content on the same input.
Because the numbered rows come from the stored copy, every later use of the
table (a child table's lookup, a write, an audit) sees the same keys, even
when an executor is lost and its work is redone; and plans that use the
table do not recompute it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import shared_dir

# monotonically_increasing_id() puts the partition index above bit 33 and
# the position inside the partition below it.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1

_folder: ContextVar[str | None] = ContextVar("folder", default=None)


@contextmanager
def short_lived_keys(spark: SparkSession) -> Iterator[None]:
    """Remove the staging tables of all keys numbered inside the block at its end.

    Tables with such keys have to be written to their targets before that.
    """
    folder = shared_dir(spark, "keys", f"run-{uuid.uuid4().hex}")
    before = _folder.set(folder)
    try:
        yield
    finally:
        _folder.reset(before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def dense_keys(
    df: DataFrame,
    key: str,
    order: list[str] | None = None,
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Prepend ``key`` = 1..N numbered by ``order`` (default: all columns), NULLs first.

    Rows that tie on every ordering column are interchangeable, so their keys
    may be swapped among them without changing the result. With ``distinct``
    equal rows become one; ordered by all columns, they meet in the same range,
    so that takes no further shuffle. The call runs the
    numbering (two small jobs besides the sort) and returns a table read from
    the checkpoint folder.
    """
    spark = df.sparkSession
    if distinct and order:
        raise ValueError("distinct rows are ordered by all columns")
    order = list(order or df.columns)
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    staging = f"{_folder.get() or shared_dir(spark, 'keys')}/{key}-{uuid.uuid4().hex}"
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges of a small table; merged ranges stay in order, so the numbering
    # is unchanged and a small dimension is not written as many tiny files.
    ranged = (
        df.repartitionByRange(partitions, *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    )
    if distinct:
        ranged = ranged.distinct()
    (
        ranged.sortWithinPartitions(*sort_cols)
        .withColumn("_row", F.monotonically_increasing_id())
        .write.parquet(staging)
    )
    stored = spark.read.parquet(staging)
    part = F.shiftright("_row", _POSITION_BITS)
    # One row per non-empty partition: bounded by the partition count.
    sizes = dict(stored.groupBy(part.alias("p")).count().collect())
    parts = sorted(sizes)
    offsets = [0] + list(accumulate(sizes[p] for p in parts))[:-1]
    # One row per partition, so broadcasting it is bounded by the partition count.
    table = spark.createDataFrame(
        [(int(p), int(o)) for p, o in zip(parts, offsets)], "_part long, _offset long"
    )
    numbered = (
        stored.withColumn("_part", part)
        .join(F.broadcast(table), "_part")
        .withColumn(key, F.col("_offset") + F.col("_row").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(1))
    )
    return numbered.select(key, *df.columns)
