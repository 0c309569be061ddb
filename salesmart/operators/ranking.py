"""Top-k selections with explicit, total tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in column ``rank``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most k rows per task, so no task ever holds more than k rows per input
    partition. The numbering window then runs over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def top_k_per_group(
    df: DataFrame, groups: list[str], order: list[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    Spark plans the filter on ``row_number`` as a group limit that is applied
    before and after the shuffle, so each task keeps only k rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
