"""Joins used to resolve descriptive values to dimension keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.rules import blank_key


def blank_tolerant_lookup(
    dim: DataFrame,
    key: str,
    match_parts: list[str],
    null_parts: list[str] = (),
) -> DataFrame:
    """Reduce ``dim`` to one key per blank-normalised value of ``match_parts``.

    Only rows whose ``null_parts`` are strictly NULL qualify. NULL and '' are
    equal when matching, so two rows such as ``(X, NULL)`` and ``(X, '')`` can
    both qualify; the lowest key wins so that a lookup never multiplies rows.
    The output has one column ``_m_<part>`` per match part and ``key``.
    """
    qualifies = F.lit(True)
    for p in null_parts:
        qualifies = qualifies & F.col(p).isNull()
    return (
        dim.where(qualifies)
        .groupBy(*[blank_key(p).alias(f"_m_{p}") for p in match_parts])
        .agg(F.min(key).alias(key))
    )


def attach_by_blank_key(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    values: dict[str, Column | str],
    alias: str | None = None,
) -> DataFrame:
    """Left-join a blank-tolerant lookup; ``values`` maps each match part to a column of ``df``.

    Unmatched rows keep a NULL key. The join is an equi-join on the
    normalised values, so Spark may broadcast or shuffle it as sizes require.
    """
    left = df
    for part, value in values.items():
        col = F.col(value) if isinstance(value, str) else value
        left = left.withColumn(f"_m_{part}", blank_key(col))
    joined = left.join(lookup, [f"_m_{p}" for p in values], "left").drop(
        *[f"_m_{p}" for p in values]
    )
    if alias and alias != key:
        joined = joined.withColumnRenamed(key, alias)
    return joined


# Number of buckets over which rows with a NULL lookup key are spread.
NULL_KEY_BUCKETS = 1024


def spread_key(key, *spread_by) -> Column:
    """Join key that keeps rows with a NULL ``key`` from piling onto one task.

    A NULL key never matches in an equi-join, but hash partitioning sends
    every such row to the same task. The struct (key, bucket) has bucket 0
    for real keys, and for NULL keys a hash bucket of ``spread_by``, so the
    unmatched rows spread over the cluster; they match nothing, because the
    dimension side has bucket 0 only.
    """
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.when(
        k.isNull(), F.pmod(F.xxhash64(*spread_by), F.lit(NULL_KEY_BUCKETS)) + 1
    ).otherwise(F.lit(0).cast("long"))
    return F.struct(k.alias("k"), bucket.alias("b"))


def dimension_key(key) -> Column:
    """The dimension side of :func:`spread_key`: (key, 0)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.struct(k.alias("k"), F.lit(0).cast("long").alias("b"))


def attach_dimension(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join ``dim`` on ``key``; rows with a NULL key are spread over all tasks."""
    keyed = dim.withColumn("_jk", dimension_key(key)).drop(key)
    return df.withColumn("_jk", spread_key(key, *df.columns)).join(keyed, "_jk", "left").drop("_jk")


def first_per_key(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the row lowest in ``order`` (NULL first, text by code point).

    Repeated rows are dropped first, by hashing; only the distinct ones are
    sorted to take the minimum, so a very frequent key stays cheap. ``min``
    over a struct compares field by field with NULL lowest.
    ``order`` must include every column of ``keep`` so that the chosen row is
    fully determined.
    """
    fields = list(dict.fromkeys(list(order) + list(keep)))
    chosen = df.select(key, *fields).distinct().groupBy(key).agg(F.min(F.struct(*fields)).alias("_first"))
    return chosen.select(key, *[F.col(f"_first.{c}").alias(c) for c in fields])
