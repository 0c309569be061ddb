"""Spread rows over shards by jump consistent hashing.

A row's key and the number of shards alone decide its shard, so no table of
ring positions is kept. When a shard is appended, just the rows that belong
into the new one move, one in ``shards + 1`` of them; all others stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_keys

#: Multiplier of the generator that decides a key's next jump.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    left = np.arange(len(keys))
    while len(left):
        keys[left] = keys[left] * _MULTIPLIER + np.uint64(1)
        draw = (keys[left] >> np.uint64(33)).astype(np.float64) + 1
        jump = ((shard[left] + 1) * (2.0**31 / draw)).astype(np.int64)
        left, jump = left[jump < shards], jump[jump < shards]
        shard[left] = jump
    return shard.astype(np.int32)


def shard_of(shards: int, *key: str | Column) -> Column:
    """The shard of each row by the value of its key columns, nulls included."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(*key))


def assign_shards(df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each row goes: ``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 length plus one for a separator, ``slot`` the
    row's place in its shard, from 0 without gaps in the order of the ids, and
    ``grown_shard`` its shard if one more were appended. A null text counts as
    empty. Rows with equal or null ids share a shard and get slots of their
    own. Other columns are ignored; an empty table gives an empty result.

    Slots come from range-partitioned counts, so no shard passes through one
    task, and texts aren't moved.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = df.select(
        shard_of(shards, id_col).alias("shard"),
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(shards + 1, id_col).alias("grown_shard"),
    )
    placed = dense_keys(rows, "place", ["shard", "id", "text_crc32"])
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))  # a row for each shard
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("place") - F.col("first")).alias("slot"),
        "grown_shard",
    )
