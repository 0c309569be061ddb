"""Exact duplicates by recipes of content-defined chunks.

A text is cut where a rolling hash of its last bytes has a fixed pattern, so
equal stretches give equal chunks wherever they stand. A chunk's identifier is
a 64-bit hash, verified against the SHA-256 digests of all chunks that bear it;
different chunks never keep the same identifier. Two texts are equal if their
lists of identifiers are. Only identifiers and digests are shuffled, a few
bytes for each kilobyte of text, and never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import in_groups, texts_of
from salesmart.llm.staging import Staged

#: Bytes of a chunk: at least, on average beyond that, and at most.
LEAST, USUAL, MOST = 512, 1024, 8192
#: Bytes that decide whether a chunk ends after them.
WINDOW = 16
#: A fixed random number for each byte value.
_GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, np.uint32)


def one_blank(text: str) -> bytes:
    """The text in UTF-8 with every run of ASCII white space replaced by one blank."""
    raw = text.encode("utf-8", "surrogatepass")
    out = b" ".join(raw.split())
    if raw[:1].isspace():
        out = b" " + out
    if out != b" " and raw[-1:].isspace():
        out += b" "
    return out


def chunk_ends(texts: list[bytes]) -> list[list[int]]:
    """Where the chunks of each text end."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    rolling = _GEAR[joined]
    width = 1
    while width < WINDOW:  # the hash of 2n bytes from those of n bytes
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    marks = np.flatnonzero(rolling >> np.uint32(32 - USUAL.bit_length() + 1) == 0) + 1
    out = []
    firsts = np.cumsum([0, *map(len, texts)])
    bounds = np.searchsorted(marks, firsts, side="right").tolist()
    for i, text in enumerate(texts):
        start, ends, last = int(firsts[i]), [], 0
        for mark in (marks[bounds[i] : bounds[i + 1]] - start).tolist():
            while mark - last > MOST:
                last += MOST
                ends.append(last)
            if mark - last >= LEAST:
                last = mark
                ends.append(last)
        while len(text) - last > MOST:
            last += MOST
            ends.append(last)
        if len(text) > last:
            ends.append(len(text))
        out.append(ends)
    return out


def recipes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bits: int = 64) -> DataFrame:
    """``id``, ``text_sha256`` and the ``chunks`` (identifier and digest) of every text, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = texts_of(batch.column(1))
            for first, end in in_groups(raw):
                texts = [one_blank(text) for text in raw[first:end]]
                ids, digests, counts = [], [], [0]
                for text, ends in zip(texts, chunk_ends(texts)):
                    for a, b in zip([0, *ends], ends):
                        chunk = text[a:b]
                        ids.append(xxhash.xxh3_64_intdigest(chunk) >> (64 - id_bits))
                        digests.append(hashlib.sha256(chunk).digest())
                    counts.append(len(ids))
                chunks = pa.StructArray.from_arrays(
                    [pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(digests, pa.binary())],
                    names=["id", "digest"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array([hashlib.sha256(text).hexdigest() for text in texts]),
                        pa.ListArray.from_arrays(pa.array(counts, pa.int32()), chunks),
                    ],
                    names=["id", "text_sha256", "chunks"],
                )

    chosen = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(
        run, f"id {kind}, text_sha256 string, chunks array<struct<id:bigint,digest:binary>>"
    )


def _verified(stored: DataFrame) -> DataFrame:
    """``id``, ``text_sha256`` and ``recipe``, an array that is equal just for equal texts, of stored, numbered rows."""
    chunks = stored.select(F.explode("chunks").alias("c")).select("c.*")
    clashing = chunks.groupBy("id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b")
    if clashing.isEmpty():
        return stored.select("id", "text_sha256", F.col("chunks.id").alias("recipe"))
    # Chunks that share an identifier are told apart by their digests.
    own = stored.select("row", F.posexplode("chunks").alias("at", "c")).select("row", "at", "c.*")
    told = own.join(clashing.select("id", F.lit(True).alias("clashes")), "id", "left").select(
        "row", "at", F.struct("id", F.when(F.col("clashes"), F.col("digest")).alias("digest")).alias("name")
    )
    lists = told.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("names"))
    return stored.join(lists, "row", "left").select(
        "id", "text_sha256", F.coalesce(F.col("names.name"), F.array()).alias("recipe")
    )


def exact_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bits: int = 64
) -> DataFrame:
    """Which of equal texts stays: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are after replacing every run of ASCII white space
    by one blank. The smallest id of a group stays; rows that repeat this id
    stay with it. Null texts are equal to empty ones. Null ids are never the
    smallest, unless a group has no other. ``text_sha256`` is of the text with
    single blanks. One row per input row; other columns are ignored, and an
    empty table gives an empty result. Texts of any length are compared whole.
    """
    stage = Staged(df.sparkSession, "recipes")
    numbered = recipes(df, id_col, text_col, id_bits).withColumn("row", F.monotonically_increasing_id())
    texts = _verified(stage.write(numbered))
    groups = texts.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return texts.join(groups, "recipe").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
