"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints that differ in at most k bits agree on at least ``blocks`` - k
of ``blocks`` blocks of bits. So each fingerprint goes to one bucket for every
choice of that many blocks, a close pair meets in some bucket, and the bits are
compared only there. A bucket gives each fingerprint at most one link, towards
the smallest one that it is connected to, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import in_groups, texts_of
from salesmart.llm.staging import Staged
from salesmart.operators.components import connected_components

#: Blocks of a fingerprint. More blocks make buckets of fewer fingerprints but more of them.
BLOCKS = 6
#: Fingerprints that one task compares with each other. Larger buckets are
#: dealt again by some of the bits that they don't share yet.
BUCKET_LIMIT = 1 << 16
SEED = 42
_ALL = (1 << 64) - 1


def simhash(texts: list[str], shingle: int) -> np.ndarray:
    """The fingerprint of each text as an unsigned 64-bit number."""
    out = np.zeros(len(texts), np.uint64)
    for first, end in in_groups(texts):
        hashes, counts = [], []
        for text in texts[first:end]:
            words = text.encode("utf-8", "surrogatepass").lower().split()
            shingles = (
                map(b" ".join, zip(*(words[i:] for i in range(shingle))))
                if len(words) > shingle
                else [b" ".join(words)] * bool(words)
            )
            own = list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)))
            hashes += own
            counts.append(len(own))
        counts = np.array(counts)
        some = np.flatnonzero(counts)
        if len(some):
            starts = (np.cumsum(counts) - counts)[some]
            raw = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
            ones = np.add.reduceat(np.unpackbits(raw, axis=1, bitorder="little"), starts, axis=0, dtype=np.int32)
            bits = ones * 2 > counts[some, None]
            out[first + some] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(df: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (bigint, the same 64 bits) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = simhash(texts_of(batch.column(1)), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["id", "fingerprint"])

    chosen = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, f"id {chosen.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _split(bits: list[int], parts: int) -> list[int]:
    """Masks that divide the given bit positions into neighbouring parts."""
    return [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits, np.int64), parts)]


def _block_masks(blocks: int, distance: int) -> list[int]:
    parts = _split(list(range(64)), blocks)
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _finer(shared: int, distance: int) -> list[int]:
    """Masks that share more bits, one of which any close pair still agrees on."""
    rest = [b for b in range(64) if not shared >> b & 1]
    return [shared | part for part in _split(rest, distance + 1)]


def _links_in(found: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each of the sorted fingerprints in a bucket to the smallest one it is connected to."""
    roots, others = [], []
    left = found
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for some in np.array_split(front, -(-len(front) * len(left) // (1 << 20))):
                near |= (np.bitwise_count(some[:, None] ^ left[None, :]) <= distance).any(axis=0)
            front, left = left[near], left[~near]
            others.append(front)
            roots.append(np.full(len(front), root))
    if not others:
        return found[:0], found[:0]
    return np.concatenate(roots), np.concatenate(others)


def _bucket_links(distance: int, limit: int):
    """A function over rows sorted by bucket: links, or the fingerprints of buckets over the limit."""
    limit = max(limit, 16)  # with four open bits or fewer, a bucket can't be dealt again

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(a, b, shared=None):
            shared = pa.nulls(len(a), pa.int64()) if shared is None else pa.array(np.full(len(a), shared))
            b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b, shared], names=["a", "b", "shared"])

        def close(bucket):
            """Links of a bucket that has ended."""
            if sum(map(len, bucket)) > 1:
                links.append(_links_in(np.concatenate(bucket), distance))

        key, bucket, over = None, [], False
        for rows in batches:
            shared, part, prints = (c.to_numpy() for c in rows.columns)
            prints = prints.view(np.uint64)
            new = np.flatnonzero((shared[1:] != shared[:-1]) | (part[1:] != part[:-1])) + 1
            bounds = np.concatenate([[0], new, [len(prints)]])
            sizes = np.diff(bounds)
            links: list = []
            # Only the first and last bucket can go on in other batches; of
            # the others, those with one fingerprint have no links.
            last = len(sizes) - 1
            for i in [0, *(np.flatnonzero(sizes[1:-1] > 1) + 1).tolist(), *([last] if last else [])]:
                at = bounds[i]
                here = (int(shared[at]), int(part[at]))
                if here != key:
                    close(bucket)
                    key, bucket, over = here, [], False
                bucket.append(prints[at : bounds[i + 1]])
                if over or sum(map(len, bucket)) > limit:
                    for some in bucket:
                        yield batch(some, None, here[0])
                    bucket, over = [], True
            if links:
                yield batch(*map(np.concatenate, zip(*links)))
        links = []
        close(bucket)
        if links:
            yield batch(*links[0])

    return run


def link_fingerprints(
    prints: DataFrame, distance: int, blocks: int = BLOCKS, limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Links ``a`` < ``b`` that connect all distinct fingerprints as if every close pair were linked."""
    if not 0 <= distance < blocks:
        raise ValueError("the distance must be less than the number of blocks")
    stage = Staged(prints.sparkSession, "fingerprint-links")

    def dealt(rows: DataFrame, masks: list[int]) -> DataFrame:
        """Each fingerprint's buckets; a bucket is a mask and the bits under it."""
        mask = F.explode(F.array(*(F.lit(_signed(m)).cast("long") for m in masks)))
        buckets = rows.select(mask.alias("shared"), "fingerprint")
        return buckets.select("shared", F.col("fingerprint").bitwiseAND(F.col("shared")).alias("part"), "fingerprint")

    rows = dealt(prints.select("fingerprint").distinct(), _block_masks(blocks, distance))
    found = []
    while True:
        sorted_rows = rows.repartition("shared", "part").sortWithinPartitions("shared", "part", "fingerprint")
        links = stage.write(
            sorted_rows.mapInArrow(_bucket_links(distance, limit), "a bigint, b bigint, shared bigint")
        )
        found.append(links.where("b is not null").select("a", "b"))
        crowded = links.where("b is null")
        shares = [row.shared for row in crowded.select("shared").distinct().collect()]  # a row for each mask
        if not shares:
            break
        rows = None
        for shared in shares:
            own = crowded.where(F.col("shared") == shared).select(F.col("a").alias("fingerprint")).distinct()
            more = dealt(own, _finer(shared & _ALL, distance))
            rows = more if rows is None else rows.unionByName(more)
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def near_duplicates(
    df: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    blocks: int = BLOCKS,
) -> DataFrame:
    """Group texts whose fingerprints link up: ``id_col``, ``fingerprint`` (hex) and ``component_id``.

    A fingerprint has a bit for each of 64 hash bits that is set in over half
    of the text's shingles of ``shingle`` words; a text of fewer words is one
    shingle. Two texts link if at most ``distance`` bits differ, and
    ``component_id`` is the smallest id that links lead to, the text's own
    included. Null, empty and blank texts have the fingerprint zero and link
    like any other. Repeated rows stay; a null id takes part but is never the
    smallest, unless a group has no other. Other columns are ignored; an empty
    table gives an empty result. Whole texts count, however long.
    """
    stage = Staged(df.sparkSession, "fingerprints")
    prints = stage.write(fingerprints(df, shingle, id_col, text_col))
    parts = connected_components(link_fingerprints(prints, distance, blocks))
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    grouped = stage.write(
        firsts.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
