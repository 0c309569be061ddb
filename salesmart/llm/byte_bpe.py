"""Encode texts into token ids by byte-level BPE, and decode them.

The vocabulary is a file of ranks: a line holds a token's bytes in base 64
and its id. Texts are cut into pieces by array scans (see ``pretokens``).
Corpora repeat their words, so the merged ids of a piece are kept in a table
per Python worker, of bounded size, and most pieces cost one lookup.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import grouped, in_groups, text_groups
from salesmart.llm.pretokens import piece_starts

#: Pieces whose ids a worker keeps at most.
PIECES_KEPT = 400_000
#: Bytes of text that are encoded or decoded at once. It bounds a worker's memory; a longer text is still handled whole.
BYTES_AT_ONCE = 1 << 19
#: How pieces look; one piece alone is one match.
PIECE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class PieceTable(dict):
    """Ids of each piece as little-endian 32-bit numbers; unknown pieces are merged when asked for.

    Once half of the places are taken, the pieces found so far are set aside,
    and those not asked for again by the next time are dropped.
    """

    def __init__(self, merge: Callable[[str], list[int]], kept: int = PIECES_KEPT):
        super().__init__()
        self.merge, self.kept, self.aside = merge, kept, {}

    def __missing__(self, piece: str) -> bytes:
        if 2 * len(self) >= self.kept:
            self.aside = dict(self)
            self.clear()
        ids = self.aside.get(piece)
        if ids is None:
            merged = self.merge(piece)
            ids = struct.pack(f"<{len(merged)}I", *merged)
        self[piece] = ids
        return ids


def encode_texts(texts: list[str], table: PieceTable) -> Iterator[bytes]:
    """The ids of each text as little-endian 32-bit numbers."""
    for first, end in in_groups(texts):
        joined, starts, firsts = piece_starts(texts[first:end])
        cuts = starts.tolist()
        pieces = map(joined.__getitem__, map(slice, cuts, [*cuts[1:], len(joined)]))
        ids = list(map(table.__getitem__, pieces))
        bounds = firsts.tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield b"".join(ids[a : b - 1])


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def _table(path: str) -> PieceTable:
    encoding = tiktoken.Encoding(
        "ranks", pat_str=PIECE_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}
    )
    return PieceTable(encoding.encode_ordinary)


@lru_cache(maxsize=4)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, and where each id's bytes start and how many they are."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow column of id lists from little-endian 32-bit numbers."""
    offsets = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
    values = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def share_file(df: DataFrame, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name for ``SparkFiles.get``."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode(df: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, by the rank file ``ranks``.

    Returns ``id_col``, ``token_ids`` (array of int) and ``token_ends`` (array
    of int: the byte of the text's UTF-8 form at which each token ends), one
    row per input row, in no set order. Null and empty texts give empty
    arrays. Other columns are ignored, whatever their names; repeated rows and
    null ids stay as they are; an empty table gives an empty result. A text is
    always encoded whole. No token may exceed the vocabulary file: strings of
    special tokens are ordinary text.
    """
    name = share_file(df, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = SparkFiles.get(name)
        table, lengths = _table(path), _token_bytes(path)[2]
        for batch in batches:
            for first, end, texts in text_groups(batch.column(1), BYTES_AT_ONCE):
                ids = id_lists(list(encode_texts(texts, table)))
                ends = np.cumsum(lengths[ids.values.to_numpy()])
                bounds = ids.offsets.to_numpy()
                base = np.append(0, ends)[bounds[:-1]]
                ends = (ends - np.repeat(base, np.diff(bounds))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        ids,
                        pa.ListArray.from_arrays(ids.offsets, pa.array(ends)),
                    ],
                    names=["id", "token_ids", "token_ends"],
                )

    chosen = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(
        run, f"id {kind}, token_ids array<int>, token_ends array<int>"
    ).withColumnRenamed("id", id_col)


def decode(df: DataFrame, ranks: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``, the bytes that the ids in ``ids_col`` stand for.

    All other columns are kept; one named ``out_col`` is replaced. Null and
    empty lists give empty bytes. Null ids and ids outside the vocabulary stop
    the job, since nothing they could stand for would be right.
    """
    name = share_file(df, ranks)

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        data, starts, lengths = _token_bytes(SparkFiles.get(name))
        for lists in batches:
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            for first, end in grouped(sizes.tolist(), BYTES_AT_ONCE // 4):
                ids = lists.slice(first, end - first).flatten()
                if ids.null_count or len(ids) and (pc.min(ids).as_py() < 0 or pc.max(ids).as_py() >= len(lengths)):
                    raise ValueError("an id lies outside the vocabulary")
                ids = ids.to_numpy()
                n = lengths[ids]
                ends = np.cumsum(n)
                # Byte k of the group is byte k - (token's start in the group) of its token.
                at = np.arange(n.sum()) + np.repeat(starts[ids] - (ends - n), n)
                bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes[first:end]))].astype(np.int32)
                yield pa.BinaryArray.from_buffers(
                    pa.binary(), end - first, [None, pa.py_buffer(bounds), pa.py_buffer(data[at])]
                )

    return df.withColumn(out_col, joined(F.col(ids_col)))
