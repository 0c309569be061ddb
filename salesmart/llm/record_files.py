"""Token ids in files of length-delimited binary records, with a separate index.

A record is framed as

    length of the payload   8 bytes
    masked checksum of the length   4 bytes
    payload
    masked checksum of the payload   4 bytes

and its payload holds the document's id (8 bytes), whether it has one (1), the
width of a token id in bytes (1) and the ids. All numbers are little-endian.
Checksums are CRC-32, rotated and shifted so that a checksum stored within
checked data stays harmless. Files follow the order of the document ids.

The index is a Parquet table ``index`` beside the files: where each record
lies, so that a training job can read records in any order. Spark commits it
only when every task has succeeded, and it names just the files of those
attempts; what a lost or repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from salesmart.llm.batches import text_groups
from salesmart.llm.byte_bpe import BYTES_AT_ONCE, PieceTable, encode_texts, id_lists, share_file

_LENGTH, _SUM, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<q?B")
INDEX_COLUMNS = "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint"


def masked(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record from ids given as little-endian 32-bit numbers."""
    if width == 2:
        ids = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
    payload = _HEAD.pack(doc_id or 0, doc_id is not None, width) + ids
    length = _LENGTH.pack(len(payload))
    return b"".join((length, _SUM.pack(masked(length)), payload, _SUM.pack(masked(payload))))


def unframe(source) -> Iterator[tuple[int | None, bytes]]:
    """Document id and ids, as little-endian 32-bit numbers, of each record of an open file."""
    while length := source.read(_LENGTH.size):
        if len(length) < _LENGTH.size or source.read(_SUM.size) != _SUM.pack(masked(length)):
            raise ValueError("damaged record: its length doesn't match the checksum")
        payload = source.read(_LENGTH.unpack(length)[0])
        if source.read(_SUM.size) != _SUM.pack(masked(payload)):
            raise ValueError("damaged record: its payload doesn't match the checksum")
        doc_id, has_id, width = _HEAD.unpack_from(payload)
        ids = payload[_HEAD.size :]
        if width == 2:
            ids = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
        yield doc_id if has_id else None, ids


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that a URI or a local path names."""
    if path.startswith("file:/") and not path.startswith("file:///"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[Callable[[list[str]], Iterator[bytes]], int]:
    """A function from texts to ids, and the bytes that an id needs."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # in a text, their strings are ordinary text
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    cutter = tokenizer.pre_tokenizer
    if tokenizer.normalizer is None and isinstance(cutter, pre_tokenizers.ByteLevel) and not cutter.add_prefix_space:
        # Pieces are merged apart, so the ids of a repeated piece are looked up.
        model, letters = tokenizer.model, _byte_letters()
        table = PieceTable(
            lambda piece: [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(letters))]
        )
        return lambda texts: encode_texts(texts, table), width

    def whole(texts: list[str]) -> Iterator[bytes]:
        for x in tokenizer.encode_batch(texts, add_special_tokens=False):
            yield np.array(x.ids, "<u4").tobytes()

    return whole, width


def _byte_letters() -> dict[int, int]:
    """The visible character by which byte-level vocabularies write each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


def write_records(
    df: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text and write the ids below ``folder``; returns the index.

    ``tokenizer`` is a file of the tokenizers library, and ``end_id`` is put
    after each document. ``id_col`` must hold whole numbers. Records ascend by
    id, nulls first, and among equal ids by text, so repeated rows stay and
    follow each other. Null and empty texts give records with the end id
    alone. Other columns are ignored, whatever their names. An empty table
    gives an empty index. A text is always one record, however long.
    """
    name = share_file(df, tokenizer)
    end = b"" if end_id is None else _SUM.pack(end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = _encoder(SparkFiles.get(name))
        system, base = opened(folder)
        file = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.records"
        sink, offset = None, 0
        try:
            for batch in batches:
                if sink is None:
                    system.create_dir(base, recursive=True)
                    sink = system.open_output_stream(f"{base}/{file}")
                for first, end_row, texts in text_groups(batch.column(1), BYTES_AT_ONCE):
                    rows = []
                    for doc_id, ids in zip(batch.column(0).slice(first, end_row - first).to_pylist(), encode(texts)):
                        record = frame(doc_id, ids + end, width)
                        sink.write(record)
                        rows.append((doc_id, file, offset, len(record), (len(ids) + len(end)) // 4))
                        offset += len(record)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.string(), *[pa.int64()] * 3))],
                        names=["doc_id", "file", "offset", "length", "n_tokens"],
                    )
        finally:
            if sink is not None:
                sink.close()

    chosen = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = chosen.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(
        F.col("id").asc_nulls_first(), F.col("text").asc_nulls_first()
    )
    ordered.mapInArrow(run, INDEX_COLUMNS).write.parquet(f"{folder}/index")
    return df.sparkSession.read.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read a folder of ``write_records`` back and check every checksum.

    Returns ``doc_id``, ``start`` (ids in all records before it) and
    ``token_ids``, an array of int, or with ``as_bytes`` the same as
    little-endian 32-bit numbers. A damaged record stops the job.
    """
    files = (
        spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy("file").collect()
    )  # a row for each file
    starts = [0, *accumulate(row.n for row in files)]
    plan = spark.createDataFrame([(row.file, at) for row, at in zip(files, starts)], "file string, start bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = opened(folder)
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_stream(f"{base}/{file}", buffer_size=1 << 20) as source:
                    for group in _grouped(unframe(source)):
                        doc_ids, ids = zip(*group)
                        at = list(accumulate((len(x) // 4 for x in ids), initial=start))
                        start = at.pop()
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids, pa.int64()),
                                pa.array(at, pa.int64()),
                                pa.array(ids, pa.binary()) if as_bytes else id_lists(ids),
                            ],
                            names=["doc_id", "start", "token_ids"],
                        )

    kind = "binary" if as_bytes else "array<int>"
    return plan.repartition(max(1, len(files))).mapInArrow(run, f"doc_id bigint, start bigint, token_ids {kind}")


def _grouped(records: Iterator[tuple[int | None, bytes]], limit: int = 1 << 23) -> Iterator[list]:
    """Lists of neighbouring records of about ``limit`` bytes."""
    group, size = [], 0
    for record in records:
        group.append(record)
        size += len(record[1]) + 16
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group
