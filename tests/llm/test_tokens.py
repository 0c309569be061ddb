"""Encoding, decoding and record files, against the tokenizers' own libraries."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tests.llm.rows import documents, plain, same_rows
from tokenizers import Tokenizer

from salesmart.llm import byte_bpe, record_files
from salesmart.llm.batches import text_groups, tokenizer_file


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_of_random_texts(library):
    random.seed(3)
    signs = "'''sstmdrevllLx01²３ \n\t 　é́—.,!\x1c中🙂\x85"
    texts = ["".join(random.choices(signs, k=random.randrange(25))) for _ in range(20_000)]
    table = byte_bpe.PieceTable(library.encode_ordinary, kept=100)
    for text, ids in zip(texts, byte_bpe.encode_texts(texts, table)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)


def test_pieces_in_use_are_merged_once():
    merged = []
    table = byte_bpe.PieceTable(lambda piece: merged.append(piece) or [1], kept=10)
    for i in range(100):
        assert table[" the"] == table[str(i)] == b"\1\0\0\0"
        assert len(table) + len(table.aside) <= 10
    assert merged.count(" the") == 1


def test_few_texts_become_strings_at_once():
    texts = ["é" * 50, None, *["a" * 100] * 7, "b" * 1000, ""]
    groups = list(text_groups(pa.array(texts), 250))
    assert [text for *_, group in groups for text in group] == [text or "" for text in texts]
    assert all(len(group) == end - first for first, end, group in groups)
    assert all(sum(len(t.encode()) for t in group) <= 250 or len(group) == 1 for *_, group in groups)


def test_decode_more_than_is_decoded_at_once(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = [f"{i} ñandú " * 30_000 for i in range(6)] + ["", None, "end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    encoded = byte_bpe.encode(df, ranks).selectExpr("doc_id", "if(doc_id = 7, null, token_ids) token_ids")
    found = {row.doc_id: bytes(row.decoded).decode() for row in byte_bpe.decode(encoded, ranks).collect()}
    assert found == {i: text or "" for i, text in enumerate(texts)}


def test_encode_and_decode_documents(spark, library):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    df = documents(spark)
    rows = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks).collect()
    expected = {(i, text): library.encode_ordinary(text) for i, text in plain(df)}
    assert len(rows) == df.count()
    for row in rows:
        text = bytes(row.decoded)
        assert row.token_ids == expected[row.doc_id, text.decode()]
        ends = [0, *row.token_ends]
        assert b"".join(text[a:b] for a, b in zip(ends, ends[1:])) == text
        assert len(ends) == len(row.token_ids) + 1


def test_encode_empty_table(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert byte_bpe.encode(documents(spark).limit(0), ranks).count() == 0


def test_unknown_ids_stop_decoding(spark):
    df = spark.createDataFrame([([99_999_999],)], "token_ids array<int>")
    with pytest.raises(Exception, match="outside the vocabulary"):
        byte_bpe.decode(df, tokenizer_file("byte_bpe_50k.tiktoken")).collect()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_record_files_hold_the_library_s_ids(spark, tmp_path, file):
    df = documents(spark)
    folder = f"{tmp_path}/records"
    index = record_files.write_records(df, folder, tokenizer_file(file), end_id=2)
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    tokenizer.encode_special_tokens = True
    rows = sorted(plain(df), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    ids = [[*x.ids, 2] for x in tokenizer.encode_batch([text for _, text in rows], add_special_tokens=False)]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    same_rows(
        record_files.read_records(spark, folder), [(r[0], at, x) for r, at, x in zip(rows, starts, ids)]
    )
    # The index leads to any single record.
    for entry in index.orderBy("length").limit(5).collect():
        with open(f"{folder}/{entry.file}", "rb") as source:
            source.seek(entry.offset)
            doc_id, data = next(record_files.unframe(source))
        assert (doc_id, len(data) // 4) == (entry.doc_id, entry.n_tokens)


def test_damaged_record_is_noticed(tmp_path):
    record = bytearray(record_files.frame(5, np.arange(9, dtype="<u4").tobytes(), 2))
    assert int.from_bytes(record[8:12], "little") == record_files.masked(bytes(record[:8]))
    assert record_files.masked(b"") == 0xA282EAD8 and zlib.crc32(b"") == 0
    record[20] ^= 1
    (tmp_path / "x").write_bytes(record)
    with open(tmp_path / "x", "rb") as source, pytest.raises(ValueError, match="damaged"):
        list(record_files.unframe(source))


def test_empty_table_gives_empty_records(spark, tmp_path):
    folder = f"{tmp_path}/none"
    index = record_files.write_records(documents(spark).limit(0), folder, tokenizer_file("byte_bpe_50k.json"))
    assert index.count() == 0
    assert record_files.read_records(spark, folder).count() == 0
