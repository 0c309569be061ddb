"""Exact and near duplicates, against comparing all texts."""

import hashlib
import random
import re

import pytest
import xxhash
from tests.llm.rows import documents, plain, same_rows

from salesmart.llm import chunk_dedup, simhash
from salesmart.operators.components import connected_components
from salesmart.llm.staging import only_rows, with_row_key


def smallest(ids):
    """The smallest id; null only if there is no other."""
    return min((i for i in ids if i is not None), default=None)


@pytest.mark.parametrize("id_bits", [64, 3])
def test_exact_duplicates(spark, id_bits):
    # With 3 bits, different chunks share an identifier and must be told apart.
    df = documents(spark)
    rows = [(i, re.sub(r"[ \t-\r]+", " ", text)) for i, text in plain(df)]
    groups = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    expected = []
    for i, text in rows:
        keep = smallest(groups[text])
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((i, keep, len(groups[text]), i == keep, digest))
    same_rows(chunk_dedup.exact_duplicates(df, id_bits=id_bits), expected)


def test_chunks_follow_the_content():
    random.seed(1)
    text = bytes(random.choices(b"abcdefgh ", k=40_000))
    before, after = chunk_dedup.chunk_ends([text, b"zz" + text])
    for ends, size in ((before, len(text)), (after, len(text) + 2)):
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        assert sum(sizes) == size and max(sizes) <= chunk_dedup.MOST
        assert min(sizes[:-1]) >= chunk_dedup.LEAST
    assert len({e + 2 for e in before} & set(after)) > len(before) * 0.7
    assert chunk_dedup.chunk_ends([b"", b"x"]) == [[], [1]]


def fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance):
    """The smallest value that each reaches over close pairs, by comparing all pairs."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if label[b] < label[a] and (a ^ b).bit_count() <= distance:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates(spark):
    df = documents(spark)
    rows = [(i, fingerprint(text, 3)) for i, text in plain(df)]
    label = groups_of({p for _, p in rows}, 3)
    members = {}
    for i, p in rows:
        members.setdefault(label[p], []).append(i)
    same_rows(simhash.near_duplicates(df), [(i, f"{p:016x}", smallest(members[label[p]])) for i, p in rows])


@pytest.mark.parametrize("limit", [1 << 16, 16])
def test_links_connect_all_close_fingerprints(spark, limit):
    # A dense family, chains of close ones, and values that no other is close to.
    random.seed(5)
    family = [0xDEADBEEF00000000 | random.getrandbits(7) << 20 for _ in range(150)]
    chain = [0x0F0F]
    for _ in range(60):
        chain.append(chain[-1] ^ 1 << random.randrange(64) ^ 1 << random.randrange(64))
    prints = {*family, *chain, *(random.getrandbits(64) for _ in range(100)), 0, (1 << 64) - 1}
    df = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    parts = connected_components(simhash.link_fingerprints(df, 3, limit=limit)).collect()
    found = {row.node: row.component for row in parts}
    groups = {}
    for p in prints:
        groups.setdefault(found.get(simhash._signed(p), simhash._signed(p)), set()).add(p)
    expected = {}
    for p, first in groups_of(prints, 3).items():
        expected.setdefault(first, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 200)] + [(500, 501), (501, 500), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert chunk_dedup.exact_duplicates(none).count() == 0


def test_only_rows_tells_repeated_rows_apart(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, row_key string").write.parquet(f"{tmp_path}/t")
    df, key = with_row_key(spark.read.parquet(f"{tmp_path}/t"))
    first = df.groupBy("doc_id").min("doc_id")
    assert first.count() == 3
    keep = df.groupBy("doc_id").agg({key: "min"}).toDF("doc_id", "key").select("key")
    dropped = df.select(key).subtract(keep)
    same_rows(only_rows(df, key, dropped), [(1, "a"), (None, "b"), (2, None)])


def test_row_keys_stay_when_a_table_is_read_in_other_partitions(spark, tmp_path):
    spark.range(0, 800, 1, 8).withColumnRenamed("id", "doc_id").write.parquet(f"{tmp_path}/t")
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, 1)
        df, key = with_row_key(spark.read.parquet(f"{tmp_path}/t"))
        df.where("doc_id % 2 = 1").select(key).write.parquet(f"{tmp_path}/dropped")
        spark.conf.set(setting, 8)
        same_rows(only_rows(df, key, spark.read.parquet(f"{tmp_path}/dropped")), [(i,) for i in range(0, 800, 2)])
    finally:
        spark.conf.unset(setting)
