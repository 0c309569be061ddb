"""Benchmark passages, against trying every window at every word."""

import random
import re

import pytest
from tests.conftest import data_dir
from tests.llm.rows import documents, plain

from salesmart.llm import contamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(rows, items, window):
    windows = {}
    for item_id, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(item_id))
    sizes = {len(w) for w in windows}
    out = []
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if owners := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        out.append((i, len(own), len(hit), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("at_once", [1_000_000, 60])
@pytest.mark.parametrize("window", [13, 3])
def test_passages(spark, monkeypatch, tmp_path, at_once, window):
    monkeypatch.setattr(contamination, "WORDS_AT_ONCE", at_once)
    random.seed(2)
    letters = "a b c d e".split()
    made = [" ".join(random.choices(letters, k=n)) for n in (40, 20, 13, 12, 2)]
    items = [(i, text) for i, text in enumerate([*made, made[1], None, "", "---", "Ünï CODE"])]
    if at_once > 60:
        stored = spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet")
        items += [(r.item_id + 100, r.text) for r in stored.collect()]
    extra = [" ".join(random.choices(letters, k=200)) for _ in range(20)]
    extra += ["x. " + made[0].upper() + "! y " + made[0], made[2], made[3], "ünï-code ÜNÏ code"]
    rows = [(10_000 + i, text) for i, text in enumerate(extra)]
    df = documents(spark).select("doc_id", "text")
    if at_once == 60:
        df = df.where("doc_id < 30 or doc_id is null")
    df = df.unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    df.write.parquet(f"{tmp_path}/documents")
    df = spark.read.parquet(f"{tmp_path}/documents")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(df, benchmark, window).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, sorted({p.item_id for p in r.passages})) for r in found]
    assert sorted(got, key=repr) == brute(plain(df), items, window)


def test_passages_are_followed_to_their_end(spark):
    item = " ".join(f"w{i}" for i in range(50))
    text = "before " + " ".join(f"w{i}" for i in range(10, 40)) + " after"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = contamination.find_passages(df, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert [tuple(p) for p in row.passages] == [("7", 1, 30)] and row.n_hit == 30


def test_empty_tables(spark):
    df, none = documents(spark), spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_passages(df, none).where("n_hit > 0 or size(passages) > 0").count() == 0
    assert contamination.find_passages(df.limit(0), none).count() == 0
