"""URL rules and shards, against trying every rule and hashing key by key."""

import re
import zlib
from collections import Counter

import pytest
from tests.conftest import data_dir
from tests.llm.rows import documents, plain, same_rows

from salesmart.llm import sharding, url_rules

RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("block", "example.com", "/de/7"),
    ("allow", "org", "/fr/"),
    ("allow", "m.example.org", ""),
    ("block", "m.example.org", ""),
]
URLS = [
    None,
    "",
    "no scheme/x",
    "http://",
    "http://NET",
    "http://a.Net/?q=http://b.org/fr/",
    "http://example.net/en",
    "http://example.net/en/",
    "http://xexample.net/en/1",
    "HTTP://M.Example.ORG#fr/",
    "http://m.example.org/fr/\n1",
    "http://example.com/de/71/2?x",
    "http://a..example.com/de/",
]


def judge(url):
    """Try all rules on one url."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    best = max(
        (
            (h.count("."), len(p), verdict == "block", h + p, verdict)
            for verdict, h, p in RULES
            if ("." + host).endswith("." + h) and path.startswith(p)
        ),
        default=(None, None, None, None, "allow"),
    )
    return host, path, best[3], best[4]


@pytest.mark.parametrize("at_once", [500_000, 2])
def test_longest_rule_wins(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_rules, "RULES_AT_ONCE", at_once)
    stored = [r.url for r in spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").collect()]
    rows = [(i, url, "clash", "clash") for i, url in enumerate([*URLS, *stored, URLS[3]])]
    df = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    same_rows(url_rules.judge_urls(df, RULES), [(r[0], *judge(r[1])) for r in rows])


def test_no_rules_and_no_urls(spark):
    df = spark.createDataFrame([(1, "http://a.org/b")], "page_id long, url string")
    same_rows(url_rules.judge_urls(df, [], default="block"), [(1, "a.org", "/b", None, "block")])
    assert url_rules.judge_urls(df.limit(0), RULES).count() == 0


def jump(key, shards):
    """Jump consistent hashing of one key, with whole numbers of any size."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2.0**31 / ((key >> 33) + 1)))
    return b


def test_jump_hash():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 2**64, 3000, np.uint64)
    for shards in (1, 2, 16, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [jump(int(k), shards) for k in keys]


def test_assigned_shards(spark):
    df = documents(spark, "sf0.01")
    rows = sharding.assign_shards(df, 16).collect()
    expected = Counter((i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in plain(df))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 2 * min(sizes.values())
    for shard, n in sizes.items():
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(n))
        ids = [r.doc_id for r in own if r.doc_id is not None]
        assert ids == sorted(ids)
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert moved and {r.grown_shard for r in moved} == {16} and len(moved) < len(rows) / 8
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})
    assert sharding.assign_shards(df.limit(0), 16).count() == 0
