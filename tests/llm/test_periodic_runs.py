"""Periodic runs against comparing all words of each text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import documents, plain, same_rows

from salesmart.llm import periodic_runs
from salesmart.llm.recompression import common_lengths, grammar, mirrored


def brute_force(words):
    """For each period, the stretches that can't be longer; the smallest period of each."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i + q - start
                if length >= max(6, 4 * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(size, letters):
    words = []
    while len(words) < size:
        part = random.choices(letters, k=random.randrange(1, 9))
        words += part * random.choice([1, 1, 3, 5, 9]) + part[: random.randrange(9)]
    return words[:size]


@pytest.mark.parametrize("seed", range(6))
def test_common_lengths(seed):
    random.seed(seed)
    words = np.array(repetitive(random.choice([1, 2, 7, 300]), range(1 + seed)))
    size = len(words)
    left, right = np.triu_indices(size, 1)
    levels = grammar(words)

    def alike(a, b, step):
        n = 0
        while 0 <= a < size and 0 <= b < size and words[a] == words[b]:
            a, b, n = a + step, b + step, n + 1
        return n

    ahead = common_lengths(levels, left, right)
    assert ahead.tolist() == [alike(a, b, 1) for a, b in zip(left, right)]
    back = common_lengths(mirrored(levels), size - 1 - right, size - 1 - left)
    assert back.tolist() == [alike(a, b, -1) for a, b in zip(left, right)]


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_runs(spark, monkeypatch, at_once):
    """Made-up texts that repeat words, beside stored and odd ones."""
    monkeypatch.setattr(periodic_runs, "POINTS_AT_ONCE", at_once)
    random.seed(3)
    texts = ["a " * n for n in range(9)] + ["a b " * n for n in range(6)] + ["x " * 2000 + "y " * 30 + "x " * 2000]
    texts += [" \n".join(repetitive(random.randrange(400), "ab çd"[: 1 + i % 5].split() or ["a"])) for i in range(60)]
    made_up = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    df = documents(spark).where(F.length("text").isNull() | (F.length("text") < 9000)).select("doc_id", "text")
    df = df.unionByName(made_up).withColumns({"id": F.lit(0), "runs": F.lit(0)})
    rows = periodic_runs.find_runs(df).withColumn("best", periodic_runs.strongest(F.col("runs"))).collect()
    expected, bests = [], []
    for doc_id, text in plain(df):
        words = [w.decode() for w in text.encode().split()]
        runs = brute_force(words)
        expected.append((doc_id, runs, collapse(words, runs)))
        bests.append(max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None))
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sorted((r.best and tuple(r.best) for r in rows), key=repr) == sorted(bests, key=repr)


def test_no_rows_and_a_very_long_text(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    same_rows(periodic_runs.find_runs(df), [])
    words = [str(i) for i in range(150_000)] + ["tick", "tock"] * 90_000
    df = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    same_rows(periodic_runs.find_runs(df).select("runs"), [([(150_000, 180_000, 2)],)])
