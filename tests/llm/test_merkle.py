"""The manifest against a plain tree in Python, with rows changed since."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tests.llm.rows import same_rows

from salesmart.llm import merkle

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(level, claims):
    """The root above ``level``; each claim of (places, digest, siblings) is folded on the way."""
    while len(level) > 1:
        for claim in claims:
            run, slot = divmod(claim[0], 8)
            left, right = level[run * 8 : run * 8 + slot], level[run * 8 + slot + 1 : run * 8 + 8]
            claim[:] = [run, digest(*left, claim[1], *right), claim[2] + left + right]
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0]


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots, claims = [], []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(*r[:3])))
        own = [[i, plain_leaf(r[0], r[1], r[3]), []] for i, r in enumerate(ordered)]
        subroots.append(climb([plain_leaf(*r[:3]) for r in ordered], own))
        claims.append((ordered, own))
    for at, (_, own) in enumerate(claims):
        for claim in own:
            claim[0] = at
    root = climb(subroots, [claim for _, own in claims for claim in own])
    return [
        (r[0], plain_leaf(*r[:3]), subroot, root, digest(*claim[2]), claim[1], claim[1] == root)
        for subroot, (ordered, own) in zip(subroots, claims)
        for r, claim in zip(ordered, own)
    ]


def verify(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, seen string")
    df = df.withColumns({name: F.lit("clash") for name in ["node", "group", "leaf", "first", "size"]})
    return merkle.verify_rows(df, merkle.leaf_hash(*FIELDS), merkle.leaf_hash("doc_id", "lang", "seen"))


def made_up(sizes):
    random.seed(5)
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            text = random.choice([None, "", "Café", "x" * random.randrange(50)])
            rows.append((len(rows) * 7 % 1009, lang, text, random.choice([text, text, "changed"])))
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {"en": 8},
        {"en": 9, None: 1},
        {"en": 530, "fr": 64, "": 65, None: 7, "É": 1, "z": 2},
        {f"l{i}": 1 + i % 3 for i in range(70)},
    ],
)
def test_roots_and_proofs(spark, sizes):
    rows = made_up(sizes)
    same_rows(verify(spark, rows), expected(rows))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "en", "a", "a")] * 3 + [(1, "en", "b", "b"), (None, "en", "c", "x"), (None, None, None, None)]
    same_rows(verify(spark, rows), expected(rows))


def test_no_rows(spark):
    assert verify(spark, []).collect() == []
