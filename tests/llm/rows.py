"""Small inputs for the text operators, with every odd case in them."""

import random

from pyspark.sql import functions as F

from tests.conftest import data_dir

#: Null, empty, blank and repeated texts, texts that differ in white space, and unusual characters.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\t ",
    "one",
    "one two",
    "one  two",
    "one\ttwo ",
    "It's we'll they're 'sabc ''s x'll y'LL",
    "naïve façade — 1²３ “quoted” 　wide 日本語のテキスト 🙂🙂 á",
    "\x1cline\x85next\xa0nbsp",
    "tail\n\n\n",
    "<|endoftext|> is ordinary text",
]


def documents(spark, scale="sf0.001"):
    """Stored documents and the odd rows; some twice, one without an id, with extra columns."""
    random.seed(7)
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    long_text = " ".join(random.choice(words) for _ in range(60_000))
    odd = [(1_000_000 + i, text) for i, text in enumerate([*ODD_TEXTS, long_text])]
    odd += [odd[5], odd[8], (None, "no id"), (None, None), (-5, "one two")]
    stored = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text")
    rows = stored.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    names = ["id", "score", "shard", "fingerprint", "n_words", "row_key", "chunks", "token_ids", "start"]
    return rows.withColumns({name: F.lit("clash") for name in names})


def plain(df):
    """Ids and texts as Python values, nulls as empty texts."""
    return [(row.doc_id, row.text or "") for row in df.select("doc_id", "text").collect()]


def same_rows(df, expected):
    """Compare rows without regard to their order."""
    key = repr
    assert sorted(map(tuple, df.collect()), key=key) == sorted(map(tuple, expected), key=key)
