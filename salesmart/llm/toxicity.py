"""Score documents for toxicity with a small recurrent network.

The network is trained on the driver from a bounded sample of labelled
documents, then sent to all tasks. There it reads every text in overlapping
windows of words, and the highest window decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import gated_network as net
from salesmart.llm.batches import in_groups, words_of

#: Labelled documents to learn from, of each kind.
SAMPLE_ROWS = 2_000
#: Longer texts teach by this many stretches of so many characters, spread evenly from start to end.
STRETCHES, STRETCH_CHARS = 20, 1_000
#: Words whose inputs a worker keeps, at some 300 bytes each.
WORDS_KEPT = 200_000


def excerpt(text: Column) -> Column:
    """A text to learn from: whole, or for a long one its stretches, joined by blanks."""
    size = F.length(text)
    starts = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.floor(i * (size - STRETCH_CHARS) / (STRETCHES - 1)))
    parts = F.transform(starts, lambda at: F.substring(text, at.cast("int") + 1, F.lit(STRETCH_CHARS)))
    return F.when(size > STRETCHES * STRETCH_CHARS, F.array_join(parts, " ")).otherwise(text)


def learn(
    documents: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
) -> dict[str, np.ndarray]:
    """Train on up to ``sample_rows`` documents of each label, drawn by a hash of their ids.

    ``usable`` is a condition on the labels' ids. Rows with a null id, text or
    label are passed over here, not when scoring. Long texts teach by an
    ``excerpt``. Without any sample all texts score alike.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
        chosen = some if chosen is None else chosen.unionByName(some)
    # At most two times sample_rows ids, so the texts aren't shuffled.
    texts = documents.select(F.col(id_col).alias("id"), excerpt(F.col(text_col).cast("string")).alias("text"))
    texts = texts.where("text IS NOT NULL")
    # A repeated id teaches once, so the driver gets as many texts as there are chosen ids.
    one = texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    rows = one.collect()
    rows.sort(key=lambda row: (row.id, row.text))
    return net.train([words_of(row.text) for row in rows], np.array([row.label for row in rows], np.float32))


class _Scorer:
    """Scores texts; keeps the inputs of words that it has met."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.numbers: dict[bytes, int] = {}
        self.projected = np.zeros((1, 6 * net.HIDDEN), np.float32)

    def __call__(self, texts: list[str]) -> np.ndarray:
        if len(self.numbers) > WORDS_KEPT:
            self.numbers, self.projected = {}, self.projected[-1:]
        numbers, known = self.numbers, len(self.numbers)
        words = [words_of(text) for text in texts]
        ids = np.array([numbers.setdefault(w, len(numbers)) for own in words for w in own] + [-1], np.int64)
        if len(numbers) > known:
            new = list(numbers)[known:]
            more = net.project(self.weights, net.word_inputs(self.weights, net.word_rows(new)))
            self.projected = np.concatenate([self.projected[:-1], more])
        places, firsts = net.windows(np.array([len(own) for own in words]))
        logits = [
            net.forward(self.weights, self.projected, ids[part]) for part in np.array_split(places, len(places) // 8192 + 1)
        ]
        top = np.maximum.reduceat(np.concatenate(logits), firsts)
        return 1 / (1 + np.exp(-top.astype(np.float64)))


def toxicity_score(spark, weights: dict[str, np.ndarray], text: Column) -> Column:
    """How likely each text is to be toxic, from 0 to 1.

    Every text is read whole. A null or empty text has no words and gets the
    score of an empty window, the same for all such texts.
    """
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch]
            parts = [scorer(texts[first:end]) for first, end in in_groups(texts)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text.cast("string"))
