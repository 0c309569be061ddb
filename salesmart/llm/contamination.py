"""Find benchmark passages that documents repeat word for word.

Documents are indexed, not the benchmark: each group of documents in a task
gets a suffix array over its words. Every suffix of every benchmark item is
looked up in it by binary search, which finds all places where at least
``window`` words agree, and these matches are then followed to their full
length. Words that no item has can't be part of a match, so the array covers
only runs of benchmark words that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import in_groups, texts_of, words_of
from salesmart.operators.staging import Staged

#: Characters of text that share a suffix array.
SHARD_CHARS = 1 << 22
#: Benchmark words that go to the executors at once, some 100 bytes each. A
#: larger benchmark is searched in several passes over the documents.
WORDS_AT_ONCE = 1_000_000


class Suffixes:
    """All starts of windows in a set of benchmark items."""

    def __init__(self, items: list[tuple], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids = [item_id for item_id, _ in items]
        words, starts, lengths, owners = [], [], [], []
        for i, (_, text) in enumerate(items):
            own = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text or "")]
            need = min(window, len(own))
            for at in range(len(own) - need + 1 if own else 0):
                starts.append(len(words) + at)
                lengths.append(need)
                owners.append(i)
            words += [*own, 0]
        # Items end with zeros, which match nothing.
        self.words = np.array([*words, *[0] * window], np.int32)
        self.starts, self.lengths, self.owners = (np.array(x, np.int64) for x in (starts, lengths, owners))
        self.shortest = int(self.lengths.min()) if starts else 0

    def find(self, documents: np.ndarray) -> np.ndarray:
        """Longest matches in words given as numbers, zero for unknown words and between documents.

        Rows of (suffix, start in ``documents``, length). A match that merely
        goes on from one word earlier is left out.
        """
        none = np.zeros((0, 3), np.int64)
        if not self.shortest:
            return none
        edges = np.diff(np.concatenate([[0], documents != 0, [0]]).astype(np.int8))
        first, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = end - first >= self.shortest
        first, size = first[long], (end - first)[long] + 1
        if not len(first):
            return none
        # The runs, each with the zero that ends it, and where their words stood.
        runs = np.cumsum(size) - size
        origin = np.arange(size.sum()) + np.repeat(first - runs, size)
        text = np.append(documents, 0)[origin]
        text = np.concatenate([text, np.zeros(self.window, text.dtype)])
        order = _suffix_order(text, len(origin), self.window)

        low, high = self._search(text, order, False), self._search(text, order, True)
        count = high - low
        suffix = np.repeat(np.arange(len(count)), count)
        at = order[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]

        # Keep matches that don't go on from the word before, then follow them.
        start = self.starts[suffix]
        whole = self.lengths[suffix] == self.window
        before = np.where(start > 0, self.words[start - 1], 0)
        goes_on = whole & (before != 0) & (at > 0) & (text[at - 1] == before)
        suffix, at, start, whole = (x[~goes_on] for x in (suffix, at, start, whole))
        length = self.lengths[suffix].copy()
        alive = np.flatnonzero(whole)
        while len(alive):
            a, b = self.words[start[alive] + length[alive]], text[at[alive] + length[alive]]
            alive = alive[(a == b) & (a != 0)]
            length[alive] += 1
        return np.stack([suffix, origin[at], length], axis=1)

    def _search(self, text: np.ndarray, order: np.ndarray, after: bool) -> np.ndarray:
        """By binary search, for every suffix, how many places come before it (or up to it)."""
        low = np.zeros(len(self.starts), np.int64)
        high = np.full(len(self.starts), len(order))
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            place, start, left = order[middle], self.starts[open_], self.lengths[open_]
            smaller = np.full(len(open_), after)  # if all words agree
            undecided = np.arange(len(open_))
            for k in range(self.window):
                undecided = undecided[left[undecided] > k]
                a, b = text[place[undecided] + k], self.words[start[undecided] + k]
                smaller[undecided] = np.where(a == b, smaller[undecided], a < b)
                undecided = undecided[a == b]
                if not len(undecided):
                    break
            low[open_] = np.where(smaller, middle + 1, low[open_])
            high[open_] = np.where(smaller, high[open_], middle)
        return low


def _suffix_order(text: np.ndarray, size: int, depth: int) -> np.ndarray:
    """The first ``size`` places of ``text``, sorted by at least ``depth`` words from there on."""
    rank = text.astype(np.int64)
    known = 1
    while known < depth:
        later = np.zeros_like(rank)
        later[:-known] = rank[known:]
        _, rank = np.unique(rank * (rank.max() + 1) + later, return_inverse=True)
        known *= 2
    return np.argsort(rank[:size], kind="stable")


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark passages in each document: ``id_col``, ``n_words``, ``n_hit`` and ``passages``.

    A passage repeats at least ``window`` words of an item, or all words of an
    item with fewer. ``passages`` is an array of structs, each with the item's
    id as a string, the first word in the document (from 0) and the number of
    words; passages are as long as the match goes. ``n_hit`` counts the
    document's words in any passage. Null and empty texts have no words, and
    an empty or null item matches nothing. Repeated rows and null ids stay;
    items with equal texts are found each. Other columns are ignored; empty
    tables are fine on either side.
    """
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words bigint, passages array<struct<item_id:string,first:bigint,n_words:bigint>>"
    context = documents.sparkSession.sparkContext

    def passes() -> Iterator[Suffixes]:
        """The benchmark, read in parts of bounded size."""
        part, size = [], 0
        items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string"))
        for item_id, text in items.toLocalIterator():
            part.append((item_id, text))
            size += len(text or "") // 4 + 1
            if size >= WORDS_AT_ONCE:
                yield Suffixes(part, window)
                part, size = [], 0
        yield Suffixes(part, window)

    parts = passes()
    first, second = next(parts), next(parts, None)
    if second is None:
        result = chosen.mapInArrow(_search_documents(context.broadcast(first)), schema)
    else:
        # Rows keep their stored numbers in all passes, and one part of the benchmark is held at a time.
        stage = Staged(documents.sparkSession, "benchmark-passages")
        row = F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id")
        numbered = stage.write(chosen.select(row, "text"))
        by_row = f"id struct<id:{kind},row:bigint>, " + schema.split(", ", 1)[1]
        result = None
        for suffixes in chain([first, second], parts):
            shared = context.broadcast(suffixes)
            found = stage.write(numbered.mapInArrow(_search_documents(shared), by_row))
            shared.destroy()
            result = found if result is None else result.unionByName(found)
        result = result.groupBy("id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages")
        ).withColumn("id", F.col("id.id"))
    return result.select(
        F.col("id").alias(id_col), "n_words", _covered(F.col("passages")).alias("n_hit"), "passages"
    )


def _covered(passages: Column) -> Column:
    """Words in at least one of the passages."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["first"], p["n_words"])))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["first"] + span["n_words"])
        return F.struct(
            end.alias("end"), (so_far["n"] + end - F.greatest(so_far["end"], F.least(span["first"], end))).alias("n")
        )

    return F.aggregate(spans, zero, add, lambda total: total["n"])


def _search_documents(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: Suffixes = shared.value
        number = suffixes.vocabulary.get
        passage = pa.struct([("item_id", pa.string()), ("first", pa.int64()), ("n_words", pa.int64())])
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, end in in_groups(texts, SHARD_CHARS):
                numbers, counts = [], []
                for text in texts[first:end]:
                    own = words_of(text)
                    numbers.append(np.fromiter((number(w, 0) for w in own), np.int32, len(own)))
                    numbers.append(np.zeros(1, np.int32))
                    counts.append(len(own))
                starts = np.cumsum([0, *(n + 1 for n in counts)])
                matches = suffixes.find(np.concatenate(numbers))
                owner = np.searchsorted(starts, matches[:, 1], side="right") - 1
                passages: list[list] = [[] for _ in counts]
                for i, (suffix, at, length) in zip(owner.tolist(), matches.tolist()):
                    item = suffixes.item_ids[suffixes.owners[suffix]]
                    passages[i].append({"item_id": item, "first": at - int(starts[i]), "n_words": length})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(counts, pa.int64()),
                        pa.array(passages, pa.list_(passage)),
                    ],
                    names=["id", "n_words", "passages"],
                )

    return run


def is_contaminated(n_hit: Column, n_words: Column, share: float = 0.05) -> Column:
    """Whether passages make up at least ``share`` of a document's words."""
    return (n_hit > 0) & (n_hit >= n_words * F.lit(share).cast("decimal(9,6)"))
