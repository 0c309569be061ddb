"""Periodic runs: stretches of text that repeat the same words over and over.

A run of period q is a stretch whose words equal those q further on, so it
covers a point of a grid that is three periods wide. Every grid point of every
period is tested on its words; where they agree, a run-length grammar tells how
far the repetition reaches to both sides (see ``recompression``). Such grids have
n log n points for n words, and no stretch is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import in_groups, texts_of
from salesmart.llm.recompression import common_lengths, grammar, mirrored

#: A run has this many words at least, and repeats its period this many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Grid points that are tested at once.
POINTS_AT_ONCE = 1 << 20

_RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _grid(words: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places, with a period, where the words of a text agree with those a period on."""
    periods = sizes // LEAST_TIMES
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    wide = period * (LEAST_TIMES - 1)
    points = -(-(sizes[text] - period) // wide)
    ends = np.cumsum(points)
    start = 0
    while start < len(points):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + POINTS_AT_ONCE, side="right")))
        count = points[start:end]
        place = np.arange(done, ends[end - 1]) - np.repeat(ends[start:end] - count, count)
        place = place * np.repeat(wide[start:end], count) + np.repeat(firsts[text[start:end]], count)
        q = np.repeat(period[start:end], count)
        match = words[place] == words[place + q]
        place, q = place[match], q[match]
        # A run has a further such word beside this one.
        match = (words[place + 1] == words[place + 1 + q]) | (words[place - 1] == words[place - 1 + q])
        yield place[match], q[match]
        start = end


def find_in_words(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs, by start and period.

    ``words`` are numbers of the words of several texts, one after another and
    with ``sizes`` words each; no two texts may share a number.
    """
    ended = np.append(words, -1)
    levels = grammar(words)
    reverse = mirrored(levels)
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _grid(ended, np.cumsum(sizes) - sizes, sizes):
        after = common_lengths(levels, place, place + period)
        last = len(words) - place
        before = common_lengths(reverse, last, last - period)
        length = before + period + after
        long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append(np.stack([place - before, length, period], axis=1)[long])
    # Multiples of a run's period find it too; the smallest is its own.
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[smallest]


def _batch(texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
    """The runs of each text, and its words without repetitions."""
    split = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    numbers, known = [], 0
    for words in split:
        index = dict(zip(dict.fromkeys(words), range(known, known + len(words))))
        known += len(index)
        numbers.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
    sizes = np.array([len(words) for words in split])
    firsts = np.cumsum(sizes) - sizes
    runs = find_in_words(np.concatenate(numbers), sizes) if sizes.sum() else np.zeros((0, 3), np.int64)
    start, length, period = runs.T
    edges = np.zeros(sizes.sum() + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    stays = np.cumsum(edges) == 0
    bounds = np.searchsorted(start, np.append(firsts, sizes.sum()))
    own, left = [], []
    for i, words in enumerate(split):
        own.append(runs[bounds[i] : bounds[i + 1]] - [firsts[i], 0, 0])
        if len(own[-1]):
            words = [words[at] for at in np.flatnonzero(stays[firsts[i] : firsts[i] + sizes[i]])]
        left.append(b" ".join(words).decode("utf-8", "surrogatepass"))
    return own, left


def find_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the ``runs`` of each text and the text ``collapsed``, without what they repeat.

    Words are separated by ASCII white space and numbered from 0. A run has
    ``start``, ``length`` and its smallest ``period``, in words; it has six words
    and four periods at least and is as long as it can be. Runs are ordered by
    start and period. ``collapsed`` joins by single blanks the words that no run
    contains after its first period.

    One row per input row, repeated ones too. Null, empty and blank texts have no
    runs and collapse to an empty text; null ids are kept. Texts of any length
    are searched whole. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = texts_of(batch.column(1))
            for first, end in in_groups(raw):
                own, left = _batch(raw[first:end])
                fields = np.concatenate(own).T
                runs = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, own)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(f) for f in fields], names=["start", "length", "period"]),
                )
                columns = [batch.column(0).slice(first, end - first), runs, pa.array(left, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "runs", "collapsed"])

    chosen = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, runs array<{_RUN}>, collapsed string").withColumnRenamed("id", id_col)


def strongest(runs: Column) -> Column:
    """The run with the most repetitions, exactly compared; the first of equal ones, null without any."""
    def better(best: Column, one: Column) -> Column:
        ahead = best.isNull() | (one["length"] * best["period"] > best["length"] * one["period"])
        return F.when(ahead, one).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(_RUN), better)
