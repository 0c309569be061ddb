"""Score documents by how well both sides of each word predict it.

A small network reads the words around each place and tells the state of the
context. How often each word stands in each state is counted over all documents;
this table grows with the corpus. A word's chance is its share of its state,
mixed with its share of all words, and its own occurrence never counts for it.

All documents take part in training. Each task trains the network on its own
documents from a common start, and the weights are averaged by the number of
words, a few tasks' at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import window_network as net
from salesmart.llm.batches import in_groups, texts_of, word_hashes
from salesmart.llm.staging import Staged

#: Bits of a word's bucket, which decides its class.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: A word is frequent in a state if that makes up at least one in so many words, so there are at most as many such pairs.
FREQUENT = 1 << 20
#: How much a word's share of its state counts against its share of all words.
TRUST = 0.9
#: Sets of weights that one task averages, and that reach the driver.
AVERAGED = 32


def _hashed(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple]:
    """Batch, first and end row, hashes of all words, and each text's number of words."""
    for batch in batches:
        texts = texts_of(batch.column(column))
        for first, end in in_groups(texts):
            hashes, counts = word_hashes(texts[first:end])
            yield batch, first, end, hashes, counts


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, the 64-bit hash of each word, and ``n``, how often it occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, found, _ in _hashed(batches, 0):
            words, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def bucket_counts(words: DataFrame) -> np.ndarray:
    """How often the words of each bucket occur."""
    bucket = F.shiftrightunsigned("word", 64 - BUCKET_BITS).alias("bucket")
    found = words.groupBy(bucket).agg(F.sum("n").alias("n")).toArrow()  # a row for each bucket at most
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def classes_of(counts: np.ndarray) -> np.ndarray:
    """The class of each bucket: the most frequent ones have their own, the others fill the rest to about equal mass."""
    counts = counts.astype(np.float64)
    order = np.argsort(-counts, kind="stable")
    own = net.OWN
    classes = np.empty(len(counts), np.uint8)
    classes[order[:own]] = np.arange(own)
    mass = np.cumsum(np.maximum(counts[order[own:]], 1))
    classes[order[own:]] = own + np.minimum(mass / mass[-1] * (net.CLASSES - own), net.CLASSES - own - 1)
    return classes


def _packed(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def _unpacked(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, like in net.new_weights().items():
        out[name] = flat[at : at + like.size].reshape(like.shape).astype(np.float32)
        at += like.size
    return out


def train_network(texts: DataFrame, classes: np.ndarray) -> dict[str, np.ndarray]:
    """Weights trained on every text, averaged over tasks."""
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n = net.new_weights(), 0
        for *_, hashes, counts in _hashed(batches, 0):
            found = _buckets(hashes)
            text, at = net.padded(found % net.ROWS, counts)
            net.train(weights, text, at, shared.value[found].astype(np.int64))
            n += len(found)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([n]), pa.array([_packed(weights).tobytes()], pa.binary())], names=["n", "weights"]
            )

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            for many, raw in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(raw, np.float32) * np.float64(many)
                total, n = part if total is None else total + part, n + many
        if n:
            mean = (total / n).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([mean], pa.binary())], names=["n", "weights"])

    schema = "n bigint, weights binary"
    stage = Staged(texts.sparkSession, "language-network")
    stored = stage.write(texts.mapInArrow(run, schema))
    while (many := stored.count()) > AVERAGED:
        stored = stage.write(stored.repartition(-(-many // AVERAGED)).mapInArrow(average, schema))
    rows = stored.collect()
    if not rows:
        return net.new_weights()
    return _unpacked(np.average([np.frombuffer(r.weights, np.float32) for r in rows], axis=0, weights=[r.n for r in rows]))


def _events(hashes: np.ndarray, states: np.ndarray) -> np.ndarray:
    """One number for each pair of a word and a state."""
    return hashes ^ states.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def count_events(texts: DataFrame, model) -> DataFrame:
    """``event``, ``word``, ``state`` and ``n``, how often the word stands in that state in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        table = net.projected(weights)
        for *_, hashes, counts in _hashed(batches, 0):
            states = net.states(weights, table, *net.padded(_buckets(hashes) % net.ROWS, counts))
            events, first, n = np.unique(_events(hashes, states), return_index=True, return_counts=True)
            columns = [events.view(np.int64), hashes[first].view(np.int64), states[first].astype(np.int32), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["event", "word", "state", "n"])

    found = texts.mapInArrow(run, "event bigint, word bigint, state int, n bigint")
    return found.groupBy("event", "word", "state").agg(F.sum("n").alias("n"))


def chances(events: DataFrame, words: DataFrame) -> DataFrame:
    """``event``, ``n`` and the log of the word's chance in its state, as ``chance``."""
    totals = {r.state: r.n for r in events.groupBy("state").agg(F.sum("n").alias("n")).collect()}
    whole = sum(totals.values()) or 1
    in_state = F.get(F.lit([float(totals.get(i, 0)) for i in range(net.OWN)]), F.col("state"))
    # A word doesn't speak for itself: its own occurrence is taken away.
    here = (F.col("n") - 1) / F.greatest(in_state - 1, F.lit(1.0))
    chance = F.log(TRUST * here + (1 - TRUST) * F.col("everywhere") / whole)
    return events.join(words.withColumnRenamed("n", "everywhere"), "word").select("event", "n", chance.alias("chance"))


def language_scores(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", weights: dict[str, np.ndarray] | None = None
) -> DataFrame:
    """Pseudo-likelihood of every text: ``id_col``, ``n_words``, ``log_likelihood`` and ``perplexity``.

    ``log_likelihood`` sums the natural logs of each word's chance given the
    words on both sides, and ``perplexity`` is the inverse of the mean chance
    (geometric mean). All of it is learnt from the texts of ``df``, unless
    ``weights`` of the network are given. Null and empty texts have no words, a
    log-likelihood of 0 and a null perplexity. Repeated rows and null ids stay;
    other columns are ignored; an empty table gives an empty result. Texts are
    scored whole.
    """
    chosen = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = chosen.select("text")
    context = df.sparkSession.sparkContext
    stage = Staged(df.sparkSession, "language-scores")
    words = stage.write(count_words(texts))
    if weights is None:
        weights = train_network(texts, classes_of(bucket_counts(words)))
    model = context.broadcast(weights)
    events = stage.write(chances(stage.write(count_events(texts, model)), words))
    whole = events.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") >= whole / FREQUENT
    frequent = events.where(is_frequent).select("event", "chance").toArrow()
    known = frequent["event"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    # The last entry stands for all other events, whose chances are joined below.
    known = np.append(known[order], np.uint64(0))
    shared = context.broadcast((known, np.append(frequent["chance"].to_numpy()[order], 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, (known, chance) = model.value, shared.value
        table = net.projected(weights)
        for batch, first, end, hashes, counts in _hashed(batches, 1):
            states = net.states(weights, table, *net.padded(_buckets(hashes) % net.ROWS, counts))
            events = _events(hashes, states)
            place = np.searchsorted(known[:-1], events)
            rare = (known[place] != events) | (place == len(known) - 1)
            ends = np.append(0, np.cumsum(counts))
            sums = np.diff(np.append(0, np.cumsum(np.where(rare, 0, chance[place])))[ends])
            rare_ends = np.append(0, np.cumsum(rare))[ends].astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(events[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(counts), pa.array(sums), others],
                names=["id", "n_words", "known", "others"],
            )

    kind = chosen.schema["id"].dataType.simpleString()
    scored = chosen.mapInArrow(run, f"id {kind}, n_words bigint, known double, others array<bigint>")
    scored = stage.write(scored.withColumn("row", F.monotonically_increasing_id()))
    others = scored.select("row", F.explode("others").alias("event")).join(events.where(~is_frequent), "event")
    sums = others.groupBy("row").agg(F.sum("chance").alias("rest"))
    scored = scored.join(sums, "row", "left").withColumn(
        "log_likelihood", F.col("known") + F.coalesce("rest", F.lit(0.0))
    )
    mean = F.col("log_likelihood") / F.nullif(F.col("n_words"), F.lit(0))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_likelihood", F.exp(-mean).alias("perplexity"))
