"""Trained operators, on made-up texts and pages whose answers are known."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import documents, plain

import corpus_pipeline
from salesmart.llm import gated_network, html_text, language_scores, toxicity, window_network
from salesmart.llm.batches import word_hashes, words_of
from salesmart.llm.staging import ROWS_AT_ONCE
from salesmart.operators.staging import Staged
from tests.conftest import data_dir


def test_minimum_cut_is_the_cheapest_labelling():
    random.seed(4)
    for _ in range(200):
        n = random.randrange(1, 8)
        gain = [random.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, random.random()) for a in range(n) for b in range(a) if random.random() < 0.5]

        def cost(labels):
            own = sum(max(g, 0) if not x else max(-g, 0) for g, x in zip(gain, labels))
            return own + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(map(cost, product([False, True], repeat=n)))
        assert abs(cost(html_text.minimum_cut(gain, edges)) - best) < 1e-9


PAGE = """<!doctype html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A  title &amp; more</h1><script>var x = "</p>";</script><p>First <b>bold</b>
line.<br>Same block.<p>Second &lt;one&gt;, long enough to be read as text.</p><!-- <p>no</p> -->
<form><input name=q><button>Send</button></form><section id="comments"><p>I liked this article a lot.</p></section>
</article><aside><p>Read this too.</p></aside><div class="ad">Buy now!</div><footer>&copy; 2024</footer>"""


def test_page_text(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    weights = html_text.learn(pages)
    made = [(1, PAGE), (2, None), (3, ""), (3, ""), (None, "plain  text that has no markup at all."), (4, "<p <b <")]
    df = spark.createDataFrame([(i, "u", h, "clash") for i, h in made], "page_id long, url string, html string, text string")
    got = [r.text for r in html_text.extract_text(df, weights).collect()]
    article = "A title & more\nFirst bold line. Same block.\nSecond <one>, long enough to be read as text."
    assert sorted(got) == sorted([article, "", "", "", "plain text that has no markup at all.", ""])
    assert html_text.extract_text(df.limit(0), html_text.learn(pages.limit(0))).count() == 0


def test_long_pages_teach_by_some_of_their_blocks(spark):
    many = 2 * html_text.SAMPLE_BLOCKS + 1
    page = "<nav><a href='/'>Home</a></nav><article>" + "".join(f"<p>Block {i}.</p>" for i in range(many)) + "</article>"
    assert len(html_text.sampled_features(page)) == html_text.SAMPLE_BLOCKS
    assert html_text.sampled_features("<p>No article is marked up here.</p>") == html_text.sampled_features("") == []
    weights = html_text.learn(spark.createDataFrame([(page,), (page,), (None,), ("",)], "html string"))
    assert (weights != html_text.FIRST_WEIGHTS).any()
    found = html_text.main_text(page, weights).split("\n")
    assert found == [f"Block {i}." for i in range(many)]


def test_gradients_of_the_gated_network():
    weights = {k: v.astype(np.float64) for k, v in gated_network.new_weights(1).items()}
    draw = np.random.default_rng(2)
    ids = draw.integers(-1, 5, (3, 6))
    projected = np.concatenate([draw.normal(size=(5, 6 * gated_network.HIDDEN)), np.zeros((1, 6 * gated_network.HIDDEN))])
    keep = []
    gated_network.forward(weights, projected, ids, keep)
    grads, _ = gated_network.backward(weights, ids, keep, np.ones(3))
    for name in ("again", "attend", "out", "bias"):
        flat, step = weights[name].reshape(-1), 1e-2
        for i in draw.choice(len(flat), min(5, len(flat)), replace=False):
            old = flat[i]
            ends = []
            for moved in (old + step, old - step):
                flat[i] = moved
                ends.append(gated_network.forward(weights, projected, ids).sum())
            flat[i] = old
            assert abs((ends[0] - ends[1]) / (2 * step) - grads[name].reshape(-1)[i]) < 2e-2


def test_toxicity_of_held_out_documents(spark):
    # Made-up words; "grumf..." stands for an insult with many endings.
    random.seed(6)
    calm = [a + b for a in "ba de ki lo mu".split() for b in "ran sel tiv nor".split()]
    rows = []
    for i in range(600):
        words = random.choices(calm, k=random.randrange(5, 120))
        if toxic := i % 3 == 0:
            for _ in range(2):
                words.insert(random.randrange(len(words)), "grumf" + random.choice(calm))
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.learn(df.select("doc_id", "text"), df.select("doc_id", "toxic"), F.col("doc_id") < 400)
    scores = toxicity.toxicity_score(spark, weights, F.col("text"))
    found = df.where("doc_id >= 400").select("toxic", (scores >= 0.7).cast("int").alias("said")).collect()
    assert sum(r.toxic == r.said for r in found) >= 0.95 * len(found)
    odd = documents(spark).withColumn("score", toxicity.toxicity_score(spark, weights, F.col("text"))).select("score")
    assert odd.where("score between 0 and 1").count() == odd.count()
    assert df.limit(0).select(scores).count() == 0


def test_long_texts_teach_by_stretches_from_start_to_end(spark):
    limit = toxicity.STRETCHES * toxicity.STRETCH_CHARS
    texts = [None, "", "short", "x" * limit, "".join(chr(0x4E00 + i // 10) for i in range(3 * limit))]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    got = [r.text for r in df.orderBy("id").select(toxicity.excerpt(F.col("text")).alias("text")).collect()]
    assert got[:4] == texts[:4]
    parts = got[4].split(" ")
    assert [len(part) for part in parts] == [toxicity.STRETCH_CHARS] * toxicity.STRETCHES
    assert texts[4].startswith(parts[0]) and texts[4].endswith(parts[-1]) and all(part in texts[4] for part in parts)


def window_score(weights, words):
    """The chance that one window is toxic, word by word."""
    sigmoid, inputs = lambda x: 1 / (1 + np.exp(-x)), []
    for word in words:
        own, groups, _ = gated_network.word_rows([word])
        inputs.append(weights["table"][own[0]] + weights["table"][groups].mean(axis=0))
    states, size = np.zeros((len(words), 2, gated_network.HIDDEN)), gated_network.HIDDEN
    for side, order in enumerate([range(len(words)), reversed(range(len(words)))]):
        state = np.zeros(size)
        for t in order:
            x = inputs[t] @ weights["input"][side] + weights["gates"][side]
            h = state @ weights["again"][side]
            update, reset = sigmoid(x[:size] + h[:size]), sigmoid(x[size : 2 * size] + h[size : 2 * size])
            state = update * state + (1 - update) * np.tanh(x[2 * size :] + reset * h[2 * size :])
            states[t, side] = state
    flat = states.reshape(len(words), -1)
    attention = np.exp(flat @ weights["attend"])
    return sigmoid((attention / attention.sum()) @ flat @ weights["out"] + weights["bias"][0])


def test_toxicity_window_by_window(spark):
    draw = np.random.default_rng(5)
    weights = {k: draw.normal(0, 0.4, v.shape).astype(np.float32) for k, v in gated_network.new_weights().items()}
    words = ["a", "Tree", "stone", "ÄÖ", "x1", "river", "and"]
    random.seed(5)
    texts = [" ".join(random.choices(words, k=n)) for n in (gated_network.WINDOW, 50, 77, 400)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = df.select("id", toxicity.toxicity_score(spark, weights, F.col("text")).alias("score")).orderBy("id").collect()
    for row, text in zip(got, texts):
        own, step = words_of(text), gated_network.STEP
        last = -(-max(0, len(own) - gated_network.WINDOW) // step) * step
        # A last window that isn't full ends with the text; its empty places count as steps without a word.
        full = [own[i : i + gated_network.WINDOW] for i in range(0, last + 1, step)]
        if len(full[-1]) == gated_network.WINDOW:
            assert abs(row.score - max(window_score(weights, w) for w in full)) < 1e-4
        else:
            assert row.score >= max(window_score(weights, w) for w in full[:-1]) - 1e-4


def test_language_scores(spark):
    # Words come in a fixed order, so the words on both sides give each one away.
    order = [f"w{i}" for i in range(12)]
    random.seed(8)
    rows = [(i, " ".join(order[(i + k) % 12] for k in range(300))) for i in range(300)]
    mixed = order * 25
    random.shuffle(mixed)
    rows += [(1000, " ".join(mixed)), (1001, None), (1001, ""), (None, "w1 unseen")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    found = {r.doc_id: r for r in language_scores.language_scores(df).collect()}
    assert found[0].perplexity < 0.6 * found[1000].perplexity
    assert found[0].n_words == 300 and found[0].log_likelihood < 0
    assert (found[1001].n_words, found[1001].log_likelihood, found[1001].perplexity) == (0, 0, None)
    assert language_scores.language_scores(df.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_language_scores_word_by_word(spark, monkeypatch, frequent):
    """Each word by itself in plain Python, with the same weights. With 50, most chances are joined."""
    monkeypatch.setattr(language_scores, "FREQUENT", frequent)
    weights = window_network.new_weights(3)
    df = documents(spark).where(F.length("text").isNull() | (F.length("text") < 2000))
    places, seen, words_seen, states_seen = [], Counter(), Counter(), Counter()
    for doc_id, text in plain(df):
        words = words_of(text)
        rows = (word_hashes([text])[0] >> np.uint64(64 - language_scores.BUCKET_BITS)) % np.uint64(window_network.ROWS)
        states = []
        for i in range(len(words)):
            hidden = weights["hidden"].copy()
            around = [*range(i - window_network.SIDE, i), *range(i + 1, i + window_network.SIDE + 1)]
            for part, at in zip(weights["places"], around):
                hidden += weights["words"][int(rows[at]) if 0 <= at < len(words) else -1] @ part
            logits = np.tanh(hidden) @ weights["out"] + weights["classes"]
            states.append(int(logits[: window_network.OWN].argmax()))
        places.append((doc_id, list(zip(words, states))))
        seen.update(zip(words, states))
        words_seen.update(words)
        states_seen.update(states)
    expected = []
    for doc_id, own in places:
        chances = [
            0.9 * (seen[w, s] - 1) / max(states_seen[s] - 1, 1) + 0.1 * words_seen[w] / words_seen.total() for w, s in own
        ]
        expected.append((str(doc_id), len(own), float(np.log(chances).sum())))
    found = language_scores.language_scores(df, weights=weights).collect()
    got = sorted((str(r.doc_id), r.n_words, r.log_likelihood) for r in found)
    for one, other in zip(got, sorted(expected), strict=True):
        assert one[:2] == other[:2] and one[2] == pytest.approx(other[2], rel=1e-4, abs=1e-4)


def test_language_scores_beat_word_frequency(spark):
    """Stored texts are in several languages, which only the words around a place give away."""
    df = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    total = language_scores.language_scores(df).agg(F.sum("log_likelihood"), F.sum("n_words")).first()
    counts = np.unique(word_hashes([text for _, text in plain(df)])[0], return_counts=True)[1]
    by_frequency = -(counts * np.log(counts / counts.sum())).sum() / counts.sum()
    assert -total[0] / total[1] < by_frequency - 0.4


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = documents(spark)
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        before, columns = docs.count(), docs.columns
        docs = stage(spark, docs, folder)
        after = docs.count()
        assert 0.5 * before < after <= before, name
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
        if name == "exact duplicates":
            assert docs.groupBy("text").count().where("count > 1").count() == 0
        assert stage(spark, spark.read.parquet(f"{tmp_path}/{number}").limit(0), folder).count() == 0
    assert docs.where("doc_id is not null and token_ids is null").count() == 0


def test_tokens_are_encoded_and_decoded_in_turn_and_few_rows_at_once(spark, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, jobs, write = spark.conf.get(setting), [], Staged.write

    def noted(self, df, **options):
        plan = df._jdf.queryExecution().executedPlan().toString()
        jobs.append((len(re.findall("(?:MapInArrow|ArrowEvalPython) ", plan)), int(spark.conf.get(setting))))
        return write(self, df, **options)

    monkeypatch.setattr(Staged, "write", noted)
    docs = spark.createDataFrame([(1, "two  words"), (None, "é"), (3, None), (3, "")], "doc_id long, text string")
    tokens = corpus_pipeline.encode_tokens(spark, docs, "")
    assert jobs == [(1, ROWS_AT_ONCE)] * 2
    assert "Arrow" not in tokens._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get(setting) == before
    assert Counter((r.doc_id, r.text, (r.token_ends or [0])[-1]) for r in tokens.collect()) == Counter(
        [(1, "two  words", 10), (None, "é", 2), (3, "", 0), (3, "", 0)]
    )


#: Made-up passage of 60 words that a document repeats from the benchmark.
PASSAGE = " ".join(f"question{i}" for i in range(60))


def survivors(spark, tmp_path, stage, rows, stored):
    """Ids that a stage keeps, with columns that clash; the rows come from files or not."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({n: F.lit(1) for n in ["_gone_row", "gone_row", "row_key", "_metadata", "file", "row", "id"][: 7 if not stored else 3]})
    if stored:
        docs.repartition(3).write.parquet(f"{tmp_path}/documents")
        docs = spark.read.parquet(f"{tmp_path}/documents")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return Counter(r.doc_id for r in dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path)).select("doc_id").collect())


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize(
    ("stage", "rows", "kept"),
    [
        (
            "exact duplicates",
            [(None, "a b"), (7, "a  b"), (5, "a b"), (5, "a b"), (8, "a c"), (None, "x"), (None, "x"), (3, None), (2, "")],
            [5, 8, None, 2],
        ),
        (
            "near duplicates",
            [(None, "same words here"), (7, "SAME words here"), (5, "same words here"), (9, "quite another text"), (3, None), (2, " ")],
            [5, 9, 2],
        ),
        (
            "benchmark contamination",
            [(1, PASSAGE), (None, "so " + PASSAGE), (2, "clean text"), (2, "clean text"), (3, None), (4, ""), (5, PASSAGE[:60])],
            [2, 2, 3, 4, 5],
        ),
    ],
)
def test_which_documents_a_stage_keeps(spark, tmp_path, stage, rows, kept, stored):
    assert survivors(spark, tmp_path, stage, rows, stored) == Counter(kept)


def test_rows_of_the_window_network_s_table_lie_in_one_piece():
    from salesmart.llm import window_network

    assert window_network.projected(window_network.new_weights()).flags.c_contiguous
