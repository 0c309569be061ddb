"""Extract the main text of web pages by a minimum cut.

A page is a graph of its blocks. A classifier says what it costs to call a
block content and what to call it boilerplate; these costs are the capacities
from the source and to the sink. Blocks that follow each other, and blocks in
the same element, are joined by edges that cost more the closer they are in
the page's tree. The minimum cut is the cheapest labelling as a whole.

The classifier is a logistic regression. It learns from pages that mark up
their article, half of the time with that markup hidden, so that it also
judges pages without such markup.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import texts_of
from salesmart.llm.html_blocks import FEATURES, MARKUP, Block, blocks_of

#: Pages to learn from, and how many blocks of each; a page with more gives blocks spread evenly over it.
SAMPLE_ROWS, SAMPLE_BLOCKS = 400, 1_000
#: Cost of a cut between blocks of the same parent; it halves with every step between their parents.
SMOOTHNESS = 0.5
#: Where learning starts, and what holds if no page marks up its article; in the order of FEATURES.
FIRST_WEIGHTS = (3.0, -5.0, 1.0, -5.0, -3.0, 2.0, 1.0, 1.0, -1.5)


def learn(pages: DataFrame, html_col: str = "html", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of the block classifier, from up to ``sample_rows`` different pages drawn by a hash."""
    some = pages.select(F.col(html_col).cast("string").alias("html")).where("html IS NOT NULL")
    hashed = some.withColumn("hash", F.xxhash64("html"))
    # Hashes alone are sorted, and tasks send blocks' features to the driver instead of pages.
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(sample_rows).agg(F.max("hash")).first()[0]
    if chosen is None:
        return fit(np.empty((0, len(FEATURES))))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sampled_features(page) for page in texts_of(batch.column(1))]
            columns = [batch.column(0), pa.array(found, pa.list_(pa.list_(pa.float64())))]
            yield pa.RecordBatch.from_arrays(columns, names=["hash", "blocks"])

    rows = hashed.where(F.col("hash") <= chosen).select("hash", "html").dropDuplicates(["hash"])
    taught = rows.mapInArrow(features, "hash bigint, blocks array<array<double>>").collect()
    blocks = [block for row in sorted(taught, key=lambda r: r.hash) for block in row.blocks]
    return fit(np.array(blocks).reshape(-1, len(FEATURES)))


def sampled_features(page: str) -> list[list[float]]:
    """Features of up to ``SAMPLE_BLOCKS`` blocks of a page; none if it doesn't mark up its article."""
    own = [[float(x) for x in block.features] for block in blocks_of(page)]
    if not any(x[0] for x in own):
        return []
    return [own[i * len(own) // SAMPLE_BLOCKS] for i in range(SAMPLE_BLOCKS)] if len(own) > SAMPLE_BLOCKS else own


def fit(features: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on blocks of pages with a marked-up article, held near the first weights."""
    prior = np.array(FIRST_WEIGHTS)
    if not len(features):
        return prior
    labels = (features[:, 0] > 0) & (features[:, 1] == 0) & (features[:, 3] == 0)
    hidden = features.copy()
    hidden[:, :MARKUP] = 0
    both, labels = np.concatenate([features, hidden]), np.concatenate([labels, labels])
    weights = prior.copy()
    for _ in range(steps):  # Newton's method with a prior
        p = 1 / (1 + np.exp(-both @ weights))
        slope = both.T @ (p - labels) + (weights - prior)
        bend = (both * (p * (1 - p))[:, None]).T @ both + np.eye(len(prior))
        change = np.linalg.solve(bend, slope)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def edges_of(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Neighbours in the page, and each element's blocks one after the other."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        before = last.get(block.parent)
        if before is not None:
            edges.append((before, i, SMOOTHNESS))
        if i and before != i - 1:
            apart = 1 + abs(blocks[i - 1].depth - block.depth)
            edges.append((i - 1, i, SMOOTHNESS / 2**apart))
        last[block.parent] = i
    return edges


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut.

    ``gain`` is a node's capacity from the source less that to the sink; what
    both have in common flows straight through. Flow is pushed from each node
    with some left to the nearest one that can take it. Nodes from which
    nothing more can be pushed stay with the source for good.
    """
    left = list(gain)
    room: list[dict[int, float]] = [{} for _ in gain]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    done = [False] * len(gain)
    for start in range(len(gain)):
        while left[start] > 1e-12 and not done[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-12 and b not in came and not done[b]:
                        came[b] = a
                        if left[b] < -1e-12:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for a in came:
                    done[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            path.reverse()
            flow = min(left[start], -left[end], *(room[a][b] for a, b in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for a, b in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return done


def main_text(page: str, weights: np.ndarray) -> str:
    """The page's content blocks, one to a line."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    # The log odds are the difference between the costs of the two labels.
    odds = np.array([block.features for block in blocks]) @ weights
    content = minimum_cut(odds.tolist(), edges_of(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, content) if keep)


def extract_text(
    df: DataFrame,
    weights: np.ndarray,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col`` and ``text``.

    White space within a block becomes one blank, blocks are joined by line
    breaks, and character references are decoded. Pages that are null, empty
    or without content give an empty text; a page that breaks off is read as
    far as it goes. Repeated rows and null ids stay; other columns are
    ignored; an empty table gives an empty result. Pages are read whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page, weights) for page in texts_of(batch.column(2))], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["id", "url", "text"])

    chosen = df.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string")
    )
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text"
    )
