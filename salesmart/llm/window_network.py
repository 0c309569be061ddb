"""A network in numpy that tells from the words on both sides which frequent word would stand there.

The word itself is masked. The vectors of the ``SIDE`` words before and after
it, each with weights for its place, add up to a hidden layer, which gives the
chances of a few classes of words. The likeliest of them is the state of the
context, which tells the language and the kind of word that is due.
"""

from __future__ import annotations

import numpy as np

#: Words read on each side, size of a word's vector and of the hidden layer.
SIDE, WIDTH, HIDDEN = 4, 8, 16
#: Rows of the table of word vectors; words share them by hash.
ROWS = 1 << 14
#: Classes of words. The most frequent words have one each, the others share the rest.
CLASSES, OWN = 32, 28
_PLACES = [*range(-SIDE, 0), *range(1, SIDE + 1)]


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    return {
        "words": draw.normal(0, 0.3, (ROWS + 1, WIDTH)).astype(np.float32),  # the last row stands past a text's ends
        "places": draw.normal(0, 0.2, (len(_PLACES), WIDTH, HIDDEN)).astype(np.float32),
        "hidden": np.zeros(HIDDEN, np.float32),
        "out": draw.normal(0, 0.2, (HIDDEN, CLASSES)).astype(np.float32),
        "classes": np.zeros(CLASSES, np.float32),
    }


def padded(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after the other with ``SIDE`` outside places around each, and where the words went."""
    at = np.arange(len(rows)) + SIDE * (1 + np.repeat(np.arange(len(counts)), counts))
    out = np.full(len(rows) + SIDE * (len(counts) + 1), ROWS, np.int64)
    out[at] = rows
    return out, at


def projected(weights: dict) -> np.ndarray:
    """What each row of the table adds to the hidden layer at each place."""
    # Rows have to lie in one piece, since they are picked one by one.
    return np.ascontiguousarray(np.einsum("rw,pwh->prh", weights["words"], weights["places"], optimize=True))


def states(weights: dict, table: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The state of the context at each of the places ``at``: the frequent word that fits best."""
    found = np.empty(len(at), np.uint8)
    for first in range(0, len(at), 8192):
        here = at[first : first + 8192]
        hidden = np.tile(weights["hidden"], (len(here), 1))
        for place, part in zip(_PLACES, table):
            hidden += part[text[here + place]]
        logits = np.tanh(hidden) @ weights["out"][:, :OWN] + weights["classes"][:OWN]
        found[first : first + 8192] = logits.argmax(axis=1)
    return found


def train(
    weights: dict, text: np.ndarray, at: np.ndarray, classes: np.ndarray, batch: int = 2048, rate: float = 1.5
) -> None:
    """One pass of gradient descent over the words at ``at``, whose classes are given; changes ``weights``."""
    for first in range(0, len(at), batch):
        here, wanted = at[first : first + batch], classes[first : first + batch]
        around = text[here[:, None] + _PLACES]
        vectors = np.take(weights["words"], around, axis=0, mode="clip")
        hidden = np.tanh(
            vectors.reshape(len(here), -1) @ weights["places"].reshape(-1, HIDDEN) + weights["hidden"]
        )
        logits = hidden @ weights["out"] + weights["classes"]
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        chances[np.arange(len(here)), wanted] -= 1
        chances *= rate / len(here)
        to_hidden = chances @ weights["out"].T * (1 - hidden * hidden)
        to_words = to_hidden @ weights["places"].reshape(-1, HIDDEN).T
        weights["out"] -= hidden.T @ chances
        weights["classes"] -= chances.sum(axis=0)
        weights["places"] -= (vectors.reshape(len(here), -1).T @ to_hidden).reshape(weights["places"].shape)
        weights["hidden"] -= to_hidden.sum(axis=0)
        rows = around.ravel()
        order = np.argsort(rows.astype(np.uint16), kind="stable")  # short numbers are sorted by their digits
        rows = rows[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        sums = np.add.reduceat(np.take(to_words.reshape(-1, WIDTH), order, axis=0, mode="clip"), starts, axis=0)
        # A word's vector takes larger steps: few words of a batch touch it.
        weights["words"][rows[starts]] -= 10 * sums
