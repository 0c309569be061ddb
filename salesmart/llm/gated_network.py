"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word's input is the sum of a vector for the word
and the mean of the vectors for its groups of four characters, so that unseen
forms of a word resemble the known ones. Both kinds of vectors come from hashed
tables of fixed size.
"""

from __future__ import annotations

import zlib

import numpy as np

WIDTH, HIDDEN = 16, 8
#: Rows of the hashed tables, for words and for groups of characters.
WORD_ROWS, GROUP_ROWS = 1 << 15, 1 << 15
#: Words in a window, and from the start of one to the next: each word is read
#: with at least half a window around it, but for the text's ends.
WINDOW, STEP = 32, 16


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    shapes = {
        "input": (2, WIDTH, 3 * HIDDEN),
        "again": (2, HIDDEN, 3 * HIDDEN),
        "attend": (2 * HIDDEN,),
        "out": (2 * HIDDEN,),
    }
    scale = {"input": 0.3, "again": 0.3, "attend": 0.1, "out": 0.3}
    weights = {k: draw.normal(0, scale[k], shape).astype(np.float32) for k, shape in shapes.items()}
    # Word vectors start at zero, so that unknown words say nothing.
    zeros = {"table": (WORD_ROWS + GROUP_ROWS, WIDTH), "gates": (2, 3 * HIDDEN), "bias": (1,)}
    return weights | {k: np.zeros(shape, np.float32) for k, shape in zeros.items()}


def word_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows for each word: its own, and those of its character groups with where they start."""
    own = np.fromiter((zlib.crc32(w) % WORD_ROWS for w in words), np.int64, len(words))
    raw = np.frombuffer(b"".join(b"\1" + w + b"\2\2" for w in words) + b"\0\0\0", np.uint8).astype(np.uint32)
    four = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    # A word of n bytes has n groups; the three places after them run into the next word.
    at = np.arange(sizes.sum()) + np.repeat(3 * np.arange(len(words)), sizes)
    groups = (four[at] * np.uint32(2654435761)) >> np.uint32(17)
    return own, groups.astype(np.int64) + WORD_ROWS, starts


def word_inputs(weights: dict, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    own, groups, starts = rows
    table = weights["table"]
    sizes = np.diff(np.append(starts, len(groups)))
    return table[own] + np.add.reduceat(table[groups], starts, axis=0) / sizes[:, None].astype(np.float32)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in all windows of texts with the given numbers of words.

    Texts follow each other; places past a text's end are -1. The second array
    has each text's first window. A text without words has one empty window.
    """
    many = np.maximum(0, -(-(counts - WINDOW) // STEP)) + 1
    firsts = np.cumsum(many) - many
    offset = (np.arange(many.sum()) - np.repeat(firsts, many)) * STEP
    places = offset[:, None] + np.arange(WINDOW)
    inside = places < np.repeat(counts, many)[:, None]
    return np.where(inside, places + np.repeat(np.cumsum(counts) - counts, many)[:, None], -1), firsts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def forward(weights: dict, projected: np.ndarray, ids: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The logit of each window.

    ``projected`` has each word's input to the gates of both directions, and
    zeros in its last row for places without a word. ``keep`` gets what
    ``backward`` needs.
    """
    many, length = ids.shape
    states = np.empty((length, many, 2 * HIDDEN), np.float32)
    for side in (0, 1):
        again, state = weights["again"][side], np.zeros((many, HIDDEN), np.float32)
        columns = slice(side * 3 * HIDDEN, (side + 1) * 3 * HIDDEN)
        mine = np.ascontiguousarray(projected[:, columns])
        for t in range(length) if side == 0 else reversed(range(length)):
            x, h = mine[ids[:, t]], state @ again
            gate = _sigmoid(x[:, : 2 * HIDDEN] + h[:, : 2 * HIDDEN])
            update, reset = gate[:, :HIDDEN], gate[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * h[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((side, t, state, update, reset, new, h[:, 2 * HIDDEN :]))
            state = new + update * (state - new)
            states[t, :, side * HIDDEN : (side + 1) * HIDDEN] = state
    attention = np.where(ids.T >= 0, states @ weights["attend"], -30)
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", attention, states)
    if keep is not None:
        keep.append((states, attention, pooled))
    return pooled @ weights["out"] + weights["bias"]


def backward(weights: dict, ids: np.ndarray, keep: list, slope: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the recurrent weights, and of ``projected`` for each place (length, windows, gates)."""
    many, length = ids.shape
    states, attention, pooled = keep.pop()
    grads = {"out": slope @ pooled, "bias": slope.sum(keepdims=True)}
    to_pooled = slope[:, None] * weights["out"]
    along = states @ weights["out"]
    to_scores = attention * (along - (pooled @ weights["out"])) * slope
    to_scores *= ids.T >= 0
    grads["attend"] = np.einsum("tn,tnh->h", to_scores, states)
    to_states = attention[:, :, None] * to_pooled + to_scores[:, :, None] * weights["attend"]
    grads["again"] = np.zeros_like(weights["again"])
    to_inputs = np.empty((length, many, 6 * HIDDEN), np.float32)
    carried = [np.zeros((many, HIDDEN), np.float32) for _ in range(2)]
    for side, t, state, update, reset, new, recalled in reversed(keep):
        d = to_states[t, :, side * HIDDEN : (side + 1) * HIDDEN] + carried[side]
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (state - new) * update * (1 - update)
        d_reset = d_new * recalled * reset * (1 - reset)
        inner = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        grads["again"][side] += state.T @ inner
        carried[side] = d * update + inner @ weights["again"][side].T
        to_inputs[t, :, side * 3 * HIDDEN : (side + 1) * 3 * HIDDEN] = np.concatenate(
            [d_update, d_reset, d_new], axis=1
        )
    return grads, to_inputs


def project(weights: dict, inputs: np.ndarray) -> np.ndarray:
    """Inputs to the gates of both directions, with a last row of zeros."""
    out = np.zeros((len(inputs) + 1, 6 * HIDDEN), np.float32)
    for side in (0, 1):
        out[:-1, side * 3 * HIDDEN : (side + 1) * 3 * HIDDEN] = inputs @ weights["input"][side] + weights["gates"][side]
    return out


def _sum_rows(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum ``values`` by ``index``."""
    out = np.zeros((rows, values.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        starts = np.flatnonzero(np.diff(index[order], prepend=-1))
        out[index[order][starts]] = np.add.reduceat(values[order], starts, axis=0)
    return out


def train(texts: list[list[bytes]], labels: np.ndarray, steps: int = 250, batch: int = 128, seed: int = 0) -> dict:
    """Weights that tell texts labelled 1 from those labelled 0.

    A text counts as labelled for its highest window, the others say nothing:
    one passage makes a text toxic. Each round over the texts finds those
    windows anew; rounds go on for ``steps`` batches at least.
    """
    weights, draw = new_weights(seed), np.random.default_rng(seed)
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], np.int64)
    if not len(ids):
        return weights
    own, groups, starts = word_rows(list(numbers))
    sizes = np.diff(np.append(starts, len(groups)))
    places, firsts = windows(np.array([len(text) for text in texts]))
    ids = np.append(ids, -1)[places]
    bounds = np.append(firsts, len(ids))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for turn in range(max(4, -(-steps * batch // len(texts)))):
        if turn < 2:
            top = firsts + draw.integers(0, np.diff(bounds))
        else:
            projected = project(weights, word_inputs(weights, (own, groups, starts)))
            logits = np.concatenate([forward(weights, projected, part) for part in np.array_split(ids, len(ids) // 8192 + 1)])
            top = np.array([a + logits[a:b].argmax() for a, b in zip(bounds, bounds[1:])])
        for chosen in np.array_split(draw.permutation(len(texts)), -(-len(texts) // batch)):
            used, local = np.unique(ids[top[chosen]], return_inverse=True)
            local = local.reshape(len(chosen), WINDOW) - (used[0] == -1)
            used = used[used >= 0]
            if not len(used):
                continue
            at = np.concatenate([np.arange(starts[w], starts[w] + sizes[w]) for w in used])
            rows = own[used], groups[at], np.cumsum(sizes[used]) - sizes[used]
            inputs, keep = word_inputs(weights, rows), []
            logits = forward(weights, project(weights, inputs), local, keep)
            slope = ((_sigmoid(logits) - labels[chosen]) / len(chosen)).astype(np.float32)
            grads, to_inputs = backward(weights, local, keep, slope)
            there = local.T.ravel() >= 0
            by_word = _sum_rows(local.T.ravel()[there], to_inputs.reshape(-1, 6 * HIDDEN)[there], len(used))
            both = by_word.reshape(len(used), 2, 3 * HIDDEN)
            grads["input"] = np.einsum("nd,nsg->sdg", inputs, both)
            grads["gates"] = both.sum(axis=0)
            to_word = np.einsum("nsg,sdg->nd", both, weights["input"])
            to_group = np.repeat(to_word / sizes[used, None], sizes[used], axis=0).astype(np.float32)
            index = np.concatenate([rows[0], rows[1]])
            grads["table"] = _sum_rows(index, np.concatenate([to_word, to_group]), len(weights["table"]))
            step += 1
            for k, g in grads.items():  # Adam
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                rate = 0.01 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                weights[k] -= rate * mean / (np.sqrt(square) + 1e-7)
    return weights
