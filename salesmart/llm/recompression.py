"""A run-length grammar of word numbers, and how far two places in them read alike.

The sequence is compressed over and over, by turns: blocks of one repeated
symbol become one symbol, and pairs of neighbours become one. Whether two
neighbours are joined depends on these two alone, so equal stretches are
compressed alike, except near their ends. Two places are compared by climbing
the grammar while they agree and descending where they don't, which takes a few
steps a level instead of one for each word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

#: One odd factor for each level decides which symbols can start a pair.
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, 997, np.int64) * 2 + 1


class Level(NamedTuple):
    """Symbols of one level, with an end mark, and which of them begin a symbol of the next level."""

    symbols: np.ndarray
    heads: np.ndarray
    blocks: bool


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A small number for each different key, and whether a place is the only one with its key."""
    codes, found = pd.factorize(keys)
    return codes, np.bincount(codes, minlength=len(found))[codes] == 1


def grammar(symbols: np.ndarray) -> list[Level]:
    """All levels, from the given symbols to the one where a single symbol is left."""
    levels: list[Level] = []
    now, single = _numbered(symbols)
    while True:
        size, blocks = len(now), len(levels) % 2 == 0
        joined = np.zeros(size, bool)
        if blocks:
            joined[1:] = now[1:] == now[:-1]
        else:
            first = now * _FACTORS[len(levels) % len(_FACTORS)] >> 40 & 1 == 0
            # Nothing equals a symbol that occurs once, so it can join any neighbour.
            joined[1:] = single[1:] | single[:-1] | (first[:-1] & ~first[1:])
        heads = np.append(np.flatnonzero(~joined), size)
        levels.append(Level(np.append(now, -1), heads, blocks))
        if size <= 1:
            return levels
        at, lengths = heads[:-1], np.diff(heads)
        if blocks:
            now, single = _numbered(now[at] * (size + 1) + lengths)
            continue
        # Joined symbols with a single one among them are single, whatever the others are.
        alone = np.logical_or.reduceat(single, at)
        second = np.where(lengths > 1, now[np.minimum(at + 1, size - 1)] + 1, 0)
        keys = np.where(alone, -1 - np.arange(len(at)), now[at] * (size + 1) + second)
        now, single = _numbered(keys)


def mirrored(levels: list[Level]) -> list[Level]:
    """The grammar read from right to left; place i of n becomes n - 1 - i."""
    return [
        Level(np.append(level.symbols[-2::-1], -1), len(level.symbols) - 1 - level.heads[::-1], level.blocks)
        for level in levels
    ]


def common_lengths(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For how many symbols the sequence reads alike from ``left`` and from the places ``right`` of them."""
    a, b = left.copy(), right.copy()
    climbing = np.arange(len(a))
    differing: list[np.ndarray] = []

    def advance(level: Level, which: np.ndarray, climb: bool) -> tuple[np.ndarray, np.ndarray]:
        """Step over equal symbols; gives those that differ now and those that can climb."""
        differ, up = [], []
        while len(which):
            x, y = a[which], b[which]
            same = level.symbols[x] == level.symbols[y]
            differ.append(which[~same])
            which, x, y = which[same], x[same], y[same]
            over_x = np.searchsorted(level.heads, x, side="right")
            over_y = np.searchsorted(level.heads, y, side="right")
            if climb:
                ready = (level.heads[over_x - 1] == x) & (level.heads[over_y - 1] == y)
                up.append(which[ready])
                a[which[ready]], b[which[ready]] = over_x[ready] - 1, over_y[ready] - 1
                which, x, y, over_x, over_y = (v[~ready] for v in (which, x, y, over_x, over_y))
            # A block's other symbols are the same, so it is left in one step.
            step = np.minimum(level.heads[over_x] - x, level.heads[over_y] - y) if level.blocks else 1
            a[which] += step
            b[which] += step
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *differ]), np.concatenate([none, *up])

    for level in levels:
        differ, climbing = advance(level, climbing, climb=True)
        differing.append(differ)
    below = np.zeros(0, np.int64)
    for level, differ in zip(levels[::-1], differing[::-1]):
        a[below], b[below] = level.heads[a[below]], level.heads[b[below]]
        below = np.concatenate([advance(level, below, climb=False)[0], differ])
    return a - left
