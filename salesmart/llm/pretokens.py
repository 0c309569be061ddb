"""Cut texts into the pieces that byte-level BPE merges, with array operations.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A small automaton reads one symbol per character and knows, before each
character, whether that character begins a piece. Each symbol is a function
from state to state. Such functions compose associatively, and only a few
dozen different ones can arise, so each is a number and composing two is a
table lookup. That turns the scan into lookups over whole arrays: chunks of
the text are composed side by side, then the chunks' totals, and then the
state before every character is known at once.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

# Kinds of single characters. Some letters are kinds of their own, since they
# can belong to a contraction such as 's, 're or 'll.
_LETTER, _ENDS, _R_OR_V, _L, _E, _NUMBER, _MARK, _QUOTE, _BLANK, _WHITE = range(10)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Symbols that the automaton reads. They fold in what follows a character:
# an ENDING is s, t, m or d, a PAIR the first letter of re, ve or ll; GLUE is
# a blank and LONE another white space before something visible; INNER is
# white space before more white space or the end; BREAK separates texts.
LETTER, ENDING, PAIR, NUMBER, MARK, QUOTE, GLUE, LONE, INNER, BREAK = range(10)
_SYMBOLS = 10

# States: nothing pending, after a blank that joins what follows, inside a run
# of letters, numbers, marks or white space, after a quote that began a piece,
# and after the first of two letters that end a contraction.
START, GLUED, LETTERS, NUMBERS, MARKS, WHITE, QUOTED, HALF = range(8)
_STATES = 8


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character begins a piece."""
    letter = symbol in (LETTER, ENDING, PAIR)
    mark = symbol in (MARK, QUOTE)
    if symbol != BREAK:
        if state == HALF:
            return START, False
        if state == QUOTED and symbol == ENDING:
            return START, False
        if state == QUOTED and symbol == PAIR:
            return HALF, False
        if letter and state in (GLUED, LETTERS):
            return LETTERS, False
        if symbol == NUMBER and state in (GLUED, NUMBERS):
            return NUMBERS, False
        if mark and state in (GLUED, MARKS, QUOTED):
            return MARKS, False
        if symbol == INNER and state == WHITE:
            return WHITE, False
    after = {NUMBER: NUMBERS, MARK: MARKS, QUOTE: QUOTED, GLUE: GLUED, INNER: WHITE}
    return (LETTERS if letter else after.get(symbol, START)), True


class _Tables:
    """All lookup tables of the automaton; two-way tables are flat, 16 columns wide or ``n`` wide."""

    def __init__(self) -> None:
        own = [tuple(_step(s, x)[0] for s in range(_STATES)) for x in range(_SYMBOLS)]
        identity = tuple(range(_STATES))
        number = {identity: 0}
        found = [identity]
        for f in found:  # grows while it is read, until no new function arises
            for g in own:
                h = tuple(g[s] for s in f)
                if h not in number:
                    number[h] = len(found)
                    found.append(h)
        self.n = len(found)
        self.compose = np.array([number[tuple(g[s] for s in f)] for f in found for g in found], np.intp)
        self.function = np.array([number[f] for f in own], np.intp)
        self.apply = np.array(found, np.intp).ravel()
        self.begins = np.zeros(_STATES * 16, bool)
        for s in range(_STATES):
            for x in range(_SYMBOLS):
                self.begins[s * 16 + x] = _step(s, x)[1]
        self.symbol = np.zeros(256, np.uint8)
        for kind in range(10):
            for after in range(10):
                self.symbol[kind * 16 + after] = _symbol(kind, after)
        self.kind = _kinds()


def _symbol(kind: int, after: int) -> int:
    if kind in (_BLANK, _WHITE):
        return INNER if after in (_BLANK, _WHITE) else GLUE if kind == _BLANK else LONE
    if (kind, after) in ((_R_OR_V, _E), (_L, _L)):
        return PAIR
    return {_ENDS: ENDING, _NUMBER: NUMBER, _MARK: MARK, _QUOTE: QUOTE}.get(kind, LETTER)


def _kinds() -> np.ndarray:
    """The kind of every code point."""
    general = {"L": _LETTER, "N": _NUMBER}
    points = range(sys.maxunicode + 1)
    table = np.fromiter((general.get(unicodedata.category(chr(c))[0], _MARK) for c in points), np.uint8)
    own = {_ENDS: "stmd", _R_OR_V: "rv", _L: "l", _E: "e", _QUOTE: "'", _WHITE: WHITE_SPACE, _BLANK: " "}
    for kind, characters in own.items():
        table[[ord(c) for c in characters]] = kind
    return table


@lru_cache(maxsize=1)
def _tables() -> _Tables:
    return _Tables()


def _symbols(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    t = _tables()
    kind = t.kind[points]
    kind[breaks] = _WHITE
    pairs = kind << 4
    pairs[:-1] |= kind[1:]
    pairs[-1] |= _WHITE
    out = t.symbol[pairs]
    out[breaks] = BREAK
    return out


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The state before each character, from START before the first."""
    t = _tables()
    size = len(symbols)
    width = max(1, int(size**0.5) // 2)
    rows = -(-size // width)
    # Row j holds the j-th character of every chunk; BREAK fills up the last chunk.
    chunks = np.full(rows * width, BREAK, np.uint8)
    chunks[:size] = symbols
    chunks = np.ascontiguousarray(chunks.reshape(rows, width).T)
    before = np.empty((width, rows), np.uint8)
    total = np.zeros(rows, np.intp)
    for j in range(width):
        before[j] = total
        total *= t.n
        total += t.function[chunks[j]]
        total = t.compose[total]
    entry = np.empty(rows, np.intp)
    state = START
    for i, f in enumerate(total.tolist()):
        entry[i] = state
        state = int(t.apply[f * _STATES + state])
    states = np.empty((width, rows), np.uint8)
    for j in range(width):
        states[j] = t.apply[before[j] * np.intp(_STATES) + entry]
    return np.ascontiguousarray(states.T).ravel()[:size]


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined by one character each, where pieces start, and each text's pieces.

    The second array holds the start of every piece and, as a piece of its
    own, of every joining character. Text i has the pieces numbered
    ``firsts[i]`` up to ``firsts[i + 1] - 2``; the next one is the joining
    character.
    """
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum([len(text) + 1 for text in texts]) - 1
    symbols = _symbols(points, breaks)
    starts = np.flatnonzero(_tables().begins[_states_before(symbols) << 4 | symbols])
    return joined, starts, np.append(0, np.searchsorted(starts, breaks) + 1)
