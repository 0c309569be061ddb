"""Helpers for functions that Spark runs over Arrow batches of texts."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters of text that array code works on at once. It bounds a task's
#: memory; a single longer text is still handled whole.
CHARS_AT_ONCE = 1 << 20


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts, with an empty text for each null."""
    return [text or "" for text in column.to_pylist()]


def grouped(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Neighbouring rows of the given sizes as (first, end) so that a group holds about ``limit``."""
    first = size = end = 0
    for i, n in enumerate(sizes):
        if i > first and size + n > limit:
            yield first, i
            first, size = i, 0
        size += n + 1
        end = i + 1
    if end:
        yield first, end


def in_groups(texts: list[str], limit: int = CHARS_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Neighbouring texts as (first, end) so that a group holds about ``limit`` characters."""
    return grouped(map(len, texts), limit)


def text_groups(column: pa.Array, limit: int) -> Iterator[tuple[int, int, list[str]]]:
    """First and end row and the texts of groups of about ``limit`` bytes; only one group at a time becomes strings."""
    for first, end in grouped(pc.fill_null(pc.binary_length(column), 0).to_pylist(), limit):
        yield first, end, texts_of(column.slice(first, end - first))


# Bytes that belong to words stay, in lower case; others become blanks.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Runs of 0-9, a-z and everything beyond ASCII, after lower-casing A-Z."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


# Odd random factors: one for each byte value, and one for each place in a word.
_BYTE_FACTORS, _PLACE_FACTORS = np.random.default_rng(71).integers(0, 1 << 63, (2, 256), np.uint64) * 2 + 1


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in ``words_of``, by array operations, and each text's number of words."""
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    joined = np.frombuffer(b" ".join([b"", *encoded, b""]).translate(_WORD_BYTES), np.uint8)
    edges = np.flatnonzero(np.diff(joined != 32)) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    texts_at = np.cumsum([1, *(len(raw) + 1 for raw in encoded)])
    counts = np.diff(np.searchsorted(starts, texts_at))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    letters = _BYTE_FACTORS[joined[joined != 32]] * _PLACE_FACTORS[place & 255]
    mixed = np.add.reduceat(letters, firsts)
    return (mixed ^ mixed >> np.uint64(32)) * _BYTE_FACTORS[0], counts


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
