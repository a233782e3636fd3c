"""Word shingles of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
ROWS = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _STEP, np.uint64))


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    low = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{N}]+", " ")
    ended = [t + b" " for t in pc.cast(low, pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(ended), np.uint8)
    used = data != 32
    first = used & np.concatenate([[True], ~used[:-1]])
    starts = np.flatnonzero(first)
    n_rows = len(ended)
    n_words = np.zeros(n_rows, np.int64)
    if len(starts):
        row = np.searchsorted(np.cumsum([len(t) for t in ended]), starts, side="right")
        n_words = np.bincount(row, minlength=n_rows)
        place = np.flatnonzero(used)
        word = np.cumsum(first)[place] - 1
        offset = place - starts[word]
        letters = (data[place].astype(np.uint64) + np.uint64(1)) * _powers(offset.max() + 1)[offset]
        words = mixed(np.add.reduceat(letters, np.flatnonzero(first[place])))
        # Four blanks after each text keep shingles from running into the next one.
        padded = np.zeros(len(words) + (SHINGLE - 1) * n_rows, np.uint64)
        padded[np.arange(len(words)) + (SHINGLE - 1) * row] = words
        weights = _powers(SHINGLE)
        hashes = mixed(sum(padded[i : len(padded) - SHINGLE + 1 + i] * weights[i] for i in range(SHINGLE)))
        length = n_words + SHINGLE - 1
        begin = np.cumsum(length) - length
        per_row = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
        ends = np.cumsum(per_row)
        at = np.arange(ends[-1]) - np.repeat(ends - per_row, per_row) + np.repeat(begin, per_row)
        return hashes[at], per_row
    return np.zeros(0, np.uint64), n_words


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct five-word shingles of each text as sorted hashes.

    Words are lower-case runs of letters and digits.  A text of one to four words
    has one shingle, all of its words; a null text and one without words have none.
    """
    for i in range(0, len(texts), ROWS):
        hashes, lengths = _shingles(texts.slice(i, ROWS))
        for row in np.split(hashes, np.cumsum(lengths)[:-1]):
            yield np.unique(row)
