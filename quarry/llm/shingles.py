"""Word and shingle hashes of whole batches of texts, computed on their UTF-8 bytes.

Words are runs of bytes other than ASCII blanks, so no text has to be decoded or split into
Python strings. Letters A-Z count as lower case. A word's hash is a polynomial of its bytes,
taken from running sums over the whole batch; a shingle's hash combines those of its words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, *range(9, 14)]] = True
# One random 64-bit number per byte value, so that hashes of short words are well spread.
_VALUE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """The finalizer of SplitMix64: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(int(base), max(1 << 20, 1 << (n - 1).bit_length()))[:n]


def word_hashes(column: pa.Array, separators: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a string column, in order, and the position of each row's
    first word in them, with the total at the end. Null rows have no words. The ASCII
    characters in ``separators`` separate words like blanks do."""
    blank = _BLANK.copy()
    blank[[ord(c) for c in separators]] = True
    column = column.cast(pa.large_string())
    rows = len(column)
    if rows == 0:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + rows + 1]
    data = column.buffers()[2]
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None and last > first else np.empty(0, np.uint8)
    bounds = offsets - first
    hashes, counts = [], []
    row = 0
    while row < rows:  # half a MB of text at a time keeps the temporary arrays in the cache
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + (1 << 19), side="right")) - 1)
        h, c = _hash_rows(raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row], blank)
        hashes.append(h)
        counts.append(c)
        row = end
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def _hash_rows(raw: np.ndarray, bounds: np.ndarray, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = len(bounds) - 1
    if len(raw) == 0:
        return np.empty(0, np.uint64), np.zeros(rows, np.int64)
    visible = ~blank[raw]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    cut = bounds[:-1][bounds[:-1] < len(raw)]
    begins[cut] = visible[cut]  # a word never runs from one row into the next
    ends = visible.copy()
    ends[:-1] &= ~visible[1:]
    final = bounds[1:][bounds[1:] > 0] - 1
    ends[final] = visible[final]
    start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Horner's rule from the left: sum of value * base^-position, scaled to the word's start.
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[_LOWER[raw]] * _powers(inverse, len(raw)), out=sums[1:])
    hashed = (sums[stop] - sums[start]) * _powers(_BASE, len(raw))[start]
    lengths = (stop - start).astype(np.uint64)
    return mix64(hashed + lengths), np.diff(np.searchsorted(start, bounds))


def shingle_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``width``-word shingles of every row and the row of each. A row with
    fewer words has its whole sequence as one shingle; a row without words has none."""
    counts = np.diff(starts)
    total = len(words)
    rolled = np.zeros(total, dtype=np.uint64)
    weight = _powers(_BASE, width)
    for i in range(min(width, total)):
        rolled[: total - i] += words[i:] * weight[i]
    position = np.arange(total) - np.repeat(starts[:-1], counts)
    per_word = np.repeat(counts, counts)
    full = position <= per_word - width
    row_of = np.repeat(np.arange(len(counts)), counts)
    hashes, rows = mix64(rolled[full]), row_of[full]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        few = np.array([int((words[starts[r]:starts[r + 1]] * weight[: counts[r]]).sum(dtype=np.uint64)) for r in short],
                       dtype=np.uint64)
        hashes = np.concatenate([hashes, mix64(few + counts[short].astype(np.uint64))])
        rows = np.concatenate([rows, short])
    return hashes, rows


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every row, ascending, and the position of each row's
    first one in them, with the total at the end. Large columns are halved, which bounds the
    memory that the steps between take."""
    if len(column) > 1 and column.nbytes > 4 << 20:
        middle = len(column) // 2
        (left, begins), (right, more) = shingle_sets(column[:middle], width), shingle_sets(column[middle:], width)
        return np.concatenate([left, right]), np.concatenate([begins, more[1:] + len(left)])
    hashes, rows = shingle_hashes(*word_hashes(column), width)
    if np.any(rows[1:] < rows[:-1]):
        order = np.argsort(rows, kind="stable")
        hashes, rows = hashes[order], rows[order]
    starts = np.searchsorted(rows, np.arange(len(column) + 1))
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    kept = np.concatenate([[0], np.cumsum(new)])
    return hashes[new], kept[starts]
