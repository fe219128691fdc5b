"""Many small entries per shuffled row.

Entries such as n-gram hashes number in the billions. Sorted by the part of the hash range they
belong to, they travel as one row of byte strings per part and batch, which costs a few bytes
an entry instead of a row each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Byte strings cut from ``values`` at ``starts``, which end with the total."""
    offsets = (starts * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers).cast(pa.binary())


def joined(table: pa.Table | pa.RecordBatch, column: str, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype=dtype)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted ``keys`` begins."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def pack(part: np.ndarray, sets: np.ndarray, sizes: np.ndarray, ngrams: np.ndarray, *more: np.ndarray) -> list[pa.Array]:
    """One row per part: its sets, their sizes, how many entries each has, and the entries.
    The arguments hold one value per entry, in order of part and set."""
    runs = changes(part, sets)
    rows = changes(part[runs])
    run_ends, entry_ends = np.append(rows, len(runs)), np.append(runs[rows], len(part))
    counts = np.diff(np.append(runs, len(part))).astype(np.uint32)
    return [pa.array(part[runs][rows].astype(np.int32)), binary(sets[runs], run_ends), binary(sizes[runs], run_ends),
            binary(counts, run_ends), *(binary(m, entry_ends) for m in (ngrams, *more))]
