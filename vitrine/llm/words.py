"""Words of texts inside Arrow batches, shared by the text operators.

A word is a longest run of characters other than space and U+0009 to U+000D, with A-Z
lower-cased. On UTF-8 bytes that is exactly ``lower().split()``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_hashes(ws: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, ws), np.uint64, len(ws))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(ws: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not ws:
        return np.empty(0, np.uint64)
    if len(ws) < size:
        return np.array([xxh3_64_intdigest(b" ".join(ws), seed=len(ws))], np.uint64)
    h = word_hashes(ws)
    n = len(ws) - size + 1
    run = h[:n].copy()
    for k in range(1, size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    return np.unique(mixed(run))


def slices(batch: pa.RecordBatch, column: int, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that a column's values take about ``size`` bytes in each part, or a part has one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]).tolist()
    for a, b in pairwise(cuts):
        if b > a:
            yield batch.slice(a, b - a)
