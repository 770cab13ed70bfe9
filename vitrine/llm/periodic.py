"""Periodic runs in texts: stretches that repeat a few words over and over.

All texts of a chunk become one row of word numbers, with a wall between texts.
Recompression turns it into a grammar: in turn, blocks of one repeated symbol and pairs of
neighbours get new symbols, until each text is one symbol. Equal stretches of words get
equal symbols, so the grammar tells how far two places agree in a few steps. A run with
period ``p`` that lasts for four periods holds a point of the grid 0, 3p, 6p, ..., so asking
at these points finds every run, and ever fewer points are left for longer periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.words import mixed, slices

#: A run lasts for at least so many periods and words.
PERIODS, LEAST_WORDS = 4, 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level:
    """One row of symbols, and the number of the symbol above that each is a part of.

    ``blocks`` tells whether the symbols above stand for blocks of one symbol or for pairs.
    """

    def __init__(self, symbols: np.ndarray, above: np.ndarray, blocks: bool):
        self.symbols, self.above, self.blocks = symbols, above, blocks
        self.opens = np.ones(len(symbols), bool)
        self.opens[1:] = above[1:] != above[:-1]
        self.first = np.append(np.flatnonzero(self.opens), len(symbols)).astype(np.int32)

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], self.above[-1] - self.above[::-1], self.blocks)

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from places that hold the same symbol, within its blocks."""
        if not self.blocks:
            return np.ones(len(a), np.int32)
        return np.minimum(self.first[self.above[a] + 1] - a, self.first[self.above[b] + 1] - b)


def recompressed(symbols: np.ndarray, walls: int) -> list[Level]:
    """The levels of the grammar of a row of symbols; symbols below ``walls`` stay alone.

    The last level has nothing above it that differs from it.
    """
    levels: list[Level] = []
    names = int(symbols.max()) + 1

    def renamed(joined: np.ndarray, second: np.ndarray, blocks: bool) -> None:
        # ``joined`` marks the symbols that go with the one before them.
        nonlocal symbols, names
        level = Level(symbols, (np.cumsum(~joined) - 1).astype(np.int32), blocks)
        new = symbols[level.first[:-1]]
        wide = np.flatnonzero(np.diff(level.first) > 1)
        pairs, number = np.unique((new[wide].astype(np.int64) << 32) | second[wide], return_inverse=True)
        new[wide] = names + number
        names += len(pairs)
        levels.append(level)
        symbols = new

    turn = 0
    while True:
        same = np.zeros(len(symbols), bool)
        same[1:] = symbols[1:] == symbols[:-1]
        if same.any():
            starts = np.append(np.flatnonzero(~same), len(symbols))
            renamed(same, np.diff(starts), True)
        free = symbols >= walls
        beside = free[1:] & free[:-1]
        if not beside.any():
            levels.append(Level(symbols, np.arange(len(symbols), dtype=np.int32), False))
            return levels
        # Half of the symbols may only open a pair and half may only close one, so pairs never overlap.
        turn += 1
        side = (mixed(symbols.astype(np.uint64) + (np.uint64(turn) << np.uint64(32))) & np.uint64(1)).astype(bool)
        forth, back = beside & side[:-1] & ~side[1:], beside & ~side[:-1] & side[1:]
        joined = np.zeros(len(symbols), bool)
        joined[1:] = forth if forth.sum() >= back.sum() else back
        if joined.any():
            opens = np.flatnonzero(~joined)
            renamed(joined, symbols[np.minimum(opens + 1, len(symbols) - 1)], False)


def agreement(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from place ``i`` on equal those from place ``j`` on, for each pair of different places.

    Climbs while both places can start a larger symbol and walks down again from the first
    symbols that differ.
    """
    a, b = i.astype(np.int32), j.astype(np.int32)
    height = np.full(len(a), len(levels) - 1)
    climbing = np.arange(len(a))
    for number, level in enumerate(levels[:-1]):
        x, y = a[climbing], b[climbing]
        inside = ~(level.opens[x] & level.opens[y])
        equal = level.symbols[x] == level.symbols[y]
        step = np.where(inside & equal, level.alike(x, y), 0).astype(np.int32)
        x, y = x + step, y + step
        up = level.opens[x] & level.opens[y] & (equal | ~inside)
        a[climbing], b[climbing] = np.where(up, level.above[x], x), np.where(up, level.above[y], y)
        height[climbing[~up]] = number
        climbing = climbing[up]
    top = levels[-1].symbols
    while len(climbing := climbing[top[a[climbing]] == top[b[climbing]]]):
        a[climbing] += 1
        b[climbing] += 1
    for number in range(len(levels) - 2, -1, -1):
        level = levels[number]
        down = np.flatnonzero(height > number)
        x, y = level.first[a[down]], level.first[b[down]]
        step = np.where(level.symbols[x] == level.symbols[y], level.alike(x, y), 0).astype(np.int32)
        a[down], b[down] = x + step, y + step
    return a - i


def runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every run in rows of word numbers, in this order.

    A run keeps its smallest period and can't be extended to either side.
    """
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    sizes = np.array([len(texts[k]) for k in order], np.int64)
    # Longest first: texts that are long enough for a period stand together at the front.
    begins = np.cumsum(sizes + 1) - sizes
    row = np.empty(int(sizes.sum()) + len(texts) + 1, np.int32)
    walls = len(texts) + 1
    row[np.append(begins - 1, len(row) - 1)] = np.arange(walls)
    for k, begin in zip(order, begins.tolist(), strict=True):
        row[begin : begin + len(texts[k])] = texts[k] + walls
    places, periods = [], []
    for period in range(1, int(sizes.max(initial=0)) // PERIODS + 1):
        long_enough = int(np.searchsorted(-sizes, -max(PERIODS * period, LEAST_WORDS), "right"))
        if not long_enough:
            break
        end = int(begins[long_enough - 1] + sizes[long_enough - 1])
        step = (PERIODS - 1) * period
        at = 1 + step * np.flatnonzero(row[1 : end - period : step] == row[1 + period : end : step])
        places.append(at)
        periods.append(np.full(len(at), period))
    if not sum(map(len, places)):
        return (np.empty(0, np.int64),) * 4
    at, period = np.concatenate(places), np.concatenate(periods)
    levels = recompressed(row, walls)
    after = agreement(levels, at, at + period)
    mirror = len(row) - at
    start = at - agreement([level.mirrored() for level in levels], mirror, mirror - period)
    length = at + after + period - start
    found = np.flatnonzero(length >= np.maximum(PERIODS * period, LEAST_WORDS))
    found = found[np.lexsort((period[found], length[found], start[found]))]
    start, length, period = start[found], length[found], period[found]
    # Multiples of a run's period give the same stretch; the smallest comes first.
    new = np.ones(len(found), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    place = np.searchsorted(begins, start, "right") - 1
    text = np.array(order)[place]
    final = np.lexsort((period, start, text))
    return text[final], (start - begins[place])[final], length[final], period[final]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's words begin and end among them."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), before[parts.offsets.to_numpy() - parts.offsets[0].as_py()]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in slices(batch, 0):
            words, ends = _split(some.column(0).cast(pa.string()).fill_null(""))
            numbers = words.dictionary_encode().indices.to_numpy().astype(np.int32)
            text, start, length, period = runs([numbers[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, ends[text] + start + period, 1)
            np.add.at(change, ends[text] + start + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            left = np.concatenate([[0], np.cumsum(kept)])[ends]
            lines = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
            found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(RUN))
            offsets = np.searchsorted(text, np.arange(some.num_rows + 1)).astype(np.int32)
            yield pa.record_batch(
                {
                    "kept": some.column(1),
                    "n_words": pa.array(np.diff(ends), pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(offsets), found),
                    "collapsed": pc.binary_join(lines, " "),
                }
            )


def collapse_runs(docs: DataFrame, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """Finds every periodic run of words and cuts each down to its first period.

    Words are split at white space and compare exactly. A run is a stretch in which words
    a period apart are the same, of at least four periods and six words, that can't be
    extended; its period is the smallest one. ``runs`` lists (start, length, period) by start
    and period, counted in words from 0. ``collapsed`` is the text without the words that
    any run holds after its first period, joined by single spaces.

    Returns the ``keep`` columns, n_words, runs and collapsed, one row for each row. A null,
    empty or blank text has no words, no runs and an empty ``collapsed``. Rows count by
    themselves, repeated ones too. Other columns are ignored, whatever their names.
    """
    kept = F.struct(*keep).alias("kept")
    rows = docs.select(F.col(text_col).cast("string").alias("text"), kept)
    found = T.DataType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    schema = T.StructType([rows.schema["kept"], *found.fields])
    return rows.mapInArrow(_collapsed, schema).select("kept.*", "n_words", "runs", "collapsed")
