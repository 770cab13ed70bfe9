"""Benchmark passages hidden in documents, with a budget of edits.

By the pigeonhole principle, a passage copied with at most ``k`` character edits still
holds at least one of its ``k + 1`` pieces unchanged. An Aho-Corasick automaton finds
all pieces of all items in one pass over a text; around each hit, Myers' bit-parallel
algorithm computes the least edit distance between the whole item and the text. Every
passage within the budget is found, whatever its place and however long the text.

Short items would resemble many texts by chance, so only exact copies of them between
word boundaries count.

Documents are scanned where they lie. The items are the query set: they are sent to the
executors in blocks of bounded size, one scan for each block.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEMS_PER_SCAN = 20_000
#: Shorter items are held only where a text has them unchanged, as whole words.
EDITED_CHARACTERS = 30


_MARKS = string.punctuation.encode()


def plain(text: str | None) -> str:
    """Lower-case words without ASCII punctuation, so case, marks and line breaks don't count as edits."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(None, _MARKS).split()).decode()


def least_distance(pattern: str, text: str) -> int:
    """Myers: the least edit distance between ``pattern`` and any part of ``text``."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        places[c] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << max(0, len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    least = score
    for c in text:
        same = places.get(c, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        more, less = (down | ~(horizontal | up)) & full, up & horizontal
        if more & last:
            score += 1
        elif less & last:
            score -= 1
        more, less = (more << 1) & full, (less << 1) & full
        up, down = (less | ~(vertical | more)) & full, more & vertical
        least = min(least, score)
    return least


class PassageFinder:
    """Finds the items that a text holds within each item's edit budget."""

    def __init__(self, items: list[tuple[int, str]], edits_percent: int):
        self._items = [(i, t, len(t) * edits_percent // 100 if len(t) >= EDITED_CHARACTERS else 0) for i, t in items if t]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, budget) in enumerate(self._items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[text[a:b]].append((n, b))
        self._automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self._automaton.add_word(piece, where)
        self._automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """{item id: fewest edits} for the items found."""
        if not self._items:
            return {}
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, where in self._automaton.iter(text):
            for n, piece_end in where:
                start = end + 1 - piece_end
                if (n, start) in tried:
                    continue
                tried.add((n, start))
                item, passage, budget = self._items[n]
                if found.get(item) == 0:
                    continue
                if len(passage) < EDITED_CHARACTERS and (text[max(0, start - 1) : start].strip() or text[end + 1 : end + 2].strip()):
                    continue
                near = text[max(0, start - budget) : max(0, start + len(passage) + budget)]
                edits = 0 if passage in near else least_distance(passage, near)
                if edits <= budget:
                    found[item] = min(edits, found.get(item, edits))
        return found


def _scanned(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]], edits_percent: int) -> Iterator[pa.RecordBatch]:
    finder = PassageFinder(items, edits_percent)
    for batch in batches:
        rows = [
            (doc, item, edits)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for item, edits in sorted(finder.find(plain(text)).items())
        ]
        docs, items_found, edits = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.record_batch(
            {"doc_id": pa.array(docs, pa.int64()), "item_id": pa.array(items_found, pa.int64()), "edits": pa.array(edits, pa.int64())}
        )


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    edits_percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, edits): one row for each benchmark item that a document holds.

    An item counts as held when some part of the text differs from it by at most
    ``edits_percent`` of its length in character edits. Items of fewer than
    ``EDITED_CHARACTERS`` characters must occur unchanged and as whole words. Null items
    and those without a word are never reported; null or empty texts hold nothing. Items that
    repeat an id count as one item with several wordings. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    items = benchmark.select(F.col(item_col).cast("long").alias("i"), F.col(item_text_col).cast("string").alias("t"))
    items = items.where("i is not null and t is not null").distinct()
    blocks = max(1, math.ceil(items.count() / ITEMS_PER_SCAN))
    scans = []
    for k in range(blocks):
        block = [(r.i, plain(r.t)) for r in items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == k).collect()]
        scans.append(rows.mapInArrow(lambda it, b=block: _scanned(it, b, edits_percent), "doc_id long, item_id long, edits long"))
    if blocks == 1:
        return scans[0]
    return reduce(DataFrame.unionByName, scans).groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))
