"""Packing of documents into fixed training windows with little padding.

Best-fit decreasing: documents longer than a window are first cut into full windows and
a rest. Rests and short documents are placed longest first, each into the open window
with the least room that still fits. A segment tree over the remaining room finds that
window in a few steps.

Each input partition packs its own documents in bounded groups, so nothing is shuffled,
a lost task repeats only its own part, and memory does not grow with the table. A group
leaves about one window part-filled, out of thousands.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tokens import word_tokenizer

GROUP_TOKENS = 4_000_000


class OpenWindows:
    """Part-filled windows by their room; finds the tightest one that fits."""

    def __init__(self, window: int):
        self._size = 1 << window.bit_length()
        self._some = bytearray(2 * self._size)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def put(self, room: int, window: int) -> None:
        self._by_room[room].append(window)
        i = self._size + room
        while i and not self._some[i]:
            self._some[i] = 1
            i >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, window) of the fullest window with room for ``need``, which is then no longer open."""
        some, i = self._some, self._size + need
        if not some[i]:
            while i > 1 and (i & 1 or not some[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self._size:
                i = 2 * i if some[2 * i] else 2 * i + 1
        room = i - self._size
        window = self._by_room[room].pop()
        if not self._by_room[room]:
            some[i] = 0
            i >>= 1
            while i and not some[2 * i] and not some[2 * i + 1]:
                some[i] = 0
                i >>= 1
        return room, window


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(window number, offset) of each piece of at most ``window`` tokens, and the number of windows."""
    at, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    free = OpenWindows(window)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = free.take(need) if need < window else None
        room, number = found or (window, used)
        used += found is None
        at[i], offset[i] = number, window - room
        if room > need:
            free.put(room - need, number)
    return at, offset, used


def _packed(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
    next_sequence = TaskContext.get().partitionId() << 32

    def group(ids: list, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        nonlocal next_sequence
        doc = [(i, s) for i, t in enumerate(texts) for s in range(0, len(t) // 4, window)]
        lengths = np.array([min(len(texts[i]) // 4 - s, window) for i, s in doc], np.int64)
        at, offset, used = best_fit(lengths, window)
        for k in range(0, len(doc), 4096):
            part = doc[k : k + 4096]
            yield pa.record_batch(
                {
                    "doc_id": pa.array([ids[i] for i, _ in part], pa.int64()),
                    "start": pa.array([s for _, s in part], pa.int64()),
                    "length": pa.array(lengths[k : k + 4096]),
                    "ids": pa.array([texts[i][4 * s : 4 * (s + window)] for i, s in part], pa.binary()),
                    "doc_tokens": pa.array([len(texts[i]) // 4 for i, _ in part], pa.int64()),
                    "sequence_id": pa.array(at[k : k + 4096] + next_sequence),
                    "offset": pa.array(offset[k : k + 4096]),
                }
            )
        next_sequence += used

    ids, texts, held = [], [], 0
    for batch in batches:
        column = batch.column(1)
        for k in range(0, len(column), 1000):
            ids += batch.column(0).slice(k, 1000).to_pylist()
            new = [t + end for t in encoder.encode(column.slice(k, 1000))]
            texts += new
            held += sum(map(len, new)) // 4
            if held >= GROUP_TOKENS:
                yield from group(ids, texts)
                ids, texts, held = [], [], 0
    if ids:
        yield from group(ids, texts)


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document and its place in a training sequence.

    ``ids`` holds the piece's token ids (little-endian unsigned 32-bit), ``start`` how
    many of the document's ids come before it, and (``sequence_id``, ``offset``) where
    it lies; pieces fill a sequence without gaps. Every document ends in ``end_id``, so a
    null or empty text is one piece of one token. Repeated rows are packed as often as
    they come; a null document id stays null. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(
        lambda it: _packed(it, tokenizer, window, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
