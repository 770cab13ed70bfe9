"""Removes long byte strings that occur more than once in a corpus, within a text or across texts.

Every window of ``length`` bytes chooses one shorter string inside it, its anchor, by a hash,
so equal windows choose equal anchors. Neighbouring windows with one anchor form a piece.
Pieces whose anchor occurs nowhere else can't repeat and are left out early. The others
meet by anchor, equal ones as one piece with a number, and a suffix order of
their bytes (``jvm/src``) shows which windows repeat. An anchor shared by very many different
pieces is cut again by longer anchors, until few share one, so no group grows with the
corpus and no repeat is lost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.jvm import build_jar
from vitrine.llm.words import mixed, slices
from vitrine.storage import scratch_dir

REPEATS = "vitrine_repeated_windows"
#: So many different pieces may share an anchor before they are cut again.
CROWD = 1000
BASE = 0x9E3779B97F4A7C15
#: A random odd number for each byte, so that sums over texts tell them apart.
CODES = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
PLACE = np.uint64(0xFFFFFFFF)


def _register(spark: SparkSession) -> None:
    if not spark.catalog.functionExists(REPEATS):
        jar = build_jar(os.path.join(os.path.dirname(os.path.abspath(__file__)), "jvm", "src"), "vitrine-tokens")
        spark.sql(f"ADD JAR '{jar}'")
        spark.udf.registerJavaFunction(REPEATS, "vitrine.llm.RepeatedWindows", T.ArrayType(T.ArrayType(T.IntegerType())))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def pieces(data: np.ndarray, ends: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(start, number of windows, anchor's hash, piece's hash) of every piece of texts that lie in a row."""
    n = len(data)
    if n < length:
        return (np.empty(0, np.int64),) * 4
    # A string's hash is the sum of its codes times powers of a base, moved back to the string's start.
    back = _powers(pow(BASE, -1, 1 << 64), n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(CODES[data] * _powers(BASE, n)[:n], out=sums[1:])
    anchors = mixed((sums[anchor:] - sums[:-anchor]) * back[: n - anchor + 1])
    # The least anchor of each window, the first of equal ones: minima over spans of doubled size.
    least, wide = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64), 1
    while wide < length - anchor + 1:
        step = min(wide, length - anchor + 1 - wide)
        least, wide = np.minimum(least[:-step], least[step:]), wide + step
    chosen = (least & PLACE).astype(np.int64)
    text = np.searchsorted(ends, np.arange(n), "right")
    inside = text[: len(chosen)] == text[length - 1 :]
    opens = np.ones(len(chosen), bool)
    opens[1:] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(opens)
    size = np.diff(np.append(start, len(chosen)))
    start, size = start[inside[start]], size[inside[start]]
    return start, size, anchors[chosen[start]], mixed((sums[start + size + length - 1] - sums[start]) * back[start])


def _pieces(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in slices(batch, 1, 1 << 18):
            texts = [t or b"" for t in some.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            start, size, key, piece = pieces(np.frombuffer(b"".join(texts), np.uint8), ends, length, anchor)
            text = np.searchsorted(ends, start, "right")
            yield pa.record_batch(
                {
                    "id": some.column(0).take(pa.array(text)),
                    "start": pa.array(start - np.append(0, ends)[text], pa.int32()),
                    "size": pa.array(size, pa.int32()),
                    "key": pa.array(key.view(np.int64), pa.int64()),
                    "piece": pa.array(piece.view(np.int64), pa.int64()),
                    "n": some.column(2).take(pa.array(text)),
                }
            )


def _written(df: DataFrame) -> DataFrame:
    """The table stored and read again, so that joins with it can split a crowded key, and nothing before it runs twice.

    Spark deletes the shuffle files of earlier steps only when the JVM has collected their plans.
    """
    df.sparkSession.sparkContext._jvm.System.gc()
    path = scratch_dir(df.sparkSession, "repeats")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_spans(texts: DataFrame, length: int, anchor: int, crowd: int = CROWD) -> DataFrame:
    """(id, spans) of the texts with repeats, from (id, text, n), where a text counts ``n`` times.

    ``spans`` holds lists [from, to, from, to, ...] of bytes, which may overlap.
    """
    cut = texts.mapInArrow(lambda it: _pieces(it, length, anchor), "id long, start int, size int, key long, piece long, n long")
    # Cutting again is cheaper than storing pieces that mostly occur once.
    keys = _written(cut.groupBy("key").agg(F.sum("n").alias("times")).where("times > 1").select("key"))
    shared = _written(cut.join(keys, "key"))
    units = shared.groupBy("key", "piece").agg(
        F.sum("n").alias("n"), F.first("size").alias("size"), F.min("id").alias("id"), F.min_by("start", "id").alias("start")
    )
    units = _written(units)
    crowded = _written(units.groupBy("key").count().where(F.col("count") > crowd).select("key"))
    wanted = units.groupBy("id").agg(F.collect_list(F.struct("key", "piece", "n", "start", "size")).alias("wanted"))

    def taken(unit: Column) -> Column:
        return F.struct(unit["key"].alias("key"), unit["piece"].alias("piece"), unit["n"].alias("n"), F.substring("text", unit["start"] + 1, unit["size"] + (length - 1)).alias("text"))

    found = texts.select("id", "text").join(wanted, "id").select(F.inline(F.transform("wanted", taken)))
    # The set drops what a repeated row of one id gives once more.
    together = found.join(crowded, "key", "left_anti").groupBy("key").agg(F.collect_set(F.struct("piece", "n", "text")).alias("units"))
    spans = F.call_function(REPEATS, F.col("units.text"), F.col("units.n"), F.lit(length))
    repeats = together.select("key", F.inline(F.arrays_zip(F.col("units.piece").alias("piece"), spans.alias("spans"))))
    if anchor < length and not crowded.isEmpty():
        unit = F.xxhash64("key", "piece")
        again = _written(found.join(crowded, "key", "left_semi").select(unit.alias("id"), "text", "n").distinct())
        longer = repeated_spans(again, length, (anchor + length + 1) // 2, crowd)
        longer = longer.select("id", F.explode("spans").alias("spans"))
        dense = units.join(crowded, "key", "left_semi").select("key", "piece", unit.alias("id"))
        repeats = repeats.unionByName(dense.join(longer, "id").select("key", "piece", "spans"))
    placed = shared.join(_written(repeats.where(F.size("spans") > 0)), ["key", "piece"])
    moved = F.transform("spans", lambda at: at + F.col("start"))
    return placed.groupBy("id").agg(F.collect_set(moved).alias("spans"))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            text, kept, end, removed = text or b"", [], 0, []
            for a, b in sorted((s[k], s[k + 1]) for s in spans or () for k in range(0, len(s), 2)):
                if removed and a <= end:
                    end = removed[-1]["to"] = max(end, b)
                else:
                    kept.append(text[end:a])
                    removed.append({"from": a, "to": b})
                    end = b
            found.append({"n_bytes": len(text), "removed": removed, "kept_text": b"".join([*kept, text[end:]])})
        span = pa.struct([("from", pa.int64()), ("to", pa.int64())])
        made = pa.schema([("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept_text", pa.binary())])
        yield pa.record_batch([batch.column(0), *pa.RecordBatch.from_pylist(found, schema=made).columns], names=["kept", *made.names])


def remove_repeats(
    docs: DataFrame, keep: list[str | Column], length: int = 200, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD
) -> DataFrame:
    """Removes each byte that lies in a string of ``length`` bytes that also starts anywhere else.

    Texts are read as UTF-8. The other start may be in another text or in the same one, and
    may overlap; all are judged on the texts as given, so every copy goes. What is left may
    begin or end inside a character, so it is binary.

    Returns the ``keep`` columns, n_bytes, removed (spans from, to in bytes, merged) and
    kept_text, one row for each row. A null text is empty. Repeated rows are copies of each other, with
    the same id or not. Other columns are ignored, whatever their names. Texts and strings
    are told apart by 64-bit hashes.
    """
    _register(docs.sparkSession)
    text = F.col(text_col).cast("string").cast("binary")
    rows = docs.select(F.xxhash64(id_col, text).alias("id"), text.alias("text"), F.struct(*keep).alias("kept"))
    spans = repeated_spans(rows.select("id", "text", F.lit(1).cast("long").alias("n")), length, max(length // 4, 1), crowd)
    placed = rows.join(spans, "id", "left").select("kept", "text", "spans")
    found = T.DataType.fromDDL("n_bytes long, removed array<struct<`from`: long, to: long>>, kept_text binary")
    schema = T.StructType([rows.schema["kept"], *found.fields])
    return placed.mapInArrow(_cleaned, schema).select("kept.*", "n_bytes", "removed", "kept_text")
