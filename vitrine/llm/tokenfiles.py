"""Token files: a corpus as compressed ids in document order.

A token file is a Parquet table of blocks. Each block holds whole documents, is coded
by itself with an adaptive range coder (``jvm/src``) and carries a checksum, so blocks
can be read in any order and a damaged one is noticed. Spark reads and writes the
files, wherever they are stored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.jvm import build_jar
from vitrine.llm.tokens import word_tokenizer

BLOCK_IDS = 200_000
ENCODE, DECODE = "vitrine_encode_ids", "vitrine_decode_ids"


def _register(spark: SparkSession) -> None:
    if not spark.catalog.functionExists(DECODE):
        jar = build_jar(os.path.join(os.path.dirname(os.path.abspath(__file__)), "jvm", "src"), "vitrine-tokens")
        spark.sql(f"ADD JAR '{jar}'")
        spark.udf.registerJavaFunction(ENCODE, "vitrine.llm.TokenCoder$Encode", T.BinaryType())
        spark.udf.registerJavaFunction(DECODE, "vitrine.llm.TokenCoder$Decode", T.BinaryType())


def _blocks(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
    part, number, docs, ids = TaskContext.get().partitionId(), 0, [], []

    def block() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "part": pa.array([part], pa.int64()),
                "block": pa.array([number], pa.int64()),
                "n_ids": pa.array([sum(map(len, ids)) // 4], pa.int64()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                "ids": pa.array([b"".join(ids)], pa.binary()),
            }
        )

    held = 0
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            some = batch.slice(k, 1000)
            for doc, found in zip(some.column(0).to_pylist(), encoder.encode(some.column(1)), strict=True):
                docs.append(doc)
                ids.append(found + end)
                held += len(found) // 4 + 1
                if held >= BLOCK_IDS:
                    yield block()
                    number, held, docs, ids = number + 1, 0, [], []
    if docs:
        yield block()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the ids of all whole texts to a new folder, in ascending order of document ids.

    Each document ends in ``end_id``; a null text counts as empty. A null document id
    comes first, and rows with the same id lie side by side. Other columns are ignored.
    """
    _register(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = in_order.mapInArrow(
        lambda it: _blocks(it, tokenizer, end_id),
        "part long, block long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary",
    )
    coded = blocks.withColumn("ids", F.call_function(ENCODE, "ids")).withColumnRenamed("ids", "coded")
    coded.write.option("compression", "uncompressed").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, docs, lengths, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ends = list(accumulate(lengths))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(docs, pa.int64()),
                    "start": pa.array([start + e - n for e, n in zip(ends, lengths, strict=True)], pa.int64()),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "ids": pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)], pa.binary()),
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each document; ``start`` counts the ids of all documents before it.

    Only one total for each part of the files reaches the driver.
    """
    _register(spark)
    schema = "part long, block long, n_ids long, doc_ids array<long>, lengths array<long>, coded binary"
    blocks = spark.read.schema(schema).parquet(path)
    sizes = blocks.groupBy("part", "block").agg(F.sum("n_ids").alias("n"))
    totals = sorted(tuple(r) for r in sizes.groupBy("part").agg(F.sum("n")).collect())
    before = [0, *accumulate(n for _, n in totals)]
    parts = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, before, strict=False)], "part long, before long")
    placed = sizes.join(parts, "part").selectExpr(
        "part", "block", "before + sum(n) OVER (PARTITION BY part ORDER BY block) - n AS start"
    )
    decoded = blocks.join(placed, ["part", "block"]).select("start", "doc_ids", "lengths", F.call_function(DECODE, "coded").alias("ids"))
    return decoded.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")
