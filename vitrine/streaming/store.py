"""A keyed table that streaming micro-batches can upsert into exactly once.

Each micro-batch writes its rows into its own partition, ``batch_id=<n>``, with dynamic
partition overwrite. A batch replayed after a failure (Structured Streaming replays
the same input for the same batch id) overwrites its own partition with the same
rows, so nothing is lost or doubled. Readers resolve the current row of every key
across partitions: the row from the latest batch, or the best row under a
caller-given ordering. This is the log-plus-resolve layout of a merge-on-read table,
written with plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.storage import read_or_empty


class BatchLog:
    """Append-only table partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, sort_key: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.sort_key = sort_key

    def write(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.select(*self.schema.names)
        if self.sort_key:
            # Sorted files keep tight min/max statistics per row group for key lookups.
            out = out.sortWithinPartitions(self.sort_key)
        (
            out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """All rows (with ``batch_id``), optionally only those of earlier batches."""
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        df = read_or_empty(self.spark, self.path, full)
        if before_batch is not None:
            df = df.where(F.col("batch_id") < before_batch)
        return df

    def seen_keys(self, keys: DataFrame, key: str, before_batch: int) -> DataFrame:
        """Keys of ``keys`` already written by earlier batches.

        Only earlier keys inside the [min, max] range of ``keys`` are read: the range is
        pushed to the Parquet scan, whose row-group statistics skip files of other key
        ranges (request ids and file paths of new deliveries cluster together).
        """
        lo, hi = keys.agg(F.min(key), F.max(key)).first()
        if lo is None:
            return keys.where(F.lit(False)).select(key)
        earlier = self.read(before_batch=before_batch).select(key).where(F.col(key).between(lo, hi))
        return keys.select(key).distinct().join(earlier, key, "left_semi")

    def latest_per_key(self, keys: list[str], order: Column | None = None) -> DataFrame:
        """One row per key: the greatest ``order`` (default: the latest batch)."""
        rows = self.read()
        order = order if order is not None else F.col("batch_id")
        value = F.struct(*[c for c in self.schema.names if c not in keys])
        best = rows.groupBy(*keys).agg(F.max_by(value, order).alias("v"))
        return best.select(*keys, "v.*")
