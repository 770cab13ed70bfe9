"""Where jobs keep intermediate and output tables.

Intermediate state (stream checkpoints, lineage cuts, scratch tables) lives under the
session's shared checkpoint folder, ``spark.checkpoint.dir``, which on a cluster names
storage every executor can reach. Only when a session has none (a local run) does the
library make a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return sc.getCheckpointDir() or _LOCAL_FALLBACK[key]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Cuts the lineage of loops and lets a lost executor's work be read again instead of
    recomputed. Sets the folder up first, so it also works in a session without one.

    Spark deletes the shuffle files of finished steps only after the JVM has collected
    their plans, which a driver with free memory puts off. Asking for that here keeps
    long loops from filling the executors' disks.
    """
    checkpoint_root(df.sparkSession)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.checkpoint()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "vitrine", f"{name}-{uuid.uuid4().hex[:12]}")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet.

    Any other failure to read is raised, so a passing storage error never looks like an
    empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a scratch Parquet table and read from there.

    Takes far less room than :func:`checkpointed` for wide columns with few distinct values.
    """
    path = scratch_dir(df.sparkSession, "stored")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spreads CPU-heavy per-row work over the cluster when the input has too few partitions.

    Large inputs already arrive in many splits and are left alone, so their bytes are
    not shuffled; a small input in one or two splits (one small file) is spread across
    the available cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
