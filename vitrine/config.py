"""Spark settings sized for the data, for sessions that run these jobs.

The jobs rely on adaptive query execution to coalesce small shuffle partitions, split
skewed join partitions (a popular product or image in many search hits) and switch
joins to broadcast when one side turns out small at run time.
"""

from __future__ import annotations

import math
import os
import shutil
import tempfile

from pyspark.sql import SparkSession

MB = 1024 * 1024


def recommended_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at about one per ``partition_bytes`` of input (at least
    three waves of tasks), and AQE merges them down where the data is smaller. Input
    splits stay at ``partition_bytes``; binary image listings are split smaller,
    because decoding multiplies their size in memory.
    """
    shuffle = max(3 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
    }


def apply(spark, settings: dict[str, str]) -> None:
    """Sets runtime SQL settings on an existing session."""
    for k, v in settings.items():
        spark.conf.set(k, v)


def ship(spark: SparkSession) -> str:
    """Sends the library to executors that don't have it installed; returns the archive sent."""
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="vitrine-package-"), "vitrine")
    path = shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(path)
    return path
