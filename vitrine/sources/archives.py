"""Zip archive uploads unpacked into member rows, one Spark task per group of archives.

Each archive is one binary value, opened with Python's ``zipfile`` inside
``mapInPandas``; parallelism comes from having many archives. An archive that cannot
be opened or read completely (bad central directory, truncated member, CRC error)
yields no members and one report row instead, so a partial delivery never half-lands.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.columns import MEDIA_ROOT, strip_file_scheme
from vitrine.storage import checkpointed

MEMBER_ROWS = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("archive_time", T.TimestampType()),
        T.StructField("member", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("length", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Members of one archive at a time; of a name stored twice in it, the later entry counts."""
    for batch in batches:
        for archive, mtime, content in zip(batch["archive"], batch["modificationTime"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    members = {info.filename: zf.read(info) for info in zf.infolist() if not info.is_dir()}
                rows = [(archive, mtime, name, data, len(data), None) for name, data in members.items()]
            except Exception as exc:  # any failure makes the whole archive unreadable
                rows = [(archive, mtime, None, None, None, f"{type(exc).__name__}: {exc}")]
            yield pd.DataFrame(rows, columns=MEMBER_ROWS.names)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Every file member of every archive, plus one ``error`` row per unreadable archive."""
    src = archives.select(strip_file_scheme("path").alias("archive"), "modificationTime", "content")
    return src.mapInPandas(_unpack, MEMBER_ROWS)


def extract_members(archives: DataFrame, media_root: str = MEDIA_ROOT) -> tuple[DataFrame, DataFrame]:
    """(members, unreadable): readable members keyed by target path, and the failed archives.

    When several archives hold the same member name, the member of the archive with
    the latest modification time wins (ties: larger archive path).
    Archives are unpacked once, into a table that both results read.
    """
    unpacked = checkpointed(unpack_archives(archives))
    ok = unpacked.where(F.col("error").isNull()).withColumn(
        "path", F.concat(F.lit(media_root.rstrip("/") + "/"), F.col("member"))
    )
    # Names and times decide; the bytes stay where they are unless very many members were replaced.
    latest = ok.groupBy("path").agg(F.max(F.struct("archive_time", "archive")).alias("w"), F.count(F.lit(1)).alias("copies"))
    replaced = ok.select("path", "archive").join(latest.where("copies > 1"), "path").where("archive <> w.archive").select("path", "archive")
    members = ok.join(replaced, ["path", "archive"], "left_anti").select("archive", "member", "path", "content", "length", "archive_time")
    unreadable = unpacked.where(F.col("error").isNotNull()).select("archive", "archive_time", "error")
    return members, unreadable
