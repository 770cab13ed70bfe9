"""Reading and writing real folders of files, wherever they are stored.

Spark's own file listing skips names that start with ``_`` or ``.``. Photos may be named
like that, so executors list, read and write the files themselves, a folder or a file at a
time. Paths are plain text: nothing in them is escaped or decoded.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vitrine.storage import checkpointed, spread

LISTED = "path string, modificationTime timestamp, length long, is_folder boolean"
PIECE = 1 << 22


@pandas_udf(T.StringType())
def _normal(paths: pd.Series) -> pd.Series:
    return paths.map(lambda p: posixpath.normpath(p or ""))


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder:
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder.removeprefix("file:")


def _located(folder: str, path: str) -> tuple[fs.FileSystem, str]:
    """Storage and place there of a ``path`` that begins with ``folder``."""
    storage, root = _storage(folder)
    return storage, root.rstrip("/") + path[len(folder) :]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modificationTime, length) of every file at any depth, whatever its name.

    Each level of subfolders is listed by the executors and stored before the next one.
    """
    folder = folder.rstrip("/")

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                storage, place = _located(folder, path)
                found = storage.get_file_info(fs.FileSelector(place))
                rows = [(f"{path}/{f.base_name}", f.mtime, f.size or 0, f.type == fs.FileType.Directory) for f in found]
                yield pd.DataFrame(rows, columns=["path", "modificationTime", "length", "is_folder"])

    levels, folders = [], spark.createDataFrame([(folder,)], "path string")
    while not folders.isEmpty():
        level = checkpointed(folders.mapInPandas(listed, LISTED))
        levels.append(level.where("not is_folder").drop("is_folder"))
        folders = spread(level.where("is_folder").select("path"))
    return reduce(DataFrame.unionByName, levels)


def read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as (path, modificationTime, length, content)."""
    folder = folder.rstrip("/")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.iloc[k : k + 1]
                storage, place = _located(folder, row["path"].iloc[0])
                with storage.open_input_stream(place) as file:
                    yield row.assign(content=[file.read()])

    return spread(list_files(spark, folder)).mapInPandas(read, "path string, modificationTime timestamp, length long, content binary")


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length, sha256) of every file under ``folder``, as its bytes are now. Files are read in pieces."""
    folder = folder.rstrip("/")

    def digest(path: str) -> tuple[str, int, str]:
        storage, place = _located(folder, path)
        length, found = 0, hashlib.sha256()
        with storage.open_input_stream(place) as file:
            while piece := file.read(PIECE):
                length += len(piece)
                found.update(piece)
        return path, length, found.hexdigest()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(digest, batch["path"]), columns=["path", "length", "sha256"])

    return spread(list_files(spark, folder).select("path")).mapInPandas(digests, "path string, length long, sha256 string")


def write_files(files: DataFrame, source: str, folder: str) -> DataFrame:
    """Writes (path, content) rows below ``folder``, at their places below ``source``, over what is there.

    Returns the (path, error) of rows that were not written: their path leads outside ``source``,
    or storage refused it. Everything is written when the call returns. A repeated
    attempt writes the same bytes again. If several paths name one file, roundabout ones
    like ``a/./b`` are written after ``a/b``, in their order.
    """
    source, folder = source.rstrip("/"), folder.rstrip("/")

    def write(path: str | None, content: bytes | None) -> str | None:
        place = posixpath.normpath(path or "")
        if not place.startswith(source + "/"):
            return "outside the folder"
        storage, target = _located(folder, folder + place[len(source) :])
        try:
            storage.create_dir(posixpath.dirname(target), recursive=True)
            with storage.open_output_stream(target) as file:
                file.write(content or b"")
        except (OSError, ValueError) as error:
            return f"{type(error).__name__}: {error}"
        return None

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            errors = [(p, write(p, c)) for p, c in zip(batch["path"], batch["content"], strict=True)]
            yield pd.DataFrame([e for e in errors if e[1]], columns=["path", "error"])

    plain = ~F.coalesce(F.col("path").rlike(r"//|/\.{1,2}(/|$)"), F.lit(True))
    # A path below another file's path waits as well, so that it never takes that file's place.
    names = F.split("path", "/")
    depth = F.size(names)
    above = F.explode(F.transform(F.sequence(F.lit(1), depth - 1), lambda n: F.array_join(F.slice(names, 1, n), "/")))
    taken = files.where(F.col("path").startswith(source + "/")).select(F.col("path").alias("above")).distinct()
    below = checkpointed(files.where(plain & (depth > 1)).select("path", above.alias("above")).join(taken, "above", "left_semi").select("path").distinct())
    late = files.where(plain).join(below, "path", "left_semi").select("path", "content")
    direct = spread(files.where(plain).join(below, "path", "left_anti").select("path", "content"))
    refused = checkpointed(direct.mapInPandas(written, "path string, error string"))
    roundabout = files.where(~plain).select("path", "content").unionByName(late).repartition(_normal("path")).sortWithinPartitions("path")
    return refused.unionByName(checkpointed(roundabout.mapInPandas(written, "path string, error string")))
