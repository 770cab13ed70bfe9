"""Building, checking, publishing and refreshing the searchable image index.

The index is a Parquet table keyed by ``path``: ``(path, embedding, image_b64,
encoder_id)``. Identity is the path, never row order, so the index can be shuffled,
repartitioned and merged freely.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.encoders import Encoder, Hist64Encoder
from vitrine.functions.columns import IMAGE_DIR, image_name, strip_file_scheme, top_level_jpg
from vitrine.operators import images as img
from vitrine.sources.archives import extract_members
from vitrine.sources.tables import read_table
from vitrine.storage import checkpointed, read_or_empty, scratch_dir, stored, write_table

INDEX_COLUMNS = ["path", "embedding", "image_b64", "encoder_id"]
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("image_b64", T.StringType()),
        T.StructField("encoder_id", T.StringType()),
    ]
)


class IndexMisaligned(RuntimeError):
    """Raised when the index does not hold one vector and one payload per path."""


def indexable_files(catalog: DataFrame, files: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Top-level ``.jpg`` files, with content, that some catalog row points to.

    The file listing is the left side of a semi join against the distinct catalog
    paths, so when those paths are small Spark broadcasts them and the file bytes are
    filtered where they are read, without a shuffle.
    """
    wanted = img.catalog_candidates(catalog, image_dir).select("path").distinct()
    plain = files.select(strip_file_scheme("path").alias("path"), "content")
    return plain.where(top_level_jpg("path", image_dir)).join(wanted, "path", "left_semi")


def check_alignment(index: DataFrame) -> dict:
    """Counts rows, paths, vectors and payloads in one pass and fails when they disagree."""
    c = index.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("path").alias("n_paths"),
        F.count("embedding").alias("n_embeddings"),
        F.count("image_b64").alias("n_images"),
    ).first()
    counts = c.asDict()
    if not (counts["n_rows"] == counts["n_paths"] == counts["n_embeddings"] == counts["n_images"]):
        raise IndexMisaligned(str(counts))
    return counts


def build_index(
    spark: SparkSession,
    catalog: DataFrame,
    files: DataFrame,
    encoder: Encoder,
    output_path: str,
    quarantine_path: str | None = None,
    image_dir: str = IMAGE_DIR,
) -> DataFrame:
    """Catalog + image folder listing to an index table at ``output_path`` (overwritten).

    Files that do not decode completely are written with their reason to
    ``quarantine_path`` (default: ``<output_path>_quarantine``) and left out.
    """
    quarantine_path = quarantine_path or output_path.rstrip("/") + "_quarantine"
    candidates = indexable_files(catalog, files, image_dir)
    reason = F.col("decoded.error")
    payload = F.when(reason.isNull(), img.jpeg_payload())
    # Stored before it is split, so that every file is decoded once.
    done = stored(
        img.embed_decoded(img.decode(candidates), encoder).select("path", "embedding", payload.alias("image_b64"), "encoder_id", reason.alias("reason"))
    )
    write_table(done.where("reason is not null").select("path", "reason"), quarantine_path)
    write_table(done.where("reason is null").select(*INDEX_COLUMNS), output_path)
    built = spark.read.schema(INDEX_SCHEMA).parquet(output_path)
    check_alignment(built)
    return built


def build_index_from_folder(
    spark: SparkSession,
    image_folder: str,
    catalog_table: str,
    encoder: Encoder,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Batch entry point: image folder on storage, catalog table name, encoder and output.

    The folder is listed whole, names that start with ``_`` included.
    """
    from vitrine.sources.folders import read_binary_files

    files = read_binary_files(spark, image_folder)
    catalog = spark.table(catalog_table)
    return build_index(spark, catalog, files, encoder, output_path, quarantine_path, image_folder.rstrip("/"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


_BUILT: dict[tuple, str] = {}


def index_for_tables(
    spark: SparkSession, tables_dir: str, encoder: Encoder | None = None, rebuild: bool = False
) -> DataFrame:
    """The index of the catalog and image listing stored under ``tables_dir``.

    Built once per session and state of both tables into the shared checkpoint area, then
    read back; later searches in the same session reuse the written table. ``rebuild``
    builds it anew in any case.
    """
    encoder = encoder or Hist64Encoder()
    catalog = read_table(spark, tables_dir, "fashion").agg(F.count(F.lit(1)), F.max("ingested_at"))
    files = read_table(spark, tables_dir, "image_files").agg(F.count(F.lit(1)), F.max("modificationTime"), F.sum("length"))
    state = (*catalog.first(), *files.first())
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), encoder.encoder_id, state)
    path = _BUILT.get(key)
    if path is None or rebuild:
        path = scratch_dir(spark, "image-index")
        build_index(
            spark,
            read_table(spark, tables_dir, "fashion"),
            read_table(spark, tables_dir, "image_files"),
            encoder,
            path,
        )
        _BUILT[key] = path
    return read_index(spark, path)


def index_counts(catalog: DataFrame, files: DataFrame, index: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Catalog candidates and distinct paths matched, against vectors and payloads in the index."""
    matched = img.match_catalog_to_files(catalog, files, image_dir)
    n_rows = index.select(F.count(F.lit(1))).scalar()
    n_embeddings = index.select(F.count("embedding")).scalar()
    n_images = index.select(F.count("image_b64")).scalar()
    both = matched.agg(F.count(F.lit(1)).alias("n_candidates"), F.count_distinct("path").alias("n_paths")).select(
        "*", n_rows.alias("n_rows"), n_embeddings.alias("n_embeddings"), n_images.alias("n_images")
    )
    return both.select(
        "n_candidates",
        "n_paths",
        "n_embeddings",
        "n_images",
        ((F.col("n_embeddings") == F.col("n_images")) & (F.col("n_images") == F.col("n_rows"))).alias("aligned"),
    )


def first_index_paths(index: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` index entries with the smallest paths, numbered, as a sample."""
    head = index.orderBy("path").limit(n).select("path", "image_b64")
    # At most n rows remain, so numbering them in one sorted partition is cheap.
    w = F.row_number().over(Window.orderBy("path"))
    return head.select(w.alias("hit_rank"), "path", image_name("path").alias("image_name"), "image_b64")


def publish_table(spark: SparkSession, df: DataFrame, database: str, table: str, overwrite: bool = False,
                  location: str | None = None) -> DataFrame:
    """Saves ``df`` as ``database.table``, creating the database if missing.

    Without ``overwrite`` an existing table makes the call fail and stays unchanged.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    df.write.mode("overwrite" if overwrite else "errorifexists").saveAsTable(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def image_paths_manifest(catalog: DataFrame, files: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Indexable catalog paths, one per catalog row that produced them (decoding not checked)."""
    return img.match_catalog_to_files(catalog, files, image_dir).select(F.col("path").alias("Path"))


def embeddings_table(index: DataFrame) -> DataFrame:
    return index.select(F.col("path").alias("Path"), F.col("embedding").alias("embeddings"))


# Incremental refresh from archives -------------------------------------------------------

STATE_SCHEMA = T.StructType(
    [
        *INDEX_SCHEMA.fields,
        T.StructField("ok", T.BooleanType()),
        T.StructField("src_time", T.TimestampType()),
        T.StructField("src_archive", T.StringType()),
    ]
)
APPLIED_SCHEMA = T.StructType([T.StructField("archive", T.StringType())])


def _state_rows(decoded_files: DataFrame, encoder: Encoder, src_time, src_archive) -> DataFrame:
    """Index state rows: decodable files get vector and payload, the rest a tombstone."""
    d = img.decode(decoded_files)
    ok = F.col("decoded.error").isNull()
    good = img.embed_decoded(d.where(ok), encoder).select(
        "path", "embedding", img.jpeg_payload().alias("image_b64"), "encoder_id", F.lit(True).alias("ok"),
        src_time.alias("src_time"), src_archive.alias("src_archive"),
    )
    bad = d.where(~ok).select(
        "path", F.lit(None).cast("array<float>").alias("embedding"), F.lit(None).cast("string").alias("image_b64"),
        F.lit(None).cast("string").alias("encoder_id"), F.lit(False).alias("ok"),
        src_time.alias("src_time"), src_archive.alias("src_archive"),
    )
    return good.unionByName(bad)


class ArchiveRefresher:
    """Keeps an image index current as zip archives of new and replacement photos arrive.

    Two Parquet tables under ``root``, both only appended to:

    - ``state``: every image ever delivered, with its vector and the archive it came from;
    - ``applied``: the archives whose images are all in ``state``.

    The current image of a path is the one of its latest delivery (archive time, then
    archive path; the folder itself ranks lowest), whatever order the archives came in.
    An image that does not decode hides the earlier ones. So the index equals one built
    over the folder with all archives unpacked. A run stopped between the two writes is
    repeated by the next one, and the same rows written again change nothing.
    """

    def __init__(self, spark: SparkSession, root: str, encoder: Encoder, image_dir: str = IMAGE_DIR):
        self.spark = spark
        self.encoder = encoder
        self.image_dir = image_dir
        self.state_path = f"{root.rstrip('/')}/state"
        self.applied_path = f"{root.rstrip('/')}/applied"

    def applied(self) -> DataFrame:
        """Archives applied so far; a null stands for the image folder."""
        return read_or_empty(self.spark, self.applied_path, APPLIED_SCHEMA)

    def index(self) -> DataFrame:
        """The current image of every path, leaving out those that do not decode."""
        delivery = F.struct(F.col("src_archive").isNotNull(), "src_time", "src_archive")
        row = F.struct("ok", *INDEX_COLUMNS[1:])
        state = read_or_empty(self.spark, self.state_path, STATE_SCHEMA)
        current = state.groupBy("path").agg(F.max_by(row, delivery).alias("r"))
        return current.where("r.ok").select("path", *[f"r.{c}" for c in INDEX_COLUMNS[1:]])

    def initialise(self, catalog: DataFrame, files: DataFrame) -> None:
        """Takes in the image folder, unless that is done already."""
        if not self.applied().where("archive is null").isEmpty():
            return
        candidates = indexable_files(catalog, files, self.image_dir)
        rows = _state_rows(candidates, self.encoder, F.lit(None).cast("timestamp"), F.lit(None).cast("string"))
        write_table(rows, self.state_path, mode="append")
        write_table(self.spark.createDataFrame([(None,)], APPLIED_SCHEMA), self.applied_path, mode="append")

    def apply(self, catalog: DataFrame, archives: DataFrame, report_path: str | None = None,
              quarantine_path: str | None = None) -> DataFrame:
        """Applies archives not yet applied; returns the unreadable ones, which are tried again next time."""
        done = self.applied().where("archive is not null")
        fresh = archives.withColumn("archive", strip_file_scheme("path")).join(done, "archive", "left_anti")
        members, unreadable = extract_members(fresh)
        unreadable = checkpointed(unreadable)
        if report_path:
            write_table(unreadable, report_path, mode="append")
        wanted = img.catalog_candidates(catalog, self.image_dir).select("path").distinct()
        usable = members.where(top_level_jpg("path", self.image_dir)).join(wanted, "path", "left_semi")
        incoming = checkpointed(_state_rows(usable, self.encoder, F.col("archive_time"), F.col("archive")))
        if quarantine_path:
            write_table(incoming.where("NOT ok").select("path", "src_archive"), quarantine_path, mode="append")
        readable = checkpointed(fresh.select("archive").distinct().join(unreadable, "archive", "left_anti"))
        write_table(incoming, self.state_path, mode="append")
        write_table(readable, self.applied_path, mode="append")
        return unreadable
