"""Image folder and index jobs: each takes a session and the folder holding the raw tables.

``image_files`` and ``image_archives`` are stored listings in Spark's binaryFile layout;
in production the same operators run on the image folder itself (see
:mod:`vitrine.sources.folders`). ``*_SQL`` constants state results
in plain SQL over the raw tables for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.encoders import Hist64Encoder
from vitrine.functions.columns import MEDIA_ROOT, strip_file_scheme
from vitrine.operators import images as ops
from vitrine.plans import index as idx
from vitrine.sources.archives import extract_members
from vitrine.sources.folders import file_digests, write_files
from vitrine.sources.tables import read_table
from vitrine.storage import scratch_dir, write_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fashion")


# Plain paths of the listing, and the top-level .jpg files among them.
PLAIN_FILES_CTE = """
plain AS (SELECT regexp_replace(path, '^file:', '') AS path, length, content FROM image_files),
jpgs AS (
  SELECT path, substr(path, length('/mnt/media/product_images/all_images/') + 1) AS name, length, content
  FROM plain
  WHERE starts_with(path, '/mnt/media/product_images/all_images/')
    AND position('/' IN substr(path, length('/mnt/media/product_images/all_images/') + 1)) = 0
    AND NOT starts_with(substr(path, length('/mnt/media/product_images/all_images/') + 1), '.')
    AND ends_with(path, '.jpg'))
"""


def list_jpeg_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.list_jpeg_files(_files(spark, tables_dir))


LIST_JPEG_FILES_SQL = f"WITH {PLAIN_FILES_CTE} SELECT path, name, length FROM jpgs"


def count_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_image_files(_files(spark, tables_dir))


COUNT_IMAGE_FILES_SQL = f"""
WITH {PLAIN_FILES_CTE}
SELECT count(*) FILTER (WHERE starts_with(path, '/mnt/media/product_images/all_images/')) AS n_recursive,
       count(*) FILTER (WHERE starts_with(path, '/mnt/media/product_images/all_images/')
                          AND position('/' IN substr(path, length('/mnt/media/product_images/all_images/') + 1)) = 0)
         AS n_top_level
FROM plain
"""


def parse_image_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_image_names(_files(spark, tables_dir))


PARSE_IMAGE_NAMES_SQL = r"""
WITH n AS (SELECT path, regexp_extract(path, '[^/]*$') AS image_name FROM image_files)
SELECT path, image_name,
       CASE WHEN regexp_matches(split_part(image_name, '.', 1), '^[0-9]+$')
            THEN TRY_CAST(split_part(image_name, '.', 1) AS BIGINT) END AS product_id
FROM n
"""


def match_catalog_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.match_catalog_to_files(_catalog(spark, tables_dir), _files(spark, tables_dir))


MATCH_CATALOG_TO_FILES_SQL = f"""
WITH {PLAIN_FILES_CTE}
SELECT ProductId, '/mnt/media/product_images/all_images/' || Image AS path
FROM fashion WHERE '/mnt/media/product_images/all_images/' || Image IN (SELECT path FROM jpgs)
"""


def orphan_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.orphan_image_files(_catalog(spark, tables_dir), _files(spark, tables_dir))


ORPHAN_IMAGE_FILES_SQL = f"""
WITH {PLAIN_FILES_CTE},
o AS (SELECT path, length, regexp_extract(path, '[^/]*$') AS name FROM plain
      WHERE path NOT IN (SELECT '/mnt/media/product_images/all_images/' || Image FROM fashion
                         WHERE Image IS NOT NULL)),
p AS (SELECT path, length, CASE WHEN regexp_matches(split_part(name, '.', 1), '^[0-9]+$')
                                THEN TRY_CAST(split_part(name, '.', 1) AS BIGINT) END AS product_id FROM o)
SELECT path, length, product_id,
       CASE WHEN product_id IS NOT NULL THEN product_id IN (SELECT ProductId FROM fashion) END AS in_catalog
FROM p
"""


def catalog_rows_missing_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_rows_missing_image(_catalog(spark, tables_dir), _files(spark, tables_dir))


CATALOG_ROWS_MISSING_IMAGE_SQL = f"""
WITH {PLAIN_FILES_CTE},
found AS (SELECT DISTINCT ProductId FROM fashion
          WHERE '/mnt/media/product_images/all_images/' || Image IN (SELECT path FROM jpgs)),
latest AS (SELECT * FROM fashion
           QUALIFY row_number() OVER (PARTITION BY ProductId
                                      ORDER BY ingested_at DESC, ProductTitle DESC NULLS LAST) = 1)
SELECT ProductId, Image,
       CASE WHEN Image IS NULL THEN 'null_image' WHEN NOT ends_with(Image, '.jpg') THEN 'not_jpg'
            ELSE 'missing' END AS reason
FROM latest WHERE ProductId NOT IN (SELECT ProductId FROM found)
"""


def decode_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_image_files(_files(spark, tables_dir))


def corrupt_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.corrupt_image_files(_files(spark, tables_dir))


def make_image_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.make_image_payloads(_files(spark, tables_dir))


def embed_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.embed_image_files(_files(spark, tables_dir), Hist64Encoder())


def build_image_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idx.index_for_tables(spark, tables_dir, rebuild=True)


def index_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idx.index_counts(_catalog(spark, tables_dir), _files(spark, tables_dir), idx.index_for_tables(spark, tables_dir))


def first_index_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idx.first_index_paths(idx.index_for_tables(spark, tables_dir))


def publish_image_paths(spark: SparkSession, tables_dir: str, database: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Publishes the indexable path manifest as ``<database>.image_paths``.

    Without a database name, a fresh one is created in the shared checkpoint area.
    """
    manifest = idx.image_paths_manifest(_catalog(spark, tables_dir), _files(spark, tables_dir))
    database, location = _database(spark, database)
    return idx.publish_table(spark, manifest, database, "image_paths", overwrite, location)


def publish_image_embeddings(spark: SparkSession, tables_dir: str, database: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    table = idx.embeddings_table(idx.index_for_tables(spark, tables_dir))
    database, location = _database(spark, database)
    return idx.publish_table(spark, table, database, "image_embeddings", overwrite, location)


def _database(spark: SparkSession, database: str | None) -> tuple[str, str | None]:
    if database:
        return database, None
    location = scratch_dir(spark, "catalog-db")
    return "vitrine_" + location.rsplit("-", 1)[-1], location


def extract_image_archives(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                           report_path: str | None = None) -> DataFrame:
    """Unpacks uploaded archives into a member table (overwritten) and reports unreadable ones."""
    output_path = output_path or scratch_dir(spark, "archive-members")
    report_path = report_path or output_path.rstrip("/") + "_unreadable"
    members, unreadable = extract_members(read_table(spark, tables_dir, "image_archives"))
    write_table(members.select("archive", "member", "path", "content", "length"), output_path)
    write_table(unreadable, report_path)
    return spark.read.parquet(output_path)


def update_image_folder(spark: SparkSession, tables_dir: str, folder: str | None = None, report_path: str | None = None) -> DataFrame:
    """Restores the image folder as real files, unpacks all archives over it and reads back what is there.

    Returns path (as in the production folder), length and sha256 of every file. Unreadable
    archives and files that could not be written are reported with their reason.
    """
    folder = folder or scratch_dir(spark, "image-folder")
    report_path = report_path or folder.rstrip("/") + "_refused"
    files = read_table(spark, tables_dir, "image_files").select(strip_file_scheme("path").alias("path"), "content")
    refused = write_files(files, MEDIA_ROOT, folder)
    members, unreadable = extract_members(read_table(spark, tables_dir, "image_archives"))
    refused = refused.unionByName(write_files(members, MEDIA_ROOT, folder))
    write_table(refused.unionByName(unreadable.select(F.col("archive").alias("path"), "error")), report_path)
    found = file_digests(spark, folder)
    return found.withColumn("path", F.concat(F.lit(MEDIA_ROOT), F.substring("path", len(folder.rstrip("/")) + 1, 1 << 30)))


def refresh_index_from_archives(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Builds the index from the folder, then applies every archive delivery once."""
    root = root or scratch_dir(spark, "index-refresh")
    refresher = idx.ArchiveRefresher(spark, root, Hist64Encoder())
    catalog = _catalog(spark, tables_dir)
    refresher.initialise(catalog, _files(spark, tables_dir))
    refresher.apply(catalog, read_table(spark, tables_dir, "image_archives"), report_path=root + "/unreadable",
                    quarantine_path=root + "/quarantine")
    return refresher.index()
