"""Catalog jobs: each takes a session and the folder holding the raw tables.

The ``*_SQL`` constants state the same results in plain SQL over the raw tables
(registered as views under their own names); the test suite runs them in DuckDB and
compares them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import catalog as ops
from vitrine.sources.tables import read_table
from vitrine.storage import checkpointed, read_or_empty, scratch_dir, write_table


def product_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_information(read_table(spark, tables_dir, "fashion"))


PRODUCT_INFORMATION_SQL = """
SELECT ProductId,
       {'Gender': Gender, 'Category': Category, 'SubCategory': SubCategory, 'ProductType': ProductType,
        'Color': Colour, 'Usage': Usage, 'ProductTitle': ProductTitle} AS Information,
       Image
FROM fashion
"""


def unique_product_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unique_product_details(read_table(spark, tables_dir, "fashion"))


UNIQUE_PRODUCT_DETAILS_SQL = """
SELECT ProductId, Gender, Category, SubCategory, ProductType, Colour, Usage, ProductTitle, Image,
       ImageURL, ingested_at, count(*) OVER (PARTITION BY ProductId) AS n_versions
FROM fashion
QUALIFY row_number() OVER (PARTITION BY ProductId
                           ORDER BY ingested_at DESC, ProductTitle DESC NULLS LAST) = 1
"""


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_product_ids(read_table(spark, tables_dir, "fashion"))


DUPLICATE_PRODUCT_IDS_SQL = """
SELECT ProductId, count(*) AS n_rows,
       count(DISTINCT (Gender, Category, SubCategory, ProductType, Colour, Usage, ProductTitle, Image,
                       ImageURL, ingested_at)) AS n_distinct,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM fashion GROUP BY ProductId HAVING count(*) >= 2
"""


def catalog_version_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Merges the catalog's ingested rows into a version history table and returns it.

    The merge closes each product's previous version as newer ones arrive. Versions that
    the table already holds stay, also when the catalog no longer has them; running it
    again with rows already merged changes nothing. A missing table starts empty.
    """
    history_path = history_path or scratch_dir(spark, "catalog-history")
    return catalog_history_merge(spark, history_path, read_table(spark, tables_dir, "fashion"))


CATALOG_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM fashion)
SELECT ProductId,
       row_number() OVER w AS version,
       Gender, Category, SubCategory, ProductType, Colour, Usage, ProductTitle, Image, ImageURL,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY ProductId ORDER BY ingested_at, ProductTitle NULLS FIRST, Gender NULLS FIRST,
             Category NULLS FIRST, SubCategory NULLS FIRST, ProductType NULLS FIRST, Colour NULLS FIRST,
             Usage NULLS FIRST, Image NULLS FIRST, ImageURL NULLS FIRST)
"""


def validate_catalog_rows(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validates every catalog row; valid rows go to a clean table, the rest to quarantine."""
    output_dir = output_dir or scratch_dir(spark, "catalog-validation")
    publish_validated_catalog(spark, tables_dir, f"{output_dir}/clean", f"{output_dir}/quarantine")
    checked = ops.validate_catalog_rows(read_table(spark, tables_dir, "fashion"))
    return checked.select("ProductId", "ingested_at", "valid", "reasons")


def publish_validated_catalog(
    spark: SparkSession, tables_dir: str, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Writes valid catalog rows to ``clean_path`` and the rest, with reasons, to ``quarantine_path``."""
    checked = ops.validate_catalog_rows(read_table(spark, tables_dir, "fashion"))
    write_table(checked.where("valid").drop("valid", "reasons"), clean_path)
    write_table(checked.where("NOT valid").drop("valid"), quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


VALIDATE_CATALOG_ROWS_SQL = r"""
WITH c AS (
  SELECT ProductId, ingested_at,
         Image IS NULL AS null_image,
         Image IS NOT NULL AND Image <> CAST(ProductId AS VARCHAR) || '.jpg' AS mismatch,
         coalesce(trim(Gender), '') = '' OR coalesce(trim(Category), '') = ''
           OR coalesce(trim(ProductType), '') = '' OR coalesce(trim(ProductTitle), '') = '' AS missing
  FROM fashion)
SELECT ProductId, ingested_at, NOT (null_image OR mismatch OR missing) AS valid,
       list_filter([CASE WHEN null_image THEN 'null_image' END,
                    CASE WHEN mismatch THEN 'image_name_mismatch' END,
                    CASE WHEN missing THEN 'missing_attribute' END], lambda x: x IS NOT NULL) AS reasons
FROM c
"""


def catalog_image_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.catalog_image_paths(read_table(spark, tables_dir, "fashion"))


CATALOG_IMAGE_PATHS_SQL = """
SELECT ProductId, Image, '/mnt/media/product_images/all_images/' || Image AS path FROM fashion
"""


def products_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.products_without_history(
        read_table(spark, tables_dir, "fashion"), read_table(spark, tables_dir, "product_status")
    )


PRODUCTS_WITHOUT_HISTORY_SQL = """
SELECT ProductId, Image FROM fashion
WHERE ProductId NOT IN (SELECT ProductId FROM product_status)
QUALIFY row_number() OVER (PARTITION BY ProductId
                           ORDER BY ingested_at DESC, ProductTitle DESC NULLS LAST) = 1
"""


def catalog_history_merge(
    spark: SparkSession, history_path: str, new_rows: DataFrame
) -> DataFrame:
    """Merges newly ingested catalog rows into the version history table at ``history_path``.

    The merged history is checkpointed before it replaces the table, so the table is
    never read and overwritten by the same plan.
    """
    empty = ops.catalog_version_history(spark.createDataFrame([], new_rows.schema))
    history = read_or_empty(spark, history_path, empty.schema)
    merged = checkpointed(ops.merge_catalog_versions(history, new_rows))
    write_table(merged, history_path)
    return spark.read.parquet(history_path)


def first_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Rows ingested at each product's first load time (used to seed a history)."""
    first = catalog.groupBy("ProductId").agg(F.min("ingested_at").alias("ingested_at"))
    return catalog.join(first, ["ProductId", "ingested_at"], "left_semi")
