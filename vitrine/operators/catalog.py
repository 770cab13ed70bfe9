"""Catalog operators: nesting attributes, de-duplicating re-ingested products, validation.

The catalog is re-ingested over time, so one ProductId can sit on several rows. Every
"latest row" pick here is an aggregation (``max`` over a struct whose first field is the
ordering key) rather than a window, so it combines map-side and a product that holds a
large share of rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import IMAGE_DIR, catalog_path

ATTRIBUTES = ["Gender", "Category", "SubCategory", "ProductType", "Colour", "Usage", "ProductTitle"]
CATALOG_COLUMNS = ["ProductId", *ATTRIBUTES, "Image", "ImageURL", "ingested_at"]


def information(prefix: str = "") -> Column:
    """The seven descriptive attributes as one record; ``Colour`` is renamed ``Color``."""
    return F.struct(
        *[F.col(prefix + a).alias("Color" if a == "Colour" else a) for a in ATTRIBUTES]
    )


def product_information(catalog: DataFrame) -> DataFrame:
    """One row per catalog row: ProductId, nested Information, Image (URL and load time dropped)."""
    return catalog.select("ProductId", information().alias("Information"), "Image")


def latest_per_product(catalog: DataFrame) -> DataFrame:
    """The latest-ingested row of every ProductId, with ``n_versions`` rows seen.

    Ties on ``ingested_at`` go to the greatest ProductTitle (nulls lowest); the remaining
    columns only break ties between rows that differ elsewhere, to stay deterministic.
    """
    others = [c for c in CATALOG_COLUMNS if c not in ("ProductId", "ingested_at", "ProductTitle")]
    pick = F.max(F.struct("ingested_at", "ProductTitle", *others)).alias("r")
    return (
        catalog.groupBy("ProductId")
        .agg(pick, F.count(F.lit(1)).alias("n_versions"))
        .select("ProductId", *[F.col("r." + c).alias(c) for c in CATALOG_COLUMNS[1:]], "n_versions")
    )


def unique_product_details(catalog: DataFrame) -> DataFrame:
    return latest_per_product(catalog)


def duplicate_product_ids(catalog: DataFrame) -> DataFrame:
    """ProductIds on two or more rows, with how many of those rows are distinct."""
    return (
        catalog.groupBy("ProductId")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*CATALOG_COLUMNS)).alias("n_distinct"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("n_rows") >= 2)
    )


def catalog_version_history(catalog: DataFrame) -> DataFrame:
    """Every distinct ingested version per product with its validity interval.

    A product's versions are few (one per re-ingestion), so a window per ProductId is a
    small sort per key.
    """
    versions = catalog.select(*CATALOG_COLUMNS).distinct()
    others = [c for c in CATALOG_COLUMNS if c not in ("ProductId", "ingested_at", "ProductTitle")]
    w = Window.partitionBy("ProductId").orderBy(
        F.col("ingested_at").asc(), F.col("ProductTitle").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in others]
    )
    nxt = F.lead("ingested_at").over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    return versions.select(
        "ProductId",
        F.row_number().over(w).alias("version"),
        *ATTRIBUTES,
        "Image",
        "ImageURL",
        F.col("ingested_at").alias("valid_from"),
        nxt.alias("valid_to"),
        is_last.alias("is_current"),
    )


def merge_catalog_versions(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merges newly ingested catalog rows into a version history.

    Products untouched by ``new_rows`` keep their history rows as they are; products with
    new rows get their versions renumbered, closing the previous current version.
    """
    touched = new_rows.select("ProductId").distinct()
    kept = history.join(touched, "ProductId", "left_anti")
    old = history.join(touched, "ProductId", "left_semi").select(
        "ProductId", *ATTRIBUTES, "Image", "ImageURL", F.col("valid_from").alias("ingested_at")
    )
    rebuilt = catalog_version_history(old.unionByName(new_rows.select(*CATALOG_COLUMNS)))
    return kept.unionByName(rebuilt)


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"(?U)^[\s\x1c-\x1f]*$")


def validate_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Checks each row against what search needs and lists the failed rules in order.

    Rules: ``null_image``; ``image_name_mismatch`` (Image is not ``<ProductId>.jpg``, only
    checked for a non-null Image); ``missing_attribute`` (Gender, Category, ProductType or
    ProductTitle null or blank).
    """
    null_image = F.col("Image").isNull()
    mismatch = ~null_image & (F.col("Image") != F.concat(F.col("ProductId").cast("string"), F.lit(".jpg")))
    missing = _blank(F.col("Gender")) | _blank(F.col("Category")) | _blank(F.col("ProductType")) | _blank(F.col("ProductTitle"))
    reasons = F.filter(
        F.array(
            F.when(null_image, F.lit("null_image")),
            F.when(mismatch, F.lit("image_name_mismatch")),
            F.when(missing, F.lit("missing_attribute")),
        ),
        lambda r: r.isNotNull(),
    )
    return catalog.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def catalog_image_paths(catalog: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Expected photo path of every catalog row (repeats kept; null for a null Image)."""
    return catalog.select("ProductId", "Image", catalog_path(F.col("Image"), image_dir).alias("path"))


def products_without_history(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Catalog products with no stock row, with the Image of their latest catalog row."""
    with_history = status.select("ProductId").distinct()
    return latest_per_product(catalog).join(with_history, "ProductId", "left_anti").select("ProductId", "Image")
