"""Image file operators: listing, matching the catalog to files, decoding and payloads.

Files arrive in the binaryFile layout (path, modificationTime, length, content).
Listing and matching only touch ``path`` and ``length``, so Parquet never reads the
bytes for them. Decoding and JPEG re-encoding run in the executor JVMs through the
codec UDFs (:mod:`vitrine.jvm`); encoders run in Arrow-batched pandas UDFs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.encoders import Encoder, image_vectors
from vitrine.functions.columns import (
    IMAGE_DIR,
    catalog_path,
    encode_base64,
    image_name,
    product_id_from_name,
    strip_file_scheme,
    top_level_jpg,
)
from vitrine.jvm import DECODE_FN, ENCODE_JPEG_FN, ensure_codec
from vitrine.storage import spread


def list_jpeg_files(files: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Files directly in ``image_dir`` named ``*.jpg`` (case-sensitive), as the index build sees them."""
    plain = files.select(strip_file_scheme("path").alias("path"), "length")
    return plain.where(top_level_jpg("path", image_dir)).select("path", image_name("path").alias("name"), "length")


def count_image_files(files: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Files under ``image_dir``, recursively and directly inside it."""
    prefix = image_dir.rstrip("/") + "/"
    p = strip_file_scheme("path")
    under = p.startswith(prefix)
    rest = F.substring(p, len(prefix) + 1, 1 << 30)
    return files.select(
        F.count(F.when(under, 1)).alias("n_recursive"),
        F.count(F.when(under & ~rest.contains("/"), 1)).alias("n_top_level"),
    )


def parse_image_names(files: DataFrame) -> DataFrame:
    return files.select("path", image_name("path").alias("image_name"), product_id_from_name(image_name("path")).alias("product_id"))


def catalog_candidates(catalog: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Expected photo path of every catalog row with a non-null Image (repeats kept)."""
    return catalog.where(F.col("Image").isNotNull()).select("ProductId", catalog_path("Image", image_dir).alias("path"))


def match_catalog_to_files(catalog: DataFrame, files: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Catalog rows whose expected path is a listed top-level ``.jpg`` file; repeats kept.

    A semi join keeps each catalog row once however the right side is shaped, and
    the file side carries only paths.
    """
    jpgs = list_jpeg_files(files, image_dir).select("path")
    return catalog_candidates(catalog, image_dir).join(jpgs, "path", "left_semi").select("ProductId", "path")


def orphan_image_files(catalog: DataFrame, files: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Files no catalog row points to, with the product id their name encodes."""
    expected = catalog_candidates(catalog, image_dir).select("path")
    plain = files.select(strip_file_scheme("path").alias("path"), "length")
    orphans = plain.join(expected, "path", "left_anti").withColumn("product_id", product_id_from_name(image_name("path")))
    ids = catalog.select(F.col("ProductId").alias("product_id")).distinct().withColumn("known", F.lit(True))
    return orphans.join(ids, "product_id", "left").select(
        "path",
        "length",
        "product_id",
        F.when(F.col("product_id").isNotNull(), F.coalesce(F.col("known"), F.lit(False))).alias("in_catalog"),
    )


def catalog_rows_missing_image(catalog: DataFrame, files: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Products none of whose catalog rows points at a listed top-level ``.jpg`` file."""
    from vitrine.operators.catalog import latest_per_product

    found = match_catalog_to_files(catalog, files, image_dir).select("ProductId")
    latest = latest_per_product(catalog).join(found, "ProductId", "left_anti")
    reason = (
        F.when(F.col("Image").isNull(), "null_image")
        .when(~F.col("Image").endswith(".jpg"), "not_jpg")
        .otherwise("missing")
    )
    return latest.select("ProductId", "Image", reason.alias("reason"))


def decode(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Adds ``decoded``: struct(width, height, rgb, error) from the JVM codec."""
    ensure_codec(files.sparkSession)
    return spread(files).withColumn("decoded", F.call_function(DECODE_FN, F.col(content_col)))


def decode_image_files(files: DataFrame) -> DataFrame:
    d = decode(files.select(strip_file_scheme("path").alias("path"), "content"))
    ok = F.col("decoded.error").isNull()
    return d.select(
        "path",
        ok.alias("ok"),
        F.col("decoded.width").alias("width"),
        F.col("decoded.height").alias("height"),
        F.when(ok, F.lit(3)).alias("channels"),
        F.col("decoded.error").alias("error"),
    )


def corrupt_image_files(files: DataFrame, image_dir: str = IMAGE_DIR) -> DataFrame:
    """Top-level ``.jpg`` files that do not decode: 'empty' for zero bytes, else 'undecodable'."""
    plain = files.select(strip_file_scheme("path").alias("path"), "length", "content")
    jpgs = plain.where(top_level_jpg("path", image_dir))
    d = decode(jpgs).where(F.col("decoded.error").isNotNull())
    reason = F.when(F.col("length") == 0, "empty").otherwise("undecodable")
    return d.select("path", "length", reason.alias("reason"))


def jpeg_payload(decoded: str = "decoded"):
    """Base64 of an RGB baseline JPEG re-encoding of a decoded image."""
    jpeg = F.call_function(
        ENCODE_JPEG_FN, F.col(decoded + ".width"), F.col(decoded + ".height"), F.col(decoded + ".rgb")
    )
    return encode_base64(jpeg)


def make_image_payloads(files: DataFrame) -> DataFrame:
    d = decode(files.select(strip_file_scheme("path").alias("path"), "content"))
    return d.where(F.col("decoded.error").isNull()).select("path", jpeg_payload().alias("image_b64"))


def embed_decoded(decoded: DataFrame, encoder: Encoder) -> DataFrame:
    """Adds ``embedding`` (encoder output for each decoded image) and ``encoder_id``."""
    vec = image_vectors(encoder, F.col("decoded.width"), F.col("decoded.height"), F.col("decoded.rgb"))
    return decoded.withColumn("embedding", vec).withColumn("encoder_id", F.lit(encoder.encoder_id))


def embed_image_files(files: DataFrame, encoder: Encoder) -> DataFrame:
    d = decode(files.select(strip_file_scheme("path").alias("path"), "content")).where(F.col("decoded.error").isNull())
    return embed_decoded(d, encoder).select("path", "embedding", "encoder_id")
