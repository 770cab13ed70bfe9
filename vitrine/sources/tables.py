"""Declared schemas of the service's raw tables and readers for them.

Every job reads its inputs through :func:`read_table`, so the schema is fixed by the
code rather than inferred from whatever files happen to be present, and Parquet column
pruning and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FASHION = T.StructType(
    [
        T.StructField("ProductId", T.LongType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("SubCategory", T.StringType()),
        T.StructField("ProductType", T.StringType()),
        T.StructField("Colour", T.StringType()),
        T.StructField("Usage", T.StringType()),
        T.StructField("ProductTitle", T.StringType()),
        T.StructField("Image", T.StringType()),
        T.StructField("ImageURL", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PRODUCT_STATUS = T.StructType(
    [
        T.StructField("ProductId", T.LongType()),
        T.StructField("Week", T.DateType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("units_onhand", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("OOS", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Same layout as Spark's binaryFile source, so a folder listing and a stored
# listing are interchangeable.
BINARY_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

IMAGE_EMBEDDINGS = T.StructType(
    [
        T.StructField("Path", T.StringType()),
        T.StructField("embeddings", T.ArrayType(T.FloatType())),
        T.StructField("encoder_id", T.StringType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

SEARCH_CLICKS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ProductId", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("acted_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "fashion": FASHION,
    "product_status": PRODUCT_STATUS,
    "image_files": BINARY_FILES,
    "image_archives": BINARY_FILES,
    "image_embeddings": IMAGE_EMBEDDINGS,
    "search_requests": SEARCH_REQUESTS,
    "search_clicks": SEARCH_CLICKS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as Parquet under ``tables_dir``.

    Known tables are read with their declared schema; others (shared tables used by
    a few jobs) keep the schema stored in the file.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
