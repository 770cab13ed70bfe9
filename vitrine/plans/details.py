"""Product details for search responses: catalog attributes plus whole stock history.

One row per product that has stock history: the latest catalog record's attributes
nested as ``Information``, its ``Image`` and five aligned, week-ordered lists. The
history is aggregated per product before the join (aggregate-then-join), so the join
moves one row per product instead of one per stock report.

The serving side loads details from CSV; nested cells are written as JSON text so
they survive quotes, commas, newlines and non-ASCII characters and parse back into
the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.catalog import latest_per_product, product_information
from vitrine.operators.stock import HISTORY_LISTS, status_history
from vitrine.sources.tables import read_table
from vitrine.storage import scratch_dir, write_table

INFORMATION = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["Gender", "Category", "SubCategory", "ProductType", "Color", "Usage", "ProductTitle"]]
)
DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("ProductId", T.LongType()),
        T.StructField("Information", INFORMATION),
        T.StructField("Image", T.StringType()),
        T.StructField("Week", T.ArrayType(T.DateType())),
        T.StructField("units_sold", T.ArrayType(T.LongType())),
        T.StructField("units_onhand", T.ArrayType(T.LongType())),
        T.StructField("status", T.ArrayType(T.StringType())),
        T.StructField("OOS", T.ArrayType(T.IntegerType())),
    ]
)
DETAILS_COLUMNS = DETAILS_SCHEMA.names
NESTED = ["Information", *HISTORY_LISTS]


def build_product_details(catalog: DataFrame, status: DataFrame) -> DataFrame:
    items = product_information(latest_per_product(catalog))
    history = status_history(status).drop("n_rows")
    return items.join(history, "ProductId", "inner").select(*DETAILS_COLUMNS)


def build_details_table(spark: SparkSession, catalog_table: str, status_table: str, output_path: str) -> DataFrame:
    """Batch entry point: catalog and stock tables by name, details written to ``output_path``."""
    details = build_product_details(spark.table(catalog_table), spark.table(status_table))
    write_table(details, output_path)
    return spark.read.schema(DETAILS_SCHEMA).parquet(output_path)


def export_details_csv(details: DataFrame, output_dir: str) -> None:
    """Writes details as a CSV folder with a header; nested cells hold JSON (nulls kept)."""
    cells = details.select(
        F.col("ProductId").cast("string").alias("ProductId"),
        *[
            F.to_json(F.col(c), {"ignoreNullFields": "false"}).alias(c) if c in NESTED else F.col(c)
            for c in DETAILS_COLUMNS[1:]
        ],
    )
    (
        cells.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(output_dir)
    )


def read_details_csv_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """The CSV cells as strings, by header name (extra columns ignored)."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(input_dir)
    )
    return raw.select(*DETAILS_COLUMNS)


def import_details_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reads the exported CSV back into the typed nested details columns.

    A JSON cell that does not parse gives null in that column.
    """
    cells = read_details_csv_cells(spark, input_dir)
    typed = {f.name: f.dataType for f in DETAILS_SCHEMA.fields}
    return cells.select(
        F.col("ProductId").try_cast("bigint").alias("ProductId"),
        *[
            F.from_json(F.col(c), typed[c], {"mode": "PERMISSIVE"}).alias(c) if c in NESTED else F.col(c)
            for c in DETAILS_COLUMNS[1:]
        ],
    )


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "fashion"), read_table(spark, tables_dir, "product_status")


def build_product_details_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Builds the details table from the stored tables, writes it (overwriting) and reads it back."""
    output_path = output_path or scratch_dir(spark, "product-details")
    write_table(build_product_details(*_inputs(spark, tables_dir)), output_path)
    return spark.read.schema(DETAILS_SCHEMA).parquet(output_path)


def export_product_details_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exports details to a CSV folder and returns the cells as read back."""
    output_dir = output_dir or scratch_dir(spark, "product-details-csv")
    export_details_csv(build_product_details(*_inputs(spark, tables_dir)), output_dir)
    return read_details_csv_cells(spark, output_dir)


def import_product_details_csv(spark: SparkSession, tables_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Round trip: export the details of the stored tables, then load the CSV back typed."""
    if csv_dir is None:
        csv_dir = scratch_dir(spark, "product-details-csv")
        export_details_csv(build_product_details(*_inputs(spark, tables_dir)), csv_dir)
    return import_details_csv(spark, csv_dir)


BUILD_PRODUCT_DETAILS_SQL = """
WITH cat AS (
  SELECT * FROM fashion
  QUALIFY row_number() OVER (PARTITION BY ProductId
                             ORDER BY ingested_at DESC, ProductTitle DESC NULLS LAST) = 1),
h AS (
  SELECT ProductId,
    list(Week ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS Week,
    list(units_sold ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS units_sold,
    list(units_onhand ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS units_onhand,
    list(status ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS status,
    list(OOS ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS OOS
  FROM product_status GROUP BY ProductId)
SELECT cat.ProductId,
       {'Gender': Gender, 'Category': Category, 'SubCategory': SubCategory, 'ProductType': ProductType,
        'Color': Colour, 'Usage': Usage, 'ProductTitle': ProductTitle} AS Information,
       Image, Week, units_sold, units_onhand, status, OOS
FROM cat JOIN h USING (ProductId)
"""
