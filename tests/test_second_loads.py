"""Jobs that run again over changed input, and exact edges of text patterns."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions.columns import decode_base64, product_id_from_name
from vitrine.plans import catalog, details
from vitrine.sources.tables import read_table
from vitrine.storage import read_or_empty


def test_history_keeps_versions_that_the_catalog_dropped(spark, sf0001, tmp_path):
    path = str(tmp_path / "history")
    rows = read_table(spark, sf0001, "fashion")
    before = catalog.catalog_history_merge(spark, path, rows).select("ProductId", "valid_from").distinct().collect()
    half = rows.where("ProductId % 2 = 0")
    after = catalog.catalog_history_merge(spark, path, half).select("ProductId", "valid_from").distinct().collect()
    assert set(before) == set(after)


def test_patterns_refuse_a_final_newline(spark):
    rows = spark.createDataFrame([("12\n.jpg", "QUI\n"), ("12.jpg", "QUI=")], "name string, text string")
    got = rows.select(product_id_from_name("name"), decode_base64("text")).collect()
    assert got[0] == (None, None)
    assert got[1][0] == 12 and bytes(got[1][1]) == b"AB"


def test_details_csv_keeps_outer_spaces(spark, tmp_path):
    row = spark.createDataFrame([(1, "  x.jpg ")], "ProductId long, Image string")
    for field in details.DETAILS_SCHEMA:
        if field.name not in row.columns:
            row = row.withColumn(field.name, F.lit(None).cast(field.dataType))
    details.export_details_csv(row, str(tmp_path / "csv"))
    assert details.read_details_csv_cells(spark, str(tmp_path / "csv")).first().Image == "  x.jpg "


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    schema = spark.range(0).schema
    assert read_or_empty(spark, str(tmp_path / "none"), schema).count() == 0
    with pytest.raises(Exception, match="nosuchscheme"):
        read_or_empty(spark, "nosuchscheme://a/b", schema).count()
