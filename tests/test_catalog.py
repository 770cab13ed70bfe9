"""Incremental catalog history: merging later loads closes earlier versions."""

from pyspark.sql import functions as F

from tests.oracle import rows_key
from vitrine.operators import catalog as ops
from vitrine.plans import catalog as jobs
from vitrine.sources.tables import read_table
from vitrine.storage import write_table


def test_merge_later_loads_equals_full_history(spark, odd, tmp_path):
    catalog = read_table(spark, odd, "fashion")
    first = jobs.first_catalog_rows(catalog)
    later = catalog.join(first.select("ProductId", "ingested_at").distinct(), ["ProductId", "ingested_at"], "left_anti")
    path = str(tmp_path / "history")
    write_table(ops.catalog_version_history(first), path)
    merged = rows_key(jobs.catalog_history_merge(spark, path, later).collect())
    assert merged == rows_key(ops.catalog_version_history(catalog).collect())
    # Merging the same loads again changes nothing.
    assert rows_key(jobs.catalog_history_merge(spark, path, later).collect()) == merged


def test_merge_closes_previous_version(spark, tmp_path):
    # Made-up catalog loads for the test.
    cols = "ProductId long, Gender string, Category string, SubCategory string, ProductType string, Colour string, " \
           "Usage string, ProductTitle string, Image string, ImageURL string, ingested_at string"
    v1 = spark.createDataFrame([(1, "Men", "Apparel", None, "Tshirts", "Red", "Casual", "Tee", "1.jpg", None,
                                 "2025-01-01 00:00:00")], cols).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    v2 = v1.withColumn("ProductTitle", F.lit("Tee, v2")).withColumn("ingested_at", F.to_timestamp(F.lit("2025-02-01 00:00:00")))
    path = str(tmp_path / "h")
    write_table(ops.catalog_version_history(v1), path)
    rows = sorted(jobs.catalog_history_merge(spark, path, v2).collect(), key=lambda r: r.version)
    assert [(r.version, r.is_current) for r in rows] == [(1, False), (2, True)]
    assert rows[0].valid_to == rows[1].valid_from


def test_validation_writes_clean_and_quarantine_tables(spark, odd, tmp_path):
    out = str(tmp_path / "v")
    checked = jobs.validate_catalog_rows(spark, odd, out).collect()
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert clean.count() == sum(r.valid for r in checked)
    assert len(quarantine) == sum(not r.valid for r in checked) > 0
    assert all(r.reasons for r in quarantine)


def test_embedding_validation_writes_index_and_quarantine(spark, odd, tmp_path):
    from vitrine.plans import vectors

    out = str(tmp_path / "e")
    checked = vectors.validate_stored_embeddings(spark, odd, out).collect()
    index = spark.read.parquet(f"{out}/index")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert index.count() == sum(r.valid for r in checked)
    assert quarantine.count() == sum(not r.valid for r in checked)
    assert quarantine.where("reason IS NULL").count() == 0
