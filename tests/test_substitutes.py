"""Substitutes and joins with hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from vitrine.operators.lookup import spread_lookup
from vitrine.operators.substitutes import out_of_stock_substitutes
from vitrine.plans import vectors


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_substitutes_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(vectors.out_of_stock_substitutes(spark, tables), duck(tables), vectors.OUT_OF_STOCK_SUBSTITUTES_SQL)


def test_products_with_several_photos_in_small_blocks(spark):
    photos = [(f"/x/{p}.{n}.jpg", [1.0, float(p % 7), float(n)]) for p in range(60) for n in range(1 + p % 3)] + [("/x/none.jpg", [1.0, 0.0, 0.0])]
    index = spark.createDataFrame(photos, "Path string, embedding array<float>")
    products = spark.createDataFrame([(p, "A" if p % 4 else None) for p in range(60)], "ProductId long, ProductType string")
    stock = spark.createDataFrame([(p, p % 2 if p < 50 else None) for p in range(60)], "ProductId long, OOS int")
    whole, split = (
        {tuple(r) for r in out_of_stock_substitutes(index, products, stock, sought_block=a, offered_block=b).collect()} for a, b in ((1000, 4000), (5, 4))
    )
    assert whole == split and len(whole) == 3 * 25
    assert all(s % 2 == 0 and s % 4 and p % 2 for p, _, s, _ in whole)


def test_rows_that_all_hit_three_keys_are_dealt_evenly(spark):
    keys = F.when(F.col("id") % 100 == 0, None).when(F.col("id") % 100 == 1, F.col("id")).otherwise(F.col("id") % 3)
    rows = spark.range(40_000).select("id", keys.alias("key"))
    table = spark.createDataFrame([(k, f"v{k}") for k in (0, 1, 2, 2, 101)], "key long, value string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = spread_lookup(rows, table, "key", by="id", parts=8)
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert max(tasks) < 3 * sum(tasks) / 8
        plain = rows.join(table, "key", "left")
        assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
