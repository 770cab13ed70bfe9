"""Learning jobs meet their held-out acceptance bars and save their models."""

import os

import pytest
from pyspark.ml import PipelineModel

from vitrine.operators import intent
from vitrine.operators.requests import text_queries
from vitrine.plans import learn
from vitrine.sources.tables import read_table


def test_product_type_accuracy(spark, sf001, tmp_path):
    out = learn.predict_product_type(spark, sf001, str(tmp_path / "m"))
    acc = learn.EVALUATIONS["predict_product_type"]["held_out_accuracy"]
    assert acc >= 0.8
    rows = out.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 and r.predicted for r in rows)
    assert os.path.isdir(tmp_path / "m")


def test_forecast_beats_last_value(spark, sf001, tmp_path):
    out = learn.forecast_next_week_sales(spark, sf001, str(tmp_path / "m"))
    e = learn.EVALUATIONS["forecast_next_week_sales"]
    assert e["mae"] <= 0.95 * e["mae_last_value"]
    assert all(r.forecast >= 0 for r in out.collect())


def test_stockout_auc(spark, sf001, tmp_path):
    out = learn.predict_stockout_next_week(spark, sf001, str(tmp_path / "m"))
    assert learn.EVALUATIONS["predict_stockout_next_week"]["held_out_auc"] >= 0.65
    assert all(r.ProductId % 5 == 0 for r in out.select("ProductId").collect())


def test_query_types_are_learned_from_clicks(spark, sf001, tmp_path):
    out = learn.predict_query_product_type(spark, sf001, str(tmp_path / "m"))
    shares = learn.EVALUATIONS["predict_query_product_type"]
    assert shares["held_out_accuracy"] >= max(0.65, 2 * shares["commonest_type_accuracy"])
    queries = text_queries(read_table(spark, sf001, "search_requests")).select("query").distinct()
    assert out.count() == queries.count() == out.join(queries, "query").where("probability between 0 and 1").count()
    assert PipelineModel.load(str(tmp_path / "m")).stages


def test_query_types_of_odd_rows(spark):
    queries = spark.createDataFrame([(1, "boots"), (2, "boots"), (5, "boots"), (7, "unseen"), (8, "hat")], "request_id long, query string")
    clicks = spark.createDataFrame([(1, 10), (1, 10), (2, None), (5, 10), (8, 11), (8, 12), (99, 10)], "request_id long, ProductId long")
    products = spark.createDataFrame([(10, "Boots"), (11, "Hats"), (12, None)], "ProductId long, ProductType string")
    out, shares = intent.predict_query_type(queries, clicks, products)
    assert {r.query: r.predicted for r in out.collect()}.items() >= {"boots": "Boots", "hat": "Hats"}.items()
    assert out.count() == 3 and shares["held_out_accuracy"] == 1.0
    with pytest.raises(ValueError):
        intent.predict_query_type(queries, clicks.limit(0), products)
