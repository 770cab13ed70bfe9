"""Learning jobs over the stored tables; each saves its model and logs its evaluation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import intent
from vitrine.operators import learn as ops
from vitrine.operators.catalog import latest_per_product
from vitrine.operators.requests import text_queries
from vitrine.operators.stock import dedupe_status_rows
from vitrine.operators.vectors import stored_index
from vitrine.sources.tables import read_table
from vitrine.storage import scratch_dir

# Last evaluation of each job in this process, for reports.
EVALUATIONS: dict[str, object] = {}


def _model_dir(spark: SparkSession, name: str, model_dir: str | None) -> str:
    return model_dir or os.path.join(scratch_dir(spark, "models"), name)


def predict_product_type(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    index = stored_index(read_table(spark, tables_dir, "image_embeddings"))
    catalog = latest_per_product(read_table(spark, tables_dir, "fashion"))
    out, acc = ops.predict_product_type(index, catalog, _model_dir(spark, "product-type", model_dir))
    EVALUATIONS["predict_product_type"] = {"held_out_accuracy": acc}
    return out


def forecast_next_week_sales(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    facts = dedupe_status_rows(read_table(spark, tables_dir, "product_status"))
    out, errs = ops.forecast_next_week_sales(facts, _model_dir(spark, "sales-forecast", model_dir))
    EVALUATIONS["forecast_next_week_sales"] = errs
    return out


def predict_stockout_next_week(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    facts = dedupe_status_rows(read_table(spark, tables_dir, "product_status"))
    out, auc = ops.predict_stockout_next_week(facts, _model_dir(spark, "stockout", model_dir))
    EVALUATIONS["predict_stockout_next_week"] = {"held_out_auc": auc}
    return out


def predict_query_product_type(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The product type that each text query in the log means, learned from clicks."""
    queries = text_queries(read_table(spark, tables_dir, "search_requests"))
    products = latest_per_product(read_table(spark, tables_dir, "fashion"))
    clicks = read_table(spark, tables_dir, "search_clicks")
    out, shares = intent.predict_query_type(queries, clicks, products, _model_dir(spark, "query-type", model_dir))
    EVALUATIONS["predict_query_product_type"] = shares
    return out
