"""Models trained with Spark MLlib on the index vectors and the stock history.

Features are built with DataFrame expressions and per-product windows (a product has
one row per reported week, so those windows stay small); training and scoring are
MLlib pipelines, which run distributed and save with ``write().save``.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, Normalizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import image_name, product_id_from_name

log = logging.getLogger(__name__)


def default_holdout(product_id: Column) -> Column:
    """Products held out for evaluation: every fifth id."""
    return product_id % 5 == 0


# Product type from image vectors ----------------------------------------------------------

def predict_product_type(index: DataFrame, catalog_latest: DataFrame, model_path: str | None = None,
                         holdout=default_holdout) -> tuple[DataFrame, float]:
    """Trains a multinomial logistic regression from normalised vectors to ProductType.

    Returns (one prediction per indexed Path, held-out accuracy).
    """
    data = index.withColumn("ProductId", product_id_from_name(image_name("Path"))).withColumn(
        "features_raw", array_to_vector("embedding")
    )
    labels = catalog_latest.select("ProductId", "ProductType")
    labelled = data.join(labels, "ProductId", "inner").where(F.col("ProductType").isNotNull())
    train = labelled.where(~holdout(F.col("ProductId")))
    test = labelled.where(holdout(F.col("ProductId")))

    indexer = StringIndexer(inputCol="ProductType", outputCol="label", handleInvalid="keep").fit(train)
    pipeline = Pipeline(
        stages=[
            Normalizer(inputCol="features_raw", outputCol="features", p=2.0),
            LogisticRegression(family="multinomial", maxIter=60, regParam=1e-4, standardization=True),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
        ]
    )
    model = pipeline.fit(indexer.transform(train))
    if model_path:
        PipelineModel(stages=[indexer, *model.stages]).write().overwrite().save(model_path)

    scored_test = model.transform(test)
    acc = scored_test.select(F.avg((F.col("predicted") == F.col("ProductType")).cast("double"))).first()[0]
    log.info("product type classifier held-out accuracy: %s", acc)

    out = model.transform(data).select(
        "Path", "predicted", F.array_max(vector_to_array("probability")).alias("probability")
    )
    return out, float(acc) if acc is not None else float("nan")


# Next-week sales forecast -----------------------------------------------------------------

SALES_FEATURES = ["lag1", "lag2", "lag3", "lag4", "mean4", "mean8", "n_prev"]


def _sales_features(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("units_sold").isNotNull()).select("ProductId", "Week", "units_sold")
    w = Window.partitionBy("ProductId").orderBy("Week")
    prev4 = w.rowsBetween(-4, -1)
    prev8 = w.rowsBetween(-8, -1)
    return rows.select(
        "ProductId",
        "Week",
        "units_sold",
        *[F.lag("units_sold", i).over(w).cast("double").alias(f"lag{i}") for i in range(1, 5)],
        F.avg("units_sold").over(prev4).alias("mean4"),
        F.avg("units_sold").over(prev8).alias("mean8"),
        (F.row_number().over(w) - 1).cast("double").alias("n_prev"),
        F.max("Week").over(Window.partitionBy("ProductId")).alias("last_week"),
        F.count(F.lit(1)).over(Window.partitionBy("ProductId")).alias("n_rows"),
    )


def forecast_next_week_sales(facts: DataFrame, model_path: str | None = None, min_rows: int = 9) -> tuple[DataFrame, dict]:
    """Back-tested forecast of each product's last reported week from the weeks before it.

    A robust (Huber) linear regression on lagged sales is trained on every product-week that
    precedes its product's last week, so the target weeks never leak into training.
    Returns (forecasts, {"mae": ..., "mae_last_value": ...}).
    """
    feats = _sales_features(facts).where(F.col("lag4").isNotNull())
    feats = feats.fillna({"mean8": 0.0})
    assembler = VectorAssembler(inputCols=SALES_FEATURES, outputCol="features")
    train = feats.where(F.col("Week") < F.col("last_week"))
    reg = LinearRegression(labelCol="units_sold", featuresCol="features", loss="huber", regParam=0.01, maxIter=40)
    model = Pipeline(stages=[assembler, reg]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    target = feats.where((F.col("Week") == F.col("last_week")) & (F.col("n_rows") >= min_rows))
    out = model.transform(target).select(
        "ProductId",
        "Week",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"),
        F.col("units_sold").alias("actual"),
        F.col("lag1").alias("last_value"),
    )
    errs = out.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("mae_last_value"),
    ).first().asDict()
    log.info("sales forecast back-test: %s", errs)
    return out.drop("last_value"), errs


# Stock-out next week ----------------------------------------------------------------------

STOCKOUT_FEATURES = ["oos", "onhand", "onhand_missing", "sold", "sold_missing", "is_low", "is_out", "oos_rate4", "prev_oos"]


def _stockout_rows(facts: DataFrame) -> DataFrame:
    rows = facts.where(F.col("OOS").isNotNull())
    w = Window.partitionBy("ProductId").orderBy("Week")
    nxt_week = F.lead("Week").over(w)
    nxt_oos = F.lead("OOS").over(w)
    return rows.select(
        "ProductId",
        "Week",
        F.when(F.datediff(nxt_week, F.col("Week")) == 7, nxt_oos).alias("label"),
        F.col("OOS").cast("double").alias("oos"),
        F.coalesce(F.col("units_onhand").cast("double"), F.lit(0.0)).alias("onhand"),
        F.col("units_onhand").isNull().cast("double").alias("onhand_missing"),
        F.coalesce(F.col("units_sold").cast("double"), F.lit(0.0)).alias("sold"),
        F.col("units_sold").isNull().cast("double").alias("sold_missing"),
        (F.col("status") == "low_stock").cast("double").alias("is_low"),
        (F.col("status") == "out_of_stock").cast("double").alias("is_out"),
        F.avg("OOS").over(w.rowsBetween(-3, 0)).alias("oos_rate4"),
        F.coalesce(F.lag("OOS").over(w).cast("double"), F.lit(0.0)).alias("prev_oos"),
    ).fillna({"is_low": 0.0, "is_out": 0.0})


def predict_stockout_next_week(facts: DataFrame, model_path: str | None = None,
                               holdout=default_holdout) -> tuple[DataFrame, float]:
    """Logistic regression on the current week's stock figures and recent stock-outs.

    Trains on products outside the hold-out, scores every labelled row of held-out
    products; returns (scores, held-out ROC AUC).
    """
    rows = _stockout_rows(facts).where(F.col("label").isNotNull())
    assembler = VectorAssembler(inputCols=STOCKOUT_FEATURES, outputCol="features")
    train = rows.where(~holdout(F.col("ProductId")))
    test = rows.where(holdout(F.col("ProductId")))
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=40, regParam=1e-3)
    model = Pipeline(stages=[assembler, lr]).fit(train.withColumn("label", F.col("label").cast("double")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test.withColumn("label", F.col("label").cast("double")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    log.info("stock-out classifier held-out AUC: %s", auc)
    out = scored.select(
        "ProductId", "Week", vector_to_array("probability")[1].alias("probability"), F.col("label").cast("int").alias("label")
    )
    return out, auc
