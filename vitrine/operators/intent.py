"""What shoppers mean by a text query, learned from what they clicked after it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.titles import title_words
from vitrine.storage import checkpointed


def held_out_request(request_id: Column) -> Column:
    """Requests kept for evaluation: every fifth id."""
    return F.pmod(request_id, F.lit(5)) == 0


def clicked_products(queries: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct (request_id, query, ProductId) of products clicked or bought after a text query."""
    picked = clicks.where(F.col("ProductId").isNotNull()).select("request_id", "ProductId").distinct()
    return queries.select("request_id", "query").join(picked, "request_id")


def _terms(queries: DataFrame) -> DataFrame:
    # The whole query is a term too, so a frequent one learns from its own clicks.
    return queries.withColumn("terms", F.concat(title_words("query"), F.array(F.concat(F.lit("= "), "query"))))


def predict_query_type(
    queries: DataFrame, clicks: DataFrame, products: DataFrame, model_path: str | None = None
) -> tuple[DataFrame, dict[str, float]]:
    """(query, predicted, probability) for each distinct query, and the held-out evaluation.

    ``queries`` has one row a request (request_id, query), ``products`` one a product (ProductId,
    ProductType). A naive Bayes model learns from pairs of a query's terms and the type of a
    clicked product, counted before training, so its size follows the distinct queries. The
    evaluation compares the share of held-out clicks whose type is the predicted one with
    that of the commonest type. Without any labelled click this raises ``ValueError``.
    """
    queries = checkpointed(queries.select("request_id", "query"))
    types = products.where(F.col("ProductType").isNotNull()).select("ProductId", "ProductType")
    held_out = held_out_request(F.col("request_id")).alias("held_out")
    labelled = clicked_products(queries, clicks).join(types, "ProductId").groupBy("query", "ProductType", held_out)
    labelled = checkpointed(labelled.agg(F.count(F.lit(1)).cast("double").alias("n")))
    train, test = labelled.where("not held_out"), labelled.where("held_out")
    commonest = train.groupBy("ProductType").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ProductType").first()
    if commonest is None:
        raise ValueError("no clicks on products of a known type to learn from")

    indexer = StringIndexer(inputCol="ProductType", outputCol="label").fit(train)
    hashed = HashingTF(inputCol="terms", outputCol="features")
    bayes = NaiveBayes(weightCol="n", smoothing=0.1).fit(hashed.transform(_terms(indexer.transform(train))))
    model = PipelineModel([hashed, bayes, IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)])
    if model_path:
        model.write().overwrite().save(model_path)

    answers = model.transform(_terms(queries.select("query").distinct()))
    answers = checkpointed(answers.select("query", "predicted", F.array_max(vector_to_array("probability")).alias("probability")))

    def share(right: Column) -> Column:
        return F.sum(F.when(right, F.col("n")).otherwise(0)) / F.sum("n")

    judged = test.join(answers, "query").agg(share(F.col("predicted") == F.col("ProductType")), share(F.col("ProductType") == commonest[0]))
    return answers, dict(zip(("held_out_accuracy", "commonest_type_accuracy"), judged.first(), strict=True))
