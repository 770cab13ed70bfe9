"""How well search finds the products that shoppers went on to pick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.columns import IMAGE_ROUTING_THRESHOLD, n_chars, product_id_from_path
from vitrine.operators.requests import first_deliveries, normalise_query


def picked_products(clicks: DataFrame) -> DataFrame:
    """Distinct (request_id, ProductId) that shoppers clicked or bought; null products are left out."""
    return clicks.where(F.col("ProductId").isNotNull()).select("request_id", "ProductId").distinct()


def judged_requests(requests: DataFrame, picked: DataFrame) -> DataFrame:
    """First deliveries of text requests after which a product was picked; an empty text counts."""
    texts = first_deliveries(requests.join(picked, "request_id", "left_semi"))
    return texts.where(F.col("text").isNotNull() & (n_chars("text") <= IMAGE_ROUTING_THRESHOLD))


def recall_per_query(judged: DataFrame, picked: DataFrame, hits: DataFrame) -> DataFrame:
    """(query, n, n_found, recall): judged requests, those with a picked product among their hits, and mean recall.

    A request's recall is the share of its picked products that its ``hits`` (request_id,
    path) show. Products without an image count as missed.
    """
    shown = hits.select("request_id", product_id_from_path("path").cast("long").alias("ProductId"), F.lit(1).alias("shown")).distinct()
    found = picked.join(shown, ["request_id", "ProductId"], "left").groupBy("request_id").agg(
        F.count("shown").alias("found"), F.count(F.lit(1)).alias("wanted")
    )
    requests = judged.select("request_id", normalise_query("text").alias("query")).join(found, "request_id")
    return requests.groupBy("query").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("found") > 0).alias("n_found"), F.avg(F.col("found") / F.col("wanted")).alias("recall")
    )


def overall_recall(per_query: DataFrame) -> float | None:
    """Mean recall of all judged requests; None if there are none."""
    return per_query.agg(F.sum(F.col("n") * F.col("recall")) / F.sum("n")).first()[0]
