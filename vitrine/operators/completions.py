"""Completions of half-typed searches from the queries in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def completions(queries: DataFrame, k: int = 3) -> DataFrame:
    """(prefix, hit_rank, completion, n): the ``k`` most frequent longer queries that begin with each prefix.

    ``queries`` has one row per request with its normalised ``query``; ``n`` counts them, and
    ties go to the smaller query. Prefixes end at every character but the last, so a query
    never completes itself. Requests are counted before prefixes are made, and Spark keeps the
    best ``k`` of a prefix in each task before it shuffles them, so short prefixes that begin a
    large share of all queries stay small. Null and empty queries have no prefixes.
    """
    counts = queries.groupBy("query").agg(F.count(F.lit(1)).alias("n")).where(F.length("query") > 1)
    ends = F.explode(F.sequence(F.lit(1), F.length("query") - 1)).alias("end")
    begun = counts.select("query", "n", ends).select(F.substring("query", F.lit(1), F.col("end")).alias("prefix"), "query", "n")
    best = Window.partitionBy("prefix").orderBy(F.desc("n"), "query")
    ranked = begun.withColumn("hit_rank", F.row_number().over(best)).where(F.col("hit_rank") <= k)
    return ranked.select("prefix", "hit_rank", F.col("query").alias("completion"), "n")
