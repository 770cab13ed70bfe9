"""Search request log operators: de-duplication, routing, traffic and session analytics.

Clients retry and the log delivers some rows twice, so most analytics first keep one
row per request id (:func:`first_deliveries`). One API client sends about a tenth of
all traffic and a few head queries dominate, so every per-client or per-query step is
an aggregation with map-side combine, never a window over the hot key.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vitrine.storage import checkpointed
from vitrine.functions.columns import IMAGE_ROUTING_THRESHOLD, n_chars, route

REQUEST_COLUMNS = ["request_id", "client_id", "session_id", "channel", "ts", "received_at", "text"]


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request id: its earliest received row (ties: smallest text, nulls first)."""
    others = [c for c in REQUEST_COLUMNS if c not in ("request_id", "received_at", "text")]
    pick = F.min(F.struct("received_at", "text", *others)).alias("r")
    return requests.groupBy("request_id").agg(pick).select(
        "request_id", *[F.col("r." + c).alias(c) for c in REQUEST_COLUMNS[1:]]
    )


def route_requests(requests: DataFrame) -> DataFrame:
    """Labels every log row 'text' or 'image' by the 512-character rule (repeats kept)."""
    return requests.select("request_id", "received_at", n_chars("text").alias("n_chars"), route("text").alias("modality"))


def _normalise(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@pandas_udf(T.StringType())
def normalise_query_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_normalise)


def normalise_query(text):
    """Query key: NFKC, lower case, white-space runs collapsed to one space, trimmed.

    Unicode normalisation has no Spark SQL function, so this one step runs as an
    Arrow-batched pandas UDF; it only sees short texts (photos are filtered out first).
    """
    return normalise_query_udf(text)


def text_queries(requests: DataFrame) -> DataFrame:
    """First deliveries that are free-text searches, with their normalised ``query``."""
    reqs = first_deliveries(requests)
    texts = reqs.where(F.col("text").isNotNull() & (n_chars("text") <= IMAGE_ROUTING_THRESHOLD))
    return texts.withColumn("query", normalise_query(F.col("text"))).where(F.col("query") != "")


def hourly_request_volume(requests: DataFrame) -> DataFrame:
    reqs = first_deliveries(requests)
    return reqs.groupBy(F.date_trunc("hour", "ts").alias("hour"), "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(n_chars("text") > IMAGE_ROUTING_THRESHOLD, 1)).alias("n_image"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("n_null"),
    )


def client_traffic_share(requests: DataFrame) -> DataFrame:
    reqs = first_deliveries(requests)
    per_client = reqs.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    total = reqs.select(F.count(F.lit(1))).scalar()
    return per_client.select(
        "client_id", "n", (F.col("n").cast("double") / total).alias("share"), "n_sessions", "first_ts", "last_ts"
    )


def duplicate_request_retries(requests: DataFrame) -> DataFrame:
    """Per client: rows, distinct requests, requests delivered more than once, exact copies."""
    copies = requests.groupBy(*REQUEST_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_request = copies.groupBy("client_id", "request_id").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_request.groupBy("client_id").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("n_repeated_ids"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("n_exact_copies"),
    )


def late_requests(requests: DataFrame) -> DataFrame:
    """Arrival lag (received_at - ts, seconds) per channel and day of ts, exact repeats removed."""
    rows = requests.distinct()
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    return rows.groupBy("channel", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(lag > 3600, 1)).alias("n_late_1h"),
        F.max(lag).alias("max_lag_s"),
    )


def top_query_texts(requests: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalised text queries (ties by query)."""
    per_query = text_queries(requests).groupBy("query").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.count_distinct("client_id").alias("n_clients"),
    )
    top = per_query.orderBy(F.col("n").desc(), F.col("query").asc()).limit(k)
    # At most k rows remain, so one small sorted partition is enough to number them.
    w = Window.orderBy(F.col("n").desc(), F.col("query").asc())
    return top.select(F.row_number().over(w).alias("rank"), "query", "n", "n_sessions", "n_clients")


def approx_distinct_query_texts(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct normalised queries per day with a HyperLogLog++ sketch, exact request count."""
    q = text_queries(requests)
    return q.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("query", rsd).alias("n_distinct"), F.count(F.lit(1)).alias("n_requests")
    )


def approx_heavy_query_texts(requests: DataFrame, share: float = 0.001) -> DataFrame:
    """Queries making up at least ``share`` of text requests.

    Counting per query combines map-side, so each task ships one partial count per
    query it saw; the per-query counts are checkpointed, so the total is summed from
    them rather than from the log a second time.
    """
    per_query = checkpointed(text_queries(requests).groupBy("query").agg(F.count(F.lit(1)).alias("est_count")))
    total = per_query.select(F.sum("est_count")).scalar()
    return per_query.where(F.col("est_count") >= F.lit(share) * total)


def approx_request_length_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    reqs = first_deliveries(requests).where(F.col("text").isNotNull())
    q = F.percentile_approx(n_chars("text"), [0.5, 0.9, 0.99], accuracy)
    return reqs.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "channel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def search_sessions(requests: DataFrame) -> DataFrame:
    reqs = first_deliveries(requests)
    is_text = F.col("text").isNotNull() & (n_chars("text") <= IMAGE_ROUTING_THRESHOLD)
    query = F.when(is_text, normalise_query(F.col("text")))
    reqs = reqs.withColumn("query", query)
    agg = reqs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count_distinct(F.when(F.col("query") != "", F.col("query"))).alias("n_queries"),
        F.max(F.coalesce(n_chars("text") > IMAGE_ROUTING_THRESHOLD, F.lit(False))).alias("used_image"),
    )
    return agg.select(
        "session_id",
        "n",
        "start_ts",
        "end_ts",
        ((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / 1e6).alias("duration_s"),
        "n_queries",
        "used_image",
    )


def repeated_photo_searches(requests: DataFrame) -> DataFrame:
    """Photos (exact image texts) searched by two or more requests.

    Photos are grouped by their SHA-256, computed before the shuffle, so only 64-character
    digests move between tasks instead of the base64 payloads.
    """
    photos = first_deliveries(requests).where(n_chars("text") > IMAGE_ROUTING_THRESHOLD)
    per_photo = photos.groupBy(F.sha2(F.col("text"), 256).alias("photo_hash")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per_photo.where(F.col("n") >= 2)


def sessionize_by_inactivity(requests: DataFrame, gap_minutes: int = 30, bucket_hours: int = 1) -> DataFrame:
    """Splits each client's requests into sessions at gaps longer than ``gap_minutes``.

    A window over a whole client would put the dominant client in one task. Instead,
    requests are ordered inside (client, time bucket) partitions, and the previous
    request across a bucket edge comes from a per-bucket summary: a client has at most
    one summary row per bucket, so the client-level window runs over a small table.
    Session numbers are the running count of session starts, again summed per bucket
    first.
    """
    reqs = first_deliveries(requests).select("client_id", "request_id", "session_id", "ts")
    gap_us = gap_minutes * 60 * 1_000_000
    t = F.unix_micros("ts")
    reqs = reqs.withColumn("bucket", F.floor(t / (bucket_hours * 3_600_000_000)))
    order = [F.col("ts").asc(), F.col("request_id").asc()]

    buckets = reqs.groupBy("client_id", "bucket").agg(F.max("ts").alias("b_max"))
    wb = Window.partitionBy("client_id").orderBy("bucket")
    buckets = buckets.withColumn("prev_bucket_max", F.lag("b_max").over(wb)).drop("b_max")

    wi = Window.partitionBy("client_id", "bucket").orderBy(*order)
    marked = (
        reqs.join(buckets, ["client_id", "bucket"])
        .withColumn("prev_ts", F.coalesce(F.lag("ts").over(wi), F.col("prev_bucket_max")))
        .withColumn(
            "starts",
            F.when(
                F.col("prev_ts").isNull() | ((t - F.unix_micros("prev_ts")) > gap_us), 1
            ).otherwise(0),
        )
        .withColumn("starts_in_bucket", F.sum("starts").over(wi.rowsBetween(Window.unboundedPreceding, 0)))
    )
    per_bucket = marked.groupBy("client_id", "bucket").agg(F.sum("starts").alias("b_starts"))
    offsets = per_bucket.withColumn(
        "offset", F.coalesce(F.sum("b_starts").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("b_starts")
    numbered = marked.join(offsets, ["client_id", "bucket"]).withColumn(
        "seq", (F.col("offset") + F.col("starts_in_bucket")).cast("int")
    )
    return numbered.groupBy("client_id", "seq").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("session_id").alias("n_session_ids"),
    )


def route_texts(texts: DataFrame) -> DataFrame:
    """How a table of texts splits between text, image and empty handling."""
    labelled = texts.select(
        F.coalesce(route("text"), F.lit("none")).alias("modality"), n_chars("text").alias("n_chars")
    )
    return labelled.groupBy("modality").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("n_chars") == IMAGE_ROUTING_THRESHOLD, 1)).alias("n_exactly_512")
    )
