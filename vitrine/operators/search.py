"""Search over the image index: embedding requests, top-k retrieval and enrichment.

Requests are routed by length (photos arrive as long base64 texts), embedded with the
index encoder, scored against every indexed image with the blocked exact kernel of
:mod:`vitrine.operators.vectors`, and only the final hits are joined back to payloads
and product details (late materialisation: payloads never enter the scoring plan).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.encoders import Encoder, image_vectors, text_vectors
from vitrine.functions.columns import (
    IMAGE_ROUTING_THRESHOLD,
    ascii_words,
    decode_base64,
    image_name,
    n_chars,
    product_id_from_name,
    route,
)
from vitrine.jvm import DECODE_FN, ensure_codec
from vitrine.operators.lookup import spread_lookup
from vitrine.operators.pivots import nearest
from vitrine.operators.requests import first_deliveries
from vitrine.operators.vectors import exact_top_k
from vitrine.storage import checkpointed, stored


log = logging.getLogger(__name__)


class EncoderMismatch(RuntimeError):
    """Raised when queries and index vectors come from different encoders."""


def decode_request_images(requests: DataFrame) -> DataFrame:
    """Image-routed requests: whether the text is strict base64 of a readable image, and its size."""
    ensure_codec(requests.sparkSession)
    reqs = first_deliveries(requests).where(n_chars("text") > IMAGE_ROUTING_THRESHOLD)
    raw = reqs.select("request_id", decode_base64("text").alias("bytes"))
    d = raw.withColumn("decoded", F.when(F.col("bytes").isNotNull(), F.call_function(DECODE_FN, F.col("bytes"))))
    ok = F.col("decoded").isNotNull() & F.col("decoded.error").isNull()
    return d.select(
        "request_id",
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.length("bytes").cast("int").alias("n_bytes"),
        F.when(ok, F.col("decoded.width")).alias("width"),
        F.when(ok, F.col("decoded.height")).alias("height"),
    )


def embed_requests(requests: DataFrame, encoder: Encoder, threshold: int = IMAGE_ROUTING_THRESHOLD) -> DataFrame:
    """(request_id, modality, embedding, error) for every distinct request id.

    'none' for null text, 'image' for text longer than ``threshold`` characters (strict
    base64 of a picture), 'text' otherwise. A failed decode leaves the embedding null and
    says why in ``error``.
    """
    reqs = first_deliveries(requests).select("request_id", "text", F.lit(None).cast("string").alias("modality"))
    return embed_declared(reqs, encoder, threshold)


def embed_declared(requests: DataFrame, encoder: Encoder, threshold: int = IMAGE_ROUTING_THRESHOLD) -> DataFrame:
    """:func:`embed_requests` for one row per request id with the ``modality`` that its client declares.

    'text' or 'image' holds whatever the text's length; where it is null, the length decides.
    """
    ensure_codec(requests.sparkSession)
    modality = F.coalesce(F.when(F.col("text").isNull(), "none"), "modality", route("text", threshold))
    staged = requests.select("request_id", "text", modality.alias("modality"))
    kind, error = F.col("modality"), F.col("error")
    # Most requests are texts. Only pictures need the codec and pass through Python.
    texts = staged.where(kind != "image").select(
        "request_id", "modality", F.when(kind == "text", text_vectors(encoder, F.col("text"))).alias("embedding"),
        F.when(kind == "none", F.lit("null text")).alias("error"),
    )
    pictures = staged.where(kind == "image").withColumn("bytes", decode_base64("text")).withColumn(
        "decoded", F.when(F.col("bytes").isNotNull(), F.call_function(DECODE_FN, F.col("bytes")))
    ).withColumn("error", F.when(F.col("bytes").isNull(), F.lit("invalid base64")).otherwise(F.col("decoded.error")))
    vector = image_vectors(encoder, F.col("decoded.width"), F.col("decoded.height"), F.when(error.isNull(), F.col("decoded.rgb")))
    pictures = pictures.select("request_id", "modality", F.when(error.isNull(), vector).alias("embedding"), "error")
    return texts.unionByName(pictures)


def stored_vectors(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """:func:`embed_requests` as a stored table, with the ``qid`` of each vector.

    Later steps tell vectors apart by this short id and need not read them again.
    """
    return stored(with_vector_ids(embed_requests(requests, encoder)))


def with_vector_ids(request_vectors: DataFrame) -> DataFrame:
    """Adds ``qid``: the same for equal vectors, null for requests without one."""
    usable = F.col("error").isNull() & F.col("embedding").isNotNull()
    same = F.concat_ws(":", F.xxhash64("embedding"), F.xxhash64("embedding", F.lit(1)))
    return request_vectors.withColumn("qid", F.when(usable, same))


def check_encoder(index: DataFrame, encoder_id: str) -> None:
    """Refuses to search an index whose vectors come from another encoder."""
    found = [r[0] for r in index.select("encoder_id").distinct().limit(2).collect()]
    if any(e != encoder_id for e in found):
        raise EncoderMismatch(f"index vectors from {found}, queries from {encoder_id!r}")


def search_vectors(request_vectors: DataFrame, index: DataFrame, k: int = 3) -> tuple[DataFrame, DataFrame]:
    """Which vector each request asks for, (request_id, error, qid), and the hits of each vector, (qid, hit_rank, path, score).

    Many requests share a vector (texts that name the same colours, repeated photos), so each
    distinct one is searched once. Requests without a vector have a null ``qid``.
    ``request_vectors`` are read several times and should be a stored table.
    """
    known = request_vectors if "qid" in request_vectors.columns else with_vector_ids(request_vectors)
    keyed = known.select("request_id", "error", "qid", F.col("embedding").alias("vec"))
    distinct = keyed.where(F.col("qid").isNotNull()).groupBy("qid").agg(F.first("vec").alias("vec"))
    items = index.select(F.col("path").alias("hid"), F.col("embedding").alias("vec"))
    hits = checkpointed(nearest(distinct, items, k).select("qid", F.col("hit_rank").cast("int"), F.col("hid").alias("path"), "score"))
    return keyed.drop("vec"), hits


def search_paths(request_vectors: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """(request_id, hit_rank, path, score): the ``k`` best images per request; raw scores."""
    asked, hits = search_vectors(request_vectors, index, k)
    found = spread_lookup(asked, hits, "qid", by="request_id").where(F.col("path").isNotNull())
    return found.select("request_id", "hit_rank", "path", "score")


def rounded(hits: DataFrame) -> DataFrame:
    return hits.withColumn("score", F.round("score", 6))


def reanswer_misrouted(requests: DataFrame, index: DataFrame, encoder: Encoder, k: int = 3) -> DataFrame:
    """(request_id, declared, hit_rank, path, score) for requests that the length rule sends to the wrong encoder.

    ``requests`` has one row per request id with its declared ``modality``. Only requests whose
    declaration differs from the rule are embedded and searched. Declared images that don't
    decode have no rows; their number is logged.
    """
    wrong = requests.where(F.col("text").isNotNull() & (F.col("modality") != route("text")))
    vectors = checkpointed(embed_declared(wrong, encoder))
    log.info("declared images that don't decode: %s", vectors.where("error is not null").count())
    declared = vectors.select("request_id", F.col("modality").alias("declared"))
    hits = rounded(search_paths(vectors, index, k)).join(declared, "request_id")
    return hits.select("request_id", "declared", "hit_rank", "path", "score")


def search_payloads(request_vectors: DataFrame, index: DataFrame, k: int = 3) -> DataFrame:
    """(request_id, hit_rank, image_name, image_b64): the ``k`` best images per request with their payloads.

    Payloads join the hits of distinct vectors, and only the last join hands them to all requests.
    """
    asked, hits = search_vectors(request_vectors, index, k)
    found = spread_lookup(hits, index.select("path", "image_b64"), "path", by="qid")
    found = found.select("qid", "hit_rank", image_name("path").alias("image_name"), "image_b64")
    found = spread_lookup(asked, found, "qid", by="request_id").where(F.col("hit_rank").isNotNull())
    return found.select("request_id", "hit_rank", "image_name", "image_b64")


def weak_match_requests(request_vectors: DataFrame, hits: DataFrame, threshold: float = 0.5) -> DataFrame:
    best = hits.where(F.col("hit_rank") == 1).where(F.col("score") < threshold)
    vecs = request_vectors.select(
        "request_id", "modality", F.forall("embedding", lambda x: x == 0).alias("zero_query")
    )
    return best.join(vecs, "request_id").select(
        "request_id", "modality", F.round("score", 6).alias("best_score"), "zero_query"
    )


def product_search_exposure(hits: DataFrame, facts: DataFrame) -> DataFrame:
    """Per product: hits, top-1 hits, distinct requests, and whether its latest week is in stock."""
    from vitrine.operators.stock import latest_week_rows

    per = hits.withColumn("ProductId", product_id_from_name(image_name("path"))).groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count(F.when(F.col("hit_rank") == 1, 1)).alias("n_top1"),
        F.count_distinct("request_id").alias("n_requests"),
    )
    stock = latest_week_rows(facts).select(
        "ProductId", F.when(F.col("OOS") == 0, True).when(F.col("OOS") == 1, False).alias("in_stock")
    )
    return per.join(stock, "ProductId", "left")


# Colour words searched by shoppers and described in the catalog.
COLOUR_WORDS = ["black", "white", "grey", "red", "green", "blue", "yellow", "pink", "orange", "purple"]


def colour_demand_vs_stock(requests: DataFrame, catalog_latest: DataFrame, facts: DataFrame) -> DataFrame:
    """Per colour word: requests mentioning it, catalog products of that colour, and those out of stock."""
    from vitrine.operators.stock import latest_week_rows

    spark = requests.sparkSession
    colours = spark.createDataFrame([(c,) for c in COLOUR_WORDS], "colour string")
    wanted = F.array(*[F.lit(c) for c in COLOUR_WORDS])
    reqs = first_deliveries(requests).where(n_chars("text") <= IMAGE_ROUTING_THRESHOLD)
    # Each request id appears once, and its words are de-duplicated, so a count is exact.
    per_req = reqs.select(F.explode(F.array_intersect(F.array_distinct(ascii_words("text")), wanted)).alias("colour"))
    demand = per_req.groupBy("colour").agg(F.count(F.lit(1)).alias("n_requests"))
    latest = latest_week_rows(facts).select("ProductId", "OOS")
    prods = catalog_latest.select("ProductId", F.array_intersect(F.array_distinct(ascii_words("Colour")), wanted).alias("cw"))
    prods = prods.join(latest, "ProductId", "left").select("ProductId", F.explode("cw").alias("colour"), "OOS")
    supply = prods.groupBy("colour").agg(
        F.count(F.lit(1)).alias("n_products"), F.count(F.when(F.col("OOS") == 1, 1)).alias("n_oos")
    )
    return colours.join(demand, "colour", "left").join(supply, "colour", "left").select(
        "colour",
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
        F.coalesce("n_oos", F.lit(0)).cast("bigint").alias("n_oos"),
    )


def responses(hits: DataFrame, index: DataFrame, details: DataFrame, info: str = "all") -> DataFrame:
    """(qid, images, response_json): the response to each searched vector, from its hits."""
    info_cols = [c for c in details.columns if c != "ProductId"]
    det = details.select("ProductId", F.struct(*info_cols).alias("info"))
    # One lookup brings payload and details, so a popular image is dealt over tasks once.
    found = index.select("path", "image_b64", product_id_from_name(image_name("path")).alias("ProductId")).join(det, "ProductId", "left")
    enriched = spread_lookup(hits, found.drop("ProductId"), "path", by="qid")
    h = F.array_sort(F.collect_list(F.struct("hit_rank", image_name("path").alias("name"), "image_b64", "info")))
    infos = F.col("h.info") if info == "all" else F.slice(F.col("h.info"), -1, 1)
    body = F.struct(F.col("h.name").alias("images"), F.col("h.image_b64").alias("bs64_images"), infos.alias("info"))
    return enriched.groupBy("qid").agg(h.alias("h")).select(
        "qid", F.col("h.name").alias("images"), F.to_json(body, {"ignoreNullFields": "false"}).alias("response_json")
    )


def hand_out(asked: DataFrame, answers: DataFrame) -> DataFrame:
    """(request_id, images, response_json, error): each request with the response to its vector."""
    none = F.array().cast("array<string>")
    empty = F.to_json(F.struct(*(none.alias(c) for c in ("images", "bs64_images", "info"))))
    ok = F.col("error").isNull()
    return spread_lookup(asked, answers, "qid", by="request_id").select(
        "request_id",
        F.when(ok, F.coalesce("images", none)).alias("images"),
        F.when(ok, F.coalesce("response_json", empty)).alias("response_json"),
        "error",
    )


def answer_requests(request_vectors: DataFrame, index: DataFrame, details: DataFrame, k: int = 3,
                    info: str = "all") -> DataFrame:
    """One response per request: ranked image names, payloads and product details as JSON.

    ``info="all"`` gives one details entry per hit (null when the product has no
    history); ``info="last"`` keeps only the entry of the last hit, the shape older
    clients expect. Requests that could not be embedded get ``error`` and no response.

    Responses are large and requests are many, so each distinct vector's response is made
    once and joins the requests last: no shuffle carries a response for every request.
    """
    asked, hits = search_vectors(request_vectors, index, k)
    return hand_out(asked, responses(hits, index, details, info))


def prepare_requests(df: DataFrame, id_col: str, text_col: str | None = None) -> DataFrame:
    """Shapes any table of queries as requests: (request_id, text, received_at).

    ``text_col`` defaults to the first column other than the id. Each row is one request;
    ``received_at`` is left null, so every row counts as a first delivery.
    """
    text_col = text_col or next(c for c in df.columns if c != id_col)
    return df.select(
        F.col(id_col).cast("bigint").alias("request_id"),
        F.lit(None).cast("bigint").alias("client_id"),
        F.lit(None).cast("bigint").alias("session_id"),
        F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.col(text_col).cast("string").alias("text"),
    )


def top_k(index: DataFrame, vector: list[float], k: int = 3) -> DataFrame:
    """The ``k`` index images nearest to one vector: (hit_rank, path, score)."""
    spark = index.sparkSession
    q = spark.createDataFrame([("q", [float(x) for x in vector])], "qid string, vec array<double>")
    items = index.select(F.col("path").alias("hid"), F.col("embedding").alias("vec"))
    return exact_top_k(q, items, k).select(F.col("hit_rank").cast("int"), F.col("hid").alias("path"), "score")


def search_images(requests: DataFrame, index: DataFrame, encoder: Encoder, k: int = 3) -> DataFrame:
    """Ranked image names and payloads per request."""
    check_encoder(index, encoder.encoder_id)
    return search_payloads(stored_vectors(requests, encoder), index, k)


def search_products(requests: DataFrame, index: DataFrame, details: DataFrame, encoder: Encoder, k: int = 3,
                    info: str = "all") -> DataFrame:
    """Route, embed, search and enrich every request; one JSON response per request id."""
    check_encoder(index, encoder.encoder_id)
    return answer_requests(stored_vectors(requests, encoder), index, details, k, info)
