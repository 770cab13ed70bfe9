"""Jobs over the stored image vectors (``image_embeddings``) and over search requests.

``*_SQL`` constants state results in plain SQL over the raw tables for the test suite.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.encoders import Hist64Encoder
from vitrine.operators import search as srch
from vitrine.operators import substitutes
from vitrine.operators import vectors as ops
from vitrine.operators.catalog import latest_per_product
from vitrine.operators.recall import judged_requests, overall_recall, picked_products, recall_per_query
from vitrine.operators.stock import dedupe_status_rows, latest_week_rows
from vitrine.plans.index import index_for_tables
from vitrine.sources.tables import read_table
from vitrine.storage import checkpointed, write_table


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_embeddings")


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stored_index(_stored(spark, tables_dir))


# Usable stored vectors, as the stored index keeps them.
STORED_INDEX_CTE = """
latest AS (
  SELECT Path, embeddings AS embedding FROM image_embeddings WHERE encoder_id = 'clip-vit-b32-d64'
  QUALIFY row_number() OVER (PARTITION BY Path ORDER BY computed_at DESC) = 1),
idx AS (
  SELECT * FROM latest
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: isnan(x) OR isinf(x) OR x IS NULL)) = 0)
"""


def validate_stored_embeddings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Checks every stored vector; usable rows go to the index table, the rest to quarantine."""
    from vitrine.storage import scratch_dir

    output_dir = output_dir or scratch_dir(spark, "embedding-validation")
    publish_validated_embeddings(spark, tables_dir, f"{output_dir}/index", f"{output_dir}/quarantine")
    return ops.validate_stored_embeddings(_stored(spark, tables_dir))


def publish_validated_embeddings(spark: SparkSession, tables_dir: str, index_path: str, quarantine_path: str) -> None:
    """Writes usable stored vectors to ``index_path`` and the rest, with reasons, to ``quarantine_path``."""
    stored = _stored(spark, tables_dir)
    checked = stored.withColumn("reason", ops.embedding_reason(F.col("embeddings"), F.col("encoder_id")))
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), index_path)
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_path)


VALIDATE_STORED_EMBEDDINGS_SQL = """
WITH r AS (
  SELECT Path, computed_at, encoder_id,
    CASE WHEN embeddings IS NULL THEN 'null_vector'
         WHEN len(embeddings) <> 64 THEN 'wrong_dim'
         WHEN len(list_filter(embeddings, lambda x: isnan(x) OR isinf(x) OR x IS NULL)) > 0 THEN 'non_finite'
         WHEN encoder_id IS NULL OR encoder_id <> 'clip-vit-b32-d64' THEN 'other_encoder'
         WHEN len(list_filter(embeddings, lambda x: x <> 0)) = 0 THEN 'zero_vector' END AS reason
  FROM image_embeddings)
SELECT Path, computed_at, encoder_id, reason IS NULL AS valid, reason FROM r
"""


def index_encoder_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.index_encoder_check(_stored(spark, tables_dir))


INDEX_ENCODER_CHECK_SQL = """
SELECT encoder_id, count(*) AS n_rows, count(DISTINCT Path) AS n_paths,
       coalesce(list_sort(list_distinct(list(len(embeddings)::INT) FILTER (WHERE embeddings IS NOT NULL))), []) AS dims,
       coalesce(encoder_id = 'clip-vit-b32-d64', false) AS current
FROM image_embeddings GROUP BY encoder_id
"""


def similar_images_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.similar_images_top3(_index(spark, tables_dir))


SIMILAR_IMAGES_TOP3_SQL = f"""
WITH {STORED_INDEX_CTE},
s AS (SELECT a.Path, b.Path AS neighbour,
             CASE WHEN list_dot_product(a.embedding::DOUBLE[], a.embedding::DOUBLE[]) = 0
                    OR list_dot_product(b.embedding::DOUBLE[], b.embedding::DOUBLE[]) = 0 THEN 0.0
                  ELSE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) END AS score
      FROM idx a JOIN idx b ON a.Path <> b.Path),
r AS (SELECT *, row_number() OVER (PARTITION BY Path ORDER BY score DESC, neighbour)::INT AS hit_rank FROM s)
SELECT Path, hit_rank, neighbour, round(score, 6) AS score FROM r WHERE hit_rank <= 3
"""


def approx_similar_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_similar_images(_index(spark, tables_dir))


def near_duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.near_duplicate_images(_index(spark, tables_dir))


NEAR_DUPLICATE_IMAGES_SQL = f"""
WITH {STORED_INDEX_CTE},
s AS (SELECT a.Path AS path_a, b.Path AS path_b,
             list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) AS score
      FROM idx a JOIN idx b ON a.Path < b.Path)
SELECT path_a, path_b,
       TRY_CAST(CASE WHEN regexp_matches(split_part(regexp_extract(path_a, '[^/]*$'), '.', 1), '^[0-9]+$')
                     THEN split_part(regexp_extract(path_a, '[^/]*$'), '.', 1) END AS BIGINT) AS product_a,
       TRY_CAST(CASE WHEN regexp_matches(split_part(regexp_extract(path_b, '[^/]*$'), '.', 1), '^[0-9]+$')
                     THEN split_part(regexp_extract(path_b, '[^/]*$'), '.', 1) END AS BIGINT) AS product_b,
       round(score, 6) AS score
FROM s WHERE score >= 0.99
"""


def near_duplicate_image_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.near_duplicate_image_groups(_index(spark, tables_dir))


def kmeans_image_clusters(spark: SparkSession, tables_dir: str, k: int = 16) -> DataFrame:
    pts = _index(spark, tables_dir).select(F.col("Path").alias("id"), F.col("embedding").alias("vec"))
    return ops.kmeans(pts, k).select(F.col("id").alias("Path"), "cluster", "distance")


def out_of_stock_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in stock to offer for each product that is out of stock now, by the look of their photos."""
    stock = latest_week_rows(dedupe_status_rows(read_table(spark, tables_dir, "product_status")))
    return substitutes.out_of_stock_substitutes(_index(spark, tables_dir), _catalog_latest(spark, tables_dir), stock)


def _catalog_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_product(read_table(spark, tables_dir, "fashion"))


def fill_missing_subcategory(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """SubCategory suggestions for products missing one, by vote of their ``k`` nearest labelled images."""
    from vitrine.functions.columns import image_name, product_id_from_name

    index = _index(spark, tables_dir).withColumn("ProductId", product_id_from_name(image_name("Path")))
    cat = _catalog_latest(spark, tables_dir).select("ProductId", "SubCategory")
    with_cat = index.join(cat, "ProductId", "inner")
    labelled = with_cat.where(F.col("SubCategory").isNotNull())
    unlabelled = with_cat.where(F.col("SubCategory").isNull())
    hits = ops.exact_top_k(
        unlabelled.select(F.col("Path").alias("qid"), F.col("embedding").alias("vec")),
        labelled.select(F.col("Path").alias("hid"), F.col("embedding").alias("vec")),
        k,
    )
    votes = hits.join(labelled.select(F.col("Path").alias("hid"), "SubCategory"), "hid")
    per_value = votes.groupBy("qid", "SubCategory").agg(
        F.count(F.lit(1)).alias("votes"), F.min("hit_rank").alias("best_rank")
    )
    best = per_value.groupBy("qid").agg(
        F.max(F.struct(F.col("votes"), F.negative("best_rank").alias("r"), F.col("SubCategory"))).alias("b")
    )
    return best.join(unlabelled.select(F.col("Path").alias("qid"), "ProductId"), "qid").select(
        "ProductId", F.col("qid").alias("Path"), F.col("b.SubCategory").alias("SubCategory"),
        F.col("b.votes").cast("int").alias("votes"),
    )


# Search -----------------------------------------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def embed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.embed_requests(_requests(spark, tables_dir), Hist64Encoder())


def decode_request_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.decode_request_images(_requests(spark, tables_dir))


def _embedded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Request vectors and the index to search with them."""
    encoder = Hist64Encoder()
    index = index_for_tables(spark, tables_dir, encoder)
    srch.check_encoder(index, encoder.encoder_id)
    return srch.stored_vectors(_requests(spark, tables_dir), encoder), index


def _raw_hits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    vectors, index = _embedded(spark, tables_dir)
    return vectors, srch.search_paths(vectors, index)


def search_image_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, hits = _raw_hits(spark, tables_dir)
    return srch.rounded(hits)


def search_image_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return srch.search_payloads(*_embedded(spark, tables_dir))


def search_recall_at_3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the products that shoppers picked after a text search were among its three images, per query.

    The mean over all requests is logged. Only requests that can be judged are searched.
    """
    encoder = Hist64Encoder()
    index = index_for_tables(spark, tables_dir, encoder)
    srch.check_encoder(index, encoder.encoder_id)
    picked = checkpointed(picked_products(read_table(spark, tables_dir, "search_clicks")))
    judged = checkpointed(judged_requests(_requests(spark, tables_dir), picked))
    hits = srch.search_paths(srch.stored_vectors(judged, encoder), index)
    per_query = checkpointed(recall_per_query(judged, picked, hits))
    logging.getLogger(__name__).info("mean recall at 3: %s", overall_recall(per_query))
    return per_query


def weak_match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors, hits = _raw_hits(spark, tables_dir)
    return srch.weak_match_requests(vectors, hits)


def product_search_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, hits = _raw_hits(spark, tables_dir)
    facts = dedupe_status_rows(read_table(spark, tables_dir, "product_status"))
    return srch.product_search_exposure(hits, facts)


def colour_demand_vs_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = dedupe_status_rows(read_table(spark, tables_dir, "product_status"))
    return srch.colour_demand_vs_stock(_requests(spark, tables_dir), _catalog_latest(spark, tables_dir), facts)


def answer_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request answered: route, embed, search, attach payloads and product details."""
    from vitrine.plans.details import build_product_details

    vectors, index = _embedded(spark, tables_dir)
    details = build_product_details(read_table(spark, tables_dir, "fashion"), read_table(spark, tables_dir, "product_status"))
    return srch.answer_requests(vectors, index, details)


def similar_products(query_vectors: DataFrame, image_index: DataFrame, catalog: DataFrame, status: DataFrame,
                     k: int = 3) -> DataFrame:
    """For each query vector, the ``k`` most similar product images and their sales history.

    ``query_vectors``: (query_id, query_embedding); ``image_index``: (path, embedding).
    Hits keep null details when their product has no history (or a non-numeric name).
    """
    from vitrine.functions.columns import image_name, product_id_from_name

    hits = ops.exact_top_k(
        query_vectors.select(F.col("query_id").cast("string").alias("qid"), F.col("query_embedding").alias("vec")),
        image_index.select(F.col("path").alias("hid"), F.col("embedding").alias("vec")),
        k,
    )
    # Weeks in order with unknown weeks last; null figures are skipped in the text.
    rows = F.sort_array(F.collect_list(F.struct(F.col("Week").isNull().alias("unknown"), "Week", "units_sold")))
    history = status.where(F.col("ProductId").isNotNull()).groupBy("ProductId").agg(
        F.count(F.lit(1)).cast("int").alias("n_weeks"),
        F.array_join(F.transform(rows, lambda r: r["units_sold"].cast("string")), ",").alias("units_sold"),
    )
    titles = latest_per_product(catalog).select("ProductId", "ProductTitle")
    details = titles.join(history, "ProductId", "inner")
    named = hits.select(
        F.col("qid").cast("bigint").alias("query_id"),
        F.col("hit_rank").cast("int").alias("hit_rank"),
        image_name("hid").alias("image_name"),
        F.round("score", 6).alias("score"),
    ).withColumn("ProductId", product_id_from_name("image_name"))
    return named.join(details, "ProductId", "left").select(
        "query_id", "hit_rank", "image_name", "score", "ProductTitle", "n_weeks", "units_sold"
    )


COLOUR_DEMAND_VS_STOCK_SQL = """
WITH colours AS (
  SELECT unnest(['black', 'white', 'grey', 'red', 'green', 'blue', 'yellow', 'pink', 'orange', 'purple']) AS colour),
reqs AS (
  SELECT * FROM search_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, text NULLS FIRST) = 1),
words AS (
  SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS colour
  FROM reqs WHERE length(text) <= 512),
demand AS (SELECT colour, count(DISTINCT request_id) AS n_requests FROM words GROUP BY colour),
cat AS (
  SELECT * FROM fashion
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY ingested_at DESC, ProductTitle DESC NULLS LAST) = 1),
facts AS (
  SELECT * FROM product_status
  QUALIFY row_number() OVER (PARTITION BY ProductId, Week
            ORDER BY loaded_at DESC, units_sold DESC NULLS LAST, units_onhand DESC NULLS LAST,
                     status DESC NULLS LAST, OOS DESC NULLS LAST) = 1),
latest AS (SELECT ProductId, OOS FROM facts QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY Week DESC) = 1),
pc AS (SELECT DISTINCT ProductId, unnest(regexp_extract_all(lower(Colour), '[a-z]+')) AS colour FROM cat),
supply AS (
  SELECT colour, count(*) AS n_products, count(*) FILTER (WHERE latest.OOS = 1) AS n_oos
  FROM pc LEFT JOIN latest USING (ProductId) GROUP BY colour)
SELECT colour, coalesce(n_requests, 0) AS n_requests, coalesce(n_products, 0) AS n_products,
       coalesce(n_oos, 0) AS n_oos
FROM colours LEFT JOIN demand USING (colour) LEFT JOIN supply USING (colour)
"""

OUT_OF_STOCK_SUBSTITUTES_SQL = f"""
WITH {STORED_INDEX_CTE},
photos AS (
  SELECT TRY_CAST(CASE WHEN regexp_matches(split_part(regexp_extract(Path, '[^/]*$'), '.', 1), '^[0-9]+$')
                       THEN split_part(regexp_extract(Path, '[^/]*$'), '.', 1) END AS BIGINT) AS ProductId, embedding FROM idx),
types AS (
  SELECT ProductId, ProductType FROM fashion
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY ingested_at DESC, ProductTitle DESC NULLS LAST) = 1),
facts AS (
  SELECT * FROM product_status
  QUALIFY row_number() OVER (PARTITION BY ProductId, Week
            ORDER BY loaded_at DESC, units_sold DESC NULLS LAST, units_onhand DESC NULLS LAST,
                     status DESC NULLS LAST, OOS DESC NULLS LAST) = 1),
now AS (SELECT ProductId, OOS FROM facts QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY Week DESC) = 1),
known AS (SELECT * FROM photos JOIN types USING (ProductId) JOIN now USING (ProductId)),
s AS (SELECT a.ProductId, b.ProductId AS substitute,
             round(max(CASE WHEN list_dot_product(a.embedding::DOUBLE[], a.embedding::DOUBLE[]) = 0
                              OR list_dot_product(b.embedding::DOUBLE[], b.embedding::DOUBLE[]) = 0 THEN 0.0
                            ELSE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) END), 6) AS score
      FROM known a JOIN known b ON a.ProductType = b.ProductType AND a.OOS = 1 AND b.OOS = 0 GROUP BY ALL)
SELECT ProductId, row_number() OVER (PARTITION BY ProductId ORDER BY score DESC, substitute)::INT AS hit_rank, substitute, score
FROM s QUALIFY hit_rank <= 3
"""
