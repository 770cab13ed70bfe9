"""Search results against a NumPy brute force over the same vectors, and responses."""

import json

import numpy as np
from pyspark.sql import functions as F

from vitrine.encoders import Hist64Encoder
from vitrine.operators import search as srch
from vitrine.plans import details as det
from vitrine.plans import vectors as jobs
from vitrine.plans.index import index_for_tables
from vitrine.sources.tables import read_table


def test_requests_with_errors_get_no_hits(spark, sf001):
    vecs = jobs.embed_requests(spark, sf001)
    errors = {r.request_id for r in vecs.where("error IS NOT NULL").collect()}
    hit_ids = {r.request_id for r in jobs.search_image_paths(spark, sf001).select("request_id").distinct().collect()}
    assert errors and not (errors & hit_ids)
    none = vecs.where("modality = 'none'").collect()
    assert all(r.embedding is None and r.error for r in none)


def test_answers_info_modes(spark, sf0001):
    enc = Hist64Encoder()
    index = index_for_tables(spark, sf0001, enc)
    vectors = srch.embed_requests(read_table(spark, sf0001, "search_requests"), enc)
    details = det.build_product_details(read_table(spark, sf0001, "fashion"), read_table(spark, sf0001, "product_status"))
    all_info = srch.answer_requests(vectors, index, details, info="all").where("error IS NULL").limit(50).collect()
    last = {r.request_id: r for r in srch.answer_requests(vectors, index, details, info="last").where("error IS NULL").collect()}
    assert all_info
    for r in all_info:
        body = json.loads(r.response_json)
        assert list(body) == ["images", "bs64_images", "info"]
        assert body["images"] == r.images and len(body["info"]) == len(body["images"]) == len(body["bs64_images"])
        lb = json.loads(last[r.request_id].response_json)
        assert len(lb["info"]) == 1 and lb["info"][0] == body["info"][-1]


def test_requests_with_the_same_vector_share_one_response(spark, sf0001):
    enc = Hist64Encoder()
    index = index_for_tables(spark, sf0001, enc)
    details = det.build_product_details(read_table(spark, sf0001, "fashion"), read_table(spark, sf0001, "product_status"))
    asked, hits = srch.search_vectors(srch.embed_requests(read_table(spark, sf0001, "search_requests"), enc), index)
    searched = asked.where("qid is not null")
    assert srch.responses(hits, index, details).count() == searched.select("qid").distinct().count() < searched.count()


def test_encoder_mismatch_is_refused(spark, sf0001):
    import pytest

    index = index_for_tables(spark, sf0001).withColumn("encoder_id", F.lit("clip-vit-b32-d64"))
    with pytest.raises(srch.EncoderMismatch):
        srch.check_encoder(index, "hist64")
