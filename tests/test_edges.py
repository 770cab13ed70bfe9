"""Edge cases of routing, id parsing, tiny indexes, responses and publishing."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vitrine.encoders import Hist64Encoder
from vitrine.functions.columns import image_name, product_id_from_name, route
from vitrine.operators import search as srch
from vitrine.plans.index import publish_table


def test_routing_boundary_counts_characters(spark):
    rows = [("a" * 512,), ("a" * 513,), ("é" * 512,), ("😀" * 513,), ("",), ("   ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(route("t")).collect()]
    assert got == ["text", "image", "text", "image", "text", "text", None]


def test_product_id_from_names(spark):
    names = ["007.x.jpg", "abc.jpg", "12.jpg", ".jpg", "99999999999999999999.jpg", "5", "-3.jpg", "1 2.jpg"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(product_id_from_name("n")).collect()]
    assert got == [7, None, 12, None, None, 5, None, None]
    assert df.select(image_name(F.lit("/a/b/c.jpg"))).first()[0] == "c.jpg"


def index_of(spark, rows):
    return spark.createDataFrame(
        [(p, v, f"payload-{p}", "hist64") for p, v in rows],
        "path string, embedding array<float>, image_b64 string, encoder_id string",
    )


def requests_of(spark, texts):
    # Made-up request texts for the test.
    return srch.prepare_requests(spark.createDataFrame(list(enumerate(texts)), "id long, q string"), "id")


def test_small_and_empty_index(spark):
    enc = Hist64Encoder()
    two = index_of(spark, [("/i/2.jpg", [0.0] * 48 + [1.0] + [0.0] * 15), ("/i/1.jpg", [1.0] + [0.0] * 63)])
    reqs = requests_of(spark, ["red dress", "black shoes", "plain"])
    hits = srch.search_images(reqs, two, enc).collect()
    by = {}
    for h in sorted(hits, key=lambda r: (r.request_id, r.hit_rank)):
        by.setdefault(h.request_id, []).append(h.image_name)
    assert by == {0: ["2.jpg", "1.jpg"], 1: ["1.jpg", "2.jpg"], 2: ["1.jpg", "2.jpg"]}
    empty = index_of(spark, []).where("false")
    details = spark.createDataFrame([], "ProductId long, Image string")
    answers = srch.search_products(reqs, empty, details, enc).collect()
    assert len(answers) == 3
    assert all(r.images == [] and json.loads(r.response_json) == {"images": [], "bs64_images": [], "info": []} for r in answers)


def test_hits_without_details_keep_null_info(spark):
    enc = Hist64Encoder()
    index = index_of(spark, [("/i/7.jpg", [1.0] + [0.0] * 63), ("/i/abc.jpg", [1.0] + [0.0] * 63)])
    details = spark.createDataFrame([(8, "8.jpg")], "ProductId long, Image string")
    r = srch.search_products(requests_of(spark, ["black"]), index, details, enc).first()
    body = json.loads(r.response_json)
    assert body["images"] == ["7.jpg", "abc.jpg"] and body["info"] == [None, None]


def test_null_request_gets_error(spark):
    enc = Hist64Encoder()
    index = index_of(spark, [("/i/1.jpg", [1.0] + [0.0] * 63)])
    reqs = requests_of(spark, [None, "x" * 601, "x" * 600])
    out = {r.request_id: r for r in srch.search_products(reqs, index, spark.createDataFrame([], "ProductId long"), enc).collect()}
    assert out[0].error and out[0].response_json is None
    assert out[1].error == "invalid base64"
    # Valid base64 whose bytes are not a picture.
    assert out[2].error == "not an image" and out[2].images is None


def test_publish_twice_fails_unless_overwrite(spark, tmp_path):
    df = spark.createDataFrame([("/p/1.jpg",)], "Path string")
    db = "vitrine_test_publish"
    publish_table(spark, df, db, "image_paths", location=str(tmp_path / "db"))
    with pytest.raises(AnalysisException):
        publish_table(spark, df.union(df), db, "image_paths")
    assert spark.table(f"{db}.image_paths").count() == 1
    publish_table(spark, df.union(df), db, "image_paths", overwrite=True)
    assert spark.table(f"{db}.image_paths").count() == 2


def test_recommended_conf_scales_with_input():
    from vitrine.config import recommended_conf

    small = recommended_conf(10 * 1024 ** 2, 8)
    big = recommended_conf(100 * 1024 ** 4, 16_000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 819_200
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
