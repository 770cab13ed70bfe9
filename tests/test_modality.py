"""Requests whose client says what they are. All requests are made up for the test."""

import base64

from vitrine.encoders import Hist64Encoder
from vitrine.operators.search import embed_declared, reanswer_misrouted

GIF = base64.b64encode(b"GIF89a\x01\x00\x01\x00\x80\x00\x00\xff\x00\x00\x00\x00\x00,\x00\x00\x00\x00\x01\x00\x01\x00\x00\x02\x02D\x01\x00;").decode()
PROSE = "I would like a red scarf. " * 30


def test_declared_modality_overrides_length(spark):
    rows = [(1, PROSE, "text"), (2, GIF, "image"), (3, "red", None), (4, PROSE, None), (5, None, "image"), (6, "red", "image"), (7, "red", "text")]
    requests = spark.createDataFrame(rows, "request_id long, text string, modality string")
    found = {r.request_id: r for r in embed_declared(requests, Hist64Encoder()).collect()}
    assert [found[i].modality for i in range(1, 8)] == ["text", "image", "text", "image", "none", "image", "text"]
    assert {i for i in found if found[i].error} == {4, 5, 6}
    assert found[1].embedding[48] == 30 and found[2].embedding[48] == 1 and found[3].embedding[48] == 1

    red, blue = ([float(i == at) for i in range(64)] for at in (48, 7))
    index = spark.createDataFrame([("/a.jpg", red), ("/b.jpg", blue)], "path string, embedding array<float>")
    hits = reanswer_misrouted(requests, index, Hist64Encoder(), k=1).collect()
    assert {tuple(r) for r in hits} == {(1, "text", 1, "/a.jpg", 1.0), (2, "image", 1, "/a.jpg", 1.0)}
