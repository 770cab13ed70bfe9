"""Image codec, payloads, archives, index build and refresh."""

import base64
import io
import os
import zipfile
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitrine.encoders import Hist64Encoder
from vitrine.functions.columns import IMAGE_DIR, top_level_jpg
from vitrine.jvm import DECODE_FN, DECODED_TYPE, ENCODE_JPEG_FN, ensure_codec
from vitrine.operators import images as ops
from vitrine.plans import images as jobs
from vitrine.plans import index as idx
from vitrine.sources.archives import extract_members
from vitrine.sources.tables import read_table


def jpeg_of(spark, w, h, rgb_bytes):
    ensure_codec(spark)
    df = spark.createDataFrame([(w, h, bytearray(rgb_bytes))], "w int, h int, rgb binary")
    return bytes(df.select(F.call_function(ENCODE_JPEG_FN, "w", "h", "rgb")).first()[0])


def test_solid_colour_histogram(spark):
    # A 4 x 3 red picture at a bin centre lands in bin 16*3 + 0 + 0 = 48.
    jpeg = jpeg_of(spark, 4, 3, bytes([224, 32, 32]) * 12)
    files = spark.createDataFrame([("file:/x/1.jpg", bytearray(jpeg))], "path string, content binary")
    vec = ops.embed_image_files(files, Hist64Encoder()).first().embedding
    assert vec[48] == 12 and sum(vec) == 12


def test_decode_reports_errors(spark):
    ensure_codec(spark)
    good = jpeg_of(spark, 2, 2, bytes([10, 200, 30]) * 4)
    rows = [("a", bytearray(good)), ("empty", bytearray()), ("cut", bytearray(good[: len(good) // 2])), ("txt", bytearray(b"hello"))]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r.path: r for r in ops.decode_image_files(df).collect()}
    assert got["a"].ok and (got["a"].width, got["a"].height, got["a"].channels) == (2, 2, 3)
    for p in ("empty", "cut", "txt"):
        assert not got[p].ok and got[p].error and got[p].width is None


def test_payloads_round_trip_within_tolerance(spark, sf001):
    files = read_table(spark, sf001, "image_files")
    pay = ops.make_image_payloads(files)
    back = pay.select("path", F.call_function(DECODE_FN, F.unbase64("image_b64")).alias("p"))
    orig = ops.decode(files.select(F.regexp_replace("path", "^file:", "").alias("path"), "content")).select("path", F.col("decoded").alias("o"))
    rows = back.join(orig, "path").collect()
    assert len(rows) == pay.count() > 0
    for r in rows:
        assert (r.p.width, r.p.height) == (r.o.width, r.o.height)
        a = np.frombuffer(r.p.rgb, np.uint8).astype(int)
        b = np.frombuffer(r.o.rgb, np.uint8).astype(int)
        assert np.abs(a - b).max() <= 8
    assert all("\n" not in r.image_b64 for r in pay.collect())


def test_corrupt_files_flagged(spark, sf0001):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    bad = jobs.corrupt_image_files(spark, sf01).collect()
    assert bad and all(r.path.endswith(".jpg") for r in bad)
    assert all((r.reason == "empty") == (r.length == 0) for r in bad)


def test_the_index_decodes_every_file_once(spark, tmp_path, monkeypatch):
    ensure_codec(spark)
    times = spark.sparkContext.accumulator(0)

    @F.udf(DECODED_TYPE)
    def decoded(content):
        times.add(1)
        return (1, 1, bytes(content), None) if len(content) == 3 else (None, None, None, "no picture")

    monkeypatch.setattr(ops, "decode", lambda files: files.withColumn("decoded", decoded("content")))
    files = spark.createDataFrame([(f"{IMAGE_DIR}/{i}.jpg", bytearray(3 + i // 6)) for i in range(8)], "path string, content binary")
    catalog = spark.createDataFrame([(i, f"{i}.jpg") for i in range(8)], "ProductId long, Image string")
    assert idx.build_index(spark, catalog, files, Hist64Encoder(), str(tmp_path / "index")).count() == 6
    assert spark.read.parquet(str(tmp_path / "index_quarantine")).count() == 2
    assert times.value == 8


def test_index_paths_follow_listing_rules(spark, sf001):
    index = jobs.build_image_index(spark, sf001)
    paths = [r.path for r in index.select("path").collect()]
    assert len(paths) == len(set(paths))
    assert all(p.startswith(IMAGE_DIR + "/") and p.endswith(".jpg") and "/" not in p[len(IMAGE_DIR) + 1:] for p in paths)
    counts = jobs.index_counts(spark, sf001).first()
    assert counts.aligned and counts.n_embeddings == len(paths)


def python_members(archives: pd.DataFrame):
    """Latest-archive-wins member table computed with zipfile directly."""
    best = {}
    for _, a in archives.iterrows():
        try:
            with zipfile.ZipFile(io.BytesIO(a.content)) as zf:
                members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
        except Exception:
            continue
        arch = a.path.removeprefix("file:")
        for name, data in members:
            path = "/mnt/media/product_images/" + name
            key = (a.modificationTime, arch)
            if path not in best or key > best[path][0]:
                best[path] = (key, data)
    return {p: v[1] for p, v in best.items()}


def test_extract_archives_matches_zipfile(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    archives = read_table(spark, sf01, "image_archives")
    members, unreadable = extract_members(archives)
    got = {r.path: bytes(r.content) for r in members.collect()}
    assert got == python_members(archives.toPandas())
    readable = {r.archive for r in members.select("archive").distinct().collect()}
    assert readable.isdisjoint({r.archive for r in unreadable.collect()})


def test_refresh_equals_rebuild_over_combined_folder(spark, tmp_path):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    catalog = read_table(spark, sf01, "fashion")
    files = read_table(spark, sf01, "image_files")
    archives = read_table(spark, sf01, "image_archives")
    enc = Hist64Encoder()
    r = idx.ArchiveRefresher(spark, str(tmp_path / "refresh"), enc)
    r.initialise(catalog, files)
    r.apply(catalog, archives)
    first = {x.path: (list(x.embedding), x.image_b64) for x in r.index().collect()}
    r.apply(catalog, archives)  # already applied: no change
    assert {x.path: (list(x.embedding), x.image_b64) for x in r.index().collect()} == first

    members, _ = extract_members(archives)
    plain = files.select(F.regexp_replace("path", "^file:", "").alias("path"), "modificationTime", "length", "content")
    combined = plain.join(members.select("path"), "path", "left_anti").unionByName(
        members.select("path", F.col("archive_time").alias("modificationTime"), "length", "content")
    )
    rebuilt = idx.build_index(spark, catalog, combined, enc, str(tmp_path / "rebuilt"))
    want = {x.path: list(x.embedding) for x in rebuilt.collect()}
    assert {p: v[0] for p, v in first.items()} == want


def zip_of(*members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return out.getvalue()


def test_refresh_after_an_unreadable_archive_and_a_stopped_run(spark, tmp_path, monkeypatch):
    folder = IMAGE_DIR.rstrip("/")
    member = folder.rsplit("/", 1)[1] + "/1.jpg"
    red, green, blue = (jpeg_of(spark, 4, 4, bytes(c) * 16) for c in ([224, 32, 32], [32, 224, 32], [32, 32, 224]))
    catalog = spark.createDataFrame([(1, "1.jpg")], "ProductId long, Image string")
    files = spark.createDataFrame([(f"{folder}/1.jpg", bytearray(red))], "path string, content binary")
    archives = "path string, modificationTime timestamp, content binary"
    day = datetime(2024, 1, 1)
    # Made-up deliveries: one is no zip file, the other stores the same photo name twice.
    broken = spark.createDataFrame([("/in/a.zip", day, bytearray(b"no zip"))], archives)
    good = spark.createDataFrame([("/in/b.zip", day, bytearray(zip_of((member, blue), (member, green))))], archives)
    refresher = idx.ArchiveRefresher(spark, str(tmp_path / "refresh"), Hist64Encoder())
    refresher.initialise(catalog, files)
    assert [r.archive for r in refresher.apply(catalog, broken).collect()] == ["/in/a.zip"]

    write = idx.write_table

    def stop_before_recording(df, path, **options):
        if path == refresher.applied_path:
            raise InterruptedError
        write(df, path, **options)

    monkeypatch.setattr(idx, "write_table", stop_before_recording)
    with pytest.raises(InterruptedError):
        refresher.apply(catalog, good)
    monkeypatch.setattr(idx, "write_table", write)
    refresher.apply(catalog, good)
    (row,) = refresher.index().collect()
    files = spark.createDataFrame([("x", bytearray(green))], "path string, content binary")
    assert row.embedding == ops.embed_image_files(files, Hist64Encoder()).first().embedding
    assert sorted(r.archive or "" for r in refresher.applied().collect()) == ["", "/in/b.zip"]


def test_stray_bytes_do_not_make_a_picture_incomplete(spark):
    whole = jpeg_of(spark, 16, 16, bytes([10, 200, 30]) * 256)
    # Made-up damage: four bytes too many before the end marker, and a picture cut short.
    rows = [("stray", bytearray(whole[:-2] + b"\1\2\3\4" + whole[-2:])), ("cut", bytearray(whole[: len(whole) - 12]))]
    got = ops.decode_image_files(spark.createDataFrame(rows, "path string, content binary"))
    assert {r.path: r.ok for r in got.collect()} == {"stray": True, "cut": False}


def test_details_csv_round_trip(spark, odd, tmp_path):
    from vitrine.plans import details

    built = details.build_product_details_job(spark, odd, str(tmp_path / "d"))
    back = details.import_product_details_csv(spark, odd, None)
    assert sorted(built.collect(), key=lambda r: r.ProductId) == sorted(back.collect(), key=lambda r: r.ProductId)


def test_hist64_text_expression_matches_python(spark):
    enc = Hist64Encoder()
    # Made-up query texts with colour words in odd spellings and scripts.
    texts = ["Red shoes", "grey/GRAY", "black-white", "navy blue", "", "  ", "redder red", "rouge", "Zürich pink!", "Kelvin K"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [list(r[0]) for r in df.select(enc.text_column(F.col("t"))).collect()]
    assert np.allclose(np.array(got), enc.encode_texts(texts))


def test_strict_base64_requests(spark):
    from vitrine.operators.search import decode_request_images

    jpeg = jpeg_of(spark, 8, 8, bytes([200, 40, 40]) * 64)
    ok = base64.b64encode(jpeg).decode()
    pad = ok + "A" * (520 - len(ok)) if len(ok) < 520 else ok
    rows = [
        (1, ok if len(ok) > 512 else None),
        (2, "QUJD" * 200),                      # valid base64 of text, not an image
        (3, ("QUJD " * 200)[:900]),              # white space: not strict base64
        (4, "x" * 600),                          # long prose-like junk
        (5, pad),
    ]
    df = spark.createDataFrame(
        [(i, 0, 0, "web", "2025-09-01 00:00:00", "2025-09-01 00:00:00", t) for i, t in rows],
        "request_id long, client_id long, session_id long, channel string, ts string, received_at string, text string",
    ).withColumn("ts", F.to_timestamp("ts")).withColumn("received_at", F.to_timestamp("received_at"))
    got = {r.request_id: r for r in decode_request_images(df).collect()}
    assert got[2].ok is False and got[2].n_bytes == 600
    assert got[3].ok is False and got[3].n_bytes is None
    assert got[4].ok is False and got[4].n_bytes == 450
    if 1 in got:
        assert got[1].ok and (got[1].width, got[1].height) == (8, 8)


def test_build_index_from_folder(spark, tmp_path):
    folder = tmp_path / "all_images"
    (folder / "thumbs").mkdir(parents=True)
    red = jpeg_of(spark, 4, 4, bytes([224, 32, 32]) * 16)
    blue = jpeg_of(spark, 2, 3, bytes([32, 32, 224]) * 6)
    (folder / "1.jpg").write_bytes(red)
    (folder / "2.jpg").write_bytes(blue)
    (folder / "3.jpg").write_bytes(red[:40])          # truncated: quarantined
    (folder / "4.JPG").write_bytes(red)                # wrong case: not listed
    (folder / "thumbs" / "1.jpg").write_bytes(red)     # below the folder: not listed
    (folder / "notes.txt").write_bytes(b"not an image")
    # Made-up catalog rows for the test.
    spark.createDataFrame(
        [(i, f"{i}.jpg" if i != 4 else "4.JPG") for i in (1, 2, 3, 4, 5)], "ProductId long, Image string"
    ).createOrReplaceTempView("test_catalog")
    out = str(tmp_path / "index")
    index = idx.build_index_from_folder(spark, str(folder), "test_catalog", Hist64Encoder(), out)
    got = {r.path.rsplit("/", 1)[-1]: list(r.embedding) for r in index.collect()}
    assert set(got) == {"1.jpg", "2.jpg"}
    assert got["1.jpg"][48] == 16 and got["2.jpg"][3] == 6
    quarantined = [r.path for r in spark.read.parquet(out + "_quarantine").collect()]
    assert [p.rsplit("/", 1)[-1] for p in quarantined] == ["3.jpg"]


def _jpeg_components(b: bytes):
    i = 2
    while i < len(b) - 9 and b[i] == 0xFF:
        marker, size = b[i + 1], b[i + 2] * 256 + b[i + 3]
        if marker in (0xC0, 0xC1, 0xC2):
            return b[i + 9]
        i += 2 + size
    return None


def test_grey_jpegs_and_pngs_become_rgb(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    files = read_table(spark, sf01, "image_files")
    decoded = ops.decode(files.select("path", "content")).where("decoded.error IS NULL").select(
        "path", "content", "decoded.*"
    ).collect()
    grey = [r for r in decoded if r.path.endswith(".jpg") and _jpeg_components(bytes(r.content)) == 1]
    pngs = [r for r in decoded if r.path.endswith(".png")]
    assert grey and pngs
    for r in grey:
        px = np.frombuffer(r.rgb, np.uint8).reshape(-1, 3)
        assert (px[:, 0] == px[:, 1]).all() and (px[:, 1] == px[:, 2]).all()
    for r in pngs:
        assert len(r.rgb) == r.width * r.height * 3
