"""Streaming jobs: a stream stopped half way and restarted from its checkpoint ends
with the same table as the batch job over all rows."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.oracle import rows_key
from vitrine.encoders import Hist64Encoder
from vitrine.operators.requests import first_deliveries
from vitrine.operators.stock import dedupe_status_rows
from vitrine.plans import details as det
from vitrine.plans.index import index_for_tables
from vitrine.plans.streams import stream_answer_search_requests
from vitrine.sources.tables import SCHEMAS, read_table
from vitrine.streaming import jobs


def land(tables_dir, name, order_by, folder, parts):
    """Splits a table into ``parts`` files in arrival order for a landing folder."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).sort_by(order_by)
    n = table.num_rows
    return [
        (os.path.join(folder, f"part-{i:03d}.parquet"), table.slice(n * i // parts, n * (i + 1) // parts - n * i // parts))
        for i in range(parts)
    ]


def run_in_two_halves(spark, tmp_path, tables_dir, name, order_by, run):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = land(tables_dir, name, order_by, str(landing), 4)
    for p, t in files[:2]:
        pq.write_table(t, p)

    def stream():
        return jobs.read_stream(spark, str(landing), SCHEMAS[name], max_files_per_trigger=1)

    run(stream())                 # first run stops when the first half is consumed
    for p, t in files[2:]:
        pq.write_table(t, p)
    return run(stream())          # restart from the same checkpoint


def test_dedupe_requests_restart(spark, tmp_path, sf001):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    got = run_in_two_halves(spark, tmp_path, sf001, "search_requests", "received_at",
                            lambda s: jobs.run_dedupe_requests(s, out, ck))
    want = first_deliveries(read_table(spark, sf001, "search_requests"))
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_status_fact_upsert_restart(spark, tmp_path, sf001):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    got = run_in_two_halves(spark, tmp_path, sf001, "product_status", "loaded_at",
                            lambda s: jobs.run_status_fact_upsert(s, out, ck))
    want = dedupe_status_rows(read_table(spark, sf001, "product_status")).drop("n_versions")
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_product_details_upsert_restart(spark, tmp_path, sf001):
    root, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    catalog = read_table(spark, sf001, "fashion")
    got = run_in_two_halves(spark, tmp_path, sf001, "product_status", "loaded_at",
                            lambda s: jobs.run_product_details_upsert(s, catalog, root, ck))
    want = det.build_product_details(catalog, read_table(spark, sf001, "product_status"))
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_hourly_counts_equal_batch_count(spark, tmp_path, sf001):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    got = run_in_two_halves(spark, tmp_path, sf001, "search_requests", "received_at",
                            lambda s: jobs.run_hourly_request_counts(s, out, ck))
    reqs = read_table(spark, sf001, "search_requests")
    kept = reqs.where(F.unix_micros("received_at") - F.unix_micros("ts") <= 3 * 86_400_000_000)
    want = first_deliveries(kept).groupBy(F.date_trunc("hour", "ts").alias("window_start"), "channel").agg(
        F.count(F.lit(1)).alias("n")
    )
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_embed_new_images_restart(spark, tmp_path, sf001):
    root, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    got = run_in_two_halves(spark, tmp_path, sf001, "image_files", "modificationTime",
                            lambda s: jobs.run_embed_new_images(s, Hist64Encoder(), root, ck))
    from vitrine.functions.columns import top_level_jpg
    from vitrine.operators.images import embed_image_files

    files = read_table(spark, sf001, "image_files")
    want = embed_image_files(files.where(top_level_jpg(F.regexp_replace("path", "^file:", ""))), Hist64Encoder())
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_answer_requests_restart(spark, tmp_path, sf0001):
    from vitrine.operators.search import answer_requests, embed_requests

    enc = Hist64Encoder()
    index = index_for_tables(spark, sf0001, enc)
    details = det.build_product_details(read_table(spark, sf0001, "fashion"), read_table(spark, sf0001, "product_status"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    got = run_in_two_halves(spark, tmp_path, sf0001, "search_requests", "received_at",
                            lambda s: jobs.run_answer_search_requests(s, index, details, enc, out, ck))
    want = answer_requests(embed_requests(read_table(spark, sf0001, "search_requests"), enc), index, details)
    g = got.select("request_id", "images", "error").collect()
    assert len({r.request_id for r in g}) == len(g)
    assert rows_key(g) == rows_key(want.select("request_id", "images", "error").collect())


def test_tables_stream_as_one_file_or_a_folder(spark, tmp_path, sf0001):
    """A table kept as a folder of part files is answered like the same table in one file."""
    folders = str(tmp_path / "folders")
    for name in ("search_requests", "fashion", "product_status", "image_files"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(folders, f"{name}.parquet"))
    got = stream_answer_search_requests(spark, folders).collect()
    want = stream_answer_search_requests(spark, sf0001).collect()
    assert len(want) > 0
    assert rows_key(got) == rows_key(want)
