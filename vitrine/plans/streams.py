"""Streaming jobs run over the stored tables: each table file is read as a stream
source, processed to the end (``availableNow``), and the resulting table returned.

Checkpoints and outputs go to fresh folders under the session's shared checkpoint
area unless the caller names them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.encoders import Hist64Encoder
from vitrine.plans.details import build_product_details
from vitrine.plans.index import index_for_tables
from vitrine.sources.tables import read_table
from vitrine.storage import scratch_dir
from vitrine.streaming import jobs


def _dirs(spark: SparkSession, name: str, root: str | None) -> tuple[str, str]:
    root = root or scratch_dir(spark, name)
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")


def stream_dedupe_requests(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "clean-requests", root)
    return jobs.run_dedupe_requests(jobs.table_stream(spark, tables_dir, "search_requests"), out, ck)


def stream_hourly_request_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "hourly-requests", root)
    return jobs.run_hourly_request_counts(jobs.table_stream(spark, tables_dir, "search_requests"), out, ck)


def stream_status_fact_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "status-facts", root)
    return jobs.run_status_fact_upsert(jobs.table_stream(spark, tables_dir, "product_status"), out, ck)


def stream_product_details_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "details-upsert", root)
    catalog = read_table(spark, tables_dir, "fashion")
    return jobs.run_product_details_upsert(jobs.table_stream(spark, tables_dir, "product_status"), catalog, out, ck)


def stream_embed_new_images(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "embed-images", root)
    return jobs.run_embed_new_images(jobs.table_stream(spark, tables_dir, "image_files"), Hist64Encoder(), out, ck)


def stream_answer_search_requests(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    out, ck = _dirs(spark, "answers", root)
    encoder = Hist64Encoder()
    index = index_for_tables(spark, tables_dir, encoder)
    details = build_product_details(read_table(spark, tables_dir, "fashion"), read_table(spark, tables_dir, "product_status"))
    return jobs.run_answer_search_requests(
        jobs.table_stream(spark, tables_dir, "search_requests"), index, details, encoder, out, ck
    )
