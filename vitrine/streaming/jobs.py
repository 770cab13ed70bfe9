"""Structured Streaming jobs: request cleaning, traffic counts, stock upserts, image
embedding and continuous search answers.

Every job reads its input with ``readStream`` and a declared schema, keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` into a
:class:`~vitrine.streaming.store.BatchLog`, so a restart from the checkpoint replays at
most the unfinished micro-batch and rewrites exactly its own partition. Jobs that
must drop keys already handled in earlier batches compare against the partitions of
earlier batches only, which keeps the replay of a batch deterministic.

``run_*`` functions start a stream with ``trigger(availableNow=True)``: they process
everything present in the source folder and stop, which suits scheduled runs; the
same functions with another trigger keep running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.encoders import Encoder
from vitrine.functions.columns import IMAGE_DIR, strip_file_scheme, top_level_jpg
from vitrine.operators import images as img
from vitrine.operators.requests import REQUEST_COLUMNS, first_deliveries
from vitrine.operators.search import hand_out, responses, search_vectors, stored_vectors
from vitrine.operators.stock import STATUS_FIELDS, dedupe_status_rows
from vitrine.plans.details import DETAILS_SCHEMA, build_product_details
from vitrine.sources.tables import PRODUCT_STATUS, SCHEMAS, SEARCH_REQUESTS, table_path
from vitrine.streaming.store import BatchLog


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream source, be it one file or a folder of part files.

    A stream takes a plain path for a folder; a pattern may name either.
    """
    return read_stream(spark, f"{table_path(tables_dir, name)[:-1]}[t]", SCHEMAS[name], max_files_per_trigger)


def _run(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    q = (
        stream.writeStream.foreachBatch(fn)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# Clean request table --------------------------------------------------------------------------

def run_dedupe_requests(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Appends the first delivery of every new request id to the clean request table."""
    spark = stream.sparkSession
    log = BatchLog(spark, target, SEARCH_REQUESTS, sort_key="request_id")

    def fn(batch: DataFrame, batch_id: int) -> None:
        firsts = first_deliveries(batch).checkpoint()
        seen = log.seen_keys(firsts, "request_id", batch_id)
        log.write(firsts.join(seen, "request_id", "left_anti"), batch_id)

    _run(stream, fn, checkpoint)
    return log.read().select(*REQUEST_COLUMNS)


# Hourly traffic -------------------------------------------------------------------------------

HOURLY = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("channel", T.StringType()), T.StructField("n", T.LongType())]
)


COUNTED = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
     T.StructField("channel", T.StringType())]
)


def run_hourly_request_counts(stream: DataFrame, target: str, checkpoint: str, lateness_days: int = 3) -> DataFrame:
    """Distinct requests per hour of ``ts`` and channel, tolerating ``lateness_days`` of delay.

    Rows received more than ``lateness_days`` after their ``ts`` are dropped by rule, so
    no hour can change once the stream has moved that far past it. Each micro-batch
    keeps the first delivery of every request id (earliest arrival, as a batch count
    would), drops ids counted by earlier batches (a key-range-pruned lookup in the
    counted-id log), and logs its partial counts per hour and channel; the table is
    the sum of the partial counts.
    """
    spark = stream.sparkSession
    counted = BatchLog(spark, os.path.join(target, "counted"), COUNTED, sort_key="request_id")
    partial = BatchLog(spark, os.path.join(target, "counts"), HOURLY)
    lag = F.unix_micros("received_at") - F.unix_micros("ts")

    def fn(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(lag <= lateness_days * 86_400_000_000)
        firsts = first_deliveries(kept).select(
            "request_id", F.date_trunc("hour", "ts").alias("window_start"), "channel"
        ).checkpoint()
        seen = counted.seen_keys(firsts, "request_id", batch_id)
        fresh = firsts.join(seen, "request_id", "left_anti").checkpoint()
        counted.write(fresh, batch_id)
        partial.write(fresh.groupBy("window_start", "channel").agg(F.count(F.lit(1)).alias("n")), batch_id)

    _run(stream, fn, checkpoint)
    return partial.read().groupBy("window_start", "channel").agg(F.sum("n").cast("bigint").alias("n"))


# Stock fact upsert ----------------------------------------------------------------------------

FACT = T.StructType([f for f in PRODUCT_STATUS.fields])


def run_status_fact_upsert(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Weekly stock facts, one per (ProductId, Week); a later load (or, on a tie, larger
    units_sold) replaces an earlier one, and a late copy of an old report never does."""
    spark = stream.sparkSession
    log = BatchLog(spark, target, FACT)

    def fn(batch: DataFrame, batch_id: int) -> None:
        log.write(dedupe_status_rows(batch).drop("n_versions"), batch_id)

    _run(stream, fn, checkpoint)
    order = F.struct("loaded_at", *STATUS_FIELDS)
    return log.latest_per_key(["ProductId", "Week"], order=order).select(*FACT.names)


# Product details upsert -----------------------------------------------------------------------

def run_product_details_upsert(stream: DataFrame, catalog: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keeps one details row per product current as stock rows stream in.

    Each batch's rows are logged once (by batch id); every product the batch touches
    is rebuilt from its whole logged history and upserted.
    """
    spark = stream.sparkSession
    history = BatchLog(spark, os.path.join(root, "history"), PRODUCT_STATUS)
    details = BatchLog(spark, os.path.join(root, "details"), DETAILS_SCHEMA)

    def fn(batch: DataFrame, batch_id: int) -> None:
        history.write(batch, batch_id)
        touched = batch.select("ProductId").distinct()
        rows = history.read().where(F.col("batch_id") <= batch_id).join(touched, "ProductId", "left_semi")
        details.write(build_product_details(catalog, rows.drop("batch_id")), batch_id)

    _run(stream, fn, checkpoint)
    return details.latest_per_key(["ProductId"]).select(*DETAILS_SCHEMA.names)


# Image embedding ------------------------------------------------------------------------------

EMBEDDED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("encoder_id", T.StringType()),
    ]
)
QUARANTINE = T.StructType([T.StructField("path", T.StringType()), T.StructField("reason", T.StringType())])


def run_embed_new_images(stream: DataFrame, encoder: Encoder, root: str, checkpoint: str,
                         image_dir: str = IMAGE_DIR) -> DataFrame:
    """Embeds new top-level ``.jpg`` files as the listing grows; a path keeps its first vector."""
    spark = stream.sparkSession
    vectors = BatchLog(spark, os.path.join(root, "embeddings"), EMBEDDED, sort_key="path")
    quarantine = BatchLog(spark, os.path.join(root, "quarantine"), QUARANTINE)

    def fn(batch: DataFrame, batch_id: int) -> None:
        listed = batch.withColumn("path", strip_file_scheme("path")).where(top_level_jpg("path", image_dir))
        first = F.min_by("content", F.struct("modificationTime", F.xxhash64("content")))
        plain = listed.groupBy("path").agg(first.alias("content"))
        seen = vectors.seen_keys(plain.select("path"), "path", batch_id)
        fresh = img.decode(plain.join(seen, "path", "left_anti")).persist()
        ok = F.col("decoded.error").isNull()
        quarantine.write(fresh.where(~ok).select("path", F.col("decoded.error").alias("reason")), batch_id)
        vectors.write(img.embed_decoded(fresh.where(ok), encoder), batch_id)
        fresh.unpersist()

    _run(stream, fn, checkpoint)
    return vectors.read().select(*EMBEDDED.names)


# Continuous search answers --------------------------------------------------------------------

ANSWERED = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("error", T.StringType()), T.StructField("qid", T.StringType())]
)
RESPONSES = T.StructType(
    [
        T.StructField("qid", T.StringType()),
        T.StructField("images", T.ArrayType(T.StringType())),
        T.StructField("response_json", T.StringType()),
    ]
)


def run_answer_search_requests(stream: DataFrame, index: DataFrame, details: DataFrame, encoder: Encoder,
                               root: str, checkpoint: str, k: int = 3) -> DataFrame:
    """Answers each new request id once, against a static index and details table.

    Each batch appends its responses to one table, once for all requests with the same
    vector, and the requests that they answer to another.
    """
    spark = stream.sparkSession
    answered = BatchLog(spark, os.path.join(root, "answered"), ANSWERED, sort_key="request_id")
    made = BatchLog(spark, os.path.join(root, "responses"), RESPONSES)

    def fn(batch: DataFrame, batch_id: int) -> None:
        firsts = first_deliveries(batch).checkpoint()
        seen = answered.seen_keys(firsts, "request_id", batch_id)
        vectors = stored_vectors(firsts.join(seen, "request_id", "left_anti"), encoder)
        asked, hits = search_vectors(vectors, index, k)
        # Later batches may answer the same vector from a newer index.
        own = F.concat(F.lit(f"{batch_id}/"), "qid")
        made.write(responses(hits, index, details).withColumn("qid", own), batch_id)
        answered.write(asked.withColumn("qid", own), batch_id)

    _run(stream, fn, checkpoint)
    return hand_out(answered.read().drop("batch_id"), made.read().drop("batch_id"))
