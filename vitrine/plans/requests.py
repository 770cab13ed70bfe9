"""Request log jobs over ``search_requests``.

The ``*_SQL`` constants state each result in plain SQL over the raw tables; the test
suite runs them in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import requests as ops
from vitrine.sources.tables import read_table


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


# First delivery of every request id.
FIRST_CTE = """
reqs AS (
  SELECT * FROM search_requests
  QUALIFY row_number() OVER (PARTITION BY request_id
            ORDER BY received_at, text NULLS FIRST, client_id NULLS FIRST, session_id NULLS FIRST,
                     channel NULLS FIRST, ts NULLS FIRST) = 1)
"""


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.route_requests(_requests(spark, tables_dir))


ROUTE_REQUESTS_SQL = """
SELECT request_id, received_at, length(text)::INT AS n_chars,
       CASE WHEN text IS NULL THEN NULL WHEN length(text) > 512 THEN 'image' ELSE 'text' END AS modality
FROM search_requests
"""


def hourly_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_request_volume(_requests(spark, tables_dir))


HOURLY_REQUEST_VOLUME_SQL = f"""
WITH {FIRST_CTE}
SELECT date_trunc('hour', ts) AS hour, channel, count(*) AS n,
       count(*) FILTER (WHERE length(text) > 512) AS n_image,
       count(*) FILTER (WHERE text IS NULL) AS n_null
FROM reqs GROUP BY ALL
"""


def client_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.client_traffic_share(_requests(spark, tables_dir))


CLIENT_TRAFFIC_SHARE_SQL = f"""
WITH {FIRST_CTE}
SELECT client_id, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM reqs) AS share,
       count(DISTINCT session_id) AS n_sessions, min(ts) AS first_ts, max(ts) AS last_ts
FROM reqs GROUP BY client_id
"""


def duplicate_request_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_request_retries(_requests(spark, tables_dir))


DUPLICATE_REQUEST_RETRIES_SQL = """
WITH per_id AS (
  SELECT client_id, request_id, count(*) AS rows,
         count(DISTINCT (session_id, channel, ts, received_at, text)) AS distinct_rows
  FROM search_requests GROUP BY ALL)
SELECT client_id, sum(rows)::BIGINT AS n_rows, count(*) AS n_requests,
       count(*) FILTER (WHERE rows > 1) AS n_repeated_ids,
       sum(rows - distinct_rows)::BIGINT AS n_exact_copies
FROM per_id GROUP BY client_id
"""


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_requests(_requests(spark, tables_dir))


LATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM search_requests),
l AS (SELECT channel, ts::DATE AS day, epoch_us(received_at - ts) / 1e6 AS lag FROM r)
SELECT channel, day, count(*) AS n, count(*) FILTER (WHERE lag > 3600) AS n_late_1h, max(lag) AS max_lag_s
FROM l GROUP BY ALL
"""


def top_query_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_query_texts(_requests(spark, tables_dir))


def approx_distinct_query_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_query_texts(_requests(spark, tables_dir))


def approx_heavy_query_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_heavy_query_texts(_requests(spark, tables_dir))


def approx_request_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_request_length_quantiles(_requests(spark, tables_dir))


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.search_sessions(_requests(spark, tables_dir))


def repeated_photo_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repeated_photo_searches(_requests(spark, tables_dir))


REPEATED_PHOTO_SEARCHES_SQL = f"""
WITH {FIRST_CTE}
SELECT sha256(text) AS photo_hash, count(*) AS n, count(DISTINCT session_id) AS n_sessions,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM reqs WHERE length(text) > 512 GROUP BY text HAVING count(*) >= 2
"""


def sessionize_by_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sessionize_by_inactivity(_requests(spark, tables_dir))


SESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH {FIRST_CTE},
m AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts - lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM reqs WINDOW w AS (PARTITION BY client_id ORDER BY ts, request_id)),
q AS (SELECT *, sum(s) OVER (PARTITION BY client_id ORDER BY ts, request_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INT AS seq FROM m)
SELECT client_id, seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
       count(DISTINCT session_id) AS n_session_ids
FROM q GROUP BY client_id, seq
"""
