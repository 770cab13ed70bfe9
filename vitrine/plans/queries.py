"""Jobs that answer text queries from catalog texts and from what shoppers clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.baskets import picked_together, session_products
from vitrine.operators.catalog import latest_per_product
from vitrine.operators.completions import completions
from vitrine.operators.requests import text_queries
from vitrine.operators.titles import search_titles
from vitrine.sources.tables import read_table


def search_product_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products whose titles fit each text query in the log best."""
    queries = text_queries(read_table(spark, tables_dir, "search_requests")).select("query")
    return search_titles(queries, latest_per_product(read_table(spark, tables_dir, "fashion")))


def complete_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent searches that begin with what a shopper has typed so far."""
    return completions(text_queries(read_table(spark, tables_dir, "search_requests")))


def products_clicked_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products that shoppers click or buy in the same sessions as each product."""
    clicks = read_table(spark, tables_dir, "search_clicks")
    return picked_together(session_products(clicks, read_table(spark, tables_dir, "search_requests")))


PRODUCTS_CLICKED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT session_id, ProductId FROM search_clicks JOIN search_requests USING (request_id)
              WHERE session_id IS NOT NULL AND ProductId IS NOT NULL),
n AS (SELECT ProductId, count(*) AS n FROM held GROUP BY ALL),
pairs AS (SELECT a.ProductId, b.ProductId AS other, count(*) AS n_both
          FROM held a JOIN held b ON a.session_id = b.session_id AND a.ProductId <> b.ProductId GROUP BY ALL),
scored AS (SELECT p.*, p.n_both::DOUBLE / (x.n + y.n - p.n_both) AS similarity
           FROM pairs p JOIN n x ON x.ProductId = p.ProductId JOIN n y ON y.ProductId = p.other)
SELECT ProductId, row_number() OVER (PARTITION BY ProductId ORDER BY similarity DESC, n_both DESC, other)::INT AS hit_rank,
       other, n_both, similarity
FROM scored QUALIFY hit_rank <= 3
"""
