"""Stock report jobs over ``product_status`` (and the catalog where attributes are needed).

The ``*_SQL`` constants state each result in plain SQL over the raw tables; the test
suite runs them in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import catalog as cat
from vitrine.operators import stock as ops
from vitrine.sources.tables import read_table


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_status")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedupe_status_rows(_status(spark, tables_dir))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fashion")


# Shared CTEs: the de-duplicated stock fact and the latest catalog row per product.
FACTS_CTE = """
facts AS (
  SELECT ProductId, Week, units_sold, units_onhand, status, OOS, loaded_at,
         count(*) OVER (PARTITION BY ProductId, Week) AS n_versions
  FROM product_status
  QUALIFY row_number() OVER (PARTITION BY ProductId, Week
            ORDER BY loaded_at DESC, units_sold DESC NULLS LAST, units_onhand DESC NULLS LAST,
                     status DESC NULLS LAST, OOS DESC NULLS LAST) = 1)
"""
CATALOG_CTE = """
cat AS (
  SELECT * FROM fashion
  QUALIFY row_number() OVER (PARTITION BY ProductId
                             ORDER BY ingested_at DESC, ProductTitle DESC NULLS LAST) = 1)
"""


def dedupe_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir)


DEDUPE_STATUS_ROWS_SQL = f"WITH {FACTS_CTE} SELECT * FROM facts"


def status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.status_history(_status(spark, tables_dir))


STATUS_HISTORY_SQL = """
SELECT ProductId, count(*)::INT AS n_rows,
  list(Week ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS Week,
  list(units_sold ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS units_sold,
  list(units_onhand ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS units_onhand,
  list(status ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS status,
  list(OOS ORDER BY Week, loaded_at, units_sold NULLS FIRST, units_onhand NULLS FIRST, status NULLS FIRST, OOS NULLS FIRST) AS OOS
FROM product_status GROUP BY ProductId
"""


def status_week_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.status_week_gaps(_status(spark, tables_dir))


STATUS_WEEK_GAPS_SQL = """
WITH w AS (SELECT DISTINCT ProductId, Week FROM product_status),
n AS (SELECT ProductId, Week, lead(Week) OVER (PARTITION BY ProductId ORDER BY Week) AS nxt FROM w)
SELECT ProductId, (Week + 7)::DATE AS gap_start, ((nxt - Week) // 7 - 1)::INT AS n_missing
FROM n WHERE nxt - Week > 7
"""


def late_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_status_rows(_status(spark, tables_dir))


LATE_STATUS_ROWS_SQL = """
SELECT ProductId, Week, loaded_at,
       floor(epoch_us(loaded_at - (Week + 7)::TIMESTAMP) / 86400000000)::INT AS days_late
FROM product_status
WHERE loaded_at > (Week + 7)::TIMESTAMP + INTERVAL 3 DAY
"""


def longest_stockout_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.longest_stockout_streak(_facts(spark, tables_dir))


LONGEST_STOCKOUT_STREAK_SQL = f"""
WITH {FACTS_CTE},
o AS (SELECT ProductId, Week,
             (Week - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY ProductId ORDER BY Week) AS run
      FROM facts WHERE OOS = 1),
r AS (SELECT ProductId, run, count(*)::INT AS len, min(Week) AS start FROM o GROUP BY ALL)
SELECT ProductId, arg_max(len, (len, -epoch(start)))::INT AS streak_weeks,
       arg_max(start, (len, -epoch(start))) AS streak_start, count(*)::INT AS n_streaks
FROM r GROUP BY ProductId
"""


def rolling_four_week_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rolling_four_week_sales(_facts(spark, tables_dir))


ROLLING_FOUR_WEEK_SALES_SQL = f"""
WITH {FACTS_CTE}
SELECT ProductId, Week,
       sum(units_sold) OVER w AS units_4w, count(units_sold) OVER w::INT AS n_weeks_4w
FROM facts
WINDOW w AS (PARTITION BY ProductId ORDER BY Week RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW)
"""


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.status_transitions(_facts(spark, tables_dir))


STATUS_TRANSITIONS_SQL = f"""
WITH {FACTS_CTE},
p AS (SELECT ProductId, status AS from_status,
             lead(status) OVER (PARTITION BY ProductId ORDER BY Week) AS to_status
      FROM facts WHERE status IS NOT NULL)
SELECT from_status, to_status, count(*) AS n, count(DISTINCT ProductId) AS n_products
FROM p WHERE to_status IS NOT NULL GROUP BY ALL
"""


def sell_through_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sell_through_by_product(_facts(spark, tables_dir))


SELL_THROUGH_BY_PRODUCT_SQL = f"""
WITH {FACTS_CTE},
a AS (SELECT ProductId, sum(units_sold) AS sold, arg_max_null(units_onhand, Week) AS last_onhand
      FROM facts GROUP BY ProductId)
SELECT ProductId, sold::BIGINT AS sold, last_onhand,
       CASE WHEN last_onhand IS NOT NULL AND sold + last_onhand <> 0
            THEN sold::DOUBLE / (sold + last_onhand) END AS sell_through
FROM a
"""


def latest_low_stock_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_low_stock_products(_facts(spark, tables_dir), _catalog(spark, tables_dir))


LATEST_LOW_STOCK_PRODUCTS_SQL = f"""
WITH {FACTS_CTE}, {CATALOG_CTE},
l AS (SELECT * FROM facts QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY Week DESC) = 1)
SELECT l.ProductId, l.Week, l.units_onhand, l.status, l.OOS, cat.ProductTitle
FROM l LEFT JOIN cat USING (ProductId)
WHERE l.OOS = 1 OR l.status IN ('low_stock', 'out_of_stock')
"""


def weekly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_category_sales(_facts(spark, tables_dir), _catalog(spark, tables_dir))


WEEKLY_CATEGORY_SALES_SQL = f"""
WITH {FACTS_CTE}, {CATALOG_CTE}
SELECT Category, SubCategory, Week, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
       count(DISTINCT ProductId) AS n_products, count(*) FILTER (WHERE OOS = 1) AS n_oos
FROM facts JOIN cat USING (ProductId) GROUP BY ALL
"""


def stockout_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stockout_rate_by_category(_facts(spark, tables_dir), _catalog(spark, tables_dir))


STOCKOUT_RATE_BY_CATEGORY_SQL = f"""
WITH {FACTS_CTE}, {CATALOG_CTE}
SELECT Category, Usage, count(OOS) AS n_weeks, count(*) FILTER (WHERE OOS = 1) AS n_oos,
       CASE WHEN count(OOS) > 0 THEN (count(*) FILTER (WHERE OOS = 1))::DOUBLE / count(OOS) END AS oos_rate
FROM facts JOIN cat USING (ProductId) GROUP BY ALL
"""


def top_sellers_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_sellers_per_category(_facts(spark, tables_dir), _catalog(spark, tables_dir))


TOP_SELLERS_PER_CATEGORY_SQL = f"""
WITH {FACTS_CTE}, {CATALOG_CTE},
t AS (SELECT ProductId, ProductType, ProductTitle, sum(units_sold)::BIGINT AS total
      FROM facts JOIN cat USING (ProductId) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ProductType ORDER BY total DESC NULLS LAST, ProductId)::INT AS rank FROM t)
SELECT ProductType, rank, ProductId, ProductTitle, total FROM r WHERE rank <= 5
"""


def sales_rollup_gender_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_rollup_gender_usage(_facts(spark, tables_dir), _catalog(spark, tables_dir))


SALES_ROLLUP_GENDER_USAGE_SQL = f"""
WITH {FACTS_CTE}, {CATALOG_CTE}
SELECT CASE grouping(Gender, Usage) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END::INT AS level,
       Gender, Usage, sum(units_sold)::BIGINT AS units_sold, count(DISTINCT ProductId) AS n_products
FROM facts JOIN cat USING (ProductId)
GROUP BY ROLLUP (Gender, Usage)
"""


def unique_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.latest_per_product(_catalog(spark, tables_dir))
