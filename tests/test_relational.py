"""Relational jobs against their SQL statements, run in DuckDB over the same tables."""

import pytest

from tests.oracle import assert_same, duck
from vitrine.plans import catalog, requests, stock

CASES = [
    (catalog.product_information, catalog.PRODUCT_INFORMATION_SQL),
    (catalog.unique_product_details, catalog.UNIQUE_PRODUCT_DETAILS_SQL),
    (catalog.duplicate_product_ids, catalog.DUPLICATE_PRODUCT_IDS_SQL),
    (catalog.catalog_version_history, catalog.CATALOG_VERSION_HISTORY_SQL),
    (catalog.validate_catalog_rows, catalog.VALIDATE_CATALOG_ROWS_SQL),
    (catalog.catalog_image_paths, catalog.CATALOG_IMAGE_PATHS_SQL),
    (catalog.products_without_history, catalog.PRODUCTS_WITHOUT_HISTORY_SQL),
    (stock.dedupe_status_rows, stock.DEDUPE_STATUS_ROWS_SQL),
    (stock.status_history, stock.STATUS_HISTORY_SQL),
    (stock.status_week_gaps, stock.STATUS_WEEK_GAPS_SQL),
    (stock.late_status_rows, stock.LATE_STATUS_ROWS_SQL),
    (stock.longest_stockout_streak, stock.LONGEST_STOCKOUT_STREAK_SQL),
    (stock.rolling_four_week_sales, stock.ROLLING_FOUR_WEEK_SALES_SQL),
    (stock.status_transitions, stock.STATUS_TRANSITIONS_SQL),
    (stock.sell_through_by_product, stock.SELL_THROUGH_BY_PRODUCT_SQL),
    (stock.latest_low_stock_products, stock.LATEST_LOW_STOCK_PRODUCTS_SQL),
    (stock.weekly_category_sales, stock.WEEKLY_CATEGORY_SALES_SQL),
    (stock.stockout_rate_by_category, stock.STOCKOUT_RATE_BY_CATEGORY_SQL),
    (stock.top_sellers_per_category, stock.TOP_SELLERS_PER_CATEGORY_SQL),
    (stock.sales_rollup_gender_usage, stock.SALES_ROLLUP_GENDER_USAGE_SQL),
    (requests.route_requests, requests.ROUTE_REQUESTS_SQL),
    (requests.hourly_request_volume, requests.HOURLY_REQUEST_VOLUME_SQL),
    (requests.client_traffic_share, requests.CLIENT_TRAFFIC_SHARE_SQL),
    (requests.duplicate_request_retries, requests.DUPLICATE_REQUEST_RETRIES_SQL),
    (requests.late_requests, requests.LATE_REQUESTS_SQL),
    (requests.repeated_photo_searches, requests.REPEATED_PHOTO_SEARCHES_SQL),
    (requests.sessionize_by_inactivity, requests.SESSIONIZE_BY_INACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
