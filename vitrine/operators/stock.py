"""Weekly stock report operators: de-duplication, history folding and stock analytics.

Stock reports arrive late, repeated and corrected, so every analytic reads the
de-duplicated fact (:func:`dedupe_status_rows`): the latest load per product and week.
Windows here are partitioned by ProductId, and one product holds at most one row per
week of its history after de-duplication, so no window partition can grow with the
size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.catalog import latest_per_product

STATUS_FIELDS = ["units_sold", "units_onhand", "status", "OOS"]
HISTORY_LISTS = ["Week", *STATUS_FIELDS]


def dedupe_status_rows(status: DataFrame) -> DataFrame:
    """One row per (ProductId, Week): the latest ``loaded_at``; ties go to larger units_sold.

    ``n_versions`` counts the rows seen for that product and week. Computed as a
    map-side-combined aggregation, so repeated rows are collapsed before the shuffle.
    """
    pick = F.max(F.struct("loaded_at", *STATUS_FIELDS)).alias("r")
    return (
        status.groupBy("ProductId", "Week")
        .agg(pick, F.count(F.lit(1)).alias("n_versions"))
        .select(
            "ProductId",
            "Week",
            *[F.col("r." + c).alias(c) for c in STATUS_FIELDS],
            F.col("r.loaded_at").alias("loaded_at"),
            "n_versions",
        )
    )


def status_history(status: DataFrame) -> DataFrame:
    """Folds every stock row of a product into aligned lists ordered by Week.

    Rows are collected as one struct per row, so a null in one column cannot shift the
    lists against each other; the struct sort orders by Week, loaded_at, then the
    figures, nulls first. Repeated and corrected rows are all kept.
    """
    row = F.struct("Week", "loaded_at", *STATUS_FIELDS)
    folded = status.where(F.col("ProductId").isNotNull()).groupBy("ProductId").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    return folded.select(
        "ProductId",
        F.size("rows").alias("n_rows"),
        *[F.col("rows." + c).alias(c) for c in HISTORY_LISTS],
    )


def _week_no(week_col: str = "Week"):
    return F.floor(F.datediff(F.col(week_col), F.lit("1970-01-05").cast("date")) / 7).cast("bigint")


def status_week_gaps(status: DataFrame) -> DataFrame:
    """Missing weeks inside each product's history: one row per hole between reported weeks."""
    weeks = status.select("ProductId", "Week").distinct()
    w = Window.partitionBy("ProductId").orderBy("Week")
    nxt = F.lead("Week").over(w)
    gaps = weeks.select("ProductId", "Week", nxt.alias("next_week")).where(
        F.datediff("next_week", "Week") > 7
    )
    return gaps.select(
        "ProductId",
        F.date_add("Week", 7).alias("gap_start"),
        (F.datediff("next_week", "Week") / 7 - 1).cast("int").alias("n_missing"),
    )


def late_status_rows(status: DataFrame, grace_days: int = 3) -> DataFrame:
    """Rows loaded more than ``grace_days`` after their week ended (Week + 7 days, 00:00)."""
    week_end = F.to_timestamp(F.date_add("Week", 7))
    late_s = F.unix_micros("loaded_at") - F.unix_micros(week_end)
    return status.where(late_s > grace_days * 86_400_000_000).select(
        "ProductId",
        "Week",
        "loaded_at",
        F.floor(late_s / 86_400_000_000).cast("int").alias("days_late"),
    )


def longest_stockout_streak(facts: DataFrame) -> DataFrame:
    """Longest run of consecutive out-of-stock calendar weeks per product.

    After de-duplication a product has one row per week, so consecutive OOS rows share
    ``week number - rank``; each such group is one streak.
    """
    oos = facts.where(F.col("OOS") == 1).select("ProductId", "Week")
    w = Window.partitionBy("ProductId").orderBy("Week")
    runs = oos.withColumn("run", _week_no() - F.row_number().over(w)).groupBy("ProductId", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("Week").alias("start")
    )
    best = F.max(F.struct(F.col("length"), F.negative(F.datediff("start", F.lit("1970-01-01").cast("date"))), F.col("start")))
    return runs.groupBy("ProductId").agg(best.alias("b"), F.count(F.lit(1)).cast("int").alias("n_streaks")).select(
        "ProductId",
        F.col("b.length").alias("streak_weeks"),
        F.col("b.start").alias("streak_start"),
        "n_streaks",
    )


def rolling_four_week_sales(facts: DataFrame) -> DataFrame:
    """Units sold over the four calendar weeks ending at each reported week."""
    day = F.datediff("Week", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("ProductId").orderBy(day).rangeBetween(-21, 0)
    return facts.select(
        "ProductId",
        "Week",
        F.sum("units_sold").over(w).alias("units_4w"),
        F.count("units_sold").over(w).cast("int").alias("n_weeks_4w"),
    )


def status_transitions(facts: DataFrame) -> DataFrame:
    """Counts moves between stock states from one reported week to the next."""
    rows = facts.where(F.col("status").isNotNull())
    w = Window.partitionBy("ProductId").orderBy("Week")
    pairs = rows.select(
        "ProductId", F.col("status").alias("from_status"), F.lead("status").over(w).alias("to_status")
    ).where(F.col("to_status").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("ProductId").alias("n_products")
    )


def latest_week_rows(facts: DataFrame) -> DataFrame:
    """Each product's row of its latest reported Week."""
    latest = F.max_by(F.struct(*facts.columns), F.col("Week")).alias("r")
    return facts.groupBy("ProductId").agg(latest).select("r.*")


def sell_through_by_product(facts: DataFrame) -> DataFrame:
    """Units sold over the history against units sold plus what is left in the latest week."""
    agg = facts.groupBy("ProductId").agg(
        F.sum("units_sold").alias("sold"),
        F.max_by("units_onhand", "Week").alias("last_onhand"),
    )
    denom = F.col("sold") + F.col("last_onhand")
    return agg.select(
        "ProductId",
        "sold",
        "last_onhand",
        F.when(F.col("last_onhand").isNotNull() & (denom != 0), F.col("sold").cast("double") / denom).alias(
            "sell_through"
        ),
    )


def latest_low_stock_products(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products whose latest reported week is a stock-out or low stock, with their title."""
    latest = latest_week_rows(facts).where(
        (F.col("OOS") == 1) | F.col("status").isin("low_stock", "out_of_stock")
    )
    titles = latest_per_product(catalog).select("ProductId", "ProductTitle")
    return latest.join(titles, "ProductId", "left").select(
        "ProductId", "Week", "units_onhand", "status", "OOS", "ProductTitle"
    )


def facts_with_catalog(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """De-duplicated stock rows joined to the latest catalog record of their product."""
    products = latest_per_product(catalog).select(
        "ProductId", "Gender", "Category", "SubCategory", "ProductType", "Usage", "ProductTitle"
    )
    return facts.join(products, "ProductId", "inner")


def weekly_category_sales(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = facts_with_catalog(facts, catalog)
    return rows.groupBy("Category", "SubCategory", "Week").agg(
        F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units_sold"),
        F.count_distinct("ProductId").alias("n_products"),
        F.count(F.when(F.col("OOS") == 1, 1)).alias("n_oos"),
    )


def stockout_rate_by_category(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    rows = facts_with_catalog(facts, catalog)
    agg = rows.groupBy("Category", "Usage").agg(
        F.count("OOS").alias("n_weeks"), F.count(F.when(F.col("OOS") == 1, 1)).alias("n_oos")
    )
    return agg.withColumn(
        "oos_rate", F.when(F.col("n_weeks") > 0, F.col("n_oos").cast("double") / F.col("n_weeks"))
    )


def top_sellers_per_category(facts: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of every ProductType.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle,
    so a very large product type sends only its local top ``k`` rows per task.
    """
    rows = facts_with_catalog(facts, catalog)
    totals = rows.groupBy("ProductId", "ProductType", "ProductTitle").agg(F.sum("units_sold").alias("total"))
    w = Window.partitionBy("ProductType").orderBy(F.col("total").desc_nulls_last(), F.col("ProductId").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("ProductType", "rank", "ProductId", "ProductTitle", "total")
    )


def sales_rollup_gender_usage(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units sold by (Gender, Usage), subtotals per Gender and a grand total, told apart by level."""
    rows = facts_with_catalog(facts, catalog)
    agg = rows.rollup("Gender", "Usage").agg(
        F.grouping_id().alias("gid"),
        F.sum("units_sold").alias("units_sold"),
        F.count_distinct("ProductId").alias("n_products"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return agg.select(level.cast("int").alias("level"), "Gender", "Usage", "units_sold", "n_products")
