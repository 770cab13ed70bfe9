"""Joins of many rows with a lookup table when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, by: str, parts: int | None = None) -> DataFrame:
    """Left join of ``rows`` with ``table`` on ``key``, in which no key takes more than its share of a task.

    A key with more than an eighth of a task's share of all rows is dealt over several tasks by
    the column ``by``, and its table rows are copied to each of them. At most ``8 * parts`` keys
    can be that frequent, so their list is small at every size. ``rows`` are read twice and
    should be a stored table. ``parts`` defaults to the session's shuffle partitions.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    share = max(1, rows.count() // (8 * parts))
    copies = F.broadcast(counts.where(F.col("count") > share).select(key, F.ceil(F.col("count") / share).alias("copies")))
    # A null key meets nothing, wherever it goes.
    dealt = rows.join(copies, key, "left").withColumn(
        SALT, F.pmod(F.xxhash64(by), F.when(F.col(key).isNull(), parts).otherwise(F.coalesce("copies", F.lit(1))))
    )
    copied = table.join(copies, key, "left").withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("copies", F.lit(1)) - 1)))
    return dealt.drop("copies").join(copied.drop("copies"), [key, SALT], "left").drop(SALT)
