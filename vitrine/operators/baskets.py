"""Products that shoppers pick in the same session.

Products with exactly the same sessions are alike to every other product, so they are
compared as one. The products of a long session are dealt into parts, and each two
parts meet in a group of their own; counts of pairs combine before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.storage import checkpointed

#: A session's products meet in parts of about this many.
PART = 100


def session_products(clicks: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct (session_id, ProductId) of clicks whose request is in the log; null ids are left out."""
    picked = clicks.where(F.col("ProductId").isNotNull()).select("request_id", "ProductId").distinct()
    sessions = requests.where(F.col("session_id").isNotNull()).select("request_id", "session_id").distinct()
    return picked.join(sessions, "request_id").select("session_id", "ProductId").distinct()


def _pairs(baskets: DataFrame, part: int) -> DataFrame:
    """(a, b, n_both) of all a < b that share a session, from (session_id, item)."""
    parts = F.ceil(F.col("count") / part)
    dealt = baskets.join(baskets.groupBy("session_id").count(), "session_id").select(
        "session_id", "item", F.pmod(F.xxhash64("item"), parts).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    )
    met = dealt.groupBy("session_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.struct("item", "own")).alias("items")
    )

    def partners(x: Column) -> Column:
        later = F.filter("items", lambda y: (y["item"] > x["item"]) & ((F.col("low") == F.col("high")) | (y["own"] != x["own"])))
        return F.transform(later, lambda y: F.struct(x["item"].alias("a"), y["item"].alias("b")))

    pairs = met.select(F.inline(F.flatten(F.transform("items", partners))))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both"))


def picked_together(baskets: DataFrame, k: int = 3, part: int = PART) -> DataFrame:
    """(ProductId, hit_rank, other, n_both, similarity): the ``k`` products that share sessions with each one most.

    ``baskets`` has distinct (session_id, ProductId). Similarity is the share of sessions with
    at least one of the two that hold both; ties go to the larger ``n_both``, then to the smaller
    ``other``. Products that share no session have no rows. Every session counts whole.
    """
    baskets = checkpointed(baskets)
    # Equal sets of sessions have equal numbers and equal combined hashes.
    sets = baskets.groupBy("ProductId").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("session_id")).alias("x"), F.bit_xor(F.xxhash64("session_id", F.lit(1))).alias("y")
    )
    firsts = F.row_number().over(Window.partitionBy("n", "x", "y").orderBy("ProductId"))
    # One more than asked for, as a product isn't its own neighbour.
    alike = sets.withColumn("r", firsts).where(F.col("r") <= k + 1).groupBy("n", "x", "y").agg(F.sort_array(F.collect_list("ProductId")).alias("alike"))
    alike = checkpointed(alike.withColumn("item", F.col("alike")[0]))
    items = alike.select("item", "n", "alike")

    pairs = _pairs(baskets.withColumnRenamed("ProductId", "item").join(items.select("item"), "item"), part)
    both_ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "n_both"))
    sized = both_ways.join(items.select(F.col("item").alias("a"), F.col("n").alias("n_a")), "a").join(
        items.select(F.col("item").alias("b"), F.col("n").alias("n_b"), "alike"), "b"
    )
    similarity = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), F.desc("n_both"), "other")
    near = (
        sized.select("a", "n_both", similarity.alias("similarity"), F.explode("alike").alias("other"))
        .withColumn("r", F.row_number().over(best))
        .where(F.col("r") <= k)
        .groupBy(F.col("a").alias("item"))
        .agg(F.sort_array(F.collect_list(F.struct("r", "other", "n_both", "similarity"))).alias("near"))
    )
    same = F.filter("alike", lambda p: p != F.col("ProductId"))
    hits = F.concat(
        F.transform(same, lambda p: F.struct(p.alias("other"), F.col("n").alias("n_both"), F.lit(1.0).alias("similarity"))),
        F.coalesce(F.transform("near", lambda h: F.struct(h["other"].alias("other"), h["n_both"].alias("n_both"), h["similarity"].alias("similarity"))), F.array()),
    )
    listed = sets.join(alike, ["n", "x", "y"]).join(near, "item", "left").select("ProductId", F.posexplode(F.slice(hits, 1, k)).alias("r", "hit"))
    return listed.select("ProductId", (F.col("r") + 1).alias("hit_rank"), "hit.other", "hit.n_both", "hit.similarity")
