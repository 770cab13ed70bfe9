"""Training transcripts from a log that saves a conversation again after every turn.

Such a log holds each conversation many times, as snapshots of growing length. A
running hash over the first k turns identifies every prefix; a conversation whose own
hash is a proper prefix of another one is a snapshot and is dropped, and of equal
conversations one stays. Turns and their texts are only gathered for what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies, text) for conversations that are no prefix of a longer one.

    Of equal conversations the one with the smallest id stays, and ``n_copies`` counts
    them. ``text`` is ``<|role|>``, a newline, the turn's text and a newline for each
    turn in order. A repeated row of a turn counts once; different rows with the same
    turn number follow each other by their content. A null turn number comes first, a
    null role reads ``unknown``, a null text is empty. Rows without a conversation id
    belong to no conversation and are left out. Other columns are ignored.
    """
    rows = turns.select(
        F.col("conv_id").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).where("conv_id is not null")
    rows = rows.withColumns({"h": F.xxhash64("role", "text"), "g": F.xxhash64("text", F.lit(1), "role")})

    so_far = Window.partitionBy("conv_id").orderBy("turn", "h", "g")
    numbered = rows.groupBy("conv_id", "turn", "h", "g").agg(F.count(F.lit(1))).withColumn("k", F.row_number().over(so_far))
    running = so_far.rowsBetween(Window.unboundedPreceding, 0)
    prefixes = numbered.select(
        "conv_id",
        "k",
        F.bit_xor(F.xxhash64("k", "h", "g")).over(running).alias("p"),
        F.bit_xor(F.xxhash64("g", "k", "h")).over(running).alias("q"),
        (F.lead("k").over(so_far).isNull()).alias("whole"),
    )
    whole = prefixes.where("whole").groupBy("k", "p", "q").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    partial = prefixes.where("not whole").select("k", "p", "q").distinct()
    kept = whole.join(partial, ["k", "p", "q"], "left_anti").select("conv_id", F.col("k").cast("long").alias("n_turns"), "n_copies")

    texts = rows.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies")
    in_order = F.array_sort(F.collect_set(F.struct("turn", "h", "g", "role", "text")))
    rendered = F.transform(in_order, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n")))
    return texts.agg(F.array_join(rendered, "").alias("text"))
