"""Word search over product titles with BM25 scores.

Titles are dealt by product into blocks of bounded size, and each block keeps an inverted
index of its own titles. Every query meets every block, where its words' postings give
complete scores, and only the block's best hits leave it. So a word that stands in most
titles is split over all blocks, and no (query, title) pair becomes a row unless it is a
hit of its block. Queries with the same words are answered once.
"""

from __future__ import annotations

import math
import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vitrine.storage import checkpointed

WORD = re.compile(r"[^\W_]+")
# How fast repeated words stop counting, and how much long titles are held back.
K1, B = 1.2, 0.75


@pandas_udf(T.ArrayType(T.StringType()))
def title_words(texts: pd.Series) -> pd.Series:
    """Runs of letters and digits after NFKC, in lower case; none for null."""
    return texts.map(lambda t: [] if t is None else [w.lower() for w in WORD.findall(unicodedata.normalize("NFKC", t))])


def _postings(titles: pd.DataFrame, mean_words: float) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each word, the titles that hold it and its weight in each of them."""
    lengths = titles["words"].map(len).to_numpy()
    codes, vocabulary = pd.factorize(np.concatenate(titles["words"].to_numpy()))
    title = np.repeat(np.arange(len(titles)), lengths)
    pairs, times = np.unique(codes.astype(np.int64) * len(titles) + title, return_counts=True)
    word, title = pairs // len(titles), pairs % len(titles)
    weight = (K1 + 1) * times / (times + K1 * (1 - B + B * lengths[title] / mean_words))
    cuts = np.searchsorted(word, np.arange(1, len(vocabulary)))
    return dict(zip(vocabulary, zip(np.split(title, cuts), np.split(weight, cuts), strict=True), strict=True))


def _best_titles(queries: pd.DataFrame, titles: pd.DataFrame, mean_words: float, k: int) -> pd.DataFrame:
    titles = titles.sort_values("ProductId")
    products, postings = titles["ProductId"].to_numpy(), _postings(titles, mean_words)
    scores, found = np.zeros(len(titles)), []
    for terms, words, rarity in zip(queries["terms"], queries["words"], queries["rarity"], strict=True):
        known = [(postings[w], r) for w, r in zip(words, rarity, strict=True) if w in postings]
        if not known:
            continue
        for (title, weight), r in known:
            scores[title] += r * weight
        hits = np.unique(np.concatenate([title for (title, _), _ in known]))
        s = np.round(scores[hits], 6)
        scores[hits] = 0
        if len(s) > k:
            # Titles lie in the order of product ids, so a stable sort leaves ties to the smaller id.
            enough = s >= np.partition(s, -k)[-k]
            hits, s = hits[enough], s[enough]
        best = np.argsort(-s, kind="stable")[:k]
        found += [(terms, p, x) for p, x in zip(products[hits[best]].tolist(), s[best].tolist(), strict=True)]
    return pd.DataFrame(found, columns=["terms", "ProductId", "score"])


def search_titles(queries: DataFrame, products: DataFrame, k: int = 3, query_block: int = 5_000, title_block: int = 50_000) -> DataFrame:
    """(query, hit_rank, ProductId, score): the ``k`` products whose titles fit each distinct query best.

    Scores are BM25 over the distinct words of the query, rounded to 6 places; ties go to the
    smaller ProductId. ``products`` has one row a product; a title without words
    counts nowhere. Queries that share no word with any title have no rows.
    """
    titles = checkpointed(products.select("ProductId", title_words("ProductTitle").alias("words")).where(F.size("words") > 0))
    n, mean_words = titles.select(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    held_by = F.col("count")
    rarity = F.log1p((n - held_by + 0.5) / (held_by + 0.5)).alias("rarity")
    seen = titles.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().select("word", rarity)

    asked = queries.select("query").distinct().withColumn("words", F.sort_array(F.array_distinct(title_words("query"))))
    asked = checkpointed(asked.select("query", F.concat_ws(" ", "words").alias("terms"), "words"))
    words = asked.select("terms", "words").distinct().select("terms", F.explode("words").alias("word")).join(seen, "word")
    weighted = words.groupBy("terms").agg(F.sort_array(F.collect_list(F.struct("word", "rarity"))).alias("w"))
    weighted = weighted.select("terms", F.col("w.word").alias("words"), F.col("w.rarity").alias("rarity"))

    query_blocks, title_blocks = (max(1, math.ceil(c / size)) for c, size in ((asked.count(), query_block), (n, title_block)))

    def dealt(df: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both block numbers have one type: Spark sends other types to other tasks, where the two sides never meet.
        block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(weighted, "terms", "query_block", query_blocks, "title_block", title_blocks)
    right = dealt(titles, "ProductId", "title_block", title_blocks, "query_block", query_blocks)
    none = pd.DataFrame([], columns=["terms", "ProductId", "score"])
    hits = (
        left.groupBy("query_block", "title_block")
        .cogroup(right.groupBy("query_block", "title_block"))
        .applyInPandas(
            lambda q, t: _best_titles(q, t, mean_words, k) if len(q) and len(t) else none, "terms string, ProductId long, score double"
        )
    )
    w = Window.partitionBy("terms").orderBy(F.desc("score"), "ProductId")
    best = hits.withColumn("hit_rank", F.row_number().over(w)).where(F.col("hit_rank") <= k)
    return asked.join(best, "terms").select("query", "hit_rank", "ProductId", "score")
