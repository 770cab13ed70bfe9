"""Answers to text queries from titles and clicks, against brute force and SQL."""

import math
import re
import unicodedata
from collections import Counter

import pytest

from tests.oracle import assert_same, duck
from vitrine.operators.baskets import picked_together
from vitrine.operators.titles import search_titles
from vitrine.plans import queries


def _words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text or ""))]


def _best_titles(asked, products):
    titles = {p: words for p, t in products if (words := _words(t))}
    mean = sum(map(len, titles.values())) / len(titles)
    held_by = Counter(w for words in titles.values() for w in set(words))
    rows = set()
    for query in asked:
        scores = Counter()
        for w in set(_words(query)):
            for p, words in titles.items():
                if f := words.count(w):
                    rarity = math.log(1 + (len(titles) - held_by[w] + 0.5) / (held_by[w] + 0.5))
                    scores[p] += rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        best = sorted((-round(s, 6), p) for p, s in scores.items())[:3]
        rows |= {(query, rank, p, -s) for rank, (s, p) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("blocks", [{}, {"query_block": 2, "title_block": 3}])
def test_title_search_equals_brute_force(spark, blocks):
    products = [(p, t) for p, t in enumerate(["Puma red shoes", "PUMA Red shoes shoes", "red-hat", None, "!!", "Café №5 dress", "blue shoes", "blue shoes", "ｐｕｍａ cap"])]
    asked = ["red shoes", "shoes red shoes", "puma", "café", "nothing", "blue", "5", "№5 dress"]
    got = search_titles(spark.createDataFrame([(q,) for q in [*asked, "blue"]], "query string"), spark.createDataFrame(products, "ProductId long, ProductTitle string"), **blocks)
    assert {tuple(r) for r in got.collect()} == _best_titles(asked, products)


def test_title_blocks_meet_in_tasks_of_their_own(spark):
    products = [(i, f"red shoe w{i % 17} x{i}") for i in range(100)]
    asked = [f"w{i} shoe" for i in range(20)] + ["nothing"]
    titles = spark.createDataFrame(products, "ProductId long, ProductTitle string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = search_titles(spark.createDataFrame([(q,) for q in asked], "query string"), titles, query_block=3, title_block=20).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in got} == _best_titles(asked, products)


def test_title_search_without_titles_or_queries(spark):
    none = spark.createDataFrame([], "query string")
    products = spark.createDataFrame([(1, None)], "ProductId long, ProductTitle string")
    assert search_titles(spark.createDataFrame([("a",)], "query string"), products).count() == 0
    assert search_titles(none, spark.createDataFrame([(1, "a")], "ProductId long, ProductTitle string")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_products_clicked_together_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(queries.products_clicked_together(spark, tables), duck(tables), queries.PRODUCTS_CLICKED_TOGETHER_SQL)


def test_long_sessions_are_split_but_count_whole(spark):
    baskets = [(1, p) for p in range(40)] + [(2, p) for p in range(0, 40, 3)] + [(3, 1), (3, 2), (4, 99)]
    df = spark.createDataFrame(baskets, "session_id long, ProductId long")
    whole, split = ({tuple(r) for r in picked_together(df, part=part).collect()} for part in (100, 7))
    assert whole == split and len(whole) == 120
    assert (1, 1, 2, 2, 1.0) in whole and (3, 1, 0, 2, 1.0) in whole
