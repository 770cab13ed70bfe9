"""Completions of half-typed searches and search recall, against brute force."""

import unicodedata
from collections import Counter, defaultdict

from vitrine.operators.completions import completions
from vitrine.operators.recall import overall_recall
from vitrine.operators.requests import text_queries
from vitrine.plans import queries, vectors
from vitrine.sources.tables import read_table


def _completed(asked):
    begun = defaultdict(list)
    for query, n in Counter(asked).items():
        for end in range(1, len(query)):
            begun[query[:end]].append((-n, query))
    return {(p, rank, q, -n) for p, found in begun.items() for rank, (n, q) in enumerate(sorted(found)[:3], 1)}


def test_completions_of_odd_queries(spark):
    # The queries are made up for the test: a single letter, none at all, signs beyond 16 bits, ties.
    asked = ["red shoes", "red shoes", "red", "red hat", "red bag", "re", "r", "", "é😀x", "é😀y"]
    got = completions(spark.createDataFrame([(q,) for q in [*asked, None]], "query string"))
    assert {tuple(r) for r in got.collect()} == _completed(asked)


def test_completions_of_the_log(spark, odd):
    asked = [r.query for r in text_queries(read_table(spark, odd, "search_requests")).select("query").collect()]
    assert {tuple(r) for r in queries.complete_queries(spark, odd).collect()} == _completed(asked)


def test_recall_of_the_log(spark, sf0001):
    picked, shown = defaultdict(set), defaultdict(set)
    for r in read_table(spark, sf0001, "search_clicks").where("ProductId is not null").collect():
        picked[r.request_id].add(r.ProductId)
    for r in vectors.search_image_paths(spark, sf0001).collect():
        name = r.path.rsplit("/", 1)[-1].split(".")[0]
        shown[r.request_id].add(int(name) if name.isdigit() else None)
    recalls = defaultdict(list)
    requests = read_table(spark, sf0001, "search_requests").orderBy("received_at", "text").collect()
    for request, text in {r.request_id: r.text for r in reversed(requests)}.items():
        if text is not None and len(text) <= 512 and picked[request]:
            recalls[" ".join(unicodedata.normalize("NFKC", text).lower().split())].append(len(picked[request] & shown[request]) / len(picked[request]))
    per_query = vectors.search_recall_at_3(spark, sf0001)
    got = {r.query: (r.n, r.n_found, round(r.recall, 9)) for r in per_query.collect()}
    assert got == {q: (len(x), sum(v > 0 for v in x), round(sum(x) / len(x), 9)) for q, x in recalls.items()}
    every = [v for x in recalls.values() for v in x]
    assert abs(overall_recall(per_query) - sum(every) / len(every)) < 1e-9
