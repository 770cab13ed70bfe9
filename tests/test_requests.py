"""Request analytics that need Unicode normalisation or sketches, against pandas."""

import os
import unicodedata

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from vitrine.plans import requests as jobs


def first_rows(tables_dir):
    df = pq.read_table(os.path.join(tables_dir, "search_requests.parquet")).to_pandas()
    # Earliest arrival, then smallest text (nulls first), then the remaining columns.
    df["_t"] = df.text.map(lambda t: None if t is None else t.encode("utf-8"))
    df = df.sort_values(["request_id", "received_at", "_t", "client_id", "session_id", "channel", "ts"],
                        kind="stable", na_position="first")
    return df.drop_duplicates("request_id").drop(columns=["_t"])


def norm(t):
    return " ".join(unicodedata.normalize("NFKC", t).lower().split())


def text_queries(tables_dir):
    df = first_rows(tables_dir)
    df = df[df.text.notna() & (df.text.str.len() <= 512)].copy()
    df["query"] = df.text.map(norm)
    return df[df["query"] != ""]


def test_top_query_texts(spark, odd):
    q = text_queries(odd)
    agg = q.groupby("query").agg(n=("request_id", "size"), n_sessions=("session_id", "nunique"), n_clients=("client_id", "nunique"))
    agg = agg.reset_index()
    agg["key"] = agg["query"].map(lambda s: s.encode("utf-8"))
    want = agg.sort_values(["n", "key"], ascending=[False, True]).head(100)
    got = jobs.top_query_texts(spark, odd).toPandas().sort_values("rank")
    assert list(got["query"]) == list(want["query"])
    assert list(got.n) == list(want.n) and list(got.n_sessions) == list(want.n_sessions)
    assert list(got["rank"]) == list(range(1, len(want) + 1))


def test_approx_distinct_within_tolerance(spark, sf001):
    q = text_queries(sf001)
    q["day"] = q.ts.dt.date
    want = q.groupby("day").agg(n=("query", "nunique"), r=("request_id", "size"))
    got = jobs.approx_distinct_query_texts(spark, sf001).toPandas().set_index("day")
    assert set(got.index) == set(want.index)
    for d, row in want.iterrows():
        assert abs(got.loc[d, "n_distinct"] - row.n) <= 0.05 * row.n
        assert got.loc[d, "n_requests"] == row.r


def test_heavy_queries_bounds(spark, sf001):
    q = text_queries(sf001)
    n = len(q)
    counts = q["query"].value_counts()
    got = jobs.approx_heavy_query_texts(spark, sf001).toPandas().set_index("query").est_count
    assert set(counts[counts >= 0.001 * n].index) <= set(got.index)
    assert not set(counts[counts < 0.0009 * n].index) & set(got.index)
    assert all(abs(got[k] - counts[k]) <= 0.0001 * n for k in got.index)


def test_length_quantiles_rank_error(spark, sf001):
    df = first_rows(sf001)
    df = df[df.text.notna()]
    got = jobs.approx_request_length_quantiles(spark, sf001).toPandas()
    for _, r in got.iterrows():
        grp = df[df.channel.isna()] if r.channel is None else df[df.channel == r.channel]
        lens = np.sort(grp.text.str.len().to_numpy())
        assert r.n == len(lens)
        for target, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(lens, v, "left") / len(lens)
            hi = np.searchsorted(lens, v, "right") / len(lens)
            assert lo - 0.01 <= target <= hi + 0.01


def test_search_sessions(spark, odd):
    df = first_rows(odd)
    df["q"] = [norm(t) if isinstance(t, str) and len(t) <= 512 else None for t in df.text]
    df.loc[df.q == "", "q"] = None
    want = df.groupby("session_id", dropna=False).agg(
        n=("request_id", "size"), n_queries=("q", "nunique"),
        used_image=("text", lambda s: bool((s.str.len() > 512).any())),
    )
    got = jobs.search_sessions(spark, odd).toPandas().set_index("session_id")
    assert len(got) == len(want)
    for sid, row in want.iterrows():
        g = got.loc[sid]
        assert (g.n, g.n_queries, bool(g.used_image)) == (row.n, row.n_queries, row.used_image)
