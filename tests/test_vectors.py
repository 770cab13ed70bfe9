"""Nearest-neighbour kernels against a NumPy brute force, on small rows built here."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.operators import vectors as ops


def brute_top_k(qs, items, k, exclude_self=False):
    out = {}
    for qid, qv in qs:
        scored = []
        for hid, hv in items:
            if exclude_self and hid == qid:
                continue
            a, b = np.asarray(qv, float), np.asarray(hv, float)
            na, nb = np.linalg.norm(a), np.linalg.norm(b)
            s = 0.0 if na == 0 or nb == 0 else round(float(a @ b / (na * nb)), 12)
            scored.append((-s, hid))
        scored.sort()
        out[qid] = [(h, -s) for s, h in scored[:k]]
    return out


def run_top_k(spark, qs, items, k, exclude_self=False, **kw):
    q = spark.createDataFrame(qs, "qid string, vec array<float>")
    i = spark.createDataFrame(items, "hid string, vec array<float>")
    rows = ops.exact_top_k(q, i, k, exclude_self=exclude_self, **kw).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.qid, r.hit_rank)):
        got.setdefault(r.qid, []).append((r.hid, r.score))
    return got


def assert_hits_equal(got, want):
    assert set(got) == {q for q, v in want.items() if v}
    for q, hits in want.items():
        if not hits:
            continue
        assert [h for h, _ in got[q]] == [h for h, _ in hits], q
        assert np.allclose([s for _, s in got[q]], [s for _, s in hits], atol=1e-9)


@pytest.mark.parametrize("blocks", [{}, {"q_block": 7, "i_block": 9}])
def test_blocks_meet_in_tasks_of_their_own(spark, blocks):
    rng = np.random.default_rng(0)
    items = [(f"i{i}", [float(x) for x in rng.integers(-3, 4, 4)]) for i in range(40)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = run_top_k(spark, items[:25], items, 3, **blocks)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_hits_equal(got, brute_top_k(items[:25], items, 3))


def test_ties_zero_vectors_and_scaling(spark):
    items = [
        ("b", [1.0, 0.0]), ("a", [2.0, 0.0]),  # same direction: tie broken by id
        ("z", [0.0, 0.0]),                      # zero vector scores 0
        ("c", [0.0, 3.0]), ("d", [1.0, 1.0]),
    ]
    qs = [("q1", [5.0, 0.0]), ("q0", [0.0, 0.0])]
    got = run_top_k(spark, qs, items, 3)
    assert got["q1"][0][0] == "a" and got["q1"][1][0] == "b"
    # A zero query scores 0 everywhere, so the smallest ids win.
    assert [h for h, _ in got["q0"]] == ["a", "b", "c"]
    assert_hits_equal(got, brute_top_k(qs, items, 3))


def test_blocked_plan_matches_single_block(spark):
    rng = np.random.default_rng(3)
    items = [(f"p{i:03d}", rng.normal(size=8).round(2).tolist()) for i in range(60)]
    qs = [(f"q{i:02d}", rng.normal(size=8).round(2).tolist()) for i in range(25)]
    want = brute_top_k(qs, items, 3)
    # Tiny blocks force many (query block, item block) groups; by default there is one.
    assert_hits_equal(run_top_k(spark, qs, items, 3, q_block=4, i_block=7), want)
    assert_hits_equal(run_top_k(spark, qs, items, 3), want)


def test_self_exclusion_keeps_identical_vectors_of_other_ids(spark):
    items = [("a", [1.0, 2.0]), ("b", [1.0, 2.0]), ("c", [2.0, 1.0])]
    for i_block in (9, 65536):
        got = run_top_k(spark, items, items, 2, exclude_self=True, i_block=i_block)
        assert got["a"][0] == ("b", pytest.approx(1.0))
        assert all(h != q for q, hits in got.items() for h, _ in hits)


def test_many_ties_beyond_k_resolve_by_id(spark):
    # Forty identical vectors: every score ties, so the smallest ids must win.
    items = [(f"p{i:02d}", [1.0, 1.0]) for i in range(40)]
    for i_block in (9, 65536):
        got = run_top_k(spark, [("q", [2.0, 2.0])], items, 3, i_block=i_block)
        assert [h for h, _ in got["q"]] == ["p00", "p01", "p02"]


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=2, max_size=12),
    st.integers(1, 4),
)
def test_property_top_k_matches_brute_force(spark, vecs, k):
    items = [(f"i{j:02d}", [float(x) for x in v]) for j, v in enumerate(vecs)]
    qs = [(f"q{j}", [float(x) for x in v]) for j, v in enumerate(vecs[:3])]
    want = brute_top_k(qs, items, k)
    # Integer vectors make exact ties common, so many blocks and one are held to the brute force.
    for plan in ({"q_block": 2, "i_block": 3}, {}):
        got = run_top_k(spark, qs, items, k, **plan)
        for q in want:
            assert [round(s, 9) for _, s in got[q]] == [round(s, 9) for _, s in want[q]]
            assert [h for h, _ in got[q]] == [h for h, _ in want[q]]


def test_top_k_is_prefix_of_top_k_plus_one(spark):
    rng = np.random.default_rng(5)
    items = [(f"p{i:02d}", rng.normal(size=4).tolist()) for i in range(30)]
    qs = items[:5]
    k3 = run_top_k(spark, qs, items, 3)
    k4 = run_top_k(spark, qs, items, 4)
    for q in k3:
        assert k4[q][:3] == k3[q]


def test_connected_components_transitive(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("d", "c")], "src string, dst string")
    comps = {r.node: r.component for r in ops.connected_components(edges).collect()}
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_connected_components_follow_a_long_chain_to_its_end(spark):
    chain = spark.range(130).selectExpr("id as src", "id + 1 as dst")
    odd = spark.createDataFrame([(500, 500), (700, None), (None, 701)], "src long, dst long")
    comps = {r.node: r.component for r in ops.connected_components(chain.unionByName(odd)).collect()}
    assert comps == {**{i: 0 for i in range(131)}, 500: 500}


def numpy_kmeans(ids, x, k, rounds=50):
    order = np.argsort(ids)
    c = x[order[:k]].copy()
    assign = None
    for _ in range(rounds):
        d = ((x[:, None, :] - c[None]) ** 2).sum(2)
        new = d.argmin(1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for j in range(k):
            if (assign == j).any():
                c[j] = x[assign == j].mean(0)
    return assign


def test_kmeans_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(m, 0.3, size=(15, 3)) for m in (0, 3, 6)]).round(3)
    ids = np.array([f"v{i:03d}" for i in range(len(x))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "id string, vec array<double>")
    got = {r.id: r.cluster for r in ops.kmeans(df, 4).collect()}
    want = numpy_kmeans(ids, x, 4)
    assert [got[i] for i in ids] == list(want)


def test_stored_index_picks_latest_and_drops_bad_vectors(spark):
    # Made-up stored vectors for the test.
    rows = [
        ("/p/1.jpg", [1.0] * 64, "clip-vit-b32-d64", "2025-01-01 00:00:00"),
        ("/p/1.jpg", [2.0] * 64, "clip-vit-b32-d64", "2025-02-01 00:00:00"),
        ("/p/2.jpg", [1.0] * 63, "clip-vit-b32-d64", "2025-01-01 00:00:00"),
        ("/p/3.jpg", [float("nan")] + [1.0] * 63, "clip-vit-b32-d64", "2025-01-01 00:00:00"),
        ("/p/4.jpg", [0.0] * 64, "clip-vit-b32-d64", "2025-01-01 00:00:00"),
        ("/p/5.jpg", [1.0] * 64, "clip-vit-b32-d64-v0", "2025-01-01 00:00:00"),
        ("/p/6.jpg", None, "clip-vit-b32-d64", "2025-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "Path string, embeddings array<float>, encoder_id string, computed_at string").withColumn(
        "computed_at", F.to_timestamp("computed_at")
    )
    idx = {r.Path: r.embedding[0] for r in ops.stored_index(df).collect()}
    assert idx == {"/p/1.jpg": 2.0, "/p/4.jpg": 0.0}
    reasons = {(r.Path, r.reason) for r in ops.validate_stored_embeddings(df).collect()}
    assert ("/p/2.jpg", "wrong_dim") in reasons and ("/p/3.jpg", "non_finite") in reasons
    assert ("/p/4.jpg", "zero_vector") in reasons and ("/p/5.jpg", "other_encoder") in reasons
    assert ("/p/6.jpg", "null_vector") in reasons and ("/p/1.jpg", None) in reasons


def test_approx_similar_images_recall(spark, sf001):
    from vitrine.plans import vectors as jobs

    exact = jobs.similar_images_top3(spark, sf001).toPandas()
    approx = jobs.approx_similar_images(spark, sf001).toPandas()
    ex = exact.groupby("Path").neighbour.apply(set)
    ap = approx.groupby("Path").neighbour.apply(set)
    recall = np.mean([len(ex[p] & ap.get(p, set())) / len(ex[p]) for p in ex.index])
    assert recall >= 0.9
    assert set(ap.index) == set(ex.index)


def test_near_duplicate_groups_match_union_find(spark, sf001):
    from vitrine.plans import vectors as jobs

    pairs = jobs.near_duplicate_images(spark, sf001).toPandas()
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in zip(pairs.path_a, pairs.path_b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {p: find(p) for p in parent}
    got = jobs.near_duplicate_image_groups(spark, sf001).toPandas()
    assert dict(zip(got.Path, got.group_id)) == want
    sizes = pd.Series(want).value_counts()
    assert all(got.group_size == got.group_id.map(sizes))


def test_groups_from_forests_match_pairs_on_dense_blocks(spark):
    # Twelve copies of one vector, a chain a~b~c, and a loner; tiny blocks split every group.
    rows = [(f"dup{i:02d}", [1.0, 0.0, 0.0]) for i in range(12)]
    rows += [("a", [0.0, 1.0, 0.0]), ("b", [0.0, 1.0, 0.12]), ("c", [0.0, 1.0, 0.24]), ("z", [0.0, 0.0, 1.0])]
    df = spark.createDataFrame(rows, "Path string, embedding array<float>")
    got = {r.Path: (r.group_id, r.group_size) for r in ops.near_duplicate_image_groups(df, 0.99, block=3).collect()}
    assert {p: g for p, g in got.items()} == {
        **{f"dup{i:02d}": ("dup00", 12) for i in range(12)},
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3),
    }


def test_nan_vectors_excluded_and_dimension_mismatch_fails(spark):
    items = [("a", [1.0, 0.0]), ("n", [float("nan"), 1.0]), ("z", None)]
    got = run_top_k(spark, [("q", [1.0, 0.1])], items, 3)
    assert [h for h, _ in got["q"]] == ["a"]
    for i_block in (9, 65536):
        with pytest.raises(Exception, match="length mismatch"):
            run_top_k(spark, [("q", [1.0, 0.0, 0.0])], [("a", [1.0, 0.0])], 1, i_block=i_block)


def test_large_blocks_are_scored_in_chunks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    ids = [f"p{i:03d}" for i in range(50)]
    q = pd.DataFrame({"qid": ids, "vec": list(rng.normal(size=(50, 4)))})
    h = q.rename(columns={"qid": "hid"})
    kernels = [ops._top_k_kernel(3, True), ops._threshold_kernel(0.9, True), ops._forest_kernel(0.9)]
    whole = [kernel(q, h) for kernel in kernels]
    monkeypatch.setattr(ops, "_CHUNK_ENTRIES", 120)
    top, pairs, _ = (kernel(q, h) for kernel in kernels)
    assert top.values.tolist() == whole[0].values.tolist()
    assert pairs.values.tolist() == whole[1].values.tolist()

    def groups(links):
        rows = spark.createDataFrame([(a, b) for a, b in zip(links.qid, links.hid)], "src string, dst string")
        return sorted(tuple(r) for r in ops.connected_components(rows).collect())

    assert groups(kernels[2](q, h)) == groups(whole[2])


def test_hits_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(17)
    items = [(f"p{i:03d}", rng.normal(size=6).tolist()) for i in range(80)]
    qs = [(f"q{i:02d}", rng.normal(size=6).tolist()) for i in range(20)]
    q = spark.createDataFrame(qs, "qid string, vec array<float>")
    i = spark.createDataFrame(items, "hid string, vec array<float>")
    base = sorted(tuple(r) for r in ops.exact_top_k(q, i, 3).collect())
    for i_block in (9, 65536):
        shuffled = sorted(
            tuple(r) for r in ops.exact_top_k(q.repartition(7), i.repartition(5).orderBy(F.rand(3)), 3,
                                               q_block=6, i_block=i_block).collect()
        )
        assert shuffled == base


def test_top_hits_of_large_blocks_are_ranked_from_few_full_scores(monkeypatch):
    """Vectors made up for the test: crowds, copies and zeros, so that some queries have many equal hits."""
    rng = np.random.default_rng(11)
    m = rng.normal(size=(30, 16))[rng.integers(30, size=4000)] + 0.3 * rng.normal(size=(4000, 16))
    m[::7], m[::501] = m[3], 0
    ids = np.array([f"{i:04}" for i in range(4000)], dtype=object)
    rows = rng.permutation(4000)[:300]
    q = pd.DataFrame({"qid": ids[rows], "vec": [*m[rows]]})
    h = pd.DataFrame({"hid": ids, "vec": [*m]})
    ranked, pick = [], ops._select_top_k
    monkeypatch.setattr(ops, "_select_top_k", lambda s, hids, k: ranked.append(len(s)) or pick(s, hids, k))
    got = ops._top_k_kernel(3, True)(q, h)
    unit = m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-300)
    scores = np.round(unit[rows] @ unit.T, 12)
    scores[np.arange(300), rows] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert {*zip(got.qid, got.hid)} == {(ids[r], ids[c]) for r, cs in zip(rows, best) for c in cs}
    assert sum(ranked) < 100
