"""Vector operators: stored-index validation, exact and approximate nearest neighbours,
near-duplicate detection, connected components and k-means.

Exact search compares every query with every image, so its cost is
O(queries x images x dim) whatever the plan. The plan below keeps that work in dense
NumPy products over bounded blocks. Queries are hashed into query blocks and images
into image blocks; every query row is copied once per image block, and every image
row once per query block. Rows meet in ``cogroup(...).applyInPandas`` groups keyed by
(query block, image block), so no group holds more than ``q_block`` queries and
``i_block`` images however the data is skewed. Each group emits only its local top
``k`` per query (or only the pairs above a threshold), and a final per-query
``row_number`` picks the global top ``k`` from at most ``k x image blocks`` candidates.
No pair is ever materialised as a row unless it is part of the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.columns import all_finite, all_zero, image_name, product_id_from_name
from vitrine.operators.graph import connected_components
from vitrine.storage import checkpointed

CURRENT_ENCODER = "clip-vit-b32-d64"
STORED_DIM = 64

HITS = T.StructType(
    [
        T.StructField("qid", T.StringType()),
        T.StructField("hid", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


# Stored vectors ---------------------------------------------------------------------------

def embedding_reason(vec: Column, encoder_id: Column, dim: int = STORED_DIM, current: str = CURRENT_ENCODER) -> Column:
    """First failed check of a stored vector, or null when it is usable."""
    return (
        F.when(vec.isNull(), "null_vector")
        .when(F.size(vec) != dim, "wrong_dim")
        .when(~all_finite(vec), "non_finite")
        .when(encoder_id.isNull() | (encoder_id != current), "other_encoder")
        .when(all_zero(vec), "zero_vector")
    )


def validate_stored_embeddings(stored: DataFrame) -> DataFrame:
    reason = embedding_reason(F.col("embeddings"), F.col("encoder_id"))
    return stored.select("Path", "computed_at", "encoder_id", reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull()
    ).select("Path", "computed_at", "encoder_id", "valid", "reason")


def index_encoder_check(stored: DataFrame, current: str = CURRENT_ENCODER) -> DataFrame:
    return stored.groupBy("encoder_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Path").alias("n_paths"),
        F.sort_array(F.collect_set(F.size("embeddings")).alias("d")).alias("dims"),
    ).select(
        "encoder_id",
        "n_rows",
        "n_paths",
        F.filter("dims", lambda d: d >= 0).alias("dims"),
        F.coalesce(F.col("encoder_id") == current, F.lit(False)).alias("current"),
    )


def stored_index(stored: DataFrame, current: str = CURRENT_ENCODER, dim: int = STORED_DIM) -> DataFrame:
    """Usable stored vectors: current encoder, latest computation per Path, finite and ``dim`` long.

    The latest row is picked before the vector checks, so a Path whose newest vector
    is broken is left out rather than falling back to an older one.
    """
    cur = stored.where(F.col("encoder_id") == current)
    latest = cur.groupBy("Path").agg(F.max_by(F.struct("embeddings"), "computed_at").alias("r")).select(
        "Path", F.col("r.embeddings").alias("embedding")
    )
    v = F.col("embedding")
    return latest.where(v.isNotNull() & (F.size(v) == dim) & all_finite(v))


# Blocked exact kernel ---------------------------------------------------------------------

def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _unit(m: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(m, axis=1, keepdims=True) if m.size else np.zeros((m.shape[0], 1))
    with np.errstate(invalid="ignore", divide="ignore"):
        u = np.where(n > 0, m / np.where(n > 0, n, 1.0), 0.0)
    return u


def usable_vectors(df: DataFrame) -> DataFrame:
    """Rows whose ``vec`` is present and finite; others cannot be scored and are left out."""
    return df.where(F.col("vec").isNotNull() & all_finite(F.col("vec")))


def _tie_safe(s: np.ndarray) -> np.ndarray:
    """Rounds scores to 12 decimals so that mathematically equal cosines compare equal
    (and fall back to the id order) whatever the floating-point summation order."""
    return np.round(s, 12)


# Score-matrix entries computed at once per Python worker (bounds its memory).
_CHUNK_ENTRIES = 4_000_000
# Up to so many items are all scored in full.
_ALL_IN_FULL = 2048


def _sides(q: pd.DataFrame, h: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Query ids and their unit vectors, item ids in order and theirs."""
    hids = h["hid"].to_numpy(dtype=object)
    order = np.argsort(hids, kind="stable")
    hids, hm = hids[order], _unit(_matrix(h["vec"]))[order]
    qids, qm = q["qid"].to_numpy(dtype=object), _unit(_matrix(q["vec"]))
    if qm.shape[1] != hm.shape[1]:
        raise ValueError(f"vector length mismatch: queries {qm.shape[1]}, index {hm.shape[1]}")
    return qids, qm, hids, hm


def _scores(q: pd.DataFrame, h: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, item ids in order, their scores) for a bounded number of queries at a time."""
    qids, qm, hids, hm = _sides(q, h)
    step = max(1, _CHUNK_ENTRIES // len(hids))
    for lo in range(0, len(qids), step):
        yield qids[lo : lo + step], hids, _tie_safe(qm[lo : lo + step] @ hm.T)


def _same(qids: np.ndarray, hids: np.ndarray) -> np.ndarray:
    """Where query and item ids are equal, compared as numbers instead of texts."""
    codes, _ = pd.factorize(np.concatenate([qids, hids]))
    return codes[: len(qids), None] == codes[None, len(qids) :]


def _best(qids: np.ndarray, qm: np.ndarray, least: np.ndarray, hids: np.ndarray, hm: np.ndarray, rough: np.ndarray, k: int, exclude_self: bool):
    """(row, column, score) of each query's ``k`` best items, leaving out those that score below ``least``.

    Single-precision scores leave a few likely items for each query; only these are
    scored in full and ranked. Where too many are alike, all items are.
    """
    n, need = len(hids), k + exclude_self
    if n <= _ALL_IN_FULL or n < 8 * need:
        full = np.ones(len(qids), bool)
        r, c, sc = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    else:
        s = qm.astype(np.float32) @ rough.T
        # The best of some items are a lower bound for the best of all.
        some = s[:, ::8]
        bound = np.partition(some, some.shape[1] - need, axis=1)[:, -need].astype(np.float64)
        # Rounding errors of two single-precision products of unit vectors, at most.
        slack = 1.2e-7 * (qm.shape[1] + 4)
        likely = s >= (np.maximum(bound, least) - slack).astype(np.float32)[:, None]
        full = np.count_nonzero(likely, axis=1) > 32 * need
        likely[full] = False
        r, c = np.divmod(np.flatnonzero(likely), n)
        if exclude_self:
            others = qids[r] != hids[c]
            r, c = r[others], c[others]
        full |= (np.bincount(r, minlength=len(qids)) < k) & (bound >= least)
        r, c = r[~full[r]], c[~full[r]]
        sc = _tie_safe(np.einsum("ij,ij->i", qm[r], hm[c]))
        order = np.lexsort((c, -sc, r))
        r, c, sc = r[order], c[order], sc[order]
        top = np.arange(len(r)) - np.searchsorted(r, r) < k
        r, c, sc = r[top], c[top], sc[top]
    rows = np.flatnonzero(full)
    if len(rows):
        s = _tie_safe(qm[rows] @ hm.T)
        if exclude_self:
            s[_same(qids[rows], hids)] = -np.inf
        at, cols, found, _ = _select_top_k(s, hids, k)
        keep = np.isfinite(found)
        r, c, sc = np.concatenate([r, rows[at[keep]]]), np.concatenate([c, cols[keep]]), np.concatenate([sc, found[keep]])
    return r, c, sc


def _top_k_kernel(k: int, exclude_self: bool):
    """Top ``k`` of each query; queries may say in ``least`` below which score items don't matter."""

    def kernel(q: pd.DataFrame, h: pd.DataFrame) -> pd.DataFrame:
        qids, qm, hids, hm = _sides(q, h)
        least = q["least"].to_numpy(np.float64) if "least" in q else np.full(len(qids), -np.inf)
        rough, found, step = hm.astype(np.float32), [], max(1, _CHUNK_ENTRIES // len(hids))
        for lo in range(0, len(qids), step):
            some = slice(lo, lo + step)
            r, c, sc = _best(qids[some], qm[some], least[some], hids, hm, rough, k, exclude_self)
            found.append(pd.DataFrame({"qid": qids[some][r], "hid": hids[c], "score": sc}))
        return pd.concat(found)

    return kernel


def _threshold_kernel(threshold: float, upper_only: bool):
    def kernel(q: pd.DataFrame, h: pd.DataFrame) -> pd.DataFrame:
        found = []
        for qids, hids, s in _scores(q, h):
            r, c = np.nonzero(s >= threshold)
            if upper_only:
                above = qids[r] < hids[c]
                r, c = r[above], c[above]
            found.append(pd.DataFrame({"qid": qids[r], "hid": hids[c], "score": s[r, c]}))
        return pd.concat(found)

    return kernel


def _forest_kernel(threshold: float):
    """Per block, a spanning forest of the near-duplicate graph: each node of a local
    component is linked to the component's smallest id, so at most one edge per node
    leaves the block however dense it is. The union of these forests connects exactly
    the nodes that the full edge set connects."""

    def forest(qids: np.ndarray, hids: np.ndarray, s: np.ndarray) -> pd.DataFrame:
        mask = (s >= threshold) & ~_same(qids, hids)
        rows, cols = np.flatnonzero(mask.any(axis=1)), np.flatnonzero(mask.any(axis=0))
        if len(rows) == 0:
            return _EMPTY
        m = mask[np.ix_(rows, cols)]
        nodes = np.unique(np.concatenate([qids[rows], hids[cols]]))
        rq, ch = np.searchsorted(nodes, qids[rows]), np.searchsorted(nodes, hids[cols])
        label = np.arange(len(nodes))
        big = len(nodes)
        while True:
            new = label.copy()
            np.minimum.at(new, rq, np.where(m, label[ch][None, :], big).min(axis=1))
            np.minimum.at(new, ch, np.where(m, label[rq][:, None], big).min(axis=0))
            if (new == label).all():
                break
            label = new
        linked = np.flatnonzero(label != np.arange(len(nodes)))
        return pd.DataFrame({"qid": nodes[linked], "hid": nodes[label[linked]], "score": np.ones(len(linked))})

    return lambda q, h: pd.concat([forest(*part) for part in _scores(q, h)])


_EMPTY = pd.DataFrame({"qid": pd.Series([], dtype=object), "hid": pd.Series([], dtype=object), "score": pd.Series([], dtype=float)})


def _pair(frame: pd.DataFrame, id_name: str) -> pd.DataFrame:
    vec = "qvec" if id_name == "qid" else "hvec"
    pair = pd.DataFrame({id_name: frame[id_name].to_numpy(dtype=object), "vec": frame[vec].to_numpy(dtype=object)})
    return pair.assign(least=frame["least"].to_numpy()) if "least" in frame else pair


def _blocks(n: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n / rows_per_block))


def _blocked(queries: DataFrame, items: DataFrame, kernel, q_block: int, i_block: int) -> DataFrame:
    """Runs ``kernel`` over every (query block, item block) pair; see the module docstring.

    Both inputs are checkpointed first, so sizing the blocks does not compute their
    upstream plans a second time.
    """
    queries = checkpointed(queries)
    items = checkpointed(items)
    nq = queries.count()
    ni = items.count()
    bq, bi = _blocks(nq, q_block), _blocks(ni, i_block)
    # Block numbers are integers on both sides: Spark sends other types to other tasks, where they never meet.
    qx = queries.select(
        "qid", F.col("vec").alias("qvec"), F.pmod(F.xxhash64("qid"), F.lit(bq)).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(bi - 1))).alias("ib"),
    )
    ix = items.select(
        "hid", F.col("vec").alias("hvec"), F.pmod(F.xxhash64("hid"), F.lit(bi)).cast("int").alias("ib"),
        F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("qb"),
    )
    return (
        qx.groupBy("qb", "ib")
        .cogroup(ix.groupBy("qb", "ib"))
        .applyInPandas(lambda a, b: _EMPTY if len(a) == 0 or len(b) == 0 else kernel(_pair(a, "qid"), _pair(b, "hid")), HITS)
    )


def _select_top_k(s: np.ndarray, hids: np.ndarray, k: int):
    """Row-wise top ``k`` of a score matrix, ties to the smaller id (``hids`` sorted).

    Returns (row, column, score, rank) arrays, grouped by row in rank order. Vectorised:
    a partition finds each row's k-th best score; entries above it are kept, and of the
    entries equal to it only as many as are still needed, taken in column (= id) order
    by a running count. So a row where everything ties (a zero query) still yields
    exactly ``k`` candidates, and one small lexsort orders them by row, score, id.
    """
    n = s.shape[1]
    kk = min(k, n)
    if kk == 0 or s.shape[0] == 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, np.zeros(0), e
    kth = -np.partition(-s, kk - 1, axis=1)[:, kk - 1]
    above = s > kth[:, None]
    tied = s == kth[:, None]
    need = kk - above.sum(axis=1)
    take = above | (tied & (np.cumsum(tied, axis=1) <= need[:, None]))
    r, c = np.nonzero(take)
    sc = s[r, c]
    order = np.lexsort((c, -sc, r))
    r, c, sc = r[order], c[order], sc[order]
    starts = np.r_[0, np.flatnonzero(np.diff(r)) + 1]
    rank = np.arange(len(r)) - np.repeat(starts, np.diff(np.r_[starts, len(r)]))
    keep = rank < kk
    return r[keep], c[keep], sc[keep], rank[keep] + 1


def exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_self: bool = False,
    q_block: int = 4096,
    i_block: int = 65536,
) -> DataFrame:
    """Exact cosine top ``k``: (qid, hit_rank, hid, score) for queries (qid, vec) over items (hid, vec).

    Scores are cosine in double, 0 when a norm is 0; ties go to the smaller ``hid``.
    ``exclude_self`` drops the item whose id equals the query id. Indexes of every size
    take the blocked plan described in the module docstring; a small one is one block.
    """
    local = _blocked(usable_vectors(queries), usable_vectors(items), _top_k_kernel(k, exclude_self), q_block, i_block)
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("hid").asc())
    return local.withColumn("hit_rank", F.row_number().over(w)).where(F.col("hit_rank") <= k).select(
        "qid", "hit_rank", "hid", "score"
    )


# Near duplicates and components -----------------------------------------------------------

def near_duplicate_images(index: DataFrame, threshold: float = 0.99) -> DataFrame:
    from vitrine.operators.pivots import near_pairs

    items = index.select(F.col("Path").alias("hid"), F.col("embedding").alias("vec"))
    pairs = near_pairs(items, threshold, _threshold_kernel(threshold, True))
    return pairs.select(
        F.col("qid").alias("path_a"),
        F.col("hid").alias("path_b"),
        product_id_from_name(image_name("qid")).alias("product_a"),
        product_id_from_name(image_name("hid")).alias("product_b"),
        F.round("score", 6).alias("score"),
    )


def near_duplicate_image_groups(index: DataFrame, threshold: float = 0.99, block: int = 4096) -> DataFrame:
    """Groups of images joined by chains of near-identical vectors (cosine >= ``threshold``).

    Blocks of the similarity matrix emit spanning forests instead of every pair, so a
    photo reused thousands of times yields a few thousand edges, not millions of pairs.
    """
    from vitrine.operators.pivots import near_pairs

    items = index.select(F.col("Path").alias("hid"), F.col("embedding").alias("vec"))
    forest = near_pairs(items, threshold, _forest_kernel(threshold), block)
    comps = connected_components(forest.select(F.col("qid").alias("src"), F.col("hid").alias("dst")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("Path"), F.col("component").alias("group_id"), "group_size"
    )


# Similar images ----------------------------------------------------------------------------

def similar_images_top3(index: DataFrame, k: int = 3) -> DataFrame:
    from vitrine.operators.pivots import nearest

    items = index.select(F.col("Path").alias("hid"), F.col("embedding").alias("vec"))
    hits = nearest(items.select(F.col("hid").alias("qid"), "vec"), items, k, exclude_self=True)
    return hits.select(
        F.col("qid").alias("Path"), "hit_rank", F.col("hid").alias("neighbour"), F.round("score", 6).alias("score")
    )


# K-means -------------------------------------------------------------------------------------

def _nearest(m: np.ndarray, cm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each row's nearest centre, for a bounded number of rows at a time."""
    best, step = np.zeros(len(m), np.int64), max(1, _CHUNK_ENTRIES // cm.size)
    for lo in range(0, len(m), step):
        best[lo : lo + step] = ((m[lo : lo + step, None, :] - cm[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    return best, ((m - cm[best]) ** 2).sum(axis=1)


def _assigner(centres: np.ndarray, previous: np.ndarray | None = None):
    """pandas UDF: nearest centre (squared Euclidean, ties to the lower index), its
    distance, and whether that differs from the nearest of the ``previous`` centres."""
    from pyspark.sql.functions import pandas_udf

    cm = np.asarray(centres, dtype=np.float64)
    pm = None if previous is None else np.asarray(previous, dtype=np.float64)
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType()), T.StructField("d2", T.DoubleType()), T.StructField("moved", T.BooleanType())]
    )

    @pandas_udf(schema)
    def assign(vecs: pd.Series) -> pd.DataFrame:
        if len(vecs) == 0:
            return pd.DataFrame({"cluster": pd.Series([], dtype="int32"), "d2": pd.Series([], dtype=float),
                                 "moved": pd.Series([], dtype=bool)})
        m = np.vstack([np.asarray(v, dtype=np.float64) for v in vecs])
        best, d2 = _nearest(m, cm)
        moved = np.ones(len(best), dtype=bool) if pm is None else best != _nearest(m, pm)[0]
        return pd.DataFrame({"cluster": best.astype("int32"), "d2": d2, "moved": moved})

    return assign


def lloyd_centres(points: DataFrame, k: int = 16, max_rounds: int = 50, init: np.ndarray | None = None) -> np.ndarray:
    """Centres of Lloyd's k-means over points (id, vec); see :func:`kmeans`.

    ``points`` should be checkpointed or cached: every round is one aggregation pass
    that assigns each point under the current centres and under the previous ones, so
    it yields both the new centres and the number of points that moved without
    storing assignments. Only the ``k`` centres travel through the driver.
    """
    if init is None:
        seeds = points.orderBy("id").limit(k).select("vec").collect()
        centres = np.array([[float(x) for x in r.vec] for r in seeds], dtype=np.float64)
    else:
        centres = np.asarray(init, dtype=np.float64).copy()
    if len(centres) == 0:
        return centres
    dim = centres.shape[1]
    previous = None
    for _ in range(max_rounds):
        a = points.select("vec", _assigner(centres, previous)(F.col("vec")).alias("a"))
        stats = a.groupBy(F.col("a.cluster").alias("cluster")).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("a.moved"), 1)).alias("moved"),
            *[F.sum(F.col("vec")[j].cast("double")).alias(f"s{j}") for j in range(dim)],
        ).collect()
        if sum(r.moved for r in stats) == 0:
            break
        previous = centres.copy()
        for r in stats:
            centres[r.cluster] = [r[f"s{j}"] / r.n for j in range(dim)]
    return centres


def kmeans(points: DataFrame, k: int = 16, max_rounds: int = 50, init: np.ndarray | None = None) -> DataFrame:
    """Lloyd's k-means: (id, cluster, distance) for points (id, vec).

    Starting centres are the vectors of the ``k`` smallest ids (or ``init``); each round
    assigns every point to its nearest centre (squared Euclidean, ties to the lower
    cluster) and moves each centre to the mean of its members (an empty cluster keeps
    its centre). Stops when no assignment changes, or after ``max_rounds`` rounds.
    """
    points = checkpointed(points.select("id", "vec"))
    centres = lloyd_centres(points, k, max_rounds, init)
    if len(centres) == 0:
        return points.select("id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    final = points.select("id", _assigner(centres)(F.col("vec")).alias("a"))
    return final.select("id", F.col("a.cluster").cast("int").alias("cluster"), F.sqrt("a.d2").alias("distance"))


# Approximate neighbours (inverted file) -------------------------------------------------------

def _unit_vec(vec: Column) -> Column:
    n = F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when(n > 0, F.transform(vec, lambda x: x.cast("double") / n)).otherwise(F.transform(vec, lambda x: x.cast("double") * 0))


def approx_top_k(items: DataFrame, k: int, n_cells: int | None = None, n_probe: int = 4, block: int = 16384,
                 exclude_self: bool = True, kmeans_rounds: int = 4) -> DataFrame:
    """Approximate cosine top ``k`` of every item among the others (inverted-file search).

    Unit vectors are clustered into about sqrt(n) cells by k-means (the coarse
    quantizer, whose centres are the only thing collected). Every item lives in its
    nearest cell and, as a query, probes its ``n_probe`` nearest cells, so it is scored
    against a fraction ``n_probe / n_cells`` of the index instead of all of it. Cells are
    split into sub-blocks of at most ``block`` items, so a crowded cell never becomes one
    oversized group. Scores are exact cosines; only the candidate set is approximate.
    """
    pts = checkpointed(usable_vectors(items).select(F.col("hid").alias("id"), _unit_vec(F.col("vec")).alias("vec")))
    n = pts.count()
    if n == 0:
        return items.sparkSession.createDataFrame([], "qid string, hit_rank int, hid string, score double")
    cells = n_cells or max(1, round(math.sqrt(n)))
    # Seed the quantizer with a hash-spread sample of items, then refine it a few rounds.
    seeds = pts.orderBy(F.xxhash64("id"), "id").limit(cells).select("vec").collect()
    init = np.array([[float(x) for x in r.vec] for r in seeds], dtype=np.float64)
    cmat = lloyd_centres(pts, len(init), kmeans_rounds, init=init)
    ids = list(range(len(cmat)))
    probe = min(n_probe, len(ids))

    from pyspark.sql.functions import pandas_udf

    @pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest_cells(vecs: pd.Series) -> pd.Series:
        m = np.vstack([np.asarray(v, dtype=np.float64) for v in vecs]) if len(vecs) else np.zeros((0, cmat.shape[1]))
        d = (m * m).sum(1)[:, None] - 2 * m @ cmat.T + (cmat * cmat).sum(1)[None, :]
        order = np.argsort(d, axis=1, kind="stable")[:, :probe]
        return pd.Series([[int(ids[j]) for j in row] for row in order])

    placed = checkpointed(pts.withColumn("probe", nearest_cells("vec")).withColumn("cell", F.col("probe")[0]))
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("size"))
    subs = sizes.select("cell", F.greatest(F.lit(1), F.ceil(F.col("size") / block)).cast("int").alias("n_sub"))
    home = placed.join(subs, "cell").select(
        F.col("id").alias("hid"), F.col("vec").alias("hvec"), "cell",
        F.pmod(F.xxhash64("id"), F.col("n_sub")).cast("int").alias("sub"),
    )
    queries = placed.select("id", "vec", F.explode("probe").alias("cell")).join(subs, "cell").select(
        F.col("id").alias("qid"), F.col("vec").alias("qvec"), "cell",
        F.explode(F.sequence(F.lit(0), F.col("n_sub") - 1)).alias("sub"),
    )
    kernel = _top_k_kernel(k, exclude_self)
    local = (
        queries.groupBy("cell", "sub")
        .cogroup(home.groupBy("cell", "sub"))
        .applyInPandas(lambda a, b: _EMPTY if len(a) == 0 or len(b) == 0 else kernel(_pair(a, "qid"), _pair(b, "hid")), HITS)
    )
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("hid").asc())
    found = checkpointed(
        local.withColumn("hit_rank", F.row_number().over(w)).where(F.col("hit_rank") <= k).select("qid", "hit_rank", "hid", "score")
    )
    # Items whose probed cells held no other item get an exact search, so none is left without neighbours.
    lonely = pts.select(F.col("id").alias("qid"), "vec").join(found.select("qid").distinct(), "qid", "left_anti")
    if n > 1 and not lonely.isEmpty():
        rest = exact_top_k(lonely, pts.select(F.col("id").alias("hid"), "vec"), k, exclude_self=exclude_self)
        found = found.unionByName(rest)
    return found


def approx_similar_images(index: DataFrame, k: int = 3, n_probe: int = 4) -> DataFrame:
    items = index.select(F.col("Path").alias("hid"), F.col("embedding").alias("vec"))
    hits = approx_top_k(items, k, n_probe=n_probe)
    return hits.select(
        F.col("qid").alias("Path"), F.col("hit_rank").cast("int"), F.col("hid").alias("neighbour"), F.round("score", 6).alias("score")
    )
