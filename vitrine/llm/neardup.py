"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles, and two documents are linked when the Jaccard
similarity of their sets reaches a threshold. Comparing all pairs is impossible at
scale, so documents are branched down random trees: a node picks one or two positions
of the documents' minwise signatures, and documents with the same minwise token there
go to the same child. Similar documents stay together with a probability equal to
their similarity; unrelated ones part after a level or two. Only nodes that are still
crowded branch further. Small nodes are compared exhaustively, and several independent
trees bring the recall of links at the threshold above 0.99.

How it stays bounded: documents with equal sets are one representative from the start;
nodes are counted before anything is gathered, so no task ever holds more than
``node_limit`` members of a node; a compared node hands on a maximum spanning forest and
each member's nearest partners, never all its pairs. A node that branching cannot thin
out (thousands of copies of one text) is first cut into small parts that all hold its
smallest member, which links most of them. Members with other likely partners, and those
of nodes that were cut, then meet the rest of their node on full sets if they are still
apart, but only where a link is possible: two similar sets share one of their rarest
shingles, and enough shingles are left after it. So pages with one template and words of
their own meet nobody. Every other candidate link is confirmed on full sets as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from vitrine.llm.words import mixed, shingles, utf8, words
from vitrine.operators.graph import connected_components
from vitrine.storage import checkpointed

SIGNATURE = 128
#: 64-bit words of the bitmap that tells which documents' full sets are wanted: 2 MB, whatever the corpus.
WANTED_WORDS = 2**18
#: Members and shingles of one part of a crowded node, on average, when full sets are compared.
PART_MEMBERS, PART_SHINGLES = 512, 2**19
#: Buckets in which shingles of crowded nodes are counted: 8 MB, whatever the corpus.
COUNT_BUCKETS = 2**20
_RNG = np.random.default_rng(20_011)
_FACTORS = _RNG.integers(0, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, SIGNATURE, dtype=np.uint32)


def minwise(tokens: np.ndarray) -> np.ndarray:
    """For each of the signature's hash functions, its least value over the set."""
    x = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(least, (x[i : i + 2048, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return least


def sketch(signature: np.ndarray) -> bytes:
    """One byte for each value of a signature: enough to estimate similarity, at a quarter of the size."""
    return (signature ^ signature >> np.uint32(8) ^ signature >> np.uint32(16)).astype(np.uint8).tobytes()


def branched(nodes: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children of each row's node: (row number, child node).

    A node's own hash picks its position in the signature, and for one node in four a
    second one: 1.25 children on average, which balances the loss at similarity 0.8.
    """
    rows = np.arange(len(nodes))
    first = (nodes % np.uint64(SIGNATURE)).astype(np.int64)
    second = ((nodes >> np.uint64(20)) % np.uint64(SIGNATURE)).astype(np.int64)
    twice = ((nodes >> np.uint64(40)) % np.uint64(4) == 0) & (first != second)
    rows, at = np.concatenate([rows, rows[twice]]), np.concatenate([first, second[twice]])
    value = signatures[rows, at].astype(np.uint64) + (at.astype(np.uint64) << np.uint64(32))
    return rows, mixed(nodes[rows] * np.uint64(0x9E3779B97F4A7C15) + mixed(value + np.uint64(1)))


def _sets(batches: Iterator[pa.RecordBatch], size: int, trees: int) -> Iterator[pa.RecordBatch]:
    roots = mixed(np.arange(1, trees + 1, dtype=np.uint64))
    for batch in batches:
        counts, keys, signatures = [], [], []
        for text in utf8(batch.column(1)):
            found = shingles(words(text), size)
            counts.append(len(found))
            keys.append(xxh3_128_digest(found.tobytes()))
            signatures.append(minwise(found))
        sig = np.vstack(signatures) if signatures else np.empty((0, SIGNATURE), np.uint32)
        at = np.repeat(np.arange(len(sig)), trees)
        nodes = np.tile(roots, len(sig))
        for _ in range(2):
            rows, nodes = branched(nodes, sig[at])
            at = at[rows]
        order = np.argsort(at, kind="stable")
        ends = np.searchsorted(at[order], np.arange(len(sig) + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                "id": batch.column(0).cast(pa.int64()),
                "n_shingles": pa.array(counts, pa.int64()),
                "set_key": pa.array(keys, pa.binary()),
                "signature": pa.array([s.tobytes() for s in sig], pa.binary()),
                "sketch": pa.array(map(sketch, sig), pa.binary()),
                "nodes": pa.ListArray.from_arrays(pa.array(ends), pa.array(nodes[order].view(np.int64))),
            }
        )


def _next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch.column("crowds").to_pylist()
        at = np.repeat(np.arange(len(own)), [len(x) for x in own])
        nodes = np.array([c["node"] for x in own for c in x], np.int64).view(np.uint64)
        sizes = np.array([c["size"] for x in own for c in x], np.int64)
        sig = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, SIGNATURE)
        rows, children = branched(nodes, sig[at])
        ids = batch.column("rep").to_numpy(zero_copy_only=False)
        yield pa.record_batch({"rep": pa.array(ids[at[rows]]), "node": pa.array(children.view(np.int64)), "parent": pa.array(sizes[rows])})


def likely_links(ids: np.ndarray, sig: np.ndarray, least: float, nearest: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links of one small node to confirm first, (smaller id, larger id, estimated similarity), and the members that may have more.

    These links most likely connect everything: a maximum spanning forest, each
    member's nearest partners, which guard against a forest edge that fails the exact
    check, and links to the smallest id, so that the many nodes of one large group agree
    on few hubs. Others matter only where these leave their ends apart.
    """
    m = len(ids)
    alike = np.empty((m, m), np.float32)
    for i in range(m):
        alike[i] = (sig == sig[i]).mean(1)
    np.fill_diagonal(alike, -1)
    first = np.zeros((m, m), bool)
    first[:, np.argmin(ids)] = True
    first[np.arange(m)[:, None], np.argsort(-alike, axis=1, kind="stable")[:, :nearest]] = True
    best, parent, out = alike[0].copy(), np.zeros(m, np.int64), np.ones(m, bool)
    out[0] = False
    for _ in range(m - 1):
        j = int(np.argmax(np.where(out, best, -2)))
        first[j, parent[j]] = True
        out[j] = False
        closer = alike[j] > best
        best, parent = np.where(closer, alike[j], best), np.where(closer, j, parent)
    first, likely = first | first.T, alike >= least
    i, j = np.nonzero(np.triu(likely & first, 1))
    return np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j]), alike[i, j].astype(np.float64), ids[(likely & ~first).any(1)]


def _compared(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links (a, b, alike) without a node, and for each node its members ``a`` that may have more of them."""
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            some = batch.slice(k, 1000)
            links, more = [], []
            for node in some.column(1):
                ids, sketches = node.values.flatten()
                seen = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, SIGNATURE)
                *found, others = likely_links(ids.to_numpy(), seen, least)
                links.append(found)
                more.append(others)
            a, b, alike = map(np.concatenate, zip(*links, strict=True))
            _, once = np.unique(np.stack([a, b]), axis=1, return_index=True)
            yield pa.record_batch(
                {"node": pa.nulls(len(once), pa.int64()), "a": pa.array(a[once]), "b": pa.array(b[once]), "alike": pa.array(alike[once])}
            )
            nodes, members = np.repeat(some.column(0).to_numpy(), [*map(len, more)]), np.concatenate(more)
            yield pa.record_batch(
                {"node": pa.array(nodes), "a": pa.array(members), "b": pa.nulls(len(members), pa.int64()), "alike": pa.nulls(len(members), pa.float64())}
            )


def _buckets(ids: np.ndarray) -> np.ndarray:
    return (mixed(ids.astype(np.int64).view(np.uint64)) % np.uint64(64 * WANTED_WORDS)).astype(np.int64)


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = np.unique(_buckets(batch.column(0).to_numpy(zero_copy_only=False)))
        bits = np.left_shift(np.uint64(1), (at % 64).astype(np.uint64))
        yield pa.record_batch({"at": pa.array(at // 64), "bits": pa.array(bits.view(np.int64))})


def _full_sets(batches: Iterator[pa.RecordBatch], size: int, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.compute.is_valid(batch.column(0)))
        at = _buckets(batch.column(0).to_numpy(zero_copy_only=False))
        batch = batch.filter(pa.array(wanted[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1) == 1))
        found = [shingles(words(t), size).tobytes() for t in utf8(batch.column(1))]
        yield pa.record_batch({"id": batch.column(0).cast(pa.int64()), "tokens": pa.array(found, pa.binary())})


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(k).to_pylist() for k in ("a", "b"))
        x, y = batch.column("tokens_a"), batch.column("tokens_b")
        kept = []
        for i in range(len(a)):
            s, t = np.frombuffer(x[i].as_py(), np.uint64), np.frombuffer(y[i].as_py(), np.uint64)
            both = len(np.intersect1d(s, t, assume_unique=True))
            if 100 * both >= percent * (len(s) + len(t) - both):
                kept.append(i)
        yield pa.record_batch({"src": pa.array([a[i] for i in kept], pa.int64()), "dst": pa.array([b[i] for i in kept], pa.int64())})


def shared_shingles(few: list[np.ndarray], others: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles each of ``few`` sets has in common with each of ``others``."""
    a, b = np.concatenate(few), np.concatenate(others)
    row_a, row_b = np.repeat(np.arange(len(few)), [*map(len, few)]), np.repeat(np.arange(len(others)), [*map(len, others)])
    common = np.intersect1d(a, b)
    both = np.zeros((len(few), len(others)), np.float32)
    in_a, in_b = np.isin(a, common), np.isin(b, common)
    at_a, at_b = np.searchsorted(common, a[in_a]), np.searchsorted(common, b[in_b])
    row_a, row_b = row_a[in_a], row_b[in_b]
    order_a, order_b = np.argsort(at_a, kind="stable"), np.argsort(at_b, kind="stable")
    at_a, row_a, at_b, row_b = at_a[order_a], row_a[order_a], at_b[order_b], row_b[order_b]
    for k in range(0, len(common), width):
        sides = []
        for at, row, n in ((at_a, row_a, len(few)), (at_b, row_b, len(others))):
            i, j = np.searchsorted(at, [k, k + width])
            side = np.zeros((n, min(width, len(common) - k)), np.float32)
            side[row[i:j], at[i:j] - k] = 1
            sides.append(side)
        both += sides[0] @ sides[1].T
    return both


def _joined(part: pa.Table, percent: int) -> pa.Table:
    """A forest of the links between components: the part's members that are apart against all its others."""
    apart = part.column("apart")
    few, others = part.filter(apart), part.filter(pa.compute.invert(apart))
    links: list[tuple[int, int]] = []
    if few.num_rows and others.num_rows:
        x, y = ([np.frombuffer(t, np.uint64) for t in side.column("tokens").to_pylist()] for side in (few, others))
        both = shared_shingles(x, y)
        sizes = np.array([*map(len, x)])[:, None] + np.array([*map(len, y)])
        linked = 100 * both.astype(np.int64) >= percent * (sizes - both.astype(np.int64))
        theirs = others.column("component").to_numpy()
        above: dict[int, int] = {}

        def root(c: int) -> int:
            while c in above:
                c = above[c]
            return c

        for own, row in zip(few.column("component").to_pylist(), linked, strict=True):
            for other in np.unique(theirs[row]).tolist():
                a, b = root(own), root(other)
                if a != b:
                    above[max(a, b)] = min(a, b)
                    links.append((own, other))
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"src": pa.array(a, pa.int64()), "dst": pa.array(b, pa.int64())})


def rarest(tokens: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles of a set of which a set as similar as ``percent`` must share one, and how many do for larger sets.

    Sets are read in one common order, rare shingles first. A link needs so many common
    shingles that the first of them lies within the larger set's first fifth and the
    smaller set's first ninth (at 80 percent), each plus one. Buckets of ``counts`` may
    be shared: that changes the order, but it stays the same for all sets.
    """
    n = len(tokens)
    order = np.lexsort((tokens, counts[tokens % np.uint64(COUNT_BUCKETS)]))
    return tokens[order[: n + 1 + -percent * n // 100]], n + 1 + -2 * percent * n // (100 + percent)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
        at, counts = np.unique(tokens % np.uint64(COUNT_BUCKETS), return_counts=True)
        yield pa.record_batch({"at": pa.array(at.astype(np.int64)), "n": pa.array(counts.astype(np.int64))})


def rooms(n: int, few: int, percent: int) -> np.ndarray:
    """For each of a set's ``few`` rarest shingles, how large another set may be whose first common shingle it is.

    Sets of n and m shingles are linked when they have percent * (n + m) / (100 + percent)
    in common, and no more are left than the shingles from the first common one on. Rooms
    are in units of 1 / percent, so that they are whole numbers.
    """
    return (100 + percent) * (n - np.arange(few, dtype=np.int64)) - percent * n


def _rarest_shingles(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(t, np.uint64) for t in batch.column("tokens").to_pylist()]
        found = [rarest(s, counts, percent)[0] for s in sets]
        at = np.repeat(np.arange(len(sets)), [*map(len, found)])
        room = [rooms(len(s), len(few), percent) for s, few in zip(sets, found, strict=True)]
        # Sizes rounded down to six binary digits, so that few differ.
        about = [len(s) >> k << k for s in sets for k in [max(0, len(s).bit_length() - 6)]]
        yield pa.record_batch(
            {
                "rep": batch.column("rep").take(pa.array(at)),
                "component": batch.column("component").take(pa.array(at)),
                "shingles": pa.array(np.array([*map(len, sets)], np.int64)[at]),
                "about": pa.array(np.array(about, np.int64)[at]),
                "token": pa.array(np.concatenate(found or [np.empty(0, np.uint64)]).view(np.int64)),
                "room": pa.array(np.concatenate(room or [np.empty(0, np.int64)])),
            }
        )


def _linkable(members: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """(rep, shingles): members that may be linked with another component, judged by one of their rarest shingles.

    Of the sets that share a shingle and have about the same size, only the two components
    with most room are kept: one of them is another component than the member's own.
    """
    sets = checkpointed(members.select("rep", "component").distinct().join(tokens.withColumnRenamed("id", "rep"), "rep"))
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    totals = sets.select("tokens").mapInArrow(_bucket_counts, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts[totals.column("at").to_numpy()] = totals.column("n").to_numpy()
    rare = sets.mapInArrow(
        lambda it: _rarest_shingles(it, counts, percent), "rep long, component long, shingles long, about long, token long, room long"
    )
    roomiest = Window.partitionBy("token", "about").orderBy(F.desc("room"), "component")
    others = rare.groupBy("token", "about", "component").agg(F.max("room").alias("room"))
    others = others.withColumn("place", F.row_number().over(roomiest)).where("place <= 2")
    others = others.groupBy("token").agg(F.collect_list(F.struct("about", "component", "room")).alias("others")).where(F.size("others") > 1)

    def fits(other: Column) -> Column:
        sizes = (other["about"] * percent <= F.col("room")) & (F.col("shingles") * percent <= other["room"])
        return sizes & (other["component"] != F.col("component"))

    return rare.join(others, "token").where(F.exists("others", fits)).select("rep", "shingles").distinct()


def _links_across_parts(crowds: DataFrame, components: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """(src, dst): components that are linked by members of one crowded node.

    Only members outside their node's largest component are compared with others, so a
    node whose parts hang together costs nothing more, and only members that may be
    linked with another component take part.
    """
    members = crowds.join(components.withColumnRenamed("node", "rep"), "rep", "left")
    members = checkpointed(members.select("node", "rep", F.coalesce("component", "rep").alias("component")))
    mixed_nodes = members.groupBy("node").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    members = members.join(mixed_nodes.select("node"), "node")
    members = checkpointed(members.join(_linkable(members, tokens, percent), "rep"))
    groups = members.groupBy("node", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("shingles").alias("shingles"), F.bit_xor(F.xxhash64("rep")).alias("same")
    )
    nodes = groups.groupBy("node").agg(
        F.max(F.struct("n", "component", "shingles")).alias("top"),
        F.sum("n").alias("n"),
        F.sum("shingles").alias("shingles"),
        F.bit_xor("same").alias("same"),
    )

    def parts(n: Column, shingles: Column) -> Column:
        return F.greatest(F.ceil(n / PART_MEMBERS), F.ceil(shingles / PART_SHINGLES)).cast("int")

    apart = nodes.where(F.col("n") > F.col("top.n")).dropDuplicates(["n", "same"])
    apart = apart.select(
        "node",
        F.col("top.component").alias("largest"),
        parts(F.col("n") - F.col("top.n"), F.col("shingles") - F.col("top.shingles")).alias("few"),
        parts(F.col("n"), F.col("shingles")).alias("all"),
    )
    placed = members.join(apart, "node")
    own = ["node", "rep", "component"]

    def place(of: str) -> Column:
        return F.pmod(F.xxhash64("node", "rep"), of).cast("int")

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    every = placed.select(*own, F.lit(False).alias("apart"), each("few").alias("i"), place("all").alias("j"))
    few = placed.where("component <> largest").select(*own, F.lit(True).alias("apart"), place("few").alias("i"), each("all").alias("j"))
    sets = every.unionByName(few).join(tokens.withColumnRenamed("id", "rep"), "rep").select("node", "i", "j", "apart", "component", "tokens")
    return sets.groupBy("node", "i", "j").applyInArrow(lambda part: _joined(part, percent), "src long, dst long")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (node, component) after more ``links`` (src, dst) between their members or components."""
    if links.isEmpty():
        return components
    # Members that were on no link yet are components of their own.
    ends = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    new = ends.join(components, "node", "left_anti").withColumn("component", F.col("node"))
    known = components.unionByName(new)
    whole = [links.join(known.withColumnRenamed("node", end), end).select("src", "dst", F.col("component").alias(f"{end}_of")) for end in ("src", "dst")]
    between = whole[0].join(whole[1], ["src", "dst"]).select(F.col("src_of").alias("src"), F.col("dst_of").alias("dst")).distinct()
    merged = connected_components(between).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return known.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def _in_parts(crowded: DataFrame, node_limit: int) -> DataFrame:
    """Cuts crowded nodes into parts of about half the limit, each with the node's smallest member."""
    parts = F.ceil(F.col("size") * 2 / node_limit).cast("int")
    members = crowded.select("node", "rep", F.pmod(F.xxhash64("node", "rep"), parts).cast("int").alias("part"))
    hubs = crowded.groupBy("node", "size").agg(F.min("rep").alias("rep"))
    hubs = hubs.select("node", "rep", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return members.unionByName(hubs).distinct().select(F.xxhash64("node", "part").alias("node"), "rep")


def _compared_nodes(reps: DataFrame, node_limit: int, max_depth: int) -> tuple[DataFrame, DataFrame | None]:
    """Members of every node small enough to compare, each distinct node once, and (node, rep) of those cut into parts.

    A crowded node that keeps half of its parent's members holds texts with much in
    common, which more branching would only multiply, so it is cut into parts.
    """
    rows = reps.select(F.col("id").alias("rep"), F.explode("nodes").alias("node"), F.lit(None).cast("long").alias("parent"))
    small, cut = [], []
    for depth in range(2, max_depth + 1):
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        shared = checkpointed(rows.join(sizes, "node"))
        small.append(shared.where(F.col("size") <= node_limit).select("node", "rep"))
        crowded = shared.where(F.col("size") > node_limit)
        if crowded.isEmpty():
            break
        alike = F.lit(depth == max_depth) | F.coalesce(F.col("size") >= 0.5 * F.col("parent"), F.lit(False))
        small.append(_in_parts(crowded.where(alike), node_limit))
        cut.append(crowded.where(alike).select("node", "rep"))
        crowds = crowded.where(~alike).groupBy("rep").agg(F.collect_list(F.struct("node", "size")).alias("crowds"))
        with_signature = crowds.join(reps.select(F.col("id").alias("rep"), "signature"), "rep").select("rep", "signature", "crowds")
        rows = with_signature.mapInArrow(_next_level, "rep long, node long, parent long")
    nodes = reduce(DataFrame.unionByName, small)
    members = nodes.groupBy("node").agg(F.sort_array(F.collect_list("rep")).alias("members")).select("members").distinct()
    return members, reduce(DataFrame.unionByName, cut) if cut else None


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    percent: int = 80,
    trees: int = 8,
    node_limit: int = 48,
    max_depth: int = 10,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more
    are linked, and ``component_id`` is the smallest id reachable over links. ``kept``
    marks that document. A text of fewer than ``shingle_words`` words is one shingle; a
    null, empty or blank text has none and is linked with nothing. Ids are integers;
    rows with a null id are kept as their own components with a null ``component_id``.
    Rows that repeat an id and its text count as one document and stay as they are.
    Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = checkpointed(
        docs.mapInArrow(
            lambda it: _sets(it, shingle_words, trees),
            "id long, n_shingles long, set_key binary, signature binary, sketch binary, nodes array<long>",
        )
    )
    first = sets.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(F.min("id").alias("rep"))
    first = checkpointed(first)
    reps = sets.join(first, (sets.id == first.rep) & (sets.set_key == first.set_key), "left_semi").select("id", "signature", "sketch", "nodes")
    reps = checkpointed(reps.dropDuplicates(["id"]))

    # The estimate of a true link lies this low once in several thousand cases.
    least = max(0.0, percent / 100 - 3.5 * (0.25 / SIGNATURE) ** 0.5)
    nodes, crowds = _compared_nodes(reps, node_limit, max_depth)
    bundles = nodes.withColumn("bundle", F.xxhash64("members"))
    members = bundles.select("bundle", F.explode("members").alias("rep")).join(
        reps.select(F.col("id").alias("rep"), "sketch"), "rep"
    )
    gathered = members.groupBy("bundle").agg(F.collect_list(F.struct("rep", "sketch")).alias("members"))
    compared = gathered.mapInArrow(lambda it: _compared(it, least), "node long, a long, b long, alike double")
    compared = checkpointed(compared.groupBy("node", "a", "b").agg(F.first("alike").alias("alike")))
    pairs = compared.where("node is null").drop("node")
    more = compared.where("node is not null").select("node", F.col("a").alias("rep"))

    # Members that may have more links have a nearest partner, so they are among these.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    if crowds is not None:
        ends = ends.unionByName(crowds.select(F.col("rep").alias("id")))
    # A bitmap of hashed ids has a fixed size and picks the texts where they lie, so only
    # the sets of candidates are shuffled. Ids that share a bit are sorted out after.
    wanted = np.zeros(WANTED_WORDS, np.uint64)
    bitmap = ends.mapInArrow(_wanted, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    for at, bits in bitmap.collect():
        wanted[at] = np.int64(bits).astype(np.uint64)
    tokens = docs.mapInArrow(lambda it: _full_sets(it, shingle_words, wanted), "id long, tokens binary")
    tokens = checkpointed(tokens.join(ends, "id", "left_semi").dropDuplicates(["id"]))

    def confirmed(some: DataFrame) -> DataFrame:
        checked = some.join(tokens.select(F.col("id").alias("a"), F.col("tokens").alias("tokens_a")), "a").join(
            tokens.select(F.col("id").alias("b"), F.col("tokens").alias("tokens_b")), "b"
        )
        return checked.select("a", "b", "tokens_a", "tokens_b").mapInArrow(lambda it: _confirmed(it, percent), "src long, dst long")

    # Each document's likely link to its smallest partner goes first. Pairs whose ends
    # then lead to the same document in two steps are connected already and need no
    # further check, which leaves few pairs of a large group.
    hubs = pairs.where(F.col("alike") >= percent / 100).groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    sure = checkpointed(confirmed(hubs))
    above = sure.select(F.col("dst").alias("src"), F.col("src").alias("above"))
    roots = sure.join(above, "src", "left").select(F.col("dst").alias("id"), F.coalesce("above", "src").alias("root"))
    open_pairs = (
        pairs.join(roots.select(F.col("id").alias("a"), F.col("root").alias("root_a")), "a", "left")
        .join(roots.select(F.col("id").alias("b"), F.col("root").alias("root_b")), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    )
    components = checkpointed(connected_components(sure.unionByName(confirmed(open_pairs.select("a", "b")))))
    # Other links count only between members that are still apart.
    crowds = more if crowds is None else crowds.unionByName(more)
    components = _merged(components, checkpointed(_links_across_parts(crowds, components, tokens, percent)))
    classes = first.join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component_id")
    )
    labelled = sets.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(classes, "set_key", "left")
    return labelled.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
