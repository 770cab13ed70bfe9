"""Near duplicates against an exact comparison of all pairs. All texts are made up for the tests."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.llm.neardup import COUNT_BUCKETS, SIGNATURE, _linkable, likely_links, near_duplicates, rarest


def _sets(texts, size=4):
    split = [t.split() for t in texts]
    return [{tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in split]


def _components(texts):
    """The smallest document that each can reach over links, by comparing all pairs."""
    sets, above = _sets(texts), list(range(len(texts)))
    for _ in texts:
        before = list(above)
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    above[i] = above[j] = min(above[i], above[j])
        if before == above:
            return above
    return above


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 2**32), st.integers(0, 60), st.integers(0, 8), st.integers(0, 8), st.sampled_from([50, 80, 93]))
def test_similar_sets_share_a_rare_shingle(seed, both, own_a, own_b, percent):
    rng = np.random.default_rng(seed)
    tokens = rng.choice(2**20, both + own_a + own_b, replace=False).astype(np.uint64)
    a, b = np.sort(tokens[: both + own_a]), np.sort(np.concatenate([tokens[:both], tokens[both + own_a :]]))
    if not both or 100 * both < percent * len(tokens):
        return
    counts = rng.integers(0, 3, COUNT_BUCKETS)
    (few_a, small_a), (few_b, small_b) = rarest(a, counts, percent), rarest(b, counts, percent)
    if len(a) <= len(b):
        assert set(few_a[:small_a]) & set(few_b)
    if len(b) <= len(a):
        assert set(few_b[:small_b]) & set(few_a)


def test_crowded_nodes_equal_an_exact_join(spark):
    rng = np.random.default_rng(3)
    template = [f"t{i}" for i in range(120)]
    texts = []
    for i in range(160):
        # Pages of one template with few or many words of their own, some of them copied with small changes.
        own = [f"o{i}_{k}" for k in range(int(rng.integers(0, 60)))]
        page = [*template[: 120 - i % 3], *own]
        if i % 4 == 3:
            page = texts[int(rng.integers(i))].split()
            page[int(rng.integers(len(page)))] = f"c{i}"
        texts.append(" ".join(page))
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), node_limit=8)
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == _components(texts)


def test_a_link_among_many_near_misses_is_found(spark):
    texts = []
    for g in range(12):
        page = [f"g{g}_{i}" for i in range(903)]
        # Ends of 104 new words miss the threshold by a little, that of 100 words just reaches it.
        changed = [" ".join([*page[: 903 - n], *(f"g{g}_{k}_{i}" for i in range(n))]) for k, n in enumerate([104] * 12 + [100])]
        texts += [*changed, " ".join(page)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == [i - (i % 14 == 13) for i in range(len(texts))]


def test_template_pages_with_words_of_their_own_meet_nobody(spark):
    template = np.arange(1000, 1800, dtype=np.uint64)
    sets = [(i, np.concatenate([template, np.arange(10_000 * i, 10_000 * i + 150, dtype=np.uint64)]).tobytes()) for i in range(1, 60)]
    tokens = spark.createDataFrame([(i, bytearray(t)) for i, t in [*sets, (60, sets[0][1])]], "id long, tokens binary")
    members = tokens.select(F.col("id").alias("rep"), F.col("id").alias("component"))
    assert sorted(r.rep for r in _linkable(members, tokens, 80).collect()) == [1, 60]


def test_near_misses_that_share_a_rare_shingle_meet_nobody(spark):
    template = np.arange(1000, 1800, dtype=np.uint64)
    # Each page has 149 shingles of its own and one that the next page has, too.
    own = [np.arange(10_000 * i, 10_000 * i + 149, dtype=np.uint64) for i in range(1, 61)]
    sets = [np.concatenate([template, own[i], np.array([5000 + i // 2], np.uint64)]) for i in range(60)]
    # One page has so few of its own that it is linked with the first.
    sets.append(np.concatenate([template, own[0][:100]]))
    tokens = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(sets)], "id long, tokens binary")
    members = tokens.select(F.col("id").alias("rep"), F.col("id").alias("component"))
    assert sorted(r.rep for r in _linkable(members, tokens, 80).collect()) == [0, 60]


def test_a_node_of_near_copies_hands_on_few_rows_a_member():
    rng = np.random.default_rng(5)
    sketches = np.tile(rng.integers(0, 256, SIGNATURE, dtype=np.uint8), (48, 1))
    sketches[np.arange(48), rng.integers(0, SIGNATURE, 48)] ^= 1
    a, b, alike, more = likely_links(np.arange(100, 148), sketches, 0.65)
    assert len(a) == len(b) == len(alike) <= 5 * 48
    # Whoever isn't linked with all others yet may have more links.
    links = np.bincount(np.concatenate([a, b]), minlength=148)[100:]
    assert sorted(more) == [100 + i for i in range(48) if links[i] < 47]
    assert links.min() > 0
