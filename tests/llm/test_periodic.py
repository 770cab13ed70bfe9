"""Periodic runs against plain scanning. All texts are made up for the tests."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.periodic import collapse_runs, runs


def scanned(words):
    """Every run by comparing each word with the one a period later."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:], strict=False)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


repeating = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(0, 9)).map(lambda x: x[0] * x[1])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(repeating, max_size=4).map(lambda parts: sum(parts, [])), min_size=1, max_size=5))
def test_runs_equal_scanning(texts):
    found = [[] for _ in texts]
    for text, *run in zip(*(x.tolist() for x in runs([np.array(t, np.int32) for t in texts])), strict=True):
        found[text].append(tuple(run))
    assert found == [scanned(t) for t in texts]


def test_texts_collapse_to_first_periods(spark):
    texts = {
        1: "see  Here a b\na b a b a b end",
        2: None,
        3: " \n",
        4: "no " * 5,
        5: "no " * 6,
        6: "x " + "a b c " * 50_000,
        7: "No no no no no no",
    }
    # Extra columns carry names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in [*texts.items(), (5, texts[5])]], "doc_id long, text string, kept string, runs int")
    rows = collapse_runs(docs, ["doc_id", "runs"]).drop("runs").collect()
    assert len(rows) == len(texts) + 1
    got = {r.doc_id: (r.n_words, r.collapsed) for r in rows}
    assert got == {
        1: (11, "see Here a b end"),
        2: (0, ""),
        3: (0, ""),
        4: (5, "no no no no no"),
        5: (6, "no"),
        6: (150_001, "x a b c"),
        7: (6, "No no no no no no"),
    }
    assert collapse_runs(docs.limit(0), ["doc_id"]).count() == 0
