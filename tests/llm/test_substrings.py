"""Repeated byte strings against counting every one. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from vitrine.llm.substrings import remove_repeats


def counted(texts, length):
    """(bytes, removed spans, what is left) of each text."""
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        edges = [i for i in range(len(t) + 1) if gone[i] != (gone[i - 1] if i else 0)]
        yield len(t), [*zip(edges[::2], edges[1::2], strict=True)], bytes(b for b, g in zip(t, gone, strict=False) if not g)


@pytest.mark.parametrize("crowd", [1000, 1])
def test_repeats_equal_counting(spark, crowd):
    rng = random.Random(7)

    def letters(alphabet, n):
        return "".join(rng.choice(alphabet) for _ in range(n))

    shared = letters("abcd", 300)
    texts = [None, "", "a" * 100, "short"]
    for i in range(80):
        a = rng.randrange(250)
        texts.append(letters("ab", rng.randrange(40)) + shared[a : a + rng.randrange(90)] + "é" * (i % 3) + letters("efgh", 30))
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "short"), (30, texts[30]), (None, texts[31])]
    # Extra columns carry names that the operator uses itself.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, n int")
    found = remove_repeats(docs, ["doc_id", "n"], length=20, crowd=crowd).collect()
    got = sorted((r.doc_id or -1, r.n_bytes, [(s["from"], s["to"]) for s in r.removed], bytes(r.kept_text)) for r in found)
    want = counted([(t or "").encode() for _, t in rows], 20)
    assert got == sorted((i or -1, *w) for (i, _), w in zip(rows, want, strict=True))


def test_no_texts(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
