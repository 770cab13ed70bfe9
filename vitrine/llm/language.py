"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one
vector: the letters' vectors, permuted by their position, are multiplied. A text is the
sum of its runs' vectors, a language the sum of its training texts, and a text gets the
language whose profile has the largest cosine with it.

Runs are counted per language on the executors; only one profile vector per language
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
LETTERS = 48
RUNS = LETTERS**3


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point below 65,536: 0 for no letter, 1 to 26 for a to z, then shared codes for other letters."""
    codes = np.zeros(65_537, np.int32)
    for p in range(65_536):
        c = chr(p)
        if c.isalpha():
            low = ord(c.lower()[0])
            codes[p] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return codes


@lru_cache(maxsize=10_000)
def rare_code(point: int) -> int:
    """The code of a code point from 65,536 on: one for all letters, none for pictures and signs."""
    return 27 if chr(point).isalpha() else 0


@lru_cache(maxsize=1)
def run_vectors() -> np.ndarray:
    """The bound vector of every run of three letters, one row per run number."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(RUNS, DIMENSIONS)


def runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and counts of the runs of three around each letter; a text's ends count as gaps."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[0], letter_codes()[np.minimum(points, 65_536)], [0]])
    for i in np.flatnonzero(points > 65_535).tolist():
        codes[i + 1] = rare_code(int(points[i]))
    found = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
    return np.unique(found[codes[1:-1] > 0], return_counts=True)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            at, n = runs(text)
            totals.setdefault(lang, np.zeros(RUNS, np.int64))[at] += n
    for lang, n in totals.items():
        at = np.flatnonzero(n)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "run": pa.array(at), "n": pa.array(n[at])})


def _bundled(rows: pd.DataFrame) -> pd.DataFrame:
    profile = rows["n"].to_numpy(np.float64) @ run_vectors()[rows["run"].to_numpy()]
    return pd.DataFrame({"lang": rows["lang"].iloc[:1], "profile": [profile / (np.linalg.norm(profile) or 1)]})


def language_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """One unit vector for each language value of the labelled rows; rows without text or label are left out."""
    rows = docs.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).dropna()
    counted = rows.mapInArrow(_counted, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    bundled = counted.groupBy("lang").applyInPandas(_bundled, "lang string, profile array<double>")
    return {r.lang: np.array(r.profile) for r in sorted(bundled.collect(), key=lambda r: r.lang)}


def _identified(batches: Iterator[pa.RecordBatch], names: list[str], profiles: np.ndarray) -> Iterator[pa.RecordBatch]:
    vectors = run_vectors()
    for batch in batches:
        langs, scores = [], []
        for text in batch.column("text__").to_pylist():
            at, n = runs(text)
            if not len(at) or not names:
                langs.append("und")
                scores.append(0.0)
                continue
            v = np.zeros(DIMENSIONS, np.float32)
            for k in range(0, len(at), 1024):
                v += n[k : k + 1024].astype(np.float32) @ vectors[at[k : k + 1024]].astype(np.float32)
            cosines = profiles @ v / (np.linalg.norm(v) or 1)
            best = int(np.argmax(cosines))
            langs.append(names[best])
            scores.append(float(min(1.0, max(0.0, cosines[best]))))
        kept = batch.drop_columns(["text__"])
        yield kept.append_column("lang_pred", pa.array(langs, pa.string())).append_column("score", pa.array(scores, pa.float64()))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` (the cosine, 0 to 1).

    A null text or one without letters is ``und`` with score 0, as is every text when
    there are no profiles. Equal cosines go to the first language in alphabetical order.
    """
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("text__"))
    schema = rows.drop("text__").withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    names, matrix = list(profiles), np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS)
    return rows.mapInArrow(lambda it: _identified(it, names, matrix), schema)
