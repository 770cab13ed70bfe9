"""A hidden Markov language model: latent states emit word classes, classes emit words.

Frequent words are classes of their own and the others share classes by their last
letters, so the latent part of the model has a fixed size. Baum-Welch trains it: every
task runs the forward and backward recursions over its documents and returns expected
counts, which Spark sums. How likely a class emits a word follows from the word's count
in the training texts. That table has every word and grows with the corpus; it is
never gathered. Counts of the most frequent words travel to the scoring tasks in a
table of bounded size, and the remaining words are joined with theirs.

The scaled forward recursion gives the exact probability of each whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import utf8, words
from vitrine.storage import checkpointed

STATES = 8
OWN_CLASSES = 3_000
SHARED_CLASSES = 1_000
CLASSES = 1 + OWN_CLASSES + SHARED_CLASSES
KNOWN_WORDS = 200_000
SEGMENT = 256
END = 0


@dataclass
class WordClasses(dict):
    """Class numbers of words: 0 ends a text, then the most frequent words, then shared endings."""

    frequent: dict[bytes, int] = field(default_factory=dict)

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self.frequent.get(word)
        if found is None:
            found = 1 + OWN_CLASSES + crc32(word.strip(b".,;:!?|")[-3:]) % SHARED_CLASSES
        self[word] = found
        return found


@dataclass
class LanguageModel:
    """Latent parameters and class totals on the driver, word counts as a table."""

    counts: DataFrame
    frequent: dict[bytes, int]
    top: dict[bytes, int]
    tokens: int
    distinct: int
    texts: int
    class_size: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(c: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(c.keys(), pa.binary()), "n": pa.array(c.values(), pa.int64())})

    seen: Counter = Counter()
    for batch in batches:
        for text in utf8(batch.column(0)):
            seen.update(words(text))
            if len(seen) > 500_000:
                yield rows(seen)
                seen = Counter()
    yield rows(seen)


def _class_totals(batches: Iterator[pa.RecordBatch], frequent: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    of, total = WordClasses(frequent=frequent), np.zeros(CLASSES)
    for batch in batches:
        at = np.fromiter(map(of.__getitem__, batch.column(0).to_pylist()), np.int64, batch.num_rows)
        total += np.bincount(at, batch.column(1).to_numpy() + 1, CLASSES)
    yield pa.record_batch({"class": pa.array(np.arange(CLASSES)), "n": pa.array(total)})


def _coded(batches: Iterator[pa.RecordBatch], frequent: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    of = WordClasses(frequent=frequent)
    for batch in batches:
        codes = [np.array([*map(of.__getitem__, words(t)), END], np.uint16).tobytes() for t in utf8(batch.column(0))]
        yield pa.record_batch({"codes": pa.array(codes, pa.binary())})


def _groups(sequences: list[np.ndarray], tokens: int = 400_000) -> Iterator[list[int]]:
    """Sequence numbers, longest first, in groups of about so many tokens."""
    group, held = [], 0
    for i in sorted(range(len(sequences)), key=lambda i: -len(sequences[i])):
        group.append(i)
        held += len(sequences[i])
        if held >= tokens:
            yield group
            group, held = [], 0
    if group:
        yield group


class Recursion:
    """The scaled forward and backward recursions over many sequences side by side."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.by_class = start, moves, np.ascontiguousarray(emits.T)

    def _steps(self, sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
        lengths = np.array([len(s) for s in sequences])
        flat, first = np.concatenate(sequences), np.concatenate([[0], np.cumsum(lengths)[:-1]])
        alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        for t, n in enumerate(alive):
            yield flat[first[:n] + t]

    def log10(self, sequences: list[np.ndarray]) -> np.ndarray:
        """log10 of each sequence's probability; the sequences come longest first."""
        total, a = np.zeros(len(sequences)), None
        for codes in self._steps(sequences):
            a = (self.start if a is None else a[: len(codes)] @ self.moves) * self.by_class[codes]
            scale = a.sum(1)
            a /= scale[:, None]
            total[: len(codes)] += np.log10(scale)
        return total

    def expected(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, moves between states, and emissions by class."""
        steps, ahead, scales = list(self._steps(sequences)), [], []
        for codes in steps:
            a = (ahead[-1][: len(codes)] @ self.moves if ahead else self.start) * self.by_class[codes]
            scales.append(a.sum(1)[:, None])
            ahead.append(a / scales[-1])
        moves, back = np.zeros_like(self.moves), np.ones_like(ahead[-1])
        shares = [ahead[-1]]
        for t in range(len(steps) - 2, -1, -1):
            later = self.by_class[steps[t + 1]] * back / scales[t + 1]
            moves += ahead[t][: len(later)].T @ later
            back = np.ones_like(ahead[t])
            back[: len(later)] = later @ self.moves.T
            shares.append(ahead[t] * back)
        codes, share = np.concatenate(steps[::-1]), np.concatenate(shares)
        emits = np.array([np.bincount(codes, share[:, k], CLASSES) for k in range(len(self.start))])
        return shares[-1].sum(0), moves * self.moves, emits


def _expected(batches: Iterator[pa.RecordBatch], recursion: Recursion) -> Iterator[pa.RecordBatch]:
    k = len(recursion.start)
    total = np.zeros(k + k * k + k * CLASSES)
    for batch in batches:
        whole = [np.frombuffer(c, np.uint16) for c in batch.column(0).to_pylist()]
        parts = [c[i : i + SEGMENT] for c in whole for i in range(0, len(c), SEGMENT)]
        for group in _groups(parts):
            total += np.concatenate([x.ravel() for x in recursion.expected([parts[i] for i in group])])
    at = np.flatnonzero(total)
    yield pa.record_batch({"at": pa.array(at), "n": pa.array(total[at])})


def _most_frequent(counts: DataFrame) -> dict[bytes, int]:
    """At most ``KNOWN_WORDS`` words, most frequent first: all words above the count that keeps to that size.

    Counts from 10,000 on are told apart by powers of two, so few numbers are collected.
    """
    power = F.expr("shiftleft(1L, length(bin(n)) - 1)")
    step = F.when(F.col("n") < 10_000, F.col("n")).otherwise(F.greatest(power, F.lit(10_000)))
    by_count = counts.groupBy(step.alias("n")).agg(F.count(F.lit(1)).alias("words"))
    held, least = 0, None
    for n, words_with in by_count.orderBy(F.desc("n")).collect():
        held += words_with
        if held > KNOWN_WORDS:
            break
        least = n
    if least is None:
        return {}
    rows = [(r.n, bytes(r.word)) for r in counts.where(F.col("n") >= least).collect()]
    return {w: n for n, w in sorted(rows, key=lambda r: (-r[0], r[1]))}


def train(docs: DataFrame, text_col: str = "text", states: int = STATES, rounds: int = 6) -> LanguageModel:
    """Learns from all whole texts of ``docs``; a null text counts as an empty one.

    Baum-Welch runs ``rounds`` times over the texts, in segments of ``SEGMENT`` words,
    from a fixed random start. Each task returns at most one number for each model
    parameter.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counts = checkpointed(texts.mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    n_texts = texts.count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    top = _most_frequent(counts)
    own = counts.orderBy(F.desc("n"), "word").limit(OWN_CLASSES).collect()
    frequent = {bytes(r.word): i + 1 for i, r in enumerate(own)}

    sized = counts.mapInArrow(lambda it: _class_totals(it, frequent), "class long, n double").groupBy("class").agg(F.sum("n").alias("n"))
    size = np.zeros(CLASSES)
    for r in sized.collect():
        size[r["class"]] = r.n
    size[END] = n_texts
    size[1 + OWN_CLASSES :] += 1

    rng = np.random.default_rng(3)
    usual = (size + 0.5) / (size + 0.5).sum()
    emits = usual * np.exp(rng.normal(0, 0.7, (states, CLASSES)))
    emits /= emits.sum(1, keepdims=True)
    start, moves = np.full(states, 1 / states), np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    coded = checkpointed(texts.mapInArrow(lambda it: _coded(it, frequent), "codes binary"))
    for _ in range(rounds if n_texts else 0):
        now = Recursion(start, moves, emits)
        summed = coded.mapInArrow(lambda it, r=now: _expected(it, r), "at long, n double").groupBy("at").agg(F.sum("n").alias("n"))
        total = np.zeros(states + states**2 + states * CLASSES)
        for at, n in summed.collect():
            total[at] = n
        start = total[:states] + 0.1
        moves = total[states : states + states**2].reshape(states, states) + 0.1
        # Each state's classes lean on their usual shares, so none is impossible.
        emits = total[states + states**2 :].reshape(states, CLASSES) + 50 * usual
        start, moves, emits = start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True)
    return LanguageModel(counts, frequent, top, sums.n + n_texts, sums.v + (n_texts > 0), n_texts, size, start, moves, emits)


def _scored(batches: Iterator[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    of, recursion = WordClasses(frequent=model["frequent"]), model["recursion"]
    logs, known = model["logs"], model["top"].__contains__
    inside = np.log10(np.maximum(model["class_size"], 1))
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            codes, sums, found, rare = [], [], [], []
            for text in utf8(part.column("text__")):
                ws = words(text)
                codes.append(np.array([*map(of.__getitem__, ws), END], np.uint16))
                frequent = list(filter(known, ws))
                sums.append(float(np.fromiter(map(logs.__getitem__, frequent), np.float64, len(frequent)).sum()))
                found.append(len(frequent))
                rare.append([w for w in ws if not known(w)] if len(frequent) < len(ws) else [])
            likely = np.array([-inside[c[:-1]].sum() for c in codes])
            for group in _groups(codes):
                likely[group] += recursion.log10([codes[i] for i in group])
            out = part.drop_columns(["text__"])
            columns = {
                "row__": pa.array(np.arange(row, row + part.num_rows)),
                "n_tokens": pa.array([len(c) for c in codes], pa.int64()),
                "found__": pa.array(found, pa.int64()),
                "sum__": pa.array(sums, pa.float64()),
                "latent__": pa.array(likely),
                "rare__": pa.array(rare, pa.list_(pa.binary())),
            }
            row += part.num_rows
            for name, values in columns.items():
                out = out.append_column(name, values)
            yield out


def score(docs: DataFrame, model: LanguageModel, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the whole text and its end under the model, and
    ``base_score`` the one under word frequencies alone. Words are lower-case runs
    without ASCII white space; ``n_known`` of them occur in the training texts. A null
    text is scored as an empty one. Repeated rows are scored each.
    """
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("text__"))
    names = rows.drop("text__").columns
    extra = "row__ long, n_tokens long, found__ long, sum__ double, latent__ double, rare__ array<binary>"
    schema = rows.drop("text__").schema
    for part in docs.sparkSession.createDataFrame([], extra).schema:
        schema = schema.add(part)
    sent = {
        "frequent": model.frequent,
        "recursion": Recursion(model.start, model.moves, model.emits),
        "top": model.top,
        "logs": {w: float(np.log10(n + 1)) for w, n in model.top.items()},
        "class_size": model.class_size,
    }
    shared = docs.sparkSession.sparkContext.broadcast(sent)
    scored = checkpointed(rows.mapInArrow(lambda it: _scored(it, shared.value), schema))
    rare = scored.select("row__", F.explode("rare__").alias("word")).join(model.counts, "word")
    rare = rare.groupBy("row__").agg(F.count(F.lit(1)).alias("rare_found"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    told = F.col("sum__") + F.coalesce("rare_sum", F.lit(0.0))
    ends = float(np.log10(model.texts + 1))
    return scored.join(rare, "row__", "left").select(
        *names,
        "n_tokens",
        (F.col("found__") + F.coalesce("rare_found", F.lit(0)) + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (told + ends - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (told + F.col("latent__")).alias("score"),
    )
