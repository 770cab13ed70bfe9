"""Personal data in texts: exact patterns, and weakly supervised extra spans.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain form are
found by fixed patterns and always count. Looser forms ("name (at) host.com", a phone
number without a country code, a grouped number that fails its checksum) are candidates
on which several labelers vote: the pattern's own check, gazetteers and the words
around. No labels exist, so expectation-maximisation estimates from the votes alone how
reliable each labeler is, and the resulting posteriors train the final classifier
of spans. Spark counts the vote patterns over all documents; there are at most 3 to the
power of the number of labelers for each kind, so the driver gets a small table however
many documents there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("check", "gazetteer", "context", "shape")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive repeats after a look-behind match what the plain patterns match from the
# left, without trying a long run of digits again from each of its digits.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[a-zA-Z]{2,63})+", re.I)
_LOOSE_PHONE = re.compile(r"(?<![\w+.(-])(?:\([0-9]{2,4}\)|0[0-9]{1,4})(?:[ .-][0-9]{2,5}){2,4}(?![\w-])")

#: Words near a span that speak for its kind, and words that speak against any kind.
NEAR = {
    "email": {"mail", "email", "e-mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "client"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "amex"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "whatsapp"},
}
AGAINST = {"version", "isbn", "issn", "order", "invoice", "sku", "license", "licence", "section"}
#: Endings of common mail hosts, and leading digits of card issuers.
HOST_ENDINGS = {"com", "net", "org", "edu", "gov", "io", "de", "fr", "es", "uk", "eu"}
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _DOMAIN.match(text, at + 1)):
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(done, at + 1))


def plain_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans in their plain form by kind and place, and numbers of a card's length that fail its checksum."""
    found, failed = [("email", a, b) for a, b in _emails(text)], []
    if not _DIGIT.search(text):
        return found, failed
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups()):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19:
            (found if luhn(digits) else failed).append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found, failed


def votes(text: str, kind: str, start: int, end: int, checked: bool) -> int:
    """The labelers' votes on a span as one number in base 3: 0 no opinion, 1 against, 2 for."""
    span = text[start:end]
    digits = re.sub(r"[^0-9]", "", span)
    if kind == "email":
        gazetteer = 2 if span.rpartition(".")[2].lower().strip() in HOST_ENDINGS else 0
    elif kind == "card":
        gazetteer = 2 if digits.startswith(ISSUERS) else 1
    elif kind == "ip":
        gazetteer = 1 if digits[:1] == "0" or span.startswith(("10.", "127.", "192.168.")) else 0
    else:
        gazetteer = 2 if span[0] in "+(" else 0
    around = set(re.findall(r"[a-z-]+", (text[max(0, start - 40) : start] + " " + text[end : end + 20]).lower()))
    context = 2 if around & NEAR[kind] else 1 if around & AGAINST else 0
    alone = not text[max(0, start - 1) : start].isalnum() and not text[end : end + 1].isalnum()
    shape = 2 if alone else 1
    return sum(v * 3**k for k, v in enumerate((2 if checked else 1, gazetteer, context, shape)))


def candidates(text: str) -> list[tuple[str, int, int, bool, int]]:
    """(kind, start, end, plain form, votes) of all plain spans and of looser ones that overlap none of them."""
    plain, failed = plain_spans(text)
    loose = list(failed)
    if "at)" in text or "at]" in text or "AT)" in text:
        loose += [("email", m.start(), m.end()) for m in _LOOSE_EMAIL.finditer(text)]
    if _DIGIT.search(text):
        loose += [("phone", m.start(), m.end()) for m in _LOOSE_PHONE.finditer(text)]
    out, last = [(k, a, b, True, votes(text, k, a, b, True)) for k, a, b in plain], 0
    taken = sorted((a, b) for _, a, b in plain)
    starts = np.array([a for a, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([b for _, b in taken], np.int64)) if taken else starts
    for kind, a, b in sorted(loose, key=lambda s: (s[1], -s[2])):
        before = int(np.searchsorted(starts, b))
        if a >= last and not (before and ends[before - 1] > a):
            out.append((kind, a, b, False, votes(text, kind, a, b, False)))
            last = b
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(k, v) for t in batch.column(0).to_pylist() if t for k, _, _, _, v in candidates(t)]
        yield pa.record_batch({"kind": pa.array([k for k, _ in found], pa.string()), "votes": pa.array([v for _, v in found], pa.int64())})


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The posterior of each vote pattern, by expectation-maximisation over the labelers' reliabilities.

    Each labeler has a chance of each vote for true and for false spans, smoothed by one
    made-up vote; it starts as right three times in four.
    """
    n = patterns.shape[1]
    says = np.tile(np.array([[[0.4, 0.45, 0.15], [0.4, 0.15, 0.45]]]), (n, 1, 1))
    share = 0.5
    for _ in range(rounds):
        true = np.log(share) + sum(np.log(says[k, 1, patterns[:, k]]) for k in range(n))
        false = np.log(1 - share) + sum(np.log(says[k, 0, patterns[:, k]]) for k in range(n))
        posterior = 1 / (1 + np.exp(np.clip(false - true, -50, 50)))
        share = (counts @ posterior + 1) / (counts.sum() + 2)
        for k, vote in product(range(n), range(3)):
            is_it = (patterns[:, k] == vote) * counts
            says[k, 1, vote] = (is_it @ posterior + 1) / (counts @ posterior + 3)
            says[k, 0, vote] = (is_it @ (1 - posterior) + 1) / (counts @ (1 - posterior) + 3)
    return posterior


def _classifier(patterns: np.ndarray, counts: np.ndarray, target: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on one-hot votes, fitted to the posteriors."""
    x = np.concatenate([np.ones((len(patterns), 1)), *[patterns[:, k : k + 1] == v for k in range(patterns.shape[1]) for v in (1, 2)]], 1).astype(float)
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        weights += 2.0 * (x.T @ (share * (target - p)) - 1e-4 * weights)
    return weights


def train_span_classifier(docs: DataFrame, text_col: str = "text") -> dict[str, list[float]]:
    """The final classifier's weights for each kind, learned from the votes on all documents.

    A kind without candidates gets no weights, and then no extra spans.
    """
    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(_voted, "kind string, votes long").groupBy("kind", "votes").count()
    seen: dict[str, list[tuple[int, int]]] = {}
    for r in counted.collect():
        seen.setdefault(r.kind, []).append((r.votes, r["count"]))
    model = {}
    for kind, rows in seen.items():
        rows.sort()
        patterns = np.array([[v // 3**k % 3 for k in range(len(LABELERS))] for v, _ in rows])
        counts = np.array([c for _, c in rows], float)
        model[kind] = _classifier(patterns, counts, estimate(patterns, counts)).tolist()
    return model


def accepts(model: dict[str, list[float]], kind: str, vote: int) -> bool:
    if kind not in model:
        return False
    bias, *weights = model[kind]
    digits = [vote // 3**k % 3 for k in range(len(LABELERS))]
    return bias + sum(weights[2 * k + d - 1] for k, d in enumerate(digits) if d) > 0


def _detected(batches: Iterator[pa.RecordBatch], model: dict[str, list[float]], kind_of: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, masked = [], []
        for text in batch.column("text__").to_pylist():
            found = [s for s in candidates(text) if s[3] or accepts(model, s[0], s[4])] if text else []
            spans.append([{"kind": k, "start": a, "end": b, "plain": p} for k, a, b, p, _ in found])
            if found:
                parts, done = [], 0
                for k, a, b, *_ in sorted(found, key=lambda s: (s[1], -s[2])):
                    if b > done:
                        parts += [text[done : max(a, done)], f"<{k}>" if a >= done else ""]
                        done = b
                text = "".join([*parts, text[done:]])
            masked.append(text)
        kept = batch.drop_columns(["text__"])
        yield kept.append_column("spans", pa.array(spans, kind_of)).append_column("masked_text", pa.array(masked, pa.string()))


def find_personal_data(docs: DataFrame, model: dict[str, list[float]], keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns with ``spans`` and ``masked_text``.

    ``spans`` lists (kind, start, end, plain) by kind and place, in code points with the
    end exclusive; ``plain`` marks the fixed patterns' spans, which don't depend on the
    model. ``masked_text`` has each span replaced by its kind in angle brackets. A null
    text has no spans and stays null.
    """
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("text__"))
    span = "array<struct<kind:string,start:long,end:long,plain:boolean>>"
    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))
    schema = rows.drop("text__").withColumns({"spans": F.lit(None).cast(span), "masked_text": F.lit(None).cast("string")}).schema
    return rows.mapInArrow(lambda it: _detected(it, model, kind_of), schema)
