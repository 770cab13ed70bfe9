"""Repairs conversations whose turns are damaged, by the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. The grammar is in Chomsky normal form: a symbol ``pq`` stands for turns
that take a conversation from state ``p`` to state ``q``, and becomes either ``pr rq`` or
one edited turn. A state is the initial of the last role, or ``-`` at the beginning. The
cell of a span of turns holds the least (cost, edits) of every symbol. Any split of a
span gives the same cell, since whatever happens in between passes through some state at
the split, so spans are put together by doubling their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: Initials of the roles that may come next in each state.
NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Spans of so many turns are remembered, as conversations share them.
SHARED_TURNS = 16

Cell = dict[tuple[str, str], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Of equally cheap edits the first in ASCII order stays.

    Equally cheap edits of one span never begin one another, as further insertions
    would cost more, so each half can be chosen by itself.
    """
    best: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for (s, q), (more, others) in right.items():
            if r == s:
                found = (cost + more, edits + others)
                best[p, q] = min(best.get((p, q), found), found)
    return best


def _insertions() -> Cell:
    """What inserted turns alone can do, up to as many as are ever useful."""
    one = {(p, q): (INSERT, "I") for p in NEXT for q in NEXT[p] if q in ROLES}
    some: Cell = {(p, p): (0, "") for p in NEXT}
    while (more := joined(some, {**one, **{(p, p): (0, "") for p in NEXT}})) != some:
        some = more
    return some


INSERTIONS = _insertions()


def _turn(kind: str) -> Cell:
    """One turn, kept, given another role or deleted, with insertions on both sides.

    ``kind`` is the role's initial, in upper case if the text is truncated, or ``x`` if the
    turn has to go.
    """
    edits: Cell = {(p, p): (DELETE, "D") for p in NEXT}
    if kind != "x":
        extra = TRUNCATED if kind.isupper() else 0
        edits |= {(p, q): (REROLE + extra, "R") for p in NEXT for q in NEXT[p] if q in ROLES}
        for p in NEXT:
            if (q := kind.lower()) in NEXT[p]:
                found = (extra, "K")
                edits[p, q] = min(edits.get((p, q), found), found)
    return joined(joined(INSERTIONS, edits), INSERTIONS)


def _doubled(cells: list[Cell]) -> Cell:
    while len(cells) > 1:
        cells = [joined(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTIONS


@lru_cache(maxsize=50_000)
def _shared(kinds: str) -> Cell:
    return _doubled([_turn(k) for k in kinds])


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """The least cost to make turns of these kinds a sound conversation, and the edits in order."""
    cell = _doubled([_shared(kinds[k : k + SHARED_TURNS]) for k in range(0, len(kinds), SHARED_TURNS)])
    return min(cell["-", "-"], cell["-", "a"])


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns after edits. A turn that is new or changes its role takes the only one that fits."""
    state, rest, result = "-", iter(turns), []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if state == "u" else "u"]
        result.append((role, text))
        state = role[0]
    return result


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults and cheapest repair of one conversation's ordered (turn, role, text)."""
    seen, kinds, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        said = text.rstrip(SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        kind = role[:1] if role[:1] in NEXT and role[:1] != "-" else "o"
        kinds.append("x" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
    cost, edits = cheapest_edits("".join(kinds))
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [role[:1] for _, role, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": edits,
        "repaired": [{"role": r, "text": t} for r, t in edited([(r, t) for _, r, t in turns], edits)],
    }


REPAIR = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    longs = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    result = pa.schema([*longs, ("audit", pa.string()), ("repaired", pa.list_(turn))])
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            some = batch.slice(k, 500)
            found = [repair([(t["turn"], t["role"], t["text"]) for t in turns]) for turns in some.column(1).to_pylist()]
            made = pa.RecordBatch.from_pylist(found, schema=result)
            yield pa.record_batch([some.column(0), *made.columns], names=["conv_id", *result.names])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Finds the faults of every conversation and the cheapest edits that make it sound.

    ``turns`` has conv_id, turn, role and text; turns are taken by number, null first, then
    by role and text. A turn's first fault counts: blank, a repeat of an earlier role and
    text, or truncated, that is, not ending in ``.``, ``!`` or ``?``. Blank and repeated turns
    have to go. Keeping a turn is free, a new role costs 3, deleting 4, inserting an empty
    turn 3, and a truncated turn that stays 3 more. ``audit`` holds the edits' initials
    (Keep, Rerole, Delete, Insert); of equally cheap ones, the first in ASCII order.

    Returns one row for each conv_id, a null one too, with the missing turn numbers
    (``gaps``), the faults, neighbours in the wrong order (``illegal``), cost, audit and the
    ``repaired`` turns. A null role or text counts as one space. ``conversations`` may name
    further conv_ids; without turns they are sound and empty. Other columns are ignored.
    A conversation is repaired as one row and has to fit into a task, like a document.
    """
    said = F.struct(
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    return whole.mapInArrow(_repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPAIR}")
