"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in pairs.  Rows are aligned to the alternating roles of every feasible length by
edit distance: keep a row, give it another role, delete it, or insert an empty turn.

All lengths end in the same roles, so one table of costs, counted from the end, holds the
alignments to all of them.  Only cells are filled that a repair no dearer than a known one
can reach: a band around the diagonal.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
DELETE, INSERT, KEEP, REROLE = "DIKR"
#: Costs of the edits; a truncated row that stays costs TRUNCATED on top.
DELETED, INSERTED, REROLED, TRUNCATED = 2, 5, 1, 5
_NEVER = 1 << 40

SCHEMA = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role:string,text:string>>")


class Row(NamedTuple):
    """What an alignment needs to know of a row."""

    initial: str      # of its role
    must_go: bool     # blank or a duplicate
    truncated: bool


def _known_cost(rows: tuple[Row, ...]) -> int:
    """The cost of a plain repair: sound rows stay in turn, all others go."""
    sound = [row.initial for row in rows if not row.must_go and not row.truncated]
    pairs = len(sound) // 2 * 2
    return (len(rows) - pairs) * DELETED + sum(a != b for a, b in zip(sound[:pairs], "ua" * pairs)) * REROLED


def _cost_table(rows: tuple[Row, ...], most: int) -> tuple[np.ndarray, int]:
    """``table[i, k]``: the least cost of aligning ``rows[i:]`` to the last ``r`` roles of an
    alternation that ends with the assistant, for ``r = len(rows) - i + k - below``.
    Returns the table and ``below``; costs beyond ``most`` may be missing."""
    below, above = most // DELETED, most // INSERTED
    table = np.full((len(rows) + 1, below + above + 2), _NEVER, np.int64)
    steps = np.arange(below + above + 1) * INSERTED
    table[-1, below:-1] = steps[:above + 1]
    for i in range(len(rows) - 1, -1, -1):
        row, later = rows[i], table[i + 1]
        left = np.arange(len(steps)) + len(rows) - i - below
        costs = later[1:] + DELETED
        if not row.must_go:
            wanted_user = left % 2 == 0
            fits = np.where(wanted_user, row.initial == "u", row.initial == "a")
            stay = np.where(fits, 0, REROLED) + TRUNCATED * row.truncated
            costs = np.where(left > 0, np.minimum(costs, later[:-1] + stay), costs)
        costs[left < 0] = _NEVER
        table[i, :-1] = np.minimum.accumulate(costs - steps) + steps
    return np.minimum(table, _NEVER), below


@functools.lru_cache(maxsize=10_000)
def cheapest_edits(rows: tuple[Row, ...]) -> tuple[int, str]:
    """The least cost of a repair and its edits' letters in order, of equally cheap ones the
    first by ASCII."""
    most = min(_known_cost(rows), len(rows) * DELETED)
    table, below = _cost_table(rows, most)
    count = len(rows)

    def cost(i: int, left: int) -> int:
        k = left - count + i + below
        return int(table[i, k]) if left >= 0 and 0 <= k < table.shape[1] else _NEVER

    def trace(i: int, left: int) -> str:
        edits = []
        while i < count or left:
            now = cost(i, left)
            if i < count and cost(i + 1, left) + DELETED == now:
                edits.append(DELETE)
                i += 1
            elif left and cost(i, left - 1) + INSERTED == now:
                edits.append(INSERT)
                left -= 1
            else:
                edits.append(KEEP if rows[i].initial == "au"[left % 2 == 0] else REROLE)
                i, left = i + 1, left - 1
        return "".join(edits)

    # Each way to begin: its cost, the edits up to there, the next row and the roles left.
    begins = [(cost(0, left), "", 0, left) for left in range(0, count + most // INSERTED + 1, 2)]
    for i, row in enumerate(rows):
        if row.initial == "s" and not row.must_go:  # rows before a system turn go
            begins += [(i * DELETED + TRUNCATED * row.truncated + cost(i + 1, left), DELETE * i + KEEP, i + 1, left)
                       for left in range(2, count - i + most // INSERTED + 1, 2)]
    least = min(begin[0] for begin in begins)
    return least, min(edits + trace(i, left) for total, edits, i, left in begins if total == least)


def apply_edits(edits: str, roles: list[str | None], texts: list[str | None]) -> list[dict]:
    """The repaired turns."""
    turns, at, expected = [], 0, "user"
    for edit in edits:
        if edit in (KEEP, REROLE):
            turns.append({"role": roles[at] if edit == KEEP else expected, "text": texts[at]})
        elif edit == INSERT:
            turns.append({"role": expected, "text": ""})
        at += edit != INSERT
        if edit != DELETE:
            expected = "assistant" if turns[-1]["role"][0] == "u" else "user"
    return turns


def repair(numbers: list[int | None], roles: list[str | None], texts: list[str | None]) -> tuple:
    """One conversation's values for :data:`SCHEMA`, from its rows in order."""
    rows, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        said = (text or "").rstrip(WHITE_SPACE)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in SENTENCE_ENDS else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        rows.append(Row((role or "")[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    initials = [row.initial for row in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    known = {number for number in numbers if number is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    cost, edits = cheapest_edits(tuple(rows))
    return gaps, *faults.values(), illegal, cost, edits, apply_edits(edits, roles, texts)


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, counts of faults, the ``cost`` and ``audit`` (edits)
    of the cheapest repair, and the repaired ``turns``.

    Rows go by ``turn``, nulls first, then by role and text.  A row's first fault counts:
    ``blank`` (no text), ``duplicate`` (role and text came before) or ``truncated`` (no end of
    a sentence).  ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    may not follow each other.  A null text is blank, a null role fits nowhere, and rows
    with a null id form a conversation.  Other columns are ignored; no rows give no rows.

    A worker holds one conversation at a time, which has to fit in a row anyway.
    """
    kind = rows.schema[conversation].dataType.simpleString()
    dealt = (rows.select(F.col(conversation).alias("id"), F.col(turn).cast("long").alias("turn"),
                         F.col(role).alias("role"), F.col(text).alias("text"))
             .repartition("id").sortWithinPartitions("id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*(part.split()[0] for part in SCHEMA.split(", "))]
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]

        def result(parts: list[pa.RecordBatch], stops: list[int]) -> pa.RecordBatch:
            data = pa.Table.from_batches(parts).slice(0, stops[-1])
            numbers, roles, texts = (data.column(c).to_pylist() for c in ("turn", "role", "text"))
            starts = [0, *stops[:-1]]
            found = [repair(numbers[a:b], roles[a:b], texts[a:b]) for a, b in zip(starts, stops)]
            ids = data.column("id").take(pa.array(starts)).combine_chunks()
            return pa.RecordBatch.from_arrays(
                [ids, *(pa.array(values, kind) for values, kind in zip(zip(*found), types))], ["id", *names])

        waiting: list[pa.RecordBatch] = []  # begins with a conversation that may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_pylist()
            ends = [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]]
            before = sum(part.num_rows for part in waiting)
            if waiting and waiting[-1].column(0)[-1].as_py() != ids[0]:
                ends.insert(0, 0)
            waiting.append(batch)
            if ends:
                yield result(waiting, [before + end for end in ends])
                waiting = [batch.slice(ends[-1])]
        if waiting:
            yield result(waiting, [sum(part.num_rows for part in waiting)])

    return dealt.mapInArrow(run, f"id {kind}, {SCHEMA}").withColumnRenamed("id", conversation)
