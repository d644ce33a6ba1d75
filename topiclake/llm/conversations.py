"""Repair of damaged conversations by iterative-deepening A*.

A chat model needs turns in the order: an optional system turn, then user and
assistant in turn, ending with the assistant. :func:`repair_conversations` finds the
cheapest edits that lead there:

* ``K`` keep a turn: 0;
* ``R`` change its role to user or assistant: 3;
* ``D`` delete it: 4, the only choice for blank and repeated turns;
* ``I`` insert an empty user or assistant turn: 3.

A truncated turn that stays costs 3 more. Among equally cheap repairs the one whose
edits come first in ASCII order wins.

The search walks the turns depth first in that order, under a cost bound that grows
until a path is accepted; so the first one is the answer. States that failed are kept
with the budget they failed on and are not entered again with less. Long conversations
are solved from their end in stretches of ``STRETCH`` turns, whose costs from every
state bound the stretch before. That keeps the work in proportion to the length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = 24
#: What may follow the last kept turn: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: Cost and edits that complete a conversation after its last turn.
COMPLETE = ((0, ""), (6, "II"), (3, "I"), (0, ""))
KEEP, INSERT, REROLE, DELETE, TRUNCATED = 0, 3, 3, 4, 3

LAST_VISIBLE = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
NAMES = {USER: "user", ASSISTANT: "assistant"}

RESULT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string, text:string>>")


class Turn(NamedTuple):
    initial: str
    required: bool  # blank or repeated: must go
    truncated: bool

    @property
    def least(self) -> int:
        """No edit of this turn costs less."""
        if self.required:
            return DELETE
        return min(DELETE, (KEEP if self.initial in ("s", "u", "a") else REROLE) + TRUNCATED * self.truncated)


def _search(turns: list[Turn], start: int, after: list[tuple[int, str]]) -> tuple[int, str, int]:
    """Cost, edits and last state of the best way through ``turns``; ``after`` has the cost of what follows each state."""
    least = [min(cost for cost, _ in after)]
    for turn in reversed(turns):
        least.append(least[-1] + turn.least)
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def walk(i: int, state: int, budget: int) -> tuple[str, int] | None:
        if i == len(turns):
            return ("", state) if after[state][0] <= budget else None
        if least[i] > budget or failed.get((i, state), -1) >= budget:
            return None
        turn = turns[i]
        (other,) = (s for s in FOLLOWS[state].values() if s != SYSTEM)
        stay = TRUNCATED * turn.truncated
        moves = [("D", DELETE, i + 1, state), ("I", INSERT, i, other)]
        if not turn.required:
            if turn.initial in FOLLOWS[state]:
                moves.append(("K", KEEP + stay, i + 1, FOLLOWS[state][turn.initial]))
            moves.append(("R", REROLE + stay, i + 1, other))
        for edit, cost, j, then in moves:
            if cost <= budget and (rest := walk(j, then, budget - cost)):
                return edit + rest[0], rest[1]
        failed[i, state] = budget
        return None

    bound = least[0]
    while not (found := walk(0, start, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and edits of the best repair."""
    after, steps = list(COMPLETE), []
    for begin in range(STRETCH * ((len(turns) - 1) // STRETCH), -1, -STRETCH) if turns else ():
        found = [_search(turns[begin : begin + STRETCH], state, after) for state in range(4)]
        steps.append(found)
        after = [(cost, "") for cost, _, _ in found]
    cost, state, audit = after[START][0], START, []
    for found in reversed(steps):
        _, edits, state = found[state]
        audit.append(edits)
    return cost, "".join(audit) + COMPLETE[state][1]


def _repaired(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    out, state, rest = [], START, iter(rows)
    for edit in audit:
        role, text = next(rest) if edit != "I" else ("", "")
        if edit == "D":
            continue
        state = FOLLOWS[state][role[:1]] if edit == "K" else next(s for s in FOLLOWS[state].values() if s != SYSTEM)
        out.append({"role": role if edit == "K" else NAMES[state], "text": text})
    return out


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given as ``turn, role, text`` in order."""
    seen, turns = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        last = LAST_VISIBLE.search(text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = cheapest_edits(turns)
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": audit, "repaired": _repaired([(role, text) for _, role, text in rows], audit),
    }


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, the cost and initials of the cheapest edits, and the repaired turns.

    Turns are taken by ``turn``, nulls first, then by role and text. Null roles and texts
    count as one space. A turn's first fault counts: ``blank`` (nothing but white
    space), ``duplicate`` (an earlier turn has the same role and text) or ``truncated``
    (it does not end in ``.``, ``!`` or ``?``). ``gaps`` are missing turn numbers and
    ``illegal`` neighbours that may not follow each other. Rows with a null ``conv_id``
    form one conversation; other columns are ignored; an empty table gives no rows.
    A conversation is repaired as a whole, so its turns meet in one task.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    schema = RESULT.format(id=conversations.schema["conv_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done, size = [], 0
        for conv_id, own in groupby(turns, key=lambda row: row[0]):
            rows = [row[1:] for row in own]
            done.append({"conv_id": conv_id} | repair(rows))
            size += sum(len(text) for _, _, text in rows) + 100
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    empty = conversations.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(empty.schema)
    return rows.mapInArrow(run, schema)
