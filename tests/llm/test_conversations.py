"""Cheapest repairs of conversations equal an exhaustive search over all edits."""

from __future__ import annotations

import heapq
import random

from topiclake.llm.conversations import Turn, cheapest_edits, repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def exhaustive(turns):
    """Dijkstra over (cost, edits): the cheapest edits, ASCII-least among them."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        (fresh,) = NEXT[last].replace("s", "")
        heapq.heappush(heap, (cost + 3, edits + "I", i, fresh))
        if i < len(turns):
            turn = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if not turn.required:
                heapq.heappush(heap, (cost + 3 + 3 * turn.truncated, edits + "R", i + 1, fresh))
                if turn.initial and turn.initial in NEXT[last]:
                    heapq.heappush(heap, (cost + 3 * turn.truncated, edits + "K", i + 1, turn.initial))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for n in [0, 1, 2, 3] * 40 + [5, 8, 13] * 60 + [23, 24, 25, 48, 49, 100] * 8:
        turns = [Turn(rng.choice("suauauaua" + rng.choice(["", "x"])) if rng.random() < 0.95 else rng.choice(["", "x"]),
                      rng.random() < 0.15, False) for _ in range(n)]
        turns = [t._replace(truncated=not t.required and rng.random() < 0.2) for t in turns]
        assert cheapest_edits(turns) == exhaustive(turns), turns


def test_faults_edits_and_repaired_turns(spark):
    rows = [  # made-up chats with one fault each
        (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi.", None), (1, 2, "assistant", "Hello!", None),
        (2, 0, "user", "Hi.", None), (2, 0, "user", "Hi.", None), (2, 3, "assistant", "cut", None),
        (3, 5, "assistant", "Hello.", None), (4, None, None, None, None), (5, 1, "user", " \t\n", None), (5, 9, "tool", "42", None),
        (None, 1, "user", "Who?", None),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(df.repartition(3)).collect()}
    show = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [f"{t.role}:{t.text}" for t in r.repaired])
    assert {k: show(r) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", ["system:Be kind.", "user:Hi.", "assistant:Hello!"]),
        2: (2, 0, 1, 1, 1, 7, "KDK", ["user:Hi.", "assistant:cut"]),
        3: (0, 0, 0, 0, 0, 3, "IK", ["user:", "assistant:Hello."]),
        4: (0, 1, 0, 0, 0, 4, "D", []),
        5: (7, 1, 0, 1, 1, 8, "DD", []),
        None: (0, 0, 0, 0, 0, 3, "KI", ["user:Who?", "assistant:"]),
    }
    assert repair_conversations(df.limit(0)).count() == 0
