"""The search by subsets for the best users of a tag set equals adding up every record."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from topiclake.operators import routing
from topiclake.operators.routing import best_users


@pytest.mark.parametrize("seed, most", [(1, 1), (2, 3), (3, 40), (4, 400)])
def test_best_users_equal_brute_force(spark, seed, most):
    rng = random.Random(seed)
    tags = [f"t{i}" for i in range(12)]
    records = {}
    for user in range(120):
        for tag in rng.sample(tags, rng.choice([1, 1, 2, 4, 8])):
            records[user, tag] = int(most ** rng.random())
    for user in range(90):  # one tag that most users know
        records.setdefault((user, "t0"), 1)
    sets = {tuple(sorted(rng.sample(tags, rng.randint(1, 5)))) for _ in range(60)} | {("t0", "unknown"), ("unknown",)}
    table = spark.createDataFrame([(u, t, n) for (u, t), n in records.items()], "user_id long, tag string, n long")
    got = defaultdict(list)
    for r in best_users(spark.createDataFrame([(list(s),) for s in sets], "tags array<string>"), table, 4).orderBy("rank").collect():
        got[tuple(r.tags)].append((r.user_id, r.points))
    for tag_set in sets:
        points = defaultdict(int)
        for (user, tag), n in records.items():
            if tag in tag_set:
                points[user] += n
        assert got[tag_set] == sorted(points.items(), key=lambda p: (-p[1], p[0]))[:4], tag_set


def test_long_tag_sets_add_up_every_record(spark, monkeypatch):
    monkeypatch.setattr(routing, "SUBSET_TAGS", 2)
    records = spark.createDataFrame([(1, "a", 2), (1, "b", 2), (2, "c", 3), (3, "a", 1)], "user_id long, tag string, n long")
    sets = spark.createDataFrame([(["a", "b", "c"],), (["a", "c"],)], "tags array<string>")
    got = {(*r.tags, r["rank"]): (r.user_id, r.points) for r in best_users(sets, records, 2).collect()}
    assert got == {("a", "b", "c", 1): (1, 4), ("a", "b", "c", 2): (2, 3), ("a", "c", 1): (2, 3), ("a", "c", 2): (1, 2)}


def test_sets_that_share_a_common_tag_do_not_meet_all_its_users(spark):
    """Many users know one tag of many sets, and each set has a second tag that few know."""
    users = spark.range(2000).selectExpr("id AS user_id", "'common' AS tag", "1 + id % 3 AS n")
    rare = spark.range(400).selectExpr("id AS user_id", "concat('rare', id % 200) AS tag", "1L AS n")
    sets = spark.range(200).selectExpr("array('common', concat('rare', id)) AS tags")
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            seen.add(batch.num_rows)
            yield batch

    extended = routing._extended

    def counted(*args):
        held = extended(*args)
        return held.mapInArrow(count, held.schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(routing, "_extended", counted)
        best = best_users(sets, users.union(rare), 3).collect()
    assert len(best) == 600 and seen.value == 400
