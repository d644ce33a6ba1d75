"""Versions of posts over time, late fetching of bodies, and links between posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from topiclake.operators.history import as_of, post_history
from topiclake.operators.links import broken_links
from topiclake.operators.posts import current_versions
from topiclake.plans import queries


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_current_spans_have_no_gaps_or_overlaps(spark, odd):
    history = queries.post_history(spark, odd)
    posts = queries.posts_table(spark, odd)
    assert rows_of(history.where("valid_to IS NULL").drop("valid_to")) == rows_of(current_versions(posts))
    spans = {}
    for r in history.select("id", "landed_at", "valid_to").orderBy("id", "landed_at").collect():
        spans.setdefault(r.id, []).append((r.landed_at, r.valid_to))
    for own in spans.values():
        assert [end for _, end in own] == [start for start, _ in own[1:]] + [None]


def test_the_past_can_be_rebuilt(spark, odd):
    posts = queries.posts_table(spark, odd)
    history = post_history(posts)
    for instant in (dt.datetime(2023, 3, 1), dt.datetime(2024, 2, 10, 1), dt.datetime(2024, 11, 5, 12)):
        then = F.lit(instant.isoformat(" ") + "+00:00").cast("timestamp")
        assert rows_of(as_of(history, then)) == rows_of(current_versions(posts.where(F.col("landed_at") <= then)))


def test_stale_and_repeated_versions(spark):
    rows = [  # made-up versions of one post: (edit day, landing day)
        (1, None, 1), (1, None, 2), (1, 5, 3), (1, 5, 3), (1, 4, 4), (1, None, 5), (1, 5, 6), (2, None, 1),
    ]
    day = lambda d: d and dt.date(2024, 1, d)
    posts = spark.createDataFrame([(i, day(e), dt.datetime(2024, 1, l)) for i, e, l in rows], "id long, LastEditDate date, landed_at timestamp")
    got = [(r.id, r.landed_at.day, r.valid_to and r.valid_to.day) for r in post_history(posts).orderBy("id", "landed_at").collect()]
    assert got == [(1, 1, 2), (1, 2, 3), (1, 3, 6), (1, 6, None), (2, 1, None)]


def test_bodies_do_not_take_part_in_choosing_versions(spark, sf0001):
    text = queries.training_set(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    choosing = [line for line in text.splitlines() if "max_by" in line]
    assert choosing and not any("Body" in line for line in choosing)
    assert "Body" in text


def test_every_kind_of_broken_link(spark):
    posts = spark.createDataFrame(
        [  # id, accepted answer, parent, owner, editor
            (1, 2, None, 7, None), (2, None, 1, 8, 7), (3, 2, None, 7, None), (4, 5, None, None, None),
            (5, None, None, 9, 9), (6, 99, 98, 7, None),
        ],
        "id long, AcceptedAnswerId long, ParentId long, OwnerUserId long, LastEditorUserId long",
    ).withColumns({"LastEditDate": F.lit(None).cast("date"), "landed_at": F.lit("2024-01-01").cast("timestamp")})
    users = spark.createDataFrame([(7,), (8,)], "id long")
    assert {tuple(r) for r in broken_links(posts, users).collect()} == {
        (3, "AcceptedAnswerId", 2, "other_question"), (4, "AcceptedAnswerId", 5, "other_question"),
        (5, "OwnerUserId", 9, "missing"), (5, "LastEditorUserId", 9, "missing"),
        (6, "AcceptedAnswerId", 99, "missing"), (6, "ParentId", 98, "missing"),
    }
