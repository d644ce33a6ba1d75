"""Operators on small hand-made tables, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclake import schemas
from topiclake.operators import features as feat
from topiclake.operators import metrics
from topiclake.operators.posts import conform, current_versions, distinct_rows
from topiclake.operators.tags import tag_counts, tag_pairs, top_ranked

T0 = dt.datetime(2024, 1, 2, 1, 0, 0)


def post(id, edit=None, landed=T0, body="b", tags="<a>", type_id=1):
    return (id, body, tags, type_id, edit, landed)


POST_SCHEMA = "id long, Body string, Tags string, PostTypeId long, LastEditDate date, landed_at timestamp"


def test_current_version_prefers_later_edit_then_later_landing(spark):
    rows = [
        post(1, None, T0, "v1"),
        post(1, dt.date(2024, 1, 5), T0 + dt.timedelta(days=5), "v2"),
        # a stale copy of the first version delivered again later must not win
        post(1, None, T0 + dt.timedelta(days=9), "stale"),
        post(2, None, T0, "a"),
        post(2, None, T0 + dt.timedelta(days=1), "b"),
        post(3, dt.date(2024, 1, 3), T0, "x"),
        post(3, dt.date(2024, 1, 3), T0, "x"),
    ]
    df = spark.createDataFrame(rows, POST_SCHEMA)
    got = {r.id: r.Body for r in current_versions(df, ["Body", "LastEditDate", "landed_at"]).collect()}
    assert got == {1: "v2", 2: "b", 3: "x"}


def test_distinct_rows_keeps_versions_and_drops_copies(spark):
    rows = [post(1), post(1), post(1, landed=T0 + dt.timedelta(days=1)), post(2, body=None), post(2, body=None)]
    df = spark.createDataFrame(rows, POST_SCHEMA)
    assert distinct_rows(df).count() == 3


def test_tag_counts_count_questions_once_per_distinct_tag(spark):
    df = spark.createDataFrame([("<a><a><b>",), ("",), (None,), ("<b>",)], "Tags string")
    assert {r.tag: r.questions for r in tag_counts(df).collect()} == {"a": 1, "b": 2}


def test_tag_pairs_are_ordered_and_never_self_pairs(spark):
    df = spark.createDataFrame([("<b><a><a>",), ("<a><b><c>",), ("<c>",)], "Tags string")
    got = {(r.tag_a, r.tag_b): r.questions for r in tag_pairs(df).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_top_ranked_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "tag string, questions long")
    got = top_ranked(df, 3, [F.col("questions").desc(), F.col("tag")]).collect()
    assert [(r["rank"], r.tag) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_metrics_match_worked_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)], "true int, predicted int")
    row = metrics.summary(metrics.confusion(df)).first()
    assert row["rows"] == 5
    assert row["accuracy"] == pytest.approx(0.6)
    assert row["f1"] == pytest.approx(0.58, abs=0.005)
    classes = {r.tag: r for r in metrics.per_class(metrics.confusion(df)).collect()}
    assert classes[2].predicted == 0 and classes[2].precision == 0.0 and classes[2].f1 == 0.0


def test_metrics_of_no_rows_are_null(spark):
    df = spark.createDataFrame([], "true string, predicted string")
    row = metrics.summary(metrics.confusion(df)).first()
    assert row["rows"] == 0 and row["accuracy"] is None and row["f1"] is None


def test_idf_threshold_is_inclusive(spark):
    # 8 examples; term x in 5 of them, y in 4, z in all 8.
    docs = [(i, [t for t, n in (("x", 5), ("y", 4), ("z", 8)) if i < n], 1) for i in range(8)]
    df = spark.createDataFrame(docs, "id long, filtered array<string>, n_rows int")
    vocab = feat.vocabulary(df)
    got = {r.term: r.weight for r in feat.idf_weights(df, vocab).collect()}
    assert got["x"] == pytest.approx(math.log(9 / 6))
    assert got["y"] == 0.0
    assert got["z"] == pytest.approx(math.log(9 / 9))


def test_vocabulary_weights_documents_and_breaks_ties_by_term(spark):
    df = spark.createDataFrame(
        [(1, ["b", "a", "b"], 2), (2, ["c", ""], 1), (3, ["a"], 1)], "id long, filtered array<string>, n_rows int"
    )
    for parts in (1, 3):
        got = [(r.term, r.idx, r["count"]) for r in feat.vocabulary(df.repartition(parts), size=3).orderBy("idx").collect()]
        assert got == [("b", 0, 4), ("a", 1, 3), ("", 2, 1)]


def test_label_order_is_count_then_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "tag string")
    got = {r.tag: r.label for r in feat.label_counts(df).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_unseen_label_gets_the_extra_index(spark):
    df = spark.createDataFrame([("a",), ("zz",)], "tag string")
    got = {r.tag: r.label for r in feat.label_indexer(["a", "b"]).transform(df).collect()}
    assert got == {"a": 0.0, "zz": 2.0}


def test_conform_nulls_values_outside_the_target_range(spark):
    df = spark.createDataFrame([(3, 3_000_000_000, "x")], "id long, ParentId long, Body string")
    row = conform(df).first()
    assert row.id == 3 and row.ParentId is None and row.Body == "x"
    assert [f.name for f in conform(df).schema.fields] == schemas.POSTS_DECLARED.fieldNames()


def test_conform_truncates_or_fails_when_asked(spark):
    df = spark.createDataFrame([(3.9, "x")], "id double, Tags string")
    assert conform(df).first().id == 3
    with pytest.raises(Exception):
        conform(df, allow_truncation=False).collect()
    text = spark.createDataFrame([("12",), ("x",)], "id string")
    assert [r.id for r in conform(text).collect()] == [12, None]


def test_keyed_split_keeps_posts_whole(spark):
    from topiclake.functions import train_test_split

    rows = spark.createDataFrame([(i // 3, i) for i in range(3000)], "id long, pos long")
    train, test = train_test_split(rows)
    assert train.count() + test.count() == 3000
    assert not set(r.id for r in train.select("id").distinct().collect()) & set(
        r.id for r in test.select("id").distinct().collect()
    )
    r_train, r_test = train_test_split(rows, key=None)
    assert r_train.count() + r_test.count() == 3000
