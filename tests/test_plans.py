"""Physical plans: no Python on batch paths, pruning, broadcast bounds and partial aggregates."""

from __future__ import annotations

import pytest

from topiclake.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["training_set", "tag_counts", "tag_cooccurrence", "vocabulary", "current_posts", "daily_delivery_summary",
     "validate_posts", "top_terms_per_tag", "clean_post_text", "posts_per_type"],
)
def test_batch_plans_stay_on_the_jvm(spark, sf0001, name):
    text = plan(getattr(queries, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_question_filter_is_a_bounded_broadcast(spark, sf0001):
    text = plan(queries.tag_counts(spark, sf0001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_current_versions_aggregate_partially(spark, sf0001):
    df = queries.tag_counts(spark, sf0001)
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan(df)
    assert "partial_max_by" in text


def test_tag_counts_scan_prunes_columns(spark, sf0001):
    df = queries.tag_counts(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schema and not any("Body" in line for line in read_schema)


def test_top_tags_is_a_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(queries.top_tags(spark, sf0001))


def test_top_terms_per_tag_limits_each_group_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in plan(queries.top_terms_per_tag(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", ["idf_weights", "term_count_vectors", "tfidf_vectors"])
def test_feature_queries_clean_texts_once(spark, sf0001, name, monkeypatch):
    passes = []
    clean = queries.train_documents_with_terms
    monkeypatch.setattr(queries, "train_documents_with_terms", lambda *args: passes.append(1) or clean(*args))
    text = plan(getattr(queries, name)(spark, sf0001))
    assert len(passes) == 1 and "Body" not in text
