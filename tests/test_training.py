"""Training examples from packed tags, safe publishing, and the comparison of two models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.functions.split import split_bucket, split_side
from topiclake.operators.model import ModelStore, TopicModel, TrainParams
from topiclake.plans import training

FAST = TrainParams(max_iter=5, min_doc_freq=1)


def documents(spark, sides):
    """Made-up one-word posts: the word tells the tag."""
    rows = [(i, word, [(0, tag)], side) for i, (word, tag, side) in enumerate(sides)]
    return spark.createDataFrame(rows, "id long, text string, tags array<struct<pos:int, tag:string>>, split string")


def test_tags_are_the_names_between_brackets(spark):
    rows = spark.createDataFrame([("<a b>",), ("<><a>",), ("",), (None,)], "Tags string")
    got = [[(t.pos, t.tag) for t in r.tags] for r in rows.select(training.tag_positions().alias("tags")).collect()]
    assert got == [[(0, "a b")], [(1, "a")], [], []]


def test_a_failed_evaluation_leaves_the_earlier_model_in_service(spark, scratch, monkeypatch):
    docs = documents(spark, [("sun", "day", "train"), ("moon", "night", "train"), ("sun", "day", "test")] * 4)
    store = ModelStore(spark, f"{scratch}/models")
    training.train(docs, FAST, store)
    served = store.current_path()

    def fail(*_):
        raise RuntimeError("evaluation failed")

    monkeypatch.setattr(training, "evaluate", fail)
    with pytest.raises(RuntimeError):
        training.train(docs, FAST, store)
    assert store.current_path() == served
    assert isinstance(store.fitted(), TopicModel)


def test_the_key_of_a_location_ignores_how_it_is_written(tmp_path, monkeypatch):
    assert storage.dataset_key("file:///data/x") == storage.dataset_key("/data/x") == storage.dataset_key("file:/data/x")
    before = storage.dataset_key("s3a://bucket/x")
    monkeypatch.chdir(tmp_path)
    assert storage.dataset_key("s3a://bucket/x") == before


def test_drift_compares_two_models_on_the_same_held_out_rows(spark, scratch, monkeypatch):
    sides = [("sun", "day", "train")] * 6 + [("moon", "night", "train")] * 6 + [("sun", "day", "test"), ("moon", "night", "test")]
    every = documents(spark, sides)
    monkeypatch.setattr(training, "question_documents", lambda posts, types: posts)
    earlier = every.where(~((F.col("text") == "moon") & (F.col("split") == "train")) | (F.col("id") == 6))
    got = {r.tag: r for r in training.drift(earlier, every, None, ModelStore(spark, f"{scratch}/drift"), FAST).collect()}
    assert (got["night"].old_support, got["night"].new_support, got["night"].support_change, got["night"].held_out) == (1, 6, 5, 1)
    assert got["day"].new_f1 == got["night"].new_f1 == 1.0
    assert got["day"].f1_change == pytest.approx(got["day"].new_f1 - got["day"].old_f1)


def test_tuning_sees_test_posts_only_in_the_test_columns(spark, scratch):
    rows = []
    for i in range(240):  # made-up posts: one word tells the tag, another is noise
        word, tag = (("sun", "day"), ("moon", "night"), ("rain", "wet"))[i % 3]
        rows.append((i, f"{word} noise{i % 7}", [(0, tag)]))
    docs = spark.createDataFrame(rows, "id long, text string, tags array<struct<pos:int, tag:string>>").withColumn("split", split_side("id"))
    store = ModelStore(spark, f"{scratch}/tuned")
    first = training.tune(docs, store, (0.01, 0.0), FAST).collect()
    assert [r.strength for r in first] == [0.0, 0.01] and [r.chosen for r in first].count(True) == 1
    best = max(first, key=lambda r: (r.f1, -r.strength))
    assert best.chosen and best.test_accuracy == 1.0
    assert all(r.test_f1 is None for r in first if not r.chosen)
    assert store.load().params.reg_param == best.strength
    wrong = F.when(F.col("split") == "test", F.lit("day nonsense")).otherwise(F.col("text"))
    second = training.tune(docs.withColumn("text", wrong), store, (0.01, 0.0), FAST).collect()
    known = lambda rows: [(r.strength, r.rows, r.accuracy, r.f1, r.chosen) for r in rows]
    assert known(second) == known(first)
    assert [r.test_accuracy for r in second if r.chosen] != [1.0]
    fitting = docs.where((F.col("split") == "train") & (split_bucket("id") != training.VALIDATION_BUCKET))
    assert first[0].rows == docs.where("split = 'train'").count() - fitting.count()
