"""The topic model: quality, persistence, scoring laws and the report."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from topiclake.operators.model import ModelStore, TopicModel
from topiclake.plans import queries, training


@pytest.fixture(scope="module")
def trained(spark, sf001):
    """A freshly trained and published model with its evaluation rows."""
    store = ModelStore(spark, queries.layout(spark, sf001).models)
    model, evaluation = training.train(queries.documents(spark, sf001), None, store)
    return model, {r.split: r for r in evaluation.collect()}


def test_evaluation_beats_the_majority_tag(spark, sf001, trained):
    _, ev = trained
    assert set(ev) == {"train", "test"}
    test_rows = queries.training_set(spark, sf001).join(
        queries.split_questions(spark, sf001).where("split = 'test'"), "id"
    )
    majority = test_rows.groupBy("tag").count().agg(F.max("count")).first()[0] / test_rows.count()
    assert ev["test"].rows == test_rows.count()
    assert ev["test"].accuracy > majority
    assert 0 < ev["test"].f1 <= 1


def test_softmax_probabilities_come_from_the_coefficients(spark, sf001, trained):
    model, _ = trained
    docs = queries.documents(spark, sf001).where("split = 'test'").limit(20)
    out = model.pipeline.transform(docs).select("features", "probability", "prediction").collect()
    lr = model.pipeline.stages[-2]
    import numpy as np

    coef = lr.coefficientMatrix.toArray()
    icpt = lr.interceptVector.toArray()
    for r in out:
        margins = coef @ r.features.toArray() + icpt
        p = np.exp(margins - margins.max())
        p /= p.sum()
        assert np.allclose(p, r.probability.toArray(), atol=1e-9)
        assert int(np.argmax(p)) == int(r.prediction)


def test_reloaded_model_predicts_the_same(spark, sf001, trained, scratch):
    model, _ = trained
    model.save(f"{scratch}/m")
    again = TopicModel.load(spark, f"{scratch}/m")
    assert again.labels == model.labels
    docs = queries.documents(spark, sf001)
    a = {r.id: r.predicted_tag for r in model.transform(docs).collect()}
    b = {r.id: r.predicted_tag for r in again.transform(docs).collect()}
    assert a == b


def test_predict_holdout_laws(spark, sf001, trained):
    rows = queries.predict_holdout(spark, sf001).collect()
    model, _ = trained
    labels = set(model.labels)
    assert rows
    for r in rows:
        assert 0 < r.probability <= 1
        assert r.predicted_tag in labels
    by_post = {}
    for r in rows:
        by_post.setdefault(r.id, set()).add((r.prediction, r.probability))
    assert all(len(v) == 1 for v in by_post.values())


def test_probability_is_the_largest_class_probability(spark, sf001, trained):
    model, _ = trained
    docs = queries.documents(spark, sf001).limit(50)
    out = model.transform(docs).select(F.array_max(vector_to_array("probability")).alias("m"), "confidence")
    assert all(abs(r.m - r.confidence) < 1e-12 for r in out.collect())


def test_model_save_reload_query(spark, sf001, trained):
    rows = queries.model_save_reload(spark, sf001).collect()
    assert rows and all(r.before == r.after for r in rows)


def test_label_queries_round_trip(spark, sf001, trained):
    assert queries.label_roundtrip(spark, sf001).where("decoded IS NULL").count() == 0
    counts = queries.label_index(spark, sf001)
    labels = [r.tag for r in counts.orderBy("label").collect()]
    assert labels == trained[0].labels


def test_label_caps_keep_the_most_frequent_tags(spark):
    # A made-up corpus: three tags with 6, 4 and 2 one-word posts.
    rows = [(i, f"word{tag}", [(0, tag)]) for i, tag in enumerate(["a"] * 6 + ["b"] * 4 + ["c"] * 2)]
    docs = spark.createDataFrame(rows, "id long, text string, tags array<struct<pos:int, tag:string>>")
    from topiclake.operators.model import TrainParams

    capped = TopicModel.fit(docs, TrainParams(max_iter=10, min_doc_freq=1, max_labels=2))
    assert capped.labels == ["a", "b"]
    floor = TopicModel.fit(docs, TrainParams(max_iter=10, min_doc_freq=1, min_label_count=3))
    assert floor.labels == ["a", "b"]
    predicted = {r.text: r.predicted_tag for r in floor.transform(docs.select("text").distinct()).collect()}
    assert predicted["worda"] == "a" and predicted["wordb"] == "b"


def test_holdout_per_class_metrics_match_brute_force(spark, sf001, trained):
    rows = queries.predict_holdout(spark, sf001).select("tag", "predicted_tag").collect()
    got = {r.tag: r for r in queries.holdout_per_class_metrics(spark, sf001).collect()}
    tags = {r.tag for r in rows} | {r.predicted_tag for r in rows}
    assert set(got) == tags
    for t in tags:
        support = sum(r.tag == t for r in rows)
        predicted = sum(r.predicted_tag == t for r in rows)
        correct = sum(r.tag == t and r.predicted_tag == t for r in rows)
        g = got[t]
        assert (g.support, g.predicted, g.correct) == (support, predicted, correct)
        p = correct / predicted if predicted else 0.0
        r_ = correct / support if support else 0.0
        assert g.precision == pytest.approx(p) and g.recall == pytest.approx(r_)
        assert g.f1 == pytest.approx(2 * p * r_ / (p + r_) if p + r_ else 0.0)
    assert sum(g.support for g in got.values()) == len(rows) == sum(g.predicted for g in got.values())


def test_failed_publish_keeps_the_served_model(spark, trained, scratch, monkeypatch):
    model, _ = trained
    store = ModelStore(spark, f"{scratch}/models")
    first = store.publish(model)

    def broken_save(self, path):
        raise OSError("storage unavailable")

    monkeypatch.setattr(TopicModel, "save", broken_save)
    with pytest.raises(OSError):
        store.publish(model)
    assert store.current_path() == first
