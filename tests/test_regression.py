"""The document-wise regression against one training row per example."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from topiclake.operators import regression
from topiclake.operators.model import TopicModel, TrainParams


def test_documents_with_equal_terms_are_computed_once():
    same, other = SparseVector(3, [0, 2], [1.0, 2.0]), SparseVector(3, [1], [1.0])
    rows = [(same, ["a", "b"]), (other, ["a"]), (same, ["a", "unknown"]), (other, ["unknown"])]
    [(starts, terms, counts, order, examples)] = regression.blocks(rows, {"a": 0, "b": 1})
    assert starts.tolist() == [0, 2, 3]
    assert terms.tolist() == [0, 2, 1] and counts.tolist() == [1.0, 2.0, 1.0] and order.tolist() == [0, 2, 1]
    assert sorted(zip(*examples.tolist())) == [(0, 0, 2), (0, 1, 1), (1, 0, 1)]


def test_common_and_rare_terms_give_the_gradient_of_single_examples():
    rng = np.random.default_rng(3)
    n_terms, n_labels, features, labels, rows = 40, 5, [], [], []
    for i in range(100):  # term 0 is in every document, the others in few; documents 0 to 4 have no other
        terms = np.unique([0, *rng.choice(np.arange(1, n_terms), size=min(i // 5, 2))])
        counts = rng.integers(1, 4, size=len(terms)).astype(float)
        own = rng.choice(n_labels, size=1 + i % 2, replace=False).tolist()
        rows.append((SparseVector(n_terms, terms, counts), own))
        features += [rows[-1][0].toArray()] * len(own)
        labels += own
    coefficients = rng.normal(size=(n_terms + 1, n_labels))
    packed = list(regression.blocks(rows, {i: i for i in range(n_labels)}))
    [found] = regression._loss_and_gradient(packed, coefficients)

    x = np.hstack([features, np.ones((len(features), 1))])
    odds = np.exp(x @ coefficients)
    p = odds / odds.sum(axis=1, keepdims=True)
    loss = -np.log(p[np.arange(len(labels)), labels]).sum()
    np.testing.assert_allclose(found, [*(x.T @ (p - np.eye(n_labels)[labels])).ravel(), loss], atol=1e-9)


def test_rows_with_equally_many_entries_are_multiplied_together(monkeypatch):
    monkeypatch.setattr(regression, "CACHED_ROWS", 6)
    rng = np.random.default_rng(5)
    lengths = np.array([0, 2, 9, 2, 0, 2, 2, 1, 9])
    ends = np.concatenate([[0], np.cumsum(lengths)])
    index, counts, source = rng.integers(0, 7, ends[-1]), rng.random(ends[-1]), rng.random((7, 3))
    calls, multiply = [], np.matmul
    monkeypatch.setattr(np, "matmul", lambda *a: calls.append(a) or multiply(*a))
    target = np.ones((len(lengths), 3))
    regression._add_products(target, ends, index, counts, source)
    expected = [1 + counts[a:b] @ source[index[a:b]] for a, b in zip(ends, ends[1:])]
    np.testing.assert_allclose(target, expected)
    assert len(calls) == 5  # one of length 1, two for the four of length 2, and each of length 9


def test_directions_follow_the_latest_corrections_only(monkeypatch):
    """The direction is the one of the two loops over steps and gradient changes, newest first and back."""
    monkeypatch.setattr(regression, "CHUNK", 4)
    rng = np.random.default_rng(9)
    curvature = np.diag(rng.uniform(1, 5, size=15))
    history, x = regression._History(15), rng.normal(size=15)
    pairs = []
    for _ in range(regression.MEMORY + 3):
        new_x = x + rng.normal(size=15)
        history.add(x, new_x, curvature @ x, curvature @ new_x)
        pairs = [(new_x - x, curvature @ (new_x - x)), *pairs][: regression.MEMORY]
        x = new_x
        expected, along = -(curvature @ x), []
        for step, change in pairs:
            along.append(step @ expected / (step @ change))
            expected = expected - along[-1] * change
        expected *= pairs[0][0] @ pairs[0][1] / (pairs[0][1] @ pairs[0][1])
        for (step, change), a in reversed(list(zip(pairs, along))):
            expected = expected + step * (a - change @ expected / (step @ change))
        np.testing.assert_allclose(history.direction(curvature @ x), expected, atol=1e-9)


def test_the_fit_equals_one_row_per_example(spark, monkeypatch):
    """Documents with up to three tags give the coefficients that single examples give."""
    rng = np.random.default_rng(7)
    tags = ["red", "green", "blue", "grey"]
    rows = []
    for i in range(200):
        own = rng.choice(4, size=1 + i % 3, replace=False)
        words = rng.choice(12, size=8)
        rows.append((i, " ".join(f"w{w}" for w in [*words, *own]), [(p, tags[t]) for p, t in enumerate(own)]))
    docs = spark.createDataFrame(rows, "id long, text string, tags array<struct<pos:int,tag:string>>")
    for params in (TrainParams(max_iter=15), TrainParams(max_iter=15, reg_param=0.01, standardization=False)):
        monkeypatch.setattr("topiclake.operators.model.ROWS_PER_TASK", 100)
        found = TopicModel.fit(docs, params).pipeline.stages[-2]
        with monkeypatch.context() as by_example:
            by_example.setattr(TopicModel, "_fit_documents", staticmethod(
                lambda docs, *rest: TopicModel._fit_examples(docs.select("tf", F.explode("tags.tag").alias("tag")), *rest)
            ))
            expected = TopicModel.fit(docs, params).pipeline.stages[-2]
        np.testing.assert_allclose(found.coefficientMatrix.toArray(), expected.coefficientMatrix.toArray(), atol=1e-6)
        np.testing.assert_allclose(found.interceptVector.toArray(), expected.interceptVector.toArray(), atol=1e-6)
