"""Multinomial logistic regression on counted terms, for documents with several tags.

A document with ``k`` tags is ``k`` examples with the same terms. Its class
scores are the same for each of them, so they are computed once per document,
weighted by its number of examples; documents of one block with equal terms
share them too. The objective is that of MLlib's ``LogisticRegression``
over single examples: mean log loss with intercepts, on features scaled to unit
variance and centred, with an optional L2 penalty.

Documents stay in cached blocks on the executors. Every evaluation sends them the
coefficients and adds up the gradients by key, in slices; the L-BFGS steps
between evaluations need only the coefficients and run on the driver.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark import RDD, SparkContext
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper

#: Documents with different terms in one block.
BLOCK_ROWS = 8192
#: Terms in more than one of so many documents of a block count as common there.
COMMON = 32
#: Rows of coefficients or scores that are gathered at a time.
CACHED_ROWS = 256
#: Corrections that L-BFGS keeps, and evaluations that one of its line searches may use per phase.
MEMORY = 10
SEARCH_STEPS = 10
#: Coefficients that are multiplied with all corrections at a time.
CHUNK = 1 << 14


def blocks(rows: Iterable, numbers: dict[str, int]) -> Iterator[tuple]:
    """Pack ``(term counts, tags)`` rows into arrays; tags without a number are left out.

    A block holds the row starts, terms and counts of its documents, the order of
    its entries by term, and the examples per document and label.
    """
    seen: dict[tuple[bytes, bytes], Counter] = {}
    for counts, tags in rows:
        known = [numbers[t] for t in tags if t in numbers]
        if known:
            seen.setdefault((counts.indices.tobytes(), counts.values.tobytes()), Counter()).update(known)
        if len(seen) == BLOCK_ROWS:
            yield _pack(seen)
            seen = {}
    if seen:
        yield _pack(seen)


def _pack(seen: dict[tuple[bytes, bytes], Counter]) -> tuple:
    terms = np.frombuffer(b"".join(t for t, _ in seen), dtype=np.int32)
    counts = np.frombuffer(b"".join(c for _, c in seen), dtype=np.float64)
    starts = np.cumsum([0, *(len(t) // 4 for t, _ in seen)])
    examples = np.array([(i, label, n) for i, c in enumerate(seen.values()) for label, n in c.items()]).T
    return starts, terms, counts, np.argsort(terms, kind="stable").astype(np.int32), examples


def _moments(packed: Iterable[tuple], n_terms: int) -> Iterator[np.ndarray]:
    """Sums over examples of each term's count and squared count."""
    total = np.zeros((2, n_terms))
    for starts, terms, counts, _, (row, _, n) in packed:
        weighted = np.repeat(np.bincount(row, n, len(starts) - 1), np.diff(starts)) * counts
        total[0] += np.bincount(terms, weighted, n_terms)
        total[1] += np.bincount(terms, weighted * counts, n_terms)
    yield total.ravel()


def _add_products(target: np.ndarray, ends: np.ndarray, index: np.ndarray, counts: np.ndarray, source: np.ndarray) -> None:
    """Add to row ``i`` of ``target`` its entries, ``ends[i]`` to ``ends[i + 1]``: rows ``index`` of ``source`` times ``counts``.

    Rows with equally many entries are multiplied together, a few at a time so that they stay in the cache.
    """
    lengths = np.diff(ends)
    rows = np.argsort(lengths, kind="stable")
    found, first = np.unique(lengths[rows], return_index=True)
    for length, same in zip(found.tolist(), np.split(rows, first[1:]), strict=True):
        step = max(1, CACHED_ROWS // max(length, 1))
        for i in range(0, len(same) if length else 0, step):
            some = same[i : i + step]
            entries = ends[some, None] + np.arange(length)
            target[some] += np.matmul(counts[entries][:, None], source.take(index[entries], axis=0))[:, 0]


def _loss_and_gradient(packed: Iterable[tuple], coefficients: np.ndarray) -> Iterator[np.ndarray]:
    """Summed log loss and its gradient for ``coefficients`` (terms, then intercepts, by label), loss last.

    Terms that many documents of a block have are multiplied as one dense matrix, which
    reads their coefficients and scores once; the others by their entries.
    """
    weights, intercepts = coefficients[:-1], coefficients[-1]
    result = np.zeros(coefficients.size + 1)
    gradient = result[:-1].reshape(coefficients.shape)
    for starts, terms, counts, order, (row, label, n) in packed:
        size = len(starts) - 1
        documents = np.repeat(np.arange(size), np.diff(starts))
        common = np.flatnonzero(np.bincount(terms, minlength=len(weights)) * COMMON > size)
        column = np.full(len(weights), -1)
        column[common] = np.arange(len(common))
        column = column[terms]
        rare = column < 0
        dense = np.zeros((size, len(common)))
        dense[documents[~rare], column[~rare]] = counts[~rare]

        scores = dense @ weights[common]
        scores += intercepts
        _add_products(scores, np.concatenate([[0], np.cumsum(rare)])[starts], terms[rare], counts[rare], weights)
        scores -= scores.max(axis=1, keepdims=True)
        examples = np.bincount(row, n, size)
        result[-1] -= scores[row, label] @ n
        np.exp(scores, out=scores)
        norm = scores.sum(axis=1)
        result[-1] += np.log(norm) @ examples
        scores *= (examples / norm)[:, None]
        scores[row, label] -= n

        gradient[common] += dense.T @ scores
        order = order[rare[order]]
        ends = np.concatenate([[0], np.cumsum(np.bincount(terms[order], minlength=len(weights)))])
        _add_products(gradient, ends, documents[order], counts[order], scores)
        gradient[-1] += scores.sum(axis=0)
    yield result


def _total(partial: RDD, slices: int) -> np.ndarray:
    """The sum of one array per partition, added up in slices so that no task or driver meets all of them."""
    if slices == 1:
        return partial.first()
    dealt = partial.flatMap(lambda a: enumerate(np.array_split(a, slices))).partitionBy(slices, int)
    parts = dealt.mapPartitionsWithIndex(lambda i, rows: [(i, reduce(np.add, (part for _, part in rows)))])
    total = np.concatenate([part for _, part in sorted(parts.collect(), key=lambda p: p[0])])
    # Every evaluation shuffles dense gradients: free their files now, not at some later collection.
    parts._jrdd.rdd().cleanShuffleDependencies(False)
    return total


def fit(packed: RDD, label_counts: list[int], idf: np.ndarray, max_iter: int, tol: float, reg_param: float = 0.0,
        standardization: bool = True) -> LogisticRegressionModel:
    """Fit on cached :func:`blocks`; the model expects term counts times ``idf``."""
    spark, slices = packed.context, packed.getNumPartitions()
    n, n_terms, n_labels = sum(label_counts), len(idf), len(label_counts)
    first, second = _total(packed.mapPartitions(lambda p: _moments(p, n_terms)), slices).reshape(2, n_terms)
    mean = first / n
    deviation = np.sqrt(np.maximum(second - n * mean**2, 0.0) / max(n - 1, 1))
    varies = (deviation > 0) & (idf > 0)
    scale = np.where(varies, 1 / np.where(varies, deviation, 1.0), 0.0)[:, None]
    centre = mean[:, None] * scale
    # Without standardisation the penalty applies to the coefficients of unscaled features.
    penalty = reg_param * (1.0 if standardization else (scale / np.where(varies, idf, 1.0)[:, None]) ** 2)

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray]:
        x = x.reshape(n_terms + 1, n_labels)
        coefficients = np.empty_like(x)
        np.multiply(x[:-1], scale, out=coefficients[:-1])
        coefficients[-1] = x[-1] - centre[:, 0] @ x[:-1]
        sent = spark.broadcast(coefficients)
        total = _total(packed.mapPartitions(lambda p: _loss_and_gradient(p, sent.value)), slices) / n
        sent.destroy()
        gradient = total[:-1].reshape(x.shape)
        gradient[:-1] *= scale
        gradient[:-1] -= centre * gradient[-1]
        if not reg_param:
            return total[-1], gradient.ravel()
        pull = penalty * x[:-1]
        gradient[:-1] += pull
        return total[-1] + 0.5 * float((pull * x[:-1]).sum()), gradient.ravel()

    start = np.zeros((n_terms + 1, n_labels))
    start[-1] = np.log1p(label_counts)
    start[-1] -= start[-1].mean()
    x = minimize(evaluate, start.ravel(), max_iter, tol).reshape(start.shape)
    intercepts = x[-1] - (x[:-1] * centre).sum(axis=0)
    coefficients = x[:-1] * scale / np.where(varies, idf, 1.0)[:, None]
    if not reg_param:  # only differences between labels matter: centre them
        coefficients -= coefficients.mean(axis=1, keepdims=True)
    return _model(spark, coefficients, intercepts - intercepts.mean())


def _model(spark: SparkContext, coefficients: np.ndarray, intercepts: np.ndarray) -> LogisticRegressionModel:
    n_terms, n_labels = coefficients.shape
    matrix = _py2java(spark, DenseMatrix(n_labels, n_terms, coefficients.ravel()))
    vector = _py2java(spark, DenseVector(intercepts))
    name, uid = "org.apache.spark.ml.classification.LogisticRegressionModel", f"logreg_{uuid.uuid4().hex[:12]}"
    return LogisticRegressionModel(JavaWrapper._new_java_obj(name, uid, matrix, vector, n_labels, True))


class SearchFailed(ArithmeticError):
    """No step along a direction satisfies the line search."""


def minimize(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Minimise a smooth function with L-BFGS.

    Stops after ``max_iter`` steps, or when the value or gradient has converged
    to ``tol``, relative to the first value and the current one.
    """
    value, gradient = evaluate(x)
    first, recent = abs(value), deque([math.inf], maxlen=20)
    history, done = _History(len(x)), 0
    while done < max_iter and np.linalg.norm(gradient) > max(tol * abs(value), 1e-8):
        direction = history.direction(gradient)
        try:
            length = 1.0 if done else 1.0 / np.linalg.norm(direction)
            new_x, new_value, new_gradient = _search(evaluate, x, value, gradient, direction, length)
        except SearchFailed:
            if not history.places:
                break
            history.places.clear()
            continue
        history.add(x, new_x, gradient, new_gradient)
        x, value, gradient = new_x, new_value, new_gradient
        done += 1
        recent.append(value)
        if abs(value - max(recent)) <= tol * first:
            break
    return x


class _History:
    """The latest steps and the gradient changes along them.

    Their products with each other and with the gradient are found in one pass over them, and the next
    direction is one weighted sum of them, as every vector is as large as the model.
    """

    def __init__(self, size: int):
        self.vectors = np.zeros((2 * MEMORY, size))  # steps, then changes
        self.products = np.zeros((2 * MEMORY, 2 * MEMORY))
        self.places: deque[int] = deque(maxlen=MEMORY)  # newest first

    def add(self, x: np.ndarray, new_x: np.ndarray, gradient: np.ndarray, new_gradient: np.ndarray) -> None:
        place = (self.places[0] + 1) % MEMORY if self.places else 0
        np.subtract(new_x, x, out=self.vectors[place])
        np.subtract(new_gradient, gradient, out=self.vectors[place + MEMORY])
        self.places.appendleft(place)

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        """The downhill direction at ``gradient``, where the latest step ended."""
        if not self.places:
            return -gradient
        newest = self.places[0]
        latest = [self.vectors[newest], self.vectors[newest + MEMORY], gradient]
        found = np.zeros((2 * MEMORY, 3))
        for i in range(0, len(gradient), CHUNK):
            found += self.vectors[:, i : i + CHUNK] @ np.stack([v[i : i + CHUNK] for v in latest], axis=1)
        for i, products in ((newest, found[:, 0]), (newest + MEMORY, found[:, 1])):
            self.products[i] = self.products[:, i] = products
        slopes = found[:, 2]
        # The direction is shares @ vectors - scale * gradient.
        shares, scale, along = np.zeros(2 * MEMORY), 1.0, {}
        for i in self.places:
            along[i] = (self.products[i] @ shares - slopes[i]) / self.products[i, i + MEMORY]
            shares[i + MEMORY] -= along[i]
        scale = self.products[newest, newest + MEMORY] / self.products[newest + MEMORY, newest + MEMORY]
        shares *= scale
        for i in reversed(self.places):
            change_along = self.products[i + MEMORY] @ shares - scale * slopes[i + MEMORY]
            shares[i] += along[i] - change_along / self.products[i, i + MEMORY]
        result = shares @ self.vectors
        result -= scale * gradient
        return result


def _search(evaluate, x, value, gradient, direction, length):
    """A point along ``direction`` that satisfies the strong Wolfe conditions, with its value and gradient."""
    slope = gradient @ direction
    if not slope < 0:
        raise SearchFailed

    def at(t):
        new_x = x + t * direction
        new_value, new_gradient = evaluate(new_x)
        return t, new_value, new_gradient @ direction, (new_x, new_value, new_gradient)

    def too_high(point, low):
        return point[1] > value + 1e-4 * point[0] * slope or point[1] >= low[1]

    low, high = (0.0, value, slope, None), None
    for _ in range(SEARCH_STEPS):  # widen until the interval holds such a point
        point = at(length)
        if not math.isfinite(point[1]):
            length /= 2
            continue
        if too_high(point, low):
            high = point
            break
        if abs(point[2]) <= -0.9 * slope:
            return point[3]
        if point[2] >= 0:
            low, high = point, low
            break
        low, length = point, length * 1.5
    for _ in range(SEARCH_STEPS if high else 0):  # narrow it
        point = at(_between(*sorted((low, high), key=lambda p: p[0])))
        if too_high(point, low):
            high = point
            continue
        if abs(point[2]) <= -0.9 * slope:
            return point[3]
        if point[2] * (high[0] - low[0]) >= 0:
            high = low
        low = point
    raise SearchFailed


def _between(left, right) -> float:
    """The minimum of the cubic through two points with their slopes, kept off both ends."""
    width = right[0] - left[0]
    a = left[2] + right[2] - 3 * (left[1] - right[1]) / (left[0] - right[0])
    b = math.sqrt(max(a * a - left[2] * right[2], 0.0))
    bottom = right[2] - left[2] + 2 * b
    t = right[0] - width * (right[2] + b - a) / bottom if bottom else left[0] + width / 2
    return min(max(t, left[0] + 0.1 * width), left[0] + 0.9 * width)
