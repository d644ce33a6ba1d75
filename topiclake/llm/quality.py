"""Document quality on an ordered scale by cumulative-link regression.

Raters give grades 0, 1, 2, ... One set of weights over hashed text features
places a document on a line, and ordered thresholds cut that line into grades:
``P(grade > k) = sigmoid(position - threshold[k])``. This yields an expected
grade for ranking and tail probabilities for selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.textarrays import columns_of, find_words, lower_ascii, mix, slices, text_bytes

#: Rated documents used for fitting; scoring covers every document.
SAMPLE_ROWS = 8000
#: Hashed features.
BUCKETS = 1 << 16

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[65:91], _SHAPES[97:123], _SHAPES[48:58], _SHAPES[128:] = 65, 97, 48, 97


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features as ``(text, bucket, value)``; each kind's values sum to one per text.

    Three kinds: lower-cased words; the shapes of the last three bytes of each
    word (upper case, lower case, digit or the sign itself); and whether a word
    repeats the one before it or one of the seven before that.
    """
    data, offsets = text_bytes(column)
    words = find_words(lower_ascii(data), offsets)
    text, n = words.texts, len(words.hashes)
    shape = _SHAPES[data].astype(np.uint64)
    tail = np.zeros(n, np.uint64)
    for k in (1, 2, 3):
        at = words.ends - k
        tail = (tail << np.uint64(8)) | np.where(at >= words.starts, shape[np.maximum(at, 0)] if len(data) else 0, np.uint64(0))
    again = np.zeros(n, np.uint64)
    for back in range(min(8, n - 1), 0, -1):
        same = (words.hashes[back:] == words.hashes[:-back]) & (text[back:] == text[:-back])
        again[back:][same] = 1 if back > 1 else 2
    kinds = [words.hashes, tail + np.uint64(1 << 40), again + np.uint64(1 << 41)]
    bucket = np.concatenate([(mix(k) % np.uint64(BUCKETS)).astype(np.int64) for k in kinds])
    code, count = np.unique(np.tile(text, 3) * BUCKETS + bucket, return_counts=True)
    which = code // BUCKETS
    return which, code % BUCKETS, np.sqrt(count / np.maximum(words.per_text, 1)[which])


@dataclass
class Grader:
    """Fitted weights and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: np.ndarray, bucket: np.ndarray, value: np.ndarray, n_texts: int) -> np.ndarray:
        """``P(grade > k)`` for each text and threshold."""
        position = np.bincount(text, self.weights[bucket] * value, n_texts)
        return 1 / (1 + np.exp(-np.clip(position[:, None] - self.thresholds, -30, 30)))


def fit_grader(rated: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = 150, penalty: float = 1e-4) -> Grader:
    """Fit on at most ``sample_rows`` rows of ``(doc_id, text, grade)``, those with the lowest hash of their id.

    Rows with a null text or grade are left out. Grades must be whole numbers
    from 0. With fewer than two grades every document gets the grade seen; without any
    rating nothing speaks against a document, and all get grade 1.
    """
    rows = (rated.dropna(subset=["text", "grade"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
            .select("doc_id", "text", F.col("grade").cast("int")).toArrow())
    grade = rows.column("grade").to_numpy()
    top = int(grade.max(initial=0))
    if not top or len(np.unique(grade)) < 2:
        return Grader(np.zeros(BUCKETS), np.full(max(top, 1), -30.0 if top or not len(grade) else 30.0))
    parts = [(*features(batch.column("text")), batch.num_rows) for batch in slices(iter(rows.to_batches()))]
    shift = np.r_[0, np.cumsum([p[3] for p in parts])].astype(np.int64)
    text = np.concatenate([p[0] + s for p, s in zip(parts, shift)])
    bucket, value = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
    n = len(grade)
    above = grade[:, None] > np.arange(top)
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    # The first threshold and the logs of the gaps are free, which keeps the thresholds in order.
    cuts = -np.log(share / (1 - share))
    free = np.r_[cuts[0], np.log(np.maximum(np.diff(cuts), 1e-2))]
    weights = np.zeros(BUCKETS)
    moment, size = np.zeros(BUCKETS + top), np.zeros(BUCKETS + top)
    for k in range(1, rounds + 1):
        cuts = free[0] + np.r_[0, np.cumsum(np.exp(free[1:]))]
        tail = np.clip(Grader(weights, cuts).tails(text, bucket, value, n), 1e-9, 1 - 1e-9)
        full = np.c_[np.ones(n), tail, np.zeros(n)]
        slope = np.c_[np.zeros(n), tail * (1 - tail), np.zeros(n)]
        i = np.arange(n)
        mass = np.maximum(full[i, grade] - full[i, grade + 1], 1e-9)
        # The likelihood of a grade is the difference of two neighbouring tails.
        by_cut = np.zeros((n, top + 2))
        by_cut[i, grade] += slope[i, grade] / mass
        by_cut[i, grade + 1] -= slope[i, grade + 1] / mass
        pull = by_cut[:, 1:-1] / n
        cut_slope = pull.sum(axis=0)
        behind = cut_slope[::-1].cumsum()[::-1]
        slope_all = np.r_[-np.bincount(bucket, pull.sum(axis=1)[text] * value, BUCKETS) + penalty * weights,
                          behind[0], behind[1:] * np.exp(free[1:])]
        moment = 0.9 * moment + 0.1 * slope_all
        size = 0.99 * size + 0.01 * slope_all**2
        step = 0.2 * (moment / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
        weights -= step[:BUCKETS]
        free -= step[BUCKETS:]
    return Grader(weights, free[0] + np.r_[0, np.cumsum(np.exp(free[1:]))])


def grade_documents(documents: DataFrame, grader: Grader, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, expected_grade, tails`` for every row; ``tails[k]`` is the probability of a grade above ``k``.

    Null and empty texts have no features and get the scale's middle position.
    Repeated rows are graded each. Columns named in ``carry`` come along; others are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tails = grader.tails(*features(batch.column("text")), batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "expected_grade": tails.sum(axis=1),
                                   "tails": pa.array(list(tails), pa.list_(pa.float64())),
                                   **{c: batch.column(c) for c in carry}})

    return documents.select("doc_id", "text", *(c for c in carry if c != "text")).mapInArrow(
        run, "doc_id long, expected_grade double, tails array<double>" + columns_of(documents, carry))
