"""Toxicity categories by a chain of linear classifiers.

The categories form a sequence. Each has a logistic regression over the byte
strings that occur in a text, and each later model also sees the probabilities
of the categories before it. While training, those probabilities come from
models that did not see the document (out-of-fold predictions), so later models
learn how far earlier ones can be trusted on new text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.textarrays import lower_ascii, slices, text_bytes

#: Labelled documents used for fitting; scoring covers every document.
SAMPLE_ROWS = 8000
#: Byte strings kept per category, those most unevenly spread between its classes.
FEATURES = 400
FOLDS = 3
_GRAM = 5
_SEEN = 5  # documents in which a string must occur to count


def distinct_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct lower-cased five-byte strings of each text, with the text's number.

    A space stands before and after every text; line breaks count as spaces.
    """
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    n_texts = len(offsets) - 1
    padded = offsets + 2 * np.arange(n_texts + 1)
    stream = np.full(padded[-1], 32, np.uint8)
    stream[np.arange(len(data)) + np.repeat(2 * np.arange(n_texts) + 1, np.diff(offsets))] = np.where(data < 32, 32, data)
    n = max(len(stream) - _GRAM + 1, 0)
    gram = np.zeros(n, np.uint64)
    for k in range(_GRAM):
        gram = (gram << np.uint64(8)) | stream[k : k + n]
    text = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(padded))[:n]
    end = np.repeat(padded[1:], np.diff(padded))[:n]
    inside = np.arange(n) + _GRAM <= end
    both = np.sort((gram[inside] << np.uint64(16)) | text[inside])
    both = both[np.r_[True, both[1:] != both[:-1]]] if len(both) else both
    return both >> np.uint64(16), (both & np.uint64(0xFFFF)).astype(np.int64)


@dataclass
class Chain:
    """Fitted models: per category its strings, their weights, weights of earlier categories, and a constant."""

    categories: list[str]
    grams: list[np.ndarray]
    weights: list[np.ndarray]
    earlier: list[np.ndarray]
    constant: list[float]

    def probabilities(self, gram: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        out = np.zeros((n_texts, len(self.categories)))
        for k in range(len(self.categories)):
            margin = _margins(self.grams[k], self.weights[k], gram, text, n_texts)
            out[:, k] = _sigmoid(margin + out[:, :k] @ self.earlier[k] + self.constant[k])
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _margins(vocabulary, weights, gram, text, n_texts):
    if not len(vocabulary) or not len(gram):
        return np.zeros(n_texts)
    at = np.minimum(np.searchsorted(vocabulary, gram), len(vocabulary) - 1)
    hit = vocabulary[at] == gram
    return np.bincount(text[hit], weights[at[hit]], n_texts)


def _telling(code: np.ndarray, text: np.ndarray, label: np.ndarray, count: int) -> np.ndarray:
    """The strings whose presence differs most between the classes (chi-square of the two-by-two table)."""
    seen = np.bincount(code).astype(float)
    hits = np.bincount(code, label[text])
    n, rate = len(label), label.mean()
    score = (hits - seen * rate) ** 2 / (seen * rate * (1 - rate) * (1 - seen / n) + 1)
    score[seen < _SEEN] = 0
    best = np.argsort(-score, kind="stable")[:count]
    return np.sort(best[score[best] > 10])


def _strings(rows: pa.Table, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings found in several marked documents, and in which documents each occurs (its number, the document's).

    Only marked documents decide what is kept, so memory follows their text.
    """
    found, start = [np.zeros(0, np.uint64)], 0
    for batch in slices(iter(rows.to_batches())):
        gram, text = distinct_grams(batch.column("text"))
        found.append(gram[marked[start + text]])
        start += batch.num_rows
    gram, count = np.unique(np.concatenate(found), return_counts=True)
    kept = gram[count >= _SEEN]
    code, where, start = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], 0
    for batch in slices(iter(rows.to_batches())) if len(kept) else ():
        gram, text = distinct_grams(batch.column("text"))
        at = np.minimum(np.searchsorted(kept, gram), len(kept) - 1)
        hit = kept[at] == gram
        code.append(at[hit].astype(np.int32))
        where.append((start + text[hit]).astype(np.int32))
        start += batch.num_rows
    return kept, np.concatenate(code), np.concatenate(where)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last column is the constant."""
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _dense(vocabulary, gram, text, n_texts):
    x = np.zeros((n_texts, len(vocabulary)), np.float32)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, gram), len(vocabulary) - 1)
        hit = vocabulary[at] == gram
        x[text[hit], at[hit]] = 1
    return x


def fit_chain(labelled: DataFrame, categories: list[str], sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Fit on at most ``sample_rows`` rows of ``(doc_id, text, <one 0/1 column per category>)``.

    The rows with the lowest hash of their id are taken, so the same table gives
    the same model. Rows with a null label or text are left out. A category
    without both classes gets its share as a constant probability.
    """
    rows = (labelled.dropna(subset=["text", *categories]).orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(sample_rows).select("doc_id", "text", *categories).toArrow())
    n = rows.num_rows
    marked = np.zeros(n, bool)
    for category in categories:
        marked |= rows.column(category).to_numpy() > 0
    grams, code, text = _strings(rows, marked)
    fold = np.arange(n) % FOLDS
    before = np.zeros((n, 0))
    chain = Chain(list(categories), [], [], [], [])
    for k, category in enumerate(categories):
        y = rows.column(category).to_numpy().astype(float)
        share = min(max(y.mean() if n else 0.0, 1e-6), 1 - 1e-6)
        if n < 10 * FOLDS or not 0 < y.sum() < n:
            chain.grams.append(np.zeros(0, np.uint64))
            chain.weights.append(np.zeros(0))
            chain.earlier.append(np.zeros(k))
            chain.constant.append(float(np.log(share / (1 - share))))
            before = np.c_[before, np.full(n, share)]
            continue
        chosen = _telling(code, text, y, FEATURES)
        vocabulary = grams[chosen]
        x = np.c_[_dense(chosen, code, text, n), before, np.ones(n)]
        held_out = np.zeros(n)
        for f in range(FOLDS):
            held_out[fold == f] = _sigmoid(x[fold == f] @ _fit(x[fold != f], y[fold != f]))
        w = _fit(x, y)
        chain.grams.append(vocabulary)
        chain.weights.append(w[: len(vocabulary)])
        chain.earlier.append(w[len(vocabulary) : -1])
        chain.constant.append(float(w[-1]))
        before = np.c_[before, held_out]
    return chain


def toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and a probability per category for every row.

    Null and empty texts are scored as texts without any string. Repeated rows
    are scored each, other columns are ignored, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = chain.probabilities(*distinct_grams(batch.column("text")), batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, found.T)], names=["doc_id", *chain.categories])

    schema = ", ".join(["doc_id long", *(f"`{c}` double" for c in chain.categories)])
    return documents.select("doc_id", "text").mapInArrow(run, schema)
