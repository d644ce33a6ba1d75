"""Bounded-memory summaries of the training vocabulary.

Both operators avoid shuffling one row per distinct term across the cluster:

* :func:`approx_distinct_terms` merges HyperLogLog++ registers (a few KiB per
  task, whatever the number of terms).
* :func:`approx_top_terms` first merges frequent-items sketches
  (``approx_top_k``, a fixed number of tracked items per task) to find
  candidate terms, then counts only those candidates exactly, filtering the
  token stream against the broadcast candidate list. The reported counts are
  therefore exact for every returned term, and memory stays bounded by the
  sketch size and the candidate list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.operators.features import term_rows

DISTINCT_RSD = 0.01
TRACKED_ITEMS = 100_000
CANDIDATE_FACTOR = 4


def approx_distinct_terms(docs: DataFrame, terms_col: str = "filtered", rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``terms``: estimated number of distinct terms (relative std. error ``rsd``)."""
    return term_rows(docs, terms_col=terms_col).agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("terms")
    )


def approx_top_terms(
    docs: DataFrame,
    k: int = 100,
    weight_col: str = "n_rows",
    terms_col: str = "filtered",
    tracked: int = TRACKED_ITEMS,
    candidate_factor: int = CANDIDATE_FACTOR,
) -> DataFrame:
    """``term, count``: the ``k`` most frequent non-empty terms, weighted by examples.

    Each document's terms count once per example row of the document
    (``weight_col``). Candidates are the ``k * candidate_factor`` most frequent
    items of the merged sketches; their counts are then recomputed exactly.
    """
    occurrences = term_rows(docs, F.col(weight_col).cast("int").alias("w"), terms_col=terms_col).where(
        F.col("term") != F.lit("")
    )
    replicated = occurrences.select("term", F.explode(F.array_repeat(F.lit(1), F.col("w"))).alias("_one"))
    n_candidates = k * candidate_factor
    sketch = replicated.agg(
        F.expr(f"approx_top_k(term, {n_candidates}, {max(tracked, n_candidates)})").alias("top")
    )
    candidates = sketch.select(F.explode("top").alias("c")).select(F.col("c.item").alias("term"))
    exact = (
        occurrences.join(F.broadcast(candidates), "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("w").cast("double").alias("count"))
    )
    return exact.orderBy(F.col("count").desc(), F.col("term")).limit(k)
