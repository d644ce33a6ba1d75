"""Sketch-based analyses against exact brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from topiclake.operators import features as feat
from topiclake.plans import queries


def exact_totals(spark, root):
    docs = queries.all_documents_with_terms(spark, root)
    return {r.term: r["count"] for r in feat.term_statistics(docs).where(F.col("term") != "").collect()}


def test_approx_top_terms_meet_the_accuracy_bounds(spark, sf001):
    exact = exact_totals(spark, sf001)
    c100 = sorted(exact.values(), reverse=True)[99]
    got = {r.term: r["count"] for r in queries.approx_top_terms(spark, sf001).collect()}
    assert len(got) <= 100
    assert {t for t, n in exact.items() if n >= 1.02 * c100} <= set(got)
    for term, estimate in got.items():
        assert exact[term] >= 0.98 * c100
        assert abs(estimate - exact[term]) <= 0.01 * exact[term]


def test_approx_vocabulary_size_is_within_five_percent(spark, sf001):
    docs = queries.all_documents_with_terms(spark, sf001)
    exact = docs.select(F.explode("filtered").alias("t")).agg(F.countDistinct("t")).first()[0]
    estimate = queries.approx_vocabulary_size(spark, sf001).first()["terms"]
    assert abs(estimate - exact) <= 0.05 * exact
