"""Training examples, the keyed split, and training with evaluation.

A *document* is one current question with a body: ``id, text, tags`` where
``tags`` is the list of its non-empty tag positions as ``struct(pos, tag)``.
Training examples are documents exploded by tag. Working on documents means
each body is cleaned, tokenised and scored once, however many tags it has;
the explode comes last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions.split import split_bucket, split_side
from topiclake.functions.text import model_text, tag_names
from topiclake.operators import metrics
from topiclake.operators.model import ModelStore, TopicModel, TrainParams
from topiclake.operators.posts import current_versions, of_type, with_current_bodies

#: Strengths of the L2 penalty to try.
STRENGTHS = (0.0, 0.001, 0.01)
#: Training posts in this hash bucket choose between candidates.
VALIDATION_BUCKET = 8
QUESTION_COLUMNS = ["PostTypeId", "Tags", "LastEditDate", "landed_at"]


def tag_positions(tags_col: str = "Tags"):
    """``array<struct<pos:int, tag:string>>`` of the non-empty names between angle brackets (``[]`` for null)."""
    parsed = F.coalesce(tag_names(tags_col), F.array().cast("array<string>"))
    indexed = F.transform(parsed, lambda t, i: F.struct(i.cast("int").alias("pos"), t.alias("tag")))
    return F.filter(indexed, lambda s: s["tag"] != F.lit(""))


def questions_with_body(posts: DataFrame, post_types: DataFrame, tagged: bool = False) -> DataFrame:
    """``id, Tags, Body`` and version columns of the current questions that have a body, and with ``tagged`` a tag."""
    questions = of_type(current_versions(posts, QUESTION_COLUMNS), post_types)
    if tagged:
        questions = questions.where(F.size(tag_positions()) > 0)
    return with_current_bodies(questions, of_type(posts, post_types))


def question_documents(posts: DataFrame, post_types: DataFrame, strict: bool = False) -> DataFrame:
    """``id, text, tags, split``: one document per current question with a body and a tag."""
    return questions_with_body(posts, post_types, tagged=True).select(
        "id", model_text("Body", strict=strict).alias("text"), tag_positions().alias("tags"), split_side("id").alias("split")
    )


def explode_examples(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per document and tag: ``id, pos, tag`` plus the ``keep`` columns."""
    return docs.select("id", F.explode("tags").alias("ex"), *keep).select(
        "id", F.col("ex.pos").alias("pos"), F.col("ex.tag").alias("tag"), *keep
    )


def training_set(posts: DataFrame, post_types: DataFrame, strict: bool = False) -> DataFrame:
    """``id, pos, tag, text``: one cleaned example per current question and tag."""
    return explode_examples(question_documents(posts, post_types, strict), "text")


def split_assignment(docs: DataFrame) -> DataFrame:
    """``id, split``: the side of every document."""
    return docs.select("id", "split")


def train(
    docs: DataFrame, params: TrainParams | None = None, store: ModelStore | None = None
) -> tuple[TopicModel, DataFrame]:
    """Fit on the ``train`` documents, evaluate both splits, and publish the model.

    Returns the model and ``split, rows, accuracy, f1`` over example rows; a
    row counts as correct when the post's predicted tag equals the row's tag,
    so tags never seen in training count as misses. The model is published to
    ``store`` (when given) only after it was fitted and evaluated, so any failure
    leaves the earlier model in service.
    """
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = TopicModel.fit(docs.where(F.col("split") == "train"), params)
        # Two rows: computed now, so the cached documents can be released.
        evaluation = evaluate(model, docs)
        rows = evaluation.collect()
        if store is not None:
            store.publish(model)
    finally:
        docs.unpersist()
    return model, docs.sparkSession.createDataFrame(rows, evaluation.schema)


def tune(
    docs: DataFrame, store: ModelStore, strengths: Sequence[float] = STRENGTHS, params: TrainParams | None = None
) -> DataFrame:
    """Choose the strength of the L2 penalty on part of the ``train`` documents, then judge the winner once on ``test``.

    Each candidate is fitted without the validation part: its vocabulary, term
    weights and labels too. The highest F1 there wins, ties going to the weaker
    penalty. The winner is fitted again on all ``train`` documents and published to
    ``store``, which should not be the one that serves. Returns one row per
    strength; the test columns are null unless it was chosen.
    """
    params = params or TrainParams()
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = docs.where(F.col("split") == "train")
        validation = split_bucket("id") == VALIDATION_BUCKET
        candidates = [replace(params, reg_param=s) for s in sorted(strengths)]
        scores = []
        for model in TopicModel.fit_each(known.where(~validation), candidates):
            score = evaluate(model, known.where(validation)).first()
            scores.append((score.rows, score.accuracy, score.f1) if score else (0, None, None))
        best = max(range(len(scores)), key=lambda i: (scores[i][2] or 0.0, -i))
        winner = TopicModel.fit(known, candidates[best])
        test = evaluate(winner, docs.where(F.col("split") == "test")).first()
        store.publish(winner)
    finally:
        docs.unpersist()
    judged = (test.accuracy, test.f1) if test else (None, None)
    rows = [
        (p.reg_param, *score, i == best, *(judged if i == best else (None, None)))
        for i, (p, score) in enumerate(zip(candidates, scores, strict=True))
    ]
    return docs.sparkSession.createDataFrame(
        rows, "strength double, rows bigint, accuracy double, f1 double, chosen boolean, test_accuracy double, test_f1 double"
    )


def predict_documents(model: TopicModel, docs: DataFrame) -> DataFrame:
    """Documents with ``prediction``, ``predicted_tag`` and ``confidence``."""
    return model.transform(docs).drop("rawPrediction", "probability")


def evaluate(model: TopicModel, docs: DataFrame) -> DataFrame:
    """``split, rows, accuracy, f1`` for each split present in ``docs``."""
    scored = explode_examples(predict_documents(model, docs), "split", "predicted_tag")
    conf = metrics.confusion(scored, "tag", "predicted_tag", ["split"])
    splits = docs.select("split").distinct()
    return splits.join(metrics.summary(conf, ["split"]), "split", "left").select(
        "split",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "accuracy",
        "f1",
    )


def predict_examples(model: TopicModel, docs: DataFrame) -> DataFrame:
    """``id, pos, tag, prediction, predicted_tag, probability`` per example row."""
    scored = predict_documents(model, docs).withColumnRenamed("confidence", "probability")
    return explode_examples(scored, "prediction", "predicted_tag", "probability")


def drift(earlier: DataFrame, posts: DataFrame, post_types: DataFrame, store: ModelStore, params: TrainParams | None = None) -> DataFrame:
    """Compare a model of ``earlier`` posts with one of all ``posts`` on the same held-out examples.

    One row per tag that either model learnt from or that is held out, with each
    model's training rows and F1 and their changes. Both models are saved as
    versions of ``store``; the served model is not touched.
    """
    held_out = question_documents(posts, post_types).where(F.col("split") == "test")
    result = explode_examples(held_out.select("id", "tags")).groupBy("tag").agg(F.count(F.lit(1)).alias("held_out"))
    for name, known in (("old", earlier), ("new", posts)):
        model = TopicModel.fit(question_documents(known, post_types).where(F.col("split") == "train"), params)
        store.publish(model)
        scores = metrics.per_class(metrics.confusion(predict_examples(model, held_out), "tag", "predicted_tag"))
        result = result.join(model.label_counts.select("tag", F.col("count").alias(f"{name}_support")), "tag", "full_outer")
        result = result.join(scores.select("tag", F.col("f1").alias(f"{name}_f1")), "tag", "left")
    result = result.na.fill(0)
    return result.select(
        "tag", "old_support", "new_support", (F.col("new_support") - F.col("old_support")).alias("support_change"),
        "held_out", "old_f1", "new_f1", (F.col("new_f1") - F.col("old_f1")).alias("f1_change"),
    )
