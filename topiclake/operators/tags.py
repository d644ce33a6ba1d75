"""Tag operators: per-question tag rows, tag counts, rankings and co-occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake.functions.text import distinct_tag_names, parse_tags


def tag_rows(questions: DataFrame) -> DataFrame:
    """One row per question and tag-list position: ``id, pos, tag``.

    Uses the packed-string parsing of :func:`parse_tags`: null Tags give no row, an
    empty Tags string gives one row with tag ``''``, repeats stay.
    """
    return questions.select("id", F.posexplode(parse_tags("Tags")).alias("pos", "tag")).select(
        "id", F.col("pos").cast("int").alias("pos"), "tag"
    )


def tag_counts(questions: DataFrame) -> DataFrame:
    """``tag, questions``: questions carrying each distinct non-empty tag name.

    Each question counts once per tag. The count is a two-phase aggregate, so a
    tag on a third of all questions is summed map-side before the shuffle.
    """
    return (
        questions.select(F.explode(distinct_tag_names("Tags")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def top_ranked(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column first.

    ``orderBy(...).limit(k)`` is planned as a top-k (each task keeps only its
    best ``k`` rows); the rank is numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def tag_pairs(questions: DataFrame) -> DataFrame:
    """``tag_a, tag_b, questions``: questions carrying both tags, ``tag_a < tag_b``.

    Questions are first reduced to counts per distinct sorted tag set (a
    partial aggregate), so pairs are generated once per tag set rather than
    once per question, then expanded and summed. Pairs come from array
    functions on one row, with no self join.
    """
    sets = (
        questions.select(F.array_sort(distinct_tag_names("Tags")).alias("tags"))
        .where(F.size("tags") >= 2)
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("tags") - 2),
            lambda i: F.transform(
                F.slice("tags", i + 2, F.size("tags")),
                lambda b: F.struct(F.element_at("tags", i + 1).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "n")
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.sum("n").cast("bigint").alias("questions"))
    )
