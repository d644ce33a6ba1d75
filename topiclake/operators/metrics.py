"""Classification metrics derived from one confusion table.

The confusion table (``true, predicted, n``) is a two-phase aggregate whose
size is bounded by the number of classes squared, not by the number of rows;
every metric below is computed from it, so the examples are scanned once.
All functions accept optional grouping columns (such as the train/test
split) carried through the confusion table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(
    df: DataFrame, true_col: str = "true", pred_col: str = "predicted", group_cols: Sequence[str] = ()
) -> DataFrame:
    """``[groups...,] true, predicted, n``: rows per (true, predicted) pair."""
    return df.groupBy(*group_cols, F.col(true_col).alias("true"), F.col(pred_col).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den)).otherwise(F.lit(0.0))


def per_class(conf: DataFrame, group_cols: Sequence[str] = (), tag_col: str = "tag") -> DataFrame:
    """``[groups...,] tag, support, predicted, correct, precision, recall, f1``.

    One row per class occurring as true or predicted. Each ratio is 0 where
    its denominator is 0.
    """
    g = list(group_cols)
    keys = [*g, tag_col]
    # Each cell counts once for its true class and once for its predicted class.
    hit = F.when(F.col("true") == F.col("predicted"), F.col("n")).otherwise(F.lit(0))
    sides = F.array(
        F.struct(F.col("true").alias(tag_col), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted"), hit.alias("correct")),
        F.struct(F.col("predicted").alias(tag_col), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted"), F.lit(0).cast("long").alias("correct")),
    )
    joined = conf.select(*g, F.explode(sides).alias("side")).select(*g, "side.*").groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("support", "predicted", "correct"))
    )
    out = joined.select(
        *keys,
        F.col("support").cast("long").alias("support"),
        F.col("predicted").cast("long").alias("predicted"),
        F.col("correct").cast("long").alias("correct"),
        _ratio("correct", "predicted").alias("precision"),
        _ratio("correct", "support").alias("recall"),
    )
    pr = F.col("precision") + F.col("recall")
    f1 = F.when(pr > 0, 2 * F.col("precision") * F.col("recall") / pr).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def summary(conf: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``[groups...,] rows, accuracy, f1`` with F1 averaged by true-class support.

    ``accuracy`` and ``f1`` are null when there are no rows.
    """
    g = list(group_cols)
    classes = per_class(conf, g)
    agg = classes.groupBy(*g).agg(
        F.sum("support").alias("rows"),
        F.sum("correct").alias("hits"),
        F.sum(F.col("f1") * F.col("support")).alias("wf1"),
    )
    if not g:
        # A global aggregate returns one row even for empty input.
        agg = classes.agg(
            F.sum("support").alias("rows"),
            F.sum("correct").alias("hits"),
            F.sum(F.col("f1") * F.col("support")).alias("wf1"),
        )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return agg.select(
        *g,
        rows.alias("rows"),
        F.when(rows > 0, F.col("hits") / rows).alias("accuracy"),
        F.when(rows > 0, F.col("wf1") / rows).alias("f1"),
    )


def correct_rows(df: DataFrame, true_col: str = "true", pred_col: str = "predicted") -> DataFrame:
    """Rows whose prediction equals the true value exactly (case matters)."""
    return df.where(F.col(true_col) == F.col(pred_col))
