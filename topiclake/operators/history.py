"""When each version of a post was current.

A delivered row becomes its post's current version when it lands with an edit date
that no earlier landed row exceeds, and stays so until the next such row lands. So
the spans follow from a running maximum of the edit date over landing time. Only ids
and dates go through the windows; a post has at most one distinct row per delivered
file there. The full rows join once their spans are known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_spans(posts: DataFrame) -> DataFrame:
    """``id, landed_at, valid_to`` of every version that was current at some time."""
    versions = posts.groupBy("id", "landed_at").agg(F.max("LastEditDate").alias("edited"))
    by_landing = Window.partitionBy("id").orderBy("landed_at")
    newest_before = F.max("edited").over(by_landing.rowsBetween(Window.unboundedPreceding, -1))
    current = versions.withColumn("newest_before", newest_before).where(
        F.col("newest_before").isNull() | (F.col("edited") >= F.col("newest_before"))
    )
    return current.select("id", "landed_at", F.lead("landed_at").over(by_landing).alias("valid_to"))


def post_history(posts: DataFrame) -> DataFrame:
    """The rows of ``posts`` that were current at some time, with ``valid_to``: when another row took their place, or null.

    Copies of a row (equal ``id`` and ``landed_at``) count once.
    """
    columns = [c for c in posts.columns if c not in ("id", "landed_at")]
    rows = posts.groupBy("id", "landed_at").agg(F.first(F.struct(*columns)).alias("row"))
    found = rows.join(version_spans(posts), ["id", "landed_at"])
    return found.select(*(c if c in ("id", "landed_at") else F.col(f"row.{c}").alias(c) for c in posts.columns), "valid_to")


def as_of(history: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """The posts that were current at ``instant``, from :func:`post_history`."""
    moment = instant if isinstance(instant, Column) else F.lit(instant)
    known = (F.col("landed_at") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(known).drop("valid_to")
