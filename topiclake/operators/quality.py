"""Data-quality operators over delivered post rows.

These answer operational questions about the daily deliveries (what arrived
late, what each file brought, which rows the topic jobs cannot use) with
plain aggregates; every grouping is two-phase so a hot file, day or post is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.functions.text import distinct_tag_names
from topiclake.operators.joins import bounded_broadcast
from topiclake.operators.posts import QUESTION

LATE_AFTER_DAYS = 7
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def check_rows(posts: DataFrame, post_types: DataFrame, type_name: str = QUESTION) -> DataFrame:
    """Add ``reasons`` (array, in a fixed order) and ``valid`` to each post row.

    Reasons: ``null_body`` (Body is null); ``unknown_type`` (PostTypeId null or
    not in the dictionary); ``missing_tags`` (a post of type ``type_name``
    whose Tags hold no non-empty name between angle brackets). Empty and
    blank bodies are valid.
    """
    types = post_types.select(F.col("id").alias("_type_id"), F.col("Type").alias("_type"))
    joined = posts.join(bounded_broadcast(types), posts["PostTypeId"] == F.col("_type_id"), "left")
    reasons = F.array(
        F.when(F.col("Body").isNull(), F.lit("null_body")),
        F.when(F.col("_type_id").isNull(), F.lit("unknown_type")),
        F.when(
            (F.col("_type") == F.lit(type_name)) & (F.size(distinct_tag_names("Tags")) == 0),
            F.lit("missing_tags"),
        ),
    )
    return (
        joined.withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))
        .withColumn("valid", F.size("reasons") == 0)
        .drop("_type_id", "_type")
    )


def landing_lateness(posts: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC landing day: ``rows``, ``late_rows`` (lag above the limit) and ``max_lag``.

    The lag of a row is the number of days from its last edit (or creation,
    when unedited) to the UTC day it landed.
    """
    day = utc_day("landed_at")
    lag = F.datediff(day, F.coalesce(F.col("LastEditDate"), F.col("CreationDate")))
    return (
        posts.select(day.alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > late_after_days, 1)).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag"),
        )
    )


def delivery_summary(posts: DataFrame) -> DataFrame:
    """Per delivered file: rows, repeated rows, and ids new to or seen before it.

    A file's time is the earliest ``landed_at`` of its rows. An id of a file is
    *seen* when some file with an earlier time also holds it, else *new*.

    Rows that agree on ``(id, landed_at)`` are copies of one another, so
    repeats are counted on that narrow key: only ``source_file, id,
    landed_at`` are read and shuffled, never the post text.
    """
    keys = posts.groupBy("source_file", "id", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    files = keys.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    file_ids = (
        keys.select("source_file", "id")
        .distinct()
        .join(files.select("source_file", F.col("landed_at").alias("file_time")), "source_file")
    )
    first_seen = file_ids.groupBy("id").agg(F.min("file_time").alias("first_time"))
    id_status = (
        file_ids.join(first_seen, "id")
        .groupBy("source_file")
        .agg(
            F.count(F.when(F.col("file_time") <= F.col("first_time"), 1)).alias("new_ids"),
            F.count(F.when(F.col("file_time") > F.col("first_time"), 1)).alias("seen_ids"),
        )
    )
    return files.join(id_status, "source_file").select(
        "source_file",
        "landed_at",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        "new_ids",
        "seen_ids",
    )
