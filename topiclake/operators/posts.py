"""Operators over delivered post rows: versions, repeats, types and conformance.

Delivered post files repeat rows and carry several versions of edited posts.
The *current* version of a post is the row with the latest ``LastEditDate``
(a null edit date counts as the earliest), then the latest ``landed_at``; a
stale version delivered again later never wins, because its edit date is older.

:func:`current_versions` picks it with one ``groupBy(id)`` and ``max_by`` over
the version key. Unlike a ``row_number`` window, the aggregate is computed in
two phases: each task first reduces its own rows per id, so an id with
millions of repeated rows is collapsed before the shuffle instead of landing
whole in one task. Callers pass only the columns they need, so the shuffle
carries no unused text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclake.operators.joins import bounded_broadcast
from topiclake.schemas import POST_COLUMNS, POSTS_DECLARED

QUESTION = "Question"


def version_key() -> Column:
    """Ordering of post versions: edited after unedited, then by edit day, then landing time."""
    return F.struct(
        F.col("LastEditDate").isNotNull().alias("edited"),
        F.col("LastEditDate").alias("edit_day"),
        F.col("landed_at").alias("landed"),
    )


def current_versions(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per post id: its current version, restricted to ``columns``.

    ``columns`` defaults to every column of ``posts``; ``id`` is always kept.
    """
    cols = list(columns) if columns is not None else list(posts.columns)
    if "id" not in cols:
        cols = ["id", *cols]
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), version_key()).alias("current")
    return posts.groupBy("id").agg(picked).select(*[F.col(f"current.{c}").alias(c) for c in cols])


def with_current_bodies(current: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``Body`` to current rows ``id, landed_at, ...``; rows whose body is null drop out.

    Choosing versions moves only narrow columns when the bodies are fetched
    afterwards, for the rows that are still wanted. A row is known by its id and
    landing time; copies of it are reduced in each task before the shuffle. Filter
    ``posts`` as the current rows were filtered, so that fewer bodies move.
    """
    bodies = posts.where(F.col("Body").isNotNull()).groupBy("id", "landed_at").agg(F.first("Body").alias("Body"))
    return current.join(bodies, ["id", "landed_at"])


def distinct_rows(posts: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all columns equal, nulls equal to nulls).

    Every distinct version of a post stays. The aggregate is hash-based and
    partial, so a hot group of copies is reduced map-side.
    """
    return posts.dropDuplicates()


def attach_type(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Inner-join posts to the post-type dictionary on ``PostTypeId``.

    Adds the ``Type`` name. Posts with a null or unknown type drop out. The
    dictionary key is renamed first so the result has a single ``id`` column,
    and the dictionary is broadcast only after its size is checked.
    """
    types = post_types.select(F.col("id").alias("_type_id"), F.col("Type"))
    joined = posts.join(bounded_broadcast(types), posts["PostTypeId"] == F.col("_type_id"), "inner")
    return joined.drop("_type_id")


def of_type(posts: DataFrame, post_types: DataFrame, name: str = QUESTION) -> DataFrame:
    """Keep posts whose type name is exactly ``name`` (case and spaces matter).

    A left-semi join against the matching dictionary ids: no columns are
    added, and the small id list is broadcast behind a size check.
    """
    ids = post_types.where(F.col("Type") == F.lit(name)).select(F.col("id").alias("_type_id"))
    return posts.join(bounded_broadcast(ids), posts["PostTypeId"] == F.col("_type_id"), "left_semi")


def with_body(posts: DataFrame) -> DataFrame:
    """Drop rows whose ``Body`` is null; empty bodies stay."""
    return posts.where(F.col("Body").isNotNull())


def conform(df: DataFrame, schema: T.StructType = POSTS_DECLARED, allow_truncation: bool = True) -> DataFrame:
    """Convert columns to ``schema``'s types, matching them by name.

    One ``select`` of ``try_cast`` per column, in the schema's order: a value
    that does not fit the target type (such as a 64-bit id above the 32-bit
    range, or text that is not a number) becomes null instead of failing the
    copy or wrapping around; fractions and times are truncated. With
    ``allow_truncation=False`` any such lossy conversion fails the job
    instead. Booleans converted to text become ``true``/``false``. Columns
    missing from ``df`` come out as typed nulls.
    """
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if source_type == field.dataType:
            out.append(src.alias(field.name))
            continue
        converted = src.try_cast(field.dataType)
        if not allow_truncation:
            lossy = src.isNotNull() & (converted.isNull() | (converted.cast(source_type) != src))
            converted = F.when(
                lossy, F.raise_error(F.concat(F.lit(f"lossy conversion of {field.name}: "), src.cast("string")))
            ).otherwise(converted)
        out.append(converted.alias(field.name))
    return df.select(*out)


def lake_columns(df: DataFrame) -> DataFrame:
    """The 19 lake columns of posts, in source order."""
    return df.select(*POST_COLUMNS)
