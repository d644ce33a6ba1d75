"""Deterministic train/test assignment by a seeded hash of the post id.

``randomSplit`` depends on partitioning and row order, and splitting after the
tag explode can put one post on both sides. Hashing the id instead gives a
split that depends on the id alone, so every row of a post lands on the same
side and reruns on a differently partitioned cluster agree.

A post is on the test side when the first 8 hex digits of
``md5('<seed>:<id>')``, read as an unsigned integer, fall in the last
``test_buckets`` of ``buckets`` residues.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 20200819
BUCKETS = 10
TEST_BUCKETS = 1


def split_bucket(id_col: Column | str, seed: int = SEED, buckets: int = BUCKETS) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def train_test_split(
    df,
    key: str | None = "id",
    test_fraction: float = TEST_BUCKETS / BUCKETS,
    seed: int = SEED,
    buckets: int = BUCKETS,
):
    """``(train, test)`` DataFrames.

    With ``key`` the side is a function of the key alone (every row of a post
    on one side, independent of partitioning); the test side takes the last
    ``round(test_fraction * buckets)`` hash buckets. With ``key=None`` rows
    are split at random with ``randomSplit``, which depends on partitioning.
    """
    if key is None:
        train, test = df.randomSplit([1 - test_fraction, test_fraction], seed=seed)
        return train, test
    side = split_side(key, seed, buckets, max(1, round(test_fraction * buckets)))
    tagged = df.withColumn("_side", side)
    return (
        tagged.where(tagged["_side"] == "train").drop("_side"),
        tagged.where(tagged["_side"] == "test").drop("_side"),
    )


def split_side(
    id_col: Column | str,
    seed: int = SEED,
    buckets: int = BUCKETS,
    test_buckets: int = TEST_BUCKETS,
) -> Column:
    """``'test'`` or ``'train'`` for each id; about ``test_buckets/buckets`` test."""
    bucket = split_bucket(id_col, seed, buckets)
    return F.when(bucket >= buckets - test_buckets, F.lit("test")).otherwise(F.lit("train"))
