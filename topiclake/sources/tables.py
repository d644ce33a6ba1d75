"""Parquet readers for the landed tables and for landing trees of post files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file, folder or glob. With ``schema``, read those columns as typed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet_tree(
    spark: SparkSession,
    root: str,
    schema: StructType | None = None,
    glob: str = "*.parquet",
) -> DataFrame:
    """Read every file named like ``glob`` at any depth below ``root``.

    Other files (``_SUCCESS``, notes, temporary files) are ignored, and folder
    names such as ``2024`` or ``month=05`` are *not* turned into columns:
    recursive lookup switches partition discovery off.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)
