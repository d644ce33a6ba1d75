"""Lake sinks: Parquet tables, reread checkpoints and single-file publishing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from topiclake import storage
from topiclake.sources.delimited import PUBLISHED_OPTIONS


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "snappy") -> None:
    """Write ``df`` as Parquet; by default replace what was there."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def checkpoint_table(df: DataFrame, path: str, persist: bool = True) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and continue from the reread copy.

    The written table cuts the lineage: later steps, and retries after a lost
    executor, read the files instead of recomputing the upstream plan. The
    reread copy is persisted (memory, spilling to disk) for repeated use.
    """
    spark = df.sparkSession
    write_parquet(df, path)
    reread = spark.read.parquet(path)
    if persist:
        reread = reread.persist(StorageLevel.MEMORY_AND_DISK)
    return reread


def publish_single_csv(df: DataFrame, path: str, order_by: list[Column | str]) -> None:
    """Publish a small result as exactly one CSV file with a header at ``path``.

    The rows are sorted into one partition and written to a scratch folder
    created for this run next to the target; a copy of the single part file then
    takes the target's place in one step, so readers see the earlier report or the
    new one, and the scratch folder is removed. Meant for report-sized results: all
    rows pass through one task.
    """
    spark = df.sparkSession
    parent = path.rstrip("/").rsplit("/", 1)[0]
    scratch = storage.new_run_folder(spark, parent, "publish")
    try:
        (
            df.repartition(1)
            .sortWithinPartitions(*order_by)
            .write.mode("errorifexists")
            .options(**PUBLISHED_OPTIONS)
            .csv(scratch)
        )
        parts = storage.list_files(spark, scratch, ".csv")
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {scratch}, found {len(parts)}")
        storage.replace_file(spark, parts[0], path)
    finally:
        storage.delete_own(spark, scratch)
