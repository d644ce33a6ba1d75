"""Readers and writers: Parquet tables and trees, delimited text, JDBC and lake sinks."""
from topiclake.sources.lake import checkpoint_table, publish_single_csv, write_parquet
from topiclake.sources.tables import read_parquet, read_parquet_tree, read_table

__all__ = [
    "checkpoint_table",
    "read_parquet",
    "read_parquet_tree",
    "read_table",
    "write_parquet",
]
