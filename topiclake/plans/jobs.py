"""End-to-end batch jobs: landing, dimension exports, staging, retraining and the daily report.

Each job takes its inputs as paths or DataFrames and writes below one
:class:`LakeLayout`, so the steps of the weekly and daily flows read exactly
what the previous step wrote. Every output is replaced on rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topiclake import schemas
from topiclake.operators.model import ModelStore, TrainParams
from topiclake.operators.posts import lake_columns
from topiclake.plans import scoring, training
from topiclake.sources.delimited import read_delimited, read_published, write_delimited
from topiclake.sources.lake import publish_single_csv, write_parquet
from topiclake.sources.tables import read_parquet_tree

REPORT_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("qty", T.LongType())])


@dataclass(frozen=True)
class LakeLayout:
    """Folder layout shared by all jobs, below one root on shared storage."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def lake_posts(self) -> str:
        return self.path("lake", "posts")

    def export(self, table: str) -> str:
        return self.path("exports", table)

    def staged(self, table: str) -> str:
        return self.path("staged", table)

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def report(self) -> str:
        return self.path("reports", "topic_report.csv")


def land_posts(spark: SparkSession, source: str, lake_path: str) -> DataFrame:
    """Copy every delivered post row into the lake as Snappy Parquet.

    Reads ``*.parquet`` files at any depth below ``source`` with the posts
    schema; nothing is filtered, merged or deduplicated, and no folder or
    file-name column is added. Returns the lake copy read back.
    """
    delivered = read_parquet_tree(spark, source, schema=schemas.POSTS)
    write_parquet(lake_columns(delivered), lake_path)
    return spark.read.parquet(lake_path)


def snapshot_dimensions(spark: SparkSession, tables: dict[str, DataFrame], layout: LakeLayout) -> DataFrame:
    """Export each dimension table in full as quoted, escaped, comma-delimited text.

    Returns ``table, rows, columns``, where ``rows`` is counted on the export
    read back with the source schema.
    """
    results = []
    for name, df in tables.items():
        path = layout.export(name)
        write_delimited(df, path)
        written = read_delimited(spark, path, df.schema).count()
        results.append((name, written, len(df.columns)))
    return spark.createDataFrame(results, "table string, rows bigint, columns int")


STAGED_SCHEMAS = {"post_types": schemas.POST_TYPES, "users": schemas.USERS}


def stage_tables(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """Load the dimension exports with fixed schemas and the lake posts; save all three as Parquet.

    Returns ``table, rows`` counted on the staged copies.
    """
    sources = {"posts": spark.read.parquet(layout.lake_posts)}
    for name, schema in STAGED_SCHEMAS.items():
        sources[name] = read_delimited(spark, layout.export(name), schema)
    results = []
    for name, df in sources.items():
        write_parquet(df, layout.staged(name))
        results.append((name, spark.read.parquet(layout.staged(name)).count()))
    return spark.createDataFrame(results, "table string, rows bigint")


def weekly_retrain(
    spark: SparkSession,
    post_source: str,
    dimensions: dict[str, DataFrame],
    layout: LakeLayout,
    params: TrainParams | None = None,
) -> DataFrame:
    """Export dimensions, land and stage tables, rebuild examples, retrain, publish.

    Steps run in order and each reads what the previous one wrote. The new
    model replaces the served one only after it is fully written; any failure
    before that leaves the previous model in place. Returns the evaluation
    rows ``split, rows, accuracy, f1``.
    """
    snapshot_dimensions(spark, dimensions, layout).collect()
    land_posts(spark, post_source, layout.lake_posts)
    stage_tables(spark, layout).collect()
    posts = spark.read.parquet(layout.staged("posts"))
    post_types = spark.read.parquet(layout.staged("post_types"))
    docs = training.question_documents(posts, post_types)
    _, evaluation = training.train(docs, params, ModelStore(spark, layout.models))
    return evaluation


def publish_topic_report(scored: DataFrame, path: str) -> None:
    """Count scored posts per topic and publish them as one sorted CSV file."""
    publish_single_csv(scoring.topic_counts(scored), path, scoring.report_order())


def daily_topic_report(spark: SparkSession, post_source: str, layout: LakeLayout) -> DataFrame:
    """Land posts, score every current post with the served model, publish the report.

    Returns the published report read back: ``topic, qty`` in file order.
    """
    lake = land_posts(spark, post_source, layout.lake_posts)
    model = ModelStore(spark, layout.models).load()
    publish_topic_report(scoring.score_current(lake, model), layout.report)
    return read_report(spark, layout.report)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The published report with its header, typed ``topic string, qty bigint``."""
    return read_published(spark, path, REPORT_SCHEMA)


def numbered_lines(df: DataFrame, limit: int | None = None, line_col: str = "line") -> DataFrame:
    """Number the rows of a single-file read in file order, from 1.

    Meant for report-sized files: the numbering runs in one task. Rows of one
    file come back in file order within and across its splits, so a
    monotonically increasing id preserves that order.
    """
    ordered = df.withColumn("_order", F.monotonically_increasing_id())
    if limit is not None:
        ordered = ordered.orderBy("_order").limit(limit)
    line = F.row_number().over(Window.orderBy("_order")).cast("int")
    return ordered.select(line.alias(line_col), *df.columns)
