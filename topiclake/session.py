"""A Spark session configured for the topic jobs at cluster scale.

The settings are the ones the jobs are designed around: adaptive execution
(coalescing small shuffle partitions and splitting skewed join partitions at
run time), UTC as the session time zone (landing days are UTC days) and Arrow.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "topiclake", master: str | None = None, **overrides: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED` plus ``overrides``.

    Keys in ``overrides`` use underscores for dots (``spark_sql_shuffle_partitions``)
    or are passed as a dict with ``**{"spark.sql.shuffle.partitions": "2000"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED)
    for key, value in overrides.items():
        settings[key if "." in key else key.replace("_", ".")] = str(value)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
