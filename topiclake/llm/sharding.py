"""Shards of equal size whose documents resemble each other, by a k-d tree over metadata.

The root holds all documents. A node that must give several shards is split along its
widest dimension, at the weighted median of its documents' sizes (for an odd number of
shards, at the matching share), until every leaf is one shard. So a shard is a box in
metadata space: mostly one source or language, or texts of similar length.

Every dimension is measured on one scale, the share of documents with a lower or
equal value, in ``STEPS`` steps. The median then follows from one sum of sizes per
node, dimension and step, whatever the number of documents. The documents on the median's
own step, which may be a third of the table, are divided by a hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclake import storage

STEPS = 1024
#: Parts by hash into which the documents on a median's step fall.
PARTS = 4096
#: Documents numbered by one task.
NUMBERED = 500_000
LOWEST = -(1 << 63)


def _measure(documents: DataFrame, dimension: str) -> Column:
    """Numbers as they are and texts by hash, which keeps equal values together; null comes first."""
    column = F.col(dimension)
    value = F.xxhash64(column) if documents.schema[dimension].dataType.simpleString() == "string" else column.cast("long")
    return F.when(column.isNull(), F.lit(LOWEST)).otherwise(value)


def _on_one_scale(values: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replace each dimension's value by the number of quantiles that it reaches."""
    shares = [i / STEPS for i in range(1, STEPS)]
    found = values.agg(*(F.percentile_approx(d, shares, 10 * STEPS).alias(d) for d in dimensions)).first()

    def place(dimension: str) -> Column:
        quantiles = np.array(found[dimension] or [], np.int64)

        @F.pandas_udf("int")
        def reached(value: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(quantiles, value.to_numpy(), "right"))

        return reached(dimension)

    return values.withColumn("place", F.array(*map(place, dimensions))).drop(*dimensions)


def _splits(rows: DataFrame) -> DataFrame:
    """Where to cut each node with more than one shard: ``node, dimension, step, part`` of the first document on the right."""
    nodes = rows.where(F.col("shards") > 1)
    sums = nodes.select("node", "shards", "size", F.posexplode("place").alias("dimension", "step"))
    sums = sums.groupBy("node", "shards", "dimension", "step").agg(F.sum("size").alias("size"))
    in_dimension = Window.partitionBy("node", "dimension")
    whole = F.sum("size").over(in_dimension)
    reached = F.sum("size").over(in_dimension.orderBy("step"))
    wanted = whole * F.floor(F.col("shards") / 2) / F.col("shards")
    sums = sums.select(
        "node", "dimension", "step", wanted.alias("wanted"), (reached - F.col("size")).alias("before"), reached.alias("reached"),
        (F.max("step").over(in_dimension) - F.min("step").over(in_dimension)).alias("width"))
    medians = sums.where((F.col("before") <= F.col("wanted")) & (F.col("reached") > F.col("wanted")))
    widest = medians.groupBy("node").agg(F.max_by(F.struct("dimension", "step", "wanted", "before"), F.struct("width", -F.col("dimension"))).alias("m"))
    widest = F.broadcast(widest.select("node", "m.*"))  # One row per node: fewer than shards.

    on_step = nodes.join(widest, "node").where(F.get("place", F.col("dimension")) == F.col("step"))
    parts = on_step.groupBy("node", "dimension", "step", "wanted", "before", "part").agg(F.sum("size").alias("size"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("node").orderBy("part"))
    # The cut comes before or after the part that holds the median, whichever is nearer.
    cuts = parts.withColumn("reached", reached).select("node", "dimension", "step", F.explode(F.array(
        F.struct(F.abs(F.col("reached") - F.col("size") - F.col("wanted")).alias("off"), F.col("part").alias("part")),
        F.struct(F.abs(F.col("reached") - F.col("wanted")).alias("off"), (F.col("part") + 1).alias("part")))).alias("c"))
    best = F.min(F.struct("c.off", "c.part", "dimension", "step")).alias("c")
    return cuts.groupBy("node").agg(best).select("node", "c.dimension", "c.step", "c.part")


def shard_documents(documents: DataFrame, dimensions: Sequence[str], shards: int | None = None, target_bytes: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: every row's place in shards of near equal size.

    ``dimensions`` are numeric or text columns. Give the number of ``shards``, or the
    ``target_bytes`` that a leaf should have. A document's size is its text's UTF-8
    bytes plus one, so that empty and null texts (the checksum is that of an empty
    text) count too. Sizes differ by little more than a document. ``slot`` numbers a
    shard's documents from 0. Repeated rows, null ids and equal texts are separate
    documents, which may part. An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = storage.new_run_folder(spark, storage.shared_root(spark), "sharding")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # The row's number parts repeated rows; it is written at once and so stays.
    values = written(documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(id_col, F.monotonically_increasing_id()).alias("hash"),
        *(_measure(documents, d).alias(f"value_{i}") for i, d in enumerate(dimensions))), "values")
    total = values.agg(F.count("*").alias("rows"), F.sum("size").alias("size")).first()
    if shards is None:
        shards = max(1, round((total["size"] or 0) / target_bytes))

    part = F.pmod("hash", F.lit(PARTS)).cast("int")
    rows = _on_one_scale(values, [f"value_{i}" for i in range(len(dimensions))])
    rows = written(rows.select("*", part.alias("part"), F.lit(0).alias("node"), F.lit(shards).alias("shards")), "level-0")
    for level in range(1, (shards - 1).bit_length() + 1):
        cut = F.broadcast(_splits(rows).withColumnsRenamed({"part": "cut_part"}))  # One row per node.
        place = F.get("place", F.col("dimension"))
        right = (place > F.col("step")) | ((place == F.col("step")) & (F.col("part") >= F.col("cut_part")))
        half = F.floor(F.col("shards") / 2).cast("int")
        # A node is named by its first shard; one shard, or documents too few to split, stay whole.
        node = F.when(right, F.col("node") + half).otherwise(F.col("node"))
        left_shards = F.when(right, F.col("shards") - half).when(right.isNotNull(), half).otherwise(F.col("shards"))
        rows = written(rows.join(cut, "node", "left").select(
            "doc_id", "size", "text_crc32", "hash", "place", "part", node.alias("node"), left_shards.alias("shards")), f"level-{level}")

    # Numbers within a shard, counted in parts by hash so that no task has a whole shard.
    ranges = max(1, total["rows"] // NUMBERED)
    rows = rows.withColumn("range", F.pmod(F.shiftright("hash", 12), F.lit(ranges)))
    sizes = rows.groupBy("node", "range").agg(F.count("*").alias("n"))
    before = sizes.select("node", "range", (F.sum("n").over(Window.partitionBy("node").orderBy("range")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("node", "range").orderBy("hash", "doc_id")) - 1
    return rows.withColumn("number", number).join(before, ["node", "range"]).select(
        "doc_id", "size", "text_crc32", F.col("node").alias("shard"), (F.col("number") + F.col("before")).alias("slot"))
