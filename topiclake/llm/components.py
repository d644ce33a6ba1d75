"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake import storage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges (a, b)``; a component is named by its smallest id.

    Each round maps every vertex to the neighbour (or itself) with the lowest
    hash and contracts the edges, so the graph shrinks by a constant share
    whatever its shape. Rounds are written to the session's shared folder, which
    cuts the lineage; nothing is collected but edge counts. Null ends and edges
    from a vertex to itself are ignored.
    """
    spark = edges.sparkSession
    folder = storage.new_run_folder(spark, storage.shared_root(spark), "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rest = written(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "edges-0")
    steps: list[DataFrame] = []
    while not rest.isEmpty():
        k = len(steps)
        ends = rest.select(F.explode(F.array(
            F.struct(F.col("a").alias("id"), F.col("b").alias("to")), F.struct(F.col("b").alias("id"), F.col("a").alias("to")),
            F.struct(F.col("a").alias("id"), F.col("a").alias("to")), F.struct(F.col("b").alias("id"), F.col("b").alias("to")),
        )).alias("e")).select("e.*")
        step = written(ends.groupBy("id").agg(F.min_by("to", F.xxhash64("to", F.lit(k))).alias("to")), f"step-{k}")
        steps.append(step)
        moved = (rest.join(step.select(F.col("id").alias("a"), F.col("to").alias("na")), "a")
                 .join(step.select(F.col("id").alias("b"), F.col("to").alias("nb")), "b"))
        rest = written(moved.where("na <> nb").select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct(), f"edges-{k + 1}")
    if not steps:
        return spark.createDataFrame([], "id long, component long")
    root = steps[-1]
    for step in reversed(steps[:-1]):
        later = root.select(F.col("id").alias("to"), F.col("to").alias("root"))
        root = step.join(later, "to", "left").select("id", F.coalesce("root", "to").alias("to"))
    root = written(root, "roots")
    return root.join(root.groupBy("to").agg(F.min("id").alias("component")), "to").select("id", "component")
