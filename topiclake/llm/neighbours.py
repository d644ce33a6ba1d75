"""Nearest neighbours by inner product through collision counting.

Every vector is projected on random lines; each line keeps its vectors in
sorted order. A query opens a window around its own place on every line and
counts how often each vector falls inside. Windows widen step by step (virtual
rehashing) until enough vectors have collided on the required share of lines;
those are verified by their true inner products.

Vectors and queries are dealt into blocks, and each pair of blocks is one task,
so memory is bounded and every query meets every vector's index. The work is
proportional to queries times vectors, with a small constant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 48
#: Share of lines on which a vector must collide with the query.
COLLISIONS = 0.7
#: Share of a block's vectors that must have collided before windows stop widening.
VERIFIED = 0.15
BLOCK_VECTORS = 10_000  # places in a block must fit 16 bits
BLOCK_QUERIES = 5_000

FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).astype(np.float64).reshape(-1, size)


def search_block(vec_id: np.ndarray, vectors: np.ndarray, query_id: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """The best ``k`` colliding vectors of a block for each query, as ``(query, ids, scores)``."""
    n, size = vectors.shape
    norms = np.linalg.norm(vectors, axis=1)
    longest = norms.max()
    # One more coordinate makes all vectors equally long, so that near means a large inner product.
    rest = np.sqrt(np.maximum(1 - (norms / longest) ** 2, 0))
    lines = np.random.default_rng(11).standard_normal((size + 1, LINES))
    places = (vectors / longest) @ lines[:size] + rest[:, None] * lines[size]
    order = np.argsort(places, axis=0)
    places = np.take_along_axis(places, order, axis=0)
    rank = np.empty((LINES, n), np.uint16)
    np.put_along_axis(rank, order.T, np.arange(n, dtype=np.uint16)[None], axis=1)
    asked = (queries / np.linalg.norm(queries, axis=1)[:, None]) @ lines[:size]
    want = min(n, max(4 * k, int(VERIFIED * n)) + 1)
    out = []
    first_width = 0.5
    for start in range(0, len(query_id), 64):
        at = asked[start : start + 64]
        near = np.zeros((len(at), n), bool)
        short = np.arange(len(at))
        width, ended = first_width, []
        while len(short):
            collided = np.zeros((len(short), n), np.uint8)
            for j in range(LINES):
                low = np.searchsorted(places[:, j], at[short, j] - width).astype(np.uint16)
                high = np.searchsorted(places[:, j], at[short, j] + width, "right")
                inside = (high - low.astype(np.int64)).astype(np.uint16)
                np.add(collided, ((rank[j] - low[:, None]) < inside[:, None]).view(np.uint8), out=collided)
            near[short] = collided >= min(COLLISIONS * LINES, LINES)
            open_ = (near[short].sum(axis=1) < want) & (collided.min(axis=1) < LINES)
            ended += [width] * int((~open_).sum())
            short = short[open_]
            width *= 1.2
        first_width = float(np.median(ended))  # where the next queries begin; it only saves steps
        for q, mask in enumerate(near, start):
            mine = np.flatnonzero(mask)
            mine = mine[vec_id[mine] != query_id[q]]
            scores = (vectors[mine] * queries[q]).sum(axis=1)
            best = np.lexsort((vec_id[mine], -scores))[:k]
            out.append((query_id[q], vec_id[mine][best], scores[best]))
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest found for each query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds are
    the queries, and all rows but the query's own are candidates. The score is the
    inner product in double precision; ties go to the smaller id. Vectors that are
    null, empty or zero, or hold nulls or non-finite numbers, take no part, and only
    vectors of equal length are compared. With at most ``k`` candidates all are
    returned.
    """
    value = F.col("embedding")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", "embedding", F.size(value).alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks")).dropDuplicates(["vec_id"])
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    v_blocks, q_blocks = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-n_queries // BLOCK_QUERIES))
    spread = F.xxhash64("vec_id", F.lit(3))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = rows.select("vec_id", "embedding", "size", F.pmod(spread, F.lit(v_blocks)).cast("int").alias("v"), every(q_blocks).alias("q"))
    asked = rows.where("asks").select("vec_id", "embedding", "size", every(v_blocks).alias("v"), F.pmod(spread, F.lit(q_blocks)).cast("int").alias("q"))

    def run(key: tuple, ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if ours.num_rows and theirs.num_rows:
            size = key[2].as_py()
            found = search_block(ours.column("vec_id").to_numpy(), _matrix(ours.column("embedding"), size),
                                 theirs.column("vec_id").to_numpy(), _matrix(theirs.column("embedding"), size), k)
        return pa.table({
            "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]) if found else [], pa.int64()),
            "vec_id": pa.array(np.concatenate([f[1] for f in found]) if found else [], pa.int64()),
            "score": pa.array(np.concatenate([f[2] for f in found]) if found else [], pa.float64()),
        })

    keys = ["v", "q", "size"]
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
