"""Packing documents into training sequences of fixed length by best fit.

Lengths are whole numbers up to the capacity, so the sorted list of pieces and
the sorted list of gaps are each held as a count per length. A step takes all
pieces of one length, the longest first, and sweeps to the successor among the
gaps: the smallest gap that they fit. All pieces of that length move at once;
when there are more of them than gaps, ranks decide who goes where, and the rest
sweep on. The gaps shrink and the next step follows. The steps need only the
counts (one row per length, however many documents there are); tokenising,
ranking and placing the pieces run distributed.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.llm.byte_pairs import PATTERN
from topiclake.llm.textarrays import slices

CAPACITY = 2048
#: Follows every document.
END_ID = 0
#: Pieces ranked by one task.
RANKED = 500_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and cut those longer than a sequence.

    Only the first piece of a cut document may be shorter than ``capacity``.
    Null and empty texts consist of the end id.
    """
    table = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table.value, special_tokens={}).encode_ordinary
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows ``(length, first rank, first sequence, offset)``.

    From its first rank to the next row's, the pieces of a length fill
    neighbouring sequences at the same offset.
    """
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, how many sequences; in ascending order
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, many = gaps.pop(at)
            else:  # nothing fits: open as many sequences as these pieces fill
                gap, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            taken = min(left, many)
            plan.append((length, rank, first, capacity - gap))
            if taken < many:
                insort(gaps, (gap, first + taken, many - taken))
            if gap > length:
                insort(gaps, (gap - length, first, taken))
            left, rank = left - taken, rank + taken
    return np.array(plan, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    The pieces of a sequence follow each other from offset 0 without gaps. Equal
    input gives equal packing. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    path = f"{storage.new_run_folder(spark, storage.shared_root(spark), 'packing')}/pieces"
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = best_fit(counts, capacity)
    key = plan[:, 0] << 44 | plan[:, 1]
    order = np.argsort(key)
    table = spark.sparkContext.broadcast((key[order], plan[order]))
    # Ranks within a length, counted in salted parts so that a frequent length is no single task's.
    salts = max(1, sum(counts.values()) // RANKED)
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    sizes = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = sizes.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).drop("n")
    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = salted.withColumn("rank", rank).join(before, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before"))
    ranked = ranked.select(*pieces.columns, "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rows = table.value
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, length << 44 | rank, "right") - 1
            columns = [*batch.columns[:-1], pa.array(rows[at, 2] + rank - rows[at, 1]), pa.array(rows[at, 3])]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
