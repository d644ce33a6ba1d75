"""Ranked search: for each query text, the documents that score highest on its terms.

One pass over the texts keeps, for every document, how often it has each term that any
query uses, and its length. Corpus statistics follow from that table. Documents are then
indexed in blocks. A block is a grid of terms by documents that holds each term's impact
(its share of the score) in a K2-treap: a quadtree whose empty cells are left out and
whose other cells know the highest impact below them. A query follows the rows of all its
terms down together. The sum of their cells' maxima bounds the score of every document in
a range of columns, so ranges are opened from the highest bound down, until none can reach
the query's last place. The best of all blocks are the answer.

All scores are whole numbers, and equal scores go to the smaller id, so the result does
not depend on how documents are dealt into blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.llm.textarrays import find_words, lower_ascii, slices, text_bytes

#: Postings (term and document pairs) in a block.
BLOCK_POSTINGS = 1_500_000
#: Ranges opened at once.
OPENED = 256
#: Query text searched for in one pass over the index.
QUERY_BYTES = 4 << 20

#: A term consists of these bytes: digits, letters and everything outside ASCII.
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Cells below: ``CHILD[mask, quadrant]`` of the quadrants in ``mask`` come before ``quadrant``.
CHILD = np.array([[(mask & ((1 << q) - 1)).bit_count() for q in range(4)] for mask in range(16)])


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of every term in the texts, and each text's number of terms."""
    data, offsets = text_bytes(texts)
    words = find_words(lower_ascii(data), offsets, TERM_BYTES[data])
    return words.hashes, words.texts, words.per_text


class Treap:
    """Impacts of (row, column) pairs. Cell 0 is empty, cell 1 the whole grid."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.bits = int(max(rows.max(), columns.max())).bit_length()
        codes = np.zeros(len(rows), np.int64)
        for bit in range(self.bits):
            codes |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(codes)
        codes, best = codes[order], impacts[order]
        levels = [(np.zeros(len(best), np.int64), np.zeros(len(best), np.int64), best)]
        for _ in range(self.bits):
            starts = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            masks = np.bitwise_or.reduceat(1 << (codes & 3), starts)
            codes, best = codes[starts] >> 2, np.maximum.reduceat(best, starts)
            levels.append((starts, masks, best))
        levels.reverse()
        begin = 1 + np.cumsum([0, *(len(best) for _, _, best in levels)])
        first = [starts + below for (starts, _, _), below in zip(levels, begin[1:])]
        self.first, self.mask, self.best = (
            np.concatenate([[0], *parts]) for parts in (first, [m for _, m, _ in levels], [b for _, _, b in levels]))

    def children(self, cells: np.ndarray, quadrants: np.ndarray) -> np.ndarray:
        mask = self.mask[cells]
        return np.where(mask >> quadrants & 1, self.first[cells] + CHILD[mask, quadrants], 0)

    def search(self, rows: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Add this grid's columns to the ``k`` best ``(-score, id)`` in ``found``; ``ids`` of the columns ascend."""
        found = sorted(found)
        cells = np.ones((1, len(rows)), np.int64)
        level, start = np.array([self.bits]), np.array([0])
        bound = self.best[cells] @ weights
        while len(bound):
            if len(found) == k:  # A range must beat the last place, or equal it with a smaller id.
                score, last = -found[-1][0], found[-1][1]
                open_ = (bound > score) | ((bound == score) & (ids[start] < last))
                cells, level, start, bound = cells[open_], level[open_], start[open_], bound[open_]
                if not len(bound):
                    break
            top = np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[top] = False
            leaf = level[top] == 0
            if leaf.any():
                own = top[leaf]
                found = sorted([*found, *zip((-bound[own]).tolist(), ids[start[own]].tolist())])[:k]
            top = top[~leaf]
            below = level[top] - 1
            row_bit = rows >> below[:, None] & 1
            parts = [(cells[rest], level[rest], start[rest], bound[rest])]
            for half in (0, 1):
                child = self.children(cells[top], 2 * row_bit + half)
                most = self.best[child] @ weights
                some = most > 0
                parts.append((child[some], below[some], (start[top] + (half << below))[some], most[some]))
            cells, level, start, bound = (np.concatenate(p) for p in zip(*parts))
        return found


def _count_terms(documents: DataFrame, known: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, terms, counts``: each document's length in terms and its counts of the ``known`` ones (by position)."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            hashes, texts, lengths = terms_of(batch.column("text"))
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            pairs, counts = np.unique(texts[hit] * len(known) + at[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs // len(known), np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (pairs % len(known), counts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            held.append(batch.slice(begin, 1000))
            size += len(held[-1].column("terms").flatten())
            if size > BLOCK_POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _search(documents: DataFrame, items: list[tuple[int, str]], k: int, id_col: str, text_col: str) -> DataFrame:
    spark = documents.sparkSession
    hashes, texts, _ = terms_of(pa.array([text for _, text in items], pa.string()))
    known = np.unique(hashes)
    schema = "item_id long, doc_id long, score long"
    if not len(known):
        return spark.createDataFrame([], schema)
    wanted = {}
    for (item_id, _), own in zip(items, np.split(np.searchsorted(known, hashes), np.cumsum(np.bincount(texts, minlength=len(items)))[:-1])):
        if len(own):
            wanted[item_id] = np.array(sorted(Counter(own.tolist()).items()), np.int64).T

    path = storage.new_run_folder(spark, storage.shared_root(spark), "search")
    _count_terms(documents, known, id_col, text_col).write.parquet(path)
    index = spark.read.parquet(path)
    total = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held_by = np.zeros(len(known), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # One row per query term.
        held_by[row["term"]] = row["count"]
    n_documents, n_terms = total["documents"], total["terms"]
    weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((wanted, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = shared.value
        found: dict[int, list[tuple[int, int]]] = {item_id: [] for item_id in wanted}
        for block in _blocks(batches):
            block = block.sort_by("doc_id").combine_chunks()
            ids, lengths = block.column("doc_id").to_numpy(), block.column("n").to_numpy()
            lists = block.column("terms").combine_chunks()
            columns = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            rows = lists.flatten().to_numpy().astype(np.int64)
            counts = block.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 100 - 25 + 25 * lengths * n_documents // n_terms
            impacts = weight[rows] * (1_000_000_000 * counts // (1000 * counts + 12 * length[columns]))
            treap = Treap(rows, columns, impacts)
            for item_id, (terms, repeats) in wanted.items():
                found[item_id] = treap.search(terms, repeats, k, ids, found[item_id])
        rows = [(item_id, doc_id, -score) for item_id, best in found.items() for score, doc_id in best]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["item_id", "doc_id", "score"])

    return index.where(F.size("terms") > 0).mapInArrow(run, schema)


def search(documents: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring documents for every row ``item_id, text`` of ``items``.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z lower-cased.
    With ``N`` documents that have a term, ``df`` of them holding this one, ``L`` terms
    in all and ``n`` in the document, a term that occurs ``tf`` times adds
    ``floor(1000 ln((2N+2)/(2df+1))) * (10^9 tf div (1000 tf + 12 (75 + 25nN div L)))``,
    as often as the item has it. Only scores above 0 count. Null texts have no terms;
    rows without an id take no part; rows that repeat an id are ranked on their own.
    Items are read in groups of ``QUERY_BYTES`` of text, and each group scans all documents.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).dropna()
    groups = max(1, -(-(items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // QUERY_BYTES))
    found = None
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
        part = _search(documents, [tuple(row) for row in own.collect()], k, id_col, text_col)
        found = part if found is None else found.unionAll(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
