"""Groups of near-duplicate documents, found with HyperMinHash sketches.

A document is the set of its word shingles. Its sketch has 256 registers of 16
bits: shingle hashes fall into buckets, and a register keeps the smallest hash
of its bucket as a count of leading zeros plus ten mantissa bits. Bands of
registers bring documents together that may be similar; inside such a group the
registers give an estimate of the Jaccard similarity, corrected for registers
that agree by chance, and pairs that pass it are confirmed on the full sets.

Copies with equal sets are merged before banding, so a group of copies costs as
much as one document. Groups of candidates are handled whole if they fit one
task and as pairs of tiles if not; either way only the links that hold a group
together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake import storage
from topiclake.llm.components import connected_components
from topiclake.llm.textarrays import distinct_per_text, find_words, lower_ascii, mix, shingles, slices, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Text bytes of candidates that one task compares.
TASK_BYTES = 12 << 20

_HASHINGS, _BUCKETS, _MANTISSA = 4, 64, 10
_EMPTY = np.uint16(0xFFFF)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_LEND = np.random.default_rng(7).integers(0, _BUCKETS, (12, _BUCKETS))


def sets_of(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles (hashed) and their number."""
    return distinct_per_text(*shingles(find_words(lower_ascii(data), offsets), size))


def registers(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each set: leading zeros above a ten-bit mantissa.

    Empty buckets of small sets borrow the register of another bucket, chosen by
    bucket number alone, so equal sets have equal registers.
    """
    n = len(per_text)
    text = np.repeat(np.arange(n), per_text)
    out = np.empty((n, _HASHINGS, _BUCKETS), np.uint16)
    for k in range(_HASHINGS):
        h = mix(values * _ODD[k])
        lowest = np.full(n * _BUCKETS, np.iinfo(np.uint64).max)
        np.minimum.at(lowest, text * _BUCKETS + (h >> np.uint64(58)).astype(np.int64), (h << np.uint64(6)) >> np.uint64(1))
        fraction, exponent = np.frexp(lowest.astype(np.float64))
        code = ((63 - np.clip(exponent, 1, 63)) << _MANTISSA) + ((fraction - 0.5) * 2 * (1 << _MANTISSA)).astype(np.int64)
        code = np.where(lowest == np.iinfo(np.uint64).max, int(_EMPTY), np.minimum(code, int(_EMPTY) - 1)).astype(np.uint16)
        own = code.reshape(n, _BUCKETS)
        full = own.copy()
        for lend in _LEND:
            full = np.where(full == _EMPTY, own[:, lend], full)
        for _ in range(_BUCKETS):
            if not ((full == _EMPTY) & (per_text[:, None] > 0)).any():
                break
            full = np.where(full == _EMPTY, np.roll(full, 1, axis=1), full)
        out[:, k] = full
    return out.reshape(n, -1)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Share of equal registers, less those expected to agree by chance."""
    ratio = np.maximum(size_a, size_b) / np.minimum(size_a, size_b)
    chance = 0.1699 * 4 * ratio / (1 + ratio) ** 2 / (1 << _MANTISSA)
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def band_rows(similarity: float) -> int:
    """The most registers per band at which a pair at the threshold is missed less than once in 10,000."""
    for rows in range(16, 1, -1):
        if (1 - similarity**rows) ** (_HASHINGS * (_BUCKETS // rows)) < 1e-4:
            return rows
    return 1


def _sketches(size: int, rows: int):
    count = _BUCKETS // rows
    keys = _ODD[np.arange(rows) % 4] * (np.arange(rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, per_text = sets_of(*text_bytes(batch.column("text")), size)
            n = len(per_text)
            total = np.zeros((2, len(values) + 1), np.uint64)
            np.cumsum(mix(values), out=total[0, 1:])
            np.cumsum(mix(values * _ODD[1]), out=total[1, 1:])
            ends = np.r_[0, np.cumsum(per_text)]
            digest = (total[:, ends[1:]] - total[:, ends[:-1]]).view(np.int64)
            regs = registers(values, per_text).reshape(n, _HASHINGS, _BUCKETS)[:, :, : count * rows]
            regs = regs.reshape(n, _HASHINGS * count, rows).astype(np.uint64)
            bands = mix((mix(regs + keys) * keys).sum(axis=2, dtype=np.uint64) + np.arange(_HASHINGS * count, dtype=np.uint64))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": per_text.astype(np.int64),
                "set_a": digest[0], "set_b": digest[1],
                "bands": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * (_HASHINGS * count), bands.view(np.int64).ravel()),
            })

    return run


def linked(texts: pa.ChunkedArray, ids: np.ndarray, groups: np.ndarray, size: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each document the smallest id that it is linked with, directly or through others of its group."""
    order = np.lexsort((ids, groups))
    ids, groups = ids[order], groups[order]
    texts = pa.record_batch({"text": texts.take(pa.array(order)).combine_chunks()})
    values, per_text = map(np.concatenate, zip(*(sets_of(*text_bytes(b.column("text")), size) for b in slices(iter([texts])))))
    regs = registers(values, per_text)
    codes = np.unique(values, return_inverse=True)[1]
    ends = np.r_[0, np.cumsum(per_text)]
    mark = np.zeros(codes.max(initial=0) + 1, bool)
    root = np.arange(len(ids))
    margin = 5 * np.sqrt(similarity * (1 - similarity) / np.minimum(per_text.clip(1), _HASHINGS * _BUCKETS))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    for start, stop in zip(starts, np.r_[starts[1:], len(ids)]):
        for i in range(start + 1, stop):
            earlier = np.arange(start, i)
            n, m = per_text[i], per_text[start:i]
            fits = np.minimum(n, m) >= similarity * np.maximum(n, m) - 1e-9
            earlier = earlier[fits]
            if not len(earlier) or not n:
                continue
            likely = estimated_similarity(regs[i], regs[earlier], n, per_text[earlier])
            keep = likely >= similarity - margin[i]
            earlier = earlier[keep][np.argsort(-likely[keep], kind="stable")]
            mine = codes[ends[i] : ends[i + 1]]
            mark[mine] = True
            for j in earlier:
                if root[j] == root[i]:
                    continue
                both = int(mark[codes[ends[j] : ends[j + 1]]].sum())
                if 1000 * both >= round(1000 * similarity) * (int(n) + int(per_text[j]) - both):
                    low, high = sorted((root[i], root[j]))
                    part = root[start : i + 1]
                    part[part == high] = low
            mark[mine] = False
    return ids, ids[root]


def _compare(size: int, similarity: float):
    def run(table: pa.Table) -> pa.Table:
        ids, root = linked(table.column("text"), table.column("doc_id").to_numpy(), table.column("component").to_numpy(), size, similarity)
        return pa.table({"a": ids, "b": root})

    return run


def _among(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``documents`` less most rows whose ``doc_id`` is not ``wanted``, without a shuffle of their texts.

    The wanted ids are hashed into a bitmap of fixed size (8 MB in 2,048 pieces),
    which is broadcast. Rows that pass by chance are left to the join that follows.
    """
    def slot(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(1 << 26))

    pieces = wanted.select(slot("doc_id").alias("slot")).groupBy(F.shiftright("slot", 15).alias("piece")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767))).alias("bits"))
    place = slot("doc_id").bitwiseAND(F.lit(32767))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return documents.join(F.broadcast(pieces), (F.shiftright(slot("doc_id"), 15) == F.col("piece")) & is_set, "left_semi")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``similarity`` (to three decimals) are linked; ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks that document. Words are
    runs of non-space bytes after A-Z is lower-cased. A text with fewer words
    than a shingle has one shingle, all its words; a text without words, or null,
    has none and stands alone. Repeated rows of one id stay one document with
    one row each. Other columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = storage.new_run_folder(spark, storage.shared_root(spark), "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketches = written(texts.mapInArrow(
        _sketches(shingle_words, band_rows(similarity)),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first"))
    bands = (filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    candidates = connected_components(bands.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))

    candidates = candidates.withColumnRenamed("id", "doc_id")
    members = _among(texts, candidates).join(candidates, "doc_id")
    members = written(members.groupBy("doc_id", "component").agg(F.min("text").alias("text")), "candidates")
    sizes = members.groupBy("component").agg(F.sum(F.octet_length("text") + 64).alias("bytes"))
    total = sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    packs = max(1, -(-(total[0] or 0) // TASK_BYTES))
    compare = _compare(shingle_words, similarity)
    pack = F.pmod(F.xxhash64("component"), F.lit(packs))
    if (total[1] or 0) <= TASK_BYTES:
        links = members.withColumn("pack", pack).groupBy("pack").applyInArrow(compare, "a long, b long")
        labels = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    else:  # groups beyond one task: every pair of tiles meets in a task of its own
        tiles = F.ceil(F.col("bytes") * 2 / TASK_BYTES).cast("int")
        tiled = members.join(sizes.where(F.col("bytes") > TASK_BYTES).select("component", tiles.alias("tiles")), "component", "left")
        tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
            F.col("component").alias("pack"), F.least(t, tile).alias("one"), F.greatest(t, tile).alias("two")))
        alone = F.array(F.struct(pack.alias("pack"), F.lit(-1).alias("one"), F.lit(-1).alias("two")))
        links = (tiled.withColumn("task", F.explode(F.when(F.col("tiles").isNull(), alone).otherwise(pairs)))
                 .select("doc_id", "component", "text", "task.*").groupBy("pack", "one", "two").applyInArrow(compare, "a long, b long"))
        labels = connected_components(links)
    named = classes.join(labels.select(F.col("id").alias("first"), "component"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return (sketches.drop("bands").join(named, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
