"""Blocks of documents that ask the whole corpus about their keys.

Some operators need, for every word or passage of a document, a fact that
depends on all documents: how often a word occurs, or which document had a
passage first. A join with one row per word would shuffle many times the text.
Instead documents are dealt by the hash of their id into blocks of bounded
size. Each block sends its *distinct* keys once, packed into arrays by key
range; one task per range combines what all blocks sent and answers each block;
the answers then meet the block's texts again. The texts are shuffled once,
since Spark reuses that exchange, and no task holds more than one block or one
key range. A key that occurs everywhere arrives once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclake.llm.textarrays import slices

#: Text bytes per block.
BLOCK_BYTES = 12 << 20
#: Text bytes of a block that are worked on at once.
SLICE_BYTES = 1 << 20

PACKED = "part int, block int, rows binary"
ANSWERS = "block int, rows binary"


def in_blocks(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *extra: Column | str,
              block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``(block, doc_id, text, extra...)`` and the number of blocks; null texts become empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = documents.agg(F.sum(F.octet_length(F.col(text_col)) + 16)).first()[0] or 0
    count = max(1, -(-size // block_bytes))
    block = F.pmod(F.xxhash64(F.col(id_col)), F.lit(count)).cast("int").alias("block")
    return documents.select(block, F.col(id_col).alias("doc_id"), text.alias("text"), *extra), count


def key_range(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range of each 64-bit hash."""
    return (((keys >> np.uint64(40)) * np.uint64(0x9E3779B1) >> np.uint64(8)) % np.uint64(parts)).astype(np.int64)


def pack(rows: np.ndarray, block: int, parts: int, part: np.ndarray | None = None) -> pa.Table:
    """Rows as one binary value per key range: that of their ``key`` field, unless ``part`` tells it."""
    return _pack_by(rows, key_range(rows["key"], parts) if part is None else part, "part", {"block": block})


def _pack_by(rows: np.ndarray, label: np.ndarray, name: str, fixed: dict[str, int]) -> pa.Table:
    order = np.argsort(label, kind="stable")
    rows, label = rows[order], label[order]
    cuts = np.flatnonzero(np.diff(label)) + 1
    labels = label[np.r_[0, cuts]] if len(label) else label
    out = {name: pa.array(labels, pa.int32())}
    out |= {k: pa.array(np.full(len(labels), v), pa.int32()) for k, v in fixed.items()}
    out["rows"] = pa.array([_planes(piece) for piece in np.split(rows, cuts)] if len(label) else [], pa.binary())
    return pa.table(out)


def _planes(rows: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: leading zeros then compress to nothing in the shuffle."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def _from_planes(value: bytes, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(value, np.uint8).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def squeeze(rows: np.ndarray) -> bytes:
    """An array as one compressed value; :func:`unsqueeze` gives it back."""
    return _compressed(_planes(rows))


def unsqueeze(value: bytes, dtype: np.dtype) -> np.ndarray:
    return _from_planes(_decompressed(value), dtype)


def _compressed(value: bytes) -> bytes:
    return len(value).to_bytes(8) + pa.Codec("zstd", 1).compress(value, asbytes=True)


def _decompressed(value: bytes) -> bytes:
    return pa.Codec("zstd").decompress(value[8:], int.from_bytes(value[:8]), asbytes=True)


def squeezed(table: pa.Table) -> pa.Table:
    """The same with compressed ``rows``, for large requests; :func:`unsqueezed` gives them back."""
    rows = [_compressed(v) for v in table.column("rows").to_pylist()]
    return table.set_column(table.schema.get_field_index("rows"), "rows", pa.array(rows, pa.binary()))


def unsqueezed(table: pa.Table) -> pa.Table:
    rows = [_decompressed(v) for v in table.column("rows").to_pylist()]
    return table.set_column(table.schema.get_field_index("rows"), "rows", pa.array(rows, pa.binary()))


def unpack(table: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All packed rows of a table end to end, and the block that each came from."""
    pieces = [_from_planes(value, dtype) for value in table.column("rows").to_pylist() if value]
    lengths = [len(v or b"") // dtype.itemsize for v in table.column("rows").to_pylist()]
    rows = np.concatenate(pieces) if pieces else np.zeros(0, dtype)
    return rows, np.repeat(table.column("block").to_numpy(), lengths)


def answer(rows: np.ndarray, block: np.ndarray) -> pa.Table:
    """Answers, each addressed to a block."""
    return _pack_by(rows, block.astype(np.int64), "block", {})


def ask(blocks: DataFrame, request: Callable[[pa.Table], pa.Table], reply: Callable[[pa.Table], pa.Table],
        answers: str = ANSWERS) -> DataFrame:
    """Send every block's packed keys to the key ranges and return their answers, with the columns ``answers``."""
    requests = blocks.groupBy("block").applyInArrow(request, PACKED)
    return requests.groupBy("part").applyInArrow(reply, answers)


def with_answers(blocks: DataFrame, answers: DataFrame, apply: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring the answers back to their block's texts."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(apply, schema)


def block_slices(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The texts of a block in slices, whose arrays take about a hundred bytes for each byte of text."""
    return slices(iter(table.to_batches()), limit=SLICE_BYTES)
