"""Removal of passages that an earlier document already holds.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id is removed. Comparing all suffixes of a corpus would
need many times its size, so candidates come first and the suffix sort is left
with the ends of repeated passages:

1. Every window of ``length`` bytes is represented by its *anchor*, the 20-byte
   string in it with the smallest hash. Equal windows have equal anchors, and
   neighbouring windows mostly share one; such a stretch is a *run*. Anchors
   that several documents have are found across the corpus (see ``blocks``).
2. The runs around those anchors are compared byte by byte. A run that an earlier
   document has whole is removed at once, first within a block, so that a block
   sends each run once, then among all blocks.
3. Runs that share an anchor but differ around it, as at the ends of a repeated
   passage, are compared as suffixes. Prefix polynomial hashes give the hash of
   any substring, a binary search over them finds how far two suffixes agree,
   and a merge sort with that comparison brings equal suffixes together. Their
   bytes are then compared too, so that no hash collision removes text.

A line that a large part of the corpus has, in different surroundings, puts very
many runs around one anchor. Such runs are cut into their windows, which meet by
the hash of the window instead, and a block sends each distinct window once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm import blocks
from topiclake.llm.textarrays import _BYTE_CODES, _INVERSE, columns_of, mix, powers, text_bytes

#: Shortest repeated string that is removed, in bytes.
LENGTH = 50
_ANCHOR = 20

#: Runs compared at once inside a task, unless one anchor has more.
COMPARED = 1 << 16
#: With more runs than this in the corpus, an anchor's runs are cut into windows.
FREQUENT = 1 << 16

_SHARED = np.dtype([("key", "<u8"), ("runs", "<u4"), ("several", "u1")])
_SPAN = np.dtype([("row", "<i8"), ("start", "<u4"), ("stop", "<u4")])

CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _open_run(length: int) -> np.dtype:
    """A run sent for comparison: where it lies, and its bytes (at most ``2 * length - _ANCHOR``, in whole words)."""
    return np.dtype([("key", "<u8"), ("row", "<i8"), ("doc", "<i8"), ("at", "<u4"), ("anchor", "<u2"),
                     ("windows", "<u2"), ("bytes", "u1", (-(-(2 * length - _ANCHOR) // 8) * 8,))])


def _squeezed(value: bytes, length: int) -> bytes:
    """Packed runs, compressed with each run's text in one piece: about half of what they take otherwise."""
    kind = _open_run(length)
    planes = np.frombuffer(value, np.uint8).reshape(kind.itemsize, -1)
    head = kind.fields["bytes"][1]
    data = planes[:head].tobytes() + planes[head:].T.tobytes()
    return len(data).to_bytes(8) + pa.Codec("zstd", 1).compress(data, asbytes=True)


def _unsqueezed(value: bytes, length: int) -> bytes:
    kind, size = _open_run(length), int.from_bytes(value[:8])
    data = np.frombuffer(pa.Codec("zstd").decompress(value[8:], size), np.uint8)
    count, head = size // kind.itemsize, kind.fields["bytes"][1]
    return data[: head * count].tobytes() + data[head * count :].reshape(count, -1).T.tobytes()


class Runs:
    """The runs of all texts in a slice: maximal stretches of windows with one anchor."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.data, self.offsets = data, offsets
        n = len(data)
        spread = length - _ANCHOR + 1  # anchors per window
        self.prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(n), out=self.prefix[1:])
        windows = max(n - length + 1, 0)
        starts = np.arange(windows + spread - 1 if windows else 0)
        anchor = mix(self.hashes(starts, starts + _ANCHOR))
        lowest = (anchor & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
        width = 1
        while 2 * width <= spread:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if windows:
            lowest = np.minimum(lowest[:windows], lowest[spread - width :][:windows])
        at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        valid = np.ones(windows, bool)  # windows that stay within one text
        edge = np.zeros(windows + 1, np.int64)
        low, high = np.clip(offsets[1:] - length + 1, offsets[:-1], None), offsets[1:]
        np.add.at(edge, np.minimum(low, windows), 1)
        np.add.at(edge, np.minimum(high, windows), -1)
        valid = np.cumsum(edge[:-1]) == 0
        new = valid.copy()
        new[1:] &= ~valid[:-1] | (at[1:] != at[:-1])
        self.first = np.flatnonzero(new)
        last = valid.copy()
        last[:-1] &= ~valid[1:] | (at[1:] != at[:-1])
        self.last = np.flatnonzero(last)
        # A text boundary always lies between invalid windows unless the length is 1.
        self.at = at[self.first]
        self.key = anchor[self.at]
        self.doc = np.searchsorted(offsets, self.first, "right") - 1

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.prefix[stop] - self.prefix[start]) * powers(len(self.data) + 1, _INVERSE)[start]


def _first_of(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns changes."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def request(table: pa.Table, parts: int, length: int) -> pa.Table:
    """A block's distinct anchors, the number of runs around each, and whether several documents have it."""
    keys, docs = [], []
    for batch in blocks.block_slices(table):
        runs = Runs(*text_bytes(batch.column("text")), length)
        keys.append(runs.key)
        docs.append(batch.column("doc_id").to_numpy()[runs.doc])
    key, doc = np.concatenate(keys), np.concatenate(docs)
    order = np.argsort(key)
    key, doc = key[order], doc[order]
    start = np.flatnonzero(_first_of(key))
    rows = np.zeros(len(start), _SHARED)
    if len(start):
        rows["key"], rows["runs"] = key[start], np.diff(np.r_[start, len(key)])
        rows["several"] = np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start)
    return blocks.pack(rows, table.column("block")[0].as_py(), parts)


def reply(table: pa.Table) -> pa.Table:
    """The anchors that several documents have, for each block that asked; no document lies in two blocks."""
    rows, block = blocks.unpack(table, _SHARED)
    order = np.argsort(rows["key"], kind="stable")
    rows, block = rows[order], block[order]
    start = np.flatnonzero(_first_of(rows["key"]))
    size = np.diff(np.r_[start, len(rows)])
    if len(start):
        total = np.add.reduceat(rows["runs"].astype(np.int64), start)
        rows["runs"] = np.repeat(np.minimum(total, 0xFFFFFFFF), size)
    told = np.repeat((size > 1) | (rows["several"][start] > 0), size)
    return blocks.answer(rows[told], block[told])


def _hashed(words: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One hash for each row of 64-bit words."""
    for column in words.T:
        start = mix(start ^ column)
    return start


def _repeated(rows: np.ndarray) -> np.ndarray:
    """Which runs an earlier document has whole, byte for byte."""
    words = np.ascontiguousarray(rows["bytes"]).view("<u8")
    code = _hashed(words, rows["key"] + rows["windows"])
    order = np.lexsort((rows["doc"], code))
    new = _first_of(code[order])
    owner = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(rows) else order
    later = rows["doc"][order] > rows["doc"][owner]
    run, owner = order[later], owner[later]
    out = np.zeros(len(rows), bool)
    out[run] = (rows["windows"][run] == rows["windows"][owner]) & (words[run] == words[owner]).all(1)
    return out


SENT = "part int, block int, rows binary, spans binary"


def _windows(rows: np.ndarray, length: int) -> np.ndarray:
    """Every window of some runs as a run of its own, with the hash of its bytes as key."""
    count = rows["windows"].astype(np.int64)
    run = np.repeat(np.arange(len(rows)), count)
    window = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    out = np.zeros(len(run), rows.dtype)
    out["row"], out["doc"], out["at"], out["windows"] = rows["row"][run], rows["doc"][run], rows["at"][run] + window, 1
    text = np.ascontiguousarray(rows["bytes"])
    out["bytes"][:, :length] = np.lib.stride_tricks.sliding_window_view(text, length, axis=1)[run, window]
    out["key"] = _hashed(np.ascontiguousarray(out["bytes"]).view("<u8"), out["key"])
    return out


def settle(table: pa.Table, answers: pa.Table, parts: int, length: int) -> pa.Table:
    """Spans of what an earlier document of the block has, and the runs that are still to be compared."""
    told, _ = blocks.unpack(answers, _SHARED)
    shared, frequent = np.sort(told["key"]), np.sort(told["key"][told["runs"] > FREQUENT])
    opened = [np.zeros(0, _open_run(length))]
    for batch in blocks.block_slices(table):
        runs = Runs(*text_bytes(batch.column("text")), length)
        if not len(runs.key) or not len(shared):
            continue
        told = np.flatnonzero(shared[np.minimum(np.searchsorted(shared, runs.key), len(shared) - 1)] == runs.key)
        text = runs.doc[told]
        rows = np.zeros(len(told), _open_run(length))
        rows["key"], rows["at"] = runs.key[told], runs.first[told] - runs.offsets[text]
        rows["doc"], rows["row"] = batch.column("doc_id").to_numpy()[text], batch.column("__row").to_numpy()[text]
        rows["anchor"], rows["windows"] = (runs.at - runs.first)[told], (runs.last - runs.first)[told] + 1
        size = rows["bytes"].shape[1]
        around = np.lib.stride_tricks.sliding_window_view(np.r_[runs.data, np.zeros(size, np.uint8)], size)
        rows["bytes"] = around[runs.first[told]]
        rows["bytes"] *= np.arange(size) < rows["windows"][:, None].astype(np.int64) + length - 1
        opened.append(rows)
    rows = np.concatenate(opened)
    gone = _repeated(rows)
    spans, rows = [_whole(rows[gone], length)], rows[~gone]
    many = np.isin(rows["key"], frequent)
    crowded, sent = rows[many], [rows[~many]]
    crowded = crowded[np.argsort(crowded["key"])]  # equal windows have equal anchors
    for k in range(0, len(crowded), COMPARED // 4):
        windows = _windows(crowded[k : k + COMPARED // 4], length)
        gone = _repeated(windows)
        spans.append(_whole(windows[gone], length))
        sent.append(windows[~gone])
    block = table.column("block")[0].as_py()
    rows = np.concatenate(sent)
    packed = blocks.pack(rows[np.argsort(rows["key"])], block, parts)
    packed = packed.set_column(2, "rows", pa.array([_squeezed(v, length) for v in packed["rows"].to_pylist()], pa.binary()))
    own = pa.table({"part": pa.array([block % parts], pa.int32()), "block": pa.array([block], pa.int32()),
                    "rows": pa.array([None], pa.binary()), "spans": pa.array([joined(np.concatenate(spans)).tobytes()], pa.binary())})
    return pa.concat_tables([packed.append_column("spans", pa.nulls(packed.num_rows, pa.binary())), own])


def _whole(rows: np.ndarray, length: int) -> np.ndarray:
    """The span that each run covers."""
    out = np.zeros(len(rows), _SPAN)
    out["row"], out["start"] = rows["row"], rows["at"]
    out["stop"] = rows["at"] + rows["windows"] + np.uint32(length - 1)
    return out


def joined(spans: np.ndarray) -> np.ndarray:
    """Spans in order of text and position, with touching neighbours joined."""
    spans = spans[np.lexsort((spans["start"], spans["row"]))]
    row, start, stop = spans["row"], spans["start"], spans["stop"]
    new = _first_of(row)
    new[1:] |= start[1:] > stop[:-1]
    first = np.flatnonzero(new)
    out = np.zeros(len(first), _SPAN)
    if len(first):
        out["row"], out["start"], out["stop"] = row[first], start[first], np.maximum.reduceat(stop, first)
    return out


class Suffixes:
    """Suffixes of short byte rows, compared through the hashes of their prefixes."""

    def __init__(self, rows: np.ndarray, start: np.ndarray, stop: np.ndarray):
        """``start`` and ``stop`` bound each row's suffix."""
        self.rows, self.start, self.length = rows, start, stop - start
        self.prefix = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
        np.cumsum(_BYTE_CODES[rows] * powers(rows.shape[1]), axis=1, out=self.prefix[:, 1:])

    def hashes(self, i: np.ndarray, length: np.ndarray) -> np.ndarray:
        begin = self.start[i]
        inverse = powers(self.rows.shape[1] + 1, _INVERSE)
        return (self.prefix[i, begin + length] - self.prefix[i, begin]) * inverse[begin]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes share from their start: a binary search over prefix hashes."""
        low, high = np.zeros(len(i), np.int64), np.minimum(self.length[i], self.length[j])
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes(i, middle) == self.hashes(j, middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def less(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        same = self.common(i, j)
        at_end_i, at_end_j = same >= self.length[i], same >= self.length[j]
        last = self.rows.shape[1] - 1
        byte_i = self.rows[i, np.minimum(self.start[i] + same, last)]
        byte_j = self.rows[j, np.minimum(self.start[j] + same, last)]
        return np.where(at_end_i | at_end_j, at_end_i & ~at_end_j, byte_i < byte_j)

    def sorted(self, group: np.ndarray) -> np.ndarray:
        """Merge sort within each group (``group`` ascends); merges of one width run side by side."""
        order = np.arange(len(group))
        start = np.flatnonzero(_first_of(group))
        size = np.diff(np.r_[start, len(group)])
        begin, size = np.repeat(start, size), np.repeat(size, size)
        width = 1
        while (active := np.flatnonzero(size > width)).size:
            base, members = begin[active], size[active]
            place = active - base
            run = place // width
            other = run ^ 1
            low, high = np.minimum(other * width, members), np.minimum((other + 1) * width, members)
            first = low
            me = order[active]
            while (open_ := np.flatnonzero(low < high)).size:  # my rank in the neighbouring run
                middle = (low[open_] + high[open_]) // 2
                them = order[base[open_] + middle]
                right = run[open_] & 1 > 0
                ahead = np.where(right, ~self.less(me[open_], them), self.less(them, me[open_]))
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            rank = low - np.minimum(other * width, members)
            moved = order.copy()
            moved[base + (run & ~1) * width + place - run * width + rank] = me
            order = moved
            width *= 2
        return order


def _longest_common(rows: np.ndarray, start: np.ndarray, stop: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The longest extension that each suffix shares with another of its group: that of a neighbour in order."""
    suffixes = Suffixes(rows, start, stop)
    order = suffixes.sorted(group)
    common = np.where(group[order[1:]] == group[order[:-1]], suffixes.common(order[1:], order[:-1]), 0)
    out = np.zeros(len(rows), np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def compare(table: pa.Table, length: int) -> pa.Table:
    """Find what earlier documents hold of the open runs; pass settled spans on."""
    own = table.filter(table.column("spans").is_valid())
    settled = pa.table({"block": own.column("block"), "rows": own.column("spans")})
    sent = table.filter(table.column("rows").is_valid())
    sent = pa.table({"block": sent["block"], "rows": pa.array([_unsqueezed(v, length) for v in sent["rows"].to_pylist()], pa.binary())})
    rows, block = blocks.unpack(sent, _open_run(length))
    order = np.argsort(rows["key"], kind="stable")
    key = rows["key"][order]
    start = np.flatnonzero(_first_of(key))
    start = start[_first_of(start // COMPARED)]
    out = [settled]
    for low, high in zip(start, np.r_[start[1:], len(rows)]):
        some, where = rows[order[low:high]], block[order[low:high]]
        gone = _repeated(some)
        spans = [(where[gone], _whole(some[gone], length)), _shared_windows(some[~gone], where[~gone], length)]
        where, spans = (np.concatenate(x) for x in zip(*spans))
        found = [(int(b), spans[where == b]) for b in np.unique(where)]
        out.append(pa.table({"block": pa.array([b for b, _ in found], pa.int32()),
                             "rows": pa.array([joined(x).tobytes() for _, x in found], pa.binary())}))
    return pa.concat_tables([t.cast(pa.schema([("block", pa.int32()), ("rows", pa.binary())])) for t in out])


def _shared_windows(rows: np.ndarray, block: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of runs, in order of their anchors, that an earlier document holds; the block and span of each."""
    start = np.flatnonzero(_first_of(rows["key"]))
    if len(start):  # a run needs one of another document beside it
        several = np.minimum.reduceat(rows["doc"], start) != np.maximum.reduceat(rows["doc"], start)
        several = np.repeat(several, np.diff(np.r_[start, len(rows)]))
        rows, block = rows[several], block[several]
    if not len(rows):
        return block, np.zeros(0, _SPAN)
    text, anchor = np.ascontiguousarray(rows["bytes"]), rows["anchor"].astype(np.int64)
    filled = rows["windows"].astype(np.int64) + length - 1
    after = _longest_common(text, anchor, filled, rows["key"])
    width = text.shape[1]
    before = _longest_common(np.ascontiguousarray(text[:, ::-1]), width - anchor, np.full(len(text), width), rows["key"])
    # A window needs a partner that agrees on both sides of the anchor for as far as the window reaches.
    first = np.maximum(anchor - before, 0)
    last = np.minimum(anchor + after - length, rows["windows"].astype(np.int64) - 1)
    count = np.maximum(last - first + 1, 0)
    run = np.repeat(np.arange(len(rows)), count)
    window = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + first[run]
    whole = Suffixes(text, np.zeros(len(text), np.int64), filled)
    hashed = mix((whole.prefix[run, window + length] - whole.prefix[run, window]) * powers(width + 1, _INVERSE)[window])
    order = np.lexsort((rows["doc"][run], hashed))
    run, window, hashed = run[order], window[order], hashed[order]
    new = _first_of(hashed)
    owner = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else np.zeros(0, np.int64)
    later = np.flatnonzero(rows["doc"][run] > rows["doc"][run[owner]])
    views = np.lib.stride_tricks.sliding_window_view(text, length, axis=1)
    same = np.ones(len(later), bool)
    for k in range(0, len(later), 1 << 18):  # equal hashes are confirmed on the bytes
        i, o = later[k : k + (1 << 18)], owner[later[k : k + (1 << 18)]]
        same[k : k + len(i)] = (views[run[i], window[i]] == views[run[o], window[o]]).all(1)
    later = later[same]
    spans = np.zeros(len(later), _SPAN)
    spans["row"], spans["start"] = rows["row"][run[later]], rows["at"][run[later]] + window[later]
    spans["stop"] = spans["start"] + length
    return block[run[later]], spans


def clean(table: pa.Table, answers: pa.Table, whole_characters: bool, carry: tuple[str, ...]) -> pa.Table:
    """Cut the found spans out of a block's texts."""
    spans = np.frombuffer(b"".join(v for v in answers.column("rows").to_pylist() if v), _SPAN)
    spans = spans[np.argsort(spans["row"], kind="stable")]
    out = []
    for batch in blocks.block_slices(table):
        data, offsets = text_bytes(batch.column("text"))
        row = batch.column("__row").to_numpy()
        low, high = np.searchsorted(spans["row"], row, "left"), np.searchsorted(spans["row"], row, "right")
        text = np.repeat(np.arange(len(row)), high - low)
        mine = spans[np.arange(len(text)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[text]]
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, offsets[text] + mine["start"], 1)
        np.add.at(edge, offsets[text] + mine["stop"], -1)
        gone = np.cumsum(edge[:-1]) > 0
        if whole_characters and len(data):
            char = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.minimum.reduceat(gone, char), np.diff(np.r_[char, len(data)]))
        total = np.r_[0, np.cumsum(gone)]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        begins[inner] = gone[inner]
        starts = np.r_[0, np.cumsum(begins)]
        kept, at = data[~gone].tobytes(), offsets - total[offsets]
        out.append(pa.table({
            "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": np.diff(total[offsets]),
            "n_spans": np.diff(starts[offsets]),
            "kept": pa.array([kept[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary()),
            **{c: batch.column(c) for c in carry},
        }))
    return pa.concat_tables(out)


def remove_repeats(documents: DataFrame, length: int = LENGTH, whole_characters: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut out of every text what a document with a smaller id already has.

    Every byte covered by a ``length``-byte string that also starts in an
    earlier document goes; overlapping strings count, and strings are judged on
    the input. Repeats within one document stay, and so do texts shorter than
    ``length``. Rows with one ``doc_id`` do not remove each other. Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept`` with the remaining bytes; with
    ``whole_characters`` a character goes only if all of its bytes do, so that
    ``kept`` is valid text. Null texts count as empty, and an empty table gives
    an empty result. Columns named in ``carry`` come along; others are ignored.
    """
    if not _ANCHOR <= length <= 500:
        raise ValueError(f"length must lie between {_ANCHOR} and 500 bytes")
    row = F.xxhash64("doc_id", "text").alias("__row")
    docs, count = blocks.in_blocks(documents, "doc_id", "text", row, *carry)
    answers = blocks.ask(docs, lambda t: request(t, count, length), reply)
    sent = blocks.with_answers(docs, answers, lambda t, a: settle(t, a, count, length), SENT)
    spans = sent.groupBy("part").applyInArrow(lambda t: compare(t, length), blocks.ANSWERS)
    return blocks.with_answers(docs, spans, lambda t, a: clean(t, a, whole_characters, carry), CLEANED + columns_of(documents, carry))
