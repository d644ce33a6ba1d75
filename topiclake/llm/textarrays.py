"""Texts as flat NumPy byte arrays, for work on whole Arrow batches at once.

A column of texts becomes one ``uint8`` array plus offsets. Words are then
found and hashed with array operations, without a Python object per word.
Words are maximal runs of bytes outside space and ``\\t \\n \\v \\f \\r``, after
A-Z has been lower-cased; they never cross from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes handled at once inside a task; a longer single text forms its own slice.
SLICE_BYTES = 4 << 20
#: Texts handled at once, so that a text's number fits 16 bits.
SLICE_TEXTS = 1 << 16

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(n: int, base: int = _MULTIPLIER) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64 (kept for the next call)."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and ``n + 1`` offsets. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            stop = min(stop, start + SLICE_TEXTS)
            yield batch.slice(start, stop - start)
            start = stop


def columns_of(table: DataFrame, names: tuple[str, ...]) -> str:
    """The types of some columns, to add to a schema."""
    return "".join(f", `{name}` {table.schema[name].dataType.simpleString()}" for name in names)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


@dataclass
class Words:
    """All words of a slice of texts, in order."""

    hashes: np.ndarray  # uint64 per word
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # one past its last byte
    per_text: np.ndarray  # words in each text
    first: np.ndarray  # index of each text's first word; n + 1 entries

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> Words:
    """Words of lower-cased ``data`` with a 64-bit hash of each word's bytes.

    ``inside`` marks the bytes that words consist of: all but white space by default.
    """
    n = len(data)
    if inside is None:
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    joined = np.zeros(n + 1, bool)  # byte i continues the word of byte i - 1
    if n:
        joined[1:n] = inside[1:] & inside[:-1]
        joined[offsets[:-1]] = False
        joined[n] = False
    starts = np.flatnonzero(inside & ~joined[:n])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(n), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(n + 1, _INVERSE)[starts] + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, offsets)
    return Words(hashes, starts, ends, np.diff(first), first)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and how many each text has.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h, count = words.hashes, words.per_text
    per_text = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(count)), per_text)
    at = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    out = np.full(len(text), size, np.uint64)
    stop = words.first[text + 1]
    for k in range(size):
        here = at + k < stop
        word = np.where(here, h[np.minimum(at + k, max(len(h) - 1, 0))] if len(h) else 0, 0)
        out = out * np.uint64(_MULTIPLIER) + word + here.astype(np.uint64)
    return mix(out), per_text


def distinct_per_text(values: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and how many each text has."""
    text = np.repeat(np.arange(len(per_text)), per_text)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.bincount(text[new], minlength=len(per_text))
