"""Byte-level BPE encoding by replaying merges over all words at once.

Texts are split by the tokenizer's pattern. Words that a task has not met yet
are encoded together: an inverted index leads from each mergeable pair to the
places where it stands in those words, and merges are applied in the order of
their rank, each updating only the neighbours it touches. Known words come from
a table, so the cost follows the number of different words.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from topiclake.llm.textarrays import slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by a task; beyond that its table starts anew.
REMEMBERED = 300_000


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file: one base64 token and its rank per line.

    A path with a scheme may lie in any store that Spark reads, a plain path on
    the driver's disk. The vocabulary has a fixed size, so the driver may hold it.
    """
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that forms a token, as one sorted number per pair, and the token formed."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.fromiter(pairs, np.int64, len(pairs))
    order = np.argsort(keys)
    return keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order]


class Encoder:
    """Encodes words; keeps what it has encoded."""

    def __init__(self, ranks: dict[bytes, int], merges: tuple[np.ndarray, np.ndarray], pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.pairs, self.formed = merges
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # a word's number
        self.tokens, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)  # the tokens of all words end to end

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and where each text starts and ends among them."""
        lines = [self.split(text) for text in texts]
        words = list(chain.from_iterable(lines))
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = set(words)
        if new:
            self._replay(list(new))
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        start, size = self.starts[number], self.starts[number + 1] - self.starts[number]
        ends = np.r_[0, np.cumsum(size)]
        ids = self.tokens[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
        return ids, ends[np.r_[0, np.cumsum([len(line) for line in lines], dtype=np.int64)]]

    def _replay(self, words: list[str]) -> None:
        """Apply all merges to ``words``, lowest rank first and from left to right within a word."""
        encoded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        stops = np.cumsum(sizes)
        symbol = self.bytes[np.frombuffer(b"".join(encoded), np.uint8)]
        n = len(symbol)
        word = np.repeat(np.arange(len(words)), sizes)
        # One place more than there are symbols stands for "no neighbour".
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[stops - 1], before[stops - sizes] = n, n
        symbol = np.r_[symbol, -1]
        rank = np.full(n + 1, -1)  # of the merge that each symbol and the next one allow
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def index(at: np.ndarray) -> None:
            """Look up the merges possible at some places and enter them in the index."""
            pair = symbol[at] << 32 | symbol[after[at]]
            where = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            found = np.where((self.pairs[where] == pair) & (after[at] < n), self.formed[where], -1)
            rank[at] = found
            keep = found >= 0
            at, found = at[keep], found[keep]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(at)]
            for a, b, one in zip(cuts[:-1], cuts[1:], found[cuts[:-1]].tolist() if len(at) else ()):
                if one in places:
                    places[one].append(at[a:b])
                else:
                    places[one] = [at[a:b]]
                    heapq.heappush(queue, one)

        index(np.arange(n))
        while queue:
            one = heapq.heappop(queue)
            here = places.pop(one)
            at = here[0] if len(here) == 1 else np.unique(np.concatenate(here))
            at = at[rank[at] == one]  # other places have lost a neighbour to an earlier merge
            if not len(at):
                continue
            first = np.ones(len(at), bool)
            first[1:] = word[at[1:]] != word[at[:-1]]
            if not first.all():  # a word's further places wait until its first merge has taken effect
                places[one] = [at[~first]]
                heapq.heappush(queue, one)
                at = at[first]
            gone = after[at]
            symbol[at], rank[gone] = one, -1
            after[at] = after[gone]
            symbol[gone] = -1
            before[after[at]] = at
            left = before[at]
            index(np.concatenate([left[left < n], at]))
        alive = symbol[:n] >= 0
        ends = np.r_[0, np.cumsum(alive)][stops]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, ends + len(self.tokens)])
        self.tokens = np.concatenate([self.tokens, symbol[:n][alive].astype(np.int32)])


def encode(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; null and empty texts have none.

    Strings of special tokens in a text are ordinary text. Repeated rows are
    encoded each, and other columns are ignored.
    """
    table = documents.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*table.value, pattern)
        for batch in slices(batches):
            ids, ends = encoder.encode(text or "" for text in batch.column("text").to_pylist())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(ends.astype(np.int32), ids)})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ``decoded`` bytes added; null ids give no bytes."""
    table = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(table.value.values(), default=-1) + 1)
        for token, rank in table.value.items():
            tokens[rank] = token
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        start, text = np.cumsum(size) - size, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                ids = np.asarray(part.column("ids").flatten())
                ends = np.r_[0, np.cumsum(size[ids])]
                data = text[np.arange(ends[-1]) + np.repeat(start[ids] - ends[:-1], size[ids])].tobytes()
                count = pc.fill_null(pc.list_value_length(part.column("ids")), 0).to_numpy(zero_copy_only=False)
                cut = ends[np.r_[0, np.cumsum(count)]]
                decoded = pa.array([data[a:b] for a, b in zip(cut[:-1], cut[1:])], pa.binary())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "decoded": decoded})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
