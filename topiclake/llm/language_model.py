"""Language-model scores by prediction by partial matching (PPM).

A trie of byte contexts is counted over the training documents, for each length in
``ORDERS``. The next byte is predicted from the longest context seen; where the byte
is new there, the model escapes to the next shorter one with probability
``distinct / (total + distinct)`` (method C), leaving out the symbols that the
longer context has already offered (exclusion). The log probabilities of all
bytes add up to a document's score.

The trie grows with the corpus, so no task holds it whole: each block of
documents fetches the contexts and words that it holds (see ``blocks``).

A text is read as its lower-cased words joined by one space and closed by a
line feed, which stands for the end; contexts never reach across documents.
Null and empty texts consist of the end alone. Words are told apart by 63-bit
hashes: with ten million distinct words, two share one with probability 1e-5.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from topiclake.llm import blocks
from topiclake.llm.textarrays import Words, find_words, lower_ascii, mix, text_bytes

#: Bytes of context, from the longest to none. At most six, so that a context and its next byte fit one integer.
ORDERS = (6, 3, 1, 0)
#: Text bytes per block. What a block asks for takes about ten times as much.
BLOCK_BYTES = 8 << 20
#: Added to each word count in the unigram baseline.
SMOOTHING = 0.1

_END = 10
#: What travels: a word's hash with the highest bit set, or a context edge (see ``_edges``), and its count.
_ROW = np.dtype([("edge", "<u8"), ("count", "<u8")])
_WORD = np.uint64(1 << 63)
#: Below all edges: every block asks every key range for its number of tokens and of distinct ones.
_TOKENS, _DISTINCT = 0, 1
#: A symbol that only other blocks have seen after a context.
_SYMBOL = np.dtype([("symbol", "u1"), ("count", "<u8")])
#: What a block is told by a key range: the counts of its keys in the order in which it sent them, and for each
#: of their contexts how many further symbols follow it, and these.
ANSWERS = "block int, part int, counts binary, further binary, symbols binary"

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _stream(data: np.ndarray, words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The normalised texts end to end, each after ``order`` end symbols, and the offsets of the texts."""
    n_texts = len(words.per_text)
    lengths = words.ends - words.starts + 1  # with the space or end that follows
    total = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=total[1:])
    size = total[words.first[1:]] - total[words.first[:-1]] + (words.per_text == 0) + order
    offsets = np.zeros(n_texts + 1, np.int64)
    np.cumsum(size, out=offsets[1:])
    out = np.full(offsets[-1], _END, np.uint8)
    if len(lengths):
        text = words.texts
        begin = offsets[text] + order + total[:-1] - total[words.first[text]]
        shift = np.repeat(begin - words.starts, lengths)
        at = np.arange(total[-1]) - np.repeat(total[:-1], lengths) + np.repeat(words.starts, lengths)
        out[at + shift] = data[np.minimum(at, len(data) - 1)]
        out[begin + lengths - 1] = 32
        out[offsets[1:][words.per_text > 0] - 1] = _END
    return out, offsets


def _grams(stream: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each predicted byte its context and itself in one integer, and how many each text has."""
    n = len(stream) - order
    gram = np.zeros(max(n, 0), np.uint64)
    for k in range(order + 1):
        gram = (gram << np.uint64(8)) | stream[k : k + n]
    scored = np.ones(len(gram), bool)
    for k in range(order):  # windows that end in the padding of the next text
        scored[offsets[1:-1] - order + k] = False
    return gram[scored], np.diff(offsets) - order


def _edges(gram: np.ndarray, k: int) -> np.ndarray:
    """The last ``k`` context bytes with a leading 1 that tells the length, then the symbol."""
    return (gram & np.uint64((1 << (8 * (k + 1))) - 1)) | np.uint64(1 << (8 * (k + 1)))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def _merged(seen: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sums over all ``seen`` keys and counts, which are given up before the sorting to save memory."""
    keys, counts = map(np.concatenate, zip(*seen))
    seen.clear()
    return _summed(keys, counts)


def _counted(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often they occur where ``learn`` holds (sorting plain integers is the fast way)."""
    every, learnt = np.sort(keys), np.sort(keys[learn])
    unique = every[np.r_[True, every[1:] != every[:-1]]] if len(every) else every
    known = np.flatnonzero(np.r_[True, learnt[1:] != learnt[:-1]]) if len(learnt) else np.zeros(0, np.int64)
    counts = np.zeros(len(unique), np.int64)
    counts[np.searchsorted(unique, learnt[known])] = np.diff(np.r_[known, len(learnt)])
    return unique, counts


def _summed_scores(gram: np.ndarray, per_text: np.ndarray, log10) -> np.ndarray:
    """Sum each text's log probabilities, looking up every distinct gram of the slice once, in ascending order."""
    codes, unique = pd.factorize(gram)
    order = np.argsort(unique)
    each = np.empty(len(unique))
    each[order] = log10(unique[order])
    return np.bincount(np.repeat(np.arange(len(per_text)), per_text), each[codes], len(per_text))


def _keys(table: pa.Table, parts: int, orders: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct words and context edges, counted in its training documents, and their key ranges.

    They ascend, so that equal texts give the same keys in the same order.
    """
    words_seen, grams_seen = [], []
    for batch in blocks.block_slices(table):
        data, offsets = text_bytes(batch.column("text"))
        data = lower_ascii(data)
        words = find_words(data, offsets)
        learn = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        words_seen.append(_counted(words.hashes | _WORD, np.repeat(learn, words.per_text)))
        gram, per_text = _grams(*_stream(data, words, orders[0]), orders[0])
        grams_seen.append(_counted(gram, np.repeat(learn, per_text)))
    word, n_word = _merged(words_seen)
    gram, n_gram = _merged(grams_seen)
    rows = [_rows(_edges(gram, orders[0]), n_gram)]
    for k in orders[1:]:
        gram, n_gram = _summed(_edges(gram, k), n_gram)
        rows.append(_rows(gram, n_gram))
    learnt = table.filter(pa.compute.invert(table.column("held_out"))).num_rows
    every_range = _rows(np.repeat(np.array([_TOKENS, _DISTINCT], np.uint64), parts), np.zeros(2 * parts, np.int64))
    end = _rows(np.array([_WORD]), np.array([learnt]))  # one end token per document
    # Ascending edges compress well; only their key range is told by a hash.
    rows = np.concatenate([every_range, *rows[::-1], end, _rows(word, n_word)])
    part = blocks.key_range(mix(_node(rows["edge"])), parts)
    part[: 2 * parts] = np.tile(np.arange(parts), 2)
    return rows, part


def request(table: pa.Table, parts: int, orders: tuple[int, ...]) -> pa.Table:
    """Send a block's keys and their counts to the key ranges."""
    rows, part = _keys(table, parts, orders)
    return blocks.squeezed(blocks.pack(rows, table.column("block")[0].as_py(), parts, part))


def _node(edge: np.ndarray) -> np.ndarray:
    """What is asked for together: a word, or all edges of a context."""
    return np.where(edge >= _WORD, edge, edge >> np.uint64(8))


def _contexts(edge: np.ndarray) -> np.ndarray:
    """The distinct contexts of ascending edges."""
    node = edge[(edge > _DISTINCT) & (edge < _WORD)] >> np.uint64(8)
    return node[np.r_[True, node[1:] != node[:-1]]] if len(node) else node


def _rows(edge: np.ndarray, count: np.ndarray) -> np.ndarray:
    out = np.empty(len(edge), _ROW)
    out["edge"], out["count"] = edge, count
    return out


def reply(table: pa.Table, longest: int) -> pa.Table:
    """Add up what all blocks counted; tell each block its keys' counts and what else follows its contexts."""
    rows, block = blocks.unpack(blocks.unsqueezed(table), _ROW)
    edge, count = _summed(rows["edge"], rows["count"])
    edge, count = edge[count > 0], count[count > 0]
    is_word = edge >= _WORD
    edge = np.concatenate([np.array([_TOKENS, _DISTINCT], np.uint64), edge])
    count = np.concatenate([np.array([count[is_word].sum(), is_word.sum()], count.dtype), count])
    node, own = _node(edge), np.zeros(len(edge), bool)
    starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
    out = []
    for asked in np.split(rows["edge"], starts[1:]):
        at = np.minimum(np.searchsorted(edge, asked), len(edge) - 1)
        known = edge[at] == asked
        context = _contexts(asked)
        first = np.searchsorted(node, context, "left")
        n = np.searchsorted(node, context, "right") - first
        after = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        own[at[known]] = True
        new = ~own[after]
        own[at[known]] = False
        after, owner = after[new], np.repeat(np.arange(len(context)), n)[new]
        symbols = np.empty(len(after), _SYMBOL)
        symbols["symbol"], symbols["count"] = edge[after] & np.uint64(255), count[after]
        # After the longest contexts only the sum of these counts matters: their first symbol gets it.
        begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else owner
        begin = begin[context[owner[begin]] >= np.uint64(1 << (8 * longest))]
        if len(begin):  # the longest contexts come last
            sums = np.add.reduceat(symbols["count"], begin)
            symbols["count"][begin[0] :] = 0
            symbols["count"][begin] = sums
        further = np.bincount(owner, minlength=len(context)).astype("<u2")
        out.append([blocks.squeeze(a) for a in (np.where(known, count[at], 0).astype("<u8"), further, symbols)])
    part = np.full(len(starts), table.column("part")[0].as_py())
    binary = [pa.array(column, pa.binary()) for column in zip(*out)]
    return pa.table([pa.array(block[starts], pa.int32()), pa.array(part, pa.int32()), *binary],
                    names=["block", "part", "counts", "further", "symbols"])


def _told(table: pa.Table, answers: pa.Table, parts: int, orders: tuple[int, ...]) -> np.ndarray:
    """The counts of a block's keys over all training documents, with all symbols after its contexts."""
    at = table.schema.get_field_index("held_out")
    uncounted = table.set_column(at, "held_out", pa.array(np.ones(table.num_rows, bool)))  # only the keys are needed
    rows, part = _keys(uncounted, parts, orders)
    by = np.argsort(part, kind="stable")
    edge, ends = rows["edge"][by], np.cumsum(np.bincount(part, minlength=parts))
    del rows, part, by
    out = []
    for answer in answers.to_batches(max_chunksize=1):
        part, counts, further, symbols = (answer.column(name)[0].as_py() for name in ("part", "counts", "further", "symbols"))
        asked = edge[ends[part - 1] if part else 0 : ends[part]]
        counts, symbols = blocks.unsqueeze(counts, np.dtype("<u8")), blocks.unsqueeze(symbols, _SYMBOL)
        context = np.repeat(_contexts(asked), blocks.unsqueeze(further, np.dtype("<u2")))
        out += [_rows(asked[counts > 0], counts[counts > 0]), _rows((context << np.uint64(8)) | symbols["symbol"], symbols["count"])]
    return np.concatenate(out)


class Trie:
    """The context edges that one block needs, with escape probabilities after exclusion."""

    def __init__(self, rows: np.ndarray, orders: tuple[int, ...]):
        self.orders = orders
        by = np.argsort(rows["edge"])
        self.edge, self.count = rows["edge"][by], rows["count"][by].astype(np.float64)
        node = self.edge >> np.uint64(8)
        start = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(node) else np.zeros(0, np.int64)
        self.node = node[start]
        self.distinct = np.diff(np.r_[start, len(node)]).astype(np.float64)
        self.total = np.add.reduceat(self.count, start) if len(start) else self.count
        # What a context's own symbols sum to in the next shorter context: all of that is excluded there.
        shorter = np.zeros(len(node), np.uint64)
        for longer, k in zip(orders[-2::-1], orders[:0:-1]):
            shorter[node >= np.uint64(1 << (8 * longer))] = 8 * k
        parent = (node & ((np.uint64(1) << shorter) - np.uint64(1))) | (np.uint64(1) << shorter)
        inherited = self._counts((parent << np.uint64(8)) | (self.edge & np.uint64(255)))
        self.excluded = np.add.reduceat(np.where(node > 1, inherited, 0), start) if len(start) else self.count

    def _counts(self, edge: np.ndarray) -> np.ndarray:
        if not len(self.edge):
            return np.zeros(len(edge))
        at = np.minimum(np.searchsorted(self.edge, edge), len(self.edge) - 1)
        return np.where(self.edge[at] == edge, self.count[at], 0.0)

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after the bytes before it."""
        out = np.zeros(len(gram))
        left = np.arange(len(gram))  # still without a prediction
        taken, seen = np.zeros(len(gram)), np.zeros(len(gram))  # excluded total and symbols
        for k in self.orders if len(self.node) else ():
            edge = _edges(gram[left], k)
            node = edge >> np.uint64(8)
            at = np.minimum(np.searchsorted(self.node, node), len(self.node) - 1)
            known = self.node[at] == node
            total, distinct = self.total[at] - taken, self.distinct[at] - seen
            count = np.where(known, self._counts(edge), 0)
            hit = count > 0
            escape = known & ~hit & (distinct > 0)
            mass = np.maximum(total + distinct, 1e-300)
            out[left[hit]] += np.log10(count[hit] / mass[hit])
            out[left[escape]] += np.log10(distinct[escape] / mass[escape])
            taken, seen = np.where(known, self.excluded[at], taken)[~hit], np.where(known, self.distinct[at], seen)[~hit]
            left = left[~hit]
        out[left] -= np.log10(np.maximum(256 - seen, 1))
        return out


def score(table: pa.Table, answers: pa.Table, parts: int, orders: tuple[int, ...]) -> pa.Table:
    """Score a block's documents with the counts fetched for it."""
    rows = _told(table, answers, parts, orders)
    is_word, is_total = rows["edge"] >= _WORD, rows["edge"] <= _DISTINCT
    tokens, distinct = (int(rows["count"][rows["edge"] == kind].sum()) for kind in (_TOKENS, _DISTINCT))
    known, trie = rows[is_word], Trie(rows[~is_word & ~is_total], orders)
    known = known[np.argsort(known["edge"])]

    def logs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known["edge"], keys), max(len(known) - 1, 0))
        count = np.where(known["edge"][at] == keys, known["count"][at], 0) if len(known) else np.zeros(len(keys))
        return np.log10(count + SMOOTHING), count > 0

    (end_log,), (end_known,) = logs(np.array([_WORD]))
    out = []
    for batch in blocks.block_slices(table):
        data, offsets = text_bytes(batch.column("text"))
        data = lower_ascii(data)
        words = find_words(data, offsets)
        codes, unique = pd.factorize(words.hashes | _WORD)
        word_log, word_known = logs(unique)
        text = words.texts
        gram, per_text = _grams(*_stream(data, words, orders[0]), orders[0])
        n, n_tokens = len(per_text), words.per_text + 1
        word_logs = np.bincount(text, word_log[codes], n) + end_log
        out.append(pa.table({
            "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
            "n_tokens": n_tokens,
            "n_known": np.bincount(text, word_known[codes], n).astype(np.int64) + int(end_known),
            "train_tokens": np.full(n, tokens), "base_score": word_logs - n_tokens * np.log10(tokens + SMOOTHING * (distinct + 1)),
            "score": _summed_scores(gram, per_text, trie.log10),
        }))
    return pa.concat_tables(out)


def score_documents(documents: DataFrame, held_out: Column, orders: tuple[int, ...] = ORDERS) -> DataFrame:
    """Score every document by a model learnt from those where ``held_out`` is false.

    Returns one row per document: ``n_tokens`` (words and the end), ``n_known``
    (those that occur in training documents), ``train_tokens``, ``base_score``
    (a smoothed unigram model's log10 probability) and ``score`` (the PPM
    model's). ``orders`` are the context lengths in falling order, ending with 0.
    A block's documents are held in memory, so a text may have up to some hundred
    megabytes. Repeated rows are scored each; other columns are ignored; an empty
    table gives an empty result. Without training documents every byte costs
    log10(256).
    """
    docs, count = blocks.in_blocks(documents, "doc_id", "text", held_out.alias("held_out"), block_bytes=BLOCK_BYTES)
    answers = blocks.ask(docs, lambda t: request(t, count, orders), lambda t: reply(t, orders[0]), ANSWERS)
    return blocks.with_answers(docs, answers, lambda t, a: score(t, a, count, orders), SCORES)
