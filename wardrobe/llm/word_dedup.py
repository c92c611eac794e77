"""Remove long word sequences that occur more than once in a corpus.

Each shard of candidate passages gets a compressed FM-index: the
Burrows-Wheeler transform of its words in a wavelet matrix of packed bits.
Backward search streams the documents' windows through it and measures how far
each match extends while it still occurs twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardrobe.llm.hashing import mix, text_bytes, word_bounds, word_codes
from wardrobe.llm.repeats import Context, WindowSearch, removed_runs, with_repeats
from wardrobe.llm.storage import read_table

RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string"
KEPT_SCHEMA = "doc_id long, kept string, n_words long, n_removed long"


class BitRank:
    """Packed bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        self.before = np.concatenate([[0], self.before[:-1]])
        self.ones = int(bits.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FMIndex:
    """Counts the places where a sequence occurs, extending it to the left."""

    def __init__(self, symbols: np.ndarray, depth: int):
        """``symbols`` are small non-negative integers; searches reach ``depth`` of them."""
        order = np.argsort(symbols, kind="stable")
        rank = self._ranks(symbols[order], order)
        reach = 1
        while reach < depth:
            ahead = np.zeros(len(symbols), np.int64)
            ahead[:-reach] = rank[reach:] + 1
            pair = rank * (len(symbols) + 1) + ahead
            order = np.argsort(pair, kind="stable")
            rank = self._ranks(pair[order], order)
            reach *= 2
        transform = symbols[order - 1]
        self.size = len(symbols)
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self.layers = []
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << self.levels))])
        for level in reversed(range(self.levels)):
            bits = (transform >> level & 1).astype(bool)
            self.layers.append((level, BitRank(bits)))
            transform = np.concatenate([transform[~bits], transform[bits]])
        self.base = self._descend(np.arange(1 << self.levels), np.zeros(1 << self.levels, np.int64))

    @staticmethod
    def _ranks(ordered: np.ndarray, order: np.ndarray) -> np.ndarray:
        rank = np.empty(len(order), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])[: len(order)]
        return rank

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, bits in self.layers:
            ones = bits.rank(at)
            at = np.where(symbol >> level & 1, self.size - bits.ones + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray):
        """The suffix range of each match with ``symbol`` put in front of it."""
        shift = self.first[symbol] - self.base[symbol]
        return shift + self._descend(symbol, low), shift + self._descend(symbol, high)


def matching_statistics(index: FMIndex, symbols: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Longest stretch, up to each one's limit, that ends before each of ``ends`` and occurs twice."""
    length = np.zeros(len(ends), np.int64)
    active = np.arange(len(ends))
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), index.size)
    step = 0
    while len(active):
        step += 1
        low, high = index.extend(symbols[ends[active] - step], low, high)
        twice = high - low > 1
        length[active[twice]] = step
        more = twice & (limits[active] > step)
        active, low, high = active[more], low[more], high[more]
    return length


def repeated_by_index(contexts: Context, window: int) -> np.ndarray:
    """Flag the windows that the shard holds more than once.

    One search from the end of each passage settles the windows within its match;
    the windows before it are searched one by one.
    """
    owner, position = contexts.positions()
    _, symbols = np.unique(contexts.symbols, return_inverse=True)
    spaced = np.insert(symbols + 1, contexts.start, 0)  # 0 parts the passages
    shifted = position + owner + 1
    sizes = contexts.windows + window - 1
    index = FMIndex(spaced, int(sizes.max(initial=window)))
    ends = contexts.start + np.arange(len(sizes)) + 1 + sizes
    matched = matching_statistics(index, spaced, ends, sizes)
    flags = shifted >= (ends - matched)[owner]
    flags &= (matched >= window)[owner]
    queries = np.flatnonzero(~flags)
    for part in np.array_split(queries, 1 + len(queries) // 100_000):
        limits = np.full(len(part), window)
        flags[part] = matching_statistics(index, spaced, shifted[part] + window, limits) >= window
    return flags


def _word_sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, starts, ends = text_bytes(column)
    word_starts, word_ends, first, last = word_bounds(data, starts, ends)
    return word_codes(data, word_starts, word_ends), first, last


def word_search(window: int = 35) -> WindowSearch:
    """Search for repeated sequences of ``window`` words."""
    return WindowSearch(window, max(1, window // 2), _word_sequence, mix, repeated_by_index)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts, ends = text_bytes(batch.column("text"))
        word_starts, word_ends, first, last = word_bounds(data, starts, ends)
        spans = batch.column("spans")
        for part in range(0, len(batch), 512):
            texts, removed = [], []
            for row in range(part, min(part + 512, len(batch))):
                runs = removed_runs(spans, row)
                edges = np.concatenate([[0], runs.ravel(), [last[row] - first[row]]]) + first[row]
                text = []
                for a, b in edges.reshape(-1, 2):
                    if a < b:
                        text += data[word_starts[a] : word_ends[b - 1]].tobytes().split()
                texts.append(b" ".join(text).decode())
                removed.append(int((runs[:, 1] - runs[:, 0]).sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[part : part + 512],
                    pa.array(texts, pa.string()),
                    pa.array((last - first)[part : part + 512]),
                    pa.array(removed, pa.int64()),
                ],
                names=["doc_id", "kept", "n_words", "n_removed"],
            )


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word that a sequence of ``window`` words covers which also starts elsewhere.

    Words are runs of characters other than space and the ASCII controls 9 to
    13. Sequences never cross documents and are judged on the input. Returns
    ``doc_id, kept`` (the other words, one space apart), ``n_words`` before and
    ``n_removed``, one row per input row. Null texts have no words, repeated
    rows are copies of each other, and other columns are ignored.
    """
    return with_repeats(documents, word_search(window)).mapInArrow(_keep, KEPT_SCHEMA)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _keep(batches):
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in batch.column("kept").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in ("doc_id", "n_words", "n_removed")), pa.array(digests, pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        )


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 35-word passages takes from each document, with a digest of the rest."""
    documents = read_table(spark, tables_dir, "documents")
    return with_repeats(documents, word_search()).mapInArrow(_digest, RESULT_SCHEMA)
