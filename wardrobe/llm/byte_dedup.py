"""Remove long byte strings that occur more than once in a corpus.

Each shard of candidate passages gets a suffix sort: suffixes are compared
through prefix hashes and a binary search for their common extension, runs are
merged pairwise, and neighbours that share a whole window are repeats once their
bytes have been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardrobe.llm.hashing import PrefixHash, byte_codes, text_bytes
from wardrobe.llm.repeats import Context, WindowSearch, removed_runs, with_repeats
from wardrobe.llm.storage import read_table

RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
KEPT_SCHEMA = "doc_id long, kept binary, n_bytes long, n_spans long"


class SuffixOrder:
    """Order of suffixes of ``symbols``, looking no further than ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols, self.depth = symbols, depth
        self.hashes = PrefixHash(byte_codes(symbols))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``a`` and ``b``, at most ``depth``."""
        length = np.full(len(a), self.depth)
        differ = np.flatnonzero(self.hashes.of(a, a + self.depth) != self.hashes.of(b, b + self.depth))
        a, b = a[differ], b[differ]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.depth - 1)
        for _ in range(int(self.depth).bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes.of(a, a + middle) == self.hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        length[differ] = low
        return length

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether ``a`` sorts before ``b``; ``ties`` decides for equal ones."""
        length = self.common(a, b)
        end = np.minimum(length, self.depth - 1)
        return np.where(length == self.depth, ties, self.symbols[a + end] < self.symbols[b + end])

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Merge sort within groups; ``group`` is ascending. Returns the order."""
        order = np.arange(len(suffixes))
        first = np.searchsorted(group, group)
        end = np.searchsorted(group, group, side="right")
        width = 1
        while width < (end - first).max(initial=0):
            slot = np.arange(len(order))
            run = (slot - first) // width
            left = run % 2 == 0
            other = np.where(left, first + (run + 1) * width, first + (run - 1) * width)
            low = np.minimum(other, end)
            bottom, high = low.copy(), np.minimum(other + width, end)
            active = np.flatnonzero(low < high)
            while len(active):
                middle = (low[active] + high[active]) // 2
                ahead = self.before(suffixes[order[middle]], suffixes[order[active]], ~left[active])
                low[active] = np.where(ahead, middle + 1, low[active])
                high[active] = np.where(ahead, high[active], middle)
                active = active[low[active] < high[active]]
            own = slot - (first + run * width)
            target = first + (run - run % 2) * width + own + (low - bottom)
            merged = np.empty_like(order)
            merged[target] = order
            order = merged
            width *= 2
        return order


def repeated_by_suffix_sort(contexts: Context, window: int) -> np.ndarray:
    """Flag the windows that the shard holds more than once."""
    owner, position = contexts.positions()
    offset = contexts.anchor[owner] - (position - contexts.start[owner])
    by_group = np.lexsort((offset, contexts.key[owner]))
    key, offset = contexts.key[owner[by_group]], offset[by_group]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (offset[1:] != offset[:-1])
    group = np.cumsum(new)
    shared = np.bincount(group)[group] > 1
    by_group, group = by_group[shared], group[shared]

    suffixes = SuffixOrder(contexts.symbols, window)
    ranked = suffixes.sort(position[by_group], group)
    by_group, group = by_group[ranked], group[ranked]
    a, b = position[by_group[:-1]], position[by_group[1:]]
    pairs = np.flatnonzero((group[1:] == group[:-1]) & (suffixes.common(a, b) == window))
    views = np.lib.stride_tricks.sliding_window_view(contexts.symbols, window) if len(pairs) else None
    flags = np.zeros(len(owner), bool)
    for i in range(0, len(pairs), 4096):
        some = pairs[i : i + 4096]
        some = some[(views[a[some]] == views[b[some]]).all(axis=1)]
        flags[by_group[some]] = flags[by_group[some + 1]] = True
    return flags


def byte_search(window: int = 400) -> WindowSearch:
    """Search for repeated strings of ``window`` bytes, at least 2."""
    return WindowSearch(window, max(1, window // 2), text_bytes, byte_codes, repeated_by_suffix_sort)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts, ends = text_bytes(batch.column("text"))
        spans = batch.column("spans")
        for part in range(0, len(batch), 512):
            rows = range(part, min(part + 512, len(batch)))
            kept, count = [], []
            for row in rows:
                runs = removed_runs(spans, row)
                edges = np.concatenate([[0], runs.ravel(), [ends[row] - starts[row]]]) + starts[row]
                kept.append(b"".join(data[a:b].tobytes() for a, b in edges.reshape(-1, 2)))
                count.append(len(runs))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[part : part + 512],
                    pa.array(kept, pa.binary()),
                    pa.array((ends - starts)[part : part + 512]),
                    pa.array(count, pa.int64()),
                ],
                names=["doc_id", "kept", "n_bytes", "n_spans"],
            )


def remove_repeated_strings(documents: DataFrame, window: int = 400) -> DataFrame:
    """Remove every byte that a ``window``-byte string covers which also starts elsewhere.

    Elsewhere is any other place in the corpus, the same document included.
    Strings never cross documents and are judged on the input. Returns
    ``doc_id, kept`` (the remaining UTF-8 bytes, which may split a character),
    ``n_bytes`` before and ``n_spans`` removed runs, one row per input row. Null
    texts count as empty, repeated rows as copies of each other, and other
    columns are ignored.
    """
    return with_repeats(documents, byte_search(window)).mapInArrow(_keep, KEPT_SCHEMA)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _keep(batches):
        kept = batch.column("kept").to_pylist()
        size = batch.column("n_bytes").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("n_bytes"),
                pa.array(size - np.array([len(x) for x in kept], np.int64)),
                batch.column("n_spans"),
                pa.array([hashlib.sha256(x).hexdigest() for x in kept]),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings takes from each document, with a digest of the rest."""
    documents = read_table(spark, tables_dir, "documents")
    return with_repeats(documents, byte_search()).mapInArrow(_digest, RESULT_SCHEMA)
