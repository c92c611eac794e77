"""Find and collapse words that repeat periodically, such as a phrase pasted many times.

A run is a stretch of words that keeps a smallest period q for four periods or
more. At each scale B (1, 2, 4, ...) the words are cut into blocks. A run with
B <= q < 2B is so long that some two neighbouring blocks of it occur again q words
later within it, and at no distance from B to q - 1. The sum of squared differences
between the two blocks and the window after them, computed for all distances at
once by a number-theoretic transform, is therefore first zero at q. Such distances
are seeds, and each is extended both ways to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardrobe.llm.hashing import BLOCK_SYMBOLS, distinct_words, mix, row_slices, text_bytes, word_bounds
from wardrobe.session import ship_package

PRIME = 3 * 2**30 + 1  # products fit in 64 bits, and transforms may have up to 2**30 points
ROOT = 5
REPEATS = 4  # periods that a run must have; the search by blocks relies on it
BATCH_POINTS = 1 << 21
FAR = np.iinfo(np.int64).max
SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Fourier transform of each row modulo ``PRIME``, exact and not scaled.

    Rows have a power of two of values, all below ``PRIME``.
    """
    rows, size = values.shape
    prime = np.uint64(PRIME)
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    roots = np.ones(max(size // 2, 1), np.uint64)
    known = 1
    while known < len(roots):
        roots[known : 2 * known] = roots[:known] * np.uint64(pow(root, known, PRIME)) % prime
        known *= 2
    out = values.reshape(rows, size, 1)
    while out.shape[1] > 1:
        half, stride = out.shape[1] // 2, out.shape[2]
        first, second = out[:, :half], out[:, half:]
        apart = (first + (prime - second)) % prime * roots[::stride, None] % prime
        out = np.stack([(first + second) % prime, apart], axis=2).reshape(rows, half, 2 * stride)
    return out.reshape(rows, size)


def squared_differences(pattern: np.ndarray, window: np.ndarray, places: int) -> np.ndarray:
    """Sum of squared differences, modulo ``PRIME``, of each row's pattern at the first places of its window."""
    size = 1 << (window.shape[1] - 1).bit_length()
    prime, width = np.uint64(PRIME), pattern.shape[1]
    padded = [np.pad(x, ((0, 0), (0, size - x.shape[1]))) for x in (pattern, window)]
    product = transform(padded[0], inverse=True) * transform(padded[1]) % prime
    cross = transform(product, inverse=True)[:, :places] * np.uint64(pow(size, -1, PRIME)) % prime
    squares = np.cumsum(np.pad(window * window % prime, ((0, 0), (1, 0))), axis=1)
    around = (squares[:, width : width + places] - squares[:, :places]) % prime
    own = (pattern * pattern % prime).sum(axis=1, keepdims=True)
    return (own + around + 2 * (prime - cross)) % prime


def _seeds(words: np.ndarray, values: np.ndarray, starts: np.ndarray, block: int) -> np.ndarray:
    """The least distance from ``block`` to twice that at which two blocks occur again, or 0."""
    found = np.zeros(len(starts), np.int64)
    step = max(1, BATCH_POINTS // (4 * block))
    for low in range(0, len(starts), step):
        at = starts[low : low + step, None]
        own, ahead = at + np.arange(2 * block), at + np.arange(block, 4 * block - 1)
        zero = squared_differences(values[own], values[ahead], block) == 0
        rows = np.flatnonzero(zero.any(axis=1))
        while len(rows):
            distance = zero[rows].argmax(axis=1)
            same = (words[own[rows]] == words[own[rows] + block + distance[:, None]]).all(axis=1)
            found[low + rows[same]] = block + distance[same]
            rows, distance = rows[~same], distance[~same]  # sums that are multiples of the prime
            zero[rows, distance] = False
            rows = rows[zero[rows].any(axis=1)]
    return found


def _agreement(words: np.ndarray, first: int, second: int, step: int) -> int:
    """How many words from ``first`` and ``second`` on, forwards or backwards, are the same."""
    count, size = 0, 16
    while True:
        reach = min(size, len(words) - second if step > 0 else first + 1)
        a, b = (words[x : x + reach] if step > 0 else words[x - reach + 1 : x + 1][::-1] for x in (first, second))
        differ = np.flatnonzero(a != b)
        if len(differ) or reach <= 0:
            return count + (int(differ[0]) if len(differ) else 0)
        count, first, second, size = count + reach, first + step * reach, second + step * reach, 2 * size


def periodic_runs(words: np.ndarray, longest: int, min_words: int = 6) -> np.ndarray:
    """All runs in ``words``, small integers, as rows (start, length, period) by start, then period.

    A run has at least ``min_words`` words and four periods, and neither neighbour
    extends it. ``longest`` bounds its length.
    """
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), FAR)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    values = mix(words.astype(np.uint64) + np.uint64(1)) % np.uint64(PRIME)
    runs: dict[tuple[int, int], int] = {}
    block, far = 1, again
    while REPEATS * block <= longest:
        # Blocks can only occur again within a distance at which each of their words does.
        starts = np.flatnonzero(np.maximum(far[:-1], far[1:]) < 2 * block) * block
        if runs and len(starts):
            # Two periods that share so long a stretch are multiples of one, which is known.
            known = np.array(sorted(runs))
            ends = np.append(0, np.maximum.accumulate(known.sum(axis=1)))
            starts = starts[ends[np.searchsorted(known[:, 0], starts, side="right")] < starts + 4 * block]
        if len(starts):
            padding = max(0, int(starts[-1]) + 4 * block - len(words))
            padded = np.pad(words, (0, padding), constant_values=-1)
            distance = _seeds(padded, np.pad(values, (0, padding)), starts, block)
            starts, distance = starts[distance > 0], distance[distance > 0]
            parted = (np.diff(starts) != block) | (np.diff(distance) != 0)
            edges = np.concatenate([[-1], np.flatnonzero(parted), [len(starts) - 1]])
            for a, b in zip((edges[:-1] + 1).tolist(), edges[1:].tolist(), strict=True):
                if a > b:
                    continue
                low, high, period = int(starts[a]), int(starts[b]) + 2 * block, int(distance[a])
                low -= _agreement(words, low - 1, low - 1 + period, -1)
                high += _agreement(words, high, high + period, 1)
                if high + period - low >= max(min_words, REPEATS * period):
                    runs.setdefault((low, high + period - low), period)
        far = np.maximum(far[0::2][: len(far) // 2], far[1::2])  # a last odd block has no pair
        block *= 2
    found = sorted((start, period, length) for (start, length), period in runs.items())
    return np.array(found, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(min_words: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pc.fill_null(batch.column("text"), "")
            for part in row_slices(pc.binary_length(column).to_numpy(), 2 * BLOCK_SYMBOLS):
                data, starts, ends = text_bytes(column[part])
                word_starts, word_ends, first, last = word_bounds(data, starts, ends)
                size = last - first
                # Numbers that occur once part the texts, so no run crosses from one to the next.
                numbers = distinct_words(data, word_starts, word_ends)[0]
                spaced = np.insert(numbers, last, len(numbers) + np.arange(len(last)))
                begins = first + np.arange(len(first))
                runs = periodic_runs(spaced, int(size.max(initial=0)), min_words)
                owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
                counts = np.bincount(owner, minlength=len(first))
                runs[:, 0] -= begins[owner]
                texts, at = [], 0
                for row, count in enumerate(counts.tolist()):
                    words = data[starts[row] : ends[row]].tobytes().split()
                    if count:
                        keep = np.ones(len(words), bool)
                        for start, length, period in runs[at : at + count].tolist():
                            keep[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                        at += count
                    texts.append(b" ".join(words).decode())
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                fields = [pa.array(np.ascontiguousarray(runs[:, i])) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part],
                        pa.array(size.astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(RUN))),
                        pa.array(texts, pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "text"],
                )

    return collapse


def collapse_runs(documents: DataFrame, min_words: int = 6) -> DataFrame:
    """Find the periodic runs of every text and keep only the first period of each.

    Words are runs of characters other than space and the ASCII controls 9 to 13.
    Returns one row per input row: ``doc_id, n_words``, ``runs`` (first word from 0,
    ``length`` and smallest ``period`` in words, by start, then period) and
    ``text``, the words left with one space between them. A word goes if any run
    holds it after that run's first period. Runs never cross documents. A null text
    has no words, repeated rows each give a row, and other columns are ignored.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_collapse(min_words), SCHEMA)
