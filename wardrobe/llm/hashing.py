"""Vectorised hashing of byte and word sequences inside Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
BLOCK_SYMBOLS = 1 << 20

_byte_values = np.random.default_rng(20_240_229).integers(1, 2**63, 256).astype(np.uint64)
_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class PrefixHash:
    """Polynomial hash of any stretch of a sequence in constant time.

    ``values`` are 64-bit random codes of the symbols and arithmetic is modulo
    2**64. Some highly regular sequences of 2048 symbols or more, such as those of
    Thue and Morse, collide whatever the codes are.
    """

    def __init__(self, values: np.ndarray):
        self.length = len(values)
        up, self.down = powers(self.length + 1)
        self.sums = np.zeros(self.length + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _byte_values[data]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without a copy, with each row's bounds; null is empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    starts, ends = at[:-1], at[1:]
    if column.null_count:
        ends = np.where(column.is_valid().to_numpy(zero_copy_only=False), ends, starts)
    return np.frombuffer(data or b"", np.uint8), starts, ends


def blocks(starts: np.ndarray, ends: np.ndarray, overlap: int = 0, limit: int = BLOCK_SYMBOLS):
    """Cut rows that follow each other in memory into blocks of bounded length.

    Yields arrays (row, start, end). A longer row is cut into pieces that
    share ``overlap`` symbols, so windows of ``overlap + 1`` symbols each lie
    in exactly one piece.
    """
    pieces: list[tuple[int, int, int]] = []
    size = 0
    for row, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        while True:
            stop = min(end, start + limit + overlap)
            pieces.append((row, start, stop))
            size += stop - start
            if size >= limit:
                yield np.array(pieces, np.int64).T
                pieces, size = [], 0
            if stop == end:
                break
            start = stop - overlap
    if pieces:
        yield np.array(pieces, np.int64).T


def row_slices(sizes: np.ndarray, limit: int):
    """Slices of whole rows of about ``limit`` symbols; a longer row stands alone or last."""
    block = np.cumsum(sizes.astype(np.int64)) // limit
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False) if a < b]


def word_bounds(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, apart: np.ndarray = _is_space):
    """Bounds of all words in the rows, and each row's range of words.

    A word is a run of bytes that ``apart``, a flag for each byte value, leaves:
    by default all but space and the ASCII controls 9 to 13.
    """
    first = int(starts[0]) if len(starts) else 0
    last = int(ends.max()) if len(ends) else 0
    inside = np.zeros(last - first + 2, bool)
    inside[1:-1] = ~apart[data[first:last]]
    begins = inside[1:] & ~inside[:-1]
    begins[starts[starts < ends] - first] |= inside[1:][starts[starts < ends] - first]
    stops = inside[:-1] & ~inside[1:]
    cut = ends[starts < ends] - first
    stops[cut] |= inside[:-1][cut]
    word_starts = np.flatnonzero(begins) + first
    word_ends = np.flatnonzero(stops) + first
    return (
        word_starts,
        word_ends,
        np.searchsorted(word_starts, starts),
        np.searchsorted(word_starts, ends),
    )


def distinct_words(data: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each word among all different words, compared byte by byte, and those words."""
    if not len(word_starts):
        return np.zeros(0, np.int64), pa.array([], pa.large_binary())
    base = int(word_starts[0])
    edges = np.zeros(int(word_ends[-1]) - base + 1, np.int8)
    edges[word_starts - base] += 1
    edges[word_ends - base] -= 1
    letters = np.ascontiguousarray(data[base : int(word_ends[-1])][np.cumsum(edges[:-1], dtype=np.int8).astype(bool)])
    offsets = np.concatenate([[0], np.cumsum(word_ends - word_starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(word_starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    words = words.dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary


def word_codes(data: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of each word."""
    codes = np.empty(len(word_starts), np.uint64)
    at = 0
    while at < len(word_starts):
        base = int(word_starts[at])
        stop = max(at + 1, int(np.searchsorted(word_ends, base + BLOCK_SYMBOLS)))
        hashes = PrefixHash(byte_codes(data[base : int(word_ends[stop - 1])]))
        low, high = word_starts[at:stop] - base, word_ends[at:stop] - base
        codes[at:stop] = mix(hashes.of(low, high) + (high - low).astype(np.uint64))
        at = stop
    return codes


def window_anchors(hashes: PrefixHash, starts, ends, window: int, gram: int):
    """Give every window of the pieces an anchor that depends on its content alone.

    The anchor is the window's ``gram`` with the least hash, the first on ties,
    so equal windows have equal anchors at equal places. Returns, for each run
    of windows with one anchor: piece, first window, last window, anchor.
    """
    count = hashes.length - window + 1
    fits = np.flatnonzero(ends - starts >= window)
    if not len(fits):
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(hashes.length - gram + 1)
    order = mix(hashes.of(at, at + gram)) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    width = window - gram + 1
    padded = np.full(-(-len(order) // width) * width, np.uint64(2**64 - 1))
    padded[: len(order)] = order
    padded = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    owner = np.zeros(count + 1, np.int64)
    owner[starts[fits]] += fits + 1
    np.subtract.at(owner, ends[fits] - window + 1, fits + 1)
    owner = np.cumsum(owner)[:count]
    change = np.flatnonzero((anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [count]]) - 1
    real = owner[first] > 0
    first, last = first[real], last[real]
    return owner[first] - 1, first, last, anchors[first]
