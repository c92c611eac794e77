"""Encode whole texts with a tokenizer file, a word at a time where that is the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardrobe.llm.hashing import BLOCK_SYMBOLS, distinct_words, row_slices, text_bytes, word_bounds

MARK = "\x01"
MEMORY_BYTES = 3 << 26
ENTRY_BYTES = 200  # of a known word beside its own bytes and those of its ids
_encoders: dict[tuple[str, bool], TextEncoder | WordEncoder] = {}


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each stretch, one stretch after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return np.arange(int(sizes.sum())) + np.repeat(shift, sizes)


class TextEncoder:
    """Encodes each text as a whole."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each has."""
        ids = [self.tokenizer.encode(x, add_special_tokens=False).ids for x in texts.to_pylist()]
        sizes = np.array([len(x) for x in ids], np.int64)
        return np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum())), sizes


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, for tokenizers that drop white space between words.

    The ids of recent words stay in memory, which takes about ``MEMORY_BYTES``.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self.known: dict[bytes, bytes] = {}
        self.used = 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`; texts of many words with marks between them cost less."""
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        ids, sizes = [], []
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000]
            joined = f" {MARK} ".join([*some, ""])
            found = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(found == mark[0])
            if len(mark) == 1 and len(ends) == len(some):
                ids.append(np.delete(found, ends))
                sizes.append(np.diff(ends, prepend=-1) - 1)
            else:
                own, size = super().encode(pa.array(some, pa.string()))
                ids.append(own)
                sizes.append(size)
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        letters, starts, ends = text_bytes(texts)
        word_starts, word_ends, first, last = word_bounds(letters, starts, ends)
        numbers, distinct = distinct_words(letters, word_starts, word_ends)
        words = distinct.to_pylist()
        ids = [self.known.get(word) for word in words]
        new = [i for i, x in enumerate(ids) if x is None]
        if new:
            found, sizes = self._encode_words([words[i].decode() for i in new])
            if self.used > MEMORY_BYTES:
                self.known, self.used = {}, 0
            data, end = found.astype(np.uint32).tobytes(), 0
            for i, size in zip(new, (4 * sizes).tolist(), strict=True):
                ids[i] = self.known[words[i]] = data[end : end + size]
                end += size
                self.used += len(words[i]) + size + ENTRY_BYTES
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        places = (np.cumsum(sizes) - sizes)[numbers]
        before = np.concatenate([[0], np.cumsum(sizes[numbers])])
        tokens = np.frombuffer(b"".join(ids), np.uint32)
        return tokens[expand(places, sizes[numbers])], before[last] - before[first]


def encoder(path: str, words_apart: bool) -> TextEncoder | WordEncoder:
    """The process's encoder for a tokenizer file; its memory serves later tasks."""
    key = (path, words_apart)
    if key not in _encoders:
        _encoders[key] = (WordEncoder if words_apart else TextEncoder)(path)
    return _encoders[key]


def encoded(texts: pa.Array, encoder: TextEncoder) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encode a column, null as empty, a few texts at a time: first row, ids, count for each text."""
    texts = pc.fill_null(texts, "")
    for part in row_slices(pc.binary_length(texts).to_numpy(), 4 * BLOCK_SYMBOLS):
        yield part.start, *encoder.encode(texts[part])
