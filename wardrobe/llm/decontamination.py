"""Find benchmark items in training documents, also where words were changed.

All runs of three words of an item are its seeds, common or not, also with one word
skipped. Seeds of any shape match each other, so a word put in, taken out or changed
between them does no harm. Where a document holds one, Smith-Waterman alignment scores
the passage around it against the whole item, unless they share too few words for a
sufficient score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.encoding import expand
from wardrobe.llm.hashing import BLOCK_SYMBOLS, mix, row_slices, text_bytes, word_bounds, word_codes
from wardrobe.llm.storage import read_table
from wardrobe.session import ship_package

SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3))  # places of a seed's three words
FILTER_BITS = 22
LEAK_SCHEMA = "doc_id long, text_hash int, item_id long, score double"

#: Bytes between words: ASCII other than letters and digits.
_apart = np.ones(256, bool)
_apart[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def lowered_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words of each text, and each text's range of them."""
    data, starts, ends = text_bytes(column)
    word_starts, word_ends, first, last = word_bounds(data, starts, ends, _apart)
    return word_codes(data, word_starts, word_ends), first, last


def seeds(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all seeds of the texts, with their text and the place of their first word in ``codes``."""
    found = []
    for shape in SHAPES:
        count = np.maximum(last - first - shape[-1], 0)
        at = expand(first, count)
        seed = np.zeros(len(at), np.uint64)
        for offset in shape:
            seed = mix(seed + codes[at + offset])
        found.append((seed, np.repeat(np.arange(len(first)), count), at))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


@dataclass(frozen=True)
class Items:
    """Benchmark items of bounded total length, with the seeds to look for."""

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Items:
        words, first, last = lowered_words(table.column("text").combine_chunks())
        codes, item, at = seeds(words, first, last)
        order = np.argsort(codes, kind="stable")
        ids = table.column("item_id").to_numpy()
        return cls(ids, words, first, last, codes[order], item[order], (at - first[item])[order])

    def finder(self):
        """A function that gives the places of known seeds among codes."""
        low = np.zeros(1 << FILTER_BITS, bool)
        low[self.seeds & np.uint64((1 << FILTER_BITS) - 1)] = True

        def find(codes: np.ndarray) -> np.ndarray:
            maybe = np.flatnonzero(low[codes & np.uint64((1 << FILTER_BITS) - 1)])
            if not len(maybe):
                return maybe
            at = np.minimum(np.searchsorted(self.seeds, codes[maybe]), len(self.seeds) - 1)
            return maybe[self.seeds[at] == codes[maybe]]

        return find


def alignment_scores(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of each row of ``passages`` against the same row of ``items``.

    A match scores 2, a mismatch or gap -1. Rows are padded: with 0 in passages,
    with 1 in items.
    """
    width = np.arange(passages.shape[1] + 1)
    above = np.zeros((len(passages), len(width)), np.int32)
    best = np.zeros(len(passages), np.int32)
    for word in items.T:
        step = np.where(passages == word[:, None], 2, -1)
        row = np.maximum(above - 1, 0)
        np.maximum(row[:, 1:], above[:, :-1] + step, out=row[:, 1:])
        above = np.maximum.accumulate(row + width, axis=1) - width
        best = np.maximum(best, above.max(axis=1))
    return best


def shared_words(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """At least as many words as each row of ``items`` has in common with the same row of ``passages``.

    Only 16 bits of the codes are compared, so the count may be too high but never too low.
    """
    passages, items = passages.astype(np.uint16), items.astype(np.uint16)
    shared = np.zeros(len(passages), np.int64)
    for word in items.T:
        shared += (passages == word[:, None]).any(axis=1)
    return shared


def _candidates(items: Items, codes: np.ndarray, row: np.ndarray, at: np.ndarray):
    """Distinct text, item and rough start of the passages to align, a bounded number at a time."""
    low, high = np.searchsorted(items.seeds, codes), np.searchsorted(items.seeds, codes, side="right")
    for part in row_slices(high - low, BLOCK_SYMBOLS):
        size = (high - low)[part]
        which, hit = expand(low[part], size), np.repeat(np.arange(len(codes))[part], size)
        item = items.item[which]
        slack = np.maximum((items.last - items.first)[item] // 4, 2)
        begin = (at[hit] - items.place[which]) // slack * slack
        yield np.unique(np.stack([row[hit], item, begin]), axis=1)


def _align(shared, least: float):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        find = items.finder()
        length = items.last - items.first
        for batch in batches:
            _, starts, ends = text_bytes(batch.column("text"))
            for part in row_slices(ends - starts, 4 * BLOCK_SYMBOLS):
                some = batch[part]
                words, first, last = lowered_words(some.column("text"))
                codes, row, at = seeds(words, first, last)
                hits = find(codes)
                for row, item, begin in _candidates(items, codes[hits], row[hits], at[hits]):
                    order = np.argsort(length[item], kind="stable")
                    row, item, begin = row[order], item[order], begin[order]
                    score = np.zeros(len(row))
                    for cut in row_slices(2 * length[item], BLOCK_SYMBOLS):
                        longest = int(length[item[cut]].max())
                        slack = max(longest // 4, 2)
                        place = begin[cut, None] - slack + np.arange(longest + 3 * slack)
                        inside = (place >= first[row[cut], None]) & (place < last[row[cut], None])
                        passages = np.where(inside, words[np.where(inside, place, 0)], np.uint64(0))
                        place = items.first[item[cut], None] + np.arange(longest)
                        inside = place < items.last[item[cut], None]
                        wanted = np.where(inside, items.words[np.where(inside, place, 0)], np.uint64(1))
                        close = np.flatnonzero(shared_words(passages, wanted) / length[item[cut]] >= least)
                        best = alignment_scores(passages[close], wanted[close])
                        score[cut.start + close] = best / (2.0 * length[item[cut]][close])
                    found = np.flatnonzero(score >= least)
                    rows = pa.array(row[found])
                    yield pa.RecordBatch.from_arrays(
                        [
                            some.column("doc_id").take(rows),
                            some.column("text_hash").take(rows),
                            pa.array(items.ids[item[found]]),
                            pa.array(score[found]),
                        ],
                        names=["doc_id", "text_hash", "item_id", "score"],
                    )

    return align


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    least: float = 0.6,
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, text_hash, item_id, score``.

    ``score`` is the best alignment's share of a perfect one, at least ``least``.
    Words are compared without case and punctuation. A document is aligned with
    every item that it shares three words with, in order and with at most one word
    skipped in either, however common they are. Items are sent to the workers ``block_bytes`` of text at a time, so a
    benchmark of any size is searched in full. Null texts
    and items of fewer than three words match nothing; repeated documents give
    one row for each item, and repeated items are reported under each id.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"), F.lower("text").alias("text")
    )
    benchmark = benchmark.where("text is not null and item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")
    )
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-2 * total // block_bytes) if total > block_bytes else 1
    leaks = spark.createDataFrame([], LEAK_SCHEMA)
    for block in range(blocks):
        items = Items.read(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        if not len(items.seeds):
            continue
        leaks = leaks.union(documents.mapInArrow(_align(spark.sparkContext.broadcast(items), least), LEAK_SCHEMA))
    return leaks.groupBy("doc_id", "text_hash", "item_id").agg(F.max("score").alias("score"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the score of the best alignment."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(documents, benchmark).drop("text_hash")
