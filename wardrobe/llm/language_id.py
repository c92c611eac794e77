"""Identify a text's language by how well each language's statistics compress it.

Prediction by partial matching over bytes: every language has a tree of contexts
of up to two bytes. A byte not seen in a context costs an escape and is coded
one order lower. The language with the shortest code length wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.hashing import BLOCK_SYMBOLS, blocks, text_bytes
from wardrobe.llm.storage import read_table
from wardrobe.session import ship_package

UNKNOWN = "und"

#: Code of each byte: 0 for ASCII other than letters, 1 to 26 for letters of
#: either case, then one for each byte of longer characters.
CODES = np.zeros(256, np.int64)
for _letter in range(26):
    CODES[[65 + _letter, 97 + _letter]] = 1 + _letter
CODES[128:] = np.arange(27, 155)
SIZE = 155


def coded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int = BLOCK_SYMBOLS):
    """Trigram numbers of all bytes, in blocks: (row, offsets of its pieces, trigrams).

    Two zeros stand before each text. Empty texts have no piece.
    """
    for row, low, high in blocks(starts, ends, limit=limit):
        row, low, high = row[low < high], low[low < high], high[low < high]
        if not len(row):
            continue
        base, end = int(low[0]), int(high[-1])
        codes = np.concatenate([[0, 0], CODES[data[max(base - 2, 0) : end]]])[base - end - 2 :]
        before, last, now = codes[:-2].copy(), codes[1:-1].copy(), codes[2:]
        begin = (low - base)[low == starts[row]]
        last[begin] = before[begin] = 0
        before[np.minimum(begin + 1, end - base - 1)] = 0
        yield row, low - base, (before * SIZE + last) * SIZE + now


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(langs.indices.to_numpy() == number)
            texts = batch.column("text").take(pa.array(rows))
            total = totals.setdefault(lang, np.zeros(SIZE**3, np.int64))
            for _, _, grams in coded(*text_bytes(texts)):
                found, n = np.unique(grams, return_counts=True)
                total[found] += n
    for lang, total in totals.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "gram": found, "n": total[found]})


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths in nats: by trigram seen in any language, else by escape and bigram."""

    languages: list[str]
    grams: np.ndarray
    lengths: np.ndarray
    escapes: np.ndarray
    shorter: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, counts: np.ndarray) -> ContextTrees:
        """``counts`` has a row for each trigram and a column for each language."""

        def order(counts: np.ndarray, keys: np.ndarray, lower: np.ndarray):
            """Code lengths of symbols in their contexts, and of each context's escape."""
            contexts = keys // SIZE
            size = SIZE ** (1 if len(lower) == SIZE else 2) if len(lower) > 1 else 1
            total = np.zeros((size, counts.shape[1]))
            kinds = np.zeros_like(total)
            np.add.at(total, contexts, counts)
            np.add.at(kinds, contexts, counts > 0)
            escape = np.where(total > 0, -np.log(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0.0)
            known = -np.log(np.maximum(counts, 1) / np.maximum(total + kinds, 1)[contexts])
            return np.where(counts > 0, known, escape[contexts] + lower[keys % len(lower)]), escape

        pairs = np.zeros((SIZE**2, counts.shape[1]))
        np.add.at(pairs, grams % SIZE**2, counts)
        singles = pairs.reshape(SIZE, SIZE, -1).sum(axis=0)
        none = np.full((1, counts.shape[1]), np.log(SIZE))
        single, _ = order(singles, np.arange(SIZE), none)
        pair, _ = order(pairs, np.arange(SIZE**2), single)
        lengths, escapes = order(counts, grams, pair)
        return cls(languages, grams, *(x.astype(np.float32) for x in (lengths, escapes, pair)))

    def place(self) -> np.ndarray:
        """Row of each trigram in ``lengths``, or -1."""
        place = np.full(SIZE**3, -1, np.int32)
        place[self.grams] = np.arange(len(self.grams))
        return place

    def measure(self, place: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Code length of every text in every language."""
        totals = np.zeros((len(starts), len(self.languages)))
        for row, offsets, grams in coded(data, starts, ends, BLOCK_SYMBOLS // len(self.languages)):
            at = place[grams]
            cost = self.lengths[at]
            new = np.flatnonzero(at < 0)
            cost[new] = self.escapes[grams[new] // SIZE] + self.shorter[grams[new] % SIZE**2]
            np.add.at(totals, row, np.add.reduceat(cost, offsets, axis=0, dtype=np.float64))
        return totals


def learn_languages(documents: DataFrame, documents_per_language: int = 20_000) -> ContextTrees:
    """Count contexts in texts whose ``lang`` is known.

    A language with more than ``documents_per_language`` texts is learned from a
    random sample of about that many, chosen by hash.
    """
    ship_package(documents.sparkSession)
    known = documents.where("lang is not null and text is not null").select("text", "lang")
    share = known.groupBy("lang").agg(F.least(F.lit(1.0), documents_per_language / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = known.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("text", "lang")
    counted = sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()  # at most one row for each language and possible trigram
    languages = sorted(set(table.column("lang").to_pylist()))
    grams, row = np.unique(table.column("gram").to_numpy(), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    names = {lang: i for i, lang in enumerate(languages)}
    counts[row, [names[x] for x in table.column("lang").to_pylist()]] = table.column("n").to_numpy()
    return ContextTrees.build(languages, grams.astype(np.int64), counts)


def predict_language(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, its probability among the languages learned.

    Only ``text`` is read. Null texts, texts without a letter, and all texts if
    no language was learned, get ``und`` and 0. Long texts are read whole, and
    repeated rows get equal answers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        place = trees.place()
        for batch in batches:
            length = trees.measure(place, *text_bytes(batch.column("text")))
            best = length.argmin(axis=1)
            odds = np.exp(length.min(axis=1, keepdims=True) - length).sum(axis=1)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            kept = [c for c in batch.schema.names if c not in ("lettered", "lang_pred", "score")]
            names = pa.array([*trees.languages, UNKNOWN], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in kept),
                    names.take(pa.array(np.where(lettered, best, len(trees.languages)))),
                    pa.array(np.where(lettered, 1 / odds, 0.0)),
                ],
                names=[*kept, "lang_pred", "score"],
            )

    own = documents.drop("lang_pred", "score", "lettered")
    if not trees.languages:
        return own.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = own.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return own.withColumn("lettered", lettered).mapInArrow(guess, schema)


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    trees = learn_languages(documents.where(~held_out()))
    predicted = predict_language(documents.select("doc_id", "text"), trees)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
