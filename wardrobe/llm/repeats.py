"""Find every fixed-length window of text that also occurs elsewhere in a corpus.

Each run of windows is reduced to an anchor chosen by content, so only about one
narrow row per hundred symbols is shuffled:

1. An anchor seen once rules out its windows. This is a plain count.
2. Of each distinct surrounding of the other anchors, two copies (or the only one)
   go to shards, in which an index of the caller's choice compares the symbols and
   decides window by window. Its verdict holds for all copies.
3. An anchor with very many distinct surroundings would overload a shard. Its
   windows are spread over all shards by their content, two copies of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.llm.hashing import PrefixHash, blocks, mix, window_anchors
from wardrobe.llm.storage import materialise
from wardrobe.session import ship_package

ANCHOR_SCHEMA = "doc_id long, text_hash long, key long, around long, first int, last int, at int"
CONTEXT_SCHEMA = "key long, around long, at int, windows int, symbols binary"
WINDOW_SCHEMA = "key long, around long, start int, content long"
SPAN_SCHEMA = "key long, around long, start int, stop int"


@dataclass(frozen=True)
class Context:
    """The surroundings that a shard receives: ``symbols`` holds ``windows`` windows."""

    key: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    symbols: np.ndarray

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window: its context, and where it starts in ``symbols``."""
        owner = np.repeat(np.arange(len(self.windows)), self.windows)
        first = np.cumsum(self.windows) - self.windows
        return owner, np.arange(len(owner)) - first[owner] + self.start[owner]


@dataclass(frozen=True)
class WindowSearch:
    """What to look for.

    ``read`` turns a text column into one symbol sequence with each row's
    bounds, ``codes`` gives 64-bit codes for symbols, and ``repeated`` flags the
    windows of a shard that occur in it more than once. An anchor with over
    ``split_above`` distinct surroundings is split over all shards, and
    ``shard_contexts`` is the mean number of surroundings in a shard.
    """

    window: int
    gram: int
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    codes: Callable[[np.ndarray], np.ndarray]
    repeated: Callable[[Context, int], np.ndarray]
    split_above: int = 1000
    shard_contexts: int = 2000


def with_text_hash(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, text``: the first two tell rows apart even if ids repeat."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _anchors(search: WindowSearch):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts, ends = search.read(batch.column("text"))
            for row, low, high in blocks(starts, ends, search.window - 1):
                base = int(low[0])
                hashes = PrefixHash(search.codes(data[base : int(high[-1])]))
                piece, first, last, at = window_anchors(
                    hashes, low - base, high - base, search.window, search.gram
                )
                if not len(piece):
                    continue
                key = mix(hashes.of(at, at + search.gram))
                place = (at - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)
                around = mix(hashes.of(first, last + search.window) ^ mix(place))
                rows = pa.array(row[piece])
                shift = base - starts[row[piece]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("text_hash").take(rows),
                        pa.array(_signed(key)),
                        pa.array(_signed(around)),
                        *(pa.array((x + shift).astype(np.int32)) for x in (first, last, at)),
                    ],
                    names=["doc_id", "text_hash", "key", "around", "first", "last", "at"],
                )

    return scan


def _pieces(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    return pa.array([data[a : a + n].tobytes() for a, n in zip(start, size, strict=True)], pa.binary())


def _contexts(search: WindowSearch):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts, _ = search.read(batch.column("text"))
            wanted = batch.column("wanted")
            each = wanted.flatten()
            rows = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
            first, last, at = (each.field(n).to_numpy() for n in ("first", "last", "at"))
            begin, size = starts[rows] + first, last - first + search.window
            for i in range(0, len(rows), 4096):
                part = slice(i, i + 4096)
                yield pa.RecordBatch.from_arrays(
                    [
                        each.field("key")[part],
                        each.field("around")[part],
                        pa.array((at - first)[part].astype(np.int32)),
                        pa.array((last - first + 1)[part].astype(np.int32)),
                        _pieces(data, begin[part], size[part]),
                    ],
                    names=["key", "around", "at", "windows", "symbols"],
                )

    return cut


def _load(table: pa.Table | pa.RecordBatch, dtype: np.dtype) -> Context:
    pieces = table.column("symbols").to_pylist()
    sizes = np.array([len(x) for x in pieces], np.int64) // dtype.itemsize
    return Context(
        key=table.column("key").to_numpy(),
        anchor=table.column("at").to_numpy().astype(np.int64),
        start=np.cumsum(sizes) - sizes,
        windows=table.column("windows").to_numpy().astype(np.int64),
        symbols=np.frombuffer(b"".join(pieces), dtype),
    )


def _resolve(search: WindowSearch, dtype: np.dtype):
    def shard(table: pa.Table) -> pa.Table:
        """Spans of repeated windows in each distinct surrounding; windows next to each other share one."""
        table = table.combine_chunks()
        contexts = _load(table, dtype)
        around = table.column("around").to_numpy()
        order = np.lexsort((around, contexts.key))
        copy = (np.diff(contexts.key[order]) == 0) & (np.diff(around[order]) == 0)
        leads = np.ones(len(order), bool)
        leads[order[1:][copy]] = False

        owner, position = contexts.positions()
        flagged = search.repeated(contexts, search.window) & leads[owner]
        owner, place = owner[flagged], (position - contexts.start[owner])[flagged]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
        last = np.append(new[1:], True)[: len(new)]
        return pa.Table.from_arrays(
            [
                pa.array(contexts.key[owner[new]]),
                pa.array(around[owner[new]]),
                pa.array(place[new].astype(np.int32)),
                pa.array((place[last] + search.window).astype(np.int32)),
            ],
            names=["key", "around", "start", "stop"],
        )

    return shard


def _window_hashes(search: WindowSearch, dtype: np.dtype):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = _load(batch, dtype)
            owner, position = contexts.positions()
            hashes = PrefixHash(search.codes(contexts.symbols))
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(rows),
                    batch.column("around").take(rows),
                    pa.array((position - contexts.start[owner]).astype(np.int32)),
                    pa.array(_signed(mix(hashes.of(position, position + search.window)))),
                ],
                names=["key", "around", "start", "content"],
            )

    return emit


def _single_windows(search: WindowSearch, dtype: np.dtype):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = _load(batch, dtype)
            wanted = batch.column("wanted")
            each = wanted.flatten()
            rows = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
            begin = contexts.start[rows] + each.field("start").to_numpy()
            for i in range(0, len(rows), 4096):
                some = begin[i : i + 4096]
                content = each.field("content")[i : i + 4096]
                yield pa.RecordBatch.from_arrays(
                    [
                        content,
                        content,
                        pa.array(np.zeros(len(some), np.int32)),
                        pa.array(np.ones(len(some), np.int32)),
                        _pieces(contexts.symbols, some, np.full(len(some), search.window)),
                    ],
                    names=["key", "around", "at", "windows", "symbols"],
                )

    return cut


def _two_copies(rows: DataFrame, by: list[str], place: list[str]) -> DataFrame:
    """``by`` and the ``place`` of the first and last row of each group, once if they are equal."""
    ends = (F.min(F.struct(*place)), F.max(F.struct(*place)))
    return (
        rows.groupBy(*by)
        .agg(F.count("*").alias("copies"), F.array_distinct(F.array(*ends)).alias("ends"))
        .select(*by, "copies", "ends")
    )


def _verdicts(contexts: DataFrame, search: WindowSearch, dtype: np.dtype, shards: int) -> DataFrame:
    return contexts.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards))).applyInArrow(
        _resolve(search, dtype), SPAN_SCHEMA
    )


def _split_verdicts(contexts: DataFrame, search: WindowSearch, dtype: np.dtype) -> DataFrame:
    """Verdicts on ``contexts`` whose windows are dealt to shards one by one, by content."""
    windows = materialise(contexts.mapInArrow(_window_hashes(search, dtype), WINDOW_SCHEMA), "windows")
    wanted = (
        _two_copies(windows, ["key", "content"], ["around", "start"])
        .where("copies > 1")
        .select("key", "content", F.explode("ends").alias("end"))
        .groupBy("key", "end.around")
        .agg(F.collect_list(F.struct("content", "end.start")).alias("wanted"))
    )
    single = materialise(
        contexts.join(wanted, ["key", "around"]).mapInArrow(_single_windows(search, dtype), CONTEXT_SCHEMA), "single"
    )
    shards = 1 + single.count() // search.shard_contexts
    repeated = _verdicts(single, search, dtype, shards).select(F.col("key").alias("content"))
    run = F.col("start") - F.row_number().over(Window.partitionBy("key", "around").orderBy("start"))
    return (
        windows.join(repeated, "content")
        .select("key", "around", "start")
        .distinct()
        .withColumn("run", run)
        .groupBy("key", "around", "run")
        .agg(F.min("start").alias("start"), (F.max("start") + search.window).alias("stop"))
        .drop("run")
    )


def repeated_spans(documents: DataFrame, search: WindowSearch) -> DataFrame:
    """Spans (doc_id, text_hash, start, stop) that repeated windows cover.

    ``documents`` comes from :func:`with_text_hash`. Positions count symbols.
    Spans of one document may overlap.
    """
    ship_package(documents.sparkSession)
    dtype = search.read(pa.array([""]))[0].dtype
    anchors = documents.mapInArrow(_anchors(search), ANCHOR_SCHEMA)
    recurring = anchors.groupBy("key").count().where("count > 1").select("key")
    hits = materialise(anchors.join(materialise(recurring, "anchors"), "key"), "hits")

    surroundings = materialise(
        _two_copies(hits, ["key", "around"], ["doc_id", "text_hash", "first", "last", "at"]), "surroundings"
    )
    wanted = (
        surroundings.select("key", "around", F.explode("ends").alias("end"))
        .select("key", "around", "end.*")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("key", "around", "first", "last", "at")).alias("wanted"))
    )
    same = documents["doc_id"].eqNullSafe(wanted["doc_id"]) & (documents["text_hash"] == wanted["text_hash"])
    contexts = materialise(
        documents.join(wanted, same).select("text", "wanted").mapInArrow(_contexts(search), CONTEXT_SCHEMA),
        "contexts",
    )
    crowded = materialise(
        surroundings.groupBy("key").count().where(F.col("count") > search.split_above).select("key"), "crowded"
    )
    shards = 1 + contexts.count() // search.shard_contexts
    spans = _verdicts(contexts.join(crowded, "key", "left_anti"), search, dtype, shards).unionByName(
        _split_verdicts(contexts.join(crowded, "key", "left_semi"), search, dtype)
    )
    return hits.join(materialise(spans, "spans"), ["key", "around"]).select(
        "doc_id",
        "text_hash",
        (F.col("first") + F.col("start")).alias("start"),
        (F.col("first") + F.col("stop")).alias("stop"),
    )


def with_repeats(documents: DataFrame, search: WindowSearch) -> DataFrame:
    """Every document with ``spans``: the stretches that windows found elsewhere cover, or null."""
    documents = with_text_hash(documents)
    spans = (
        repeated_spans(documents, search)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    same = documents["doc_id"].eqNullSafe(spans["doc_id"]) & (documents["text_hash"] == spans["text_hash"])
    return documents.join(spans, same, "left").select(documents["doc_id"], "text", "spans")


def removed_runs(spans: pa.Array, row: int) -> np.ndarray:
    """The row's spans merged into maximal runs, as an array of (start, stop)."""
    if not spans[row].is_valid:
        return np.zeros((0, 2), np.int64)
    low, high = spans.offsets[row].as_py(), spans.offsets[row + 1].as_py()
    start = spans.values.field("start").to_numpy()[low:high]
    stop = spans.values.field("stop").to_numpy()[low:high]
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.append(True, start[1:] > reach[:-1])
    return np.stack([start[new], reach[np.append(new[1:], True)]], axis=1)
