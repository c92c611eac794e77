"""Group documents whose five-word shingles, counted with repeats, mostly agree.

BagMinHash draws, for every shingle, the points of a Poisson process over its
possible counts and over time. The process is laid out in blocks that double in
size, so a shingle's count selects the same points in every document. The
earliest points that fall to each register make up a document's signature, and
two signatures agree in a register with the probability of their weighted
Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.components import connected_components
from wardrobe.llm.hashing import BLOCK_SYMBOLS, PrefixHash, mix, row_slices, text_bytes, word_bounds, word_codes
from wardrobe.llm.storage import materialise, read_table
from wardrobe.session import ship_package

SHINGLE = 5
REGISTERS = 96
ROWS = 4
BLOCK = 512
SKETCH_SCHEMA = "doc_id long, text_hash long, node binary, bands array<long>"


def shingle_counts(column: pa.Array):
    """Shingles of each text with their counts: row, 48-bit shingle, count; and each text's node.

    A text of one to four words is one shingle. The node identifies the sequence
    of words; texts without words have none.
    """
    data, starts, ends = text_bytes(column)
    word_starts, word_ends, first, last = word_bounds(data, starts, ends)
    codes = word_codes(data, word_starts, word_ends)
    hashes = PrefixHash(codes)
    size = last - first
    count = np.where(size > 0, np.maximum(size - SHINGLE + 1, 1), 0)
    row = np.repeat(np.arange(len(size)), count)
    begin = np.arange(len(row)) + np.repeat(first - (np.cumsum(count) - count), count)
    content = mix(hashes.of(begin, np.minimum(begin + SHINGLE, last[row]))) >> np.uint64(16)
    ordered = np.sort(row.astype(np.uint64) << np.uint64(48) | content)
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    times = np.diff(np.append(new, len(ordered)))
    other = PrefixHash(mix(codes))
    node = np.stack([mix(hashes.of(first, last)), mix(other.of(first, last) + size.astype(np.uint64))], axis=1)
    nodes = pa.array([x.tobytes() if n else None for x, n in zip(node, size, strict=True)], pa.binary())
    ordered = ordered[new]
    return (ordered >> np.uint64(48)).astype(np.int64), ordered & np.uint64((1 << 48) - 1), times, nodes


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def bag_minhash(rows: int, row: np.ndarray, element: np.ndarray, weight: np.ndarray, registers: int) -> np.ndarray:
    """Signatures of weighted sets, from their elements with whole weights of 1 or more."""
    levels = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 2))).astype(np.int64), 0) + 1
    level = np.arange(int(levels.sum())) - np.repeat(np.cumsum(levels) - levels, levels)
    row, element, weight = (np.repeat(x, levels) for x in (row, element, weight))
    rate = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    start = np.where(level > 0, rate, 0.0)
    seed = mix(element + mix(level.astype(np.uint64) + np.uint64(1)))
    earliest = np.full(rows * registers, np.inf)
    time = np.zeros(len(row))
    step = 0
    while len(row):
        step += 1
        draw = mix(seed + np.uint64(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(_uniform(draw)) / rate
        place = mix(draw)
        if step > 1:
            active = time < latest[row]
            row, weight, rate, start, seed, time, place = (
                x[active] for x in (row, weight, rate, start, seed, time, place)
            )
        inside = start + np.floor(_uniform(mix(place)) * rate) < weight
        register = row * registers + (place % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, register[inside], time[inside])
        latest = earliest.reshape(rows, registers).max(axis=1)
    return earliest.reshape(rows, registers)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, ends = text_bytes(batch.column("text"))
        for part in row_slices(ends - starts, BLOCK_SYMBOLS):
            some = batch[part]
            row, shingle, times, nodes = shingle_counts(some.column("text"))
            signature = bag_minhash(len(some), row, shingle, times, REGISTERS).view(np.uint64)
            bands = np.zeros((len(some), REGISTERS // ROWS), np.uint64) + np.arange(REGISTERS // ROWS, dtype=np.uint64)
            for i in range(ROWS):
                bands = mix(bands ^ signature[:, i::ROWS])
            edges = np.arange(len(some) + 1, dtype=np.int32) * bands.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    some.column("doc_id"),
                    some.column("text_hash"),
                    nodes,
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(bands.ravel().view(np.int64))),
                ],
                names=["doc_id", "text_hash", "node", "bands"],
            )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as a sorted set, in which repeats are told apart by number."""
    for batch in batches:
        _, starts, ends = text_bytes(batch.column("text"))
        for part in row_slices(ends - starts, BLOCK_SYMBOLS):
            some = batch[part]
            row, shingle, times, _ = shingle_counts(some.column("text"))
            number = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
            row, shingle = np.repeat(row, times), np.repeat(shingle, times)
            member = mix(shingle + mix(number.astype(np.uint64))) >> np.uint64(32)
            ordered = np.sort(row.astype(np.uint64) << np.uint64(32) | member)
            edges = np.searchsorted(ordered >> np.uint64(32), np.arange(len(some) + 1))
            ordered = ordered.astype(np.uint32)
            sets = [ordered[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([some.column("node"), pa.array(sets, pa.binary())], names=["node", "members"])


def _alike(least: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(z.as_buffer(), np.uint32) for z in (x, y))
                shared = 0
                if min(len(x), len(y)) >= least * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                kept.append(shared >= least * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return verify


def overlaps(members: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many members each two of the sets share; set i is members[edges[i]:edges[i + 1]]."""
    count = len(edges) - 1
    owner = np.repeat(np.arange(count), np.diff(edges))
    order = np.argsort(members, kind="stable")
    ordered, owner = members[order], owner[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
    column = np.cumsum(new) - 1
    several = np.bincount(column)[column] > 1
    owner, column = owner[several], column[several]
    shared = np.diag(np.diff(edges)).astype(np.float32)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(column, column[low] + 4096)))
        table = np.zeros((count, int(column[high - 1] - column[low]) + 1), np.float32)
        table[owner[low:high], column[low:high] - column[low]] = 1
        part = table @ table.T
        np.fill_diagonal(part, 0)
        shared += part
        low = high
    return shared


def _compare_buckets(least: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("bucket")
        bucket = table.column("bucket").to_numpy()
        nodes, sets = table.column("node").to_pylist(), table.column("members").to_pylist()
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        links = []
        for low, high in zip(starts, np.append(starts[1:], len(bucket)), strict=True):
            sizes = np.array([len(x) // 4 for x in sets[low:high]])
            edges = np.concatenate([[0], np.cumsum(sizes)])
            shared = overlaps(np.frombuffer(b"".join(sets[low:high]), np.uint32), edges)
            alike = shared >= least * (sizes[:, None] + sizes - shared)
            label, before = np.arange(high - low), None
            while before is None or (label != before).any():
                before, label = label, np.where(alike, label, len(label)).min(axis=1)
            links += [(nodes[low + i], nodes[low + k]) for i, k in enumerate(label) if i != k]
        columns = zip(*links, strict=True) if links else ((), ())
        return pa.Table.from_arrays([pa.array(x, pa.binary()) for x in columns], names=["a", "b"])

    return compare


def similar_links(sketches: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """Verified links ``a, b`` that join all similar texts that share a band.

    The texts in a band's bucket are compared with the bucket's first text. A
    bucket that this leaves in several components is then compared throughout.
    Large ones are cut into blocks, each pair of which is a task's work, and only
    the components found there leave the task.
    """
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash", "bands")).alias("one")
    )
    bands = nodes.select("node", F.explode("one.bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    crowded = materialise(bands.join(buckets.drop("n"), "band"), "buckets")
    wanted = crowded.select("node").distinct().join(nodes, "node").select("node", "one.doc_id", "one.text_hash")
    same = documents["doc_id"].eqNullSafe(wanted["doc_id"]) & (documents["text_hash"] == wanted["text_hash"])
    members = materialise(
        documents.join(wanted, same)
        .select("node", "text")
        .mapInArrow(_members, "node binary, members binary")
        .dropDuplicates(["node"]),
        "members",
    )

    def verified(pairs: DataFrame) -> DataFrame:
        a = members.select(F.col("node").alias("a"), F.col("members").alias("x"))
        b = members.select(F.col("node").alias("b"), F.col("members").alias("y"))
        return materialise(pairs.join(a, "a").join(b, "b").mapInArrow(_alike(least), "a binary, b binary"), "similar")

    stars = verified(crowded.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())
    labels = connected_components(stars)
    placed = crowded.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"))
    split = (
        placed.groupBy("band")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"))
        .where("low <> high")
        .select("band", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    left = placed.drop("label").join(split, "band").select("band", "node", own.alias("own"), "blocks")
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = materialise(
        left.select("node", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")), "left"
    )
    shards = 1 + left.count() // (4 * BLOCK)
    across = (
        left.join(members, "node")
        .groupBy(F.pmod(F.xxhash64("bucket"), F.lit(shards)))
        .applyInArrow(_compare_buckets(least), "a binary, b binary")
    )
    return stars.union(across)


def _labelled(documents: DataFrame, least: float) -> DataFrame:
    """``doc_id, text_hash, label`` of every row; the label names its class and is null without words."""
    ship_package(documents.sparkSession)
    documents = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    sketches = materialise(documents.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    labels = connected_components(similar_links(sketches, documents, least))
    labelled = (
        sketches.drop("bands")
        .join(labels, "node", "left")
        .select("doc_id", "text_hash", F.coalesce("label", "node").alias("label"))
    )
    return materialise(labelled, "labelled")


def duplicate_classes(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, text_hash, class_id, class_size``.

    Texts are linked if the weighted Jaccard similarity of their five-word
    shingles is at least ``least``, and links join classes. ``class_id`` is the
    least ``doc_id`` in the class. Equal word sequences are copies, however
    short. Null texts and texts without words are copies of nothing: each is a
    class of its own. Repeated rows are copies. Other columns are ignored.
    """
    labelled = _labelled(documents, least)
    classes = labelled.where("label is not null").groupBy("label").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    alone = F.col("label").isNull()
    return labelled.join(classes, "label", "left").select(
        "doc_id",
        "text_hash",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
    )


def one_of_each_class(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``documents`` without all but one text of each near-duplicate class.

    The one with the least ``doc_id`` stays, one without an id only if no other
    has one. Texts without words all stay. Rows that repeat both id and text stay
    once. Ids may be null or shared by different texts.
    """
    rows = _labelled(documents, least).groupBy("label", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "n")
    first = rows.where("label is not null").groupBy("label").agg(F.min(order).alias("one")).select("one.*").drop("no_id")
    first = first.union(rows.where("label is null").drop("label"))
    first = materialise(first.toDF("first_id", "first_hash", "first_n"), "first")
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_hash"))
    single = documents.join(first.where("first_n = 1"), same, "left_semi")
    repeated = documents.join(first.where("first_n > 1"), same, "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, tables_dir, "documents")).drop("text_hash")
