"""Merge conversations with equal first turns into a trie, with totals for every subtree.

A conversation set sampled from few prompts, or by branching, repeats its first
turns. A trie holds them once; ``saved_tokens`` says what training or inference on
shared prefixes would save. Totals come from parallel tree contraction, so the
number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardrobe.llm.mixing import WORD
from wardrobe.llm.storage import materialise

TURNS_TOGETHER = 1000  # turns of one conversation that a task adds up at once
NODE = ("conv_id", "depth")
NOBODY = hashlib.sha256().hexdigest()


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text``: the turns of each conversation in order, numbered from 1.

    Turns are ordered by ``turn``, null first, then role and text. Null roles and
    texts become empty; rows without a ``conv_id`` are left out; repeated rows are
    turns of their own. A conversation may hold any share of all rows: it is cut
    into ranges of turns that are numbered side by side.
    """
    order = ("turn", "role", "text")
    placed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    placed = placed.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    placed = materialise(placed.withColumn("part", F.spark_partition_id()), "turns")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    parts = parts.select("conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    return (
        placed.withColumn("within", within)
        .join(parts, ["conv_id", "part"])
        .select("conv_id", (F.col("base") + F.col("within")).alias("depth"), "role", "text")
    )


def _paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, words, here, before``: fingerprints of the turns up to each one and up to its predecessor.

    A fingerprint is a pair of exact sums of 64-bit hashes of each turn and its depth.
    """
    terms = [F.xxhash64(F.lit(salt), "depth", "role", "text").cast("decimal(38,0)") for salt in (1, 2)]
    hashed = turns.select(
        "conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.floor(F.col("depth") / TURNS_TOGETHER).alias("stretch"), terms[0].alias("a"), terms[1].alias("b"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = hashed.groupBy("conv_id", "stretch").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    sums = sums.select("conv_id", "stretch", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"base_{c}") for c in "ab"))
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    sofar = {f"sum_{c}": F.sum(c).over(within) for c in "ab"}

    def fingerprint(*values: Column) -> Column:
        return F.struct(*(v.cast("decimal(38,0)").alias(c) for v, c in zip(values, "ab", strict=True)))

    here = [F.col(f"base_{c}") + F.col(f"sum_{c}") for c in "ab"]
    before = [h - F.col(c) for h, c in zip(here, "ab", strict=True)]
    return hashed.withColumns(sofar).join(sums, ["conv_id", "stretch"]).select(
        "conv_id", "depth", "words", fingerprint(*here).alias("here"), fingerprint(*before).alias("before")
    )


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined members of each node, from rows in order; holds one member at a time."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for *at, member in zip(*(batch.column(n).to_pylist() for n in (*NODE, "member")), strict=True):
            if at != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
                digest.update(str(member).encode())
            else:
                digest.update(f",{member}".encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "depth", "ends_sha256"])


def contract(nodes: DataFrame) -> DataFrame:
    """Sum ``leaves`` and ``saved`` over the subtree of every node.

    ``nodes`` has ``conv_id, depth`` as key, ``up``, the key of the parent (null for
    the root), ``kids``, the number of children, and the two values of the node itself.

    Each round first rakes: leaves add their totals to their parents and are
    finished. Then it compresses: of nodes with one child left, those whose depth
    has a certain bit set, unlike the child's, leave the tree. The child takes
    their place and carries their values on its way up. That halves every chain. A
    node that left remembers the child and how its total differs from the child's;
    following these links, ever farther, restores all totals.
    """
    values = ("leaves", "saved")
    key = F.struct(*NODE)
    active = nodes.select(
        key.alias("node"), "up", "kids", F.struct(*values).alias("own"),
        F.struct(F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")).alias("carried"),
    )

    def plus(*parts: Column) -> Column:
        return F.struct(*(reduce(Column.__add__, (p[v] for p in parts)).alias(v) for v in values))

    longest = nodes.agg(F.max("depth")).first()[0]
    finished, turn = [], 0
    while longest is not None:
        leaf = F.col("kids") == 0
        below = active.where("up IS NOT NULL").groupBy(F.col("up").alias("parent")).agg(
            *(F.sum(F.when(leaf, F.col("own")[v] + F.col("carried")[v]).otherwise(0)).alias(f"raked_{v}") for v in values),
            F.count_if(~leaf).alias("left"),
            F.max(F.when(~leaf, F.struct("node", "carried"))).alias("child"),
        )
        raked = active.join(below, active["node"] == below["parent"], "left").select(
            "node", "up", F.when(leaf, 0).otherwise(F.col("left")).alias("kids"),
            F.struct(*((F.col("own")[v] + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values)).alias("own"),
            "carried", "child", leaf.alias("is_leaf"),
        )
        bit = turn % max(1, longest.bit_length())
        odd, child_odd = (F.shiftright(d, bit) % 2 == 1 for d in (F.col("node.depth"), F.col("child.node.depth")))
        goes = F.col("up").isNotNull() & (F.col("kids") == 1) & odd & ~child_odd
        raked = raked.withColumn("fate", F.when(F.col("is_leaf"), "raked").when(goes, "compressed").otherwise("stays"))
        leaving = raked.where("fate = 'compressed'").select(
            F.col("child.node").alias("heir"), F.col("up").alias("new_up"), plus(F.col("own"), F.col("carried")).alias("load")
        )
        after = raked.join(leaving, raked["node"] == leaving["heir"], "left").select(
            "node", F.coalesce("new_up", "up").alias("up"), "kids", "own",
            F.when(F.col("heir").isNull(), F.col("carried")).otherwise(plus(F.col("carried"), F.col("load"))).alias("carried"),
            "fate",
            F.when(F.col("fate") == "compressed", F.col("child.node")).alias("link"),
            F.when(F.col("fate") == "compressed", plus(F.col("own"), F.col("child.carried"))).otherwise(F.col("own")).alias("total"),
        )
        after = materialise(after, "contraction")
        finished.append(after.where("fate <> 'stays'").select("node", "link", "total"))
        active = after.where("fate = 'stays'").drop("fate", "link", "total")
        turn += 1
        if active.isEmpty():
            break
    totals = reduce(DataFrame.union, finished) if finished else active.selectExpr("node", "node AS link", "own AS total")
    while turn > 1:  # links lead to later rounds, so each pass halves what is left of the way
        ahead = totals.select(F.col("node").alias("at"), F.col("link").alias("next"), F.col("total").alias("rest"))
        followed = totals.join(ahead, totals["link"] == ahead["at"], "left")
        total = F.when(F.col("at").isNull(), F.col("total")).otherwise(plus(F.col("total"), F.col("rest")))
        totals = materialise(followed.select("node", F.col("next").alias("link"), total.alias("total")), "totals")
        turn = (turn + 1) // 2
    return totals.select("node.*", "total.*")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations, one row per node, with totals of every subtree.

    ``turns`` has ``conv_id, depth, role, text`` with depths 1, 2, ... without gaps, as
    :func:`number_turns` returns them. ``conversations`` may name further ``conv_id``
    values, which have no turns. A node is a distinct sequence of first turns; the
    root is the empty one. Members are the conversations that start with it, and
    the least of them with the depth is the node's key.

    Returns ``conv_id, depth, parent_conv_id`` (null for the root), ``n_convs``
    members, ``n_children``, ``n_leaves``, the childless nodes in the subtree, itself
    included, ``saved_tokens``, the words of last turns over the subtree times the
    members but one, and ``ends_sha256``, a digest of the members that end there, in
    order and comma-joined. Without conversations there is no node. Other columns
    are ignored.
    """
    steps = materialise(_paths(turns), "paths")
    everyone = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "here")).alias("last"))
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        everyone = known.join(everyone, "conv_id", "full")
    top = F.struct(*(F.lit(0).cast("decimal(38,0)").alias(c) for c in "ab"))
    everyone = everyone.select(F.col("conv_id").alias("member"), F.coalesce("last.here", top).alias("end"))
    root = everyone.agg(F.min("member").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = steps.groupBy("here").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.first("words").alias("words"), F.first("before").alias("before"),
    )
    columns = ("here", "conv_id", "depth", "n_convs", "words", "before")
    root = root.withColumns({"here": top, "depth": F.lit(0).cast("long"), "words": F.lit(0).cast("long"), "before": F.lit(None)})
    nodes = materialise(nodes.select(*columns).union(root.select(*columns)), "nodes")

    parents = nodes.select(F.col("here").alias("above"), F.struct(*NODE).alias("up"))
    children = nodes.groupBy(F.col("before").alias("over")).agg(F.count("*").alias("kids"))
    linked = (
        nodes.join(parents, F.col("before") == F.col("above"), "left")
        .join(children, F.col("here") == F.col("over"), "left")
        .withColumn("kids", F.coalesce("kids", F.lit(0)))
        .withColumn("leaves", (F.col("kids") == 0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
        .drop("above", "over", "before", "words")
    )
    linked = materialise(linked, "linked")
    ends = everyone.join(linked, F.col("end") == F.col("here")).select(*NODE, "member")
    digests = ends.repartition(*NODE).sortWithinPartitions(*NODE, "member")
    digests = digests.mapInArrow(_member_digests, "conv_id long, depth long, ends_sha256 string")
    return (
        linked.join(contract(linked).withColumnsRenamed({"leaves": "n_leaves", "saved": "saved_tokens"}), list(NODE))
        .join(digests, list(NODE), "left")
        .select(
            "conv_id", "depth", F.col("up.conv_id").alias("parent_conv_id"), "n_convs", F.col("kids").alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"),
        )
    )
