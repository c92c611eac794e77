"""Mix sources to target weights out of fixed-length blocks of words.

Each source's words are laid end to end and cut into blocks. Every output shard
draws how many of its slots each source fills; a pseudorandom permutation of the
source's blocks maps slots to blocks, so each block is used once before any is
used again. Everything is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.llm.storage import materialise, read_table

WORD = r"[^\x20\x09-\x0D]+"
PERMUTATION_STEPS = 48


def permuted(index: Column, size: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, applied to ``index``.

    An invertible step scrambles the next power of two; values that leave the
    range are scrambled again until they are back in it. Each step has better
    than even odds, so ``PERMUTATION_STEPS`` leave none outside in practice, and
    the remainder keeps even those in range. Two such walks follow each other.
    """
    bits = F.greatest(F.ceil(F.log2(size.cast("double"))).cast("int"), F.lit(1))
    mask = F.pow(F.lit(2.0), bits).cast("long") - 1
    half = F.greatest((bits / 2).cast("int"), F.lit(1))
    steps = F.sequence(F.lit(1), F.lit(PERMUTATION_STEPS))

    def walk(at: Column, odd: int) -> Column:
        def scramble(x: Column) -> Column:
            x = (x * odd + seed).bitwiseAND(mask)
            return x.bitwiseXOR(F.call_function("shiftright", x, half))

        return F.aggregate(steps, scramble(at), lambda x, _: F.when(x < size, x).otherwise(scramble(x))) % size

    return walk(walk(index, 0xB5297), 0x68E31)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words that each source should give, from ``source, source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total. No target exceeds ``most`` times the source's size; the rest is
    shared again by weight. Taking sources by how soon they reach that bound
    settles all of them in one pass.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode(F.col("source"), "UTF-8"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    by_bound = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    after = by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total, bound = F.sum("source_size").over(everything), most * F.col("source_size")
    rate = (total - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    rated = sizes.withColumn("weight", weight).withColumn("rate", rate)
    full = rated.withColumn("full", bound <= F.col("rate") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "rate"))).over(everything)
    target = F.when(F.col("full"), bound.cast("double")).otherwise(level["rate"] * F.col("weight"))
    return full.select("source", "source_size", target.alias("target"))


def _laid_out(documents: DataFrame, rows_per_stretch: int) -> DataFrame:
    """Documents with ``start``: the words of their source before them.

    A source is cut into stretches of about ``rows_per_stretch`` documents that
    are summed first, so a source of any size is spread over many tasks.
    """
    stretches = 1 + documents.count() // rows_per_stretch
    placed = documents.withColumn("stretch", F.pmod(F.col("row_hash"), F.lit(stretches)))
    by_stretch = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        placed.groupBy("source", "stretch")
        .agg(F.sum("size").alias("size"))
        .select(
            F.col("source").alias("base_source"),
            F.col("stretch").alias("base_stretch"),
            F.coalesce(F.sum("size").over(by_stretch), F.lit(0)).alias("base"),
        )
    )
    within = Window.partitionBy("source", "stretch").orderBy("row_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("base_source")) & (F.col("stretch") == F.col("base_stretch"))
    return placed.join(sums, same).select(
        *documents.columns, (F.col("base") + F.col("within")).alias("start")
    )


def block_uses(targets: DataFrame, most: int, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """How often the mix uses each block: ``source, block, uses`` for blocks used at all.

    Each output shard draws its number of slots per source. The draw is a
    multinomial one with one stratum for each slot, which has the same mean and
    far less spread, so small corpora come near their targets too.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    blocks = F.ceil(F.col("source_size") / block_words)
    shares = (
        targets.where("target > 0")
        .withColumn("blocks", blocks)
        .withColumn("wanted", F.col("target") * F.col("blocks") / F.col("source_size"))
        .withColumn("slots", F.ceil(F.round(F.sum("wanted").over(everything), 6)))
        .withColumn("upper", F.sum("wanted").over(order) / F.sum("wanted").over(everything))
        .withColumn("lower", F.lag("upper", 1, 0.0).over(order))
    )
    shards = shares.withColumn("shard", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / shard_slots))))
    size = F.least(F.lit(shard_slots), F.col("slots") - F.col("shard") * shard_slots)

    def below(edge: Column) -> Column:
        """Slots of the shard whose draw falls below ``edge``."""
        at = F.round(edge * size, 9)
        stratum = F.floor(at)
        draw = F.pmod(F.xxhash64(F.lit(seed), "shard", stratum), F.lit(1 << 30)) / float(1 << 30)
        return stratum + F.when(draw < at - stratum, 1).otherwise(0)

    drawn = shards.withColumn("drawn", below(F.col("upper")) - below(F.col("lower")))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("first", F.coalesce(F.sum("drawn").over(earlier), F.lit(0))).where("drawn > 0")
    words = targets.agg(F.sum("target")).first()[0] or 0
    drawn = drawn.repartition(1 + int(words / (20 * shard_slots * block_words)), "source", "shard")
    columns = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)).alias("key"), "source", "blocks")
    slot = drawn.select(*columns, F.explode(F.sequence(F.col("first"), F.col("first") + F.col("drawn") - 1)).alias("slot"))
    slot = slot.where(F.col("slot") < most * F.col("blocks"))
    place = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("key"))
    return slot.groupBy("source", place.alias("block")).agg(F.count("*").alias("uses"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    block_words: int = 64,
    shard_slots: int = 4096,
    rows_per_stretch: int = 20_000,
    seed: int = 17,
) -> DataFrame:
    """What a mix with as many words as the corpus takes from each document.

    One row per document: ``doc_id, row_hash, source, size`` in words,
    ``source_size``, the source's ``target``, ``taken`` words with repeats, and
    ``uses``, the stretches (first word, words, times) that the mix takes, null
    if it takes none. No word is taken more than ``most`` times. Null texts have
    no words, a null source is a source, repeated rows count each, and other
    columns are ignored. The same rows give the same mix in any order.
    """
    sized = documents.select(
        "doc_id",
        "source",
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = materialise(sized, "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialise(source_targets(totals, weights, most), "targets")
    laid = materialise(_laid_out(sized, rows_per_stretch), "laid")

    first, last = F.col("start"), F.col("start") + F.col("size")
    block = F.col("block") * block_words
    spread = F.sequence(F.floor(first / block_words), F.floor((last - 1) / block_words))
    pieces = laid.where("size > 0").withColumn("block", F.explode(spread))
    pieces = pieces.withColumn("at", F.greatest(first, block) - first).withColumn(
        "words", F.least(last, block + block_words) - first - F.col("at")
    )
    uses = block_uses(targets, most, block_words, shard_slots, seed).withColumnRenamed("source", "from")
    taken = (
        pieces.join(uses.withColumnRenamed("block", "used").hint("merge"), F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("used")))
        .groupBy("source", "start")
        .agg(
            F.sum(F.col("words") * F.col("uses")).alias("taken"),
            F.sort_array(F.collect_list(F.struct("at", "words", "uses"))).alias("uses"),
        )
        .withColumnsRenamed({"source": "taken_source", "start": "taken_start"})
    )
    targets = targets.withColumnRenamed("source", "target_source")
    same = F.col("source").eqNullSafe(F.col("taken_source")) & (F.col("start") == F.col("taken_start")) & (F.col("size") > 0)
    return (
        laid.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .join(taken.hint("merge"), same, "left")
        .select(
            "doc_id", "row_hash", "source", "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "uses",
        )
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: ``documents`` with the words that the mix takes as their text.

    A text holds its stretches in order, once through for each time that the mix
    uses them, with one space between words. Documents that the mix leaves out
    go. Every other column stays.
    """
    mix = mix_sources(documents, **options).where("taken > 0")
    copy = Window.partitionBy("row_hash").orderBy("row_hash")
    mix = mix.withColumn("copy", F.row_number().over(copy)).select(F.col("row_hash").alias("mixed_row"), F.col("copy").alias("mixed_copy"), F.col("uses").alias("mixed_uses"))
    row_hash = F.xxhash64("doc_id", "text")
    own = documents.select(
        F.struct(*documents.columns).alias("own"), row_hash.alias("row_hash"),
        F.row_number().over(Window.partitionBy(row_hash).orderBy(row_hash)).alias("copy"),
    )
    same = (F.col("row_hash") == F.col("mixed_row")) & (F.col("copy") == F.col("mixed_copy"))
    words = F.regexp_extract_all("own.text", F.lit(f"({WORD})"))
    rounds = F.sequence(F.lit(1), F.array_max(F.col("mixed_uses.uses")).cast("int"))

    def stretch(turn: Column, words: Column) -> Column:
        used = F.filter("mixed_uses", lambda use: use["uses"] >= turn)
        return F.flatten(F.transform(used, lambda use: F.slice(words, (use["at"] + 1).cast("int"), use["words"].cast("int"))))

    def joined(words: Column) -> Column:
        return F.array_join(F.flatten(F.transform(rounds, lambda turn: stretch(turn, words))), " ")

    text = F.transform(F.array(words), joined)[0]  # splits each text once, not for every stretch
    return (
        own.join(mix, same)
        .select(*((text if c == "text" else F.col("own")[c]).alias(c) for c in documents.columns))
    )


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, source target and words taken of every document in the mix."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
