"""Find passwords, keys and tokens in texts, by their form and by how random they look.

Three patterns find secrets of a known form. Other candidates are long unbroken
strings. A window slides over each of them while the counts of its characters are
corrected one at a time, which gives the Shannon entropy of every window. Everything
is DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.storage import read_table

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LEAST = 8  # characters of the value; a shorter one still uses up its part of the text
KEY_ID = "AKIA[A-Z0-9]{12,}"
HEX_KEY = "[0-9a-f]{32,}"
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")
SPANS = "array<struct<start:int,stop:int,text:string>>"
SECRETS = "array<struct<kind:string,start:int,stop:int,text:string>>"


@dataclass(frozen=True)
class CharacterClass:
    """A kind of candidate: its pattern, its characters, and the bits per character that make it random."""

    pattern: str
    characters: str
    least_entropy: float
    any_case: bool = False


def character_classes(window: int) -> dict[str, CharacterClass]:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return {
        "hexadecimal": CharacterClass(
            f"(?<![0-9A-Za-z])[0-9A-Fa-f]{{{window},}}(?![0-9A-Za-z])", "0123456789abcdef", 3.0, any_case=True
        ),
        "base64": CharacterClass(f"[A-Za-z0-9+/_-]{{{window},}}", f"{letters}{letters.lower()}0123456789+/_-", 4.0),
    }


# Candidates that look random but give nothing away.
ALLOWED = (
    "^[^0-9]*$",  # long words, paths and names
    "^[0-9+/_-]*$",  # numbers, dates and telephone numbers
    "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # universally unique identifiers
    "(?i)example|sample|dummy|placeholder|abcdefgh|12345678",
)


def _placed(text: Column, pattern: str, found: Column) -> Column:
    """The matches ``found`` of ``pattern`` with their places in code points, end exclusive."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("text"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        stop = start + F.length(part["text"])
        span = F.struct(start.alias("start"), stop.alias("stop"), part["text"].alias("text"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    placed = F.aggregate(F.slice(parts, 1, F.size(found)), start, place, lambda state: state["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(none)


def random_stretch(text: Column, kind: CharacterClass, window: int) -> Column:
    """``first, last``: where the first random window of ``text`` starts and the last one ends, or nulls.

    ``text`` consists of the characters of ``kind``. The entropy of a window is
    log2(window) less the mean of n * log2(n) over the counts n of its characters,
    a sum that changes by two terms when the window moves on.
    """
    logs = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)))
    most = (math.log2(window) - kind.least_entropy) * window + 1e-9
    codes = F.transform(
        F.split(F.lower(text) if kind.any_case else text, ""), lambda c: F.instr(F.lit(kind.characters), c) - 1
    )
    before = F.concat(F.array_repeat(F.lit(-1), window), codes)
    steps = F.slice(F.arrays_zip(codes.alias("enters"), before.alias("leaves")), 1, F.length(text))

    def move(state: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        gain = F.get(logs, more + 1) - F.get(logs, more)
        loss = F.when(leaves >= 0, F.get(logs, less) - F.get(logs, less - 1)).otherwise(0.0)
        total = F.when(enters == leaves, state["total"]).otherwise(state["total"] + gain - loss)
        seen = state["seen"] + 1
        random = (seen >= window) & (total <= most)
        counts = F.transform(state["counts"], lambda n, i: n + (i == enters).cast("int") - (i == leaves).cast("int"))
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            seen.alias("seen"),
            F.coalesce(state["first"], F.when(random, seen - window)).alias("first"),
            F.when(random, seen).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(kind.characters)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("seen"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )
    return F.aggregate(steps, start, move, lambda state: F.struct(state["first"], state["last"]))


def find_secrets(documents: DataFrame, window: int = 24, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Find the secrets in every whole text.

    Returns one row per input row: ``doc_id`` and ``secrets``, an array of ``kind,
    start, stop, text`` by start, then kind in the order of ``KINDS``. Places count
    code points from 0, the end exclusive. The kinds of known form are ``assign``
    (a named value), ``access`` (an access key id) and ``hex``. ``entropy`` marks the
    random part of any other string: windows of ``window`` characters that are as
    random as their character class demands. A string that matches a pattern of
    ``allowed``, or that has been reported by its form, gives none. Null texts are
    empty, repeated rows each give a row, and other columns are ignored.
    """
    classes = character_classes(window)
    patterns = {"assign": ASSIGNED, "access": KEY_ID, "hex": HEX_KEY} | {name: c.pattern for name, c in classes.items()}
    text = F.coalesce(documents["text"], F.lit(""))
    found = documents.select(
        documents["doc_id"],
        text.alias("text"),
        *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(name) for name, p in patterns.items()),
    )
    spans = found.select("doc_id", *(_placed(F.col("text"), p, F.col(name)).alias(name) for name, p in patterns.items()))
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["text"], ASSIGNED, 2)) >= ASSIGNED_LEAST)
    spans = spans.withColumn("assign", long_enough).withColumn("known", F.concat(*BASE_KINDS))

    def stretches(name: str) -> Column:
        def suspicious(s: Column) -> Column:
            known = F.exists("known", lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"]))
            return ~reduce(Column.__or__, (s["text"].rlike(p) for p in allowed), known)

        def stretch(s: Column) -> Column:
            part = random_stretch(s["text"], classes[name], window)
            return F.struct(s["start"].alias("start"), s["text"].alias("text"), part.alias("part"))

        random = F.filter(F.transform(F.filter(name, suspicious), stretch), lambda s: s["part"]["first"].isNotNull())
        return F.transform(
            random,
            lambda s: F.struct(
                (s["start"] + s["part"]["first"]).alias("start"),
                (s["start"] + s["part"]["last"]).alias("stop"),
                F.substring(s["text"], s["part"]["first"] + 1, s["part"]["last"] - s["part"]["first"]).alias("text"),
            ),
        )

    entropy = F.array_distinct(F.concat(*map(stretches, classes)))
    spans = spans.select("doc_id", *BASE_KINDS, entropy.alias("entropy"))

    def ranked(rank: int) -> Column:
        return F.transform(KINDS[rank], lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["stop"], s["text"]))

    names = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.array_sort(F.concat(*map(ranked, range(len(KINDS))))), lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"], s["stop"], s["text"])
    )
    return spans.select("doc_id", named.cast(SECRETS).alias("secrets"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all secrets are."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(places(known), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
