"""Reject low-quality documents by cutoffs that adapt to each language and source."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.storage import materialise, read_table
from wardrobe.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
NAMES = [column.split()[0] for column in MEASURES.split(", ")]

#: Rate: (count, per, reach, least spread). A rate is unusual when it lies more than
#: ``reach`` spreads outside the middle half of a group, on a logarithmic scale.
#: The least spread only matters where nearly all documents are alike.
RATES = {
    "word_length": ("word_chars", "n_words", 5.0, 0.02),
    "symbol_rate": ("n_symbols", "n_words", 2.0, 0.5),
    "repeated_lines": ("n_dup_lines", "n_lines", 1.5, 0.5),
    "repeated_words": ("n_repeat_words", "n_words", 3.0, 0.5),
}


def measure(text: str | None) -> tuple[int, ...]:
    """Counts that the rules use, in the order of ``MEASURES``; null has no words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    repeated, reach = 0, 0
    if len(seen) < len(windows):
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, reach)
                reach = i + 3
    symbols = len(SYMBOLS.findall(text))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), repeated


def _measure_all(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(measure, text), columns=NAMES)


def _rate(count: str, per: str) -> Column:
    """Logarithm of the rate. One is added to both counts, so that documents without a
    symbol or a repeat still spread by their length: fewer words say less about the rate."""
    return F.log((F.col(count) + 1) / (F.col(per) + 1))


def _range(sketch: str, rate: str) -> tuple[Column, Column]:
    """Lowest and highest usual value of ``rate`` by the quantiles of a group's sketch."""
    _, _, reach, least_spread = RATES[rate]
    low, high = (F.kll_sketch_get_quantile_double(f"{sketch}.{rate}", F.lit(q)) for q in (0.25, 0.75))
    margin = reach * F.greatest(high - low, F.lit(least_spread))
    return low - margin, high + margin


def cutoffs(measured: DataFrame, least: int) -> DataFrame:
    """Usual range of each rate by ``lang`` and ``source``, from mergeable quantile sketches.

    The range of a language merges the sketches of its sources, or those of all
    languages if it has fewer than ``least`` documents. A source with at least
    ``least`` documents widens that range by its own. It never narrows it, so
    that many copies of one text in a source don't make its other texts unusual.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(_rate(*of[:2])).alias(name) for name, of in RATES.items()),
    )
    sketches = materialise(sketches, "sketches")

    def merged(by: list[str]) -> DataFrame:
        return sketches.groupBy(*by).agg(
            F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in RATES)
        )

    language = merged(["lang"]).where(F.col("n") >= least).select(
        F.col("lang").alias("of_lang"), F.struct(*RATES).alias("by_lang")
    )
    everywhere = merged([]).select(F.struct(*RATES).alias("overall"))
    chosen = (
        sketches.join(language, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .crossJoin(F.broadcast(everywhere))
        .select(
            "lang",
            "source",
            F.coalesce("by_lang", "overall").alias("wide"),
            F.when(F.col("n") >= least, F.struct(*RATES)).alias("own"),
        )
    )
    limits = []
    for name in RATES:
        (low, high), (own_low, own_high) = _range("wide", name), _range("own", name)
        limits += [F.least(low, own_low).alias(f"{name}_low"), F.greatest(high, own_high).alias(f"{name}_high")]
    return materialise(
        chosen.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *limits), "cutoffs"
    )


def measured_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts of ``MEASURES`` and ``base_failed``."""
    ship_package(documents.sparkSession)
    own = documents.drop(*NAMES, "base_failed", "kept")
    fails = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = F.pandas_udf(_measure_all, MEASURES)("text").alias("measured")
    return own.select("*", measures).select(*own.columns, "measured.*").withColumn("base_failed", fails)


def judge_measured(measured: DataFrame, least: int = 100) -> DataFrame:
    """``measured`` with ``kept``, the verdict that ``judge_documents`` describes.

    The rows are written once, since both the cutoffs and the verdicts need them.
    """
    measured = materialise(measured, "measures")
    limits = cutoffs(measured.where("not base_failed"), least)
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    within = F.lit(True)
    for name, (count, per, _, _) in RATES.items():
        within &= (F.col(count) == 0) | (_rate(count, per) <= F.col(f"{name}_high"))
    within &= _rate("word_chars", "n_words") >= F.col("word_length_low")
    return measured.join(limits, same, "left").select(
        *measured.columns,
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
    )


def judge_documents(documents: DataFrame, least: int = 100) -> DataFrame:
    """``documents`` with their measures, ``base_failed`` and ``kept``.

    A document fails outright with fewer than 50 words, or when over half of its
    words lie in three-word sequences that it repeats. The others are kept unless
    their words are unusually long or short, or they have unusually many symbols,
    repeated lines or repeated words, compared with the documents of their language
    and source (see ``cutoffs``). Null languages and sources are groups of their
    own; null and empty texts fail; repeated rows are judged alike. Other columns pass through, save those named like a
    measure, which are replaced.
    """
    return judge_measured(measured_documents(documents), least)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = measured_documents(read_table(spark, tables_dir, "documents"))
    narrow = measured.select("doc_id", "lang", "source", *NAMES, "base_failed")
    return judge_measured(narrow).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
