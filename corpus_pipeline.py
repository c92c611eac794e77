"""Prepare a corpus for training a language model, one stage after another.

Each stage reads what its predecessor kept. All but the last return documents
with the columns they came with; the last returns an index of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.decontamination import find_leaks
from wardrobe.llm.mixing import mixed_documents
from wardrobe.llm.near_duplicates import one_of_each_class
from wardrobe.llm.quality import judge_documents
from wardrobe.llm.storage import materialise, read_table
from wardrobe.llm.token_files import tokenised_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_documents(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = materialise(find_leaks(docs, read_table(spark, sf_dir, "benchmark")), "leaks")
    leaks = leaks.select(F.col("doc_id").alias("leaked"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(leaks["leaked"]) & (F.hash(docs["text"]) == leaks["text_hash"])
    return docs.join(leaks, same, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or shorten documents so that each source has its share of the words."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and return their index."""
    return tokenised_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each one's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
