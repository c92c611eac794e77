"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrobe.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the least node of its component.

    Returns ``node, label`` for all nodes but the labels themselves. Links are
    moved to ever smaller nodes, in turns over all neighbours and over smaller
    ones, until each component is a star; the rounds needed grow with the
    logarithm of its size. Minima are combined before the shuffle, so a node may
    have any number of links.
    """

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    links = materialise(links.distinct(), "links")
    before, now = None, state(links)
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = materialise(links, "links")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialise(moved.union(least).distinct(), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
