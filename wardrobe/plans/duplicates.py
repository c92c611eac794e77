"""Exact duplicates among valid images, and leaks between the splits.

Images are grouped by their flattened pixel grid. The training side of the
leak check is reduced to one row per grid before the join, so a common grid
(blank frames) never multiplies into all test x train pairs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators.forward import features_matrix
from wardrobe.plans.common import curated
from wardrobe.session import fresh_work_dir, ship_package


def _fingerprinted(valid: DataFrame) -> DataFrame:
    return valid.select(
        "image_id", "label", "split", F.flatten("image").alias("grid")
    ).select("*", F.xxhash64("grid").alias("fp1"), F.xxhash64(F.lit(7), "grid").alias("fp2"))


def _candidates(images: DataFrame, shared: DataFrame) -> DataFrame:
    """Images (with pixels) whose fingerprint is in ``shared``.

    Fingerprints are grouped on narrow rows; pixels are then fetched only for
    candidate ids with a semi-join on image_id, which is co-partitioned with
    the curation output, so the bulk of the pixels is never shuffled.
    """
    ids = images.select("fp1", "fp2", "image_id").join(shared, ["fp1", "fp2"], "left_semi").select("image_id")
    return images.join(ids, "image_id", "left_semi")


def exact_duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = _fingerprinted(curated(spark, tables_dir, ["image"]))
    shared = (
        images.groupBy("fp1", "fp2").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2).select("fp1", "fp2")
    )
    groups = _candidates(images, shared).groupBy("grid").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.min("image_id").alias("first_image_id"),
        F.sort_array(F.collect_list("image_id")).alias("image_ids"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.sort_array(F.collect_set("split")).alias("splits"),
    )
    return groups.where(F.col("n_ids") >= 2).select(
        "first_image_id",
        "image_ids",
        "n_ids",
        "labels",
        "splits",
        (F.size("labels") > 1).alias("conflicting"),
    )


def train_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = _fingerprinted(curated(spark, tables_dir, ["image"]))
    shared = (
        images.groupBy("fp1", "fp2")
        .agg(F.countDistinct("split").alias("k"))
        .where(F.col("k") == 2)
        .select("fp1", "fp2")
    )
    cand = _candidates(images, shared)
    train = (
        cand.where(F.col("split") == "train")
        .groupBy("grid")
        .agg(
            F.sort_array(F.collect_list("image_id")).alias("train_image_ids"),
            F.collect_set("label").alias("train_labels"),
        )
    )
    test = cand.where(F.col("split") == "test").select(
        F.col("image_id").alias("test_image_id"), "label", "grid"
    )
    same = (F.size("train_labels") == 1) & (F.get(F.col("train_labels"), 0) == F.col("label"))
    return test.join(train, "grid").select("test_image_id", "label", "train_image_ids", same.alias("same_label"))


MAX_PIXEL_DIFF = 3
SIDE = 28
CELL = 64  # pixel values that share a cell of a key
SITES = [SIDE * (2 + 4 * row) + 2 + 4 * col for row in range(7) for col in range(7)]
# Each site has its own cell borders, away from black and white, so an even area lies near few of them.
BORDERS = 8 + np.arange(len(SITES)) * 37 % len(SITES)
WEIGHTS = np.random.default_rng(0).integers(1, 2**62, len(SITES))
PROBES = [SIDE * row + col for row in (6, 11, 16, 21) for col in (8, 12, 15, 19)]


def _cell_keys(max_diff: int):
    """Arrow UDF from the pixels at ``SITES`` to the key of their cells, then the
    keys of all other cells that pixels at most ``max_diff`` away can lie in."""

    @F.arrow_udf("array<long>")
    def keys(pixels: pa.Array) -> pa.Array:
        x = features_matrix(pixels, len(SITES)).astype(np.int64)
        own, low, high = (
            (values + BORDERS) // CELL for values in (x, np.maximum(x - max_diff, 0), np.minimum(x + max_diff, 255))
        )
        step = (low + high - 2 * own) * WEIGHTS  # to the key with the site's other cell, if it has two
        image, key = np.arange(len(x)), (own * WEIGHTS).sum(axis=1)
        for site in range(len(SITES)):
            more = np.flatnonzero(step[image, site])
            key = np.concatenate([key, key[more] + step[image[more], site]])
            image = np.concatenate([image, image[more]])
        ends = np.cumsum(np.bincount(image, minlength=len(x)))
        return pa.ListArray.from_arrays(
            pa.array(np.r_[0, ends].astype(np.int32)), pa.array(key[np.argsort(image, kind="stable")])
        )

    return keys


def near_duplicate_pairs(valid: DataFrame, max_diff: int = MAX_PIXEL_DIFF) -> DataFrame:
    """Pairs of image ids whose pixels differ by at most ``max_diff`` at every
    position and differ somewhere. No such pair is missed.

    The pixels at 49 sites, cut into coarse cells, make the key of an image. One
    image of a pair is looked up by its own key, the other one is listed under the
    keys of all cells that its partner may lie in. Sixteen more pixels rule out
    nearly all other images with the same key.

    Up to there only keys and a few pixels move, once for each distinct grid. Whole
    images are fetched for the remaining candidates, which are compared exactly,
    and grids are expanded back to their image ids.
    """
    if not 0 < 2 * max_diff < CELL:
        raise ValueError(f"max_diff must be positive and less than {CELL // 2}")
    spark = valid.sparkSession
    ship_package(spark)
    folder = fresh_work_dir(spark, "near_duplicates")
    grid = F.flatten("image").alias("grid")

    def pixel(site: int) -> Column:
        return F.get("grid", F.lit(site))

    valid.select("image_id", "label", grid).select(
        "image_id",
        "label",
        F.xxhash64("grid").alias("fp1"),  # a 128-bit fingerprint names each distinct grid
        F.xxhash64(F.lit(7), "grid").alias("fp2"),
        _cell_keys(max_diff)(F.array(*map(pixel, SITES))).alias("keys"),
        *[pixel(site).alias(f"p{site}") for site in PROBES],
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    probes = [f"p{site}" for site in PROBES]
    grids = sketches.groupBy("fp1", "fp2").agg(
        F.min("image_id").alias("id"), *[F.first(c).alias(c) for c in ("keys", *probes)]
    )
    a = grids.select(F.get("keys", F.lit(0)).alias("key"), "fp1", "fp2", "id", *probes).alias("a")
    b = grids.select(F.explode("keys").alias("key"), "fp1", "fp2", "id", *probes).alias("b")
    close = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= max_diff for c in probes]
    a.join(b, reduce(and_, close, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")))).select(
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("id", "fp1", "fp2")]
    ).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    wanted = candidates.select(F.explode(F.array("a_id", "b_id")).alias("image_id")).distinct()
    images = valid.join(wanted, "image_id", "left_semi").select("image_id", grid)
    diffs = F.zip_with("grid_a", "grid_b", lambda x, y: F.abs(x - y))
    verified = (
        candidates.join(images.select(F.col("image_id").alias("a_id"), F.col("grid").alias("grid_a")), "a_id")
        .join(images.select(F.col("image_id").alias("b_id"), F.col("grid").alias("grid_b")), "b_id")
        .select("a_fp1", "a_fp2", "b_fp1", "b_fp2", F.array_max(diffs).alias("max_diff"),
                F.size(F.filter(diffs, lambda d: d > 0)).alias("n_diff"))
        .where((F.col("max_diff") <= max_diff) & (F.col("max_diff") > 0))
    )
    ia, ib = (
        sketches.select(F.col("fp1").alias(f"{side}_fp1"), F.col("fp2").alias(f"{side}_fp2"),
                        F.col("image_id").alias(f"{side}_id"), F.col("label").alias(f"{side}_label"))
        for side in "ab"
    )
    pairs = verified.join(ia, ["a_fp1", "a_fp2"]).join(ib, ["b_fp1", "b_fp2"])
    return pairs.select(
        F.least("a_id", "b_id").alias("image_id_a"),
        F.greatest("a_id", "b_id").alias("image_id_b"),
        F.col("n_diff").cast("int").alias("n_diff"),
        F.col("max_diff").cast("int").alias("max_diff"),
        (F.col("a_label") == F.col("b_label")).alias("same_label"),
    )


def near_duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_pairs(curated(spark, tables_dir, ["image"]))
