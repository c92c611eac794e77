"""Distances between scaled 784-value features: nearest class means and nearest training images.

The nearest-centroid classifier compares each held-out image with at most
ten class means. The centroids are computed by Spark (a partial aggregate
per class and pixel) and are bounded by the class count, so they are
collected once and broadcast into an Arrow UDF that scores image batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardrobe.functions.classes import NUM_CLASSES
from wardrobe.functions.pixels import MAX_PIXEL, NUM_PIXELS, flat_pixels
from wardrobe.operators import curate as cur
from wardrobe.operators.forward import features_matrix
from wardrobe.operators.nearest import nearest_neighbours
from wardrobe.plans.common import curated
from wardrobe.plans.profile import class_mean_vectors
from wardrobe.session import ship_package

NEAREST = T.StructType([T.StructField("prediction", T.IntegerType()), T.StructField("distance", T.DoubleType())])


def nearest_centroid(spark: SparkSession, images: DataFrame, centroids: DataFrame) -> DataFrame:
    """Adds (prediction, distance) of the nearest centroid; lowest label on ties."""
    rows = centroids.select("label", "mean_image").orderBy("label").collect()
    if len(rows) > NUM_CLASSES:
        raise ValueError("more centroids than classes")
    labels = np.array([r["label"] for r in rows], dtype=np.int32)
    means = np.array([r["mean_image"] for r in rows], dtype=np.float64).reshape(len(rows), NUM_PIXELS)
    ship_package(spark)
    bc = spark.sparkContext.broadcast((labels, means))

    @F.arrow_udf(NEAREST)
    def nearest(pixels: pa.Array) -> pa.Array:
        lab, cen = bc.value
        x = features_matrix(pixels, NUM_PIXELS, float(MAX_PIXEL))
        if len(lab) == 0:
            return pa.StructArray.from_arrays(
                [pa.nulls(len(x), pa.int32()), pa.nulls(len(x), pa.float64())], ["prediction", "distance"]
            )
        d2 = np.stack([((x - c) ** 2).sum(axis=1) for c in cen], axis=1)
        best = d2.argmin(axis=1)
        dist = np.sqrt(d2[np.arange(len(x)), best])
        return pa.StructArray.from_arrays(
            [pa.array(lab[best], type=pa.int32()), pa.array(dist, type=pa.float64())], ["prediction", "distance"]
        )

    return images.withColumn("_nearest", nearest(flat_pixels("image"))).select(
        "*", F.col("_nearest.prediction").alias("prediction"), F.col("_nearest.distance").alias("distance")
    ).drop("_nearest")


def nearest_centroid_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = curated(spark, tables_dir, ["image"])
    centroids = class_mean_vectors(cur.select_split(valid, "train"))
    holdout = cur.select_split(valid, "test")
    return nearest_centroid(spark, holdout, centroids).select("image_id", "label", "prediction", "distance")


def nearest_training_images(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` training images closest to each held-out image, for error analysis and leak checks."""
    valid = curated(spark, tables_dir, ["image"]).select(
        F.col("image_id").alias("id"), "split", flat_pixels("image").alias("vector")
    )
    found = nearest_neighbours(cur.select_split(valid, "test"), cur.select_split(valid, "train"), k)
    labels = curated(spark, tables_dir, []).select(F.col("image_id").alias("neighbour_id"), F.col("label").alias("neighbour_label"))
    return found.join(labels, "neighbour_id").select(
        F.col("query_id").alias("image_id"), "rank", "neighbour_id", "neighbour_label",
        (F.col("distance") / MAX_PIXEL).alias("distance"),
    )
