"""Images that do not look like their class, found without a trained model.

The usual looks of a class are its mean image and the directions in which its
training images differ most. What they cannot reproduce of an image is its error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.functions.pixels import MAX_PIXEL, NUM_PIXELS, flat_pixels
from wardrobe.operators.forward import features_matrix, matrix_to_list_array
from wardrobe.plans.common import curated
from wardrobe.plans.profile import class_mean_vectors
from wardrobe.session import ensure_checkpoint_dir, ship_package

NO_VARIANCE = 1e-12  # share of a class's variance below which a direction has none


def _deviation_products(spark: SparkSession, train: DataFrame, means: dict[int, np.ndarray]) -> DataFrame:
    """``label, pixel, products``: rows of each label's sum of products of deviations from its mean.

    A task adds up its images first, so what it sends on does not grow with them.
    """
    shared = spark.sparkContext.broadcast(means)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x = features_matrix(batch.column("pixels"), NUM_PIXELS, float(MAX_PIXEL))
            y = batch.column("label").to_numpy(zero_copy_only=False)
            for k in np.unique(y).tolist():
                apart = x[y == k] - shared.value[k]
                sums[k] = sums.get(k, 0.0) + apart.T @ apart
        for k, products in sums.items():
            columns = (np.full(NUM_PIXELS, k, np.int32), np.arange(NUM_PIXELS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), matrix_to_list_array(products)], names=["label", "pixel", "products"]
            )

    parts = train.select("label", flat_pixels("image").alias("pixels"))
    parts = parts.mapInArrow(run, "label int, pixel int, products array<double>")
    total = Summarizer.sum(array_to_vector("products"))
    return parts.groupBy("label", "pixel").agg(vector_to_array(total).alias("products"))


def usual_looks(spark: SparkSession, train: DataFrame, components: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Mean and first principal directions (as columns) for each label of ``train`` (label, image).

    Labels with fewer than ``components`` + 2 images, which would be reproduced
    without error, are left out. The driver gets one matrix for each label.
    """
    sizes = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}  # at most ten
    enough = [k for k, n in sizes.items() if n >= components + 2]
    train = train.where(F.col("label").isin(enough))
    means = {r["label"]: np.array(r["mean_image"]) for r in class_mean_vectors(train).collect()}
    rows = _deviation_products(spark, train, means).toArrow().sort_by([("label", "ascending"), ("pixel", "ascending")])
    looks = {}
    for label in sorted(enough):
        products = rows.filter(pc.field("label") == label)["products"].combine_chunks()
        variance, directions = np.linalg.eigh(products.flatten().to_numpy().reshape(NUM_PIXELS, NUM_PIXELS))
        varied = variance[-components:] > NO_VARIANCE * max(variance.sum(), 1.0)
        looks[label] = means[label], directions[:, -components:][:, varied]
    return looks


def outlier_images(spark: SparkSession, tables_dir: str, components: int = 10) -> DataFrame:
    """How far each valid image is from the usual looks of its label, and from what is normal for it."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    valid = curated(spark, tables_dir, ["image"]).select("image_id", "split", "label", "image").checkpoint()
    train = valid.where("split = 'train'")
    shared = spark.sparkContext.broadcast(usual_looks(spark, train, components))

    @F.arrow_udf("double")
    def error(label: pa.Array, pixels: pa.Array) -> pa.Array:
        x, y = features_matrix(pixels, NUM_PIXELS, float(MAX_PIXEL)), label.to_numpy(zero_copy_only=False)
        out, known = np.zeros(len(y)), np.zeros(len(y), bool)
        for k, (mean, directions) in shared.value.items():
            rows = y == k
            apart = x[rows] - mean
            out[rows] = np.linalg.norm(apart - apart @ directions @ directions.T, axis=1)
            known |= rows
        return pa.array(out, mask=~known)

    rated = valid.select("image_id", "split", "label", error("label", flat_pixels("image")).alias("error")).checkpoint()
    usual = rated.where("split = 'train'").groupBy("label").agg(F.avg("error").alias("usual"))
    return rated.join(F.broadcast(usual), "label", "left").select(
        "image_id", "split", "label", "error", F.try_divide("error", "usual").alias("ratio")
    )
