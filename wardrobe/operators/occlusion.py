"""Score images with each of their patches blanked, without scoring them anew.

Blanking a patch takes the patch's share out of every hidden unit's sum. All 49
variants of an image thus cost two forward passes, not 49: one for the shares of all
patches, whose pixels add up to the image, and the rest in the small output layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardrobe.functions.pixels import HEIGHT, MAX_PIXEL, NUM_PIXELS
from wardrobe.operators.forward import features_matrix
from wardrobe.operators.model import DenseModel
from wardrobe.session import ship_package

ROWS_TOGETHER = 256
PATCH_SUMS = "patch int, n bigint, loss double, correct bigint, changed bigint"


def by_patch(vectors: np.ndarray, patch: int) -> np.ndarray:
    """(patches, rows, pixels of a patch) from rows of row-major pixels."""
    side = HEIGHT // patch
    grid = vectors.reshape(-1, side, patch, side, patch)
    return grid.transpose(1, 3, 0, 2, 4).reshape(side * side, len(vectors), patch * patch)


def _probabilities(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Softmax over the last axis, and the logarithm of its denominator."""
    top = logits.max(axis=-1, keepdims=True)
    powers = np.exp(logits - top)
    total = powers.sum(axis=-1, keepdims=True)
    return powers / total, (top + np.log(total))[..., 0]


def occluded_sums(spark: SparkSession, images: DataFrame, model: DenseModel, patch: int) -> DataFrame:
    """Partial sums for each patch of ``images`` (label, pixels): a row for each task and patch."""
    if HEIGHT % patch:
        raise ValueError(f"patches of {patch} pixels do not fill {HEIGHT}")
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = by_patch(model.w1, patch).transpose(0, 2, 1)
        n, sums = 0, np.zeros((3, len(weights)))
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            pixels = features_matrix(batch.column("pixels"), NUM_PIXELS, float(MAX_PIXEL))
            for low in range(0, len(labels), ROWS_TOGETHER):
                x, y = pixels[low : low + ROWS_TOGETHER], labels[low : low + ROWS_TOGETHER]
                rows = np.arange(len(x))
                whole = x @ model.w1.T + model.b1
                before = _probabilities(np.maximum(whole, 0.0) @ model.w2.T + model.b2)[0].argmax(axis=1)
                hidden = np.maximum(whole - by_patch(x, patch) @ weights, 0.0)
                logits = hidden @ model.w2.T + model.b2
                probabilities, total = _probabilities(logits)
                after = probabilities.argmax(axis=2)
                sums += [(total - logits[:, rows, y]).sum(axis=1), (after == y).sum(axis=1), (after != before).sum(axis=1)]
                n += len(x)
        loss, correct, changed = sums
        columns = (np.arange(len(weights), dtype=np.int32), np.full(len(weights), n), loss, correct.astype(np.int64), changed.astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["patch", "n", "loss", "correct", "changed"])

    return images.select("label", "pixels").mapInArrow(run, PATCH_SUMS)
