"""Forward pass of a dense model as Arrow-batched UDFs.

About 100,000 multiply-adds per image are far too many for interpreted array
lambdas, so the matrix products run in NumPy over Arrow batches. The model is
a broadcast of fixed size; images stream through in batches, so memory per
task does not grow with the data. Softmax, argmax and confidence stay as JVM
expressions over the returned logits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardrobe.operators.model import INPUTS, DenseModel
from wardrobe.session import ship_package

DOUBLE_ARRAY = T.ArrayType(T.DoubleType())


def features_matrix(features: pa.Array, width: int = INPUTS, scale: float | None = None) -> np.ndarray:
    """(rows, width) float64 matrix from an Arrow list column, checked.

    Null rows, rows of the wrong length, null values and non-finite values
    are errors: a model must never score malformed input.
    """
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    n = len(features)
    if n == 0:
        return np.zeros((0, width))
    if features.null_count:
        raise ValueError("null feature vector")
    lengths = pc.list_value_length(features).to_numpy(zero_copy_only=False)
    if not np.all(lengths == width):
        raise ValueError(f"feature vector of length other than {width}")
    values = features.flatten()
    if values.null_count:
        raise ValueError("null value in a feature vector")
    x = values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(n, width)
    if scale is not None:
        x = x / scale
    if not np.isfinite(x).all():
        raise ValueError("non-finite value in a feature vector")
    return x


def matrix_to_list_array(m: np.ndarray) -> pa.Array:
    """Arrow list<double> column from a (rows, k) matrix."""
    n, k = m.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32)[: n + 1])
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(m).ravel(), type=pa.float64()))


def _model_udf(spark: SparkSession, model: DenseModel, layer: str, scale: float | None):
    ship_package(spark)
    bc = spark.sparkContext.broadcast((model.w1, model.b1, model.w2, model.b2))

    @F.arrow_udf(DOUBLE_ARRAY)
    def run(features: pa.Array) -> pa.Array:
        w1, b1, w2, b2 = bc.value
        x = features_matrix(features, w1.shape[1], scale)
        h = np.maximum(x @ w1.T + b1, 0.0)
        return matrix_to_list_array(h if layer == "hidden" else h @ w2.T + b2)

    return run


def logits(spark: SparkSession, model: DenseModel, features: Column | str, scale: float | None = None) -> Column:
    """Logits of the model for a 784-value feature column.

    With ``scale`` the features are raw pixels divided by it inside the batch,
    which sends 2-byte pixels through Arrow instead of 8-byte doubles.
    """
    col = F.col(features) if isinstance(features, str) else features
    return _model_udf(spark, model, "logits", scale)(col)


def hidden(spark: SparkSession, model: DenseModel, features: Column | str, scale: float | None = None) -> Column:
    """The 128 ReLU hidden activations for a 784-value feature column."""
    col = F.col(features) if isinstance(features, str) else features
    return _model_udf(spark, model, "hidden", scale)(col)
