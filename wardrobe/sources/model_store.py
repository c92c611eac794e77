"""Saving and loading a model as a folder: a small metadata file plus units.

The units are a Parquet table in the ``model_weights`` layout without the
model id, one row per unit, so a saved model reloads bit for bit.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe import schemas
from wardrobe.operators.model import DenseModel, UnusableModelError, ensure_usable

FORMAT = "wardrobe-dense-v1"


def _units(path: str) -> str:
    return f"{path}/units"


def _metadata(path: str) -> str:
    return f"{path}/metadata"


def save_units(spark: SparkSession, units: DataFrame, path: str, model_id=None) -> str:
    """Save the unit rows of a usable model, replacing any earlier save.

    ``units`` has the saved layout (layer, unit, activation, bias, weights);
    exact repeated rows count once. An unusable model is refused.
    """
    units = units.select(*schemas.SAVED_UNIT.fieldNames())
    ensure_usable(units.dropDuplicates().withColumn("model_id", F.lit(0).cast("long")), 0)
    # Comparing values turns -0.0 into 0.0; a usable model has one row for each of these.
    units.dropDuplicates(["layer", "unit"]).coalesce(1).write.mode("overwrite").parquet(_units(path))
    meta = {"format": FORMAT, "model_id": model_id, "inputs": 784, "hidden": 128, "classes": 10}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(_metadata(path))
    return path


def save_model(spark: SparkSession, model: DenseModel, path: str, model_id=None) -> str:
    """Save driver-held parameters (such as a freshly trained model)."""
    units = spark.createDataFrame(model.to_rows(), schemas.SAVED_UNIT)
    return save_units(spark, units, path, model_id)


def load_units(spark: SparkSession, path: str) -> DataFrame:
    """The saved unit rows, read from the folder alone."""
    meta = json.loads(spark.read.text(_metadata(path)).first()["value"])
    if meta.get("format") != FORMAT:
        raise UnusableModelError(f"unknown model format {meta.get('format')!r} at {path}")
    return spark.read.schema(schemas.SAVED_UNIT).parquet(_units(path))


def load_saved_model(spark: SparkSession, path: str) -> DenseModel:
    """Reload a saved model as driver-held parameters."""
    from wardrobe.operators.model import load_model

    units = load_units(spark, path).withColumn("model_id", F.lit(0).cast("long"))
    return load_model(units, 0)
