"""Readers of the raw input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardrobe import schemas
from wardrobe.session import table_path


def read_garment_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw garment images as delivered: repeats, versions and dirt included."""
    return spark.read.schema(schemas.GARMENT_IMAGES).parquet(
        table_path(tables_dir, "garment_images")
    )


def read_model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved models, one row per unit (repeats possible)."""
    return spark.read.schema(schemas.MODEL_WEIGHTS).parquet(
        table_path(tables_dir, "model_weights")
    )


def read_prediction_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested prediction runs (retries repeat a row exactly)."""
    return spark.read.schema(schemas.PREDICTION_RUNS).parquet(
        table_path(tables_dir, "prediction_runs")
    )
