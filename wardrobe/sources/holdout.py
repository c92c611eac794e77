"""The held-out test set: scaled once, positioned densely, written as Parquet.

Later jobs read it back by path and never rescale it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardrobe import schemas
from wardrobe.functions.pixels import scale_image
from wardrobe.operators.curate import select_split
from wardrobe.operators.positions import dense_positions
from wardrobe.session import ensure_checkpoint_dir


def build_holdout(spark: SparkSession, curated: DataFrame) -> DataFrame:
    """(row_idx, image_id, label, image scaled by 1/255) of the test split."""
    ensure_checkpoint_dir(spark)
    # Checkpointed once: positions and the final join both read these rows,
    # so curation is not recomputed for each of them.
    test = select_split(curated, "test").select("image_id", "label", "image").checkpoint(eager=True)
    positions = dense_positions(spark, test, "image_id")
    return test.join(positions, "image_id").select(
        "row_idx", "image_id", "label", scale_image("image").alias("image")
    )


def write_holdout(holdout: DataFrame, path: str) -> str:
    """Write (overwriting) the holdout table."""
    holdout.write.mode("overwrite").parquet(path)
    return path


def read_holdout(spark: SparkSession, path: str) -> DataFrame:
    """Read a written holdout table with its declared schema."""
    return spark.read.schema(schemas.HOLDOUT).parquet(path)
