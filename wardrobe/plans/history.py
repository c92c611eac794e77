"""Which version of each image was in the curated data at what time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.functions.pixels import normalised_split
from wardrobe.operators.curate import with_problem
from wardrobe.plans.common import raw_images
from wardrobe.session import fresh_work_dir

VERSION = ["image_id", "ingested_at"]


def image_history(raw: DataFrame) -> DataFrame:
    """One row for each valid version of an image, from its ingestion to that of the next version.

    An invalid version ends the one before it. Periods come from ids and times
    alone; pixels are moved once, and those of invalid versions never. Rows equal in
    ``image_id`` and ``ingested_at`` are copies.
    """
    following = F.lead("ingested_at").over(Window.partitionBy("image_id").orderBy("ingested_at"))
    periods = raw.select(*VERSION).distinct().withColumn("valid_to", following)
    payload = F.struct(normalised_split("split").alias("split"), "label", "image", "source", "captured_at")
    valid = with_problem(raw).where("reason IS NULL").groupBy(*VERSION).agg(F.first(payload).alias("version"))
    return valid.join(periods, VERSION).select("image_id", F.col("ingested_at").alias("valid_from"), "valid_to", "version.*")


def curated_image_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all images, overwriting, and return it as read back."""
    path = f"{out_dir or fresh_work_dir(spark, 'curated_image_history')}/image_history"
    history = image_history(raw_images(spark, tables_dir))
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)
