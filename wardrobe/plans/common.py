"""Shared inputs of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators.curate import checked_latest, curate, curated_valid
from wardrobe.sources.tables import read_garment_images


def raw_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_garment_images(spark, tables_dir)


def checked_versions(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest version per image with its validation ``reason`` (null = valid)."""
    return checked_latest(raw_images(spark, tables_dir), columns)


def curated(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The valid curated images of the folder's raw image table.

    ``columns`` limits what is carried through the shuffle; split and label
    are always present.
    """
    return curated_valid(raw_images(spark, tables_dir), columns)


def curated_images_of(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    """Curated images, with pixels, of the few ``image_id`` values that a call names."""
    versions = raw_images(spark, tables_dir).join(F.broadcast(ids.select("image_id")), "image_id", "left_semi")
    return curated_valid(versions, ["image"])


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate(raw_images(spark, tables_dir), ["source"])[1]
