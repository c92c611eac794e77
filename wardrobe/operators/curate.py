"""Curation of raw garment images: latest version per image, then validation.

Raw rows repeat (re-ingested files) and an image can have several versions.
The curated row of an image is its version with the greatest ``ingested_at``;
it is either valid (kept) or quarantined with the first rule it fails.

The latest version is chosen with ``max_by`` in a hash-partitioned aggregate,
which combines map-side: an image with very many copies is reduced before the
shuffle instead of landing whole in one task, as a window would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardrobe.functions.pixels import image_problem, normalised_split
from wardrobe.schemas import CURATED_COLUMNS, GARMENT_IMAGES

RAW_VERSION_COLUMNS = ["split", "label", "image", "source", "file_name", "captured_at", "ingested_at"]
CURATED_PAYLOAD = ["split", "label", "image", "source", "captured_at", "ingested_at"]


def latest_versions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per image_id: the version with the greatest ingested_at.

    Only ``columns`` travel through the shuffle (Catalyst cannot prune
    fields inside the aggregated struct). Rows equal in (image_id,
    ingested_at) are copies, so any of them may win.
    """
    cols = [c for c in (columns or RAW_VERSION_COLUMNS) if c in raw.columns]
    return (
        raw.groupBy("image_id")
        .agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_v"))
        .select("image_id", *[F.col(f"_v.{c}").alias(c) for c in cols])
    )


def with_problem(curated: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failed validation rule, null when valid."""
    return curated.withColumn("reason", image_problem("split", "label", "image"))


def checked_latest(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version per image with its ``reason``, validated before the
    shuffle so that queries not needing pixels never move them."""
    cols = list(CURATED_PAYLOAD if columns is None else columns)
    for needed in ("split", "label"):
        if needed not in cols:
            cols.append(needed)
    return latest_versions(with_problem(raw), cols + ["reason"])


def valid_images(checked: DataFrame) -> DataFrame:
    """Valid curated rows with the split normalised, in the curated layout
    (restricted to the columns present)."""
    cols = [
        normalised_split("split").alias("split") if c == "split" else F.col(c)
        for c in ["image_id", *CURATED_PAYLOAD]
        if c in checked.columns
    ]
    return checked.where(F.col("reason").isNull()).select(*cols)


def quarantined_images(checked: DataFrame) -> DataFrame:
    """Invalid curated rows with their raw split and label and the reason."""
    return checked.where(F.col("reason").isNotNull()).select("image_id", "source", "split", "label", "reason")


def curate(raw: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) from raw rows, computed in one plan."""
    checked = checked_latest(raw, columns)
    return valid_images(checked), quarantined_images(checked)


def curated_valid(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The valid curated images of a raw table."""
    return valid_images(checked_latest(raw, columns))


def select_split(curated: DataFrame, split: str) -> DataFrame:
    """Rows of one given split; names compare trimmed and lower-cased."""
    return curated.where(F.col("split") == F.lit(split.strip().lower()))


def write_curated(valid: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    """Overwrite the curated table (partitioned by split) and the quarantine."""
    curated_path = f"{out_dir}/curated_images"
    quarantine_path = f"{out_dir}/quarantined_images"
    valid.write.mode("overwrite").partitionBy("split").parquet(curated_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return curated_path, quarantine_path


def read_curated(spark, curated_path: str) -> DataFrame:
    """Read a curated table back in the curated column order."""
    return spark.read.schema(GARMENT_IMAGES).parquet(curated_path).select(*CURATED_COLUMNS)
