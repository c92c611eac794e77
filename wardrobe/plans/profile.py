"""Dataset profiles: counts, shapes, ranges, distributions and duplicates.

All of them are aggregations over the curated images; per-pixel statistics
explode images into (position, value) rows that a map-side partial aggregate
reduces to at most 784 or 256 groups per split before any shuffle.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.functions.classes import class_dictionary as _class_dictionary
from wardrobe.functions.classes import class_name
from wardrobe.functions.pixels import (
    MAX_PIXEL,
    brightness,
    flat_pixels,
    ink_share,
    scale_image,
)
from wardrobe.functions.times import utc_month
from wardrobe.operators import curate as cur
from wardrobe.plans.common import checked_versions, curated, curated_images_of, quarantine, raw_images

HOUR_MICROS = 3_600_000_000
LATE_HOURS = 24


def _lag_hours() -> F.Column:
    return (F.unix_micros("ingested_at") - F.unix_micros("captured_at")).cast("double") / HOUR_MICROS


def class_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten class names by label; the same whatever the images hold."""
    return _class_dictionary(spark)


def quarantine_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest versions that fail validation, with the first failed rule."""
    return quarantine(spark, tables_dir)


def select_split(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Valid curated images of one split (unscaled)."""
    return cur.select_split(curated(spark, tables_dir, ["image"]), split).select("image_id", "label", "image")


def zip_class_labels(spark: SparkSession, tables_dir: str, k: int = 10, labels: str = "train") -> DataFrame:
    """Class name i beside the i-th label, stopping at the shorter list.

    ``labels="train"`` pairs names with the labels of the first training
    images by image_id; ``labels="distinct"`` pairs them with the sorted
    distinct training labels, which lists the dictionary itself.
    """
    train = cur.select_split(curated(spark, tables_dir, []), "train")
    if labels == "distinct":
        ordered = train.select(F.col("label").alias("image_id"), "label").distinct()
    else:
        ordered = train.select("image_id", "label")
    first = ordered.orderBy("image_id").limit(k)
    pos = F.row_number().over(Window.orderBy("image_id")) - 1
    return first.select(pos.cast("int").alias("position"), "label").select(
        "position", class_name(F.col("position"), "position").alias("class_name"), "label"
    )


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated(spark, tables_dir, []).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_images"), F.count("label").alias("n_labels")
    )


def image_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes among latest versions, valid or not; null rows count as width 0."""
    img = F.col("image")
    widths = F.transform(img, lambda r: F.when(r.isNull(), F.lit(0)).otherwise(F.size(r)))
    shaped = checked_versions(spark, tables_dir, ["image"]).select(
        F.when(img.isNull(), F.lit(None)).otherwise(F.size(img)).cast("int").alias("height"),
        F.when(img.isNull(), F.lit(None)).otherwise(F.array_min(widths)).cast("int").alias("min_width"),
        F.when(img.isNull(), F.lit(None)).otherwise(F.array_max(widths)).cast("int").alias("max_width"),
    )
    return shaped.groupBy("height", "min_width", "max_width").agg(F.count(F.lit(1)).alias("n"))


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        cur.select_split(curated(spark, tables_dir, []), "train").select("label").distinct().orderBy("label")
    )


def pixel_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    px = flat_pixels("image")
    agg = curated(spark, tables_dir, ["image"]).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.min(F.array_min(px)).cast("int").alias("min_pixel"),
        F.max(F.array_max(px)).cast("int").alias("max_pixel"),
    )
    return agg.select(
        "*",
        (F.col("min_pixel").cast("double") / MAX_PIXEL).alias("min_scaled"),
        (F.col("max_pixel").cast("double") / MAX_PIXEL).alias("max_scaled"),
    )


def preview(spark: SparkSession, tables_dir: str, n: int = 25, columns: int = 5) -> DataFrame:
    """First n training images by image_id, scaled, with their grid cell."""
    ids = cur.select_split(curated(spark, tables_dir, []), "train").select("image_id").orderBy("image_id").limit(n)
    first = curated_images_of(spark, tables_dir, ids)
    pos = (F.row_number().over(Window.orderBy("image_id")) - 1).cast("int")
    return first.withColumn("pos", pos).select(
        "pos",
        (F.col("pos") / F.lit(columns)).cast("int").alias("grid_row"),
        (F.col("pos") % columns).cast("int").alias("grid_col"),
        "image_id",
        "label",
        class_name("label").alias("class_name"),
        scale_image("image").alias("image"),
    )


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = curated(spark, tables_dir, []).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    # At most 2 splits x 10 labels rows reach the window.
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "label", "n", (F.col("n") / total).alias("share"))


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_images(spark, tables_dir)
    late = (_lag_hours() > LATE_HOURS).cast("long")
    raw_stats = raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("image_id").alias("distinct_images"),
        F.sum(late).alias("late_rows"),
    )
    kept = checked_versions(spark, tables_dir, ["source"]).groupBy("source").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_images"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined_images"),
    )
    return raw_stats.join(kept, "source", "left").select(
        "source",
        "raw_rows",
        "distinct_images",
        F.coalesce("valid_images", F.lit(0)).cast("long").alias("valid_images"),
        F.coalesce("quarantined_images", F.lit(0)).cast("long").alias("quarantined_images"),
        F.col("late_rows").cast("long").alias("late_rows"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = raw_images(spark, tables_dir).dropDuplicates(["image_id", "ingested_at"])
    lag = _lag_hours()
    return rows.groupBy(
        "source", utc_month(spark, "captured_at").alias("capture_month")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lag > LATE_HOURS, 1)).alias("n_late"),
        F.max(lag).alias("max_lag_hours"),
    )


def pixel_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    px = curated(spark, tables_dir, ["image"]).select("split", F.explode(flat_pixels("image")).alias("value"))
    return px.groupBy("split", F.col("value").cast("int").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def _pixel_vector() -> F.Column:
    """The 784 raw pixels as an ML vector (a native array cast, no lambda)."""
    return array_to_vector(flat_pixels("image").cast("array<double>"))


def pixel_position_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and position: count, mean and population stddev of v/255.

    One vectorised ``Summarizer`` per split (784-wide buffers, combined
    map-side) instead of exploding every image into 784 rows.
    """
    summary = Summarizer.metrics("mean", "variance", "count")
    agg = curated(spark, tables_dir, ["image"]).groupBy("split").agg(summary.summary(_pixel_vector()).alias("s"))
    stats = agg.select(
        "split",
        F.col("s.count").alias("n"),
        F.posexplode(
            F.arrays_zip(vector_to_array("s.mean").alias("m"), vector_to_array("s.variance").alias("v"))
        ).alias("position", "z"),
    )
    n = F.col("n").cast("double")
    pop_var = F.greatest(F.col("z.v") * (n - 1) / n, F.lit(0.0))
    return stats.select(
        "split",
        F.col("position").cast("int").alias("position"),
        "n",
        (F.col("z.m") / MAX_PIXEL).alias("mean"),
        (F.sqrt(pop_var) / MAX_PIXEL).alias("stddev"),
    )


def class_mean_vectors(train: DataFrame) -> DataFrame:
    """(label, n, mean_image): per-class mean of the scaled 784-value vector,
    from a vectorised ``Summarizer`` per label."""
    summary = Summarizer.metrics("mean", "count")
    agg = train.groupBy("label").agg(summary.summary(_pixel_vector()).alias("s"))
    return agg.select(
        "label",
        F.col("s.count").alias("n"),
        F.transform(vector_to_array("s.mean"), lambda v: v / MAX_PIXEL).alias("mean_image"),
    )


def class_mean_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_mean_vectors(cur.select_split(curated(spark, tables_dir, ["image"]), "train"))


def class_intensity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_image = curated(spark, tables_dir, ["image"]).select(
        "split", "label", brightness("image").alias("b"), ink_share("image").alias("ink")
    )
    return per_image.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("b").alias("mean_brightness"),
        F.avg("ink").alias("mean_ink"),
        F.min("b").alias("min_brightness"),
        F.max("b").alias("max_brightness"),
    )


def invalid_image_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(spark, tables_dir).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))


def blank_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    px = flat_pixels("image")
    return curated(spark, tables_dir, ["image", "source"]).where(F.array_min(px) == F.array_max(px)).select(
        "image_id", "split", "label", "source", F.array_min(px).cast("int").alias("value")
    )


def label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images whose label differs between versions (null is its own value).

    Constant-size state per image (min, max, null count) rather than a list
    of its versions, so an image with very many versions stays cheap.
    """
    versions = raw_images(spark, tables_dir).dropDuplicates(["image_id", "ingested_at"])
    g = versions.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count("label").alias("n_labelled"),
        F.min("label").alias("lo"),
        F.max("label").alias("hi"),
        F.min_by("label", "ingested_at").alias("first_label"),
        F.max_by("label", "ingested_at").alias("latest_label"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("latest_ingested_at"),
    )
    mixed_null = (F.col("n_labelled") > 0) & (F.col("n_labelled") < F.col("n_versions"))
    differs = mixed_null | (F.col("lo") != F.col("hi"))
    return g.where((F.col("n_versions") > 1) & differs).select(
        "image_id", "n_versions", "first_label", "latest_label", "first_ingested_at", "latest_ingested_at"
    )


def approx_distinct_images(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pixel grids per split."""
    grid = F.xxhash64(flat_pixels("image"))
    return curated(spark, tables_dir, ["image"]).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.approx_count_distinct(grid, rsd=rsd).alias("approx_distinct"),
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_brightness_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style percentile_approx of per-image brightness."""
    per_image = curated(spark, tables_dir, ["image"]).select("split", brightness("image").alias("b"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = per_image.groupBy("split").agg(F.percentile_approx("b", qs, accuracy).alias("values"))
    return agg.select(
        "split", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z")
    ).select("split", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def scale_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid images with every pixel divided by the constant 255."""
    return curated(spark, tables_dir, ["image"]).select("image_id", "split", "label", scale_image("image").alias("image"))


def flatten_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-major 784-value scaled feature vector of each valid image."""
    from wardrobe.functions.pixels import flat_scaled

    return curated(spark, tables_dir, ["image"]).select("image_id", "label", flat_scaled("image").alias("features"))


def split_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: its share of the training split and of the test split and
    the gap between them, to spot a holdout that does not mirror training."""
    counts = curated(spark, tables_dir, []).groupBy("label").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
    )
    # At most ten label rows reach the windows.
    whole = Window.partitionBy(F.lit(1))
    train_share = F.col("n_train") / F.sum("n_train").over(whole)
    test_share = F.col("n_test") / F.sum("n_test").over(whole)
    return counts.select(
        "label", "n_train", "n_test", train_share.alias("train_share"), test_share.alias("test_share")
    ).withColumn("share_gap", F.col("test_share") - F.col("train_share"))
