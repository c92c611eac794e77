"""Streaming scoring: one current prediction per image, and a running
per-source accuracy on held-out images, both restartable.

Each micro-batch keeps its latest version per image, validates it, scores
the valid ones with the broadcast model and upserts (image_id, ingested_at,
valid, prediction, ...) into a merge-on-read store. A later invalid version
wins like any other and so retracts the image's prediction; a later valid
version replaces its contribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardrobe.functions.classes import class_name
from wardrobe.operators import curate as cur
from wardrobe.operators.model import DenseModel, load_model
from wardrobe.plans.evaluation import score_images
from wardrobe.session import fresh_work_dir
from wardrobe.sources.tables import read_model_weights
from wardrobe.streaming.source import image_stream, run_available, table_files_per_batch
from wardrobe.streaming.store import UpsertStore

SCORED = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("predicted_name", T.StringType()),
    ]
)


def score_batch(spark: SparkSession, batch: DataFrame, model: DenseModel) -> DataFrame:
    """Latest version per image of a batch, validated, valid ones scored."""
    checked = cur.with_problem(cur.latest_versions(batch))
    valid = cur.valid_images(checked)
    scored = score_images(spark, valid, model).select(
        "image_id",
        "ingested_at",
        F.lit(True).alias("valid"),
        "split",
        "label",
        "source",
        "prediction",
        "confidence",
        class_name("prediction", "prediction").alias("predicted_name"),
    )
    invalid = checked.where(F.col("reason").isNotNull()).select(
        "image_id",
        "ingested_at",
        F.lit(False).alias("valid"),
        F.lit(None).cast("string").alias("split"),
        F.lit(None).cast("int").alias("label"),
        "source",
        F.lit(None).cast("int").alias("prediction"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("string").alias("predicted_name"),
    )
    return scored.unionByName(invalid)


def score_stream(spark: SparkSession, landing: str, root: str, model: DenseModel,
                 files_per_batch: int | None = None) -> UpsertStore:
    store = UpsertStore(spark, f"{root}/scores", "image_id", "ingested_at", SCORED)
    stream = image_stream(spark, landing, files_per_batch=files_per_batch)
    run_available(
        stream.writeStream.foreachBatch(
            lambda df, batch_id: store.apply(score_batch(spark, df, model), batch_id)
        ).option("checkpointLocation", f"{root}/checkpoint")
    )
    return store


def current_predictions(store: UpsertStore) -> DataFrame:
    return store.current().where("valid").select(
        "image_id", "split", "label", "prediction", "confidence", "predicted_name", "ingested_at"
    )


def stream_score_images(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    model = load_model(read_model_weights(spark, tables_dir), model_id)
    root = fresh_work_dir(spark, "stream_score_images")
    files = table_files_per_batch(spark, tables_dir)
    score_stream(spark, tables_dir, root, model, files_per_batch=files)
    store = score_stream(spark, tables_dir, root, model, files_per_batch=files)  # restart
    return current_predictions(store)


def running_accuracy(store: UpsertStore) -> DataFrame:
    held_out = store.current().where(F.col("valid") & (F.col("split") == "test"))
    return held_out.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"),
    )


def stream_running_accuracy(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    model = load_model(read_model_weights(spark, tables_dir), model_id)
    root = fresh_work_dir(spark, "stream_running_accuracy")
    files = table_files_per_batch(spark, tables_dir)
    score_stream(spark, tables_dir, root, model, files_per_batch=files)
    store = score_stream(spark, tables_dir, root, model, files_per_batch=files)  # restart
    return running_accuracy(store)
