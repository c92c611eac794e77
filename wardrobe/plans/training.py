"""Training jobs: fit, history, the train job, train-then-predict, resuming
a stopped run, sequential versus sharded agreement, and choosing the learning rate."""

from __future__ import annotations

import math
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe import schemas
from wardrobe.operators import curate as cur
from wardrobe.operators.cross_validation import cross_validate
from wardrobe.operators.train import TrainConfig, fit_classifier
from wardrobe.plans.common import curated, raw_images
from wardrobe.plans.evaluation import evaluate_scored
from wardrobe.functions.scoring import argmax, softmax
from wardrobe.operators import forward
from wardrobe.plans.jobs import holdout_table, predict_from_files
from wardrobe.session import fresh_work_dir
from wardrobe.sources import holdout as ho
from wardrobe.sources import model_store, reports

HISTORY_SCHEMA = "epoch int, n bigint, loss double, accuracy double"
IMAGES_PER_SHARD = 100_000


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid curated training images: image_id, label, unscaled image."""
    return cur.select_split(curated(spark, tables_dir, ["image"]), "train").select("image_id", "label", "image")


def training_config(spark: SparkSession, tables_dir: str, seed: int) -> TrainConfig:
    """Settings for all training images of a folder.

    The number of shards follows the number of images, not the cluster: every shard
    stays small enough for one task, and the same table gives the same model anywhere.
    """
    images = raw_images(spark, tables_dir).agg(F.approx_count_distinct("image_id")).first()[0]
    return TrainConfig(seed=seed, shards=max(TrainConfig.shards, math.ceil(images / IMAGES_PER_SHARD)))


def fit(spark: SparkSession, tables_dir: str, seed: int = 0, shards: int | None = None) -> DataFrame:
    """Train and return the weights in the saved-model layout."""
    cfg = TrainConfig(seed=seed, shards=shards) if shards else training_config(spark, tables_dir, seed)
    result = fit_classifier(spark, training_rows(spark, tables_dir), cfg)
    return spark.createDataFrame(result.model.to_rows(), schemas.SAVED_UNIT)


def training_history(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    result = fit_classifier(spark, training_rows(spark, tables_dir), training_config(spark, tables_dir, seed))
    return spark.createDataFrame(result.history, HISTORY_SCHEMA)


def evaluate_model_on(spark: SparkSession, holdout: DataFrame, model) -> DataFrame:
    """(n, loss, accuracy) of a driver-held model on a scaled holdout table."""
    scored = holdout.withColumn("logits", forward.logits(spark, model, F.flatten("image")))
    scored = scored.withColumn("prediction", argmax(softmax("logits")))
    return evaluate_scored(scored, None).select("n", "loss", "accuracy")


def _evaluate_files(spark: SparkSession, model_path: str, holdout_path: str) -> DataFrame:
    model = model_store.load_saved_model(spark, model_path)
    return evaluate_model_on(spark, ho.read_holdout(spark, holdout_path), model)


def run_train_job(spark: SparkSession, tables_dir: str, folder: str, seed: int = 0,
                  cfg: TrainConfig | None = None) -> DataFrame:
    """Train on the valid training images, save model and holdout into
    ``folder``, and evaluate the saved model on the saved holdout."""
    cfg = cfg or training_config(spark, tables_dir, seed)
    result = fit_classifier(spark, training_rows(spark, tables_dir), cfg, state_dir=f"{folder}/state")
    model_store.save_model(spark, result.model, f"{folder}/model")
    holdout_table(spark, tables_dir, f"{folder}/holdout")
    metrics = _evaluate_files(spark, f"{folder}/model", f"{folder}/holdout")
    path = f"{folder}/metrics"
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def train_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return run_train_job(spark, tables_dir, fresh_work_dir(spark, "train_job"), seed)


def train_and_predict(spark: SparkSession, tables_dir: str, image_number=0, seed: int = 0,
                      folder: str | None = None) -> DataFrame:
    """Train, then predict one holdout position from the saved files only,
    and return the result line as read back from the text output."""
    folder = folder or fresh_work_dir(spark, "train_and_predict")
    run_train_job(spark, tables_dir, folder, seed)
    predict_from_files(spark, f"{folder}/model", f"{folder}/holdout", image_number, folder)
    return reports.read_lines(spark, f"{folder}/result_text")


def resume_training(spark: SparkSession, tables_dir: str, seed: int = 0, stop_after: int = 4) -> DataFrame:
    """Stop a run after ``stop_after`` epochs, then resume it from its saved
    state to the full ten epochs; one history row per epoch."""
    folder = fresh_work_dir(spark, "resume_training")
    train = training_rows(spark, tables_dir)
    cfg = training_config(spark, tables_dir, seed)
    fit_classifier(spark, train, cfg, state_dir=f"{folder}/state", stop_after=stop_after)
    result = fit_classifier(spark, train, cfg, state_dir=f"{folder}/state")
    rows = [(e, n, loss, acc, e > stop_after) for e, n, loss, acc in result.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA + ", resumed boolean")


def distributed_fit_agreement(spark: SparkSession, tables_dir: str, seed: int = 0, shards: int = 8,
                              training_images: int = 60_000) -> DataFrame:
    """Train once sequentially (one shard) and once across ``shards`` workers
    from the same seed; compare loss and accuracy on the whole holdout.

    The sequential run is a single task, so both runs learn from the same
    sample of about ``training_images`` images, or from all if there are fewer.
    """
    train = training_rows(spark, tables_dir)
    available = cur.select_split(curated(spark, tables_dir, []), "train").count()
    if available > training_images:
        drawn = F.pmod(F.xxhash64("image_id"), F.lit(available)) < training_images
        train = train.where(drawn)
    holdout = holdout_table(spark, tables_dir, fresh_work_dir(spark, "distributed_fit_agreement"))
    rows = []
    for mode, k in (("sequential", 1), ("distributed", shards)):
        result = fit_classifier(spark, train, TrainConfig(seed=seed, shards=k))
        m = evaluate_model_on(spark, holdout, result.model).first()
        rows.append((mode, k, m["n"], m["loss"], m["accuracy"], result.history[-1][2]))
    base_loss, base_acc = rows[0][3], rows[0][4]
    out = [r + (r[4] - base_acc, r[3] - base_loss) for r in rows]
    return spark.createDataFrame(
        out,
        "mode string, shards int, n bigint, loss double, accuracy double, final_train_loss double, "
        "accuracy_delta double, loss_delta double",
    )


def tune_classifier(spark: SparkSession, tables_dir: str, rates: tuple[float, ...] = (0.0001, 0.001, 0.01),
                    folds: int = 3, seed: int = 0, folder: str | None = None) -> DataFrame:
    """Choose the learning rate by cross-validation, then train on all training images and save the model.

    The most accurate rate wins, then the one with less loss, then the smaller one.
    The model is saved as ``model`` in ``folder``, a new one unless given.
    """
    folder = folder or fresh_work_dir(spark, "tune_classifier")
    train = training_rows(spark, tables_dir)
    cfg = training_config(spark, tables_dir, seed)
    scores = cross_validate(spark, train, rates, folds, cfg)
    best = min(scores, key=lambda s: (-s.accuracy, s.loss, s.learning_rate))
    result = fit_classifier(spark, train, replace(cfg, learning_rate=best.learning_rate))
    model_store.save_model(spark, result.model, f"{folder}/model")
    rows = [(*astuple(s), s is best) for s in scores]
    return spark.createDataFrame(rows, "learning_rate double, n bigint, loss double, accuracy double, chosen boolean")
