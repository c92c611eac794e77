"""Jobs that write and read tables: curated images, holdout, saved models,
prediction tables, result text, and the handling of prediction requests.

Each job writes under a folder it is given; the ``(spark, tables_dir)``
entry points use a new folder under the session's shared checkpoint space for
each run, so earlier results stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.functions.classes import class_name
from wardrobe.functions.pixels import MAX_PIXEL, scale_image
from wardrobe.functions.positions import parse_position, parse_position_value
from wardrobe.functions.scoring import argmax, confidence, result_line, softmax
from wardrobe.operators import curate as cur
from wardrobe.operators import forward
from wardrobe.operators.model import DenseModel, load_model, model_checks
from wardrobe.plans.common import curated, curated_images_of, quarantine
from wardrobe.operators.positions import dense_positions
from wardrobe.session import ensure_checkpoint_dir, fresh_work_dir
from wardrobe.sources import holdout as ho
from wardrobe.sources import model_store, reports
from wardrobe.sources.tables import read_model_weights, read_prediction_runs


SALTS = 16


def load_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate raw images into a split-partitioned table plus a quarantine
    table (both overwritten), and return the curated table as read back."""
    out_dir = out_dir or fresh_work_dir(spark, "load_images")
    # The quarantine has no pixels, so a narrow second pass is cheaper than keeping every image.
    curated_path, _ = cur.write_curated(curated(spark, tables_dir), quarantine(spark, tables_dir), out_dir)
    return cur.read_curated(spark, curated_path)


def holdout_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build the holdout, write it (overwriting) and read it back by path."""
    path = path or fresh_work_dir(spark, "holdout")
    ho.write_holdout(ho.build_holdout(spark, curated(spark, tables_dir, ["image"])), path)
    return ho.read_holdout(spark, path)


def write_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_table(spark, tables_dir)


def request_inputs(spark: SparkSession, tables_dir: str):
    """(test images with raw pixels, checkpointed; positions of their ids).

    Positions are those of the holdout table, computed on ids alone; pixels
    are fetched later only for the positions that requests name.
    """
    ensure_checkpoint_dir(spark)
    test = (
        cur.select_split(curated(spark, tables_dir, ["image"]), "test")
        .select("image_id", "label", "image")
        .checkpoint(eager=True)
    )
    return test, dense_positions(spark, test, "image_id")


def holdout_size(spark: SparkSession, tables_dir: str) -> int:
    return cur.select_split(curated(spark, tables_dir, []), "test").count()


def example_at(spark: SparkSession, tables_dir: str, positions=("0", -1, 3)) -> DataFrame:
    """Holdout rows at given positions; negative ones count from the end.

    Positions are those of the holdout table, computed on ids alone; pixels
    are curated and scaled only for the requested rows. An unparsable or
    out-of-range position raises IndexError.
    """
    index = dense_positions(spark, cur.select_split(curated(spark, tables_dir, []), "test"), "image_id")
    n = index.count()
    requests = []
    for p in positions:
        value = parse_position_value(p)
        resolved = value + n if value < 0 else value
        if not 0 <= resolved < n:
            raise IndexError(f"position {p!r} outside a holdout of {n} rows")
        requests.append((value, resolved))
    # The request list is a parameter of the call, so it is small.
    wanted = F.broadcast(spark.createDataFrame(requests, "position bigint, row_idx bigint")).join(index, "row_idx")
    return F.broadcast(wanted).join(curated_images_of(spark, tables_dir, wanted), "image_id").select(
        "position", "row_idx", "image_id", "label", scale_image("image").alias("image")
    )


def score_holdout(spark: SparkSession, holdout: DataFrame, model: DenseModel, raw_pixels: bool = False) -> DataFrame:
    """Predictions table of holdout rows with names and lines.

    ``image`` holds scaled doubles (the holdout table), or raw pixels when
    ``raw_pixels`` is set; dividing inside the batch gives the same doubles.
    """
    scale = float(MAX_PIXEL) if raw_pixels else None
    scored = holdout.withColumn("logits", forward.logits(spark, model, F.flatten("image"), scale=scale))
    scored = scored.withColumn("probabilities", softmax("logits"))
    scored = scored.withColumn("prediction", argmax("probabilities")).withColumn(
        "confidence", confidence("probabilities")
    )
    named = scored.withColumn("predicted_name", class_name("prediction", "prediction")).withColumn(
        "actual_name", class_name("label")
    )
    return named.select(
        "image_id",
        "row_idx",
        "label",
        "prediction",
        "predicted_name",
        "confidence",
        "actual_name",
        result_line("predicted_name", "confidence", "actual_name").alias("line"),
    )


def score_holdout_job(spark: SparkSession, tables_dir: str, model_id=1, out_dir: str | None = None) -> DataFrame:
    """Score every holdout row with a saved model into a predictions table."""
    out_dir = out_dir or fresh_work_dir(spark, "score_holdout_job")
    model = load_model(read_model_weights(spark, tables_dir), model_id)
    holdout = holdout_table(spark, tables_dir, f"{out_dir}/holdout")
    path = f"{out_dir}/predictions"
    score_holdout(spark, holdout, model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def misclassified_examples(spark: SparkSession, tables_dir: str, model_id=2) -> DataFrame:
    preds = score_holdout_job(spark, tables_dir, model_id, fresh_work_dir(spark, "misclassified_examples"))
    return preds.where(F.col("prediction") != F.col("label")).select(
        "image_id", "row_idx", "label", "prediction", "confidence", "line"
    )


def report_io(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    """Write every holdout result line as text (overwriting), read it back."""
    base = fresh_work_dir(spark, "report_io")
    preds = score_holdout_job(spark, tables_dir, model_id, base)
    path = reports.write_lines(preds, f"{base}/lines")
    return reports.read_lines(spark, path)


def model_io(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    """Save one model's units to a folder (overwriting) and reload them."""
    path = fresh_work_dir(spark, "model_io")
    units = read_model_weights(spark, tables_dir).where(F.col("model_id") == F.lit(model_id))
    model_store.save_units(spark, units.drop("model_id"), path, model_id)
    return model_store.load_units(spark, path)


def predict_from_files(spark: SparkSession, model_path: str, holdout_path: str, image_number, result_path: str) -> DataFrame:
    """Score one holdout position using only the saved files; write its line."""
    model = model_store.load_saved_model(spark, model_path)
    holdout = ho.read_holdout(spark, holdout_path)
    n = holdout.count()
    value = parse_position_value(image_number)
    position = value + n if value < 0 else value
    if not 0 <= position < n:
        raise IndexError(f"image number {image_number!r} outside a holdout of {n} rows")
    row = score_holdout(spark, holdout.where(F.col("row_idx") == F.lit(position)), model)
    row = row.select("image_id", "prediction", "predicted_name", "confidence", "actual_name", "line")
    path = f"{result_path}/result"
    row.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    reports.write_lines(written, f"{result_path}/result_text")
    return written


def predict_job(spark: SparkSession, tables_dir: str, model_id=1, image_number=0) -> DataFrame:
    """Save the model and the holdout, then predict one position from them."""
    base = fresh_work_dir(spark, "predict_job")
    units = read_model_weights(spark, tables_dir).where(F.col("model_id") == F.lit(model_id))
    model_store.save_units(spark, units.drop("model_id"), f"{base}/model", model_id)
    holdout_table(spark, tables_dir, f"{base}/holdout")
    return predict_from_files(spark, f"{base}/model", f"{base}/holdout", image_number, base)


def assess_requests(runs: DataFrame, weights: DataFrame, n: int) -> DataFrame:
    """Each distinct run with its ``status`` and resolved position ``_pos`` in a holdout of ``n`` rows."""
    distinct_runs = runs.dropDuplicates(["run_id"])
    checks = model_checks(weights).select("model_id", "usable")
    ok_num, value = parse_position("image_number")
    resolved = F.when(value < 0, value + F.lit(n)).otherwise(value)
    status = (
        F.when(F.col("model_id").isNull() | ~F.coalesce(F.col("usable"), F.lit(False)), F.lit("bad_model"))
        .when(~ok_num, F.lit("bad_number"))
        .when((F.col("_pos") < 0) | (F.col("_pos") >= F.lit(n)), F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )
    # One row per saved model: small by construction.
    return (
        distinct_runs.join(F.broadcast(checks), "model_id", "left")
        .withColumn("_pos", resolved)
        .withColumn("status", status)
    )


def resolve_requests(spark: SparkSession, runs: DataFrame, weights: DataFrame, test: DataFrame,
                     positions: DataFrame) -> DataFrame:
    """Status, position, image_id and line of each distinct run.

    Requests repeat the same (model, position) heavily, so each distinct
    pair is scored once and joined back; the scoring side then has one row
    per key and a hot position never multiplies work. Salts spread the runs
    of a hot position over ``SALTS`` tasks, and failed runs skip the join.
    Only the images at requested positions are read for scoring.
    """
    assessed = assess_requests(runs, weights, positions.count())
    wanted = (
        assessed.where(F.col("status") == "ok")
        .select("model_id", F.col("_pos").alias("row_idx"))
        .distinct()
        .join(positions, "row_idx")
    )
    usable_ids = [r["model_id"] for r in model_checks(weights).where("usable").select("model_id").collect()]
    scored = None
    for mid in sorted(usable_ids):
        model = load_model(weights, mid, checked=True)
        rows = test.join(wanted.where(F.col("model_id") == F.lit(mid)).drop("model_id"), "image_id")
        s = score_holdout(spark, rows, model, raw_pixels=True).select(
            F.lit(mid).cast("long").alias("model_id"), "row_idx", "image_id", "line"
        )
        scored = s if scored is None else scored.unionByName(s)
    if scored is None:
        scored = spark.createDataFrame([], "model_id bigint, row_idx bigint, image_id bigint, line string")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    lines = scored.withColumnRenamed("row_idx", "_pos").select("*", salts)
    done = (
        assessed.where(F.col("status") == "ok")
        .withColumn("_salt", F.pmod(F.xxhash64("run_id"), F.lit(SALTS)).cast("int"))
        .join(lines, ["model_id", "_pos", "_salt"])
        .select("run_id", "model_id", "status", F.col("_pos").cast("long").alias("position"), "image_id", "line",
                "requester")
    )
    failed = assessed.where(F.col("status") != "ok").select("run_id", "model_id", "status", "requester")
    return done.unionByName(failed, allowMissingColumns=True)


def run_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = fresh_work_dir(spark, "run_prediction_requests")
    test, positions = request_inputs(spark, tables_dir)
    results = resolve_requests(
        spark, read_prediction_runs(spark, tables_dir), read_model_weights(spark, tables_dir), test, positions
    )
    path = f"{base}/results"
    results.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("requester")


def prediction_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes per requester; they need only the size of the holdout, so nothing is scored."""
    results = assess_requests(
        read_prediction_runs(spark, tables_dir), read_model_weights(spark, tables_dir), holdout_size(spark, tables_dir)
    )

    def n_status(s: str) -> F.Column:
        return F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")

    return results.groupBy("requester").agg(
        F.count(F.lit(1)).alias("n_runs"),
        n_status("ok"),
        n_status("bad_model"),
        n_status("bad_number"),
        n_status("out_of_range"),
        F.count(F.when((F.col("status") == "ok") & (F.col("_pos") == 0), 1)).alias("n_first"),
    )
