"""Scoring a saved model over the holdout and everything derived from it.

The holdout here is the valid curated test split; its pixels go through the
Arrow forward pass as 2-byte values and are divided by 255 inside the batch,
which equals scaling them first. Logits come back as one array column and
every other score is a JVM expression over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardrobe.functions.classes import NUM_CLASSES, class_dictionary, class_name
from wardrobe.functions.pixels import MAX_PIXEL, flat_pixels, image_problem
from wardrobe.functions.scoring import (
    argmax,
    confidence,
    result_line,
    row_cross_entropy,
    softmax,
)
from wardrobe.functions.times import utc_month
from wardrobe.operators import curate as cur
from wardrobe.operators import forward
from wardrobe.operators.model import DenseModel, load_model, model_checks, model_summary as _model_summary
from wardrobe.plans.common import curated, raw_images
from wardrobe.sources.tables import read_model_weights


def saved_model(spark: SparkSession, tables_dir: str, model_id) -> DenseModel:
    """Check and load one saved model of the folder's model table."""
    return load_model(read_model_weights(spark, tables_dir), model_id)


def score_images(spark: SparkSession, images: DataFrame, model: DenseModel) -> DataFrame:
    """Adds logits, probabilities, prediction and confidence to image rows.

    ``images`` holds unscaled 28x28 pixel arrays in ``image``.
    """
    with_logits = images.withColumn(
        "logits", forward.logits(spark, model, flat_pixels("image"), scale=float(MAX_PIXEL))
    )
    probs = with_logits.withColumn("probabilities", softmax("logits"))
    return probs.withColumn("prediction", argmax("probabilities")).withColumn(
        "confidence", confidence("probabilities")
    )


def holdout_images(spark: SparkSession, tables_dir: str, columns=("image",)) -> DataFrame:
    """Valid curated test images (the holdout, before positions are added),
    carrying only ``columns`` besides id, split and label."""
    return cur.select_split(curated(spark, tables_dir, list(columns)), "test")


def scored_holdout(spark: SparkSession, tables_dir: str, model_id=1, columns=("image",)) -> DataFrame:
    model = saved_model(spark, tables_dir, model_id)
    return score_images(spark, holdout_images(spark, tables_dir, columns), model)


def predict(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    return scored_holdout(spark, tables_dir, model_id).select(
        "image_id", "label", "logits", "probabilities", "prediction", "confidence"
    )


def dense_hidden(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    model = saved_model(spark, tables_dir, model_id)
    return holdout_images(spark, tables_dir).select(
        "image_id", forward.hidden(spark, model, flat_pixels("image"), scale=float(MAX_PIXEL)).alias("hidden")
    )


def softmax_probabilities(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    return scored_holdout(spark, tables_dir, model_id).select("image_id", "probabilities")


def argmax_prediction(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    return scored_holdout(spark, tables_dir, model_id).select("image_id", "prediction")


def confidence_pct(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    return scored_holdout(spark, tables_dir, model_id).select("image_id", "confidence")


def with_names(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted_name", class_name("prediction", "prediction")).withColumn(
        "actual_name", class_name("label")
    )


def format_prediction(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    named = with_names(scored_holdout(spark, tables_dir, model_id))
    return named.select("image_id", result_line("predicted_name", "confidence", "actual_name").alias("line"))


def decode_labels(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    named = with_names(scored_holdout(spark, tables_dir, model_id))
    return named.select("image_id", "prediction", "predicted_name", "label", "actual_name")


def _loss_and_accuracy(scored: DataFrame, *group) -> DataFrame:
    correct = (F.col("prediction") == F.col("label")).cast("long")
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(correct).alias("correct"),
        F.avg(row_cross_entropy("logits", "label")).alias("loss"),
    ).withColumn(
        "accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n"))
    ).withColumn("correct", F.coalesce("correct", F.lit(0)).cast("long"))


def cross_entropy(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    return _loss_and_accuracy(scored_holdout(spark, tables_dir, model_id)).select("n", "loss")


def accuracy(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    return _loss_and_accuracy(scored_holdout(spark, tables_dir, model_id)).select("n", "correct", "accuracy")


def evaluate_scored(scored: DataFrame, model_id) -> DataFrame:
    return _loss_and_accuracy(scored).select(
        F.lit(model_id).cast("long").alias("model_id"), "n", "loss", "accuracy"
    )


def evaluate(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    return evaluate_scored(scored_holdout(spark, tables_dir, model_id), model_id)


def confusion_matrix(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    return scored_holdout(spark, tables_dir, model_id).groupBy("label", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )


def per_class_metrics(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    # At most 100 cells; each counts for its true and for its predicted class.
    cells = confusion_matrix(spark, tables_dir, model_id)
    none, hit = F.lit(0).cast("long"), F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)
    sides = F.array(
        F.struct(F.col("label"), F.col("n").alias("support"), none.alias("predicted"), hit.alias("true_positives")),
        F.struct(F.col("prediction").alias("label"), none.alias("support"), F.col("n").alias("predicted"),
                 none.alias("true_positives")),
    )
    counts = cells.select(F.inline(sides)).groupBy("label").agg(
        *[F.sum(c).alias(c) for c in ("support", "predicted", "true_positives")]
    )
    # Ten dictionary rows drive the result, so every class is present.
    m = class_dictionary(spark).join(counts, "label", "left").fillna(0, ["support", "true_positives", "predicted"])
    tp = F.col("true_positives")
    precision = F.when(F.col("predicted") > 0, tp / F.col("predicted"))
    recall = F.when(F.col("support") > 0, tp / F.col("support"))
    m = m.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return m.select(
        "label",
        "class_name",
        F.col("support").cast("long").alias("support"),
        F.col("predicted").cast("long").alias("predicted"),
        F.col("true_positives").cast("long").alias("true_positives"),
        "precision",
        "recall",
        f1.alias("f1"),
    )


def _ranked_classes(probabilities: str = "probabilities") -> F.Column:
    """Classes as (negated probability, index) structs, best first.

    Sorting the ten-element array per row ranks classes with no shuffle.
    """
    pairs = F.transform(F.col(probabilities), lambda p, i: F.struct((-p).alias("neg"), i.alias("k")))
    return F.array_sort(pairs)


def top_k_predictions(spark: SparkSession, tables_dir: str, model_id=1, k: int = 3) -> DataFrame:
    scored = scored_holdout(spark, tables_dir, model_id)
    top = scored.select("image_id", F.posexplode(F.slice(_ranked_classes(), 1, k)).alias("r", "c"))
    return top.select(
        "image_id",
        (F.col("r") + 1).cast("int").alias("rank"),
        F.col("c.k").cast("int").alias("class_label"),
        class_name(F.col("c.k"), "class").alias("class_name"),
        (-F.col("c.neg")).alias("probability"),
    )


def low_confidence_predictions(spark: SparkSession, tables_dir: str, model_id=2, threshold: float = 60.0) -> DataFrame:
    scored = scored_holdout(spark, tables_dir, model_id)
    ranked = _ranked_classes()
    margin = (F.get(ranked, 1)["neg"] - F.get(ranked, 0)["neg"]) * 100.0
    return scored.where(F.col("confidence") < threshold).select(
        "image_id", "label", "prediction", "confidence", margin.alias("margin")
    )


def calibration_bins(spark: SparkSession, tables_dir: str, model_id=2) -> DataFrame:
    scored = scored_holdout(spark, tables_dir, model_id)
    b = F.least(F.floor(F.col("confidence") / 10), F.lit(9)).cast("int")
    agg = scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return agg.withColumn("gap", F.col("mean_confidence") / 100 - F.col("accuracy"))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model: usable or not; metrics and a dense accuracy rank.

    All usable models score the holdout in one pass: one Arrow UDF column per
    model (each a fixed-size broadcast), exploded into (model_id, logits)
    rows for a single aggregation.
    """
    weights = read_model_weights(spark, tables_dir)
    checks = model_checks(weights).select("model_id", "usable")
    ids = sorted(r["model_id"] for r in checks.where("usable").select("model_id").collect())
    holdout = holdout_images(spark, tables_dir).select("label", flat_pixels("image").alias("px"))
    if ids:
        per_model = [
            F.struct(
                F.lit(mid).cast("long").alias("model_id"),
                forward.logits(spark, load_model(weights, mid, checked=True), "px", scale=float(MAX_PIXEL)).alias(
                    "logits"
                ),
            )
            for mid in ids
        ]
        scored = holdout.select("label", F.explode(F.array(*per_model)).alias("s")).select(
            "label", "s.model_id", "s.logits"
        )
        scored = scored.withColumn("prediction", argmax(softmax("logits")))
        metrics = _loss_and_accuracy(scored, "model_id").select("model_id", "n", "loss", "accuracy")
    else:
        metrics = spark.createDataFrame([], "model_id bigint, n bigint, loss double, accuracy double")
    # One row per model reaches the window.
    rank = F.when(
        F.col("usable"), F.dense_rank().over(Window.orderBy(F.col("accuracy").desc_nulls_last()))
    )
    joined = checks.join(metrics, "model_id", "left")
    n = F.when(F.col("usable"), F.coalesce("n", F.lit(0))).alias("n")
    return joined.select("model_id", "usable", n, "loss", "accuracy", rank.cast("int").alias("rank"))


def accuracy_by_source(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    scored = scored_holdout(spark, tables_dir, model_id, columns=("image", "source"))
    return _loss_and_accuracy(scored, "source").select(
        "source", "n", "accuracy", "loss"
    )


def prediction_share_by_source(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    """Predicted versus labelled class shares per source, all valid images."""
    model = saved_model(spark, tables_dir, model_id)
    scored = score_images(spark, curated(spark, tables_dir, ["image", "source"]), model).select("source", "label", "prediction")
    per_class = scored.select(
        "source",
        F.explode(
            F.array(
                F.struct(F.col("prediction").alias("k"), F.lit(1).alias("p"), F.lit(0).alias("l")),
                F.struct(F.col("label").alias("k"), F.lit(0).alias("p"), F.lit(1).alias("l")),
            )
        ).alias("e"),
    ).groupBy("source", F.col("e.k").alias("class_label")).agg(
        F.sum("e.p").cast("long").alias("n_predicted"), F.sum("e.l").cast("long").alias("n_labelled")
    )
    totals = scored.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    grid = totals.select("source", "n", F.explode(F.sequence(F.lit(0), F.lit(NUM_CLASSES - 1))).alias("class_label"))
    out = grid.join(per_class, ["source", "class_label"], "left").fillna(0, ["n_predicted", "n_labelled"])
    return out.select(
        "source",
        F.col("class_label").cast("int").alias("class_label"),
        "n_predicted",
        "n_labelled",
        (F.col("n_predicted") / F.col("n")).alias("predicted_share"),
        (F.col("n_labelled") / F.col("n")).alias("labelled_share"),
    )


def hidden_unit_activity(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    acts = dense_hidden(spark, tables_dir, model_id).select(F.posexplode("hidden").alias("unit", "a"))
    agg = acts.groupBy(F.col("unit").cast("int").alias("unit")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("a") == 0).cast("double")).alias("zero_share"),
        F.avg("a").alias("mean_activation"),
        F.max("a").alias("max_activation"),
    )
    return agg.withColumn("dead", F.col("zero_share") == 1.0)


def validate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_checks(read_model_weights(spark, tables_dir))


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_summary(read_model_weights(spark, tables_dir))


def confused_class_pairs(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    """Off-diagonal (true class, predicted class) pairs of a saved model on
    the holdout, with names and the share of the true class's images."""
    counts = scored_holdout(spark, tables_dir, model_id).groupBy("label", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )
    # At most 100 (label, prediction) rows reach the window.
    support = F.sum("n").over(Window.partitionBy("label"))
    return counts.select("label", "prediction", "n", (F.col("n") / support).alias("share_of_label")).where(
        F.col("label") != F.col("prediction")
    ).select(
        "label",
        class_name("label").alias("class_name"),
        "prediction",
        class_name("prediction", "prediction").alias("predicted_name"),
        "n",
        "share_of_label",
    )


def accuracy_by_capture_month(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    """Holdout accuracy and loss of a saved model per UTC capture month, to
    watch for drift in what is being photographed over time."""
    scored = scored_holdout(spark, tables_dir, model_id, columns=("image", "captured_at"))
    scored = scored.withColumn("capture_month", utc_month(spark, "captured_at"))
    return _loss_and_accuracy(scored, "capture_month").select("capture_month", "n", "accuracy", "loss")


def suspect_labels(spark: SparkSession, tables_dir: str, model_id=1, min_confidence: float = 95.0) -> DataFrame:
    """Valid images of either split whose label a saved model contradicts
    with at least ``min_confidence`` percent: candidates for relabelling."""
    model = saved_model(spark, tables_dir, model_id)
    scored = score_images(spark, curated(spark, tables_dir, ["image", "source"]), model)
    return scored.where((F.col("prediction") != F.col("label")) & (F.col("confidence") >= min_confidence)).select(
        "image_id",
        "split",
        "source",
        "label",
        class_name("label").alias("label_name"),
        "prediction",
        class_name("prediction", "prediction").alias("predicted_name"),
        "confidence",
    )


def label_unlabelled_images(spark: SparkSession, tables_dir: str, model_id=1) -> DataFrame:
    """Propose a class for every image whose latest version has no usable label, whatever its split.

    Pixels that cannot be scored, or need not be, stay out of the shuffle.
    """
    model = saved_model(spark, tables_dir, model_id)
    problem = image_problem(F.lit("train"), F.lit(0), "image")  # of the pixels alone
    labelled = F.coalesce(F.col("label").between(0, NUM_CLASSES - 1), F.lit(False))
    raw = raw_images(spark, tables_dir)
    wanted = raw.withColumn("image", F.when(~labelled & problem.isNull(), F.col("image")))
    unlabelled = cur.latest_versions(wanted, ["image", "source"]).where("image IS NOT NULL")
    return score_images(spark, unlabelled, model).select(
        "image_id", "source", "prediction", class_name("prediction", "prediction").alias("predicted_name"), "confidence"
    )
