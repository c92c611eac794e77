"""How far to trust a saved model: what it looks at, how sure its figures are, and where it fails."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.functions.pixels import HEIGHT, MAX_PIXEL, NUM_PIXELS, flat_pixels, pixel_sum
from wardrobe.functions.scoring import argmax, confidence, row_cross_entropy, softmax
from wardrobe.functions.times import utc_month
from wardrobe.operators import forward
from wardrobe.operators.bootstrap import resampled_means
from wardrobe.operators.model import load_model, model_checks
from wardrobe.operators.occlusion import occluded_sums
from wardrobe.plans.evaluation import holdout_images, saved_model, score_images, scored_holdout
from wardrobe.session import ensure_checkpoint_dir, ship_package
from wardrobe.sources.tables import read_model_weights

LEAST_TEMPERATURE, GREATEST_TEMPERATURE = 0.05, 20.0
TRAITS = ("source", "label", "capture_month", "late", "brightness_band")


def occlusion_sensitivity(spark: SparkSession, tables_dir: str, model_id=1, patch: int = 4) -> DataFrame:
    """Loss and accuracy on the holdout with each patch of ``patch`` x ``patch`` pixels blanked in every image."""
    model = saved_model(spark, tables_dir, model_id)
    images = holdout_images(spark, tables_dir).select("label", flat_pixels("image").alias("pixels"))
    sums = occluded_sums(spark, images, model, patch).groupBy("patch").agg(
        *(F.sum(c).alias(c) for c in ("n", "loss", "correct", "changed"))
    )
    side = HEIGHT // patch
    patches = spark.range(side * side).select(F.col("id").cast("int").alias("patch"))  # there also without images
    return patches.join(F.broadcast(sums), "patch", "left").select(
        F.floor(F.col("patch") / side).cast("int").alias("patch_row"),
        (F.col("patch") % side).alias("patch_col"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.try_divide("loss", "n").alias("loss"),
        F.try_divide("correct", "n").alias("accuracy"),
        F.coalesce("changed", F.lit(0)).alias("n_changed"),
    )


def accuracy_intervals(spark: SparkSession, tables_dir: str, seed: int = 0, resamples: int = 2000) -> DataFrame:
    """Accuracy and loss of every usable model with 95 % bootstrap intervals, and how often it has the least loss."""
    weights = read_model_weights(spark, tables_dir)
    ids = sorted(r["model_id"] for r in model_checks(weights).where("usable").select("model_id").collect())
    schema = "model_id bigint"
    if not ids:
        columns = "n bigint, accuracy double, accuracy_low double, accuracy_high double, loss double, loss_low double, loss_high double, win_share double"
        return spark.createDataFrame([], f"{schema}, {columns}")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    scored = holdout_images(spark, tables_dir).select(
        "image_id", "label",
        *(
            forward.logits(spark, load_model(weights, i, checked=True), flat_pixels("image"), scale=float(MAX_PIXEL)).alias(f"z{i}")
            for i in ids
        ),
    )
    measures = []
    for i in ids:
        measures += [row_cross_entropy(f"z{i}", "label"), (argmax(softmax(f"z{i}")) == F.col("label")).cast("double")]
    values = scored.select(F.col("image_id").alias("id"), F.array(*measures).alias("values")).checkpoint()

    def of(array: str, place: int) -> Column:
        return F.get(array, F.lit(place))

    whole = values.agg(F.count("*").alias("n"), F.array(*(F.avg(of("values", i)) for i in range(len(measures)))).alias("values"))
    means = resampled_means(values, len(measures), resamples, seed)
    ranked = [F.struct(of("means", 2 * k).alias("loss"), F.lit(i).alias("model_id")) for k, i in enumerate(ids)]
    means = means.withColumn("best", F.array_min(F.array(*ranked))["model_id"])
    ends = F.array(F.lit(0.025), F.lit(0.975))
    spread = means.agg(
        *(F.percentile(of("means", i), ends).alias(f"ends_{i}") for i in range(len(measures))),
        *(F.avg((F.col("best") == i).cast("double")).alias(f"wins_{i}") for i in ids),
    )
    rows = [
        F.struct(
            F.lit(i).cast("long").alias("model_id"), F.col("n"),
            of("values", 2 * k + 1).alias("accuracy"),
            of(f"ends_{2 * k + 1}", 0).alias("accuracy_low"), of(f"ends_{2 * k + 1}", 1).alias("accuracy_high"),
            of("values", 2 * k).alias("loss"),
            of(f"ends_{2 * k}", 0).alias("loss_low"), of(f"ends_{2 * k}", 1).alias("loss_high"),
            F.col(f"wins_{i}").alias("win_share"),
        )
        for k, i in enumerate(ids)
    ]
    return whole.crossJoin(spread).select(F.inline(F.array(*rows)))  # one row each


def fit_temperatures(scored: DataFrame, group: str, groups: tuple[int, ...]) -> dict[int, float]:
    """The temperature of each group that minimises the mean loss of ``logits`` / temperature; 1 if it is empty.

    The loss is convex in the inverse temperature. Newton steps over sums from all
    rows find its minimum; a step that leaves the known bounds halves them instead.
    """

    def slopes(at: dict[int, float]) -> dict[int, tuple[float, float]]:
        inverse = F.coalesce(*(F.when(F.col(group) == g, F.lit(b)) for g, b in at.items()))
        p = softmax(F.transform("logits", lambda z: z * inverse))

        def mean(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)

        first = mean(F.zip_with(p, "logits", lambda a, z: a * z))
        second = mean(F.zip_with(p, "logits", lambda a, z: a * z * z))
        terms = scored.where(F.col(group).isin(*at)).select(group, "logits", "label", first.alias("m1"), second.alias("m2"))
        sums = terms.groupBy(group).agg(
            F.avg(F.col("m1") - F.get("logits", F.col("label"))).alias("slope"), F.avg(F.col("m2") - F.col("m1") ** 2).alias("bend")
        )
        return {r[group]: (r["slope"], r["bend"]) for r in sums.collect()}

    low, high = 1 / GREATEST_TEMPERATURE, 1 / LEAST_TEMPERATURE
    found = dict.fromkeys(groups, 1.0)
    at_low, at_high = (slopes(dict.fromkeys(groups, b)) for b in (low, high))
    found |= {g: high for g, (slope, _) in at_high.items() if slope <= 0}
    found |= {g: low for g, (slope, _) in at_low.items() if slope >= 0}
    bounds = {g: (low, high) for g in at_low if at_low[g][0] < 0 < at_high[g][0]}
    at = dict.fromkeys(bounds, 1.0)
    for _ in range(100):
        if not at:
            break
        for g, (slope, bend) in slopes(at).items():
            b = at[g]
            lower, upper = bounds[g] = (b, bounds[g][1]) if slope < 0 else (bounds[g][0], b)
            step = b - slope / bend if bend > 0 else math.inf
            at[g] = step if lower < step < upper else (lower + upper) / 2
            if abs(at[g] - b) <= 1e-12 * b:
                found[g] = at.pop(g)
    return {g: 1 / b for g, b in (found | at).items()}


def calibrated_confidence(spark: SparkSession, tables_dir: str, model_id=2) -> DataFrame:
    """Confidence corrected by a temperature fitted on the other half of the holdout."""
    ensure_checkpoint_dir(spark)
    scored = scored_holdout(spark, tables_dir, model_id).select(
        "image_id", "label", "logits", "prediction", "confidence", F.pmod("image_id", F.lit(2)).cast("int").alias("half")
    ).checkpoint()
    other = {1 - half: t for half, t in fit_temperatures(scored, "half", (0, 1)).items()}
    temperature = F.when(F.col("half") == 0, F.lit(other[0])).otherwise(F.lit(other[1]))
    scored = scored.withColumn("temperature", temperature)
    cooled = F.transform("logits", lambda z: z / F.col("temperature"))
    return scored.select(
        "image_id", "temperature", "prediction", "confidence", confidence(softmax(cooled)).alias("calibrated_confidence")
    )


def weak_slices(spark: SparkSession, tables_dir: str, model_id=2, factor: float = 1.5) -> DataFrame:
    """The widest groups of held-out images, by up to five traits, with much more loss than the whole holdout.

    The images are added up once for each combination of all traits; wider groups
    add up those sums. A weak group holds at least 1 % of the holdout, so there are
    few, and each looks up its wider groups by key.
    """
    ensure_checkpoint_dir(spark)
    model = saved_model(spark, tables_dir, model_id)
    images = holdout_images(spark, tables_dir, ("image", "source", "captured_at", "ingested_at"))
    band = F.floor(10 * pixel_sum("image") / (NUM_PIXELS * MAX_PIXEL)).cast("int")
    scored = score_images(spark, images, model).select(
        "source", "label", utc_month(spark, "captured_at").alias("capture_month"),
        (F.col("ingested_at") > F.col("captured_at") + F.expr("INTERVAL 24 HOURS")).alias("late"),
        band.alias("brightness_band"),
        row_cross_entropy("logits", "label").alias("loss"),
        (F.col("prediction") == F.col("label")).cast("long").alias("correct"),
    )
    sums = [F.sum(c).alias(c) for c in ("n", "loss", "correct")]
    cells = scored.withColumn("n", F.lit(1).cast("long")).groupBy(*TRAITS).agg(*sums).checkpoint()
    whole = cells.agg(*sums).first()
    n, mean = whole["n"] or 0, (whole["loss"] or 0.0) / max(whole["n"] or 0, 1)
    enough = (F.col("n") >= 10) & (100 * F.col("n") >= n) & (F.col("loss") >= factor * mean * F.col("n"))
    cube = cells.cube(*TRAITS).agg(F.grouping_id().alias("free"), *sums)
    weak = cube.where(enough & (F.col("free") < 2 ** len(TRAITS) - 1)).checkpoint()

    def key(kept: int) -> Column:
        """Text that names the traits that the bits of ``kept`` leave, and their values."""
        return F.to_json(F.struct(*(F.col(t) for i, t in enumerate(TRAITS) if kept >> (len(TRAITS) - 1 - i) & 1)))

    masks = range(1, 2 ** len(TRAITS))
    fixed = F.lit(2 ** len(TRAITS) - 1) - F.col("free")
    own = F.coalesce(*(F.when(fixed == m, key(m)) for m in masks))
    wider = F.array_compact(F.array(*(F.when((fixed != m) & (fixed.bitwiseAND(m) == m), key(m)) for m in masks)))
    keyed = weak.withColumn("key", own)
    covered = keyed.select("key", F.explode(wider).alias("wider")).join(
        keyed.select(F.col("key").alias("wider")), "wider", "left_semi"
    )
    return keyed.join(covered.select("key").distinct(), "key", "left_anti").select(
        *TRAITS, "n", (F.col("loss") / F.col("n")).alias("loss"), (F.col("correct") / F.col("n")).alias("accuracy")
    )
