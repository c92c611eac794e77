"""Cross-validation of the classifier: many models trained side by side.

Each image belongs to one fold, by a hash of its id. For every learning rate and fold
a model learns from the other folds. All models of an epoch train in one pass over the
checkpointed rows, which are read and sorted once for all of them.
The images of a fold are then scored by the models that have not seen them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.operators.train import (
    N_CHUNKS,
    N_PARAMS,
    SHARD_OUTPUT,
    STATE,
    TrainConfig,
    _average,
    _train_partitions,
    initial_params,
    prepare_training_rows,
    scaled_pixels,
    split_params,
)


@dataclass(frozen=True)
class RateScore:
    """How models with one learning rate do on images that they have not seen."""

    learning_rate: float
    n: int
    loss: float
    accuracy: float


def fold_of(folds: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("fold"), "image_id", F.lit(seed)), F.lit(folds))


def _train_all(spark: SparkSession, prepared: DataFrame, trials: list[tuple[TrainConfig, int]], folds: int) -> np.ndarray:
    """Parameters of one model for each trial (configuration, left-out fold)."""
    config = trials[0][0]
    start = initial_params(config.seed)
    # Weights, first and second moments of each model, and its steps.
    state = np.stack([np.stack([start, np.zeros(N_PARAMS), np.zeros(N_PARAMS)]) for _ in trials])
    steps = np.zeros(len(trials))
    for epoch in range(1, config.epochs + 1):
        order = F.xxhash64("image_id", F.lit(epoch), F.lit(config.seed))
        shared = spark.sparkContext.broadcast([(*state[i], steps[i]) for i in range(len(trials))])
        averaged = (
            prepared.sortWithinPartitions("shard", order, "image_id")
            .select("shard", "label", "x", fold_of(folds, config.seed).cast("int").alias("fold"))
            .mapInArrow(_train_partitions(shared, trials), SHARD_OUTPUT)
            .groupBy("chunk")
            .applyInPandas(_average, STATE)
        )
        table = averaged.select("chunk", "w", "m", "v", "t").toArrow().sort_by("chunk")  # a few models in size
        model = table["chunk"].to_numpy() // N_CHUNKS
        for i in np.unique(model).tolist():  # a model without images stays as it is
            rows = table.filter(pa.array(model == i))
            state[i] = np.stack([rows[c].combine_chunks().flatten().to_numpy() for c in "wmv"])
            steps[i] += rows["t"][0].as_py()
        shared.unpersist()
    return state[:, 0]


def _unseen_scores(spark: SparkSession, models: np.ndarray) -> object:
    """Arrow UDF (fold, label, pixels) to the loss of each rate's model for the fold, and whether it is right."""
    shared = spark.sparkContext.broadcast(models)  # rates x folds x parameters

    @F.arrow_udf("loss array<double>, correct array<int>")
    def score(fold: pa.Array, label: pa.Array, pixels: pa.Array) -> pa.Array:
        models = shared.value
        x, y = scaled_pixels(pixels, np.float64), label.to_numpy(zero_copy_only=False)
        own = fold.to_numpy(zero_copy_only=False)
        loss, correct = np.zeros((len(y), len(models))), np.zeros((len(y), len(models)), np.int32)
        for f in np.unique(own):
            rows = np.flatnonzero(own == f)
            for rate, model in enumerate(models[:, f]):
                w1, b1, w2, b2 = split_params(model)
                z = np.maximum(x[rows] @ w1.T + b1, 0.0) @ w2.T + b2
                top = z.max(axis=1)
                total = top + np.log(np.exp(z - top[:, None]).sum(axis=1))
                loss[rows, rate] = total - z[np.arange(len(rows)), y[rows]]
                correct[rows, rate] = z.argmax(axis=1) == y[rows]
        return pa.StructArray.from_arrays([pa.array(list(loss)), pa.array(list(correct))], ["loss", "correct"])

    return score


def cross_validate(
    spark: SparkSession, train: DataFrame, rates: tuple[float, ...], folds: int = 3, config: TrainConfig = TrainConfig()
) -> list[RateScore]:
    """Score each learning rate on all of ``train`` (image_id, label, image), in the order of ``rates``.

    Every image is scored once for each rate. The driver holds ``rates`` x ``folds``
    models, whatever the number of images. An empty training set is an error.
    """
    prepared = prepare_training_rows(spark, train, config.shards)
    if prepared.isEmpty():
        raise ValueError("empty training set")
    trials = [(replace(config, learning_rate=rate), fold) for rate in rates for fold in range(folds)]
    models = _train_all(spark, prepared, trials, folds).reshape(len(rates), folds, -1)
    scored = prepared.select(_unseen_scores(spark, models)(fold_of(folds, config.seed), "label", "x").alias("s"))
    sums = [F.sum(F.get(f"s.{what}", F.lit(i))) for i in range(len(rates)) for what in ("loss", "correct")]
    n, *totals = scored.agg(F.count("*"), *sums).first()
    return [
        RateScore(rate, n, loss / n, correct / n)
        for rate, loss, correct in zip(rates, totals[::2], totals[1::2], strict=True)
    ]
