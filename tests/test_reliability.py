"""Intervals, temperatures and blanked patches against plain computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import synthetic
from wardrobe.operators.bootstrap import resampled_means
from wardrobe.plans import evaluation, reliability


@pytest.fixture(scope="module")
def no_holdout(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-holdout"))
    synthetic.write_images(folder, synthetic.image_rows(6, test_every=100)[1:])
    synthetic.write_model(folder, {i: synthetic.random_model_units(i) for i in (1, 2)})
    return folder


def test_intervals_agree_with_drawing_with_replacement(spark, sf001):
    got = {r["model_id"]: r for r in reliability.accuracy_intervals(spark, sf001).collect()}
    assert sum(r["win_share"] for r in got.values()) == pytest.approx(1) and sorted(got) == [1, 2]
    measures = {}
    for model_id in got:
        scored = evaluation.scored_holdout(spark, sf001, model_id).orderBy("image_id")
        rows = scored.select((F.col("label") == F.col("prediction")).cast("int"), evaluation.row_cross_entropy("logits", "label"))
        measures[model_id] = np.array(rows.collect(), float).T
    n = measures[1].shape[1]
    rng = np.random.default_rng(5)
    counts = rng.multinomial(n, np.full(n, 1 / n), 20_000)
    means = {i: counts @ m.T / n for i, m in measures.items()}
    assert got[1]["win_share"] == pytest.approx(np.mean(means[1][:, 1] <= means[2][:, 1]), abs=0.05)
    for model_id, row in got.items():
        assert row["n"] == n
        for column, name in enumerate(("accuracy", "loss")):
            assert row[name] == pytest.approx(measures[model_id][column].mean())
            low, high = np.quantile(means[model_id][:, column], [0.025, 0.975])
            allowed = max(0.15 * (high - low), 1 / n if name == "accuracy" else 0) + 1e-9
            assert abs(row[f"{name}_low"] - low) <= allowed and abs(row[f"{name}_high"] - high) <= allowed


def test_resamples_do_not_depend_on_the_layout(spark):
    rows = spark.range(500).select("id", F.array(F.col("id") * 1.0, F.lit(1.0)).alias("values"))
    one, other = (
        {r["resample"]: r["means"] for r in resampled_means(rows.repartition(p), 2, 50, 3).collect()} for p in (1, 7)
    )
    assert len(one) == 50 and all(one[r] == pytest.approx(other[r]) for r in one) and one[0][1] == 1.0


def test_temperature_minimises_the_loss_of_the_other_half(spark, sf001):
    scored = {r["image_id"]: r for r in evaluation.scored_holdout(spark, sf001, 2).collect()}
    got = reliability.calibrated_confidence(spark, sf001).collect()
    assert len(got) == len(scored) and len({r["temperature"] for r in got}) == 2
    for half in (0, 1):
        temperature = next(r["temperature"] for r in got if r["image_id"] % 2 == half)
        others = [r for i, r in scored.items() if i % 2 != half]
        z, y = np.array([r["logits"] for r in others]), np.array([r["label"] for r in others])

        def loss(t):
            return np.mean(np.log(np.exp((z - z.max(axis=1, keepdims=True)) / t).sum(axis=1)) + (z.max(axis=1) - z[range(len(y)), y]) / t)

        grid = np.geomspace(0.05, 20, 4000)
        assert loss(temperature) <= min(map(loss, grid)) + 1e-12
    for r in got:
        z = np.array(scored[r["image_id"]]["logits"]) / r["temperature"]
        assert r["calibrated_confidence"] == pytest.approx(100 / np.exp(z - z.max()).sum())
        assert r["prediction"] == scored[r["image_id"]]["prediction"]


def test_temperature_at_its_bounds_and_without_images(spark):
    rows = [(0, [3.0, 0.0], 0), (0, [0.0, 2.0], 1), (1, [3.0, 0.0], 1), (1, [0.0, 2.0], 0)]
    frame = spark.createDataFrame(rows, "half int, logits array<double>, label int")
    assert reliability.fit_temperatures(frame, "half", (0, 1, 2)) == pytest.approx({0: 0.05, 1: 20.0, 2: 1.0})


def test_an_empty_holdout(spark, no_holdout):
    patches = reliability.occlusion_sensitivity(spark, no_holdout).collect()
    assert len(patches) == 49 and all(tuple(r)[2:] == (0, None, None, 0) for r in patches)
    intervals = reliability.accuracy_intervals(spark, no_holdout).collect()
    assert [tuple(r) for r in intervals] == [(i, 0, *[None] * 7) for i in (1, 2)]
    assert reliability.calibrated_confidence(spark, no_holdout).count() == 0
    assert reliability.weak_slices(spark, no_holdout).count() == 0
