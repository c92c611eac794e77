"""Approximate profiles against brute force, the watermark count, and the
training jobs end to end on small made-up tables."""

import datetime as dt
import os

import numpy as np
import pytest

from tests import synthetic
from wardrobe.functions.classes import CLASS_NAMES
from wardrobe.plans import jobs, profile, training
from wardrobe.plans.common import curated


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["split"]: r for r in profile.approx_distinct_images(spark, sf001).collect()}
    exact = (
        curated(spark, sf001, ["image"])
        .selectExpr("split", "flatten(image) AS g")
        .distinct()
        .groupBy("split")
        .count()
        .collect()
    )
    for r in exact:
        est = got[r["split"]]["approx_distinct"]
        assert abs(est - r["count"]) <= 0.05 * r["count"]
        assert est <= got[r["split"]]["n_images"] * 1.05


def test_brightness_quantiles_rank_error(spark, sf001):
    rows = profile.approx_brightness_quantiles(spark, sf001).collect()
    per_split = {}
    for r in curated(spark, sf001, ["image"]).selectExpr(
        "split", "aggregate(flatten(image), 0L, (a, v) -> a + v) / 784D / 255D AS b"
    ).collect():
        per_split.setdefault(r["split"], []).append(r["b"])
    assert {(r["split"], r["q"]) for r in rows} == {(s, q) for s in per_split for q in profile.QUANTILES}
    for r in rows:
        values = np.sort(per_split[r["split"]])
        n = len(values)
        assert np.isclose(values, r["value"]).any()
        lo = np.searchsorted(values, r["value"] - 1e-12, side="left")
        hi = np.searchsorted(values, r["value"] + 1e-12, side="right")
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.fixture(scope="module")
def small_striped(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    synthetic.write_images(folder, synthetic.image_rows(350, seed=12))
    return folder


def test_training_history_and_train_then_predict(spark, small_striped, scratch):
    hist = training.training_history(spark, small_striped, seed=1).orderBy("epoch").collect()
    assert [r["epoch"] for r in hist] == list(range(1, 11))
    assert all(r["n"] == hist[0]["n"] for r in hist) and hist[-1]["loss"] < hist[0]["loss"]
    folder = os.path.join(scratch, "tp")
    line = training.train_and_predict(spark, small_striped, image_number=-1, folder=folder).first()["line"]
    holdout = jobs.holdout_table(spark, small_striped).orderBy("row_idx").collect()
    actual = CLASS_NAMES[holdout[-1]["label"]]
    assert line.startswith(" Prediction: ") and line.endswith(f"| Actual: {actual}")
    metrics = spark.read.parquet(f"{folder}/metrics").first()
    assert metrics["n"] == len(holdout) and metrics["accuracy"] >= 0.5


def test_distributed_fit_agreement_reports_both_runs(spark, sf001):
    rows = {r["mode"]: r for r in training.distributed_fit_agreement(spark, sf001, shards=4).collect()}
    seq, dist = rows["sequential"], rows["distributed"]
    assert seq["shards"] == 1 and dist["shards"] == 4 and seq["n"] == dist["n"]
    assert seq["accuracy_delta"] == 0.0
    assert dist["accuracy_delta"] == dist["accuracy"] - seq["accuracy"]
    # Shards of about 500 rows each: both runs meet the accuracy bar and agree.
    assert seq["accuracy"] >= 0.8 and dist["accuracy"] >= 0.8
    assert abs(dist["accuracy_delta"]) <= 0.02


def test_fit_agreement_trains_on_a_bounded_sample_and_the_whole_holdout(spark, sf0001, monkeypatch):
    counts = []
    real_fit = training.fit_classifier

    def counted(session, rows, cfg, **options):
        counts.append(rows.count())
        return real_fit(session, rows, cfg, **options)

    monkeypatch.setattr(training, "fit_classifier", counted)
    rows = training.distributed_fit_agreement(spark, sf0001, shards=2, training_images=60).collect()
    assert counts[0] == counts[1] and 30 <= counts[0] <= 90
    assert {r["n"] for r in rows} == {jobs.holdout_size(spark, sf0001)}


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_few_images_are_enough_to_learn(spark, small_striped, scratch, seed):
    metrics = training.run_train_job(spark, small_striped, scratch, seed=seed).first()
    assert metrics["n"] == 50 and metrics["accuracy"] >= 0.5


def test_fit_returns_the_saved_layout_of_a_model_that_works(spark, small_striped):
    units = training.fit(spark, small_striped, seed=3)
    assert units.columns == ["layer", "unit", "activation", "bias", "weights"]
    rows = units.collect()
    shapes = {(r["layer"], r["activation"], len(r["weights"])) for r in rows}
    assert len(rows) == 138 and shapes == {(1, "relu", 784), (2, "linear", 128)}
    assert np.isfinite([r["bias"] for r in rows]).all() and all(np.isfinite(r["weights"]).all() for r in rows)


def test_resumed_training_keeps_one_history(spark, small_striped):
    rows = training.resume_training(spark, small_striped, seed=1, stop_after=3).orderBy("epoch").collect()
    assert [(r["epoch"], r["resumed"]) for r in rows] == [(e, e > 3) for e in range(1, 11)]
    straight = training.training_history(spark, small_striped, seed=1).orderBy("epoch").collect()
    assert [r["loss"] for r in rows] == pytest.approx([r["loss"] for r in straight])
