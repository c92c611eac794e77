"""The distributed trainer: gradients, Adam, determinism, resume, learning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import synthetic
from wardrobe.operators.train import (
    N_PARAMS,
    ShardTrainer,
    TrainConfig,
    fit_classifier,
    initial_params,
    loss_and_gradient,
    prepare_training_rows,
    scaled_pixels,
)
from wardrobe.plans import training
from wardrobe.plans.training import training_rows


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    p = initial_params(3) + rng.normal(0, 0.01, N_PARAMS)
    x = rng.uniform(0, 1, (5, 784))
    y = rng.integers(0, 10, 5)
    g = np.zeros(N_PARAMS)
    loss_and_gradient(p, x, y, g)
    for i in rng.choice(N_PARAMS, 25, replace=False).tolist() + [N_PARAMS - 1, N_PARAMS - 11]:
        e = np.zeros(N_PARAMS)
        e[i] = 1e-6
        up = loss_and_gradient(p + e, x, y, np.zeros(N_PARAMS))[0] / 5
        down = loss_and_gradient(p - e, x, y, np.zeros(N_PARAMS))[0] / 5
        assert (up - down) / 2e-6 == pytest.approx(g[i], abs=1e-6)


def test_shard_trainer_is_plain_minibatch_adam():
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, (70, 784))
    y = rng.integers(0, 10, 70)
    cfg = TrainConfig(batch_size=32)
    p0 = initial_params(0)
    tr = ShardTrainer(p0, np.zeros(N_PARAMS), np.zeros(N_PARAMS), 0.0, cfg)
    for lo in range(0, 70, 9):  # slices of any size
        tr.feed(x[lo : lo + 9], y[lo : lo + 9])
    tr.finish()
    # Brute-force reference: batches 0-31, 32-63, 64-69.
    p, m, v = p0.copy(), np.zeros(N_PARAMS), np.zeros(N_PARAMS)
    for t, lo in enumerate(range(0, 70, 32), start=1):
        g = np.zeros(N_PARAMS)
        loss_and_gradient(p, x[lo : lo + 32], y[lo : lo + 32], g)
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        p = p - 0.001 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    assert tr.steps == 3 and tr.n == 70
    assert np.allclose(tr.p, p, atol=1e-12)


@pytest.fixture(scope="module")
def striped(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("striped"))
    synthetic.write_images(folder, synthetic.image_rows(700, seed=5))
    return folder


def test_fit_is_deterministic_and_layout_independent(spark, striped):
    cfg = TrainConfig(epochs=2, seed=11, shards=3)
    rows = training_rows(spark, striped)
    a = fit_classifier(spark, rows, cfg)
    b = fit_classifier(spark, rows.repartition(5), cfg)
    assert a.shards == 3
    assert np.array_equal(a.model.w1, b.model.w1) and np.array_equal(a.model.b2, b.model.b2)
    assert [h[1] for h in a.history] == [600, 600]


def test_resume_equals_an_uninterrupted_run(spark, striped, scratch):
    cfg = TrainConfig(epochs=3, seed=2, shards=2)
    rows = training_rows(spark, striped)
    straight = fit_classifier(spark, rows, cfg)
    fit_classifier(spark, rows, cfg, state_dir=f"{scratch}/state", stop_after=1)
    resumed = fit_classifier(spark, rows, cfg, state_dir=f"{scratch}/state")
    assert np.allclose(straight.model.w1, resumed.model.w1, atol=1e-12)
    assert [h[0] for h in resumed.history] == [1, 2, 3]
    assert np.allclose([h[2] for h in straight.history], [h[2] for h in resumed.history])


def test_training_learns_and_beats_chance(spark, striped, scratch):
    out = training.run_train_job(spark, striped, f"{scratch}/job", seed=0).first()
    assert out["n"] == 100
    assert out["accuracy"] >= 0.5
    hist = fit_classifier(spark, training_rows(spark, striped), TrainConfig(seed=0)).history
    assert len(hist) == 10 and hist[-1][2] < hist[0][2]
    assert all(0 <= h[3] <= 1 and np.isfinite(h[2]) for h in hist)


def test_more_shards_than_rows_and_bad_input(spark, scratch):
    synthetic.write_images(scratch, synthetic.image_rows(8, seed=1, test_every=100))
    rows = training_rows(spark, scratch)
    res = fit_classifier(spark, rows, TrainConfig(epochs=1, shards=50))
    assert res.history[0][1] == rows.count() == 7
    with pytest.raises(ValueError):
        fit_classifier(spark, rows.where(F.lit(False)), TrainConfig(epochs=1))
    bad = rows.withColumn("label", F.lit(12))
    with pytest.raises(Exception):
        fit_classifier(spark, bad, TrainConfig(epochs=1))


def test_several_averaging_rounds_per_epoch(spark, striped):
    rows = training_rows(spark, striped)
    res = fit_classifier(spark, rows, TrainConfig(epochs=2, seed=3, shards=2, rounds_per_epoch=3))
    assert [h[1] for h in res.history] == [600, 600]
    again = fit_classifier(spark, rows, TrainConfig(epochs=2, seed=3, shards=2, rounds_per_epoch=3))
    assert np.array_equal(res.model.w2, again.model.w2)
    assert res.history[1][2] < res.history[0][2]


def test_rounds_that_draw_no_rows_are_skipped(spark, scratch):
    synthetic.write_images(scratch, synthetic.image_rows(4, seed=2, test_every=100))
    rows = training_rows(spark, scratch)
    res = fit_classifier(spark, rows, TrainConfig(epochs=2, shards=2, rounds_per_epoch=9), state_dir=f"{scratch}/s")
    assert [h[1] for h in res.history] == [3, 3]
    resumed = fit_classifier(spark, rows, TrainConfig(epochs=2, shards=2, rounds_per_epoch=9), state_dir=f"{scratch}/s")
    assert np.array_equal(resumed.model.w1, res.model.w1)


def test_large_training_sets_get_more_shards(spark, striped, monkeypatch):
    assert training.training_config(spark, striped, seed=4).shards == TrainConfig.shards
    monkeypatch.setattr(training, "IMAGES_PER_SHARD", 100)
    cfg = training.training_config(spark, striped, seed=4)
    assert 6 <= cfg.shards <= 8  # 700 images, counted approximately
    units = training.fit(spark, striped, seed=4).orderBy("layer", "unit").collect()
    again = fit_classifier(spark, training_rows(spark, striped), cfg).model.to_rows()
    assert [list(u["weights"]) for u in units] == [list(r[-1]) for r in sorted(again)]


def test_train_job_uses_a_shard_for_every_so_many_images(spark, striped, scratch, monkeypatch):
    monkeypatch.setattr(training, "IMAGES_PER_SHARD", 200)
    seen = []
    real_fit = training.fit_classifier
    monkeypatch.setattr(training, "fit_classifier", lambda s, r, cfg, **o: seen.append(cfg.shards) or real_fit(s, r, cfg, **o))
    assert training.run_train_job(spark, striped, scratch, seed=0).first()["accuracy"] >= 0.5
    assert seen == [4]


@pytest.mark.parametrize("kind, size", [("smallint", 784), ("double", 8 * 784)])
def test_training_rows_hold_a_byte_for_each_whole_pixel(spark, striped, kind, size):
    rows = training_rows(spark, striped).withColumn("image", F.col("image").cast(f"array<array<{kind}>>"))
    if kind == "double":
        rows = rows.withColumn("image", F.expr("transform(image, r -> transform(r, v -> v / 2))"))
    packed = prepare_training_rows(spark, rows, 2).orderBy("image_id").toArrow()["x"].combine_chunks()
    assert {len(x) for x in packed.to_pylist()} == {size}
    images = [np.ravel(r["image"]) for r in rows.orderBy("image_id").collect()]
    assert np.array_equal(scaled_pixels(packed, np.float64), np.array(images) / 255)
    assert np.array_equal(scaled_pixels(packed[5:9]), np.array(images[5:9], np.float64).astype(np.float32) / np.float32(255))
