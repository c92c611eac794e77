"""Choosing a learning rate by cross-validation, on made-up striped images."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import synthetic
from wardrobe.operators.cross_validation import cross_validate, fold_of
from wardrobe.operators.train import TrainConfig, fit_classifier
from wardrobe.plans import training
from wardrobe.sources import model_store


@pytest.fixture(scope="module")
def striped(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("striped"))
    synthetic.write_images(folder, synthetic.image_rows(350, seed=21))
    return folder


def test_each_image_is_scored_by_a_model_that_has_not_seen_it(spark, striped):
    rows = training.training_rows(spark, striped)
    config = TrainConfig(epochs=2, seed=5)
    scores = cross_validate(spark, rows, (0.001, 0.01), 3, config)
    for score in scores:
        loss, correct, n = 0.0, 0, 0
        for fold in range(3):  # one model after the other
            cfg = TrainConfig(epochs=2, seed=5, learning_rate=score.learning_rate)
            model = fit_classifier(spark, rows.where(fold_of(3, 5) != fold), cfg).model
            held_out = rows.where(fold_of(3, 5) == fold).withColumn("image", F.expr("transform(image, r -> transform(r, v -> v / 255D))"))
            m = training.evaluate_model_on(spark, held_out, model).first()
            loss, correct, n = loss + m["loss"] * m["n"], correct + round(m["accuracy"] * m["n"]), n + m["n"]
        assert (score.n, score.accuracy) == (n, correct / n) and score.loss == pytest.approx(loss / n)
    assert scores[0].n == 300


def test_the_best_rate_is_used_for_the_saved_model(spark, striped, scratch):
    table = training.tune_classifier(spark, striped, seed=1, folder=scratch)
    assert table.columns == ["learning_rate", "n", "loss", "accuracy", "chosen"]
    rows = table.collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and [r["n"] for r in rows] == [300] * 3 and chosen[0]["accuracy"] >= 0.5
    assert chosen[0] == min(rows, key=lambda r: (-r["accuracy"], r["loss"], r["learning_rate"]))
    saved = model_store.load_saved_model(spark, f"{scratch}/model")
    cfg = TrainConfig(seed=1, learning_rate=chosen[0]["learning_rate"])
    assert np.allclose(saved.w1, fit_classifier(spark, training.training_rows(spark, striped), cfg).model.w1)


def test_one_image_or_none(spark, striped):
    rows = training.training_rows(spark, striped)
    one = rows.where("image_id = 1001")
    assert [s.n for s in cross_validate(spark, one, (0.001,), 3, TrainConfig(epochs=1))] == [1]
    with pytest.raises(ValueError):
        cross_validate(spark, rows.limit(0), (0.001,))
