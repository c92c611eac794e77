"""Model checks, the Arrow forward pass against NumPy, and the model store."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import synthetic
from wardrobe.operators import forward
from wardrobe.operators.model import DenseModel, UnusableModelError, load_model, model_checks
from wardrobe.plans import evaluation
from wardrobe.sources import model_store
from wardrobe.sources.tables import read_model_weights


def damaged_models():
    good = synthetic.random_model_units(1)
    missing = good[:-1]
    repeated = good + [good[5]]
    wide = [(l, u, a, b, w + [0.0]) if (l, u) == (1, 3) else (l, u, a, b, w) for l, u, a, b, w in good]
    wrong_act = [(l, u, "sigmoid" if l == 1 else a, b, w) for l, u, a, b, w in good]
    nan = [(l, u, a, math.nan if (l, u) == (2, 0) else b, w) for l, u, a, b, w in good]
    extra = good + [(3, 0, "linear", 0.0, [0.0] * 10)]
    conflicting = good + [(2, 1, "linear", 9.0, [0.0] * 128)]
    return {1: good, 2: missing, 3: repeated, 4: wide, 5: wrong_act, 6: nan, 7: extra, 8: conflicting}


def test_model_checks_report_each_problem(spark, scratch):
    synthetic.write_model(scratch, damaged_models())
    got = {r["model_id"]: (list(r["problems"]), r["usable"]) for r in model_checks(read_model_weights(spark, scratch)).collect()}
    assert got == {
        1: ([], True),
        2: (["missing_unit"], False),
        3: (["repeated_unit"], True),
        4: (["bad_width"], False),
        5: (["bad_activation"], False),
        6: (["not_finite"], False),
        7: (["extra_unit"], False),
        8: (["extra_unit"], False),
    }
    weights = read_model_weights(spark, scratch)
    assert isinstance(load_model(weights, 3), DenseModel)
    for bad in (2, 4, 9, None):
        with pytest.raises(UnusableModelError):
            load_model(weights, bad)


def test_arrow_forward_pass_matches_numpy(spark, scratch):
    synthetic.write_images(scratch, synthetic.image_rows(40, seed=3))
    synthetic.write_model(scratch, {1: synthetic.random_model_units(2)})
    model = load_model(read_model_weights(spark, scratch), 1)
    scored = evaluation.predict(spark, scratch, model_id=1).collect()
    images = {r["image_id"]: r for r in synthetic.image_rows(40, seed=3)}
    for row in scored:
        x = np.array(images[row["image_id"]]["image"], dtype=float).reshape(1, 784) / 255.0
        want = model.logits(x)[0]
        assert np.allclose(row["logits"], want, rtol=0, atol=1e-9)
        p = np.exp(want - want.max())
        p /= p.sum()
        assert row["prediction"] == int(np.argmax(p))
        assert row["confidence"] == pytest.approx(100 * p.max())


def test_forward_pass_rejects_malformed_input(spark):
    model = DenseModel.from_rows(
        [{"layer": l, "unit": u, "bias": b, "weights": w} for l, u, a, b, w in synthetic.random_model_units(0)]
    )
    df = spark.createDataFrame([([0.0] * 783,)], "f array<double>")
    with pytest.raises(Exception):
        df.select(forward.logits(spark, model, "f")).collect()
    df = spark.createDataFrame([([float("nan")] * 784,)], "f array<double>")
    with pytest.raises(Exception):
        df.select(forward.logits(spark, model, "f")).collect()


def test_model_store_round_trip_and_refusal(spark, scratch):
    synthetic.write_model(scratch, damaged_models())
    weights = read_model_weights(spark, scratch)
    path = f"{scratch}/saved"
    units = weights.where(F.col("model_id") == 3).drop("model_id")  # has an exact repeat
    model_store.save_units(spark, units, path)
    model_store.save_units(spark, units, path)  # overwriting replaces
    back = sorted(model_store.load_units(spark, path).collect(), key=lambda r: (r["layer"], r["unit"]))
    want = sorted({tuple(u[:4]) + (tuple(u[4]),): u for u in damaged_models()[1]}.values(), key=lambda u: (u[0], u[1]))
    assert len(back) == 138
    for r, u in zip(back, want):
        assert (r["layer"], r["unit"], r["activation"], r["bias"], list(r["weights"])) == (u[0], u[1], u[2], u[3], u[4])
    with pytest.raises(UnusableModelError):
        model_store.save_units(spark, weights.where(F.col("model_id") == 4).drop("model_id"), f"{scratch}/bad")


def test_column_dense_layer_matches_arrow_logits(spark, scratch):
    from wardrobe.functions.scoring import dense_layer

    synthetic.write_images(scratch, synthetic.image_rows(30, seed=8))
    synthetic.write_model(scratch, {1: synthetic.random_model_units(6)})
    model = load_model(read_model_weights(spark, scratch), 1)
    hidden = evaluation.dense_hidden(spark, scratch, model_id=1)
    logits = {r["image_id"]: r["logits"] for r in evaluation.predict(spark, scratch, model_id=1).collect()}
    col = dense_layer("hidden", model.w2.tolist(), model.b2.tolist(), relu=False)
    for r in hidden.select("image_id", col.alias("z")).collect():
        assert np.allclose(r["z"], logits[r["image_id"]], atol=1e-9)
