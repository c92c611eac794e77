"""Saved-model checks and loading.

A model is stored as one row per unit (``model_weights`` layout). Checks run
as Spark aggregations over the rows, so a damaged or oversized save is caught
before anything reaches the driver; only a model that passes (exactly 138
units of known widths, about 0.8 MB) is collected and broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUTS = 784
HIDDEN = 128
CLASSES = 10
# Layer number -> (unit count, weights per unit, activation).
LAYOUT = {1: (HIDDEN, INPUTS, "relu"), 2: (CLASSES, HIDDEN, "linear")}
TOTAL_UNITS = HIDDEN + CLASSES
PROBLEM_CODES = ("bad_activation", "bad_width", "extra_unit", "missing_unit", "not_finite", "repeated_unit")


def _is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _expected_unit(layer: Column, unit: Column) -> Column:
    cond = F.lit(False)
    for lay, (units, _, _) in LAYOUT.items():
        cond = cond | ((layer == lay) & unit.between(0, units - 1))
    return cond


def _width_ok(layer: Column, weights: Column) -> Column:
    ok = F.lit(True)
    for lay, (_, width, _) in LAYOUT.items():
        width_matches = weights.isNotNull() & (F.size(weights) == width)
        ok = ok & F.when(layer == lay, width_matches).otherwise(F.lit(True))
    return ok


def _activation_ok(layer: Column, activation: Column) -> Column:
    ok = F.lit(True)
    for lay, (_, _, act) in LAYOUT.items():
        ok = ok & F.when(layer == lay, F.coalesce(activation == act, F.lit(False))).otherwise(F.lit(True))
    return ok


def model_checks(weights: DataFrame) -> DataFrame:
    """One row per model_id: n_rows (distinct rows), problems, usable."""
    distinct = weights.groupBy("model_id", "layer", "unit", "activation", "bias", "weights").agg(
        F.count(F.lit(1)).alias("copies")
    )
    flagged = distinct.select(
        "model_id",
        "layer",
        "unit",
        "copies",
        _width_ok(F.col("layer"), F.col("weights")).alias("width_ok"),
        _activation_ok(F.col("layer"), F.col("activation")).alias("act_ok"),
        (
            _is_finite(F.col("bias"))
            & F.coalesce(F.forall("weights", _is_finite), F.lit(False))
        ).alias("finite"),
    )
    per_unit = flagged.groupBy("model_id", "layer", "unit").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("copies").alias("max_copies"),
        F.min(F.col("width_ok").cast("int")).alias("width_ok"),
        F.min(F.col("act_ok").cast("int")).alias("act_ok"),
        F.min(F.col("finite").cast("int")).alias("finite"),
    )
    expected = _expected_unit(F.col("layer"), F.col("unit"))
    per_model = per_unit.groupBy("model_id").agg(
        F.sum("versions").alias("n_rows"),
        F.max("max_copies").alias("max_copies"),
        F.sum(F.when(expected, 1).otherwise(0)).alias("expected_units"),
        F.max(F.when(~expected | (F.col("versions") > 1), 1).otherwise(0)).alias("extra"),
        F.min("width_ok").alias("width_ok"),
        F.min("act_ok").alias("act_ok"),
        F.min("finite").alias("finite"),
    )
    codes = F.array(
        F.when(F.col("act_ok") == 0, F.lit("bad_activation")),
        F.when(F.col("width_ok") == 0, F.lit("bad_width")),
        F.when(F.col("extra") == 1, F.lit("extra_unit")),
        F.when(F.col("expected_units") < TOTAL_UNITS, F.lit("missing_unit")),
        F.when(F.col("finite") == 0, F.lit("not_finite")),
        F.when(F.col("max_copies") > 1, F.lit("repeated_unit")),
    )
    problems = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return per_model.select(
        "model_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        problems.alias("problems"),
        (F.size(F.array_remove(problems, "repeated_unit")) == 0).alias("usable"),
    )


def model_summary(weights: DataFrame) -> DataFrame:
    """Units, weight values and parameters per (model_id, layer); repeats once."""
    distinct = weights.dropDuplicates(["model_id", "layer", "unit", "activation", "bias", "weights"])
    return distinct.groupBy("model_id", "layer").agg(
        F.countDistinct("unit").alias("units"),
        F.sum(F.size("weights")).cast("long").alias("weights"),
    ).select(
        "model_id", "layer", "units", "weights", (F.col("weights") + F.col("units")).alias("parameters")
    )


class UnusableModelError(ValueError):
    """The model is absent or fails the completeness and shape checks."""


@dataclass(frozen=True)
class DenseModel:
    """Parameters of the 784-128-10 network, held on the driver."""

    w1: np.ndarray  # (128, 784): weights of hidden unit j from input i
    b1: np.ndarray  # (128,)
    w2: np.ndarray  # (10, 128)
    b2: np.ndarray  # (10,)

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1.T + self.b1, 0.0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x) @ self.w2.T + self.b2

    def to_rows(self) -> list[tuple]:
        """Rows (layer, unit, activation, bias, weights) in the saved layout."""
        rows = []
        for j in range(self.w1.shape[0]):
            rows.append((1, j, "relu", float(self.b1[j]), [float(v) for v in self.w1[j]]))
        for k in range(self.w2.shape[0]):
            rows.append((2, k, "linear", float(self.b2[k]), [float(v) for v in self.w2[k]]))
        return rows

    @staticmethod
    def from_rows(rows) -> "DenseModel":
        """Build from rows with fields layer, unit, bias, weights (checked layout)."""
        w1 = np.zeros((HIDDEN, INPUTS))
        b1 = np.zeros(HIDDEN)
        w2 = np.zeros((CLASSES, HIDDEN))
        b2 = np.zeros(CLASSES)
        seen = set()
        for r in rows:
            key = (r["layer"], r["unit"])
            seen.add(key)
            if r["layer"] == 1:
                w1[r["unit"]] = r["weights"]
                b1[r["unit"]] = r["bias"]
            else:
                w2[r["unit"]] = r["weights"]
                b2[r["unit"]] = r["bias"]
        if len(seen) != TOTAL_UNITS:
            raise UnusableModelError(f"expected {TOTAL_UNITS} units, found {len(seen)}")
        return DenseModel(w1, b1, w2, b2)


def ensure_usable(weights: DataFrame, model_id) -> None:
    """Raise UnusableModelError unless ``model_id`` passes every check."""
    if model_id is None:
        raise UnusableModelError("no model given")
    checks = model_checks(weights.where(F.col("model_id") == F.lit(model_id))).collect()
    if not checks:
        raise UnusableModelError(f"model {model_id} does not exist")
    if not checks[0]["usable"]:
        raise UnusableModelError(f"model {model_id} is unusable: {list(checks[0]['problems'])}")


def load_model(weights: DataFrame, model_id, checked: bool = False) -> DenseModel:
    """Check a saved model with Spark, then collect its 138 units.

    ``checked=True`` skips the checks for a model the caller has already
    found usable in ``model_checks``.
    """
    if not checked:
        ensure_usable(weights, model_id)
    rows = (
        weights.where(F.col("model_id") == F.lit(model_id))
        .select("layer", "unit", "bias", "weights")
        .dropDuplicates(["layer", "unit"])
        .collect()
    )
    return DenseModel.from_rows(rows)
