"""Expressions over logits and probabilities, all JVM-side and overflow-safe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for the row, not for each element."""
    return F.transform(F.array(value), use)[0]


def softmax(logits: Column | str) -> Column:
    """exp(z - max z) / sum exp(z - max z): finite for any finite logits."""
    z = _col(logits)
    powers = _with(F.array_max(z), lambda m: F.transform(z, lambda v: F.exp(v - m)))
    return _with(powers, lambda e: _with(_sum(e), lambda s: F.transform(e, lambda v: v / s)))


def argmax(values: Column | str) -> Column:
    """0-based index of the largest value; the first index wins a tie."""
    v = _col(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def confidence(probabilities: Column | str) -> Column:
    """Largest probability of the row as a percentage."""
    return F.array_max(_col(probabilities)) * 100.0


def row_cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """max z + ln(sum exp(z - max z)) - z[label], without overflow."""
    z = _col(logits)
    m = F.array_max(z)
    lse = m + F.log(_sum(F.transform(z, lambda v: F.exp(v - m))))
    return lse - F.get(z, _col(label))


def result_line(predicted_name: Column | str, confidence_pct: Column | str, actual_name: Column | str) -> Column:
    """' Prediction: NAME | Confidence: PP% | Actual: NAME'.

    The percentage is rounded half to even and right-aligned to width 2.
    """
    pct = F.bround(_col(confidence_pct), 0).cast("int")
    return F.format_string(
        " Prediction: %s | Confidence: %2d%% | Actual: %s",
        _col(predicted_name),
        pct,
        _col(actual_name),
    )


def dense_layer(inputs: Column | str, weights, biases, relu: bool) -> Column:
    """A narrow dense layer as a JVM expression: one dot product per unit.

    ``weights`` is a list of per-unit weight lists and ``biases`` a list of
    floats; they become array literals, so this suits small layers (such as
    the 128-to-10 output layer). Wide layers belong in the Arrow forward pass.
    """
    x = _col(inputs)
    units = []
    for w, b in zip(weights, biases):
        w_arr = F.array(*[F.lit(float(v)) for v in w])
        dot = F.aggregate(F.zip_with(x, w_arr, lambda a, c: a * c), F.lit(float(b)), lambda acc, v: acc + v)
        units.append(F.greatest(dot, F.lit(0.0)) if relu else dot)
    return F.array(*units)
