"""Distance from the usual looks of a class against a singular value decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import synthetic
from wardrobe.plans import outliers
from wardrobe.plans.common import curated


def plain(rows, components=10):
    label = np.array([r["label"] for r in rows])
    train = np.array([r["split"] == "train" for r in rows])
    x = np.array([np.ravel(r["image"]) for r in rows], float) / 255
    out = {r["image_id"]: (None, None) for r in rows}
    for k in np.unique(label):
        own = label == k
        if (own & train).sum() >= 12:
            mean = x[own & train].mean(axis=0)
            _, size, directions = np.linalg.svd(x[own & train] - mean, full_matrices=False)
            directions = directions[:components][size[:components] > 1e-6]
            apart = x - mean
            error = np.linalg.norm(apart - apart @ directions.T @ directions, axis=1)
            usual = error[own & train].mean()
            out |= {rows[i]["image_id"]: (error[i], error[i] / usual) for i in np.flatnonzero(own)}
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_errors_equal_a_decomposition(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = curated(spark, tables, ["image"]).collect()
    expected = plain(rows)
    got = outliers.outlier_images(spark, tables)
    assert got.columns == ["image_id", "split", "label", "error", "ratio"]
    got = got.collect()
    assert len(got) == len(rows)
    for r in got:
        want = expected[r["image_id"]]
        assert (r["error"], r["ratio"]) == (want if want[0] is None else pytest.approx(want, abs=1e-6))


def test_a_class_that_never_varies(spark, scratch):
    rows = synthetic.image_rows(40, test_every=10)
    for r in rows:
        r["label"], r["image"] = 3, rows[0]["image"]
    rows[5] |= {"image": [[0] * 28] * 28, "split": "test"}
    synthetic.write_images(scratch, rows)
    got = outliers.outlier_images(spark, scratch).orderBy(F.desc("error")).collect()
    assert got[0]["image_id"] == rows[5]["image_id"] and got[0]["error"] > 1 > 1e-6 > got[1]["error"]
