"""The pyspark.ml stages: fit, transform and a save/load round trip."""

import numpy as np

from tests import synthetic
from wardrobe.ml import GarmentClassifier, GarmentClassifierModel
from wardrobe.plans.common import curated


def test_estimator_model_round_trip(spark, scratch):
    synthetic.write_images(scratch, synthetic.image_rows(200, seed=2))
    valid = curated(spark, scratch, ["image"])
    train = valid.where("split = 'train'")
    test = valid.where("split = 'test'")
    model = GarmentClassifier(epochs=2, seed=4, shards=2).fit(train)
    assert len(model.history) == 2
    scored = {r["image_id"]: (r["prediction"], r["logits"]) for r in model.transform(test).collect()}
    path = f"{scratch}/model"
    model.write().overwrite().save(path)
    again = GarmentClassifierModel.load(path)
    assert np.array_equal(again.dense.w1, model.dense.w1)
    rescored = {r["image_id"]: (r["prediction"], r["logits"]) for r in again.transform(test).collect()}
    assert rescored == scored


def test_scaler_and_flattener_stages(spark):
    from pyspark.ml import Pipeline

    from wardrobe.ml import ImageFlattener, PixelScaler

    df = spark.createDataFrame([([[0, 255], [51, 102]],)], "image array<array<smallint>>")
    pipe = Pipeline(stages=[PixelScaler(), ImageFlattener(inputCol="scaled", outputCol="f", scale=False)])
    row = pipe.fit(df).transform(df).first()
    assert row["scaled"] == [[0.0, 1.0], [0.2, 0.4]]
    assert row["f"] == [0.0, 1.0, 0.2, 0.4]
    assert ImageFlattener().transform(df).first()["features"] == [0.0, 1.0, 0.2, 0.4]
