"""Tables of several files, changed inputs and empty results."""

import struct

import numpy as np
from pyspark.sql import functions as F

from wardrobe.operators.model import DenseModel
from wardrobe.operators.train import TrainConfig, fit_classifier
from wardrobe.plans import jobs
from wardrobe.sources import model_store
from wardrobe.sources.tables import read_garment_images


def test_state_of_another_run_is_not_resumed(spark, sf0001, scratch):
    rows = jobs.load_images(spark, sf0001).limit(60)
    one = fit_classifier(spark, rows, TrainConfig(epochs=1, shards=2), state_dir=scratch).model
    other = fit_classifier(spark, rows, TrainConfig(epochs=1, shards=2, seed=5), state_dir=scratch).model
    again = fit_classifier(spark, rows, TrainConfig(epochs=1, shards=2), state_dir=scratch).model
    assert not np.array_equal(one.w1, other.w1)
    assert np.array_equal(one.w1, again.w1)


def test_saved_weights_keep_every_bit(spark, scratch):
    model = DenseModel(np.full((128, 784), -0.0), np.full(128, -0.0), np.full((10, 128), 0.1), np.zeros(10))
    model_store.save_model(spark, model, scratch)
    units = model_store.load_units(spark, scratch).collect()
    assert {struct.pack("d", w) for u in units if u.layer == 1 for w in u.weights} == {struct.pack("d", -0.0)}


def test_no_valid_image_and_repeated_calls(spark, sf0001, scratch):
    first = jobs.load_images(spark, sf0001)
    read_garment_images(spark, sf0001).withColumn("label", F.lit(99)).write.parquet(f"{scratch}/garment_images.parquet")
    assert jobs.load_images(spark, scratch).count() == 0
    assert first.count() > 0
