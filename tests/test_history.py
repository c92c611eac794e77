"""Any past state of the curated images can be rebuilt from their history."""

import pytest
from pyspark.sql import functions as F

from wardrobe.operators.curate import curated_valid
from wardrobe.plans.common import raw_images
from wardrobe.plans.history import image_history


@pytest.mark.parametrize("share", [0.3, 0.7, 1.0])
def test_history_gives_the_curated_images_of_any_time(spark, odd_dir, share):
    raw = raw_images(spark, odd_dir)
    time = F.lit(raw.selectExpr(f"percentile_approx(ingested_at, {share}) AS t").first()["t"])
    then = image_history(raw).where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
    columns = ["image_id", "split", "label", "image", "source", "captured_at"]
    known = curated_valid(raw.where(F.col("ingested_at") <= time))
    assert then.count() > 0
    assert sorted(then.select(columns).collect()) == sorted(known.select(columns).collect())
