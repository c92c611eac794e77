"""Column expressions on small rows built here, odd values included."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardrobe.functions import (
    argmax,
    class_name,
    confidence,
    flat_scaled,
    image_problem,
    parse_position,
    parse_position_value,
    result_line,
    row_cross_entropy,
    scale_image,
    softmax,
)
from wardrobe.functions.classes import CLASS_NAMES


def one(spark, expr, data, schema):
    return spark.createDataFrame(data, schema).select(expr.alias("v")).collect()


def test_scale_and_flatten_small_image(spark):
    df = spark.createDataFrame([([[0, 255], [51, 102]],)], "image array<array<smallint>>")
    row = df.select(flat_scaled("image").alias("f"), scale_image("image").alias("s")).first()
    assert row["f"] == [0.0, 1.0, 0.2, 0.4]
    assert row["s"] == [[0.0, 1.0], [0.2, 0.4]]


def test_softmax_does_not_overflow(spark):
    (r,) = one(spark, softmax("z"), [([1000.0, 999.0],)], "z array<double>")
    assert r["v"] == pytest.approx([0.731059, 0.268941], abs=1e-6)


def test_cross_entropy_of_equal_logits(spark):
    rows = one(spark, row_cross_entropy("z", "y"), [([0.5] * 10, 3), ([0.5] * 10, 9)], "z array<double>, y int")
    assert [r["v"] for r in rows] == pytest.approx([math.log(10)] * 2)


def test_argmax_first_index_wins(spark):
    (r,) = one(spark, argmax("p"), [([1.0, 3.0, 3.0],)], "p array<double>")
    assert r["v"] == 1


def test_confidence_is_per_row(spark):
    rows = one(spark, confidence("p"), [([0.9, 0.1],), ([0.4, 0.6],)], "p array<double>")
    assert [r["v"] for r in rows] == pytest.approx([90.0, 60.0])


def test_result_line_rounds_half_to_even(spark):
    data = [(12.5,), (13.5,), (9.4,), (99.5,)]
    rows = one(spark, result_line(F.lit("Bag"), "c", F.lit("Sandal")), data, "c double")
    pcts = [r["v"].split("Confidence: ")[1].split("%")[0] for r in rows]
    assert pcts == ["12", "14", " 9", "100"]
    assert rows[0]["v"] == " Prediction: Bag | Confidence: 12% | Actual: Sandal"


def test_class_names_and_out_of_range_labels(spark):
    rows = one(spark, class_name("y"), [(i,) for i in range(10)], "y int")
    assert tuple(r["v"] for r in rows) == CLASS_NAMES
    for bad in (10, -1, None):
        with pytest.raises(Exception):
            one(spark, class_name("y"), [(bad,)], "y int")


def test_validation_rules_in_order(spark):
    good = [[7] * 28 for _ in range(28)]
    short = good[:27]
    narrow = [r[:] for r in good]
    narrow[3] = narrow[3][:27]
    null_row = [r[:] for r in good]
    null_row[5] = None
    null_px = [r[:] for r in good]
    null_px[0][0] = None
    big = [r[:] for r in good]
    big[27][27] = 256
    negative = [r[:] for r in good]
    negative[1][1] = -1
    cases = [
        (" Train ", 3, good, None),
        ("validation", 3, good, "split"),
        (None, 3, good, "split"),
        ("test", 10, good, "label"),
        ("test", None, None, "label"),
        ("test", 1, None, "null_image"),
        ("test", 1, short, "shape"),
        ("test", 1, narrow, "shape"),
        ("test", 1, null_row, "shape"),
        ("test", 1, null_px, "null_pixel"),
        ("test", 1, big, "pixel_range"),
        ("test", 1, negative, "pixel_range"),
    ]
    df = spark.createDataFrame(
        [(s, y, img) for s, y, img, _ in cases], "split string, label int, image array<array<smallint>>"
    )
    got = [r["r"] for r in df.select(image_problem("split", "label", "image").alias("r")).collect()]
    assert got == [want for *_, want in cases]


def test_position_parsing(spark):
    texts = ["0", " 4 ", "+3", "-1", "12.0", "", "image-5", None, "99999999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ok, value = parse_position("t")
    rows = df.select(ok.alias("ok"), value.alias("v")).collect()
    assert [r["ok"] for r in rows] == [True, True, True, True, False, False, False, False, True]
    assert [r["v"] for r in rows][:4] == [0, 4, 3, -1]
    assert rows[-1]["v"] > 10**17
    assert parse_position_value(" 7 ") == 7
    assert parse_position_value(-2) == -2
    for bad in ("12.0", "", "x", None, True):
        with pytest.raises(IndexError):
            parse_position_value(bad)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.floats(-50, 50, allow_nan=False), min_size=2, max_size=10),
    st.floats(-100, 100, allow_nan=False),
)
def test_softmax_sums_to_one_and_ignores_shift(spark, logits, shift):
    df = spark.createDataFrame([(logits, [z + shift for z in logits])], "a array<double>, b array<double>")
    row = df.select(softmax("a").alias("pa"), softmax("b").alias("pb")).first()
    assert sum(row["pa"]) == pytest.approx(1.0, abs=1e-12)
    assert row["pa"] == pytest.approx(row["pb"], abs=1e-9)


def test_zip_class_labels_both_readings(spark, sf001):
    from wardrobe.plans import profile

    literal = profile.zip_class_labels(spark, sf001).orderBy("position").collect()
    intent = profile.zip_class_labels(spark, sf001, labels="distinct").orderBy("position").collect()
    assert [r["class_name"] for r in literal] == list(CLASS_NAMES)
    assert [(r["label"], r["class_name"]) for r in intent] == list(enumerate(CLASS_NAMES))


def test_utc_date_parts_ignore_session_time_zone(spark):
    import datetime as dt

    from wardrobe.functions.times import utc_date, utc_month

    ts = dt.datetime(2025, 2, 28, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_month(spark, "ts").alias("m"), utc_date(spark, "ts").alias("d")).first()
            assert (row["m"], row["d"]) == ("2025-02", dt.date(2025, 2, 28))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_shell_runner_writes_a_query_result(spark, sf0001, scratch):
    from wardrobe.__main__ import main

    out = f"{scratch}/counts.parquet"
    main(["plans.profile.split_counts", sf0001, "--out", out])
    rows = {r["split"]: r["n_images"] for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"train", "test"} and all(v > 0 for v in rows.values())
