"""Jobs over small made-up tables with versions, repeats and dirt."""

import datetime as dt
import os

import pytest

from tests import synthetic
from tests.compare import spark_rows
from wardrobe.plans import jobs
from wardrobe.plans.common import curated
from wardrobe.streaming import ingest


def dirty_rows():
    rows = synthetic.image_rows(60, seed=9)
    base = {r["image_id"]: r for r in rows}
    extra = []
    # Exact repeats of a row (re-ingested file).
    extra.append(dict(base[1003]))
    # A later corrected version of an image.
    v2 = dict(base[1004], label=(base[1004]["label"] + 1) % 10, ingested_at=base[1004]["ingested_at"] + dt.timedelta(days=3))
    extra.append(v2)
    # A later invalid version hides an earlier valid one.
    extra.append(dict(base[1007], label=255, ingested_at=base[1007]["ingested_at"] + dt.timedelta(days=1)))
    # Dirty splits and a pixel out of range.
    rows[10] = dict(rows[10], split="  TeSt ")
    rows[11] = dict(rows[11], split="validation")
    bad = [list(r) for r in rows[12]["image"]]
    bad[0][0] = 300
    rows[12] = dict(rows[12], image=bad)
    return rows + extra


@pytest.fixture()
def dirty(scratch):
    synthetic.write_images(scratch, dirty_rows())
    synthetic.write_model(scratch, {1: synthetic.random_model_units(4)})
    return scratch


def test_curation_rules_and_input_order(spark, dirty, scratch):
    valid = {r["image_id"]: r for r in curated(spark, dirty).collect()}
    assert 1007 not in valid and 1011 not in valid and 1012 not in valid
    assert valid[1010]["split"] == "test"
    assert valid[1004]["label"] == (dirty_rows()[4]["label"] + 1) % 10
    reordered = os.path.join(scratch, "reordered")
    synthetic.write_images(reordered, list(reversed(dirty_rows())))
    assert spark_rows(curated(spark, reordered))[0] == spark_rows(curated(spark, dirty))[0]
    written = jobs.load_images(spark, dirty, out_dir=os.path.join(scratch, "out"))
    assert spark_rows(written)[0] == spark_rows(curated(spark, dirty))[0]


def test_holdout_positions_and_single_scaling(spark, dirty, scratch):
    holdout = jobs.holdout_table(spark, dirty, os.path.join(scratch, "h")).collect()
    holdout.sort(key=lambda r: r["image_id"])
    assert [r["row_idx"] for r in holdout] == list(range(len(holdout)))
    raw = {r["image_id"]: r["image"] for r in dirty_rows()}
    for r in holdout:
        assert r["image"] == [[v / 255 for v in row] for row in raw[r["image_id"]]]


def test_example_at_positions(spark, dirty):
    rows = jobs.example_at(spark, dirty, positions=("0", -1, 3, 3)).collect()
    n = jobs.holdout_table(spark, dirty).count()
    assert sorted((r["position"], r["row_idx"]) for r in rows) == sorted([(0, 0), (-1, n - 1), (3, 3), (3, 3)])
    for bad in ([n], [-n - 1], ["1.5"], ["x"]):
        with pytest.raises(IndexError):
            jobs.example_at(spark, dirty, positions=bad)


def test_prediction_requests_statuses(spark, dirty):
    synthetic.write_model(dirty, {1: synthetic.random_model_units(4), 3: synthetic.random_model_units(4)[:-1]})
    n = jobs.holdout_table(spark, dirty).count()
    runs = [
        (1, 1, "0", "team-a"),
        (1, 1, "0", "team-a"),  # retried submission
        (2, 1, " -1 ", "team-a"),
        (3, 1, "+2", None),
        (4, 1, "12.0", "team-b"),
        (5, 1, str(n), "team-b"),
        (6, 3, "0", "team-b"),
        (7, None, "0", None),
        (8, 9, "0", None),
        (9, 1, None, "team-a"),
        (10, 1, "99999999999999999999999", "team-a"),
    ]
    synthetic.write_runs(dirty, runs)
    got = {r["run_id"]: r for r in jobs.run_prediction_requests(spark, dirty).collect()}
    assert {k: v["status"] for k, v in got.items()} == {
        1: "ok", 2: "ok", 3: "ok", 4: "bad_number", 5: "out_of_range", 6: "bad_model",
        7: "bad_model", 8: "bad_model", 9: "bad_number", 10: "out_of_range",
    }
    assert got[2]["position"] == n - 1 and got[3]["position"] == 2
    single = jobs.predict_job(spark, dirty, model_id=1, image_number=-1).first()
    assert got[2]["line"] == single["line"] and got[2]["image_id"] == single["image_id"]
    table = {r["image_id"]: r for r in jobs.score_holdout_job(spark, dirty, model_id=1).collect()}
    assert table[single["image_id"]]["line"] == single["line"]
    summary = {r["requester"]: r for r in jobs.prediction_run_summary(spark, dirty).collect()}
    assert summary["team-a"]["n_runs"] == 4 and summary["team-a"]["n_first"] == 1
    assert summary[None]["n_bad_model"] == 2


def test_report_round_trip(spark, dirty):
    lines = [r["line"] for r in jobs.report_io(spark, dirty, model_id=1).collect()]
    want = [r["line"] for r in jobs.score_holdout_job(spark, dirty, model_id=1).collect()]
    assert sorted(lines) == sorted(want) and all(l.startswith(" Prediction: ") for l in lines)


def _land(folder, rows, parts):
    rows = sorted(rows, key=lambda r: r["ingested_at"])
    size = -(-len(rows) // parts)
    for i in range(parts):
        synthetic.write_images(folder, rows[i * size : (i + 1) * size], name=f"garment_images-{i:03d}.parquet")


def test_stream_ingest_with_restart_equals_batch(spark, dirty, scratch):
    rows = dirty_rows()
    landing = os.path.join(scratch, "landing")
    ordered = sorted(rows, key=lambda r: r["ingested_at"])
    _land(landing, ordered[:30], 2)
    root = os.path.join(scratch, "stream")
    ingest.ingest_stream(spark, landing, root, files_per_batch=1)
    half = ingest.publish(spark, ingest.version_store(spark, root), root).count()
    synthetic.write_images(landing, ordered[30:45], name="garment_images-100.parquet")
    synthetic.write_images(landing, ordered[45:], name="garment_images-101.parquet")
    ingest.ingest_stream(spark, landing, root, files_per_batch=1)
    ingest.ingest_stream(spark, landing, root, files_per_batch=1)  # nothing new
    final = ingest.publish(spark, ingest.version_store(spark, root), root)
    assert half < final.count()
    assert spark_rows(final)[0] == spark_rows(curated(spark, dirty))[0]
    assert spark_rows(ingest.upsert_curated_images(spark, dirty, cutoff=ordered[20]["ingested_at"],
                                                   merge_points=(ordered[40]["ingested_at"],)))[0] == spark_rows(curated(spark, dirty))[0]


def test_store_compaction_keeps_the_table(spark, dirty, scratch):
    rows = sorted(dirty_rows(), key=lambda r: r["ingested_at"])
    landing = os.path.join(scratch, "landing3")
    _land(landing, rows, 5)
    root = os.path.join(scratch, "compacting")
    ingest.ingest_stream(spark, landing, root, files_per_batch=1, compact_every=2)
    store = ingest.version_store(spark, root)
    assert store._latest_base() is not None
    final = ingest.publish(spark, store, root)
    assert spark_rows(final)[0] == spark_rows(curated(spark, dirty))[0]
    store.compact()
    assert spark_rows(ingest.publish(spark, store, root))[0] == spark_rows(curated(spark, dirty))[0]


def test_rewrites_replace_earlier_output(spark, sf0001):
    first = sorted(r["line"] for r in jobs.report_io(spark, sf0001, model_id=1).collect())
    second = sorted(r["line"] for r in jobs.report_io(spark, sf0001, model_id=1).collect())
    assert first == second and len(first) > 0
    h1 = spark_rows(jobs.write_holdout(spark, sf0001))[0]
    h2 = spark_rows(jobs.write_holdout(spark, sf0001))[0]
    assert h1 == h2


def test_select_split_names(spark, dirty):
    from wardrobe.plans import profile

    train = {r["image_id"] for r in profile.select_split(spark, dirty, split=" TRAIN ").collect()}
    test = {r["image_id"] for r in profile.select_split(spark, dirty, split="test").collect()}
    assert train and test and not (train & test)
    assert profile.select_split(spark, dirty, split="validation").count() == 0


def test_publishing_the_quarantine_moves_no_pixels(spark, dirty, scratch):
    store = ingest.version_store(spark, f"{scratch}/p")
    seen = []
    real = store.current
    store.current = lambda prepare=None: seen.append(real(prepare)) or seen[-1]
    store.apply(spark.read.parquet(f"{dirty}/garment_images.parquet"), 0)
    ingest.publish(spark, store, f"{scratch}/p")
    assert ["image" in df.columns for df in seen] == [True, False]
