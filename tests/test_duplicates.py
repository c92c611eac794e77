"""Duplicate searches against brute force on made-up images with planted
copies, touched-up copies, blank frames and far-apart images."""

import itertools

import numpy as np

from tests import synthetic
from wardrobe.plans import duplicates


def planted_rows():
    rows = synthetic.image_rows(40, seed=21, test_every=3)
    rng = np.random.default_rng(4)
    extra = []
    nid = 5000
    for src in rows[:6]:
        img = np.array(src["image"])
        touched = img.copy()
        for _ in range(int(rng.integers(1, 12))):
            r, c = rng.integers(0, 28, 2)
            touched[r, c] = np.clip(touched[r, c] + rng.choice([-3, -2, -1, 1, 2, 3]), 0, 255)
        extra.append(dict(src, image_id=nid, image=touched.tolist(), label=(src["label"] + (nid % 2)) % 10))
        nid += 1
    extra.append(dict(rows[7], image_id=nid))  # an exact copy
    nid += 1
    blank = [[0] * 28 for _ in range(28)]
    near_blank = [r[:] for r in blank]
    near_blank[4][4] = 2
    for img in (blank, blank, near_blank):
        extra.append(dict(rows[8], image_id=nid, image=img))
        nid += 1
    far = (np.array(rows[9]["image"]) + 4).clip(0, 255).tolist()  # differs by 4: not a pair
    extra.append(dict(rows[9], image_id=nid, image=far))
    return rows + extra


def brute_force(rows):
    out = set()
    for a, b in itertools.combinations(rows, 2):
        x, y = np.array(a["image"]).ravel(), np.array(b["image"]).ravel()
        d = np.abs(x - y)
        if d.max() <= 3 and d.max() > 0:
            lo, hi = sorted((a["image_id"], b["image_id"]))
            out.add((lo, hi, int((d > 0).sum()), int(d.max()), a["label"] == b["label"]))
    return out


def test_near_duplicates_equal_brute_force(spark, scratch):
    rows = planted_rows()
    synthetic.write_images(scratch, rows)
    got = {
        (r["image_id_a"], r["image_id_b"], r["n_diff"], r["max_diff"], r["same_label"])
        for r in duplicates.near_duplicate_images(spark, scratch).collect()
    }
    want = brute_force(rows)
    assert len(want) >= 6
    assert any(p[2] == 1 and p[3] == 2 for p in want)  # the near-blank frame and the blank ones
    assert got == want


def test_near_duplicates_with_a_row_common_to_all_images(spark, scratch):
    rows = planted_rows()
    for row in rows:
        row["image"] = [list(range(28)), *row["image"][1:]]
    synthetic.write_images(scratch, rows)
    pairs = duplicates.near_duplicate_images(spark, scratch)
    got = [(r["image_id_a"], r["image_id_b"], r["n_diff"], r["max_diff"], r["same_label"]) for r in pairs.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_near_duplicates_that_differ_in_every_row(spark, scratch):
    rows = planted_rows()
    rng = np.random.default_rng(8)
    for i, row in enumerate(rows[10:16]):  # made up: every pixel may change a little
        noisy = np.array(row["image"]) + rng.integers(-3, 4, (28, 28))
        rows.append(dict(row, image_id=7000 + i, image=noisy.clip(0, 255).tolist()))
    synthetic.write_images(scratch, rows)
    pairs = duplicates.near_duplicate_images(spark, scratch)
    got = [(r["image_id_a"], r["image_id_b"], r["n_diff"], r["max_diff"], r["same_label"]) for r in pairs.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)
    assert sum(b >= 7000 for _, b, *_ in got) == 6


def test_exact_duplicates_group_copies(spark, scratch):
    rows = planted_rows()
    synthetic.write_images(scratch, rows)
    groups = {r["first_image_id"]: r for r in duplicates.exact_duplicate_images(spark, scratch).collect()}
    assert list(groups[rows[7]["image_id"]]["image_ids"]) == [rows[7]["image_id"], 5006]
    blank_ids = [r["image_id"] for r in rows if np.array(r["image"]).max() == 0]
    assert list(groups[min(blank_ids)]["image_ids"]) == sorted(blank_ids)
