"""Nearest neighbours through pivots against all distances."""

import numpy as np
import pytest

from wardrobe.operators import nearest


def plain(queries, points, k):
    out = []
    for q, x in queries.items():
        near = sorted((float(((np.array(x) - np.array(v)) ** 2).sum()), p) for p, v in points.items())[:k]
        out += [(q, rank, p, pytest.approx(d**0.5)) for rank, (d, p) in enumerate(near, 1)]
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("pivots", [1, 7, 40])
def test_neighbours_equal_a_plain_search(spark, monkeypatch, pivots):
    monkeypatch.setattr(nearest, "UNIT_ROWS", 25)
    rng = np.random.default_rng(pivots)
    centres = rng.integers(0, 200, (6, 5))
    points = {i: (centres[i % 6] + rng.integers(0, 25, 5)).tolist() for i in range(400)}
    points |= {1000 + i: points[3] for i in range(90)}  # a large group of copies
    queries = {i: (centres[i % 5] + rng.integers(0, 25, 5)).tolist() for i in range(70)}
    queries |= {500: [900] * 5, 501: points[3], 502: points[3]}
    frames = [spark.createDataFrame(list(x.items()), "id bigint, vector array<smallint>") for x in (queries, points)]
    got = nearest.nearest_neighbours(*frames, k=4, pivots=pivots).collect()
    assert sorted(map(tuple, got)) == plain(queries, points, 4)


def test_few_points_or_none(spark):
    some = spark.createDataFrame([(1, [0, 0]), (2, [3, 4])], "id bigint, vector array<int>")
    got = nearest.nearest_neighbours(some, some, k=5).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, 0.0), (1, 2, 2, 5.0), (2, 1, 2, 0.0), (2, 2, 1, 5.0)]
    assert nearest.nearest_neighbours(some, some.limit(0)).count() == 0
    assert nearest.nearest_neighbours(some.limit(0), some).count() == 0


def test_few_rings_are_searched(spark):
    rng = np.random.default_rng(0)
    points = [(i, (1000 * (i % 50) + rng.integers(0, 9, 8)).tolist()) for i in range(2000)]
    frame = spark.createDataFrame(points, "id bigint, vector array<int>")
    index = nearest._build(frame, 256)
    x = np.array([v for _, v in points[:100]], float)
    reach = np.full(100, 30.0)
    size = dict(zip(index.ring.tolist(), index.size.tolist(), strict=True))
    searched = [sum(size[r] for r in visit.tolist()) for visit in index.visits(x, 1, reach)]
    assert max(searched) <= 40  # one cluster of 40 points, of 2,000
