"""Source mixing on small made-up corpora."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wardrobe.llm.mixing import mix_sources, mixed_documents, permuted

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_hits_every_index_once(spark, size):
    index = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(12345)).alias("i"))
    assert sorted(r.i for r in index.collect()) == list(range(size))


def shared_out(sizes, weights, most):
    """Targets by sharing the excess again until none is above its bound."""
    total, full = sum(sizes), set()
    while True:
        rest = total - sum(most * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        share = [most * s if i in full else rest * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        above = {i for i, x in enumerate(share) if x > most * sizes[i] + 1e-9}
        if not above:
            return share
        full |= above


def test_mix_meets_its_targets(spark):
    counts = {"B": 4000, "a": 900, "b": 60, "é": 2500, None: 300}
    rows = [(None, None, "a", "clash"), (7, "", "B", None), (8, " \t", None, None)]
    for source, n in counts.items():
        for i in range(0, n, 20):
            rows.append((len(rows), " ".join(f"w{i}" for _ in range(20)), source, None))
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=8).collect()
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    for row in found:
        assert 0 <= row.taken <= 3 * row.size
        assert row.source_size == counts[row.source]
        taken[row.source] += row.taken
        target[row.source] = row.target
    want = shared_out(list(counts.values()), [1, 2, 3, 1, 2], 3)
    assert [target[s] for s in counts] == pytest.approx(want)
    for source in counts:
        assert abs(taken[source] - target[source]) <= 0.05 * target[source] + 16


def test_mixed_texts_hold_the_words_taken(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(1 + i % 30)), f"s{i % 3}", "x") for i in range(90)]
    rows.append(rows[4])
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = {}
    for row in mix_sources(docs, block_words=8).collect():
        taken.setdefault(row.doc_id, []).append(row.taken)
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    texts = defaultdict(list)
    for row in mixed.collect():
        words = row.text.split()
        assert set(words) <= set(rows[row.doc_id][1].split())
        texts[row.doc_id].append(len(words))
    assert {k: sorted(v) for k, v in texts.items()} == {k: sorted(x for x in v if x) for k, v in taken.items() if any(v)}


def test_empty_corpus(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mix_sources(none).count() == 0
    assert mixed_documents(none).count() == 0
