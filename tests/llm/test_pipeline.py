"""The corpus pipeline from documents to token files, on small made-up tables."""

import os
import random

import pytest

import corpus_pipeline

WORDS = ["".join(random.Random(i).choices("abcdefgh", k=2 + i % 7)) for i in range(400)]
ITEM = "Which of the seven rivers, after heavy rain, carries the most silt towards the northern delta?"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def write_tables(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    items = spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string")
    items.write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_each_stage_drops_what_it_should(spark, scratch):
    near = prose(0).split()
    near[50] = "changed"
    texts = {i: prose(i) for i in range(40)}
    texts |= {100: " ".join(near), 101: prose(1), 102: prose(102) + " " + ITEM, 103: None, 104: "", 105: "too short"}
    write_tables(spark, scratch, [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()])

    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, corpus_pipeline.materialise(stage(spark, docs, scratch), "stage")
        assert docs.columns == before.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == set(range(40)) | {100, 101, 102}
    assert len(kept[1] & {0, 100}) == len(kept[1] & {1, 101}) == 1
    assert set(range(2, 40)) | {102} < kept[1] and len(kept[1]) == 41
    assert kept[2] == kept[1] - {102}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
@pytest.mark.parametrize("n", [0, 30])
def test_whole_run_returns_the_token_index(spark, scratch, n):
    write_tables(spark, scratch, [(i, prose(i), "en", "s", 0) for i in range(n)])
    rows = sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: r.start)
    assert {r.doc_id for r in rows} <= set(range(n)) and bool(rows) == bool(n)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))
