"""Repeated strings and passages against brute force over small made-up texts."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from wardrobe.llm import byte_dedup, word_dedup
from wardrobe.llm.repeats import with_repeats

SCHEMA = "doc_id long, text string, key long, spans string"


def texts(seed=5):
    """Made up: shared passages, edited copies, exact copies, periodic and empty texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(60)]
    make = lambda n: rng.choices(words, k=n)
    shared = [make(n) for n in (9, 14, 40)]
    rows = []
    for i in range(60):
        text = make(rng.randint(0, 40)) + rng.choice(shared) + make(rng.randint(0, 20))
        rows.append(" ".join(text))
        if i % 7 == 0:
            text[len(text) // 2] = "edit"
            rows.append("\n".join(text))
    rows += [rows[0], rows[0], None, "", " \t\n", "ab" * 60, "x " * 70, "é" * 45, make(1)[0]]
    out = [(i, t, i, "clash") for i, t in enumerate(rows)]
    return [*out, out[3], (None, rows[5], 0, None)]


def covered(sequences, window):
    seen = Counter(tuple(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        gone = set()
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i : i + window])] > 1:
                gone.update(range(i, i + window))
        yield gone


@pytest.mark.parametrize("limit", [1000, 2])
def test_bytes_match_brute_force(spark, limit):
    rows = texts()
    search = replace(byte_dedup.byte_search(30), split_above=limit, shard_contexts=40)
    found = with_repeats(spark.createDataFrame(rows, SCHEMA), search).mapInArrow(
        byte_dedup._digest, byte_dedup.RESULT_SCHEMA
    )
    data = [(r[1] or "").encode() for r in rows]
    want = []
    for (doc_id, *_), s, gone in zip(rows, data, covered(data, 30), strict=True):
        kept = bytes(c for i, c in enumerate(s) if i not in gone)
        runs = sum(i - 1 not in gone for i in gone)
        want.append((doc_id, len(s), len(gone), runs, hashlib.sha256(kept).hexdigest()))
    assert Counter(map(tuple, found.collect())) == Counter(want)


@pytest.mark.parametrize("limit", [1000, 2])
def test_words_match_brute_force(spark, limit):
    rows = texts(6)
    search = replace(word_dedup.word_search(8), split_above=limit, shard_contexts=40)
    found = with_repeats(spark.createDataFrame(rows, SCHEMA), search).mapInArrow(
        word_dedup._digest, word_dedup.RESULT_SCHEMA
    )
    data = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    want = []
    for (doc_id, *_), s, gone in zip(rows, data, covered(data, 8), strict=True):
        kept = " ".join(w for i, w in enumerate(s) if i not in gone)
        want.append((doc_id, len(s), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert byte_dedup.remove_repeated_strings(none).count() == 0
    assert word_dedup.remove_repeated_passages(none).count() == 0
