"""Periodic runs of words against a plain search, on made-up texts."""

import re

import numpy as np
import pytest

from wardrobe.llm.runs import PRIME, collapse_runs, periodic_runs, squared_differences


def plain_runs(words, min_words=6):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(min_words, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def plain_collapse(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return len(words), [(s, n, p) for s, p, n in runs], " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_of_random_repeats_equal_a_plain_search(letters):
    rng = np.random.default_rng(letters)
    for _ in range(150):
        parts = [np.tile(rng.integers(0, letters, rng.integers(1, 14)), rng.integers(1, 9)) for _ in range(rng.integers(1, 6))]
        words = np.concatenate(parts).astype(np.int64)
        expected = [(s, n, p) for s, p, n in plain_runs(words.tolist())]
        assert [tuple(r) for r in periodic_runs(words, len(words)).tolist()] == expected


def test_squared_differences_are_exact():
    rng = np.random.default_rng(1)
    pattern, window = (rng.integers(0, PRIME, (3, n)).astype(np.uint64) for n in (8, 15))
    window[1, 2:10] = pattern[1]
    expected = [
        [sum((int(p) - int(w)) ** 2 for p, w in zip(pattern[r], window[r, j : j + 8], strict=True)) % PRIME for j in range(5)]
        for r in range(3)
    ]
    assert squared_differences(pattern, window, 5).tolist() == expected and expected[1][2] == 0


def test_every_row_gets_its_runs_and_remaining_words(spark):
    long_text = "start " + " ".join(f"w{i}" for i in range(700)) + " " + "one two  three\n" * 200_000 + "end"
    texts = [
        "a a a a a a", "a a a a a", "x a b a b a b a b a y", "", None, " \t\n ", "same text", "same text",
        "go go go go go go go go go", "é é é é é é é é", "a b\x0bc a b c a b c a b c a b b b b b b b", long_text,
    ]
    rows = [(i if i != 7 else 6, t, "clash", i) for i, t in enumerate(texts)] + [(None, "null id null id null id null id", "", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    got = collapse_runs(documents).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in got}
    for doc_id, text, *_ in rows:
        if text is not long_text:
            assert by_id[doc_id] == plain_collapse(text), text
    assert by_id[11][:2] == (600_702, [(701, 600_000, 3)]) and by_id[11][2].endswith("w699 one two three end")


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
