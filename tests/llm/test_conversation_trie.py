"""The trie of conversations against a plain one. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from wardrobe.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(sequences):
    """Nodes of the trie of ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    digest = {n: hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest() for n in members}
    return sorted(
        (
            (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], digest[n])
            for n, m in members.items()
        ),
        key=str,
    )


def sequences_of(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            grouped[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in grouped.items()}


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(trie, "TURNS_TOGETHER", 7)
    rng = random.Random(4)
    rows = []
    for conv_id in range(90):
        for turn in range(rng.randint(1, 9)):
            rows.append((conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "well then", "", "a b c"]), "x"))
    rows += [(200, t, "user", f"turn {t}", "x") for t in range(150)]  # a long chain with a branch
    rows += [(201, t, "user", f"turn {min(t, 90)}", "x") for t in range(140)]
    rows += [(300 + i, t, "user", f"copy {t}", "x") for i in range(60) for t in range(3)]
    rows += [(7, None, None, None, "x"), (7, None, None, None, "x"), (8, 2, "user", "tie"), (8, 2, "user", "a tie")]
    rows += [(None, 1, "user", "nobody's", "x"), (-5, 1, None, "hi", "x")]
    rows = [(*r, "x")[:5] for r in rows]
    rng.shuffle(rows)
    turns = trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    known = spark.createDataFrame([(999,), (7,), (None,)], "conv_id long")
    got = trie.conversation_trie(turns, known)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(sequences_of(rows) | {999: []})


@pytest.mark.parametrize("known", [[], [4, 9]])
def test_no_turns(spark, known):
    turns = trie.number_turns(spark.createDataFrame([], SCHEMA))
    got = trie.conversation_trie(turns, spark.createDataFrame([(k,) for k in known], "conv_id long")).collect()
    assert [tuple(r) for r in got] == (plain_trie({k: [] for k in known}) if known else [])
