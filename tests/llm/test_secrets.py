"""Secrets found in texts against a plain search. All keys and passwords here are made up for the test."""

import math
import random
import re
import string

from pyspark.sql import functions as F

from wardrobe.llm.secrets import character_classes, find_secrets, random_stretch, secret_report

ASSIGN = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                    r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known_secrets(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, stop) for start, _, kind, stop in sorted(spans)]


def plain_stretch(text, least, window):
    hot = []
    for at in range(len(text) - window + 1):
        part = text[at : at + window]
        entropy = -sum(part.count(c) / window * math.log2(part.count(c) / window) for c in set(part))
        if entropy >= least - 1e-9:
            hot.append(at)
    return (hot[0], hot[-1] + window) if hot else (None, None)


def test_entropy_of_sliding_windows(spark):
    rng = random.Random(3)
    letters = string.ascii_letters + string.digits
    texts = ["".join(rng.choices(letters[: rng.randint(1, 62)], k=rng.randint(24, 90))) for _ in range(200)]
    texts += ["a" * 30 + "".join(rng.sample(letters, 30)) + "b" * 40]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    kind = character_classes(24)["base64"]
    got = frame.select("text", random_stretch(F.col("text"), kind, 24).alias("s")).collect()
    assert len(got) == 201 and all(tuple(r["s"]) == plain_stretch(r["text"], 4.0, 24) for r in got)
    assert any(r["s"]["first"] is None for r in got) and any(r["s"]["first"] for r in got)


def test_secrets_of_known_form_equal_a_plain_search(spark):
    hexed = "0123456789abcdef" * 3
    texts = [
        None, "", "nothing here", f"token = \"{hexed}\"", "é𝒳 password: hunter2hunter2, Api_Key='abcdefgh'",
        "secret: token: abcdefghij", "password=token=abcdefghij", "TOKEN : short", "AKIAAKIAAAAABBBB AKIAABC AKIA" + "Z9" * 40,
        f"AKIA{hexed}", hexed + "g" + hexed, "ſecret=abcdefghij toKen=abcdefghij", 'apikey":"a.b-c_d=e/f+g', "token=x" * 50,
        "word " * 300_000 + "passwd=abcdefghijk", "token = \"" + "f" * 2_000_000,
    ]
    rng = random.Random(1)
    pieces = ["password", "ToKeN", "=", ":", " ", "'", '"', "abcdefgh", "12ab", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "é", "\n"]
    texts += ["".join(rng.choices(pieces, k=rng.randint(5, 60))) for _ in range(400)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "token=abcdefgh", ""), (5, texts[5], "")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "token=abcdefgh" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        known = [s for s in row["secrets"] if s["kind"] != "entropy"]
        assert [(s["kind"], s["start"], s["stop"]) for s in known] == known_secrets(text)
        assert all(text[s["start"] : s["stop"]] == s["text"] for s in row["secrets"])


def test_random_strings_are_found_and_harmless_ones_are_not(spark):
    rng = random.Random(7)
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    upper = "".join(rng.choices("0123456789ABCDEF", k=40))
    texts = {
        f"key {key} end": [(4, 44)],
        f"checksum {upper}.": [(9, 49)],
        "3f2504e0-4f89-11d3-9a0c-0305e82c3301 was the id": [],
        "see /usr/share/documentation/packages/readme and averyveryverylongcompoundwordindeed": [],
        "call 0049-170-1234-5678-9012-3456-7890": [],
        f"EXAMPLE{key}": [],
        f"token={key}": [],
        "a1" * 40: [],
    }
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in find_secrets(frame).collect():
        wanted = list(texts.values())[row["doc_id"]]
        spans = [(s["start"], s["stop"]) for s in row["secrets"] if s["kind"] == "entropy"]
        assert len(spans) == len(wanted)
        for (start, stop), (low, high) in zip(spans, wanted, strict=True):
            assert low <= start <= low + 8 and high - 8 <= stop <= high


def test_no_documents_and_no_python_workers(spark, sf0001):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    plan = secret_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
