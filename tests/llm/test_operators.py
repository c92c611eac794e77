"""Corpus operators on small made-up rows, odd ones included."""

import gzip
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardrobe.llm import decontamination, language_id, licences, near_duplicates, quality, token_files, warc

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORDS = ["".join(random.Random(i).choices("abcdefgh", k=2 + i % 7)) for i in range(400)]
PASSAGE = "Étude of the seven rivers: which one, after heavy rain, carries the most silt towards the northern delta?"


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: prose, a near copy, an exact copy, a repeated row, a leak, a notice, nulls and blanks."""
    rows = [(i, prose(i), "en", f"s{i % 2}", "clash") for i in range(40)]
    near = prose(0).split()
    near[50] = "changed"
    rows += [
        (40, " ".join(near), "en", None, None),
        (41, prose(1), None, "s0", None),
        (42, prose(2) + "\n" + PASSAGE.upper().replace("HEAVY", "strong") + " " + prose(3, 20), "en", "s1", None),
        (43, prose(4) + "\nReleased under the MIT License.\n" + prose(5, 20), "en", "s1", None),
        (44, None, None, None, None),
        (45, " \n\t", "en", "s1", None),
        (46, "a b", "en", "s1", None),
        (47, "ab ab ab " * 40, "en", "s1", None),
        (None, "a b", None, "s1", None),
    ]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality(docs, none):
    rows = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert docs.count() == 50 == quality.judge_documents(docs).count()
    assert all(rows[i].kept for i in range(40))
    assert all(rows[i].base_failed and not rows[i].kept for i in (44, 45, 46, 47))
    assert quality.judge_documents(none).count() == 0


def test_repeated_words_count_each_word_once():
    text = "a b c a b c x\nline\n\nline #"
    assert quality.measure(text) == (10, 16, 1, 3, 0, 6)


def test_quality_counts_match_brute_force():
    rng = random.Random(3)
    for n in (0, 1, 2, 3, 10, 60, 300):
        words = rng.choices(["a", "bé", "c#", "|"], k=n)
        text = "".join(w + rng.choice(" \n\t") for w in words)
        triples = [tuple(words[i : i + 3]) for i in range(n - 2)]
        repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        again = sum(line in lines[:i] for i, line in enumerate(lines))
        symbols = sum(w in ("c#", "|") for w in words)
        assert quality.measure(text) == (n, len("".join(words)), symbols, len(lines), again, len(repeated))


def test_quality_cutoffs_follow_the_source(spark):
    """Made up: news without symbols, and code in which every eighth to fourth word has one."""
    rng = random.Random(4)

    def text(i, share):
        words = prose(i, rng.randint(60, 240)).split()
        return " ".join(w + "#" * (rng.random() < share) for w in words)

    rows = [(i, text(i, 0), "en", "news", None) for i in range(450)]
    rows += [(i, text(i, rng.uniform(0.12, 0.25)), "en", "code", None) for i in range(1000, 1110)]
    rows += [(2000, text(1, 0.2), "en", "news", None), (2001, text(1, 0.2), "en", "code", None)]
    rows += [(2002, text(1, 0.01) + " #", "en", "news", None)]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(2000) and all(kept.values())


def test_near_duplicates(docs, none):
    rows = {(r.doc_id, r.class_id, r.class_size) for r in near_duplicates.duplicate_classes(docs).collect()}
    assert {(0, 0, 2), (40, 0, 2), (1, 1, 2), (41, 1, 2), (7, 7, 2), (44, 44, 1), (45, 45, 1)} <= rows
    assert {(46, 46, 2), (None, 46, 2)} <= rows
    assert near_duplicates.duplicate_classes(none).count() == 0
    assert near_duplicates.one_of_each_class(docs).columns == docs.columns


def test_one_of_each_class_with_null_shared_and_repeated_ids(spark):
    near = " ".join(["changed", *prose(1).split()[1:]])
    rows = [(None, prose(0)), (None, prose(1)), (None, near), (None, prose(2)), (5, prose(2)), (6, prose(3)), (6, prose(4))]
    rows += [(7, prose(5))] * 20 + [(8, prose(5)), (None, prose(6)), (None, prose(6)), (9, None), (9, None), (10, " ")]
    left = near_duplicates.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = [(r.doc_id, "near" if r.text in (near, prose(1)) else r.text) for r in left]
    wanted = [(None, prose(0)), (None, "near"), (5, prose(2)), (6, prose(3)), (6, prose(4)), (7, prose(5))]
    wanted += [(None, prose(6)), (9, None), (10, " ")]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    element = np.arange(200, dtype=np.uint64)
    a, b = rng.integers(1, 9, 200), rng.integers(1, 9, 200)
    row = np.repeat([0, 1], 200)
    one, two = near_duplicates.bag_minhash(2, row, np.tile(element, 2), np.concatenate([a, b]), 4000)
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_leaks(spark, docs, none):
    items = spark.createDataFrame([(1, PASSAGE), (2, prose(99, 30)), (3, "too short"), (4, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(42, 1)]
    assert decontamination.find_leaks(none, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [1, 300])
def test_leaks_with_scattered_edits(spark, copies):
    """Made up: an item of 40 words of which four are changed, in one document or in many."""
    item = [f"word{i}" for i in range(40)]
    edited = [f"other{i}" if i in (5, 14, 23, 32) else word for i, word in enumerate(item)]
    leak = f"{prose(1)} {' '.join(edited)} {prose(2)}"
    rows = [(i, leak if i < copies else prose(i)) for i in range(1000)]
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"),
    ).collect()
    assert sorted((r.doc_id, r.score) for r in found) == [(i, 0.85) for i in range(copies)]


def test_odd_paragraphs_do_not_hide_usual_notices():
    # Made up: long repetitions of words that notices use too, among short ordinary lines.
    odd = ["under the terms of this and to any use of the work in the public " * 40] * 40
    model = licences.train_classifier(odd + [f"the cat number {i} sat on a mat" for i in range(160)])
    notices = [text for family in licences.NOTICES.values() for text in family]
    sure = 1 - model.probabilities(*licences.lowered_words(licences.pa.array(notices)))[:, 0]
    assert (sure >= model.cutoff).all()


def test_licence_notices(docs, none):
    assert [(r.doc_id, r.paragraph, r.licence) for r in licences.find_notices(docs).collect()] == [(43, 1, "MIT")]
    assert licences.find_notices(none).count() == 0


def test_short_and_freely_worded_notices(spark):
    """Made up: notices that are not among the usual wordings, and lines that only sound like one."""
    notices = {
        "The MIT License (MIT)": "MIT",
        "GNU General Public License v3.0": "GPL",
        "SPDX-License-Identifier: Apache-2.0": "Apache",
        "New BSD 3-Clause License": "BSD",
        "The server is covered by the AGPLv3": "AGPL",
        "This package is ISC licensed": "ISC",
        "Eclipse Public License - v 2.0": "EPL",
        "SPDX-License-Identifier: Unlicense": "Unlicense",
        "Licensed under CC BY-ND 4.0": "CC BY-ND",
        "This work is under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": "CC BY-NC-SA",
        "Licensed under CC BY-NC-ND 4.0": "CC BY-NC-ND",
        "Distributed under the Boost Software License, Version 1.0": "Boost",
        "Licensed under the EUPL": "EUPL",
        "You may use it under the Artistic License 2.0": "Artistic",
        "Released under the zlib License": "zlib",
        "Licensed under CC BY 4.0": "CC BY",
        "Released under the Reciprocal Fictional License 1.5": "unknown",
        "This work is licensed under the terms of the Meadow License": "unknown",
        "You need a driving license to rent a car": None,
        "The general public was free to use the park": None,
        "License": None,
    }
    rows = [*enumerate(notices), *((i, prose(i)) for i in range(100, 140))]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = {i: name for i, name in enumerate(notices.values()) if name}
    assert {r.doc_id: r.licence for r in found} == wanted


def test_token_files(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made up: texts that spell out the tokenizer's special tokens.
    special = [(50, "one <|endoftext|> two"), (51, "It's<|startoftext|>'s <|endoftext|><|endoftext|>\nend <|endoftext|")]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(special, "doc_id long, text string"))
    rows = docs.orderBy("doc_id", "text").collect()
    found = sorted(token_files.tokenised_documents(docs).collect(), key=lambda r: r.start)
    start = 0
    for row, got in zip(rows, found, strict=True):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got) == (row.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.tokenised_documents(none).count() == 0


def test_words_that_confuse_polynomial_hashes_keep_their_own_ids(spark):
    """The Thue-Morse word of 2048 letters and its complement."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = ["".join("ab"[i.bit_count() % 2 ^ flip] for i in range(2048)) for flip in (0, 1)]
    found = token_files.tokenised_documents(spark.createDataFrame(enumerate(words), "doc_id long, text string"))
    wanted = [[*Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids, 2] for word in words]
    assert [r.ids_crc32 for r in found.orderBy("doc_id").collect()] == [zlib.crc32(np.array(w, "<u4").tobytes()) for w in wanted]


@pytest.mark.parametrize("kind", ["changed", "put in", "taken out", "mixed"])
def test_edited_items_are_found(spark, kind):
    """Made up: 60 items of 25 to 60 words, of which up to a quarter are edited, each in a document of its own."""
    rng = random.Random(kind)
    items = [(i, prose(5000 + i, rng.randint(25, 60))) for i in range(60)]
    leaks = []
    for i, text in items:
        words = text.split()
        for place in rng.sample(range(len(words)), round(len(words) * rng.uniform(0.1, 0.25))):
            edit = kind if kind != "mixed" else rng.choice(["changed", "put in", "taken out"])
            words[place] = {"changed": "other", "put in": f"{words[place]} more", "taken out": ""}[edit]
        leaks.append((i, f"{prose(i)} {' '.join(words)} {prose(i + 100)}"))
    documents = spark.createDataFrame([*leaks, *((i, prose(i)) for i in range(100, 300))], "doc_id long, text string")
    found = decontamination.find_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found) and len(found) >= 0.9 * len(items)


def test_an_item_with_a_word_put_in_after_every_second_one(spark):
    words = [f"word{i}" for i in range(40)]
    spread = " ".join(f"{a} {b} more" for a, b in zip(words[::2], words[1::2], strict=True))
    documents = spark.createDataFrame([(1, f"{prose(1)} {spread}"), (2, prose(2))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents, items).collect()] == [(1, 7)]


def test_languages(spark, docs, none):
    rows = [(i, text, lang) for i in range(30) for text, lang in ((prose(i), "xx"), (prose(i).translate({97: "o", 98: "z"}), "yy"))]
    trees = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    rows = [(1, prose(77)), (2, prose(77).translate({97: "o", 98: "z"})), (3, None), (4, "12 !"), (5, "")]
    found = language_id.predict_language(spark.createDataFrame(rows, "doc_id long, text string"), trees)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und"}
    assert {r.lang_pred for r in language_id.predict_language(docs, language_id.learn_languages(none)).collect()} == {"und"}


def test_archives(spark, scratch):
    pages = {1: "<p>é</p>" * 900, 2: "same", 3: "same", 4: None, 5: "", 6: "x" * 100}
    rows = [(i, None if i == 2 else f"http://a.example/{i} \n", html) for i, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    paths = warc.write_archives(table, scratch, segment_bytes=500, chunk_bytes=64)
    found = {r.page_id: r for r in warc.read_archives(spark, paths).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 3, 3: None, 4: 5, 5: None, 6: None}
    for i, html in pages.items():
        payload = (html or "").encode()
        assert found[i].complete and found[i].payload_bytes == len(payload)
        assert found[i].payload_digest == warc.digest(payload)
        assert found[i].payload in ((None,) if i in (2, 4) else (payload,))
    assert warc.read_archives(spark, []).count() == 0
    names, links = set(), set()
    for path in paths:
        with gzip.open(path) as stream:
            for headers, _ in warc.records(stream):
                assert headers["warc-record-id"] not in names
                names.add(headers["warc-record-id"])
                links |= {headers[k] for k in ("warc-refers-to", "warc-segment-origin-id") if k in headers}
    assert len(links) == 3 and links <= names


def test_archives_of_odd_rows(spark, scratch):
    rows = [(None, None, "null id"), (None, "u", "null id"), (1, "u", "a" * 9000), (1, "u", "a" * 9000), (1, "v", "b"), (2, "u", "b")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, copies string")
    found = warc.read_archives(spark, warc.write_archives(table, scratch)).collect()
    assert all(r.complete for r in found)
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (0, 7, "response", None), (0, 7, "response", None), (1, 1, "revisit", 2),
        (1, 9000, "response", None), (1, 9000, "response", None), (2, 1, "response", None),
    ]
    assert warc.write_archives(table.limit(0), f"{scratch}/none") == []
