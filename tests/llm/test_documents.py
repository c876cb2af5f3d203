"""Document operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import licences, near_duplicates, packing, repeated_lines, text_outliers
from kestrel.llm.licences import TEMPLATES, LicenceScanner, find_licences
from kestrel.llm.mixing import copies_to_mix, settle, source_targets
from kestrel.llm.token_counts import commit_changes, token_totals
from kestrel.llm.toxicity import toxicity_scores


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (3, 7, 12, 40, 150, 400)]
    texts = []
    for words in base:
        for edits in [0, 0, *range(1, 60, 2)]:
            copy = list(words)
            for _ in range(edits * len(words) // 400):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(_texts(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_block_search_finds_links_that_stars_miss():
    import pandas as pd

    base = list(range(100))
    docs = pd.DataFrame({"id": [1, 2, 3], "component": [1, 2, 3], "shingles": [base, base[10:] + [200], list(range(500, 600))]})
    assert near_duplicates._block_links(docs).values.tolist() == [[1, 2]]


def test_repeated_lines_stay_in_their_first_document(spark):
    long = "  A line that Repeats\t"
    docs = [f"{long}\nshort\n{long}\nown line of one", "a line that repeats\nshort\n\nÉcole de la ville", "École de la ville\n" + "pad line\n" * 200 + long]
    got = dict(repeated_lines.without_repeated_lines(_texts(spark, docs)).select("doc_id", "text").collect())
    assert got == {0: docs[0], 1: "short\n\nÉcole de la ville", 2: "\n".join(["pad line"] * 200)}


def test_a_line_in_most_documents_is_found_apart(spark):
    docs = [f"The same line everywhere\nunique text number {i}" for i in range(600)]
    got = dict(repeated_lines.without_repeated_lines(_texts(spark, docs)).select("doc_id", "text").collect())
    assert got == {i: docs[i] if i == 0 else f"unique text number {i}" for i in range(600)}


def test_repeated_passages_are_counted_as_by_hand(spark):
    passage = " ".join(f"p{i}" for i in range(9))
    text = f"{passage} x {passage} y z"
    docs = _texts(spark, [text, "a b c"]).selectExpr("*", "'en' AS lang", "'s' AS source")
    rows = {r["doc_id"]: r["n_repeat_words"] for r in text_outliers.text_counts(docs).collect()}
    assert rows == {0: 18, 1: 0}


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(5)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 300))) for _ in range(400)]
    junk = [" ".join(w + "%%%" for w in text.split()) for text in plain[:20]]
    docs = _texts(spark, plain + junk).selectExpr("*", "'en' AS lang", "'s' AS source")
    kept = {r["doc_id"] for r in text_outliers.quality_verdicts(docs).where("kept").collect()}
    assert kept == set(range(400))


def test_rare_sources_are_judged_against_all_texts_of_their_language(spark):
    rng = random.Random(7)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 300)))
    junk = lambda: " ".join(w + "%%%" for w in text().split())
    rows = [(text(), "en", "large") for _ in range(400)]
    # Made-up junk: most of a rare source, a source of one text, and a language of one text.
    rows += [(junk(), "en", "rare") for _ in range(20)] + [(text(), "en", "rare"), (junk(), "en", "lone"), (junk(), "xx", "lone")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    verdicts = text_outliers.quality_verdicts(docs).collect()
    assert len(verdicts) == len(rows)
    assert {r["doc_id"] for r in verdicts if r["kept"]} == {*range(400), 420}


def test_one_more_text_does_not_turn_other_verdicts(spark):
    rng = random.Random(8)
    text = lambda low, high: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(low, high))) for _ in range(rng.randint(30, 300)))
    rows = [(text(2, 8), "en", "large") for _ in range(400)] + [(text(3, 9), "en", "other") for _ in range(210)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    counts = text_outliers.text_counts(docs).withColumn("base_failed", F.lit(False)).persist()
    distances = [dict(text_outliers.outlier_distances(counts.where(f"doc_id < {400 + n}")).collect()) for n in (198, 199, 200, 201)]
    for fewer, more in zip(distances, distances[1:]):
        assert max(abs(more[i] - d) for i, d in fewer.items()) < 2


def test_text_counts_equal_brute_force(spark):
    rng = random.Random(9)
    words = ["a", "b", "c", "É", "#x", "<b>", "\xa0", "long-word", "%"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", "\r\n", "\x0b "]) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    docs = _texts(spark, texts + [None, "x " * 40]).selectExpr("*", "'en' AS lang", "'s' AS source")
    for r in text_outliers.text_counts(docs).collect():
        text = ([*texts, None, "x " * 40][r["doc_id"]]) or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want


def test_targets_share_all_words_up_to_the_limit(spark):
    sizes = {"a": 10, "b": 500, "c": 1, "d": 300, None: 40}
    got = {r["source"]: r["target"] for r in source_targets(spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, size bigint")).collect()}
    # Fill all targets up evenly by weight, until the whole size is given out.
    weights, low, high = dict(zip(sizes, (5, 2, 1, 5, 2))), 0.0, 1e6
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(weights[k] * middle, 3 * sizes[k]) for k in sizes) < 851 else (low, middle)
    assert all(abs(got[k] - min(weights[k] * low, 3 * sizes[k])) < 1e-6 for k in sizes)


def test_sources_without_words_have_no_target(spark):
    for rows in ([("a", 0), ("b", 0)], []):
        assert all(r["target"] == 0 for r in source_targets(spark.createDataFrame(rows, "source string, size bigint")).collect())
    assert {r["copies"] for r in copies_to_mix(_texts(spark, ["", None, " "]).selectExpr("*", "'s' AS source")).collect()} == {0}


def test_few_labels_still_give_every_text_a_score(spark):
    docs = _texts(spark, [f"text number {i} " + ("you idiot" if i % 2 else "so kind") for i in range(60)])
    for count in (0, 1, 2, 3, 6, 12, 20):
        labels = docs.where(f"doc_id < {count}").selectExpr("doc_id", "cast(doc_id % 2 AS int) AS toxic")
        scores = [r["score"] for r in toxicity_scores(docs, labels).collect()]
        assert len(scores) == 60 and all(0 <= s <= 1 for s in scores)


def test_settling_keeps_the_sum_and_the_chances():
    rng = np.random.default_rng(1)
    chances = [0.2, 0.7, 0.5, 0.9, 0.3]
    runs = np.array([settle(chances, rng.random(5)) for _ in range(4000)])
    assert np.allclose(runs.sum(axis=1), sum(chances))
    assert ((runs > 0) & (runs < 1)).sum(axis=1).max() <= 1
    assert np.allclose(runs.mean(axis=0), chances, atol=0.04)


def test_mix_reaches_its_targets_in_any_partitioning(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 50), rng.choice(["a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = copies_to_mix(docs)
    for r in mixed.selectExpr("*", "copies * size AS taken").groupBy("source").agg({"taken": "sum", "target": "first"}).collect():
        assert abs(r["sum(taken)"] - r["first(target)"]) <= 60
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(copies_to_mix(docs.repartition(7)).select("doc_id", "copies").collect())


def test_packed_pieces_join_to_the_ids_of_each_text(spark):
    texts = ["", "a  b \n c", "don't " * 3000, "naïve café " * 50, "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(_texts(spark, texts)).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p["token_ids"], "<u4") for p in pieces if p["doc_id"] == i])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]


def test_pieces_fill_sequences_without_overlap():
    rng = random.Random(4)
    lengths = [rng.randint(1, 2048) for _ in range(500)]
    placed = packing.assign(lengths)
    assert sum(n for _, _, n, _, _ in placed) == sum(lengths)
    assert len({s for *_, s, _ in placed}) == -(-sum(lengths) // 2048)


def test_token_totals_follow_changes_once(spark, tmp_path):
    change = lambda *rows: spark.createDataFrame(rows, "source string, lang string, text string, sign int")
    table = str(tmp_path)
    assert commit_changes(spark, table, "first", change(("a", "en", "one two", 1), ("a", "en", "three", 1), (None, "en", None, 1)))
    revision = change(("a", "en", "one two", -1), ("a", "en", "one", 1), (None, "en", None, -1))
    assert commit_changes(spark, table, "second", revision)
    assert not commit_changes(spark, table, "second", revision)
    assert [tuple(r) for r in token_totals(spark, table).select("source", "documents", "tokens").collect()] == [("a", 2, 2)]


def test_notices_are_found_anywhere_in_a_text(spark):
    filler = "some other words that mean nothing here " * 40
    texts = [filler + notice + " " + filler for _, notice in TEMPLATES] + [filler, None]
    found = {r["doc_id"]: {x["licence"] for x in r["licences"]} for r in find_licences(_texts(spark, texts)).collect()}
    assert found == {i: {TEMPLATES[i][0]} if i < len(TEMPLATES) else set() for i in range(len(texts))}
    assert LicenceScanner(TEMPLATES).find("the license of this software") == []


def test_usual_wordings_of_notices_are_found():
    scanner = LicenceScanner(TEMPLATES)
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Photo by the author, licensed under CC BY 4.0": ["CC-BY"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA"],
        "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.": ["CC-BY-SA"],
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Use of this source code is governed by a BSD-style licence that can be found in the LICENSE file.": ["BSD"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
        "It may be used under the terms of the GNU Lesser General Public License, version 2.1.": ["LGPL"],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": ["AGPL"],
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")": ["MPL-1.1"],
        "They met under the terms of the treaty, and the software is provided to any person.": [],
    }
    assert {text: [name for name, *_ in scanner.find(text)] for text in notices} == notices


def test_bands_retrieve_what_exact_containment_finds():
    rng = random.Random(8)
    scanner = LicenceScanner(TEMPLATES)
    notices = []
    for licence, text in TEMPLATES:
        words = re.findall(r"[^ ]+", text.lower().replace("licence", "license"))
        words = [w.strip("\"'.,;:!?()[]{}<>*#/-") for w in words]
        size = min(5, len(words))
        notices.append((licence, words, size, {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}))
    long_notices = [n for n in notices if len(n[3]) > 1]
    expected, found = set(), set()
    for number in range(400):
        # A notice with some words changed, anywhere in a made-up text.
        words = list(rng.choice(long_notices)[1])
        for _ in range(rng.randrange(1 + len(words) // 25)):
            words[rng.randrange(len(words))] = "changed"
        text = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(700))] + words + [f"w{rng.randrange(50)}" for _ in range(rng.randrange(700))]
        runs = {size: [tuple(text[i : i + size]) for i in range(len(text) - size + 1)] for size in range(1, 6)}
        distinct = {size: set(runs[size]) for size in runs}
        for licence, _, size, own in notices:
            places = [] if own.isdisjoint(distinct[size]) else [i for i, run in enumerate(runs[size]) if run in own]
            step = 1 << (len(own) - 1).bit_length()
            for start in {max(0, i // step + shift) * step for i in places for shift in (-1, 0)}:
                inside = {runs[size][i] for i in places if start <= i < start + 2 * step}
                if 4 * len(inside) >= 3 * len(own):
                    expected.add((number, licence))
        found |= {(number, licence) for licence, *_ in scanner.find(" ".join(text))}
    assert len(expected) > 300 and found <= expected
    assert len(found) >= 0.99 * len(expected)


def test_notices_across_blocks_of_a_long_text(monkeypatch):
    monkeypatch.setattr(licences, "_BLOCK", 256)
    scanner = LicenceScanner(TEMPLATES)
    notice = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    for before in (0, 100, 200, 255, 256, 300, 1000):
        assert scanner.find("word " * before + notice + " word" * 700) == [("MIT", 1.0, before)]


def test_toxic_texts_score_higher_on_held_out_rows(spark):
    rng = random.Random(6)
    # Made-up texts: the toxic half holds a few insults.
    rows = []
    for i in range(600):
        words = [f"word{rng.randrange(300)}" for _ in range(60)]
        if i % 2:
            words[10], words[30] = "you", rng.choice(["idiot", "moron", "loser"])
            words[31] = rng.choice(["scum", "1diot"])
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity_scores(docs.drop("toxic"), docs.select("doc_id", "toxic")).where("held_out").collect()
    assert len(scored) > 50
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in scored) >= 0.95 * len(scored)
