"""Corpus operators against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestar.llm import (fingerprints, fm_index, license_scan, near_duplicates, packing, personal_data, quality_model, quality_rules,
                          repeated_passages, secret_scan, word_table_bpe)
from carestar.llm.spans import clear_of
from carestar.llm.text import load_tokenizer

random.seed(5)
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "so", "tu") for b in ("ra", "bel", "din", "fos", "gam", "hul", "jor", "pex")]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


LONG, SHARED = prose(30_000), prose(60)
TEXTS = [None, "", " \t\n", "one", "Ha " * 80, LONG, prose(200), prose(12) + "\n" + SHARED, SHARED + "\n" + prose(90),
         "x | y | z | " * 40, "é ß  \x1c\x85 <|endoftext|>  end\n\n"]
TEXTS += [TEXTS[6], TEXTS[6].replace(" ", "\n", 3), " ".join(TEXTS[6].split()[:195]) + " a b c", prose(300), prose(64)]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns whose names clash with those that operators use inside, repeated rows, and ids that are null."""
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, row long").repartition(3)


@pytest.fixture(scope="module")
def odd(docs):
    return docs.unionByName(docs.limit(4)).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")).limit(5))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_rules_match_counts_by_hand(docs):
    for r in quality_rules.ledger(docs).collect():
        words = (TEXTS[r.doc_id] or "").encode().split()
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.word_chars == sum(len(w.decode()) for w in words)


def test_windows_with_similar_hashes_hide_no_repetition(spark):
    low = F.expr("xxhash64(cast(id as string), 'a', 'b') & 68719476735")
    a, b = spark.range(2_000_000).groupBy(low).agg(F.collect_list("id").alias("ids")).where("size(ids) = 2").first().ids
    rows = spark.createDataFrame([(0, f"{a} a b {b} a b {a} a b")], "doc_id long, text string")
    assert quality_rules.ledger(rows).first().n_repeat_words == 6


def test_ablation_counts_what_each_rule_rejects_alone(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (4,)], "failures long")
    got = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(rows, quality_rules.BASE_POLICY).collect()}
    assert got == {"few_words": (3, 2), "repeated_windows": (2, 1)}


def test_near_duplicates_match_all_pairs(docs):
    sets = []
    for t in TEXTS:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for _ in group:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, size=2).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_large_buckets_keep_every_member(spark):
    # Arrow batches have 10,000 rows, so each bucket's last row comes alone.
    signature = bytearray(range(near_duplicates.SYMBOLS))
    rows = spark.range(10_001).select(F.col("id").alias("doc_id"), F.lit(signature).alias("signature"))
    sizes = near_duplicates.buckets(rows).groupBy("key").count().select("count").distinct().collect()
    assert [r["count"] for r in sizes] == [10_001]


def test_one_row_is_kept_of_repeated_rows(spark):
    a, b, c = prose(80), prose(80), prose(80)
    rows = spark.createDataFrame([(7, a), (7, a), (3, a), (None, b), (None, b), (5, c), (5, a), (8, ""), (8, "")], "doc_id long, text string")
    kept = near_duplicates.keep_one(rows.repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(3, a), (None, b), (5, c), (8, ""), (8, "")])
    left = repeated_passages.remove_repeats(kept).select("kept.text").collect()
    assert sorted(r.text for r in left) == sorted([a, b, c, "", ""])


def test_repeated_windows_are_removed_everywhere(docs):
    words = [(t or "").encode().split() for t in TEXTS]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for r in repeated_passages.remove_repeats(docs).select("document.doc_id", "kept.*").collect():
        own = words[r.doc_id]
        gone = {i + k for i in range(len(own) - 34) for k in range(35) if seen[tuple(own[i:i + 35])] > 1}
        assert r.text == b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        assert (r.n_words, r.n_removed) == (len(own), len(gone))


def test_copies_of_a_very_common_anchor_are_counted_together(spark):
    # 24,001 passages with one anchor: contents 0 to 12,000, all but the last of them twice.
    rows = spark.range(24_001).selectExpr("5L as anchor", "id div 2 as content", "id as row", "0 as start", "40 as n_words")
    samples = repeated_passages.samples_of(repeated_passages.with_shared_anchor(rows))
    assert {r.copies: r["count"] for r in samples.groupBy("copies").count().collect()} == {2: 12_000, 1: 1}


def test_a_notice_in_many_documents_is_not_indexed_in_one_task(spark, monkeypatch):
    notice = prose(40)
    own = [" ".join(f"{w}{i}" for w in prose(45).split()) for i in range(120)]
    texts = [f"{a} {notice} {b}" for a, b in zip(own[::2], own[1::2])]
    rows = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string")
    monkeypatch.setattr(repeated_passages, "ANCHOR_WORDS", 1000)
    search, largest = repeated_passages.search, []

    def watched(samples, window):
        largest.append(samples.groupBy("anchor").agg(F.sum("n_words").alias("n")).agg(F.max("n")).first()[0])
        return search(samples, window)

    monkeypatch.setattr(repeated_passages, "search", watched)
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeats(rows).select("document.doc_id", "kept.text").collect()}
    assert got == {i: "" if i in (0, 60) else t.replace(f"{notice} ", "") for i, t in enumerate([*texts, texts[0]])}
    assert max(n or 0 for n in largest) <= 1000


def test_texts_are_read_once_for_both_ways_to_search(spark, monkeypatch):
    notice = prose(40)
    rows = spark.createDataFrame([(i, f"{i} {notice} {-i}") for i in range(1, 61)], "doc_id long, text string")
    sample_words, reads = repeated_passages._sample_words, []
    monkeypatch.setattr(repeated_passages, "ANCHOR_WORDS", 1000)
    monkeypatch.setattr(repeated_passages, "_sample_words", lambda *a: reads.append(a) or sample_words(*a))
    assert {r.text for r in repeated_passages.remove_repeats(rows).select("kept.text").collect()} == {f"{i} {-i}" for i in range(1, 61)}
    assert len(reads) == 1


def test_index_counts_windows():
    text = np.append(np.random.default_rng(2).integers(0, 3, 500), 3)
    ends = np.arange(6, 501)
    seen = Counter(tuple(text[e - 6:e]) for e in ends)
    assert fm_index.FMIndex(text).repeated(text, ends, 6).tolist() == [seen[tuple(text[e - 6:e])] > 1 for e in ends]


def test_encoding_equals_the_library_and_decodes_back(docs):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    for r in word_table_bpe.decode(word_table_bpe.encode(docs, path), path).collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_packing_encodes_words_that_differ_in_case_or_end_once(monkeypatch):
    encoder, encoded = packing.WordEncoder(tokenizer("word_bpe_49k.json")), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: encoded.extend(words) or encode(words))
    encoder.encode(["Word word. WORD, word", "word!"])
    assert sorted(encoded) == [b"!", b",", b".", b"word"]
    # Texts made up for this test: special tokens, contractions, digits and letters beyond ASCII.
    texts = ["It's here. IT'S HERE... a.b. x1. 1. .", "\u00c9t\u00e9. \u0130. \u03a3\u0391\u03a3. e\u0301. E\u0301!", "<|endoftext|>. <|ENDOFTEXT|>. End<|endoftext|>End.", None]
    whole = load_tokenizer(tokenizer("word_bpe_49k.json")).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == [e.ids for e in whole]


def test_a_worker_loads_each_tokenizer_once():
    path = tokenizer("word_bpe_49k.json")
    assert packing.WordEncoder(path)._tokenizer is packing.WordEncoder(path)._tokenizer is load_tokenizer(path)
    assert load_tokenizer(path, special_as_text=True) is not load_tokenizer(path)


def test_packing_places_every_token_once(docs):
    rows = packing.pack_documents(docs.coalesce(1), tokenizer("word_bpe_49k.json")).collect()
    sequences, pieces = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == pieces.get(r.doc_id, 0)
        pieces[r.doc_id] = r.start + r.length
    assert {r.doc_id: r.doc_tokens for r in rows} == pieces and len(pieces) == len(TEXTS)
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(sequences.values()) // 2048)
    # Only documents longer than a sequence are cut.
    assert all(r.length == r.doc_tokens for r in rows if r.doc_tokens <= 2048)


def test_windows_increase_until_none_is_too_full():
    # Three pieces of 60 fill less than two windows of 100, but no two of them share one.
    assert sorted(map(len, packing.pack([(i, 0, 60) for i in range(3)], 100))) == [1, 1, 1]
    made = random.Random(5)
    pieces = [(i, 0, made.randint(1, 1200)) for i in range(300)]
    windows = packing.pack(pieces, 2048)
    sums = [sum(p[2] for p in w) for w in windows]
    assert sorted(p for w in windows for p in w) == pieces
    fewer = packing.spread([p[2] for p in pieces], len(windows) - 1)
    assert max(sums) <= 2048 < max(sum(pieces[i][2] for i in group) for group in fewer)
    assert packing.pack([], 100) == []


def test_differencing_balances_windows():
    sizes = [random.randint(1, 2000) for _ in range(200)]
    sums = [sum(sizes[i] for i in g) for g in packing.spread(sizes, 20)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 40


def test_fingerprints_share_phrases_at_any_offset():
    passage = prose(400)
    a, b, c = fingerprints.fingerprints([passage, "zz " + passage, prose(400)])
    assert fingerprints.likeness(a, b) > 0.9 > 0.1 > fingerprints.likeness(a, c)
    assert fingerprints.likeness(*fingerprints.fingerprints(["", ""])) == 1.0


def test_each_document_meets_the_next(docs):
    rows = fingerprints.in_order(docs.select("doc_id", "text"), 4).collect()
    pairs = {a.doc_id: b.doc_id for a, b in zip(rows, rows[1:]) if not a.borrowed}
    assert pairs == {i: (i + 1) % len(TEXTS) for i in range(len(TEXTS))}


def test_quality_model_on_held_out_documents(spark):
    # Made-up junk: symbols after every word.
    rows = [(i, prose(80) if i % 2 else prose(80).replace(" ", "## "), bool(i % 2)) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    model = quality_model.train(made, made.where("doc_id < 120").select("doc_id", "good"))
    scored = quality_model.score(made, model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id >= 120]) > 0.95


def found(scan, text: str) -> list[tuple]:
    return [(s[0], text[s[1]:s[2]]) for s in scan(text)]


def test_secrets():
    # Credentials made up for this test.
    scan = secret_scan.scanner()
    assert found(scan, 'API_KEY = "abcd1234efgh" x') == [("assign", 'API_KEY = "abcd1234efgh')]
    assert found(scan, "token: short") == []
    assert found(scan, "auth header x9Kq2LmP0zTr8VbN4wYc7HdE end") == [("novel", "x9Kq2LmP0zTr8VbN4wYc7HdE")]
    assert found(scan, "key " + "abcdefghijklmnopqrstuvwxyz0123456789") == []


def test_secrets_that_occur_again():
    # Credentials made up for this test.
    scan, key = secret_scan.scanner(), "x9Kq2LmP0zTr8VbN4wYc7HdE"
    assert found(scan, f"auth header {key} then {key} end") == [("novel", key)] * 2
    assert found(scan, f"api_key: {key}\nAuthorization: Bearer {key}\n") == [("assign", f"api_key: {key}"), ("novel", key)]
    assert found(scan, f"auth header {key} {'and so on ' * 60} {key}") == [("novel", key)] * 2
    assert found(scan, f"auth a_id={key} b_id={key}") == [("novel", f"a_id={key}"), ("novel", f"b_id={key}")]
    assert found(scan, "password: required, where required") == [("assign", "password: required")]


def test_a_short_value_counts_again_only_near_sensitive_words():
    # Credentials made up for this test.
    scan, later = secret_scan.scanner(), "and so on " * 20
    assert found(scan, f"token: python3.11 {later} run python3.11 here") == [("assign", "token: python3.11")]
    assert found(scan, f"password: hx7Kq2Lm9 {later} passwd hx7Kq2Lm9 here") == [("assign", "password: hx7Kq2Lm9"), ("novel", "hx7Kq2Lm9")]


def test_spans_clear_of_others_match_all_pairs():
    draw = random.Random(5)
    for _ in range(200):
        spans, taken = ([("x", a := draw.randrange(60), a + draw.randrange(1, 9), True) for _ in range(draw.randrange(9))] for _ in range(2))
        assert clear_of(spans, taken) == [s for s in spans if all(s[2] <= t[1] or t[2] <= s[1] for t in taken)]


def test_texts_with_100_000_spans_are_scanned_in_linear_time():
    # Addresses and credentials made up for this test.
    began = time.process_time()
    assert len(personal_data.find_in_text("jo [at] example [dot] com " + "a.b@mail.example.com " * 100_000)) == 100_001
    text = "".join(f"key {i:032x} " for i in range(100_000)) + "auth x9Kq2LmP0zTr8VbN4wYc7HdE"
    assert len(secret_scan.scanner()(text)) == 100_001
    # All pairs of spans would take hours.
    assert time.process_time() - began < 120


def test_personal_data_in_disguise():
    # Persons and numbers made up for this test.
    scan = personal_data.find_in_text
    assert found(scan, "a.b@mail.example.com") == [("email", "a.b@mail.example.com")]
    assert found(scan, "to jo [at] example [dot] com.") == [("email", "jo [at] example [dot] com")]
    assert found(scan, "jоhn@exаmple.com") == [("email", "jоhn@exаmple.com")]
    assert found(scan, "plus one two three four five six seven eight nine") == [("phone", "plus one two three four five six seven eight nine")]
    assert found(scan, "look at example.com, at noon 300.1.1.1") == []


def test_licenses():
    scan = license_scan.find_in_text
    assert found(scan, "End.\nReleased under the MIT License.") == [("MIT", "Released under the MIT License.")]
    assert found(scan, "Licensed under CC BY-NC 4.0.")[0][0] == "CC-BY-NC-4.0"
    assert found(scan, "The license is missing.") == found(scan, "It is not licensed under the MIT License.") == []


@pytest.mark.parametrize("text, names", [
    ("License: MIT", ["MIT"]), ("It is licensed under MIT.", ["MIT"]), ("License: Apache-2.0", ["Apache-2.0"]), ("license = BSD-3-Clause", ["BSD-3-Clause"]),
    ("Dual licensed under MIT/Apache-2.0", ["MIT", "Apache-2.0"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("Released under the MIT license or the Apache License 2.0.", ["MIT", "Apache-2.0"]),
    ("Published by MIT Press.", []), ("The study was released by MIT.", []), ("Not licensed under MIT.", [])])
def test_short_license_notices(text, names):
    assert [s[0] for s in license_scan.find_in_text(text)] == names


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
ENDORSE = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


@pytest.mark.parametrize("name, text", [
    ("Apache-2.0", APACHE), ("GPL-3", GPL), ("GPL-2", GPL.replace("software:", "software;").replace("version 3", "version 2")),
    ("LGPL-2.1", GPL.replace("General", "Lesser General").replace("version 3", "version 2.1")), ("AGPL-3", GPL.replace("General", "Affero General")),
    ("BSD-2-Clause", BSD), ("BSD-3-Clause", BSD + ENDORSE), ("MIT", MIT), ("ISC", ISC), ("MPL-2.0", MPL),
    ("Apache-2.0", APACHE.replace("Licensed", "The ASF licenses this file to You")), ("GPL-3", "Released under the GPLv3."),
    ("MIT", "This project is licensed under the MIT License."), ("GPL-3", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"),
    ("CC-BY-SA-4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"), ("MIT", "SPDX-License-Identifier: MIT")])
@pytest.mark.parametrize("prefix", ["", "    ", "# ", " * ", "// "])
def test_standard_license_texts(name, text, prefix):
    lines = "\n".join(prefix + line for line in text.split("\n"))
    assert [s[0] for s in license_scan.find_in_text(f"Copyright 2020 Someone\n{lines}\nimport os\n")] == [name]


def test_odd_rows_and_empty_tables(odd):
    path = tokenizer("byte_bpe_50k.json")
    for rows in (odd, odd.where("false")):
        n = rows.count()
        assert quality_rules.ledger(rows).count() == n
        assert quality_rules.keep_good(rows).columns == near_duplicates.keep_one(rows).columns == rows.columns
        assert near_duplicates.near_duplicates(rows).count() == rows.where("doc_id is not null").count()
        assert repeated_passages.remove_repeats(rows).count() == n
        assert word_table_bpe.encode(rows, path).count() == n
        assert packing.pack_documents(rows, tokenizer("word_bpe_49k.json")).select("sequence_id").distinct().count() >= (n > 0)
        for scan in (secret_scan.find_secrets, personal_data.find_personal_data, license_scan.find_licenses, fingerprints.fingerprint_documents):
            assert scan(rows).count() == n
