"""Corpus operators against plain Python on small tables, odd rows included."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from conftest import ODD
from firmlens.llm import (
    exact_duplicates,
    licenses,
    lines,
    mixing,
    near_duplicates,
    packing,
    passages,
    quality,
    secrets,
    suffix_tree,
)
from firmlens.llm.corpus import LOWER, UPPER
from firmlens.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, key int, size int"
OPERATORS = {
    "quality": quality.rate_documents,
    "kept": quality.keep_good_documents,
    "lines": lines.remove_repeated_lines,
    "passages cut": lines.drop_repeated_passages,
    "near": near_duplicates.group_near_duplicates,
    "one of each": near_duplicates.keep_one_of_each,
    "mix": mixing.mix_sources,
    "taken": mixing.take_mix,
    "packed": lambda d: packing.pack_documents(d, packing.read_vocabulary(packing.tokenizer_path())),
    "exact": exact_duplicates.group_exact_duplicates,
    "scores": suffix_tree.score_documents,
    "passages": passages.shared_passages,
    "licences": licenses.scan_licences,
    "secrets": lambda d: secrets.scan_unseen(d.withColumnRenamed("doc_id", "path"))[0],
}
PER_ROW = {"quality", "lines", "near", "mix", "exact", "scores", "licences", "secrets"}


def words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, 3000, n))


def made_up(spark):
    """Made-up rows: nulls everywhere, empties, ties, repeated rows, one long text, clashing columns."""
    base = words(80, 1)
    texts = [base, base, base.upper(), base + " more", None, "", "  \n ", "one", words(30000, 2),
             "a b\nc d\ne f\ng", "x\na b\nc d\ne f\ny"]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 1, "d", 5, None)
            for i, t in enumerate(texts)]
    rows += [rows[0], (None, base, None, None, None, None, None, None), (None, None) + (None,) * 6]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = made_up(spark)
    out = OPERATORS[name](docs)
    rows = out.collect()
    if name in PER_ROW:
        assert len(rows) == docs.count()
    if name in ("kept", "passages cut", "one of each", "taken"):
        assert out.columns == docs.columns
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_lines_keep_their_first_place(spark):
    docs = spark.createDataFrame(
        [(2, "new\na\nb\nc\nd\nend"), (1, "a\nb\nc\nd"), (3, "h\n" * 6 + "z"), (4, "a\nb\nother")],
        "doc_id long, text string",
    )
    got = {r.doc.doc_id: r.doc.text for r in lines.remove_repeated_lines(docs).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "new\nend", 3: "h\nh\nh\nz", 4: "a\nb\nother"}


def brute_components(texts, size):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        n = max(len(w) - size + 1, min(len(w), 1))
        sets[i] = {tuple(w[k : k + size]) for k in range(n)}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    # Made-up groups: many edited copies of one original, chains of edits, and unrelated texts.
    rng = np.random.default_rng(5)
    texts, original = {}, words(120, 7).split()
    for i in range(60):
        copy = list(original)
        for at in rng.integers(0, 120, rng.integers(0, 8)):
            copy[at] = f"e{i}"
        texts[i] = " ".join(copy)
    for i in range(60, 90):
        previous = texts[i - 1].split() if i % 10 else words(90, i).split()
        previous[int(rng.integers(0, len(previous)))] = f"c{i}"
        texts[i] = " ".join(previous)
    texts |= {90: "", 91: None, 92: "one", 93: "ONE"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size in (2, 5):
        got = near_duplicates.group_near_duplicates(docs, shingle=size).collect()
        assert {r.doc_id: r.component_id for r in got} == brute_components(texts, size)


@pytest.mark.parametrize("chunk", [2048, 8])
def test_one_link_joins_two_dense_groups(spark, monkeypatch, chunk):
    # Made-up word sets: runs of 1,000 numbers, similar enough when their starts differ by 111 or less.
    # Texts 0 and 20 are the only such pair across the groups, and each has many closer partners.
    monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
    starts = [10] + [0] * 19 + [115] + [125] * 19
    texts = {
        i: " ".join([f"own{i}", *(f"w{k}" for k in range(start, start + 1000))])
        for i, start in enumerate(starts)
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs, shingle=1).collect()}
    assert got == brute_components(texts, 1) == dict.fromkeys(texts, 0)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    docs = made_up(spark).where("doc_id > 0")
    vocabulary = packing.read_vocabulary(packing.tokenizer_path())
    pieces = packing.pack_documents(docs, vocabulary, window=256).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    found, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        windows[p.sequence_id].append((p.offset, p.length))
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert sum((part for _, part in sorted(found[r.doc_id])), []) == ids
    for number, parts in windows.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or number == max(windows)


def test_documents_without_a_source_get_places_of_their_own(spark):
    # Row numbers as rows of three partitions have them.
    rows = [((part << 33) + i, None, 10) for part in range(3) for i in range(5)]
    pieces = packing.pack(spark.createDataFrame(rows, "row long, source string, tokens long"), window=40)
    places = sorted((p.sequence_id * 40 + p.offset, p.length) for p in pieces.collect())
    assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
    assert sum(n for _, n in places) == 150


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, words(5 + i * 7 % 90, i), f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in one} == {(r.doc_id, r.copies) for r in again}
    taken, target = defaultdict(int), {}
    for r in one:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)


def test_targets_stop_at_the_limit():
    got = mixing.source_targets({"a": 10, "b": 500, None: 490})
    assert got["a"] == 30 and sum(got.values()) == pytest.approx(1000)
    assert got["b"] / got[None] == pytest.approx(2)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(3)
    chance, size = rng.random(500), rng.integers(1, 900, 500).astype(float)
    out = mixing.flight(chance, size, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(chance.sum()) and out @ size == pytest.approx(chance @ size)


def test_merged_filters_count_as_one():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**63, 5000, dtype=np.uint64)[rng.integers(0, 5000, 9000)] * np.uint64(2)
    whole = exact_duplicates.merge_counts(keys, np.ones(len(keys), np.int64))
    for bits in (0, 3):
        parts = []
        for half in np.array_split(keys, 2):
            own = exact_duplicates.merge_counts(half, np.ones(len(half), np.int64))
            rows = exact_duplicates.build_filter(*own, bits).itertuples(index=False)
            parts += [exact_duplicates.read_filter(r, bits) for r in rows]
        merged = exact_duplicates.merge_counts(*(np.concatenate(x) for x in zip(*parts)))
        assert all((a == b).all() for a, b in zip(merged, whole))


def test_ledger_scans_only_what_is_new(spark):
    # Credentials made up for the test.
    old = "password = hunter2hunter2"
    docs = spark.createDataFrame([(1, old), (2, old), (3, "AKIA" + "Q" * 12)], "path long, text string")
    paths, ledger = secrets.scan_unseen(docs)
    assert ledger.count() == 2 * len(secrets.RULES)
    newer = tuple(r._replace(version=2) if r.kind == "hex" else r for r in secrets.RULES)
    again = secrets.scan_unseen(docs, ledger, newer)[1].collect()
    assert {(r.rule, r.version) for r in again} == {("hex", 2)} and len(again) == 2
    found = {r.path: r.found for r in secrets.findings_by_version(paths, ledger).collect()}
    assert found[1] == found[2] and found[1][0].kind == "assign" and found[3][0].end == 16


def test_tree_is_a_distribution_and_learns_its_source(spark):
    # Words of random syllables that end after each one with a chance of a third.
    rng = np.random.default_rng(6)
    syllables = "ka lo mi ten sur vo pla ri".split()
    texts = [
        " ".join("".join(rng.choice(syllables, rng.geometric(1 / 3))) for _ in range(60))
        for _ in range(600)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_tree.score_documents(docs).collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows)
    # Held-out texts cost hardly more than the source's own entropy per word.
    stop = -(np.log10(1 / 3) / 3 + np.log10(2 / 3) * 2 / 3)
    entropy = 3 * (np.log10(8) + stop)
    assert -sum(r.score for r in held) <= 1.05 * entropy * sum(r.n_tokens for r in held)


def test_passages_with_edits_are_found(spark):
    shared = words(60, 11).split()
    rows = []
    for i in range(40):
        own = words(100, 100 + i).split()
        if i % 4 == 0:
            part = list(shared)
            part[30] = "edited"
            if i % 8:
                del part[20]
            own[i : i] = part
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(4, 40, 4))
    assert all(r.identity >= 0.8 and r.stop - r.start >= 30 for r in found)


def test_licence_rules_take_the_longest_run(spark):
    say = {name: text for name, text in licenses.SENTENCES}
    bsd = [say[s].capitalize() + "." for s in ("bsd grant", "bsd source", "bsd binary", "bsd names")]
    rows = [(1, " ".join(bsd)), (2, "\n".join(bsd[:3])), (3, " ".join(bsd[::-1])),
            (4, "no full stop\nReleased under the MIT License."), (5, "A license to drive.")]
    got = {r.doc_id: r.licences for r in licenses.scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["BSD-3-Clause"], 2: ["BSD-2-Clause"], 3: [], 4: ["MIT"], 5: []}


def test_passages_of_pieces_known_from_elsewhere_are_found(spark):
    rows = []
    for i in range(40):
        pieces = [words(20, 1000 + 10 * i + k) for k in range(3)] if i % 2 else [
            words(26, 1000 + 10 * i + k) for k in range(2)]
        texts = [*pieces, " ".join(pieces), " ".join(pieces)]
        rows += [(10 * i + k, f"{words(60, 5000 + 20 * i + k)} {t} {words(60, 5010 + 20 * i + k)}")
                 for k, t in enumerate(texts, 5 - len(pieces))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.other_id) for r in passages.shared_passages(docs).collect()]
    assert sorted(found) == [(10 * i + 6, 10 * i + 5) for i in range(40)]


# Licence headers in their published wording; holders and projects are made up for the test.
BSD = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
GNU = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{} either version {} of the License, or
    (at your option) any later version.
"""
HEADERS = [
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""),
    ("GPL-2.0-or-later", GNU.format(";", ";", 2)),
    ("GPL-2.0-or-later", GNU.format(";", ",", 2)),
    ("GPL-3.0-or-later", GNU.format(":", ",", 3)),
    ("GPL-3.0-or-later", GNU.format(";", ";", 3).replace("    ", "# ")),
    ("Apache-2.0", """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */"""),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "This work is licensed under a\nCreative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", BSD + """
   * Neither the name of Example Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE.md file for details."),
    ("LGPL-2.1-or-later", GNU.format(";", ";", "2.1").replace("GNU", "GNU Lesser")),
    ("LGPL-3.0-or-later", GNU.format(":", ",", 3).replace("GNU", "GNU Lesser")),
    ("AGPL-3.0-or-later", GNU.format(":", ",", 3).replace("GNU", "GNU Affero")),
    ("LGPL-2.1-only", "The library is released under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the terms of the GNU Affero General Public License, version 3."),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("CC0-1.0", """You should have received a copy of the CC0 Public Domain Dedication along
with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>."""),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def test_licences_are_known_by_their_real_headers(spark):
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(HEADERS)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licenses.scan_licences(docs).collect()}
    assert [got[i] for i in range(len(HEADERS))] == [[name] for name, _ in HEADERS]
    assert {name for name, _ in licenses.RULES} == {name for name, _ in HEADERS}


def test_denied_licences_are_not_stated(spark):
    # Made-up notices.
    texts = ["This project is not licensed under the MIT License.", "Nothing here is licensed under the MIT License.",
             "It is not true that this is licensed under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licences for r in licenses.scan_licences(docs).collect()] == [[], [], []]


def test_quality_counts_match_plain_python(spark):
    rows = [(i, t, "en") for i, t in enumerate([
        " ".join(["a b c d e f g h i"] * 3), words(50, 1), "x\nx\n\ny # $", words(40, 2) + "\n" + words(40, 2)])]
    got = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for r in got.select("doc.*", "quality.*").collect():
        w = r.text.split()
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)}
        filled = [x for x in r.text.split("\n") if x.strip()]
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))
        assert r.word_chars == sum(map(len, w)) and r.n_dup_lines == len(filled) - len(set(filled))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text))


def test_rare_and_missing_languages_are_held_against_fitting_references(spark):
    rng = np.random.default_rng(3)

    def prose(lang):
        # Made-up text: half function words of the language, half invented words.
        common = quality.COMMON_WORDS[lang].split()
        return " ".join(rng.choice(common) if rng.random() < 0.5 else f"{rng.choice(list('bcdfg'))}alomir"
                        for _ in range(400))

    listing = " ".join(f"w{i}" for i in rng.permutation(400))
    rows = [(i, prose("en"), "en") for i in range(400)] + [(1000 + i, prose("de"), "de") for i in range(3)]
    rows += [(2000, prose("de"), None), (2001, prose("en"), None), (2002, listing, None), (2003, listing, "en")]
    # A language whose only document is too short for a reference.
    rows += [(2004, "ett och att det som en på är av för " + " ".join(f"{c}alomir" for c in "abcdefghijklmnopqrstuvwxyz"), "sv")]
    got = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    rated = {r.doc_id: r for r in got.select("doc.doc_id", "quality.*").collect()}
    assert [i for i, r in rated.items() if not r.kept] == [2002, 2003]
    assert rated[2004].char_distance is None and rated[2000].word_distance < 0.2


def test_pipeline_runs_on_a_data_folder(spark):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert out.count() > 0 and "ids" in out.columns


def test_words_and_their_marks_encode_as_whole_texts():
    # Made-up texts in which marks, digits and special names meet words.
    texts = [
        "Don't stop's 'tis x's, 12,000.5$$ ... ,a ***", "a<|endoftext|>, b", "<|endoftext|>", "", " ",
        "É, é. ñ!! é, …. “quoted”, x́*", "², Ⅷ. 中文, _a_ __ a_b_.",
    ]
    vocabulary = packing.read_vocabulary(packing.tokenizer_path())
    tokenizer = packing.WordIds(vocabulary).tokenizer
    for text, ids in zip(texts, packing._encode(pd.Series(texts), vocabulary, 1)):
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, np.uint32).tolist() == [*whole, 1]


def test_filters_stay_small_in_a_large_corpus():
    # What one task holds of corpora of 15 million and of 10 billion documents.
    keys = np.unique(np.random.default_rng(8).integers(0, 2**64, 1_000_000, dtype=np.uint64))
    sizes = []
    for documents in (15e6, 10e9):
        rows = exact_duplicates.build_filter(keys, np.ones(len(keys), np.int64), exact_duplicates.segment_bits(documents))
        sizes.append(sum(len(x) for c in rows.columns[1:] for x in rows[c]) / len(keys))
    assert max(sizes) < 26


def test_exact_duplicates_match_plain_python(spark):
    import hashlib

    docs = spark.read.parquet(f"{ODD}/documents.parquet").select("doc_id", "text")
    many = docs.union(docs.selectExpr("doc_id + 100000", "upper(text)").where("doc_id % 3 = 0"))
    many = many.union(spark.range(200_000, 203_000).selectExpr("id", "'the same text'"))
    groups = defaultdict(list)
    for r in many.collect():
        groups[(r.text or "").translate(str.maketrans(UPPER, LOWER))].append(r.doc_id)
    expected = {
        i: (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    got = {r.doc_id: tuple(r) for r in exact_duplicates.group_exact_duplicates(many).collect()}
    assert got == expected


def test_second_scan_reads_the_stored_ledger(spark, monkeypatch):
    # Credentials made up for the test.
    rows = [(i, f"token: {'abcdefgh' * (i % 3 + 1)} AKIA{'Q' * 12}") for i in range(40)] + [(99, None)]
    docs = spark.createDataFrame(rows, "path long, text string")
    path = work_dir(spark, "ledger-test")
    first = {r.path: r.found for r in secrets.scan_with_ledger(docs, path).collect()}
    stored = spark.read.parquet(path).count()
    assert stored == 4 * len(secrets.RULES)
    second = {r.path: r.found for r in secrets.scan_with_ledger(docs, path).collect()}
    assert second == first and spark.read.parquet(path).count() == stored
    assert len(first[0]) == 2 and first[99] is None


def test_licences_by_name_and_tag(spark):
    # Made-up notices.
    notices = {
        "// SPDX-License-Identifier: MIT\ncode": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */": ["GPL-2.0-only", "BSD-3-Clause"],
        "Licensed under the Apache License 2.0.": ["Apache-2.0"],
        "License: GPLv3": ["GPL-3.0-only"],
        "You may use this under the GPL v2 or any later version.": ["GPL-2.0-or-later"],
        "BSD 3-Clause License\n\nCopyright (c) Somebody": ["BSD-3-Clause"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "Available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "GNU Lesser General Public License, version 2.1": ["LGPL-2.1-only"],
        "This code is not under the MIT License.": [],
        "She took a licence to drive, version 2 of her plan.": [],
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licenses.scan_licences(docs).collect()}
    assert [got[i] for i in range(len(notices))] == list(notices.values())


def test_unlisted_languages_learn_their_common_words(spark):
    # Made-up prose and word lists of a language that has no list of common words.
    rng = np.random.default_rng(12)
    common = "og i at det er en til af den for".split()
    content = ["".join(rng.choice(list("abdefgiklmnoprstuv"), 7)) for _ in range(4000)]

    def text(prose):
        return " ".join(
            str(rng.choice(common)) if prose and rng.random() < 0.45 else str(rng.choice(content)) for _ in range(300)
        )

    rows = [(i, text(i % 10 > 0), "da") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc.doc_id: r.quality.kept for r in quality.rate_documents(docs).collect()}
    assert kept == {i: i % 10 > 0 for i in range(200)}
