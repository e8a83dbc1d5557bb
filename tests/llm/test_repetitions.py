"""Periodic runs against a search of every period."""

import random

import numpy as np

from firmlens.llm.repetitions import collapse_repetitions, find_runs


def all_runs(words):
    runs = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i - start + p >= max(24, 3 * p):
                runs.setdefault((start, i - start + p), p)
            i += 1
    return sorted((s, p, n) for (s, n), p in runs.items())


def test_runs_match_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = [rng.randint(0, rng.choice([0, 1, 2, 30])) for _ in range(rng.randint(0, 60))]
            for _ in range(rng.randint(0, 4)):
                piece = [rng.randint(0, 3) for _ in range(rng.randint(1, 14))]
                words += (piece * rng.randint(1, 12))[: rng.randint(1, 120)] + [rng.randint(0, 9)]
            texts.append(words)
        lengths = np.array([len(t) for t in texts], np.int64)
        got = find_runs(np.array(sum(texts, []), np.int64), lengths)
        expected, start = [], 0
        for t in texts:
            expected += [(s + start, p, n) for s, p, n in all_runs(t)]
            start += len(t)
        assert [(r.start, r.period, r.length) for r in got.itertuples()] == expected


def test_repeats_are_cut_and_odd_rows_have_none(spark):
    # Made-up texts; the extra columns share names with those of the result.
    texts = ["x " + "a b c " * 9 + "y", "go " * 23, "go " * 24, None, "", " \n\t ", "word", "go " * 24]
    schema = "doc_id long, text string, runs int, doc string"
    docs = spark.createDataFrame([(i or None, t, 1, "d") for i, t in enumerate(texts)], schema)
    got = sorted(collapse_repetitions(docs).collect(), key=lambda r: r.doc.doc_id or 0)
    assert [r.text for r in got] == ["x a b c y", " ".join(["go"] * 23), "go", "", "", "", "word", "go"]
    assert [[tuple(x) for x in r.runs] for r in got] == [[(1, 27, 3)], [], [(0, 24, 1)], [], [], [], [], [(0, 24, 1)]]
    assert got[0].doc.doc == "d" and got[0].doc.runs == 1
    assert collapse_repetitions(spark.createDataFrame([], schema)).collect() == []


def test_one_long_text(spark):
    # Two million characters: a long run of a long period between other words.
    piece = [f"w{i}" for i in np.random.default_rng(2).integers(0, 5000, 50_000)]
    text = " ".join(["start", *piece * 7, "end"])
    row = collapse_repetitions(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 350_000, 50_000)]
    assert row.text == " ".join(["start", *piece, "end"])
