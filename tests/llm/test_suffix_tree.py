"""Suffix-tree scores: word counts against plain Python, and properties of the tree."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from conftest import ODD, SMALL
from firmlens.llm import suffix_tree


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_word_scores_match_plain_python(spark, folder, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK", 40_000)  # several blocks, so that counts must meet
    monkeypatch.setattr(suffix_tree, "CHUNK", 9_000)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rows = [
        (r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(str.maketrans(upper, lower))) + [None])
        for r in docs.collect()
    ]
    counts = Counter(w for i, words in rows if zlib.crc32(str(i).encode()) % 5 != 1 for w in words)
    total = sum(counts.values())
    got = {r.doc_id: r for r in suffix_tree.score_documents(docs).collect()}
    assert len(got) == len(rows)
    for i, words in rows:
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(expected) and r.score < 0


def chances_after(texts, context):
    """The chance of every byte after ``context`` (five bytes), learnt from ``texts``."""
    grams, _ = suffix_tree.spell([suffix_tree.split_words(t) for t in texts])
    asked = (int.from_bytes(context, "big") << 8) + np.arange(256)
    distinct, counts = suffix_tree.add_counts(
        [grams, asked.astype(np.uint64)], [np.ones(len(grams)), np.zeros(256)]
    )
    distinct = distinct.astype(np.int64)
    chances = suffix_tree.grow_tree(distinct, counts, np.full(len(distinct), 1 / 256), range(suffix_tree.DEPTH + 1))
    return chances[np.searchsorted(distinct, asked)]


def test_chances_after_a_context_add_up_to_one():
    # Made-up texts.
    texts = ["the cat sat on the mat and the cat ate"] * 5 + ["other things that the dog did"] * 3
    for context in (b"  the", b"e cat", b"\0\0\0\0 ", b"zzzzz"):
        assert chances_after(texts, context).sum() == pytest.approx(1)


def test_contexts_stay_as_unrelated_text_is_added():
    # Made-up texts: after "qxqx" comes "z" in a few texts, however many others there are.
    few = ["qxqxz"] * 4 + ["qx qxa xb"] * 4
    other = ["plain words of no use here at all"] * 20_000
    for texts in (few, few + other):
        assert chances_after(texts, b" qxqx")[ord("z")] > 0.6


def test_every_gram_of_a_text_is_spelled():
    grams, sizes = suffix_tree.spell([[b"ab"], [], [b"c", b"d"]])
    windows = [b"\0\0\0\0 a", b"\0\0\0 ab", b"\0\0 ab\n", b"\0\0\0\0 \n", b"\0\0\0\0 c", b"\0\0\0 c ", b"\0\0 c d", b"\0 c d\n"]
    assert [int(g).to_bytes(6, "big") for g in grams] == windows
    assert sizes.tolist() == [3, 1, 4]
