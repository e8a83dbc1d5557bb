"""Leaderboards whose weights come from the reviews themselves, against plain Python."""

import math
from collections import defaultdict

import pytest

from firmlens.functions.keywords import LEXICON
from firmlens.plans.cleaning import merge_sources, rank_from_raw
from firmlens.plans.keywords import leaderboard_with_derived_weights
from firmlens.plans.leaderboards import preview_rows
from firmlens.schema import CANONICAL_COLUMNS, SCORED_COLUMNS
from firmlens.sources.tables import listing_reviews, review_store, table_path

from conftest import SMALL


def expected_board(rows, min_count, k):
    net = {
        category: sum(
            any(t in (r["pros"] or "") for t in terms) - any(t in (r["cons"] or "") for t in terms)
            for r in rows
        )
        for category, terms in LEXICON.items()
    }
    total = sum(map(abs, net.values()))
    scores = defaultdict(list)
    for r in rows:
        stars = [r[c] for c in SCORED_COLUMNS]
        if all(x is not None and not math.isnan(x) for x in stars):
            weighted = [x * (1 + net[c] / total) for x, c in zip(stars, SCORED_COLUMNS)]
            scores[r["firm"]].append(sum(weighted) / len(weighted))
    means = [(f, len(s), sum(s) / len(s)) for f, s in scores.items() if len(s) >= min_count]
    return sorted(means, key=lambda x: (-x[2], x[0] or ""))[:k]


def assert_board(got, expected):
    assert len(expected) > 3
    assert [(r["firm"], r["review_count"]) for r in got] == [x[:2] for x in expected]
    assert [r["weighted_rating"] for r in got] == pytest.approx([x[2] for x in expected])


def test_weights_from_the_same_table(spark):
    reviews = review_store(spark, SMALL)
    got = leaderboard_with_derived_weights(reviews, min_count=5, k=8).collect()
    assert_board(got, expected_board(reviews.collect(), 5, 8))


def test_from_raw_exports_to_ranking(spark, tmp_path):
    export = spark.read.parquet(table_path(SMALL, "review_export"))
    listing = listing_reviews(spark, SMALL)
    got = rank_from_raw(export, listing, str(tmp_path / "merged"), min_count=4, k=8).collect()
    assert_board(got, expected_board(merge_sources(export, listing).collect(), 4, 8))


def test_preview_shows_rows_of_the_table(spark):
    reviews = review_store(spark, SMALL)
    shown = preview_rows(reviews, 3)
    assert shown.columns == list(CANONICAL_COLUMNS) and shown.count() == 3
    assert set(map(repr, shown.collect())) <= set(map(repr, reviews.select(*CANONICAL_COLUMNS).collect()))
    assert preview_rows(reviews.limit(0)).count() == 0
