"""Refreshing and reconciling the review table, against plain Python."""

import datetime
import math
from collections import Counter, defaultdict

import pytest

from conftest import ODD, SF, SMALL
from firmlens.functions.names import spelling_key
from firmlens.operators.cleaning import align_listing, clean_reviews
from firmlens.plans import review_tables
from firmlens.plans.leaderboards import firm_weighted_ranking
from firmlens.schema import CANONICAL_COLUMNS, RATING_COLUMNS
from firmlens.session import work_dir


def tidy(row):
    """All columns of a review, every missing value as None."""
    return tuple(
        None if v is None or v in ("", "NULL") or (isinstance(v, float) and math.isnan(v)) else v
        for v in (row[c] for c in CANONICAL_COLUMNS)
    )


def verbatim(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def sources(spark, folder):
    first = clean_reviews(spark.read.parquet(f"{folder}/review_export.parquet"))
    second = align_listing(spark.read.parquet(f"{folder}/listing_reviews.parquet"))
    return first.collect(), second.collect()


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_refresh_adds_only_what_is_missing(spark, folder):
    stored = spark.read.parquet(f"{folder}/review_store.parquet").select(*CANONICAL_COLUMNS).collect()
    first, second = sources(spark, folder)
    new = {tidy(r) for r in first + second} - {tidy(r) for r in stored}
    expected = Counter(map(verbatim, stored)) + Counter(new)
    assert new
    assert Counter(map(verbatim, review_tables.run_refresh_review_store(spark, folder).collect())) == expected


def test_second_refresh_adds_nothing(spark):
    path = work_dir(spark, "refresh-test")
    rows = spark.createDataFrame(
        [("A", "NULL", 3.0), ("A", "NULL", 3.0), ("B", "", float("nan"))],
        "firm string, pros string, overall_rating double",
    )
    import pyspark.sql.functions as F

    wide = rows.select(*[
        F.col(c) if c in rows.columns else F.lit(None).cast("double" if c in RATING_COLUMNS else "string").alias(c)
        for c in CANONICAL_COLUMNS
    ])
    wide.write.parquet(path)
    assert review_tables.refresh_reviews(spark, path, wide).count() == 3
    other = wide.withColumn("firm", F.concat("firm", F.lit("x")))
    assert review_tables.refresh_reviews(spark, path, other.union(wide)).count() == 5
    assert review_tables.refresh_reviews(spark, path, other.union(wide)).count() == 5


def as_iso(text):
    for pattern in ("%Y-%m-%d", "%b %d %Y"):
        try:
            date = datetime.datetime.strptime(text or "", pattern).date().isoformat()
        except ValueError:
            continue
        return date if pattern != "%Y-%m-%d" or date == text else None
    return None


@pytest.mark.parametrize("folder", [SMALL, SF, ODD])
def test_reconciled_sources_match_plain_python(spark, folder):
    tagged = [(1, tidy(r)) for r in sources(spark, folder)[0]]
    tagged += [(2, tidy(r)) for r in sources(spark, folder)[1]]
    counts = Counter(r[0] for _, r in tagged if r[0] is not None)
    by_key = defaultdict(list)
    for name, n in counts.items():
        by_key[spelling_key(name)].append((-n, name))
    names = {name: min(group)[1] for group in by_key.values() for _, name in group}
    place = CANONICAL_COLUMNS.index
    seen = defaultdict(set)
    for source, row in tagged:
        row = list(row)
        row[0] = names.get(row[0])
        row[place("date_review")] = as_iso(row[place("date_review")])
        for c in ("recommend", "ceo_approv", "outlook"):
            row[place(c)] = review_tables.OPINION_CODES.get(row[place(c)], row[place(c)])
        seen[source].add(tuple(row))
    at = place("location")
    known = {r[:at] + r[at + 1 :] for r in seen[1]}
    expected = seen[1] | {r for r in seen[2] if r[:at] + r[at + 1 :] not in known}
    got = [tuple(r) for r in review_tables.run_reconcile_review_sources(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_leaderboards_before_and_after(spark):
    before = spark.read.parquet(f"{SMALL}/review_store.parquet")
    after = before.union(before.where("firm LIKE 'A%' OR firm IS NULL"))
    rows = review_tables.compare_leaderboards(before, after, min_count=5).collect()
    for table, when in ((before, "before"), (after, "after")):
        ranks = {r.firm: (r.review_count, r["rank"]) for r in firm_weighted_ranking(table, min_count=5).collect()}
        got = {r.firm: (r[f"reviews_{when}"], r[f"rank_{when}"]) for r in rows if r[f"rank_{when}"]}
        assert got == ranks and ranks
    assert all(r.reviews_after >= r.reviews_before for r in rows)
