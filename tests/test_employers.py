"""Employer reports and summaries against plain Python; turning points on built rows."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from firmlens.functions.keywords import LEXICON
from firmlens.functions.scoring import PUBLISHED_MULTIPLIERS
from firmlens.plans import employers
from firmlens.plans.review_tables import run_reconcile_review_sources


def mean(values):
    values = [v for v in values if v is not None and not math.isnan(v)]
    return sum(values) / len(values) if values else None


def hits(rows, text, category):
    return sum(any(t in (r[text] or "") for t in LEXICON[category]) for r in rows)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_report_matches_plain_python(spark, folder):
    table = run_reconcile_review_sources(spark, folder).collect()
    overall = {c: mean(r[c] for r in table) for c in LEXICON}
    firms = defaultdict(list)
    for r in table:
        if r.firm is not None:
            firms[r.firm].append(r)
    got = {r.firm: r for r in employers.run_employer_report(spark, folder).collect()}
    assert set(got) == set(firms)
    for firm, rows in firms.items():
        record = got[firm]
        assert record.reviews == len(rows)
        assert record.last_review == max((r.date_review for r in rows if r.date_review), default=None)
        scores = [
            sum(r[c] * m for c, m in PUBLISHED_MULTIPLIERS.items()) / 5
            for r in rows if all(r[c] is not None for c in PUBLISHED_MULTIPLIERS)
        ]
        assert record.weighted_rating == (pytest.approx(mean(scores)) if scores else None)
        codes = Counter(r.recommend for r in rows)
        asked = codes["v"] + codes["x"]
        assert record.recommend_share == (pytest.approx(codes["v"] / asked) if asked else None)
        leads = {c: m - overall[c] for c in LEXICON if (m := mean(r[c] for r in rows)) is not None}
        if leads:
            # Sums in another order may differ in the last digit, so equal leads may swap.
            assert leads[record.strongest_category] == pytest.approx(max(leads.values()), abs=1e-9)
            assert leads[record.weakest_category] == pytest.approx(min(leads.values()), abs=1e-9)
        else:
            assert record.strongest_category is None and record.weakest_category is None
        for text, topic in (("pros", record.praised_topic), ("cons", record.criticised_topic)):
            n, name = min((-hits(rows, text, c), c) for c in LEXICON)
            assert topic == (name if n else None)


def test_turning_point_is_the_day_of_the_change(spark):
    rows = [("A", f"2020-01-{d:02d}", 2.0 if d < 11 else 4.0) for d in range(1, 21)]
    rows += [("B", "2020-01-01", 3.0), ("B", "2020-01-01", 5.0)]  # a single day
    rows += [(None, "2020-01-01", 3.0), (None, "2020-01-02", 3.0), (None, "2020-01-03", 3.0)]  # no change
    rows += [("A", "2020-1-1", 5.0), ("A", None, 5.0), ("A", "2020-01-05", None), ("A", "2020-01-05", float("nan"))]
    table = spark.createDataFrame(rows, "firm string, date_review string, overall_rating double")
    got = {r.firm: tuple(r)[1:] for r in employers.rating_turning_points(table).collect()}
    assert got == {"A": ("2020-01-11", 10, 2.0, 10, 4.0), None: ("2020-01-02", 1, 3.0, 2, 3.0)}


def test_summaries_quote_typical_statements(spark):
    pros = ["The pay is good. Nice canteen", "the pay is good", "Really strange pay rules", "flexible hours / good pay", None, ""]
    table = spark.createDataFrame([("A", p, None) for p in pros], "firm string, pros string, cons string")
    rows = employers.firm_review_summaries(table).orderBy("position").collect()
    assert [(r.position, r.topic, r.reviews) for r in rows] == [(1, "comp_benefits", 4), (2, "work_life_balance", 1)]
    assert rows[0].quote in ("The pay is good.", "the pay is good") and rows[1].quote == "flexible hours"


def test_summaries_agree_when_firms_are_divided(spark):
    reviews = spark.read.parquet(f"{SMALL}/review_store.parquet")
    whole, divided = (
        sorted(map(repr, employers.firm_review_summaries(reviews, group_chars=n).collect())) for n in (10**9, 5000)
    )
    assert whole and whole == divided


def test_summaries_shuffle_a_long_statement_once(spark):
    # A made-up statement of 3000 different words.
    words = ["".join(chr(97 + (i * p >> 3) % 26) for p in (1, 8, 209, 5417, 7, 31, 977, 61, 83, 307)) for i in range(3000)]
    table = spark.createDataFrame([("A", "pay " + " ".join(words), None)], "firm string, pros string, cons string")
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {f: f.stat().st_size for d in folders for f in Path(d.getPath()).rglob("shuffle_*.data")}

    before = shuffled()
    assert len(employers.firm_review_summaries(table).collect()) == 1
    assert sum(size for f, size in shuffled().items() if f not in before) < 10 * len(table.first().pros)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_summaries_count_reviews_and_quote_them(spark, folder):
    reviews = spark.read.parquet(f"{folder}/review_store.parquet")
    texts = defaultdict(list)
    for r in reviews.select("firm", "pros", "cons").collect():
        texts[r.firm].append(r)
    summaries = defaultdict(list)
    for r in employers.firm_review_summaries(reviews).collect():
        summaries[r.firm, r.column_name].append(r)
    for firm, rows in texts.items():
        for text in ("pros", "cons"):
            found = sorted(summaries.pop((firm, text), []), key=lambda r: r.position)
            counts = sorted((-hits(rows, text, c), c) for c in LEXICON if hits(rows, text, c))[:3]
            assert [(-r.reviews, r.topic) for r in found] == counts
            for r in found:
                assert any(r.quote in (x[text] or "") for x in rows)
                assert re.search("|".join(LEXICON[r.topic]), r.quote)
    assert not summaries


def test_empty_table_gives_no_rows(spark):
    reviews = spark.read.parquet(f"{SMALL}/review_store.parquet").where(F.lit(False))
    for job in (employers.employer_report, employers.like_for_like_ranking,
                employers.rating_turning_points, employers.firm_review_summaries):
        assert job(reviews).count() == 0
