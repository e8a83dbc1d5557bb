"""Threshold and null edge cases of the leaderboards, on rows built for the test."""

from pyspark.sql import functions as F

from firmlens.operators.keywords import keyword_net_scores
from firmlens.plans import leaderboards
from firmlens.schema import CANONICAL_COLUMNS, REVIEW_SCHEMA


def firm_rows(spark, firm, n, **ratings):
    """n made-up reviews of one firm; every rating 4.0 unless overridden (None allowed)."""
    cols = []
    for c in CANONICAL_COLUMNS:
        t = REVIEW_SCHEMA[c].dataType
        if c == "firm":
            cols.append(F.lit(firm).cast("string").alias(c))
        elif t.simpleString() == "double":
            cols.append(F.lit(ratings.get(c, 4.0)).cast("double").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return spark.range(n).select(*cols)


def test_threshold_is_inclusive(spark):
    df = firm_rows(spark, "A", 999).unionByName(firm_rows(spark, "B", 1000))
    got = [(r.firm, r.review_count) for r in leaderboards.top_weighted(df).collect()]
    assert got == [("B", 1000)]


def test_one_incomplete_row_drops_a_firm_below_the_bar(spark):
    df = firm_rows(spark, "C", 999).unionByName(firm_rows(spark, "C", 1, senior_mgmt=None))
    assert leaderboards.top_weighted(df).count() == 0
    counted = leaderboards.most_reviewed_weighted(df).first()
    assert counted.review_count == 1000
    assert abs(counted.weighted_overall_rating - 4.0 * 5.4551 / 5) < 1e-12


def test_top_firm_without_complete_rows_keeps_a_null_rating(spark):
    df = firm_rows(spark, "D", 30, culture_values=None).unionByName(firm_rows(spark, "E", 5))
    got = {r.firm: r.weighted_overall_rating for r in leaderboards.most_reviewed_weighted(df).collect()}
    assert got["D"] is None and got["E"] is not None


def test_null_firm_among_top_ten_is_dropped(spark):
    parts = [firm_rows(spark, f"F{i}", 10 + i) for i in range(12)] + [firm_rows(spark, None, 100)]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    got = leaderboards.most_reviewed_weighted(df).collect()
    assert len(got) == 9 and all(r.firm is not None for r in got)


def test_pay_in_pros_and_cons_nets_to_zero(spark):
    df = spark.createDataFrame([("pay", "pay")], "pros string, cons string")
    got = {r.category: r.net_score for r in keyword_net_scores(df).collect()}
    assert got["comp_benefits"] == 0 and len(got) == 6
