"""Column functions on small hand-built rows, including odd values (all made up for the test)."""

import math

import pytest
from pyspark.sql import functions as F

from firmlens.functions.dates import iso_date, review_month
from firmlens.functions.keywords import LEXICON, mentions
from firmlens.functions.names import fold_case_accents, spelling_key
from firmlens.functions.ratings import parse_int, parse_rating
from firmlens.functions.scoring import weighted_score
from firmlens.functions.text import clean_text
from firmlens.operators.cleaning import conform_columns, extract_company, rename_columns


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one_col(
        spark,
        [" O'Neil, Inc\t", "a\r\nb", " a ", 'say "hi"', None, "", "x "],
        clean_text,
    )
    assert got == ["ONeil Inc", "a  b", "a", 'say "hi"', None, "", "x"]


def test_clean_text_is_idempotent(spark):
    values = [" a,b'c\t\n", "　x y ", "plain"]
    once = one_col(spark, values, clean_text)
    assert one_col(spark, once, clean_text) == once


def test_parse_rating(spark):
    values = ["4", " 4 ", "1e0", "9", "3.5", "2.", ".5", "", "NULL", "x", "4f", "nan", "inf",
              "1_0", "1e999", "٣", "4,0", None, "-", "N/A"]
    got = one_col(spark, values, parse_rating)
    assert got[:7] == [4.0, 4.0, 1.0, 9.0, 3.5, 2.0, 0.5]
    assert got[7:] == [None] * 13


def test_parse_int(spark):
    got = one_col(spark, ["34", " 34", "", "n/a", "forty", "41.5", "203", "-1", None, "99999999999"],
                  parse_int)
    assert got == [34, 34, None, None, None, None, 203, -1, None, None]


def test_iso_date(spark):
    got = one_col(spark, ["2016-06-21", " 2016-06-21", "2021-02-30", "2021-2-03", "", None],
                  lambda c: review_month(c))
    assert got == ["2016-06", None, None, None, None, None]
    assert one_col(spark, ["2020-02-29"], iso_date)[0].isoformat() == "2020-02-29"


def test_extract_company(spark):
    links = [
        "Reviews/Acme-Corp-Reviews-E1.htm",
        "Reviews/Top-Reviews-Ltd-Reviews-E3.htm",
        "Reviews/Acme.htm",
        "https://x/Acme-Reviews",
        None,
    ]
    assert one_col(spark, links, extract_company) == ["Acme-Corp", "Top", None, None, None]
    loose = one_col(spark, links, lambda c: extract_company(c, strict=False))
    assert loose[2:4] == ["Acme.ht", "/x/Acme"]


def test_weighted_score_examples(spark):
    rows = [(1.0,) * 5, (5.0,) * 5, (1.0, 2.0, 3.0, 4.0, 5.0), (1.0, None, 1.0, 1.0, 1.0),
            (1.0, float("nan"), 1.0, 1.0, 1.0)]
    cols = "work_life_balance double, culture_values double, career_opp double, " \
           "comp_benefits double, senior_mgmt double"
    got = [r[0] for r in spark.createDataFrame(rows, cols).select(weighted_score()).collect()]
    assert got[0] == pytest.approx(1.09102)
    assert got[1] == pytest.approx(5.4551)
    assert got[2] == pytest.approx(3.058)
    assert got[3] is None and got[4] is None


def test_keyword_matching_is_case_sensitive_substring(spark):
    texts = ["pay pay salary", "Pay", "work-life balance", "unethical repayment", None]
    pay = one_col(spark, texts, lambda c: mentions(c, LEXICON["comp_benefits"]))
    culture = one_col(spark, texts, lambda c: mentions(c, LEXICON["culture_values"]))
    wlb = one_col(spark, texts, lambda c: mentions(c, LEXICON["work_life_balance"]))
    assert pay == [True, False, False, True, False]
    assert culture == [False, False, False, True, False]
    assert wlb == [False] * 5


def test_rename_is_simultaneous(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "c"}).columns == ["b", "c"]


def test_conform_adds_missing_and_drops_extra(spark):
    df = spark.createDataFrame([(1, "x")], "extra int, firm string")
    out = conform_columns(df, ("firm", "location"))
    assert out.columns == ["firm", "location"]
    assert out.first() == ("x", None)


def test_name_keys():
    assert fold_case_accents("Émile-Sys") == "emile-sys"
    assert spelling_key(" Name-Systems ") == spelling_key("name  systems") == "name systems"
    assert spelling_key("NAME SYSTÈMES") == "name systemes"
    assert fold_case_accents(None) is None


def test_nan_is_not_a_rating(spark):
    got = one_col(spark, [float("nan"), 2.0], lambda c: F.when(~F.isnan(c), c), "double")
    assert got[0] is None and not math.isnan(got[1])
