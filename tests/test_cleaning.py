"""Cleaning, alignment and validation against a plain-Python reading of the rules."""

import math
import re

import regex

from conftest import SF, rows_of
from firmlens.operators.cleaning import align_listing, clean_reviews, validate_reviews
from firmlens.plans.cleaning import compare_sources, merge_sources
from firmlens.schema import CANONICAL_COLUMNS, RATING_COLUMNS, TEXT_COLUMNS

_WS = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")
_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_text(v):
    if v is None:
        return None
    v = v.replace(",", "").replace("'", "")
    v = v.replace("\t", " ").replace("\n", " ").replace("\r", " ")
    return _WS.sub("", v)


def py_rating(v):
    if v is None:
        return None
    t = _WS.sub("", v)
    if not _NUM.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def py_clean(row):
    out = []
    for c in CANONICAL_COLUMNS:
        v = row[c]
        out.append(py_text(v) if c in TEXT_COLUMNS else py_rating(v) if c in RATING_COLUMNS else v)
    return tuple(out)


def test_clean_matches_python_rules(spark):
    raw = spark.read.parquet(f"{SF}/review_export.parquet")
    got = clean_reviews(raw).toPandas()
    exp = [py_clean(r.asDict()) for r in raw.collect()]
    import pandas as pd

    assert rows_of(got) == rows_of(pd.DataFrame(exp, columns=CANONICAL_COLUMNS))


def test_cleaning_twice_changes_nothing(spark):
    once = clean_reviews(spark.read.parquet(f"{SF}/review_export.parquet"))
    as_text = once.select(*[once[c].cast("string").alias(c) if c in RATING_COLUMNS else once[c]
                            for c in CANONICAL_COLUMNS])
    twice = clean_reviews(as_text)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_align_listing_by_name(spark):
    listing = spark.read.parquet(f"{SF}/listing_reviews.parquet")
    shuffled = listing.select(*reversed(listing.columns))
    a = align_listing(listing)
    b = align_listing(shuffled)
    assert a.columns == list(CANONICAL_COLUMNS)
    assert a.exceptAll(b).count() == 0
    assert a.filter(a.location.isNotNull()).count() == 0
    assert a.count() == listing.count()


def test_merge_keeps_every_row(spark):
    raw = spark.read.parquet(f"{SF}/review_export.parquet")
    listing = spark.read.parquet(f"{SF}/listing_reviews.parquet")
    assert merge_sources(raw, listing).count() == raw.count() + listing.count()


def test_validate_reasons(spark):
    # Invented raw rows for the test.
    def row(firm="A", date="2020-01-01", rating="4", other="4.0"):
        vals = {c: None for c in CANONICAL_COLUMNS}
        vals.update(firm=firm, date_review=date, overall_rating=rating, work_life_balance=other)
        return tuple(vals[c] for c in CANONICAL_COLUMNS)

    rows = [row(), row(firm=" , "), row(rating="five"), row(rating="9"), row(date="2020-02-30"),
            row(date=None), row(rating="", other="NULL"), row(firm="", rating="x")]
    schema = ", ".join(f"{c} string" for c in CANONICAL_COLUMNS)
    got = [(r.status, r.reason) for r in validate_reviews(spark.createDataFrame(rows, schema)).collect()]
    assert got == [
        ("accepted", None), ("rejected", "empty_firm"), ("rejected", "bad_rating"),
        ("rejected", "out_of_range"), ("rejected", "bad_date"), ("rejected", "bad_date"),
        ("accepted", None), ("rejected", "empty_firm"),
    ]


def test_source_comparison_is_a_full_outer_view(spark):
    raw = clean_reviews(spark.read.parquet(f"{SF}/review_export.parquet"))
    listing = align_listing(spark.read.parquet(f"{SF}/listing_reviews.parquet"))
    cmp = compare_sources(raw, listing)
    totals = cmp.groupBy().sum("reviews_1", "reviews_2").first()
    assert totals[0] == raw.filter(raw.firm.isNotNull()).count()
    assert totals[1] == listing.filter(listing.firm.isNotNull()).count()
    only_one = cmp.filter("reviews_1 = 0 OR reviews_2 = 0").count()
    assert only_one > 0


def py_reason(row):
    firm = py_text(row["firm"])
    if firm == "":
        return "empty_firm"
    for c in RATING_COLUMNS:
        t = None if row[c] is None else _WS.sub("", row[c])
        if t not in (None, "", "NULL") and py_rating(row[c]) is None:
            return "bad_rating"
    for c in RATING_COLUMNS:
        v = py_rating(row[c])
        if v is not None and (v < 1 or v > 5):
            return "out_of_range"
    date = py_text(row["date_review"])
    import datetime

    try:
        ok = date is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) is not None
        ok = ok and datetime.date.fromisoformat(date) is not None
    except ValueError:
        ok = False
    return None if ok else "bad_date"


def test_validate_matches_python_rules(spark):
    raw = spark.read.parquet(f"{SF}/review_export.parquet")
    got = validate_reviews(raw).toPandas()
    exp = []
    for r in raw.collect():
        d = r.asDict()
        reason = py_reason(d)
        exp.append(py_clean(d) + ("accepted" if reason is None else "rejected", reason))
    import pandas as pd

    expected = pd.DataFrame(exp, columns=[*CANONICAL_COLUMNS, "status", "reason"])
    assert rows_of(got) == rows_of(expected)
    assert set(got["reason"].dropna()) <= {"empty_firm", "bad_rating", "out_of_range", "bad_date"}


def test_validate_listing_matches_python_rules(spark):
    import datetime

    from firmlens.operators.cleaning import validate_listing
    from firmlens.schema import LISTING_RENAMES

    raw = spark.read.parquet(f"{SF}/listing_reviews.parquet")
    got = validate_listing(raw).toPandas()

    def firm_of(link):
        if link is None:
            return None
        s = link.find("Reviews/")
        if s < 0:
            return None
        e = link.find("-Reviews", s + 8)
        return None if e < 0 else link[s + 8:e]

    exp = []
    for r in raw.collect():
        d = {dst: r[src] for src, dst in LISTING_RENAMES.items()}
        d["firm"], d["location"] = firm_of(r["firm_link"]), None
        row = list(py_clean(d))
        date_text = row[1]
        try:
            parsed = datetime.datetime.strptime(date_text, "%b %d %Y").date() if date_text else None
        except ValueError:
            parsed = None
        reason = None
        if row[0] in (None, ""):
            reason = "missing_firm"
        else:
            for c in RATING_COLUMNS:
                t = None if d[c] is None else _WS.sub("", d[c])
                if t not in (None, "", "NULL") and py_rating(d[c]) is None:
                    reason = "bad_rating"
                    break
            if reason is None:
                for c in RATING_COLUMNS:
                    v = py_rating(d[c])
                    if v is not None and (v < 1 or v > 5):
                        reason = "out_of_range"
                        break
            if reason is None and parsed is None:
                reason = "bad_date"
        if parsed is not None:
            row[1] = parsed.isoformat()
        exp.append(tuple(row) + ("accepted" if reason is None else "rejected", reason))
    import pandas as pd

    expected = pd.DataFrame(exp, columns=[*CANONICAL_COLUMNS, "status", "reason"])
    assert rows_of(got) == rows_of(expected)
    assert (got["status"] == "accepted").sum() > 0 and (got["reason"] == "missing_firm").sum() > 0
