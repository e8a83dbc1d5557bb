"""Weight evaluation against numpy; an undefined correlation is null."""

import numpy as np
import pytest

from conftest import SF
from firmlens.plans.insights import evaluate_weights
from firmlens.schema import SCORED_COLUMNS
from firmlens.sources.tables import review_store


def test_weights_against_numpy(spark):
    reviews = review_store(spark, SF)
    got = {r["weighting"]: r for r in evaluate_weights(reviews).collect()}
    columns = ["overall_rating", *SCORED_COLUMNS]
    rows = reviews.select("firm", *columns).toPandas().dropna(subset=columns)
    rows["score"] = rows[list(SCORED_COLUMNS)].sum(axis=1) / 5
    firms = rows.groupby("firm", dropna=False)[["score", "overall_rating"]].mean()
    assert set(got) == {"published", "derived", "equal", "fitted"}
    assert got["equal"]["rows_used"] == len(rows)
    for name, data in (("correlation", rows), ("firm_correlation", firms)):
        expected = np.corrcoef(data["score"], data["overall_rating"])[0, 1]
        assert got["equal"][name] == pytest.approx(expected, abs=1e-9)
    best = got["fitted"]["correlation"]
    assert all(r["correlation"] <= best + 1e-9 for r in got.values())


def test_no_rows_have_no_correlation(spark):
    reviews = review_store(spark, SF).where("false")
    rows = evaluate_weights(reviews).collect()
    assert [(r["rows_used"], r["correlation"], r["firm_correlation"]) for r in rows] == [(0, None, None)] * 4
