"""The weighted review score.

score = (sum over the five scored categories of rating * multiplier) / 5.

The multipliers sum to 5.4551, so this is not a true weighted mean: a review
with every category at 5 scores 5.4551. Ratings are used as stored, with no
range check or clamping.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlens.functions.ratings import present
from firmlens.schema import SCORED_COLUMNS

# Published category multipliers (1 + published weight), in scoring order.
PUBLISHED_MULTIPLIERS = {
    "work_life_balance": 1.1197,
    "culture_values": 1.4247,
    "career_opp": 0.9871,
    "comp_benefits": 1.2584,
    "senior_mgmt": 0.6652,
}


def complete(columns=SCORED_COLUMNS) -> Column:
    """A review is complete when every scored rating is present (not null, not NaN)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(c)
    return cond


def weighted_sum(multipliers: Mapping[str, float] | None = None) -> Column:
    """The score formula without the completeness guard (for rows already filtered)."""
    multipliers = dict(multipliers or PUBLISHED_MULTIPLIERS)
    return score_terms_from({c: F.col(c) for c in multipliers}, multipliers)


def weighted_score(multipliers: Mapping[str, float] | None = None) -> Column:
    """Per-row weighted score; null unless every scored rating is present.

    ``multipliers`` maps a rating column to its multiplier; the divisor is the
    number of multipliers.
    """
    multipliers = dict(multipliers or PUBLISHED_MULTIPLIERS)
    return F.when(complete(tuple(multipliers)), weighted_sum(multipliers))


def score_terms_from(values: Mapping[str, Column], multipliers: Mapping[str, float]) -> Column:
    """Weighted score over arbitrary column expressions (e.g. parsed line fields)."""
    total = None
    for name, m in multipliers.items():
        term = values[name] * F.lit(float(m))
        total = term if total is None else total + term
    return total / F.lit(float(len(multipliers)))
