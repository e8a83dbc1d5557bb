"""Column layouts of the review tables.

The canonical review table has 18 columns. Older loaders bound a 17-column
layout by position that lacks ``diversity_inclusion``; it is kept here so the
shifted reading can be reproduced on purpose.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical review columns, in storage order.
CANONICAL_COLUMNS = (
    "firm",
    "date_review",
    "job_title",
    "current",
    "location",
    "overall_rating",
    "work_life_balance",
    "culture_values",
    "diversity_inclusion",
    "career_opp",
    "comp_benefits",
    "senior_mgmt",
    "recommend",
    "ceo_approv",
    "outlook",
    "headline",
    "pros",
    "cons",
)

# Free-text columns that the cleaner normalises.
TEXT_COLUMNS = (
    "firm",
    "date_review",
    "job_title",
    "current",
    "location",
    "headline",
    "pros",
    "cons",
)

# Star-rating columns, stored as doubles.
RATING_COLUMNS = (
    "overall_rating",
    "work_life_balance",
    "culture_values",
    "diversity_inclusion",
    "career_opp",
    "comp_benefits",
    "senior_mgmt",
)

# One-letter answer codes, copied through cleaning untouched.
CODE_COLUMNS = ("recommend", "ceo_approv", "outlook")

# The five category ratings that the weighted score uses.
SCORED_COLUMNS = (
    "work_life_balance",
    "culture_values",
    "career_opp",
    "comp_benefits",
    "senior_mgmt",
)

# The 17-column layout of the old position-bound loaders.
LEGACY_COLUMNS = tuple(c for c in CANONICAL_COLUMNS if c != "diversity_inclusion")
LEGACY_RATING_COLUMNS = tuple(c for c in RATING_COLUMNS if c != "diversity_inclusion")


def _struct(columns, doubles) -> T.StructType:
    return T.StructType(
        [
            T.StructField(c, T.DoubleType() if c in doubles else T.StringType(), True)
            for c in columns
        ]
    )


REVIEW_SCHEMA = _struct(CANONICAL_COLUMNS, RATING_COLUMNS)
RAW_REVIEW_SCHEMA = _struct(CANONICAL_COLUMNS, ())
LEGACY_SCHEMA = _struct(LEGACY_COLUMNS, LEGACY_RATING_COLUMNS)

# Source-2 export column name -> canonical name.
LISTING_RENAMES = {
    "date": "date_review",
    "job": "job_title",
    "status": "current",
    "rating": "overall_rating",
    "title": "headline",
    "recommendation": "recommend",
    "ceo_approval": "ceo_approv",
    "business_outlook": "outlook",
    "work_life_balance": "work_life_balance",
    "culture_and_values": "culture_values",
    "diversity_and_inclusion": "diversity_inclusion",
    "career_opportunities": "career_opp",
    "compensation_and_benefits": "comp_benefits",
    "senior_management": "senior_mgmt",
    "pros": "pros",
    "cons": "cons",
}

# Typed person table used by the bulk-load job.
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
