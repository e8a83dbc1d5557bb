"""Per-firm rating profiles and data-quality summaries of the review table.

Each job is one scan and one aggregation. Where a row contributes to several
groups (three opinion questions, seven rating columns) the fan-out happens
inside the scan stage with a generator, before the partial aggregation, so the
shuffle carries partial aggregates rather than multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.functions.dates import review_year
from firmlens.functions.names import variant_key
from firmlens.functions.ratings import present, present_value
from firmlens.functions.scoring import complete, weighted_score
from firmlens.functions.text import strip_white_space
from firmlens.operators.aggregates import mean_present
from firmlens.schema import CANONICAL_COLUMNS, CODE_COLUMNS, RATING_COLUMNS
from firmlens.sources.tables import review_store


def _count() -> Column:
    return F.count(F.lit(1))


def firm_rating_profile(reviews: DataFrame) -> DataFrame:
    """Per firm: all rows, complete rows and the mean of each of the seven ratings."""
    return reviews.groupBy("firm").agg(
        _count().alias("reviews"),
        F.count_if(complete()).alias("complete_reviews"),
        *[mean_present(c).alias(f"avg_{c}") for c in RATING_COLUMNS],
    )


def firm_rating_by_year(reviews: DataFrame) -> DataFrame:
    """Per firm and review year: rows, mean overall rating, complete rows, mean weighted score."""
    return (
        reviews.withColumn("year", review_year("date_review").cast("int"))
        .filter(F.col("year").isNotNull())
        .groupBy("firm", "year")
        .agg(
            _count().alias("reviews"),
            mean_present("overall_rating").alias("avg_overall_rating"),
            F.count_if(complete()).alias("complete_reviews"),
            F.avg(weighted_score()).alias("weighted_rating"),
        )
    )


def firm_rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per firm and stored overall-rating value, the number of reviews."""
    return (
        reviews.filter(present("overall_rating"))
        .groupBy("firm", "overall_rating")
        .agg(_count().alias("reviews"))
    )


def firm_name_variants(reviews: DataFrame) -> DataFrame:
    """Firm spellings that share a key ignoring case, accents, hyphens and spacing.

    Reviews are counted per exact spelling first; the Unicode key is computed
    once per spelling and the per-key totals come from a window over the
    (small) spelling table.
    """
    spellings = (
        reviews.filter(F.col("firm").isNotNull())
        .groupBy("firm")
        .agg(_count().alias("reviews"))
        .withColumn("firm_key", variant_key("firm"))
    )
    by_key = Window.partitionBy("firm_key")
    return spellings.select(
        "firm",
        "firm_key",
        "reviews",
        F.sum("reviews").over(by_key).alias("key_reviews"),
        F.count(F.lit(1)).over(by_key).alias("variants"),
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Rows that occur more than once (all 18 columns equal; null = null, NaN = NaN).

    Grouping on every column compares exactly; Spark's grouping treats nulls and
    NaNs as equal keys. Partial aggregation collapses copies inside each task,
    so a row repeated millions of times shuffles once per task.
    """
    return (
        reviews.groupBy(*CANONICAL_COLUMNS)
        .agg(_count().alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def rating_column_profile(reviews: DataFrame) -> DataFrame:
    """Null, NaN, out-of-range counts and value statistics of the seven rating columns.

    One aggregation over all seven columns (one pass over the table), then the
    single result row is unpivoted into seven rows.
    """
    aggs = [_count().alias("rows")]
    for c in RATING_COLUMNS:
        v = present_value(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.isnan(c)).alias(f"{c}__nans"),
            F.count(v).alias(f"{c}__values"),
            F.count_if((v < 1) | (v > 5)).alias(f"{c}__out"),
            F.avg(v).alias(f"{c}__mean"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    stats = reviews.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__nans").alias("nans"),
                F.col(f"{c}__values").alias("values"),
                F.col(f"{c}__out").alias("out_of_range"),
                F.col(f"{c}__mean").alias("mean_value"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in RATING_COLUMNS
        ]
    )
    return stats.select(F.inline(rows))


def firm_opinion_counts(reviews: DataFrame) -> DataFrame:
    """Per firm, question and answer code, the number of reviews (null is an answer)."""
    answers = F.array(
        *[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in CODE_COLUMNS]
    )
    return (
        reviews.select("firm", F.inline(answers))
        .groupBy("firm", "question", "answer")
        .agg(_count().alias("reviews"))
    )


def location_key(c="location") -> Column:
    """Location trimmed of white space; null, '' and the text NULL fold into null."""
    t = strip_white_space(c)
    return F.when(t.isNotNull() & (t != "") & (t != "NULL"), t)


def location_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per location: rows, mean overall rating, mean weighted score."""
    return (
        reviews.withColumn("location_key", location_key())
        .groupBy("location_key")
        .agg(
            _count().alias("reviews"),
            mean_present("overall_rating").alias("avg_overall_rating"),
            F.avg(weighted_score()).alias("weighted_rating"),
        )
    )


def employment_status(c="current") -> Column:
    """'current', 'former' or 'other' from the employment-status text."""
    t = strip_white_space(c)
    return (
        F.when(t.startswith("Current"), "current")
        .when(t.startswith("Former"), "former")
        .otherwise("other")
    )


def firm_rating_by_status(reviews: DataFrame) -> DataFrame:
    """Per firm, current versus former employees: rows, mean overall and weighted rating."""
    return (
        reviews.withColumn("status", employment_status())
        .groupBy("firm", "status")
        .agg(
            _count().alias("reviews"),
            mean_present("overall_rating").alias("avg_overall_rating"),
            F.avg(weighted_score()).alias("weighted_rating"),
        )
    )


def firm_rating_trend(reviews: DataFrame) -> DataFrame:
    """Per firm and review year, the ratings and their change since the firm's previous year.

    The window runs over the per-(firm, year) aggregate, at most one row per
    year for each firm, so even the largest firm is a handful of rows.
    """
    yearly = firm_rating_by_year(reviews)
    by_firm = Window.partitionBy("firm").orderBy("year")
    previous = F.lag("weighted_rating").over(by_firm)
    return yearly.select(
        "firm",
        "year",
        "reviews",
        "avg_overall_rating",
        "weighted_rating",
        F.lag("year").over(by_firm).alias("previous_year"),
        (F.col("weighted_rating") - previous).alias("weighted_change"),
        (F.col("avg_overall_rating") - F.lag("avg_overall_rating").over(by_firm)).alias(
            "overall_change"
        ),
    )


def run_firm_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm: review counts and the mean of each rating.

    Reads the review table of ``data_dir``.
    """
    return firm_rating_profile(review_store(spark, data_dir))


def run_firm_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm and year: reviews, mean overall and weighted rating.

    Reads the review table of ``data_dir``.
    """
    return firm_rating_by_year(review_store(spark, data_dir))


def run_firm_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm and year: ratings and their change since the previous year.

    Reads the review table of ``data_dir``.
    """
    return firm_rating_trend(review_store(spark, data_dir))


def run_firm_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm: reviews per stored overall-rating value. Reads the review table of ``data_dir``."""
    return firm_rating_histogram(review_store(spark, data_dir))


def run_firm_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firm spellings that differ only in case, accents, hyphens or spacing.

    Reads the review table of ``data_dir``.
    """
    return firm_name_variants(review_store(spark, data_dir))


def run_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that occur more than once, with their number of copies.

    Reads the review table of ``data_dir``.
    """
    return duplicate_reviews(review_store(spark, data_dir))


def run_rating_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN, out-of-range values and statistics of each rating column.

    Reads the review table of ``data_dir``.
    """
    return rating_column_profile(review_store(spark, data_dir))


def run_firm_opinion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm: counts of each recommend, CEO and outlook answer.

    Reads the review table of ``data_dir``.
    """
    return firm_opinion_counts(review_store(spark, data_dir))


def run_location_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location (missing spellings folded): reviews and mean ratings.

    Reads the review table of ``data_dir``.
    """
    return location_rating_summary(review_store(spark, data_dir))


def run_firm_rating_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm: current versus former employees' reviews and ratings.

    Reads the review table of ``data_dir``.
    """
    return firm_rating_by_status(review_store(spark, data_dir))


# Expected results as DuckDB SQL -----------------------------------------------

_SCORED = ("work_life_balance", "culture_values", "career_opp", "comp_benefits", "senior_mgmt")
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _SCORED)
_SCORE = (
    "(1.1197 * work_life_balance + 1.4247 * culture_values + 0.9871 * career_opp"
    " + 1.2584 * comp_benefits + 0.6652 * senior_mgmt) / 5"
)
_WEIGHTED = f"avg(CASE WHEN {_COMPLETE} THEN {_SCORE} END)"
_ISO_DATE = (
    "regexp_full_match(date_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " AND try_strptime(date_review, '%Y-%m-%d') IS NOT NULL"
)
_RATINGS = (
    "overall_rating", "work_life_balance", "culture_values", "diversity_inclusion",
    "career_opp", "comp_benefits", "senior_mgmt",
)


def _mean(c: str) -> str:
    return f"avg(CASE WHEN NOT isnan({c}) THEN {c} END)"


# Unicode White_Space for DuckDB's RE2: separators plus the ASCII/C1 controls.
_WS = r"[\pZ\t\n\x0B\f\r\x{85}]"

FIRM_RATING_PROFILE_SQL = (
    "SELECT firm, count(*)::BIGINT AS reviews, "
    f"count(*) FILTER (WHERE {_COMPLETE})::BIGINT AS complete_reviews, "
    + ", ".join(f"{_mean(c)} AS avg_{c}" for c in _RATINGS)
    + " FROM review_store GROUP BY firm"
)

FIRM_RATING_BY_YEAR_SQL = f"""
SELECT firm, CAST(substr(date_review, 1, 4) AS INTEGER) AS year, count(*)::BIGINT AS reviews,
       {_mean('overall_rating')} AS avg_overall_rating,
       count(*) FILTER (WHERE {_COMPLETE})::BIGINT AS complete_reviews,
       {_WEIGHTED} AS weighted_rating
FROM review_store WHERE {_ISO_DATE} GROUP BY 1, 2
"""

FIRM_RATING_HISTOGRAM_SQL = """
SELECT firm, overall_rating, count(*)::BIGINT AS reviews FROM review_store
WHERE overall_rating IS NOT NULL AND NOT isnan(overall_rating) GROUP BY 1, 2
"""

DUPLICATE_REVIEWS_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM review_store GROUP BY ALL HAVING count(*) >= 2
"""

RATING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE isnan({c}))::BIGINT AS nans,
       count(*) FILTER (WHERE NOT isnan({c}))::BIGINT AS "values",
       count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < 1 OR {c} > 5))::BIGINT AS out_of_range,
       {_mean(c)} AS mean_value,
       min(CASE WHEN NOT isnan({c}) THEN {c} END) AS min_value,
       max(CASE WHEN NOT isnan({c}) THEN {c} END) AS max_value
    FROM review_store"""
    for c in _RATINGS
)

FIRM_OPINION_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT firm, '{q}' AS question, {q} AS answer, count(*)::BIGINT AS reviews "
    f"FROM review_store GROUP BY 1, 2, 3"
    for q in ("recommend", "ceo_approv", "outlook")
)

LOCATION_RATING_SUMMARY_SQL = f"""
WITH t AS (
  SELECT *, regexp_replace(location, '^{_WS}+|{_WS}+$', '', 'g') AS lk FROM review_store
)
SELECT CASE WHEN lk = '' OR lk = 'NULL' THEN NULL ELSE lk END AS location_key,
       count(*)::BIGINT AS reviews, {_mean('overall_rating')} AS avg_overall_rating,
       {_WEIGHTED} AS weighted_rating
FROM t GROUP BY 1
"""

FIRM_RATING_BY_STATUS_SQL = f"""
WITH t AS (
  SELECT *, regexp_replace("current", '^{_WS}+|{_WS}+$', '', 'g') AS st FROM review_store
)
SELECT firm,
       CASE WHEN starts_with(st, 'Current') THEN 'current'
            WHEN starts_with(st, 'Former') THEN 'former' ELSE 'other' END AS status,
       count(*)::BIGINT AS reviews, {_mean('overall_rating')} AS avg_overall_rating,
       {_WEIGHTED} AS weighted_rating
FROM t GROUP BY 1, 2
"""

FIRM_RATING_TREND_SQL = f"""
WITH y AS ({FIRM_RATING_BY_YEAR_SQL})
SELECT firm, year, reviews, avg_overall_rating, weighted_rating,
       lag(year) OVER w AS previous_year,
       weighted_rating - lag(weighted_rating) OVER w AS weighted_change,
       avg_overall_rating - lag(avg_overall_rating) OVER w AS overall_change
FROM y WINDOW w AS (PARTITION BY firm ORDER BY year)
"""
