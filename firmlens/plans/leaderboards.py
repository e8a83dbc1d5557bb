"""Firm leaderboards over the merged review table.

Every job here is one scan of the review table plus one hash aggregation by
firm. Spark plans the aggregation in two phases (partial per task, final after
the shuffle), so a firm holding a third of all rows costs one row per task in
the shuffle, not a third of the data. Top-k results use TakeOrderedAndProject;
full rankings use a distributed position (no single-task window).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.dates import review_year
from firmlens.functions.names import collation_key
from firmlens.functions.ratings import present
from firmlens.functions.scoring import (
    PUBLISHED_MULTIPLIERS,
    complete,
    weighted_score,
    weighted_sum,
)
from firmlens.operators.ranking import (
    global_position,
    leaderboard_order,
    top_k,
    top_k_per_group,
)
from firmlens.schema import CANONICAL_COLUMNS
from firmlens.sources.tables import review_store

MIN_COUNT = 1000
K = 10


def _scored(reviews: DataFrame, multipliers: Mapping[str, float] | None, *keep: str) -> DataFrame:
    """Complete rows only (the null tests reach the Parquet scan), with their score."""
    m = dict(multipliers or PUBLISHED_MULTIPLIERS)
    return reviews.filter(complete(tuple(m))).select(*keep, weighted_sum(m).alias("score"))


def weighted_board(
    reviews: DataFrame, multipliers: Mapping[str, float] | None = None, key: str = "firm"
) -> DataFrame:
    """Per firm: complete-row count and mean weighted score (no threshold)."""
    return _scored(reviews, multipliers, key).groupBy(key).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("score").alias("weighted_rating")
    )


def top_weighted(
    reviews: DataFrame,
    multipliers: Mapping[str, float] | None = None,
    min_count: int = MIN_COUNT,
    k: int = K,
) -> DataFrame:
    """The k firms with the highest mean weighted score among firms with at
    least ``min_count`` complete reviews; ties by firm ascending, null last."""
    board = weighted_board(reviews, multipliers).filter(F.col("review_count") >= min_count)
    return top_k(board, "weighted_rating", "firm", k).select(
        "firm", "review_count", "weighted_rating"
    )


def most_reviewed(reviews: DataFrame, k: int = K) -> DataFrame:
    """The k firms with the most rows, no filter."""
    counts = reviews.groupBy("firm").agg(F.count(F.lit(1)).alias("review_count"))
    return top_k(counts, "review_count", "firm", k)


def _rated(reviews: DataFrame) -> DataFrame:
    return (
        reviews.filter(present("overall_rating"))
        .groupBy("firm")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("overall_rating").alias("avg_rating"))
    )


def top_rated(reviews: DataFrame, min_count: int = MIN_COUNT, k: int = K) -> DataFrame:
    """Highest mean overall rating among firms with at least ``min_count`` rated reviews."""
    board = _rated(reviews).filter(F.col("review_count") >= min_count)
    return top_k(board, "avg_rating", "firm", k).select("firm", "avg_rating", "review_count")


def most_reviewed_with_rating(reviews: DataFrame, k: int = K) -> DataFrame:
    """Firms with the most rated reviews, with their mean overall rating."""
    return top_k(_rated(reviews), "review_count", "firm", k).select(
        "firm", "review_count", "avg_rating"
    )


def most_reviewed_weighted(
    reviews: DataFrame, multipliers: Mapping[str, float] | None = None, k: int = K
) -> DataFrame:
    """Weighted rating of the k most reviewed firms, ordered by review count.

    The count covers every row while the mean covers complete rows only; both
    come from one aggregation, which replaces a self-join to a top-k subquery.
    A null firm among the top k is dropped afterwards.
    """
    board = reviews.groupBy("firm").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg(weighted_score(multipliers)).alias("weighted_overall_rating"),
    )
    return top_k(board, "review_count", "firm", k).filter(F.col("firm").isNotNull())


def review_count(reviews: DataFrame) -> DataFrame:
    """Number of rows, repeated rows and rows with nulls included."""
    return reviews.agg(F.count(F.lit(1)).alias("review_count"))


def preview_rows(reviews: DataFrame, n: int = 1) -> DataFrame:
    """Any n rows with all columns (a quick look at a freshly loaded table)."""
    return reviews.select(*CANONICAL_COLUMNS).limit(n)


def firms_sorted_by_reviews(reviews: DataFrame) -> DataFrame:
    """Every firm with its review count and its 1-based position by count."""
    counts = reviews.groupBy("firm").agg(F.count(F.lit(1)).alias("review_count"))
    return global_position(counts, leaderboard_order("review_count", "firm"), "position")


def row_weighted_score(
    reviews: DataFrame, multipliers: Mapping[str, float] | None = None
) -> DataFrame:
    """Every review with its weighted score (null unless complete)."""
    return reviews.select(*CANONICAL_COLUMNS, weighted_score(multipliers).alias("weighted_score"))


def firm_weighted_ranking(
    reviews: DataFrame,
    multipliers: Mapping[str, float] | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Full weighted leaderboard with ranks; rank <= 10 equals top_weighted."""
    board = weighted_board(reviews, multipliers).filter(F.col("review_count") >= min_count)
    return global_position(board, leaderboard_order("weighted_rating", "firm"), "rank")


def top_weighted_by_year(
    reviews: DataFrame,
    multipliers: Mapping[str, float] | None = None,
    min_count: int = MIN_COUNT,
    k: int = K,
) -> DataFrame:
    """Per review year, the top-k weighted leaderboard of that year."""
    scored = _scored(
        reviews.withColumn("year", review_year("date_review")).filter(F.col("year").isNotNull()),
        multipliers,
        "year",
        "firm",
    )
    board = (
        scored.groupBy("year", "firm")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("score").alias("weighted_rating"))
        .filter(F.col("review_count") >= min_count)
    )
    return top_k_per_group(board, "year", "weighted_rating", "firm", k).select(
        F.col("year").cast("int"), "position", "firm", "review_count", "weighted_rating"
    )


def top_weighted_collated(
    reviews: DataFrame,
    multipliers: Mapping[str, float] | None = None,
    min_count: int = MIN_COUNT,
    k: int = K,
) -> DataFrame:
    """Weighted leaderboard with firm names grouped ignoring case and accents.

    Rows are first reduced to (firm, count, score sum) by exact name; the
    Unicode key is then computed once per distinct spelling and the partial
    sums are merged per key.
    """
    partial = _scored(reviews, multipliers, "firm").groupBy("firm").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")
    )
    merged = (
        partial.withColumn("firm_key", collation_key("firm"))
        .groupBy("firm_key")
        .agg(F.sum("n").alias("review_count"), F.sum("total").alias("total"))
        .filter(F.col("review_count") >= min_count)
        .select(
            "firm_key",
            F.col("review_count").cast("bigint"),
            (F.col("total") / F.col("review_count")).alias("weighted_rating"),
        )
    )
    return top_k(merged, "weighted_rating", "firm_key", k)


# Jobs over a data folder ---------------------------------------------------


def run_top_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: top 10 firms by mean weighted score, at least 1000 complete reviews.

    Reads the review table of ``data_dir``.
    """
    return top_weighted(review_store(spark, data_dir))


def run_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 firms by number of reviews, every row counted.

    Reads the review table of ``data_dir``.
    """
    return most_reviewed(review_store(spark, data_dir))


def run_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 firms by mean overall rating, at least 1000 rated reviews.

    Reads the review table of ``data_dir``.
    """
    return top_rated(review_store(spark, data_dir))


def run_most_reviewed_with_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 firms by number of rated reviews, with the mean rating.

    Reads the review table of ``data_dir``.
    """
    return most_reviewed_with_rating(review_store(spark, data_dir))


def run_most_reviewed_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted rating of the 10 most reviewed firms. Reads the review table of ``data_dir``."""
    return most_reviewed_weighted(review_store(spark, data_dir))


def run_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the review table. Reads the review table of ``data_dir``."""
    return review_count(review_store(spark, data_dir))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review with all columns, for a quick look at the table.

    Reads the review table of ``data_dir``.
    """
    return preview_rows(review_store(spark, data_dir))


def run_firms_sorted_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firm with its review count and position by count.

    Reads the review table of ``data_dir``.
    """
    return firms_sorted_by_reviews(review_store(spark, data_dir))


def run_row_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its weighted score. Reads the review table of ``data_dir``."""
    return row_weighted_score(review_store(spark, data_dir))


def run_firm_weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full weighted leaderboard with ranks (at least 1000 complete reviews).

    Reads the review table of ``data_dir``.
    """
    return firm_weighted_ranking(review_store(spark, data_dir))


def run_top_weighted_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted top 10 of each review year. Reads the review table of ``data_dir``."""
    return top_weighted_by_year(review_store(spark, data_dir))


def run_top_weighted_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted top 10 with firm names grouped ignoring case and accents.

    Reads the review table of ``data_dir``.
    """
    return top_weighted_collated(review_store(spark, data_dir))


# Expected results as DuckDB SQL over the same tables, used by the tests -----

_SCORE = (
    "(1.1197 * work_life_balance + 1.4247 * culture_values + 0.9871 * career_opp"
    " + 1.2584 * comp_benefits + 0.6652 * senior_mgmt) / 5"
)
_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})"
    for c in ("work_life_balance", "culture_values", "career_opp", "comp_benefits", "senior_mgmt")
)
_ISO_DATE = (
    "regexp_full_match(date_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " AND try_strptime(date_review, '%Y-%m-%d') IS NOT NULL"
)

TOP_WEIGHTED_SQL = f"""
SELECT firm, count(*)::BIGINT AS review_count, avg({_SCORE}) AS weighted_rating
FROM review_store WHERE {_COMPLETE}
GROUP BY firm HAVING count(*) >= 1000
ORDER BY weighted_rating DESC, firm ASC NULLS LAST LIMIT 10
"""

MOST_REVIEWED_SQL = """
SELECT firm, count(*)::BIGINT AS review_count FROM review_store
GROUP BY firm ORDER BY review_count DESC, firm ASC NULLS LAST LIMIT 10
"""

TOP_RATED_SQL = """
SELECT firm, avg(overall_rating) AS avg_rating, count(*)::BIGINT AS review_count
FROM review_store WHERE overall_rating IS NOT NULL AND NOT isnan(overall_rating)
GROUP BY firm HAVING count(*) >= 1000
ORDER BY avg_rating DESC, firm ASC NULLS LAST LIMIT 10
"""

MOST_REVIEWED_WITH_RATING_SQL = """
SELECT firm, count(*)::BIGINT AS review_count, avg(overall_rating) AS avg_rating
FROM review_store WHERE overall_rating IS NOT NULL AND NOT isnan(overall_rating)
GROUP BY firm ORDER BY review_count DESC, firm ASC NULLS LAST LIMIT 10
"""

MOST_REVIEWED_WEIGHTED_SQL = f"""
WITH top AS (
  SELECT firm, count(*) AS n FROM review_store
  GROUP BY firm ORDER BY n DESC, firm ASC NULLS LAST LIMIT 10
)
SELECT r.firm, count(*)::BIGINT AS review_count,
       avg(CASE WHEN {_COMPLETE} THEN {_SCORE} END) AS weighted_overall_rating
FROM review_store r JOIN top t ON r.firm = t.firm
GROUP BY r.firm ORDER BY review_count DESC, r.firm
"""

REVIEW_COUNT_SQL = "SELECT count(*)::BIGINT AS review_count FROM review_store"

FIRMS_SORTED_BY_REVIEWS_SQL = """
SELECT firm, review_count,
       row_number() OVER (ORDER BY review_count DESC, firm ASC NULLS LAST)::BIGINT AS position
FROM (SELECT firm, count(*)::BIGINT AS review_count FROM review_store GROUP BY firm)
"""

ROW_WEIGHTED_SCORE_SQL = f"""
SELECT *, CASE WHEN {_COMPLETE} THEN {_SCORE} END AS weighted_score FROM review_store
"""

FIRM_WEIGHTED_RANKING_SQL = f"""
SELECT firm, review_count, weighted_rating,
       row_number() OVER (ORDER BY weighted_rating DESC, firm ASC NULLS LAST)::BIGINT AS rank
FROM (
  SELECT firm, count(*)::BIGINT AS review_count, avg({_SCORE}) AS weighted_rating
  FROM review_store WHERE {_COMPLETE} GROUP BY firm HAVING count(*) >= 1000
)
"""

TOP_WEIGHTED_BY_YEAR_SQL = f"""
SELECT year, position, firm, review_count, weighted_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY year
             ORDER BY weighted_rating DESC, firm ASC NULLS LAST)::BIGINT AS position
  FROM (
    SELECT CAST(substr(date_review, 1, 4) AS INTEGER) AS year, firm,
           count(*)::BIGINT AS review_count, avg({_SCORE}) AS weighted_rating
    FROM review_store WHERE {_COMPLETE} AND {_ISO_DATE}
    GROUP BY 1, 2 HAVING count(*) >= 1000
  )
) WHERE position <= 10
"""
