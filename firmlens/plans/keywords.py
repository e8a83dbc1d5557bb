"""Keyword signal jobs: category hits, net scores and derived weights."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.dates import review_year
from firmlens.functions.keywords import LEXICON, pattern_for
from firmlens.operators.cleaning import align_listing, clean_reviews
from firmlens.operators.keywords import (
    collect_multipliers,
    filter_regex,
    keyword_hits,
    keyword_net_scores,
    normalize_weights,
    term_net_scores,
    total_scores,
    weights_to_multipliers,
)
from firmlens.plans.leaderboards import top_weighted
from firmlens.plans.profiles import employment_status
from firmlens.schema import CANONICAL_COLUMNS, SCORED_COLUMNS
from firmlens.sources.tables import listing_reviews, review_export, review_store

# The comp_benefits terms as one regular expression.
DEFAULT_PATTERN = pattern_for(LEXICON["comp_benefits"])


def keyword_net_scores_by_year(reviews: DataFrame) -> DataFrame:
    """Net scores per review year (valid YYYY-MM-DD dates only) and category."""
    dated = reviews.withColumn("year", review_year("date_review").cast("int")).filter(
        F.col("year").isNotNull()
    )
    return keyword_net_scores(dated, by=("year",))


def keyword_net_scores_by_status(reviews: DataFrame) -> DataFrame:
    """Net scores per category for current, former and other employees."""
    return keyword_net_scores(reviews.withColumn("status", employment_status()), by=("status",))


def keyword_scores_by_firm(reviews: DataFrame) -> DataFrame:
    """Per firm and category: pros hits, cons hits and net score (zeros included)."""
    return keyword_net_scores(reviews, by=("firm",))


def reviews_matching_pattern(
    reviews: DataFrame, column: str = "pros", pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Reviews whose text in ``column`` matches ``pattern`` anywhere (case-sensitive)."""
    return filter_regex(reviews.select(*CANONICAL_COLUMNS), column, pattern)


def derive_category_weights(*cleaned_sources: DataFrame) -> DataFrame:
    """Signed L1-normalised weight per category from the summed net scores of the sources.

    Each source is scanned once for all categories; the per-category totals
    (six rows) are then normalised.
    """
    per_source = [keyword_net_scores(src) for src in cleaned_sources]
    return normalize_weights(total_scores(*per_source))


def derived_multipliers(weights: DataFrame) -> dict[str, float]:
    """1 + weight for the five scored categories, in scoring order (six rows to the driver)."""
    return collect_multipliers(weights_to_multipliers(weights), SCORED_COLUMNS)


def leaderboard_with_derived_weights(
    reviews: DataFrame, min_count: int = 1000, k: int = 10
) -> DataFrame:
    """Weighted leaderboard whose multipliers come from the same table's keyword scores.

    Two passes that read disjoint columns (pros/cons, then firm and ratings), so
    together they read each needed column once.
    """
    weights = normalize_weights(keyword_net_scores(reviews).select("category", "net_score"))
    return top_weighted(reviews, derived_multipliers(weights), min_count=min_count, k=k)


def run_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and text column: reviews mentioning the category.

    Reads the review table of ``data_dir``.
    """
    return keyword_hits(review_store(spark, data_dir))


def run_keyword_net_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: pros mentions minus cons mentions. Reads the review table of ``data_dir``."""
    return keyword_net_scores(review_store(spark, data_dir))


def run_keyword_net_scores_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net scores under the shifted reading of old loaders: headline versus pros."""
    return keyword_net_scores(review_store(spark, data_dir), positive="headline", negative="pros")


def run_keyword_net_scores_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net scores per review year and category. Reads the review table of ``data_dir``."""
    return keyword_net_scores_by_year(review_store(spark, data_dir))


def run_keyword_net_scores_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net scores per employment status and category. Reads the review table of ``data_dir``."""
    return keyword_net_scores_by_status(review_store(spark, data_dir))


def run_keyword_scores_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm and category: pros and cons mentions and net score.

    Reads the review table of ``data_dir``.
    """
    return keyword_scores_by_firm(review_store(spark, data_dir))


def run_term_net_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with the reviews mentioning it in pros, in cons, and the difference.

    Reads the review table of ``data_dir``.
    """
    return term_net_scores(review_store(spark, data_dir))


def run_reviews_matching_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose pros match the pay-and-benefits pattern.

    Reads the review table of ``data_dir``.
    """
    return reviews_matching_pattern(review_store(spark, data_dir))


def run_derive_category_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category weights from the net scores of both cleaned sources.

    Reads the source-1 export and the source-2 export of ``data_dir``.
    """
    return derive_category_weights(
        clean_reviews(review_export(spark, data_dir)),
        align_listing(listing_reviews(spark, data_dir)),
    )


def run_keyword_net_scores_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net scores per category for each cleaned source.

    Reads the source-1 export and the source-2 export of ``data_dir``.
    """
    export = keyword_net_scores(clean_reviews(review_export(spark, data_dir)))
    listing = keyword_net_scores(align_listing(listing_reviews(spark, data_dir)))
    return export.select(F.lit("export").alias("source"), "*").unionByName(
        listing.select(F.lit("listing").alias("source"), "*")
    )


def run_leaderboard_with_derived_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted top 10 with multipliers from the table's own keywords.

    Reads the review table of ``data_dir``.
    """
    return leaderboard_with_derived_weights(review_store(spark, data_dir))


# Expected results as DuckDB SQL -----------------------------------------------


def _mentions_sql(col: str, terms) -> str:
    return "(" + " OR ".join(f"contains({col}, '{t}')" for t in terms) + ")"


def _hits_sql(col: str, terms) -> str:
    return f"count(*) FILTER (WHERE {_mentions_sql(col, terms)})::BIGINT"


def _net_scores_sql(pos: str, neg: str, source: str, by: tuple[str, ...] = ()) -> str:
    keys = "".join(f"{k}, " for k in by)
    group = f" GROUP BY {', '.join(by)}" if by else ""
    return " UNION ALL ".join(
        f"SELECT {keys}'{cat}' AS category, {_hits_sql(pos, terms)} AS pros_hits, "
        f"{_hits_sql(neg, terms)} AS cons_hits, "
        f"({_hits_sql(pos, terms)} - {_hits_sql(neg, terms)})::BIGINT AS net_score "
        f"FROM {source}{group}"
        for cat, terms in LEXICON.items()
    )


KEYWORD_HITS_SQL = " UNION ALL ".join(
    f"SELECT '{cat}' AS category, '{c}' AS column_name, {_hits_sql(c, terms)} AS hits "
    f"FROM review_store"
    for cat, terms in LEXICON.items()
    for c in ("pros", "cons")
)

KEYWORD_NET_SCORES_SQL = _net_scores_sql("pros", "cons", "review_store")
KEYWORD_NET_SCORES_SHIFTED_SQL = _net_scores_sql("headline", "pros", "review_store")
KEYWORD_SCORES_BY_FIRM_SQL = _net_scores_sql("pros", "cons", "review_store", ("firm",))
KEYWORD_NET_SCORES_BY_YEAR_SQL = _net_scores_sql(
    "pros",
    "cons",
    "(SELECT CAST(substr(date_review, 1, 4) AS INTEGER) AS year, pros, cons FROM review_store"
    " WHERE regexp_full_match(date_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " AND try_strptime(date_review, '%Y-%m-%d') IS NOT NULL)",
    ("year",),
)

REVIEWS_MATCHING_PATTERN_SQL = (
    "SELECT * FROM review_store WHERE regexp_matches(pros, 'salary|pay|benefits|compensation')"
)

TERM_NET_SCORES_SQL = """
WITH w AS (
  SELECT 1 AS side, unnest(list_distinct(list_transform(
           regexp_extract_all(pros, '\\pL+'), lambda x: lower(x)))) AS word FROM review_store
  UNION ALL
  SELECT 2 AS side, unnest(list_distinct(list_transform(
           regexp_extract_all(cons, '\\pL+'), lambda x: lower(x)))) AS word FROM review_store
)
SELECT word, count(*) FILTER (WHERE side = 1)::BIGINT AS pros_rows,
       count(*) FILTER (WHERE side = 2)::BIGINT AS cons_rows,
       (count(*) FILTER (WHERE side = 1) - count(*) FILTER (WHERE side = 2))::BIGINT AS net_score
FROM w GROUP BY word
"""

_WS = r"[\pZ\t\n\x0B\f\r\x{85}]"
KEYWORD_NET_SCORES_BY_STATUS_SQL = _net_scores_sql(
    "pros",
    "cons",
    "(SELECT CASE WHEN starts_with(st, 'Current') THEN 'current'"
    " WHEN starts_with(st, 'Former') THEN 'former' ELSE 'other' END AS status, pros, cons"
    f" FROM (SELECT regexp_replace(\"current\", '^{_WS}+|{_WS}+$', '', 'g') AS st, pros, cons"
    " FROM review_store))",
    ("status",),
)

# Cleaning only matters to the substring tests through its character changes:
# tab, LF and CR become spaces, commas and apostrophes are deleted.
_CLEANED_EXPORT = (
    "(SELECT translate(pros, chr(9) || chr(10) || chr(13) || ',' || chr(39), '   ') AS pros,"
    " translate(cons, chr(9) || chr(10) || chr(13) || ',' || chr(39), '   ') AS cons"
    " FROM {table})"
)

KEYWORD_NET_SCORES_PER_SOURCE_SQL = (
    "SELECT 'export' AS source, * FROM ("
    + _net_scores_sql("pros", "cons", _CLEANED_EXPORT.format(table="review_export"))
    + ") UNION ALL SELECT 'listing' AS source, * FROM ("
    + _net_scores_sql("pros", "cons", _CLEANED_EXPORT.format(table="listing_reviews"))
    + ")"
)

DERIVE_CATEGORY_WEIGHTS_SQL = f"""
WITH per_source AS ({KEYWORD_NET_SCORES_PER_SOURCE_SQL}),
totals AS (SELECT category, sum(net_score)::BIGINT AS net_score FROM per_source GROUP BY 1)
SELECT category, net_score,
       CASE WHEN sum(abs(net_score)) OVER () = 0 THEN 0.0
            ELSE net_score / sum(abs(net_score)) OVER () END AS weight
FROM totals
"""
