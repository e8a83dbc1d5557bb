"""Each query against SQL stating its expected result, evaluated by DuckDB over the same tables."""

import pytest

from conftest import ODD, SF, assert_same_rows
from firmlens.plans import employers, insights, keywords, leaderboards, lines, profiles

CASES = [
    ("top_weighted", leaderboards.run_top_weighted, leaderboards.TOP_WEIGHTED_SQL),
    ("most_reviewed", leaderboards.run_most_reviewed, leaderboards.MOST_REVIEWED_SQL),
    ("top_rated", leaderboards.run_top_rated, leaderboards.TOP_RATED_SQL),
    ("most_reviewed_with_rating", leaderboards.run_most_reviewed_with_rating,
     leaderboards.MOST_REVIEWED_WITH_RATING_SQL),
    ("most_reviewed_weighted", leaderboards.run_most_reviewed_weighted,
     leaderboards.MOST_REVIEWED_WEIGHTED_SQL),
    ("review_count", leaderboards.run_review_count, leaderboards.REVIEW_COUNT_SQL),
    ("firms_sorted_by_reviews", leaderboards.run_firms_sorted_by_reviews,
     leaderboards.FIRMS_SORTED_BY_REVIEWS_SQL),
    ("row_weighted_score", leaderboards.run_row_weighted_score, leaderboards.ROW_WEIGHTED_SCORE_SQL),
    ("firm_weighted_ranking", leaderboards.run_firm_weighted_ranking,
     leaderboards.FIRM_WEIGHTED_RANKING_SQL),
    ("top_weighted_by_year", leaderboards.run_top_weighted_by_year,
     leaderboards.TOP_WEIGHTED_BY_YEAR_SQL),
    ("firm_rating_profile", profiles.run_firm_rating_profile, profiles.FIRM_RATING_PROFILE_SQL),
    ("firm_rating_by_year", profiles.run_firm_rating_by_year, profiles.FIRM_RATING_BY_YEAR_SQL),
    ("firm_rating_histogram", profiles.run_firm_rating_histogram, profiles.FIRM_RATING_HISTOGRAM_SQL),
    ("duplicate_reviews", profiles.run_duplicate_reviews, profiles.DUPLICATE_REVIEWS_SQL),
    ("rating_column_profile", profiles.run_rating_column_profile, profiles.RATING_COLUMN_PROFILE_SQL),
    ("firm_opinion_counts", profiles.run_firm_opinion_counts, profiles.FIRM_OPINION_COUNTS_SQL),
    ("location_rating_summary", profiles.run_location_rating_summary,
     profiles.LOCATION_RATING_SUMMARY_SQL),
    ("firm_rating_by_status", profiles.run_firm_rating_by_status, profiles.FIRM_RATING_BY_STATUS_SQL),
    ("firm_rating_trend", profiles.run_firm_rating_trend, profiles.FIRM_RATING_TREND_SQL),
    ("keyword_net_scores_by_status", keywords.run_keyword_net_scores_by_status,
     keywords.KEYWORD_NET_SCORES_BY_STATUS_SQL),
    ("keyword_hits", keywords.run_keyword_hits, keywords.KEYWORD_HITS_SQL),
    ("keyword_net_scores", keywords.run_keyword_net_scores, keywords.KEYWORD_NET_SCORES_SQL),
    ("keyword_net_scores_shifted", keywords.run_keyword_net_scores_shifted,
     keywords.KEYWORD_NET_SCORES_SHIFTED_SQL),
    ("keyword_net_scores_by_year", keywords.run_keyword_net_scores_by_year,
     keywords.KEYWORD_NET_SCORES_BY_YEAR_SQL),
    ("keyword_scores_by_firm", keywords.run_keyword_scores_by_firm,
     keywords.KEYWORD_SCORES_BY_FIRM_SQL),
    ("term_net_scores", keywords.run_term_net_scores, keywords.TERM_NET_SCORES_SQL),
    ("reviews_matching_pattern", keywords.run_reviews_matching_pattern,
     keywords.REVIEWS_MATCHING_PATTERN_SQL),
    ("parse_export_lines", lines.run_parse_export_lines, lines.PARSE_EXPORT_LINES_SQL),
    ("top_weighted_from_lines", lines.run_top_weighted_from_lines, lines.TOP_WEIGHTED_FROM_LINES_SQL),
    ("top_weighted_from_lines_legacy", lines.run_top_weighted_from_lines_legacy,
     lines.TOP_WEIGHTED_FROM_LINES_LEGACY_SQL),
    ("merge_partial_means", lines.run_merge_partial_means, lines.MERGE_PARTIAL_MEANS_SQL),
    ("skip_first_line", lines.run_skip_first_line, lines.SKIP_FIRST_LINE_SQL),
    ("drop_header_matches", lines.run_drop_header_matches, lines.DROP_HEADER_MATCHES_SQL),
    ("scan_delimited_lines", lines.run_scan_delimited_lines, lines.SCAN_DELIMITED_LINES_SQL),
    ("line_rejects_by_reason", lines.run_line_rejects_by_reason, lines.LINE_REJECTS_BY_REASON_SQL),
    ("keyword_net_scores_per_source", keywords.run_keyword_net_scores_per_source,
     keywords.KEYWORD_NET_SCORES_PER_SOURCE_SQL),
    ("derive_category_weights", keywords.run_derive_category_weights,
     keywords.DERIVE_CATEGORY_WEIGHTS_SQL),
    ("review_surges", insights.run_review_surges, insights.REVIEW_SURGES_SQL),
    ("firm_distinctive_terms", insights.run_firm_distinctive_terms,
     insights.FIRM_DISTINCTIVE_TERMS_SQL),
    ("category_terms_from_ratings", insights.run_category_terms_from_ratings,
     insights.CATEGORY_TERMS_FROM_RATINGS_SQL),
    ("like_for_like_ranking", employers.run_like_for_like_ranking, employers.LIKE_FOR_LIKE_RANKING_SQL),
    ("rating_turning_points", employers.run_rating_turning_points, employers.RATING_TURNING_POINTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, duck, name, job, sql):
    assert_same_rows(job(spark, SF).toPandas(), duck.sql(sql).df())


ODD_CASES = [c for c in CASES if c[0] in {
    "most_reviewed", "most_reviewed_weighted", "firms_sorted_by_reviews", "firm_rating_profile",
    "duplicate_reviews", "rating_column_profile", "firm_opinion_counts", "keyword_scores_by_firm",
    "location_rating_summary", "parse_export_lines", "drop_header_matches",
    "category_terms_from_ratings", "like_for_like_ranking", "rating_turning_points",
}]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_expected_sql_on_odd_rows(spark, duck_odd, name, job, sql):
    """Tables with nulls, repeated rows and repeated keys."""
    assert_same_rows(job(spark, ODD).toPandas(), duck_odd.sql(sql).df())


THRESHOLD_CASES = [
    ("top_weighted", lambda df: leaderboards.top_weighted(df, min_count=60),
     leaderboards.TOP_WEIGHTED_SQL),
    ("top_rated", lambda df: leaderboards.top_rated(df, min_count=60), leaderboards.TOP_RATED_SQL),
    ("firm_weighted_ranking", lambda df: leaderboards.firm_weighted_ranking(df, min_count=60),
     leaderboards.FIRM_WEIGHTED_RANKING_SQL),
    ("top_weighted_by_year", lambda df: leaderboards.top_weighted_by_year(df, min_count=10),
     leaderboards.TOP_WEIGHTED_BY_YEAR_SQL.replace(">= 1000", ">= 10")),
    ("like_for_like_ranking", lambda df: employers.like_for_like_ranking(df, min_count=60),
     employers.LIKE_FOR_LIKE_RANKING_SQL),
]


@pytest.mark.parametrize("name,fn,sql", THRESHOLD_CASES, ids=[c[0] for c in THRESHOLD_CASES])
def test_leaderboards_with_lower_threshold(spark, duck, name, fn, sql):
    """The small table has no firm with 1000 complete reviews; a lower bar exercises ranking."""
    if name != "top_weighted_by_year":
        sql = sql.replace(">= 1000", ">= 60")
    got = fn(spark.read.parquet(f"{SF}/review_store.parquet")).toPandas()
    exp = duck.sql(sql).df()
    assert len(exp) > 0
    assert_same_rows(got, exp)
