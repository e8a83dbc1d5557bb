"""Line-based jobs over export files held as text lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators.aggregates import merge_partial_means
from firmlens.operators.lines import (
    classify_lines,
    drop_header_matches,
    parse_scored_lines,
    scan_delimited_lines,
    skip_first_line,
)
from firmlens.operators.ranking import top_k
from firmlens.sources.tables import export_lines


def top_weighted_from_lines(
    lines: DataFrame,
    layout: str = "canonical",
    multipliers: Mapping[str, float] | None = None,
    min_count: int = 1000,
    k: int = 10,
) -> DataFrame:
    """Weighted leaderboard straight from delimited lines (malformed lines dropped)."""
    board = (
        parse_scored_lines(lines, layout, multipliers)
        .groupBy("firm")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg("weighted_score").alias("weighted_rating"),
        )
        .filter(F.col("review_count") >= min_count)
    )
    return top_k(board, "weighted_rating", "firm", k)


def partial_means_by_file(lines: DataFrame, layout: str = "canonical") -> DataFrame:
    """Per file and firm: count and sum of scores of valid lines."""
    return parse_scored_lines(lines, layout).groupBy("file_name", "firm").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weighted_score").alias("total")
    )


def merged_means(lines: DataFrame, layout: str = "canonical") -> DataFrame:
    """Per-file partials combined into per-firm count and mean (equals one pass over all lines)."""
    return merge_partial_means(partial_means_by_file(lines, layout), "firm")


def line_rejects_by_reason(lines: DataFrame) -> DataFrame:
    """Per file and reason (blank, too_few_fields, bad_rating, ok), the number of lines."""
    return classify_lines(lines).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def run_scan_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line split at each comma, quotes ignored.

    Reads the export lines of ``data_dir``.
    """
    return scan_delimited_lines(export_lines(spark, data_dir))


def run_drop_header_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without those equal to their file's first line.

    Reads the export lines of ``data_dir``.
    """
    return drop_header_matches(export_lines(spark, data_dir))


def run_skip_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without each file's first line. Reads the export lines of ``data_dir``."""
    return skip_first_line(export_lines(spark, data_dir))


def run_parse_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored review rows parsed from the export lines; bad lines dropped.

    Reads the export lines of ``data_dir``.
    """
    return parse_scored_lines(export_lines(spark, data_dir))


def run_top_weighted_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted top 10 straight from the export lines. Reads the export lines of ``data_dir``."""
    return top_weighted_from_lines(export_lines(spark, data_dir))


def run_top_weighted_from_lines_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-based weighted top 10 under the 17-column reading.

    Reads the export lines of ``data_dir``.
    """
    return top_weighted_from_lines(export_lines(spark, data_dir), layout="legacy")


def run_merge_partial_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file partial sums merged into per-firm counts and means.

    Reads the export lines of ``data_dir``.
    """
    return merged_means(export_lines(spark, data_dir))


def run_line_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines kept and rejected, by reason.

    Reads the export lines of ``data_dir``.
    """
    return line_rejects_by_reason(export_lines(spark, data_dir))


# Expected results as DuckDB SQL -----------------------------------------------

_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_WS = r"[\pZ\t\n\x0B\f\r\x{85}]"


def _parsed_sql(positions, min_fields) -> str:
    names = ("wlb", "cv", "co", "cb", "sm")
    trims = ", ".join(
        f"regexp_replace(f[{p + 1}], '^{_WS}+|{_WS}+$', '', 'g') AS t_{n}"
        for n, p in zip(names, positions)
    )
    ok = " AND ".join(
        f"regexp_matches(t_{n}, {_NUM}) AND isfinite(TRY_CAST(t_{n} AS DOUBLE))" for n in names
    )
    return f"""
    WITH s AS (
      SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
      FROM export_lines
    ), t AS (SELECT file_name, line_no, f, {trims} FROM s WHERE len(f) >= {min_fields})
    SELECT file_name, line_no, f[1] AS firm,
           CAST(t_wlb AS DOUBLE) AS work_life_balance, CAST(t_cv AS DOUBLE) AS culture_values,
           CAST(t_co AS DOUBLE) AS career_opp, CAST(t_cb AS DOUBLE) AS comp_benefits,
           CAST(t_sm AS DOUBLE) AS senior_mgmt,
           (1.1197 * CAST(t_wlb AS DOUBLE) + 1.4247 * CAST(t_cv AS DOUBLE)
            + 0.9871 * CAST(t_co AS DOUBLE) + 1.2584 * CAST(t_cb AS DOUBLE)
            + 0.6652 * CAST(t_sm AS DOUBLE)) / 5 AS weighted_score
    FROM t WHERE {ok}
    """


PARSE_EXPORT_LINES_SQL = _parsed_sql((6, 7, 9, 10, 11), 12)

_BOARD = """
SELECT firm, count(*)::BIGINT AS review_count, avg(weighted_score) AS weighted_rating
FROM ({parsed}) GROUP BY firm {having}
"""

TOP_WEIGHTED_FROM_LINES_SQL = _BOARD.format(
    parsed=PARSE_EXPORT_LINES_SQL, having="HAVING count(*) >= 1000"
) + " ORDER BY weighted_rating DESC, firm ASC NULLS LAST LIMIT 10"

TOP_WEIGHTED_FROM_LINES_LEGACY_SQL = _BOARD.format(
    parsed=_parsed_sql((6, 7, 8, 9, 10), 11), having="HAVING count(*) >= 1000"
) + " ORDER BY weighted_rating DESC, firm ASC NULLS LAST LIMIT 10"

MERGE_PARTIAL_MEANS_SQL = _BOARD.format(parsed=PARSE_EXPORT_LINES_SQL, having="")

SKIP_FIRST_LINE_SQL = "SELECT file_name, line_no, line FROM export_lines WHERE line_no <> 1"

DROP_HEADER_MATCHES_SQL = """
SELECT l.file_name, l.line_no, l.line FROM export_lines l
LEFT JOIN (SELECT file_name, line AS first FROM export_lines WHERE line_no = 1) h
  ON l.file_name = h.file_name
WHERE h.first IS NULL OR l.line <> h.first
"""

SCAN_DELIMITED_LINES_SQL = """
SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS fields
FROM export_lines
"""

_OK_FIELDS = " AND ".join(
    f"regexp_matches(regexp_replace(f[{p + 1}], '^{_WS}+|{_WS}+$', '', 'g'), {_NUM})"
    f" AND isfinite(TRY_CAST(regexp_replace(f[{p + 1}], '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE))"
    for p in (6, 7, 9, 10, 11)
)

LINE_REJECTS_BY_REASON_SQL = f"""
WITH s AS (
  SELECT file_name, regexp_replace(line, '\\r$', '') AS t,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM export_lines
)
SELECT file_name,
       CASE WHEN t = '' THEN 'blank'
            WHEN len(f) < 12 THEN 'too_few_fields'
            WHEN {_OK_FIELDS} THEN 'ok'
            ELSE 'bad_rating' END AS reason,
       count(*)::BIGINT AS lines
FROM s GROUP BY 1, 2
"""
