"""Line-based parsing of export files: split at every comma, ignoring quotes.

This is the fast, quote-unaware reading used by the line-based leaderboards:
one line is one record, fields are taken by position, and malformed lines are
dropped instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.ratings import parse_rating
from firmlens.functions.scoring import PUBLISHED_MULTIPLIERS, score_terms_from
from firmlens.functions.text import remove_trailing_cr
from firmlens.schema import SCORED_COLUMNS

# Field positions of the five scored ratings, and the minimum field count, per layout.
# canonical: 18-column export (diversity at 8 is skipped);
# legacy: 17-column reading that takes positions 6-10 in order.
LAYOUTS = {
    "canonical": {"positions": (6, 7, 9, 10, 11), "min_fields": 12},
    "legacy": {"positions": (6, 7, 8, 9, 10), "min_fields": 11},
}


def split_fields(c="line", sep: str = ",") -> Column:
    """One trailing CR removed, then split at every separator; quotes are ordinary characters."""
    import re

    return F.split(remove_trailing_cr(c), re.escape(sep), -1)


def scan_delimited_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """(file_name, line_no, fields): each line split at every separator, quotes ignored."""
    return lines.select("file_name", "line_no", split_fields("line", sep).alias("fields"))


def skip_first_line(lines: DataFrame) -> DataFrame:
    """Every line except line 1 of each file (what a header-skipping reader does)."""
    return lines.filter(F.col("line_no") != 1)


def drop_header_matches(lines: DataFrame) -> DataFrame:
    """Drop every line equal to its own file's first line (exact text, CR included).

    The first lines form a one-row-per-file table joined on file name; adaptive
    execution broadcasts it when it is small and splits skewed files otherwise.
    """
    firsts = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("_first")
    )
    return (
        lines.join(firsts, "file_name", "left")
        .filter(F.col("_first").isNull() | (F.col("line") != F.col("_first")))
        .select("file_name", "line_no", "line")
    )


def scored_fields(fields: Column, positions: Sequence[int]) -> dict[str, Column]:
    """The five scored ratings parsed from their field positions."""
    return {name: parse_rating(F.get(fields, p)) for name, p in zip(SCORED_COLUMNS, positions)}


def parse_scored_lines(
    lines: DataFrame,
    layout: str = "canonical",
    multipliers: Mapping[str, float] | None = None,
) -> DataFrame:
    """Lines -> (file_name, line_no, firm, five ratings, weighted_score); malformed lines dropped.

    A line is kept when it has enough fields and each scored field, trimmed, is
    a finite number literal. Headers fail that test on their own.

    The fields are parsed inside a one-row generator, so the validity filter
    and the score read columns that are computed once per line; a filter on
    a plain projection would be pushed below it with every parse copied into
    the filter.
    """
    spec = LAYOUTS[layout]
    m = dict(multipliers or PUBLISHED_MULTIPLIERS)
    fields = F.col("_f")
    split = lines.select("file_name", "line_no", split_fields("line").alias("_f"))
    parsed = split.select(
        "file_name",
        "line_no",
        F.inline(
            F.array(
                F.struct(
                    F.get(fields, 0).alias("firm"),
                    F.size(fields).alias("_n"),
                    *[v.alias(k) for k, v in scored_fields(fields, spec["positions"]).items()],
                )
            )
        ),
    )
    ok = F.col("_n") >= spec["min_fields"]
    for name in SCORED_COLUMNS:
        ok = ok & F.col(name).isNotNull()
    values = {name: F.col(name) for name in SCORED_COLUMNS}
    return parsed.filter(ok).select(
        "file_name",
        "line_no",
        "firm",
        *SCORED_COLUMNS,
        score_terms_from(values, m).alias("weighted_score"),
    )


def classify_lines(lines: DataFrame, layout: str = "canonical") -> DataFrame:
    """Reason per line: blank, too_few_fields, bad_rating or ok."""
    spec = LAYOUTS[layout]
    text = remove_trailing_cr("line")
    fields = split_fields("line")
    vals = scored_fields(fields, spec["positions"])
    any_bad = None
    for v in vals.values():
        any_bad = v.isNull() if any_bad is None else any_bad | v.isNull()
    reason = (
        F.when(text == "", "blank")
        .when(F.size(fields) < spec["min_fields"], "too_few_fields")
        .when(any_bad, "bad_rating")
        .otherwise("ok")
    )
    return lines.select("file_name", "line_no", reason.alias("reason"))


def project_positions(fields: Column, positions: Mapping[str, int]) -> list[Column]:
    """Name split fields by 0-based position; positions past the end give null."""
    return [F.get(fields, p).alias(name) for name, p in positions.items()]
