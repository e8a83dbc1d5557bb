"""Cleaning and alignment of raw review exports into the canonical schema.

All transforms are column expressions in one projection, so a whole
extract-rename-conform-clean chain runs in a single stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.dates import iso_date
from firmlens.functions.ratings import parse_rating
from firmlens.functions.text import _col, clean_text, strip_white_space
from firmlens.schema import (
    CANONICAL_COLUMNS,
    LISTING_RENAMES,
    RATING_COLUMNS,
    TEXT_COLUMNS,
)

START_MARKER = "Reviews/"
END_MARKER = "-Reviews"


def clean_column(name: str) -> Column:
    """The cleaning rule for one canonical column."""
    if name in TEXT_COLUMNS:
        return clean_text(name).alias(name)
    if name in RATING_COLUMNS:
        return parse_rating(name).alias(name)
    return F.col(name).alias(name)


def clean_reviews(df: DataFrame) -> DataFrame:
    """Raw canonical-named export -> typed, cleaned 18-column review table.

    Text loses commas and apostrophes, tab/LF/CR become spaces and the ends are
    stripped; ratings become doubles only for finite ASCII number literals;
    answer codes are copied unchanged. Every row is kept.
    """
    return df.select(*[clean_column(c) for c in CANONICAL_COLUMNS])


def extract_company(c, strict: bool = True) -> Column:
    """Text between the first ``Reviews/`` and the next ``-Reviews`` (hyphens kept).

    With ``strict`` a missing marker or null link gives null. Without it the
    slice is taken as a naive index-based extractor would: from offset 7 when
    the start marker is absent, and up to the last-but-one character when the
    end marker is absent.
    """
    c = _col(c)
    start = F.instr(c, START_MARKER) + F.lit(len(START_MARKER))
    end = F.call_function("locate", F.lit(END_MARKER), c, start)
    if strict:
        return F.when(
            (F.instr(c, START_MARKER) > 0) & (end > 0), c.substr(start, end - start)
        )
    stop = F.when(end == 0, F.length(c)).otherwise(end)
    return c.substr(start, stop - start)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once (a->b, b->c gives b, c); other columns and the order are kept."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def conform_columns(df: DataFrame, order: Sequence[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Exactly the target columns, in order; missing ones are added as null strings."""
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in order]
    )


def drop_columns(df: DataFrame, cols: Iterable[str] = ("index", "advice")) -> DataFrame:
    """Drop columns whose names match exactly (case counts); absent names are ignored.

    Columns are picked by position, since name lookup ignores case by default
    and would treat ``index`` and ``Index`` as the same column.
    """
    doomed = set(cols)
    keep = [i for i, c in enumerate(df.columns) if c not in doomed]
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[f"_c{i}" for i in keep]).toDF(*[df.columns[i] for i in keep])


def align_listing(df: DataFrame, strict: bool = True) -> DataFrame:
    """Source-2 export (addressed by name) -> cleaned canonical review table.

    The firm comes from ``firm_link``; columns are renamed, conformed (location
    is absent, so null) and cleaned.
    """
    firm = extract_company("firm_link", strict=strict).alias("firm")
    renamed = [
        F.col(f"`{src}`").alias(dst) for src, dst in LISTING_RENAMES.items() if src in df.columns
    ]
    projected = df.select(firm, *renamed)
    return clean_reviews(conform_columns(projected))


# Validation -----------------------------------------------------------------

REJECT_REASONS = ("empty_firm", "bad_rating", "out_of_range", "bad_date")


def _validated(raw: DataFrame, firm_reason: str, date: Column, date_ok: Column) -> DataFrame:
    """Clean canonical-named raw rows and attach status and the first failed check.

    ``date`` is the output date expression and ``date_ok`` its validity test,
    both over the cleaned ``date_review``. The cleaned row and each rating's
    trimmed text are computed in one projection; the checks read those
    columns, so every rating is parsed once.
    """
    trimmed = {c: f"_text_{c}" for c in RATING_COLUMNS}
    staged = raw.select(
        *[clean_column(c) for c in CANONICAL_COLUMNS],
        *[strip_white_space(c).alias(t) for c, t in trimmed.items()],
    )
    bad_rating = F.lit(False)
    out_of_range = F.lit(False)
    for c, t in trimmed.items():
        text = F.col(t)
        present_text = text.isNotNull() & (text != "") & (text != "NULL")
        bad_rating = bad_rating | (present_text & F.col(c).isNull())
        out_of_range = out_of_range | F.coalesce((F.col(c) < 1) | (F.col(c) > 5), F.lit(False))
    firm_missing = F.col("firm") == "" if firm_reason == "empty_firm" else (
        F.col("firm").isNull() | (F.col("firm") == "")
    )
    reason = (
        F.when(firm_missing, firm_reason)
        .when(bad_rating, "bad_rating")
        .when(out_of_range, "out_of_range")
        .when(~date_ok, "bad_date")
    )
    return (
        staged.withColumn("reason", reason)
        .withColumn("date_review", date)
        .select(
            *CANONICAL_COLUMNS,
            F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
            "reason",
        )
    )


def validate_reviews(raw: DataFrame) -> DataFrame:
    """Clean the raw export and tag each row accepted or rejected with the first failed check.

    Checks, in order: empty firm; a rating text that is present but not a
    finite number literal; a parsed rating outside 1..5; a missing or invalid
    YYYY-MM-DD date. Missing ratings ('', NULL, null) are accepted as null.
    """
    date = F.col("date_review")
    return _validated(raw, "empty_firm", date, F.coalesce(iso_date(date).isNotNull(), F.lit(False)))


# Source-2 dates read 'Jan 9, 2021'; cleaning removes the comma.
LISTING_DATE_PATTERN = "MMM d yyyy"


def listing_date(c) -> Column:
    """A cleaned source-2 date ('Jan 9 2021') as a date, else null."""
    return F.try_to_date(_col(c), LISTING_DATE_PATTERN)


def validate_listing(raw: DataFrame) -> DataFrame:
    """Validate the source-2 export like source 1, converting its dates to YYYY-MM-DD.

    Checks, in order: no firm in the link ('missing_firm'); a present rating
    text that is not a finite number literal; a rating outside 1..5; a date
    that does not read as 'Mon D YYYY'. Accepted rows carry ISO dates, so they
    join the year and month summaries; rejected rows keep the cleaned text.
    """
    firm = extract_company("firm_link").alias("firm")
    renamed = [
        F.col(f"`{src}`").alias(dst) for src, dst in LISTING_RENAMES.items() if src in raw.columns
    ]
    conformed = conform_columns(raw.select(firm, *renamed))
    parsed = listing_date("date_review")
    date = F.coalesce(F.date_format(parsed, "yyyy-MM-dd"), F.col("date_review"))
    return _validated(conformed, "missing_firm", date, parsed.isNotNull())


def replace_column(df: DataFrame, target: str = "firm", source: str = "company") -> DataFrame:
    """Overwrite ``target`` with ``source``; the target becomes null when the source is absent."""
    value = F.col(f"`{source}`") if source in df.columns else F.lit(None).cast("string")
    return df.withColumn(target, value)


def fill_missing(df: DataFrame, column: str = "location", default: str | None = None) -> DataFrame:
    """An absent column or an empty value becomes ``default``; white space is not empty."""
    if column not in df.columns:
        return df.withColumn(column, F.lit(default).cast("string"))
    return df.withColumn(column, F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit(default)))


def coerce_numeric(df: DataFrame, cols=RATING_COLUMNS) -> DataFrame:
    """Parse text columns as doubles (finite ASCII literals only); anything else is null."""
    return df.withColumns({c: parse_rating(c) for c in cols})


def union_datasets(*dfs: DataFrame) -> DataFrame:
    """Union all by column name; duplicates are kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
