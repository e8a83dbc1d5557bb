"""Standard CSV parsing of export files held as (file_name, line_no, line) rows.

Rules: comma separator, double-quote quoting, a doubled quote inside quotes is
one quote, quoted fields may hold commas and line breaks. A quote inside a
field that does not start with one is an ordinary character, and text after a
closing quote belongs to the field, as in Python's ``csv`` module.

Records that span lines are assembled without reading a file in one task. What
a line does to the reader depends only on whether it starts inside quotes, so
every line is a function of that state (see ``operators.sequences``). Lines
that start outside quotes start a record. A field whose quote never closes runs
to the end of its file, as one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.ratings import parse_rating
from firmlens.functions.text import remove_trailing_cr
from firmlens.operators.sequences import running_sums, running_switch
from firmlens.schema import CANONICAL_COLUMNS, LEGACY_COLUMNS, LEGACY_RATING_COLUMNS, RATING_COLUMNS
from firmlens.session import cut_lineage

# A quoted field up to its closing quote.
_QUOTED = r'"(?:[^"]++|"")*+'

# One field of a record that has a comma put before it.
FIELD_PATTERN = rf",({_QUOTED}(?:\"[^,]*+)?|[^,]*+)"

# A line that starts a field and ends inside quotes.
OPEN_PATTERN = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}$'


def csv_fields(text: Column) -> Column:
    """The fields of one CSV record as an array; an unquoted empty field is null, a quoted one ''."""

    def unquoted(raw: Column) -> Column:
        inside = F.regexp_extract(raw, f"^({_QUOTED})", 1)
        after = F.substring(raw, F.length(inside) + 2, F.length(raw))
        value = F.concat(F.replace(F.substring(inside, F.lit(2), F.length(raw)), F.lit('""'), F.lit('"')), after)
        return F.when(raw.startswith('"'), value).when(raw != "", raw)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), unquoted)


def ends_in_quotes(text: Column) -> Column:
    """Whether a line that starts a record ends inside a quoted field."""
    return F.contains(text, F.lit('"')) & text.rlike(OPEN_PATTERN)


def file_kind(kind: str) -> Column:
    """Files whose name contains ``/clean-`` or ``/raw-``."""
    return F.col("file_name").contains(f"/{kind}-")


# Headerless, one record per line (the cleaned exports) ------------------------


def parse_typed_lines(
    lines: DataFrame,
    columns: Sequence[str] = CANONICAL_COLUMNS,
    rating_columns: Sequence[str] = RATING_COLUMNS,
) -> DataFrame:
    """Bind each non-blank line's fields by position to ``columns``.

    Fields that are empty or exactly ``NULL`` after unquoting are null, extra
    fields are discarded, missing trailing fields are null; rating columns
    become doubles only for finite number literals, other fields stay
    verbatim strings.
    """
    text = remove_trailing_cr("line")
    parsed = lines.select("file_name", "line_no", text.alias("_t")).filter(
        F.col("_t") != ""
    ).select("file_name", "line_no", csv_fields(F.col("_t")).alias("_f"))
    out = []
    for i, name in enumerate(columns):
        # Empty and NULL mean missing whether or not the field was quoted.
        field = F.get("_f", i)
        v = F.when(~field.isin("", "NULL"), field)
        out.append((parse_rating(v) if name in rating_columns else v).alias(name))
    return parsed.select("file_name", "line_no", *out)


def parse_legacy_lines(lines: DataFrame) -> DataFrame:
    """The 17-column legacy reading, positions 5-10 typed as ratings."""
    return parse_typed_lines(lines, LEGACY_COLUMNS, LEGACY_RATING_COLUMNS)


# Files with a header and multi-line records (the raw exports) -----------------


def assemble_records(lines: DataFrame) -> DataFrame:
    """Group lines into CSV records: (file_name, record_seq, nonblank_seq, text).

    ``record_seq`` numbers every record of a file from 1; ``nonblank_seq``
    numbers the non-blank ones (blank lines are not records of their own).
    """
    text = remove_trailing_cr("line")
    inside = running_switch(
        lines.select("file_name", "line_no", text.alias("_t")),
        "file_name",
        "line_no",
        from_off=ends_in_quotes(F.col("_t")),
        # A line inside quotes reads as one that starts with the opening quote.
        from_on=~F.contains("_t", F.lit('"')) | ends_in_quotes(F.concat(F.lit('"'), "_t")),
        name="_inside",
    )
    starts = inside.select(
        "file_name",
        "line_no",
        "_t",
        (~F.col("_inside")).cast("int").alias("_s"),
        (~F.col("_inside") & (F.col("_t") != "")).cast("int").alias("_nb"),
    )
    numbered = running_sums(starts, "file_name", "line_no", ["_s", "_nb"], inclusive=True)
    return numbered.groupBy("file_name", F.col("_s_cum").alias("record_seq")).agg(
        F.max("_nb_cum").alias("nonblank_seq"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("line_no", "_t"))), lambda x: x["_t"]
            ),
            "\n",
        ).alias("text"),
    )


def parse_header_records(lines: DataFrame, skip_long: bool = False) -> DataFrame:
    """Records of CSV files that start with a header, named by that header.

    Output: file_name, record_no (1 = first record after the header), then
    the canonical columns as strings. Values are verbatim after unquoting; an
    unquoted empty field is null and a quoted empty field is ''. Missing
    trailing fields are null and extra fields are discarded, or with
    ``skip_long`` records with more fields than the header are skipped
    (record numbers still count them).
    """
    records = cut_lineage(
        assemble_records(lines)
        .filter(F.col("text") != "")
        .select(
            "file_name",
            "nonblank_seq",
            csv_fields(F.col("text")).alias("_f"),
        )
    )
    headers = records.filter(F.col("nonblank_seq") == 1).select(
        "file_name", F.col("_f").alias("_h")
    )
    body = records.filter(F.col("nonblank_seq") > 1).join(headers, "file_name")
    if skip_long:
        body = body.filter(F.size("_f") <= F.size("_h"))
    cols = []
    for name in CANONICAL_COLUMNS:
        idx = F.array_position("_h", name)
        cols.append(
            F.when(idx > 0, F.get("_f", (idx - 1).cast("int"))).alias(name)
        )
    return body.select(
        "file_name", (F.col("nonblank_seq") - 1).cast("bigint").alias("record_no"), *cols
    )
