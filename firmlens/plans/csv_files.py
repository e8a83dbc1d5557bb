"""Jobs that parse CSV exports (held as text lines) and load or write typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions.ratings import INTEGER_LITERAL, is_number_literal, parse_int
from firmlens.functions.text import strip_white_space
from firmlens.operators.csv_records import (
    file_kind,
    parse_header_records,
    parse_legacy_lines,
    parse_typed_lines,
)
from firmlens.schema import CANONICAL_COLUMNS, PEOPLE_SCHEMA, REVIEW_SCHEMA
from firmlens.session import work_dir
from firmlens.sources.csv import scan_csv_typed, write_csv
from firmlens.sources.tables import export_lines, load_people, review_store

LINE_KEYS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)
# file_name, line_no, then the 18 typed canonical columns.
TYPED_LINES_SCHEMA = T.StructType(LINE_KEYS.fields + REVIEW_SCHEMA.fields)


def clean_export_lines(lines: DataFrame) -> DataFrame:
    """Lines of the cleaned headerless export files."""
    return lines.filter(file_kind("clean"))


def raw_export_lines(lines: DataFrame) -> DataFrame:
    """Lines of the raw export files that start with a header."""
    return lines.filter(file_kind("raw"))


def csv_lines_to_parquet(lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Cleaned headerless exports -> typed, unpartitioned Parquet table."""
    parsed = parse_typed_lines(clean_export_lines(lines))
    parsed.select(*TYPED_LINES_SCHEMA.fieldNames()).write.mode(mode).parquet(path)
    return lines.sparkSession.read.schema(TYPED_LINES_SCHEMA).parquet(path)


def infer_column_types(records: DataFrame, columns) -> DataFrame:
    """Give each string column the narrowest type all its non-null values fit.

    One aggregation counts, per column, the values that are not integers and
    the values that are not numbers; the 2 x columns counts (one row) decide
    bigint, double or string, as CSV type inference does.
    """
    aggs = []
    for c in columns:
        present = F.col(c).isNotNull()
        text = strip_white_space(c)
        # An integer that does not fit a bigint keeps its column as text.
        too_long = text.rlike(INTEGER_LITERAL) & text.try_cast("bigint").isNull()
        not_int = present & (~text.rlike(INTEGER_LITERAL) | too_long)
        aggs.append(F.count_if(not_int).alias(f"{c}__i"))
        aggs.append(F.count_if(present & (~is_number_literal(c) | too_long)).alias(f"{c}__d"))
    counts = records.agg(*aggs).first()
    out = []
    for c in columns:
        if counts[f"{c}__i"] == 0:
            out.append(strip_white_space(c).try_cast("bigint").alias(c))
        elif counts[f"{c}__d"] == 0:
            out.append(strip_white_space(c).try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    keep = [c for c in records.columns if c not in set(columns)]
    return records.select(*keep, *out)


def export_roundtrip(reviews: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write reviews as CSV with a header and read the folder back with the typed schema."""
    write_csv(reviews.select(*CANONICAL_COLUMNS), path, header=True, mode=mode)
    spark = reviews.sparkSession
    return (
        spark.read.schema(REVIEW_SCHEMA)
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", "NULL")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def load_table(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    schema: T.StructType,
    location: str | None = None,
) -> DataFrame:
    """Create a typed Parquet table if absent and append rows to it by position.

    Values that do not fit a column's type become null (``try_cast``), so one
    bad field does not fail the load.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{where}")
    typed = rows.select(
        *[
            F.col(f"`{c}`").try_cast(f.dataType).alias(f.name)
            for c, f in zip(rows.columns, schema.fields)
        ]
    )
    typed.write.insertInto(table)
    return spark.table(table)


def load_csv_table(
    spark: SparkSession,
    path: str,
    table: str,
    schema: T.StructType,
    header: bool = True,
    location: str | None = None,
) -> DataFrame:
    """Append CSV files to a typed table by position (creating it if absent), for SQL.

    The files are read as strings (a header line, if any, is skipped, not used
    for names) and bound to the table's columns in order.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = scan_csv_typed(spark, path, as_text, header=header, null_token="")
    return load_table(spark, rows, table, schema, location)


def people_rows(people: DataFrame) -> DataFrame:
    """Exported person rows in target order, age parsed as a 32-bit int where valid."""
    return people.select(
        "id", "first_name", "last_name", "email", parse_int("age").alias("age"), "city"
    )


def run_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned headerless exports parsed as CSV, written as typed Parquet.

    Reads the export lines of ``data_dir``.
    """
    return csv_lines_to_parquet(
        export_lines(spark, data_dir), work_dir(spark, "csv_to_parquet"), "overwrite"
    )


def run_scan_csv_legacy_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned headerless exports read with the 17-column layout.

    Reads the export lines of ``data_dir``.
    """
    return parse_legacy_lines(clean_export_lines(export_lines(spark, data_dir)))


def run_scan_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports parsed as CSV with a header (multi-line records).

    Reads the export lines of ``data_dir``.
    """
    return parse_header_records(raw_export_lines(export_lines(spark, data_dir)))


def run_scan_csv_skip_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports as CSV, skipping records longer than the header.

    Reads the export lines of ``data_dir``.
    """
    return parse_header_records(raw_export_lines(export_lines(spark, data_dir)), skip_long=True)


def run_scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports as CSV with column types inferred from the values.

    Reads the export lines of ``data_dir``.
    """
    records = parse_header_records(raw_export_lines(export_lines(spark, data_dir)))
    return infer_column_types(records, CANONICAL_COLUMNS)


def run_export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review table written as CSV with a header and read back.

    Reads the review table of ``data_dir``.
    """
    return export_roundtrip(
        review_store(spark, data_dir), work_dir(spark, "export_reviews_csv"), "overwrite"
    )


def run_load_people_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person export appended by position into a new typed SQL table.

    Reads the person export of ``data_dir``.
    """
    location = work_dir(spark, "load_people_table")
    table = "people_" + location.rsplit("/", 1)[-1][:12]
    rows = people_rows(load_people(spark, data_dir))
    return load_table(spark, rows, table, PEOPLE_SCHEMA, location)


