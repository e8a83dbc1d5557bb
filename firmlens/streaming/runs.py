"""Streaming and incremental-load jobs over a data folder.

The data folder's tables are single Parquet files; a file stream needs a
folder or a glob, so each table is addressed by a glob that matches exactly
its own file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlens.session import work_dir
from firmlens.sources.tables import export_lines, table_path
from firmlens.streaming import jobs
from firmlens.streaming.loads import append_new_files


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching only ``<data_dir>/<name>.parquet`` (the bracket makes it a pattern)."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def run_stream_clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-1 export cleaned as a stream into a Parquet table.

    Reads the source-1 export of ``data_dir``.
    """
    out, ck = _dirs(spark, "stream_clean_exports")
    return jobs.stream_clean_exports(spark, table_glob(data_dir, "review_export"), out, ck)


def run_stream_firm_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-firm counts and mean weighted score kept over a review stream.

    Reads the review table of ``data_dir``.
    """
    out, ck = _dirs(spark, "stream_firm_leaderboard")
    return jobs.stream_firm_leaderboard(spark, table_glob(data_dir, "review_store"), out, ck)


def run_stream_keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword net scores kept over a review stream. Reads the review table of ``data_dir``."""
    out, ck = _dirs(spark, "stream_keyword_scores")
    return jobs.stream_keyword_scores(spark, table_glob(data_dir, "review_store"), out, ck)


def run_stream_monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm and month: reviews and mean rating over a stream.

    Reads the review table of ``data_dir``.
    """
    out, ck = _dirs(spark, "stream_monthly_review_counts")
    return jobs.stream_monthly_review_counts(spark, table_glob(data_dir, "review_store"), out, ck)


def run_stream_late_review_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm and month: reviews, final once the stream has moved on past the month.

    Reads the review table of ``data_dir``.
    """
    out, ck = _dirs(spark, "stream_late_review_window")
    return jobs.stream_late_review_window(spark, table_glob(data_dir, "review_store"), out, ck)


def run_stream_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-firm line scores kept as export files stream in.

    Reads the export lines of ``data_dir``.
    """
    out, ck = _dirs(spark, "stream_line_scores")
    return jobs.stream_line_scores(spark, table_glob(data_dir, "export_lines"), out, ck)


def run_append_review_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned export files loaded once each into a typed table.

    Reads the source-1 export and the export lines of ``data_dir``.
    """
    table = work_dir(spark, "append_review_exports")
    return append_new_files(export_lines(spark, data_dir), table)
