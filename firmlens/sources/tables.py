"""Parquet tables of a data folder, and the review tables by role."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlens.schema import LINES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of ``<name>.parquet`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with its embedded schema; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet folder, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return scan_parquet(spark, table_path(data_dir, name))


def review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged, typed, cleaned review table (18 canonical columns)."""
    return read_table(spark, data_dir, "review_store")


def review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw source-1 export: canonical names, every column a string."""
    return read_table(spark, data_dir, "review_export")


def listing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw source-2 export, columns named by that source."""
    return read_table(spark, data_dir, "listing_reviews")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files as (file_name, line_no, line) rows."""
    return read_table(spark, data_dir, "export_lines").select(*LINES_SCHEMA.fieldNames())


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person export used by the table-load job."""
    return read_table(spark, data_dir, "load_people")
