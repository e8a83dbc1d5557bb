"""Exactly-once loading of newly arrived export files into the typed review table.

Layout under a table folder:

* ``<table>/data/run=<id>/`` - the rows written by one run (every file it loaded);
* ``<table>/ledger/`` - committed ``(file_name, run)`` pairs.

A run writes the rows of all files not yet in the ledger into its own run
folder, then appends one ledger row per file; that append is the commit, and
it makes each file's rows visible at once. The table is the data whose
``(file_name, run)`` is in the ledger. A run that stops after writing data but
before its commit leaves a folder that readers ignore, and the next run loads
those files again under its own id. Nothing is overwritten or deleted; if two
runs ever commit the same file, readers keep the rows of one run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.operators.csv_records import file_kind, parse_typed_lines
from firmlens.plans.csv_files import TYPED_LINES_SCHEMA
from firmlens.session import cut_lineage
from firmlens.sources.tables import read_or_empty

LEDGER_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("run", T.StringType())]
)
DATA_SCHEMA = T.StructType(TYPED_LINES_SCHEMA.fields + [T.StructField("run", T.StringType())])


def committed_files(spark: SparkSession, table: str) -> DataFrame:
    """One committed run per loaded file."""
    ledger = read_or_empty(spark, f"{table}/ledger", LEDGER_SCHEMA)
    return ledger.groupBy("file_name").agg(F.min("run").alias("run"))


def write_run(lines: DataFrame, table: str) -> tuple[str, DataFrame]:
    """Write the rows of every cleaned export file not yet committed; returns (run id, files).

    The set of new files is materialised so that the data written and the
    ledger rows committed afterwards name exactly the same files.
    """
    spark = lines.sparkSession
    run = uuid.uuid4().hex
    clean = lines.filter(file_kind("clean"))
    new_files = cut_lineage(
        clean.select("file_name")
        .distinct()
        .join(committed_files(spark, table).select("file_name"), "file_name", "left_anti")
    )
    parsed = parse_typed_lines(clean.join(new_files, "file_name", "left_semi"))
    parsed.select(*TYPED_LINES_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(
        f"{table}/data/run={run}"
    )
    return run, new_files


def commit_run(table: str, run: str, files: DataFrame) -> None:
    """Record the run's files as loaded (the commit)."""
    files.select("file_name", F.lit(run).alias("run")).write.mode("append").parquet(
        f"{table}/ledger"
    )


def append_new_files(lines: DataFrame, table: str) -> DataFrame:
    """Load every cleaned export file not loaded by an earlier run; returns the table."""
    run, files = write_run(lines, table)
    commit_run(table, run, files)
    return read_loaded_table(lines.sparkSession, table)


def read_loaded_table(spark: SparkSession, table: str) -> DataFrame:
    """Committed rows only: data joined to the ledger on (file_name, run)."""
    data = read_or_empty(spark, f"{table}/data", DATA_SCHEMA)
    return data.join(committed_files(spark, table), ["file_name", "run"], "left_semi").select(
        *TYPED_LINES_SCHEMA.fieldNames()
    )
