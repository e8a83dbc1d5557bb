"""CSV files on storage: readers and writer with the options the exports need.

Reading binds either by header name or by position to an explicit schema.
Writing uses minimal quoting with doubled quotes and a ``NULL`` token for
nulls, and keeps leading and trailing spaces, so a written table reads back
unchanged (apart from text that is exactly the null token).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "NULL"

_READ = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line: names from the header, every column a string."""
    return spark.read.options(**_READ).option("header", "true").csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and types inferred from the values (an extra pass over the data)."""
    return (
        spark.read.options(**_READ).option("header", "true").option("inferSchema", "true").csv(path)
    )


def scan_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = False,
    multiline: bool = True,
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """CSV bound by position to an explicit schema; unparsable numbers become null.

    Use ``multiline=False`` for cleaned files without embedded line breaks:
    those files can then be split across tasks.
    """
    return (
        spark.read.options(**_READ)
        .option("multiLine", str(multiline).lower())
        .option("header", str(header).lower())
        .option("nullValue", null_token)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    null_token: str = NULL_TOKEN,
    mode: str = "errorifexists",
) -> None:
    """Write a CSV folder: minimal quoting, doubled quotes, null token, spaces kept.

    An existing folder is an error unless ``mode="overwrite"`` is passed.
    """
    (
        df.write.mode(mode)
        .option("header", str(header).lower())
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_token)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: T.StructType,
    header: bool = False,
    mode: str = "errorifexists",
    multiline: bool = False,
) -> DataFrame:
    """Typed CSV -> unpartitioned Parquet; returns the Parquet table.

    Cleaned exports have no line breaks inside fields, so by default the files
    are read line by line, which lets Spark split large files across tasks.
    """
    rows = scan_csv_typed(spark, src, schema, header=header, multiline=multiline)
    rows.write.mode(mode).parquet(dst)
    return spark.read.parquet(dst)


def scan_csv_skip_bad(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, all strings; records with more fields than the header are
    skipped and short records are padded with nulls, as a tolerant reader does.

    The permissive reader flags both long and short records as corrupt, so the
    raw record (with quoted sections removed) is re-counted: a flagged record
    is kept when its last column is null and it has no more fields than the header.
    """
    names = spark.read.options(**_READ).option("header", "true").csv(path).columns
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names]
        + [T.StructField("_corrupt_record", T.StringType())]
    )
    df = (
        spark.read.options(**_READ)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("columnPruning", "false")
        .schema(schema)
        .csv(path)
    )
    corrupt = F.col("_corrupt_record")
    unquoted = F.regexp_replace(corrupt, r'"(?:[^"]++|"")*+"', "")
    fields = F.size(F.split(F.regexp_replace(unquoted, r"[\r\n]+\z", ""), ",", -1))
    keep = corrupt.isNull() | (F.col(f"`{names[-1]}`").isNull() & (fields <= len(names)))
    return df.filter(keep).drop("_corrupt_record")


def scan_delimited_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Text files split into fields at every separator, quotes ignored: (file_name, fields)."""
    import re

    lines = spark.read.text(path)
    return lines.select(
        F.input_file_name().alias("file_name"),
        F.split(F.regexp_replace("value", "\r\\z", ""), re.escape(sep), -1).alias("fields"),
    )
