"""What the corpus operators share: reading documents, row identity, stored intermediates.

Operators keep the caller's columns inside one struct column (``doc``) while
they work, so that a table with extra columns of any name cannot clash with
the columns they add.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.session import work_dir
from firmlens.sources.tables import read_table

# The bytes that separate words; bytes.split() without an argument splits at exactly these.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, data_dir, "documents")


def text_of(column: str | Column = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(column: Column) -> Column:
    """Lower-case the letters A-Z only, leaving every other character alone."""
    return F.translate(column, UPPER, LOWER)


def row_key(doc_id: Column, text: Column) -> Column:
    """Identity of a document row: a 128-bit digest of its id and text.

    Rows that repeat both are one document to the operators that join on this
    key; rows that share only the id stay apart, and so do rows without an id.
    """
    parts = F.coalesce(doc_id.cast("string"), F.lit("")), F.coalesce(F.concat(F.lit(" "), text), F.lit(""))
    return F.unhex(F.md5(F.concat(*parts)))


def row_number_for(key: Column) -> Column:
    """A number from 0 to 2^62 for a row key, for rows that lack an id."""
    return F.shiftrightunsigned(F.xxhash64(key), 2)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and continue from the files.

    Later steps that read it several times do not compute it again, and a lost
    executor costs only its running tasks. An empty result keeps its schema.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(texts: pd.Series, characters: int = 4_000_000) -> Iterator[pd.Series]:
    """Cut a batch of texts into runs of at most so many characters (one longer text stays whole)."""
    ends = texts.str.len().cumsum().to_numpy()
    start, base = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(ends.searchsorted(base + characters, side="right")))
        yield texts.iloc[start:stop]
        start, base = stop, int(ends[stop - 1])
