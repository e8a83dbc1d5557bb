"""Line dedup: remove passages of three or more lines that an earlier document already has.

Every run of three consecutive lines is hashed. A window that occurs more than
once in the corpus stays where it comes first, in order of doc_id and position;
the lines that its later occurrences cover are removed. Overlapping windows
merge, so a copied passage goes as a whole while single repeated lines, such as
headings, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.corpus import documents, row_key, store, text_of

LINES = 3
# White space as word separators have it; a line of nothing else is blank.
BLANK = r"^[\x20\x09-\x0D]*$"


def _line_windows(keyed: DataFrame) -> DataFrame:
    """(key, doc_id, at, lines, hash, hash2): the line numbers and 128-bit hash of each window.

    Blank lines belong to no window: passages match across differing blank lines.
    """
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("i"), x.alias("x")))
    filled = keyed.select(
        "key", "doc_id", F.filter(numbered, lambda s: ~s["x"].rlike(BLANK)).alias("l")
    ).where(F.size("l") >= LINES)
    hashed = filled.select(
        "key", "doc_id", F.transform("l", lambda s: F.struct(s["i"], F.xxhash64(s["x"]), F.xxhash64(F.lit(1), s["x"]))).alias("l")
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size("l") - LINES),
        lambda at: F.struct(
            at.alias("at"),
            F.transform(F.slice("l", at + 1, LINES), lambda s: s["i"]).alias("lines"),
            F.xxhash64(F.transform(F.slice("l", at + 1, LINES), lambda s: s["col2"])).alias("hash"),
            F.xxhash64(F.transform(F.slice("l", at + 1, LINES), lambda s: s["col3"])).alias("hash2"),
        ),
    )
    return hashed.select("key", "doc_id", F.inline(windows))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(key, lines): for each document with copied passages, the numbers of the lines to remove.

    A window that overlaps its own first occurrence in the same document covers
    only the lines after it, so one copy of a line repeated many times remains.
    """
    keyed = docs.select(row_key(docs["doc_id"], docs["text"]).alias("key"), "doc_id", "text")
    windows = store(_line_windows(keyed), "line-windows")
    # Documents without an id come last; the key breaks ties between equal ids.
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "at")
    # Stored first, which lets Spark split the places of a very common window.
    first = store(
        windows.groupBy("hash", "hash2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        .select(
            "hash", "hash2", F.col("first.key").alias("first_key"), F.col("first.at").alias("first_at")
        ),
        "line-firsts",
    )
    ahead = F.when(F.col("key") == F.col("first_key"), F.col("first_at") + LINES - F.col("at"))
    later = windows.join(first, ["hash", "hash2"]).where(
        (F.col("key") != F.col("first_key")) | (F.col("at") > F.col("first_at"))
    )
    covered = later.select(
        "key",
        F.slice("lines", F.greatest(F.coalesce(ahead, F.lit(0)), F.lit(0)) + 1, LINES).alias("c"),
    )
    return covered.select("key", F.explode("c").alias("line")).groupBy("key").agg(
        F.collect_set("line").alias("lines")
    )


def _without_lines(text: Column, numbers: Column) -> Column:
    """The text less the lines of these numbers, in time linear in its length."""

    def joined(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # A lambda over a one-element array binds the split text, so it is split once.
    return F.transform(F.array(F.split(text, "\n")), joined)[0]


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that earlier documents hold, as ``doc`` and ``removed_lines``.

    ``doc`` has the caller's columns with ``text`` rewritten (and ``n_chars``,
    if there is one, to match). Null texts stay null, texts under three lines
    stay as they are, rows repeating both id and text count as one document and
    all stay alike, and an empty table gives an empty result.
    """
    removed = repeated_lines(docs)
    keyed = docs.select(
        F.struct("*").alias("doc"), row_key(docs["doc_id"], docs["text"]).alias("doc_key")
    )
    # The text goes through one shuffle at any size: the merge join keeps memory bounded.
    joined = keyed.join(removed.hint("merge"), keyed["doc_key"] == removed["key"], "left")
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(
        _without_lines(text_of("doc.text"), F.col("lines"))
    )
    doc = F.col("doc").withField("text", F.col("new_text"))
    if "n_chars" in docs.columns:
        length = F.length("new_text").cast(docs.schema["n_chars"].dataType)
        counted = F.when(F.col("removed") > 0, length).otherwise(F.col("doc.n_chars"))
        doc = doc.withField("n_chars", counted)
    removed_lines = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long")
    return joined.select("doc", text.alias("new_text"), removed_lines.alias("removed")).select(
        doc.alias("doc"), F.col("removed").alias("removed_lines")
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with copied passages cut out, less those of which nothing but blanks is left."""
    result = remove_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & F.col("doc.text").rlike(BLANK)
    return result.where(~emptied).select("doc.*")


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its copied passages removed, and the number of lines that went."""
    return remove_repeated_lines(documents(spark, data_dir)).select("doc.*", "removed_lines")
