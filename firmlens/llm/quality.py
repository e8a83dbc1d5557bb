"""Quality rules: how far a document's letters and common words stray from its language.

Two histograms describe a document: its characters by class, and its words by
membership in a short list of function words. Four languages have such lists;
others learn theirs from the corpus, as the words in most of their documents.
The reference of a language is the mean histogram of its documents. A document whose Jensen-Shannon distance
to the reference is too large reads like markup, tables or word lists rather
than like prose, and is rejected. Short documents have unreliable histograms,
so each test applies from a minimum length. Before that, plain counts reject
documents of a few words and those made up of repeated passages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.llm.corpus import WHITESPACE, documents, slices, store, text_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of four languages, most frequent first.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be by this from at",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}
WORDS = sorted(set(" ".join(COMMON_WORDS.values()).split()))

# Character classes; white space is not counted.
CLASSES = ("lower", "upper", "accented", "other letter", "digit", "sentence mark", "symbol")

# Prose of one language stays well below these distances; markup, tables and
# word lists lie above one of them.
MAX_CHAR_DISTANCE = 0.35
MIN_CHARS = 200
MAX_WORD_DISTANCE = 0.33
LEARNT_WORDS = 20
MIN_WORDS = 100

FEATURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_classed long, char_counts array<long>, word_counts array<long>"
)


@cache
def _class_table() -> np.ndarray:
    """Class number of every code point; len(CLASSES) for white space and control characters."""

    def kind(code: int) -> int:
        c = chr(code)
        category = unicodedata.category(c)
        if code < 128 and c.isalpha():
            return 0 if c.islower() else 1
        if category[0] in "LM":
            return 2 if code < 0x250 or category[0] == "M" else 3
        if category[0] == "N":
            return 4
        if c in ".,;:!?'\"()-" or category in ("Pi", "Pf", "Pd"):
            return 5
        return 6 if category[0] in "PS" else len(CLASSES)

    return np.fromiter(map(kind, range(0x110000)), np.uint8, 0x110000)


@cache
def _word_numbers() -> dict[bytes, int]:
    """Number of each common word, for its lower-case and its capitalised spelling."""
    return {v.encode(): i for i, w in enumerate(WORDS) for v in (w, w.capitalize())}


@cache
def _learnt_numbers(words: tuple[str, ...]) -> dict[bytes, int]:
    return {v.encode(): i for i, w in enumerate(words) for v in (w, w.capitalize())}


def learn_common_words(docs: DataFrame) -> DataFrame:
    """(learnt_for, common): the words in most documents of each language that has no list.

    Every document of such a language counts, and each of its words once.
    """
    unlisted = docs.where(F.col("lang").isNotNull() & ~F.col("lang").isin(*COMMON_WORDS))
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_of()), F.lit(r"\p{L}+"), 0))
    counts = unlisted.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    most = counts.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= LEARNT_WORDS)
    return most.groupBy(F.col("lang").alias("learnt_for")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("nth", "word"))), lambda s: s["word"]).alias("common")
    )


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, documents_: int) -> np.ndarray:
    """Per document, the words covered by windows of WINDOW words that it holds twice or more."""
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return np.zeros(documents_, np.int64)
    key = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        key ^= key >> np.uint64(29)
    key += owner[:n].astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    starts = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :])  # windows within one document
    order = starts[np.argsort(key[starts], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    repeated = order[np.r_[False, same] | np.r_[same, False]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(owner[covered], minlength=documents_)


def _measure(texts: pd.Series, learnt: pd.Series) -> pd.DataFrame:
    table = _class_table()
    rows, hashes, lengths = [], [], []
    for text, own in zip(texts, learnt):
        numbers = _word_numbers() if own is None else _learnt_numbers(tuple(own))
        words = text.encode("utf-8", "replace").split()
        lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        classes = np.bincount(table[codes], minlength=len(CLASSES) + 1)[: len(CLASSES)]
        common = np.fromiter(map(numbers.get, words, repeat(len(WORDS))), np.int64, len(words))
        hashes.append(np.fromiter(map(hash, words), np.int64, len(words)))
        lengths.append(len(words))
        rows.append(
            (
                len(words),
                len(text) - sum(map(text.count, WHITESPACE)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                classes.sum(),
                classes,
                np.bincount(common, minlength=len(WORDS) + 1),
            )
        )
    names = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_classed", "char_counts", "word_counts",
    ]
    out = pd.DataFrame(rows, columns=names, index=texts.index)
    owner = np.repeat(np.arange(len(texts)), lengths)
    words_in_all = np.concatenate(hashes).astype(np.uint64) if hashes else np.zeros(0, np.uint64)
    out.insert(4, "n_repeat_words", _repeated_words(words_in_all, owner, len(texts)))
    return out


def text_features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Counts and histograms of each text, by the common words learnt for it if there are any."""
    for batch, learnt in batches:
        parts = [_measure(part, learnt.loc[part.index]) for part in slices(batch)]
        yield pd.concat(parts) if parts else _measure(batch, learnt)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of probabilities of equal length."""

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: term(a, b) + term(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of their total; all zero where there is nothing to count.

    The total is a column of its own: summed here, it would be summed for every count.
    """
    return F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))


def _references(measured: DataFrame) -> DataFrame:
    """Mean histograms of every language that has documents long enough to judge."""
    sizes = {"char": len(CLASSES), "word": len(WORDS) + 1}
    # Documents too short to judge would blur the references.
    long_enough = measured.where((F.col("f.n_words") >= MIN_WORDS) & F.col("lang").isNotNull())
    means = [
        F.avg(F.col(f"{k}_shares")[i]).alias(f"{k}{i}") for k, n in sizes.items() for i in range(n)
    ]
    arrays = [F.array(*[F.col(f"{k}{i}") for i in range(n)]).alias(k) for k, n in sizes.items()]
    return long_enough.groupBy("lang").agg(*means).select("lang", F.struct(*arrays).alias("reference"))


def rate_documents(
    docs: DataFrame,
    keep: list[str] | None = None,
    max_char_distance: float = MAX_CHAR_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Rate every document: ``doc`` (a struct of the columns named by ``keep``) and ``quality``.

    ``quality`` holds the counts, both distances (null below the minimum
    length), ``base_failed`` and ``kept``. Null texts count as empty and are
    rejected, as is any document under 20 words. A document without a language
    is held against the nearest reference of the languages with a list. Where there is no
    reference, the distances are null and only the counts decide.
    Repeated rows are rated alike; an empty table gives an empty result.
    """
    columns = docs.columns if keep is None else keep
    language = docs["lang"] if "lang" in docs.columns else F.lit(None)
    rows = docs.select(
        F.struct(*[docs[c] for c in columns]).alias("doc"), language.cast("string").alias("lang"), docs["text"]
    )
    learnt = store(learn_common_words(rows), "quality-words")
    measured = store(
        rows.join(learnt, F.col("lang") == F.col("learnt_for"), "left").select(
            "doc", "lang", F.pandas_udf(text_features, FEATURES)(text_of(), "common").alias("f")
        ),
        "quality",
    ).select(
        "*",
        _shares(F.col("f.char_counts"), F.col("f.n_classed")).alias("char_shares"),
        _shares(F.col("f.word_counts"), F.col("f.n_words")).alias("word_shares"),
    )
    references = store(_references(measured), "quality-references")
    # What a document is held against: its language's reference, or all of them if it has none.
    own = references.select(F.col("lang").alias("known"), F.array("reference").alias("references"))
    every = references.where(F.col("lang").isin(*COMMON_WORDS)).select(
        F.lit(None).cast("string").alias("known"), F.collect_list("reference").alias("references")
    )
    joined = measured.join(own.union(every), F.col("lang").eqNullSafe(F.col("known")), "left")
    f = F.col("f")

    def compare(reference: Column) -> Column:
        char = F.when(
            f["word_chars"] >= MIN_CHARS, js_distance(F.col("char_shares"), reference["char"])
        )
        word = F.when(
            f["n_words"] >= MIN_WORDS, js_distance(F.col("word_shares"), reference["word"])
        )
        # One reference has to pass both tests, so the nearest is the one that comes closest to that.
        excess = F.greatest(char - max_char_distance, word - max_word_distance)
        return F.struct(excess.alias("excess"), char.alias("char"), word.alias("word"))

    nearest = F.array_min(F.transform("references", compare))
    failed = (f["n_words"] < 20) | (100 * f["n_repeat_words"] > 30 * f["n_words"])
    strays = (F.coalesce("char_distance", F.lit(0.0)) > max_char_distance) | (
        F.coalesce("word_distance", F.lit(0.0)) > max_word_distance
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select(
        "doc",
        *[f[c].alias(c) for c in counts],
        nearest.alias("nearest"),
        failed.alias("base_failed"),
    ).select(
        "doc",
        *counts,
        "base_failed",
        F.col("nearest.char").alias("char_distance"),
        F.col("nearest.word").alias("word_distance"),
    ).select(
        "doc",
        F.struct(
            *counts, "base_failed", (~F.col("base_failed") & ~strays).alias("kept"),
            "char_distance", "word_distance",
        ).alias("quality"),
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return rate_documents(docs).where("quality.kept").select("doc.*")


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rate_documents(documents(spark, data_dir), keep=["doc_id"]).select("doc.*", "quality.*")
