"""Keeping the stored review table: refreshing it from new exports, making it uniform."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.functions.dates import iso_date
from firmlens.functions.names import variant_key
from firmlens.operators.cleaning import align_listing, clean_reviews, listing_date
from firmlens.plans.cleaning import merge_sources, read_raw_export, write_reviews
from firmlens.plans.leaderboards import MIN_COUNT, firm_weighted_ranking, weighted_board
from firmlens.schema import CANONICAL_COLUMNS, CODE_COLUMNS, RATING_COLUMNS, REVIEW_SCHEMA
from firmlens.session import cut_lineage, work_dir
from firmlens.sources.tables import listing_reviews, review_store, table_path

# Source-2 phrases and the one-letter codes that source 1 uses for them.
OPINION_CODES = {
    "Recommends": "v",
    "Approves of CEO": "v",
    "Positive Outlook": "v",
    "Doesn't Recommend": "x",
    "Disapproves of CEO": "x",
    "Negative Outlook": "x",
    "No opinion": "o",
    "No opinion of CEO": "o",
    "Neutral Outlook": "r",
}

# A cleaned source-2 date, such as 'Jan 9 2021'.
MONTH_DAY_YEAR = r"^[A-Z][a-z]{2} [0-9]{1,2} [0-9]{4}$"


def missing_as_null(reviews: DataFrame) -> DataFrame:
    """Canonical columns with every spelling of a missing value ('', NULL, NaN) as null."""

    def value(name: str) -> Column:
        c = F.col(name)
        if name in RATING_COLUMNS:
            return F.when(~F.isnan(c), c + F.lit(0.0)).alias(name)  # -0.0 becomes 0.0
        return F.when(~c.isin("", "NULL"), c).alias(name)

    return reviews.select(*[value(c) for c in CANONICAL_COLUMNS])


def review_digest(columns: Iterable[str] = CANONICAL_COLUMNS) -> Column:
    """SHA-256 of a review's columns; nulls are equal, and the columns keep their names in it."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


# Refreshing the stored table ---------------------------------------------------


def missing_reviews(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The reviews of ``incoming`` that ``stored`` lacks, each once, missing values as null.

    Of the stored table only the digests are shuffled, one per distinct review,
    so a review stored many times stays one row.
    """
    known = missing_as_null(stored).select(review_digest().alias("_digest")).distinct()
    candidates = (
        missing_as_null(incoming)
        .groupBy(review_digest().alias("_digest"))
        .agg(F.first(F.struct(*CANONICAL_COLUMNS)).alias("_review"))
    )
    return candidates.join(known, "_digest", "left_anti").select("_review.*")


def refresh_reviews(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Append to the review table at ``path`` what it lacks of ``incoming``; returns the table.

    Rows already stored stay as they are. A run that stopped halfway is
    completed by the next one, which adds only what is still missing.
    """
    stored = spark.read.schema(REVIEW_SCHEMA).parquet(path)
    missing_reviews(stored, incoming).write.mode("append").parquet(path)
    return spark.read.schema(REVIEW_SCHEMA).parquet(path)


def compare_leaderboards(before: DataFrame, after: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Each firm's complete reviews, mean weighted rating and rank in two review tables.

    Firms without a complete review in ``after`` are left out; firms with fewer
    than ``min_count`` have no rank.
    """

    def board(reviews: DataFrame, when: str) -> DataFrame:
        ranks = firm_weighted_ranking(reviews, min_count=min_count)
        firms = weighted_board(reviews).alias("b").join(
            ranks.alias("r"), F.col("b.firm").eqNullSafe(F.col("r.firm")), "left"
        )
        return firms.select(
            F.col("b.firm").alias(f"firm_{when}"),
            F.col("b.review_count").alias(f"reviews_{when}"),
            F.col("b.weighted_rating").alias(f"weighted_rating_{when}"),
            F.col("rank").cast("long").alias(f"rank_{when}"),
        )

    both = board(after, "after").join(
        board(before, "before"), F.col("firm_after").eqNullSafe(F.col("firm_before")), "left"
    )
    return both.select(
        F.col("firm_after").alias("firm"),
        F.coalesce("reviews_before", F.lit(0)).alias("reviews_before"),
        "reviews_after",
        "weighted_rating_before",
        "weighted_rating_after",
        "rank_before",
        "rank_after",
    )


# One uniform table from both sources -------------------------------------------


def one_name_per_firm(reviews: DataFrame) -> DataFrame:
    """Give firms whose names differ only in case, accents, hyphens or spaces their commonest name.

    Ties go to the first spelling in ascending order. The names are counted
    before they are compared, and the finished list of names is stored before
    the join, which lets Spark split the reviews of a very large firm.
    """
    spellings = (
        reviews.where("firm IS NOT NULL")
        .groupBy("firm")
        .agg(F.count("*").alias("n"))
        .select("firm", "n", variant_key("firm").alias("key"))
    )
    best = spellings.groupBy("key").agg(F.min(F.struct(-F.col("n"), "firm"))["firm"].alias("name"))
    names = cut_lineage(spellings.join(best, "key").select(F.col("firm").alias("_spelling"), "name"))
    named = reviews.join(names, F.col("firm") == F.col("_spelling"), "left")
    return named.withColumn("firm", F.col("name")).drop("_spelling", "name")


def uniform_date(c: str) -> Column:
    """A valid date written '2021-01-09', 'Jan 9 2021' or 'Jan 09 2021' as YYYY-MM-DD, else null."""
    named_month = F.when(F.col(c).rlike(MONTH_DAY_YEAR), listing_date(c))
    return F.date_format(F.coalesce(iso_date(c), named_month), "yyyy-MM-dd")


def uniform_code(c: str) -> Column:
    """An opinion phrase as its one-letter code; other values stay."""
    codes = F.create_map(*[F.lit(x) for pair in OPINION_CODES.items() for x in pair])
    return F.coalesce(F.try_element_at(codes, F.col(c)), F.col(c))


def reconcile_sources(first: DataFrame, second: DataFrame) -> DataFrame:
    """Both cleaned sources as one uniform table that holds each review once.

    The second source has no locations, so one of its reviews counts as known
    if the first source has it with any location.
    """
    tagged = missing_as_null(first).withColumn("_first", F.lit(True)).union(
        missing_as_null(second).withColumn("_first", F.lit(False))
    )
    uniform = one_name_per_firm(tagged).withColumns(
        {"date_review": uniform_date("date_review"), **{c: uniform_code(c) for c in CODE_COLUMNS}}
    )
    once = cut_lineage(
        uniform.groupBy(review_digest().alias("_digest")).agg(
            F.first(F.struct(*CANONICAL_COLUMNS)).alias("_review"), F.max("_first").alias("_first")
        )
    ).select("_review.*", "_first")
    unplaced = review_digest([c for c in CANONICAL_COLUMNS if c != "location"]).alias("_digest")
    known = once.where("_first").select(unplaced).distinct()
    added = once.where("NOT _first").select("*", unplaced).join(known, "_digest", "left_anti")
    return once.where("_first").select(*CANONICAL_COLUMNS).union(added.select(*CANONICAL_COLUMNS))


# Jobs over a data folder ---------------------------------------------------------


def _refreshed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A copy of the stored table, refreshed from both exports of ``data_dir``."""
    path = work_dir(spark, name)
    write_reviews(review_store(spark, data_dir), path)
    raw = read_raw_export(spark, table_path(data_dir, "review_export"))
    return refresh_reviews(spark, path, merge_sources(raw, listing_reviews(spark, data_dir)))


def run_refresh_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored review table with the reviews added that only the new exports hold.

    Reads the review table and both exports of ``data_dir``; the refreshed table
    is written to a folder of its own.
    """
    return _refreshed(spark, data_dir, "refresh_review_store")


def run_refresh_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each firm's weighted rating and rank before and after a refresh of the review table.

    Reads the review table and both exports of ``data_dir``.
    """
    after = _refreshed(spark, data_dir, "refresh_leaderboard")
    return compare_leaderboards(review_store(spark, data_dir), after)


def run_reconcile_review_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports as one table: one name per firm, one date format, one set of codes, no copies.

    Reads both exports of ``data_dir``; the table is written as Parquet.
    """
    raw = read_raw_export(spark, table_path(data_dir, "review_export"))
    table = reconcile_sources(clean_reviews(raw), align_listing(listing_reviews(spark, data_dir)))
    return write_reviews(table, work_dir(spark, "reconcile_review_sources"), "overwrite")
