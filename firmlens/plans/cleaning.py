"""Jobs that turn the raw exports into the canonical, typed review table.

Each job reads its source with an explicit schema, applies one projection and
writes Parquet into a fresh folder of its own, in overwrite mode. The job
functions return the table as read back from the written files, so downstream
steps start from stored data rather than re-running the cleaning. The
library-level writers refuse to replace an existing folder unless asked to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.operators.cleaning import (
    align_listing,
    clean_reviews,
    validate_listing,
    validate_reviews,
)
from firmlens.operators.keywords import keyword_net_scores, normalize_weights
from firmlens.plans.keywords import derived_multipliers
from firmlens.plans.leaderboards import top_weighted
from firmlens.schema import CANONICAL_COLUMNS, RAW_REVIEW_SCHEMA, REVIEW_SCHEMA
from firmlens.session import work_dir
from firmlens.sources.tables import listing_reviews, table_path


def read_raw_export(spark: SparkSession, path: str) -> DataFrame:
    """Source-1 export with the explicit all-string canonical schema."""
    return spark.read.schema(RAW_REVIEW_SCHEMA).parquet(path)


def write_reviews(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a canonical review table as Parquet and read it back typed.

    By default an existing folder is an error; jobs that own a fresh folder
    pass ``mode="overwrite"``.
    """
    df.select(*CANONICAL_COLUMNS).write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(REVIEW_SCHEMA).parquet(path)


def merge_sources(export_raw: DataFrame, listing_raw: DataFrame) -> DataFrame:
    """Cleaned source 1 followed by aligned source 2 (union all; duplicates kept)."""
    return clean_reviews(export_raw).unionByName(align_listing(listing_raw))


def write_validated(
    validated: DataFrame, path: str, mode: str = "errorifexists"
) -> tuple[str, str]:
    """Write validated rows in one pass, split by status into two tables.

    ``<path>/status=accepted`` is the review table and ``<path>/status=rejected``
    the quarantine table with its reasons. Returns both paths.
    """
    validated.write.mode(mode).partitionBy("status").parquet(path)
    return f"{path}/status=accepted", f"{path}/status=rejected"


def compare_sources(source_1: DataFrame, source_2: DataFrame) -> DataFrame:
    """Per firm: review counts and mean overall rating in each source (0 / null if absent).

    The two cleaned sources are tagged and unioned, then aggregated once with
    conditional aggregates; this is the full outer comparison without a join.
    """
    tagged = source_1.select("firm", "overall_rating", F.lit(1).alias("src")).unionByName(
        source_2.select("firm", "overall_rating", F.lit(2).alias("src"))
    )
    return (
        tagged.filter(F.col("firm").isNotNull())
        .groupBy("firm")
        .agg(
            F.count_if(F.col("src") == 1).alias("reviews_1"),
            F.count_if(F.col("src") == 2).alias("reviews_2"),
            F.avg(F.when(F.col("src") == 1, F.col("overall_rating"))).alias("avg_overall_1"),
            F.avg(F.when(F.col("src") == 2, F.col("overall_rating"))).alias("avg_overall_2"),
        )
    )


def rank_from_raw(
    export_raw: DataFrame,
    listing_raw: DataFrame,
    merged_path: str,
    multipliers: Mapping[str, float] | None = None,
    min_count: int = 1000,
    k: int = 10,
    mode: str = "errorifexists",
) -> DataFrame:
    """Whole flow: clean, align, merge, store as Parquet, derive weights unless given, rank.

    The category weights of the two sources equal those of their union (net
    scores add up), so they are derived from the stored merged table.
    """
    merged = write_reviews(merge_sources(export_raw, listing_raw), merged_path, mode)
    if multipliers is None:
        weights = normalize_weights(keyword_net_scores(merged).select("category", "net_score"))
        multipliers = derived_multipliers(weights)
    return top_weighted(merged, multipliers, min_count=min_count, k=k)


# Jobs over a data folder -----------------------------------------------------


def run_clean_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-1 export cleaned into the canonical table, written as Parquet.

    Reads the source-1 export of ``data_dir``.
    """
    raw = read_raw_export(spark, table_path(data_dir, "review_export"))
    return write_reviews(clean_reviews(raw), work_dir(spark, "clean_review_export"), "overwrite")


def run_align_listing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-2 export aligned to the canonical table, written as Parquet.

    Reads the source-2 export of ``data_dir``.
    """
    aligned = align_listing(listing_reviews(spark, data_dir))
    return write_reviews(aligned, work_dir(spark, "align_listing_reviews"), "overwrite")


def run_merge_review_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources cleaned and concatenated, written as Parquet.

    Reads the source-1 export and the source-2 export of ``data_dir``.
    """
    raw = read_raw_export(spark, table_path(data_dir, "review_export"))
    merged = merge_sources(raw, listing_reviews(spark, data_dir))
    return write_reviews(merged, work_dir(spark, "merge_review_sources"), "overwrite")


def run_validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-1 rows split into accepted and quarantined (with reasons).

    Reads the source-1 export of ``data_dir``.
    """
    raw = read_raw_export(spark, table_path(data_dir, "review_export"))
    out = work_dir(spark, "validate_reviews")
    checked = validate_reviews(raw)
    write_validated(checked, out, "overwrite")
    back = spark.read.schema(checked.schema).parquet(out)
    return back.select(*CANONICAL_COLUMNS, "status", "reason")


def run_validate_listing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-2 rows split into accepted (ISO dates) and quarantined (with reasons).

    Reads the source-2 export of ``data_dir``.
    """
    out = work_dir(spark, "validate_listing_reviews")
    checked = validate_listing(listing_reviews(spark, data_dir))
    write_validated(checked, out, "overwrite")
    back = spark.read.schema(checked.schema).parquet(out)
    return back.select(*CANONICAL_COLUMNS, "status", "reason")


def run_firm_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per firm: review counts and mean rating in each source.

    Reads the source-1 export and the source-2 export of ``data_dir``.
    """
    raw = read_raw_export(spark, table_path(data_dir, "review_export"))
    return compare_sources(clean_reviews(raw), align_listing(listing_reviews(spark, data_dir)))


def run_rank_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports to weighted leaderboard: clean, merge, store, weigh, rank.

    Reads the source-1 export and the source-2 export of ``data_dir``.
    """
    raw = read_raw_export(spark, table_path(data_dir, "review_export"))
    return rank_from_raw(
        raw, listing_reviews(spark, data_dir), work_dir(spark, "rank_from_raw"), mode="overwrite"
    )
