"""Structured Streaming jobs over review and export-line files.

Sources are file streams (a directory or glob of Parquet files with an
explicit schema); progress and aggregation state live in a checkpoint, so a
stopped job resumes where it left off and counts nothing twice.

Running aggregates use ``update`` output into a change log: each micro-batch
appends the groups it changed, with their running totals, to
``<sink>/batch_id=<n>``. The current table is the latest row per key
(``read_latest``). A replayed batch appends the same totals again, and the
reader keeps one row per key, so nothing is counted twice and nothing written
earlier is removed. Only changed groups are written per batch, never the
whole state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions.dates import iso_date, review_month
from firmlens.functions.keywords import LEXICON, hit_count_columns, unpivot_hits
from firmlens.functions.ratings import present_value
from firmlens.functions.scoring import PUBLISHED_MULTIPLIERS, complete, weighted_sum
from firmlens.operators.cleaning import clean_reviews
from firmlens.operators.lines import parse_scored_lines
from firmlens.schema import LINES_SCHEMA, RAW_REVIEW_SCHEMA, REVIEW_SCHEMA
from firmlens.sources.tables import read_or_empty


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream with an explicit schema (``source`` is a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run_to_end(spark: SparkSession, writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from the checkpoint).

    Every micro-batch opens and commits each partition of the state, however few
    rows arrive. So a new checkpoint gets no more of them than there are cores; a
    resumed one keeps its number.
    """
    setting = "spark.sql.shuffle.partitions"
    partitions = spark.conf.get(setting)
    spark.conf.set(setting, min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        # The query takes a copy of the session's settings when it starts.
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, partitions)
    query.awaitTermination()


def _change_log_writer(path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")

    return write_batch


def run_change_log(aggregated: DataFrame, sink: str, checkpoint: str) -> None:
    """Run a streaming aggregation to the end, logging changed groups per batch."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(_change_log_writer(sink))
    _run_to_end(aggregated.sparkSession, writer, checkpoint)


def run_and_read(
    aggregated: DataFrame, sink: str, checkpoint: str, keys: Sequence[str], schema: T.StructType
) -> DataFrame:
    """Run to the end, then read the current table."""
    run_change_log(aggregated, sink, checkpoint)
    return read_latest(aggregated.sparkSession, sink, keys, schema)


def read_latest(
    spark: SparkSession, sink: str, keys: Sequence[str], schema: T.StructType
) -> DataFrame:
    """Current value of every key: its row from the latest batch that changed it."""
    log_schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = read_or_empty(spark, sink, log_schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), "batch_id")
    if keys:
        return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")
    return log.agg(latest.alias("_v")).select("_v.*")


# Jobs -----------------------------------------------------------------------

# Running per-firm totals kept by the leaderboard-style streams.
FIRM_TOTALS = T.StructType(
    [
        T.StructField("firm", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def stream_clean_exports(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean newly exported source-1 rows and append them to a Parquet table.

    The file sink commits each micro-batch atomically in its metadata log, and
    the checkpoint records consumed input, so restarts neither lose nor repeat
    rows.
    """
    raw = read_stream(spark, source, RAW_REVIEW_SCHEMA, max_files_per_trigger)
    writer = (
        clean_reviews(raw).writeStream.format("parquet").option("path", output).outputMode("append")
    )
    _run_to_end(spark, writer, checkpoint)
    return spark.read.schema(REVIEW_SCHEMA).parquet(output)


def stream_firm_leaderboard(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    multipliers: Mapping[str, float] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-firm complete-review count and mean weighted score over a review stream."""
    m = dict(multipliers or PUBLISHED_MULTIPLIERS)
    reviews = read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    agg = (
        reviews.filter(complete(tuple(m)))
        .groupBy("firm")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum(weighted_sum(m)).alias("total"))
    )
    return run_and_read(agg, sink, checkpoint, ["firm"], FIRM_TOTALS).select(
        "firm", "review_count", (F.col("total") / F.col("review_count")).alias("weighted_rating")
    )


def stream_keyword_scores(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running keyword net scores per category over a review stream."""
    reviews = read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    counts = hit_count_columns(LEXICON, "pros", "cons")
    schema = T.StructType(
        [T.StructField(f"{c}__{side}", T.LongType()) for c in LEXICON for side in ("pos", "neg")]
    )
    latest = run_and_read(reviews.agg(*counts), sink, checkpoint, [], schema)
    # An empty stream has no batch output: fall back to zero counts.
    zeros = spark.createDataFrame([tuple(0 for _ in schema.fields)], schema)
    current = latest.unionByName(zeros).agg(*[F.max(f.name).alias(f.name) for f in schema.fields])
    return current.select(unpivot_hits(LEXICON)).withColumn(
        "net_score", F.col("pros_hits") - F.col("cons_hits")
    )


def stream_monthly_review_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reviews and mean overall rating per firm and review month; late rows join their own month."""
    reviews = read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    agg = (
        reviews.withColumn("month", review_month("date_review"))
        .filter(F.col("month").isNotNull())
        .groupBy("firm", "month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(present_value("overall_rating")).alias("rated"),
            F.sum(present_value("overall_rating")).alias("rating_sum"),
        )
    )
    schema = T.StructType(
        [
            T.StructField("firm", T.StringType()),
            T.StructField("month", T.StringType()),
            T.StructField("reviews", T.LongType()),
            T.StructField("rated", T.LongType()),
            T.StructField("rating_sum", T.DoubleType()),
        ]
    )
    return run_and_read(agg, sink, checkpoint, ["firm", "month"], schema).select(
        "firm",
        "month",
        "reviews",
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias(
            "avg_overall_rating"
        ),
    )


def stream_late_review_window(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    lateness: str = "31 days", max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Per firm and month review counts, finalised once the stream has moved past the month.

    Event time is the review date. The watermark trails the latest month seen
    by ``lateness``; a month is written (append mode) once the watermark passes
    it, and reviews for months already behind the watermark are dropped.
    """
    reviews = read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    months = (
        reviews.withColumn("_date", iso_date("date_review"))
        .filter(F.col("_date").isNotNull())
        .withColumn("month_start", F.date_trunc("month", F.col("_date").cast("timestamp")))
        .withWatermark("month_start", lateness)
        .groupBy("firm", "month_start")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    writer = months.writeStream.format("parquet").option("path", output).outputMode("append")
    _run_to_end(spark, writer, checkpoint)
    return spark.read.parquet(output).select(
        "firm", F.date_format("month_start", "yyyy-MM").alias("month"), "reviews"
    )


def stream_line_scores(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-firm counts and mean weighted score of valid export lines, as files arrive."""
    lines = read_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    agg = parse_scored_lines(lines).groupBy("firm").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("weighted_score").alias("total")
    )
    return run_and_read(agg, sink, checkpoint, ["firm"], FIRM_TOTALS).select(
        "firm", "review_count", (F.col("total") / F.col("review_count")).alias("weighted_rating")
    )
