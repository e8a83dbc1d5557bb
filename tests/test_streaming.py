"""Streaming jobs across restarts: results equal the batch queries, nothing counted twice."""

from pathlib import Path

from pyspark.sql import functions as F

from conftest import SF, assert_same_rows
from firmlens.operators.cleaning import clean_reviews
from firmlens.operators.keywords import keyword_net_scores
from firmlens.plans import csv_files, lines, leaderboards
from firmlens.session import work_dir
from firmlens.streaming import jobs
from firmlens.streaming.loads import append_new_files, commit_run, read_loaded_table, write_run


def split_into_arrivals(df, folder, parts=3):
    """Write a table as several arriving files (input preparation for the test)."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{folder}/arrival-{i}")


def test_leaderboard_and_keywords_survive_restart(spark):
    base = work_dir(spark, "stream-test")
    reviews = spark.read.parquet(f"{SF}/review_store.parquet")
    split_into_arrivals(reviews, f"{base}/src")
    src = f"{base}/src/*"
    sink, ck = f"{base}/board", f"{base}/ck-board"
    ksink, kck = f"{base}/kw", f"{base}/ck-kw"
    # First run sees the first arrival only; the later runs resume from the checkpoint.
    jobs.stream_firm_leaderboard(spark, f"{base}/src/arrival-0", sink, ck)
    jobs.stream_keyword_scores(spark, f"{base}/src/arrival-0", ksink, kck)
    for _ in range(2):
        board = jobs.stream_firm_leaderboard(spark, src.replace("*", "arrival-[0-2]"), sink, ck)
        kw = jobs.stream_keyword_scores(spark, src.replace("*", "arrival-[0-2]"), ksink, kck)
    expected = leaderboards.weighted_board(reviews).select("firm", "review_count", "weighted_rating")
    assert_same_rows(board.toPandas(), expected.toPandas())
    assert_same_rows(kw.toPandas(), keyword_net_scores(reviews).toPandas())


def test_clean_exports_exactly_once(spark):
    base = work_dir(spark, "stream-clean-test")
    raw = spark.read.parquet(f"{SF}/review_export.parquet")
    split_into_arrivals(raw, f"{base}/src")
    out, ck = f"{base}/out", f"{base}/ck"
    jobs.stream_clean_exports(spark, f"{base}/src/arrival-[0]", out, ck)
    jobs.stream_clean_exports(spark, f"{base}/src/arrival-[0-2]", out, ck)
    got = jobs.stream_clean_exports(spark, f"{base}/src/arrival-[0-2]", out, ck)
    expected = clean_reviews(raw)
    assert got.count() == raw.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_monthly_counts_and_line_scores(spark):
    base = work_dir(spark, "stream-month-test")
    reviews = spark.read.parquet(f"{SF}/review_store.parquet")
    split_into_arrivals(reviews, f"{base}/src")
    got = jobs.stream_monthly_review_counts(spark, f"{base}/src/arrival-[0-2]", f"{base}/m", f"{base}/ck")
    months = reviews.filter(F.col("date_review").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                            & F.try_to_date("date_review", "yyyy-MM-dd").isNotNull())
    expected = months.groupBy("firm", F.substring("date_review", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.when(~F.isnan("overall_rating"), F.col("overall_rating"))).alias("avg_overall_rating"))
    assert_same_rows(got.toPandas(), expected.toPandas())
    ls = spark.read.parquet(f"{SF}/export_lines.parquet")
    split_into_arrivals(ls, f"{base}/lines")
    scored = jobs.stream_line_scores(spark, f"{base}/lines/arrival-[0-2]", f"{base}/ls", f"{base}/ck2")
    assert_same_rows(scored.toPandas(), lines.merged_means(ls).toPandas())


def test_late_window_drops_only_late_rows(spark):
    base = work_dir(spark, "stream-late-test")
    schema = spark.read.parquet(f"{SF}/review_store.parquet").schema
    # Invented arrivals: March, then May, then a late January review and an on-time May one.
    def batch(i, dates):
        rows = [tuple([f"F{i}", d] + [None] * (len(schema) - 2)) for d in dates]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/src")
    batch(0, ["2020-03-05", "2020-03-09"])
    batch(1, ["2020-05-01"])
    batch(2, ["2020-01-15", "2020-05-20"])
    batch(3, ["2020-08-01"])
    out = jobs.stream_late_review_window(spark, f"{base}/src", f"{base}/out", f"{base}/ck",
                                         lateness="31 days", max_files_per_trigger=1)
    got = sorted((r.firm, r.month, r.reviews) for r in out.collect())
    assert ("F2", "2020-01", 1) not in got
    assert ("F0", "2020-03", 2) in got


def test_state_has_no_more_partitions_than_cores(spark):
    base = work_dir(spark, "stream-state-test")
    setting = "spark.sql.shuffle.partitions"
    usual, many = spark.conf.get(setting), 5 * spark.sparkContext.defaultParallelism
    spark.conf.set(setting, many)
    try:
        out = jobs.stream_late_review_window(spark, f"{SF}/review_store.parque[t]", f"{base}/out", f"{base}/ck")
        assert out.count() > 0
        assert int(spark.conf.get(setting)) == many
    finally:
        spark.conf.set(setting, usual)
    parts = [p for p in Path(f"{base}/ck/state/0".removeprefix("file:")).iterdir() if p.name.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism


def test_append_new_files_once_per_file(spark):
    table = work_dir(spark, "append-test")
    ls = spark.read.parquet(f"{SF}/export_lines.parquet")
    clean_files = [r.file_name for r in ls.filter(F.col("file_name").contains("/clean-"))
                   .select("file_name").distinct().orderBy("file_name").collect()]
    first = ls.filter(F.col("file_name").isin(clean_files[: len(clean_files) // 2]))
    write_run(first, table)                      # a run that stops before its commit
    assert read_loaded_table(spark, table).count() == 0
    append_new_files(first, table)               # loads the same files again, once
    append_new_files(ls, table)                  # the rest
    got = append_new_files(ls, table)            # nothing new
    expected = csv_files.csv_lines_to_parquet(ls, f"{table}-batch")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # Two runs committing the same file still yield its rows once.
    run, files = write_run(ls.filter(F.col("file_name") == clean_files[0]), f"{table}-twice")
    run2, files2 = write_run(ls.filter(F.col("file_name") == clean_files[0]), f"{table}-twice")
    commit_run(f"{table}-twice", run, files)
    commit_run(f"{table}-twice", run2, files2)
    once = read_loaded_table(spark, f"{table}-twice")
    assert once.count() == expected.filter(F.col("file_name") == clean_files[0]).count()


def test_one_file_per_micro_batch(spark):
    base = work_dir(spark, "multi-batch-test")
    reviews = spark.read.parquet(f"{SF}/review_store.parquet")
    split_into_arrivals(reviews, f"{base}/src", parts=4)
    src = f"{base}/src/arrival-[0-3]"
    board = jobs.stream_firm_leaderboard(spark, src, f"{base}/b", f"{base}/ckb", max_files_per_trigger=1)
    months = jobs.stream_monthly_review_counts(
        spark, src, f"{base}/m", f"{base}/ckm", max_files_per_trigger=1)
    kw = jobs.stream_keyword_scores(spark, src, f"{base}/k", f"{base}/ckk", max_files_per_trigger=1)
    expected = leaderboards.weighted_board(reviews).select("firm", "review_count", "weighted_rating")
    assert_same_rows(board.toPandas(), expected.toPandas())
    assert_same_rows(kw.toPandas(), keyword_net_scores(reviews).toPandas())
    assert months.agg(F.sum("reviews")).first()[0] == reviews.filter(
        F.col("date_review").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.try_to_date("date_review", "yyyy-MM-dd").isNotNull()).count()
