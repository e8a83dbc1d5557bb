"""Reports about employers: standing, fair comparison, turning points and quotes."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.functions.dates import iso_date, review_year
from firmlens.functions.keywords import LEXICON, mentions
from firmlens.functions.ratings import present
from firmlens.functions.scoring import complete, weighted_score, weighted_sum
from firmlens.functions.text import strip_white_space
from firmlens.operators.aggregates import mean_present
from firmlens.operators.ranking import global_position, top_k_per_group
from firmlens.plans.leaderboards import MIN_COUNT
from firmlens.plans.profiles import employment_status
from firmlens.plans.review_tables import run_reconcile_review_sources
from firmlens.session import cut_lineage, work_dir
from firmlens.sources.tables import review_store

# Gains closer than this are equal; their difference is rounding.
SAME_GAIN = 1e-6

# Where one statement of a review ends and the next begins.
STATEMENT_END = r"(?<=[.!?])\s+|\s*[;/\n]\s*"

# What a summary is about.
ABOUT = ["firm", "column_name", "topic"]

# Characters of review text whose words one Python task counts at a time.
GROUP_CHARS = 2_000_000


def _name_of_least(values: Mapping[str, Column]) -> Column:
    """The name with the smallest value, ties by name; nulls are left out."""
    pairs = F.array(*[F.struct(v.alias("value"), F.lit(name).alias("name")) for name, v in values.items()])
    return F.array_min(F.filter(pairs, lambda p: p["value"].isNotNull()))["name"]


def employer_report(reviews: DataFrame) -> DataFrame:
    """One record per employer: its standing, strong and weak sides, and what reviewers talk about.

    A category is strong or weak by how far the firm's mean rating lies above or
    below that of all reviews. ``recommend_share`` leaves out reviewers without an
    opinion. Reviews without a firm count towards the overall means only.
    """
    means = {c: mean_present(c) for c in LEXICON}
    # One row.
    overall = reviews.agg(*[m.alias(f"all_{c}") for c, m in means.items()])
    yes, no = (F.count_if(F.col("recommend") == code) for code in ("v", "x"))
    firms = reviews.where("firm IS NOT NULL").groupBy("firm").agg(
        F.count("*").alias("reviews"),
        F.max("date_review").alias("last_review"),
        F.avg(weighted_score()).alias("weighted_rating"),
        F.try_divide(yes, yes + no).alias("recommend_share"),
        *[m.alias(c) for c, m in means.items()],
        *[F.count_if(mentions(t, terms)).alias(f"{t}_{c}") for t in ("pros", "cons") for c, terms in LEXICON.items()],
    )
    lead = {c: F.col(c) - F.col(f"all_{c}") for c in LEXICON}

    def most_mentioned(text: str) -> Column:
        return _name_of_least({c: -F.nullif(F.col(f"{text}_{c}"), F.lit(0)) for c in LEXICON})

    return firms.join(F.broadcast(overall), F.lit(True)).select(
        "firm", "reviews", "last_review", "weighted_rating", "recommend_share",
        _name_of_least({c: -v for c, v in lead.items()}).alias("strongest_category"),
        _name_of_least(lead).alias("weakest_category"),
        most_mentioned("pros").alias("praised_topic"),
        most_mentioned("cons").alias("criticised_topic"),
    )


def like_for_like_ranking(reviews: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Rank firms by how their scores differ from those that similar reviewers give other firms.

    Similar reviewers share job title, employment status and review year; missing
    values are equal. Firms with fewer than ``min_count`` reviews that have such
    peers get no rank. Reviews are summed per firm and kind of reviewer first, so
    even the commonest kind has one row per firm when the kinds are compared.
    """
    kind = ("job", "status", "year")
    cells = (
        reviews.where(complete())
        .select(
            "firm",
            strip_white_space("job_title").alias("job"),
            employment_status().alias("status"),
            review_year("date_review").alias("year"),
            weighted_sum().alias("score"),
        )
        .groupBy("firm", *kind)
        .agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    )
    alike = Window.partitionBy(*kind)
    peers = F.sum("n").over(alike) - F.col("n")
    peer_total = F.sum("total").over(alike) - F.col("total")
    matched = F.col("peers") > 0
    firms = cut_lineage(
        cells.select("*", peers.alias("peers"), peer_total.alias("peer_total"))
        .groupBy("firm")
        .agg(
            F.sum("n").alias("review_count"),
            F.sum(F.when(matched, F.col("n")).otherwise(0)).alias("matched_reviews"),
            F.sum(F.when(matched, F.col("total"))).alias("own"),
            F.sum(F.when(matched, F.col("n") * F.col("peer_total") / F.col("peers"))).alias("theirs"),
        )
        .select(
            "firm", "review_count", "matched_reviews",
            F.try_divide("own", "matched_reviews").alias("weighted_rating"),
            F.try_divide("theirs", "matched_reviews").alias("peer_rating"),
        )
    )
    ranked = F.col("matched_reviews") >= min_count
    lead = F.col("weighted_rating") - F.col("peer_rating")
    order = [lead.desc(), F.col("firm").asc_nulls_last()]
    return global_position(firms.where(ranked), order, "rank").unionByName(
        firms.where(~ranked).withColumn("rank", F.lit(None).cast("long"))
    )


def rating_turning_points(reviews: DataFrame) -> DataFrame:
    """Per firm, the day from which its overall rating differs most from the time before.

    The difference of the two means counts more the more ratings lie on both sides;
    of equal days the earliest counts. Firms with ratings on one day only have none.
    Ratings are summed per firm and day first, so a firm's window holds at most one
    row per calendar day.
    """
    days = (
        reviews.where(iso_date("date_review").isNotNull() & present("overall_rating"))
        .groupBy("firm", "date_review")
        .agg(F.count("*").alias("n"), F.sum("overall_rating").alias("stars"))
    )
    firm = Window.partitionBy("firm")
    before = firm.orderBy("date_review").rowsBetween(Window.unboundedPreceding, -1)
    n1, n2 = F.col("reviews_before"), F.col("reviews_after")
    gain = n1 * (n2 / (n1 + n2)) * F.abs(F.col("avg_after") - F.col("avg_before"))
    splits = (
        days.select(
            "firm", "date_review",
            F.sum("n").over(before).alias("reviews_before"),
            F.sum("stars").over(before).alias("stars_before"),
            F.sum("n").over(firm).alias("n"),
            F.sum("stars").over(firm).alias("stars"),
        )
        .where("reviews_before IS NOT NULL")
        .select(
            "firm",
            F.col("date_review").alias("turning_date"),
            "reviews_before",
            (F.col("stars_before") / n1).alias("avg_before"),
            (F.col("n") - n1).alias("reviews_after"),
            ((F.col("stars") - F.col("stars_before")) / (F.col("n") - n1)).alias("avg_after"),
        )
        .withColumn("gain", gain)
        .withColumn("best", F.max("gain").over(firm))
    )
    columns = ["turning_date", "reviews_before", "avg_before", "reviews_after", "avg_after"]
    return (
        splits.where(F.col("gain") > F.col("best") - SAME_GAIN)
        .groupBy("firm")
        .agg(F.min(F.struct(*columns)).alias("first"))
        .select("firm", "first.*")
    )


def _statements(reviews: DataFrame) -> DataFrame:
    """The statements in pros and cons that speak of a topic, once per review, with their topics and words.

    All other columns of ``reviews`` are kept.
    """
    others = [c for c in reviews.columns if c not in ("pros", "cons")]
    texts = F.array(*[F.struct(F.lit(t).alias("column_name"), F.col(t).alias("text")) for t in ("pros", "cons")])
    parts = F.array_distinct(F.transform(F.split("text", STATEMENT_END), strip_white_space))
    topics = F.array_compact(F.array(*[F.when(mentions("quote", terms), F.lit(c)) for c, terms in LEXICON.items()]))
    return (
        reviews.select(*others, F.inline(texts))
        .select(*others, "column_name", F.explode_outer(parts).alias("quote"))
        .withColumn("topic", topics)
        .where(F.size("topic") > 0)
    )


def _distinct_words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))


def _typical_quotes(statements: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
    """The best statement per firm, column and topic. ``sums`` holds the word counts of divided firms."""
    found = statements.explode("topic", ignore_index=True)
    words = found[[*ABOUT, "word"]].assign(n=(~found["divided"]).astype("int64")).explode("word")
    if len(sums):
        words = pd.concat([words, sums[[*ABOUT, "word", "n"]].set_axis([-1] * len(sums))])
    weight = words.groupby([*ABOUT, "word"], dropna=False, sort=False)["n"].transform("sum")
    total = weight.groupby(level=0).sum().reindex(found.index)
    found["score"] = total / np.sqrt(found["word"].str.len())
    best = found.sort_values(["score", "quote"], ascending=[False, True]).drop_duplicates(ABOUT)
    return best[[*ABOUT, "score", "quote"]]


def firm_review_summaries(reviews: DataFrame, topics: int = 3, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Per firm, what its reviewers praise and criticise most, each with a typical quote.

    ``reviews`` counts the reviews that speak of the topic. The quote is the
    statement on it whose words the firm's other statements on it share most:
    the cosine between the statement and the sum of them all, ties by text.

    Statements are dealt into groups of about ``group_chars`` characters, whole
    firms together, so that words are counted where the statements lie and only
    the statements are shuffled. A firm with more text is divided over several
    groups; its words are counted beforehand, and each group gets the counts.
    """
    # One row per firm.
    firms = cut_lineage(
        reviews.groupBy("firm").agg(
            F.sum(F.coalesce(F.length("pros"), F.lit(0)) + F.coalesce(F.length("cons"), F.lit(0))).alias("chars"),
            *[F.count_if(mentions(t, terms)).alias(f"{t}_{c}") for t in ("pros", "cons") for c, terms in LEXICON.items()],
        )
    )
    counts = firms.select("firm", F.inline(F.array(*[
        F.struct(F.lit(t).alias("column_name"), F.lit(c).alias("topic"), F.col(f"{t}_{c}").alias("reviews"))
        for t in ("pros", "cons") for c in LEXICON
    ]))).where("reviews > 0")
    # At most one row per ``group_chars`` characters of text.
    large = firms.where(F.col("chars") > group_chars).select(
        F.col("firm").alias("large_firm"), F.ceil(F.col("chars") / group_chars).alias("shares")
    )
    groups = 1 + (firms.agg(F.sum("chars")).first()[0] or 0) // group_chars
    group = F.pmod(F.xxhash64("firm", "share"), F.lit(groups)).alias("group")

    texts = reviews.select("firm", "pros", "cons")
    is_large = F.col("firm").eqNullSafe(F.col("large_firm"))
    dealt = texts.join(F.broadcast(large), is_large, "left").select(
        "firm", "pros", "cons",
        F.col("shares").isNotNull().alias("divided"),
        F.coalesce(F.pmod(F.monotonically_increasing_id(), "shares"), F.lit(0)).alias("share"),
    )
    statements = (
        _statements(dealt)
        .select(group, "firm", "column_name", "topic", "quote", "divided")
        .repartition("group")
        .withColumn("word", _distinct_words("quote"))
    )
    sums = (
        _statements(texts.join(F.broadcast(large), is_large).drop("large_firm"))
        .select("firm", "shares", "column_name", F.explode("topic").alias("topic"), _distinct_words("quote").alias("word"))
        .withColumn("word", F.explode("word"))
        .groupBy("firm", "shares", "column_name", "topic", "word")
        .agg(F.count("*").alias("n"))
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .select(group, *ABOUT, "word", "n")
        .toDF("group", *ABOUT, "word", "n")
    )
    typical = (
        statements.groupBy("group").cogroup(sums.groupBy("group"))
        .applyInPandas(_typical_quotes, "firm string, column_name string, topic string, score double, quote string")
        .groupBy(*ABOUT)
        .agg(F.min(F.struct(-F.col("score"), "quote"))["quote"].alias("quote"))
    )
    top = top_k_per_group(counts, ["firm", "column_name"], "reviews", "topic", topics)
    return top.alias("c").join(
        typical.alias("t").hint("merge"), [F.col(f"c.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ABOUT]
    ).select("c.firm", "c.column_name", "position", "c.topic", "reviews", "quote")


def run_employer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From both raw exports of ``data_dir`` to one record per employer, written as Parquet."""
    path = work_dir(spark, "employer_report")
    employer_report(run_reconcile_review_sources(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_like_for_like_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms ranked against what similar reviewers say of others. Reads the review table."""
    return like_for_like_ranking(review_store(spark, data_dir))


def run_rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each firm's rating changed most. Reads the review table."""
    return rating_turning_points(review_store(spark, data_dir))


def run_firm_review_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three topics that each firm is praised and criticised for, with quotes. Reads the review table."""
    return firm_review_summaries(review_store(spark, data_dir))


_WS = r"[\pZ\t\n\x0B\f\r\x{85}]"
_ISO = "regexp_full_match(date_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date_review AS DATE) IS NOT NULL"

LIKE_FOR_LIKE_RANKING_SQL = f"""
WITH r AS (
  SELECT firm, regexp_replace(job_title, '^{_WS}+|{_WS}+$', '', 'g') AS job,
         regexp_extract("current", '^{_WS}*(Current|Former)', 1) AS status,
         CASE WHEN {_ISO} THEN substr(date_review, 1, 4) END AS year,
         (1.1197 * work_life_balance + 1.4247 * culture_values + 0.9871 * career_opp
          + 1.2584 * comp_benefits + 0.6652 * senior_mgmt) / 5 AS score
  FROM review_store
), c AS (
  SELECT firm, job, coalesce(status, '') AS status, year, count(*) AS n, sum(score) AS total
  FROM r WHERE NOT isnan(score) GROUP BY ALL
), p AS (
  SELECT c.firm, any_value(c.n) AS n, any_value(c.total) AS total, sum(o.total) / sum(o.n) AS peer
  FROM c LEFT JOIN c o ON o.job IS NOT DISTINCT FROM c.job AND o.status = c.status
    AND o.year IS NOT DISTINCT FROM c.year AND o.firm IS DISTINCT FROM c.firm
  GROUP BY c.firm, c.job, c.status, c.year
), f AS (
  SELECT firm, sum(n)::BIGINT AS review_count, coalesce(sum(n) FILTER (WHERE peer IS NOT NULL), 0)::BIGINT AS matched_reviews,
         sum(total) FILTER (WHERE peer IS NOT NULL) / sum(n) FILTER (WHERE peer IS NOT NULL) AS weighted_rating,
         sum(n * peer) / sum(n) FILTER (WHERE peer IS NOT NULL) AS peer_rating
  FROM p GROUP BY firm
)
SELECT *, CASE WHEN matched_reviews >= 1000 THEN row_number() OVER (
         PARTITION BY matched_reviews >= 1000 ORDER BY weighted_rating - peer_rating DESC, firm NULLS LAST) END AS rank
FROM f
"""

RATING_TURNING_POINTS_SQL = f"""
WITH d AS (
  SELECT firm, date_review AS day, count(*) AS n, sum(overall_rating) AS stars
  FROM review_store WHERE {_ISO} AND NOT isnan(overall_rating) GROUP BY ALL
), s AS (
  SELECT a.firm, a.day, sum(b.n) FILTER (WHERE b.day < a.day)::BIGINT AS n1, sum(b.n) FILTER (WHERE b.day >= a.day)::BIGINT AS n2,
         sum(b.stars) FILTER (WHERE b.day < a.day) / n1 AS m1, sum(b.stars) FILTER (WHERE b.day >= a.day) / n2 AS m2
  FROM d a JOIN d b ON a.firm IS NOT DISTINCT FROM b.firm GROUP BY a.firm, a.day
), g AS (
  SELECT *, n1 * n2 / (n1 + n2) * abs(m2 - m1) AS gain FROM s WHERE n1 > 0
)
SELECT firm, day AS turning_date, n1 AS reviews_before, m1 AS avg_before, n2 AS reviews_after, m2 AS avg_after
FROM (SELECT *, max(gain) OVER (PARTITION BY firm) AS best FROM g)
WHERE gain > best - 0.000001
QUALIFY row_number() OVER (PARTITION BY firm ORDER BY day) = 1
"""
