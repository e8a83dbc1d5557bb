"""Findings across reviews: campaigns, telling words, and how good the weights are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.functions.dates import review_month
from firmlens.functions.keywords import LEXICON
from firmlens.functions.ratings import present, present_value
from firmlens.functions.scoring import PUBLISHED_MULTIPLIERS, complete, weighted_sum
from firmlens.operators.keywords import keyword_net_scores, normalize_weights
from firmlens.plans.keywords import derived_multipliers
from firmlens.plans.models import fit_category_multipliers
from firmlens.schema import SCORED_COLUMNS
from firmlens.session import cut_lineage
from firmlens.sources.tables import review_store


def review_surges(reviews: DataFrame, times: int = 3, min_reviews: int = 10) -> DataFrame:
    """Per firm and month: reviews and mean rating, beside those of the 12 months before.

    ``surge`` tells months with at least ``min_reviews`` reviews and over
    ``times`` the monthly average of the year before; it is null in a firm's first year.
    """
    rating = present_value("overall_rating")
    months = (
        reviews.withColumn("month", review_month("date_review"))
        .where("month IS NOT NULL")
        .groupBy("firm", "month")
        .agg(F.count("*").alias("reviews"), F.count(rating).alias("rated"), F.sum(rating).alias("stars"))
        .withColumn("at", F.expr("12 * int(substr(month, 1, 4)) + int(substr(month, 6, 2))"))
    )
    firm = Window.partitionBy("firm").orderBy("at")
    year_before = firm.rangeBetween(-12, -1)
    prior = F.col("prior_reviews")
    return months.select(
        "firm",
        "month",
        "reviews",
        (F.col("stars") / F.nullif("rated", F.lit(0))).alias("avg_overall_rating"),
        F.coalesce(F.sum("reviews").over(year_before), F.lit(0)).alias("prior_reviews"),
        (F.sum("stars").over(year_before) / F.nullif(F.sum("rated").over(year_before), F.lit(0)))
        .alias("prior_avg_overall_rating"),
        (F.col("at") - F.first("at").over(firm)).alias("age"),
    ).select(
        "*",
        F.when(
            F.col("age") >= 12,
            (F.col("reviews") >= min_reviews) & (12 * F.col("reviews") > times * prior),
        ).alias("surge"),
    ).drop("age")


def _words(name: str) -> Column:
    """A text column's name and its distinct words: runs of letters, lower-cased."""
    found = F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.array_distinct(F.transform(found, F.lower)).alias("words"),
    )


def firm_distinctive_terms(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per firm and text column, the k words most over-represented there by log-likelihood ratio."""
    # Rows per firm and word; the totals per word are sums of these.
    counts = cut_lineage(
        reviews.select("firm", F.inline(F.array(_words("pros"), _words("cons"))))
        .select("firm", "column_name", F.explode("words").alias("word"))
        .groupBy("firm", "column_name", "word")
        .agg(F.count("*").alias("firm_rows"))
    )
    totals = counts.groupBy("column_name", "word").agg(F.sum("firm_rows").alias("all_rows"))
    firms = reviews.groupBy(F.col("firm").alias("of")).agg(F.count("*").alias("n"))
    every = F.lit(reviews.count())
    a, t, n = F.col("firm_rows"), F.col("all_rows"), F.col("n")
    b = t - a

    def term(part: Column, rows: Column) -> Column:
        share = part.cast("double") * every / (rows.cast("double") * t)
        return F.when(part > 0, part * F.ln(share)).otherwise(0.0)

    more_often = a.cast("decimal(19,0)") * every.cast("decimal(19,0)") > n.cast("decimal(19,0)") * t.cast("decimal(19,0)")
    best = Window.partitionBy("firm", "column_name").orderBy(F.desc("score"), "word")
    return (
        counts.join(totals, ["column_name", "word"])
        .join(firms, F.col("firm").eqNullSafe(F.col("of")))
        .where(more_often)
        .withColumn("score", 2 * (term(a, n) + term(b, every - n)))
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select(
            "firm", "column_name", F.col("position").cast("long").alias("position"),
            "word", "firm_rows", "all_rows", "score",
        )
    )


def category_terms_from_ratings(reviews: DataFrame) -> DataFrame:
    """Per rating category, text column and word: do reviews with the word rate the category above the rest?

    A review's lead is its rating of the category minus its overall rating. The
    score compares the mean lead with and without the word and grows with the
    number of reviews behind it. Reviews lacking either rating are left out of
    that category.
    """
    leads = [(present_value(c) - present_value("overall_rating")).alias(c) for c in LEXICON]
    rated = reviews.select("pros", "cons", *leads)

    def sums(prefix: str) -> list[Column]:
        return [F.struct(F.count(c).alias("n"), F.sum(c).alias("lead")).alias(prefix + c) for c in LEXICON]

    words = (
        rated.select(*LEXICON, F.inline(F.array(_words("pros"), _words("cons"))))
        .select("*", F.explode("words").alias("word"))
        .groupBy("column_name", "word")
        .agg(*sums("with_"))
    )

    def term(c: str) -> Column:
        having, every = F.col(f"with_{c}"), F.col(f"all_{c}")
        others = every["n"] - having["n"]
        return F.struct(
            F.lit(c).alias("category"),
            having["n"].alias("rows_with"),
            others.alias("rows_without"),
            F.try_divide(having["lead"], having["n"]).alias("lead_with"),
            F.try_divide(every["lead"] - having["lead"], others).alias("lead_without"),
        )

    n, m = F.col("rows_with").cast("double"), F.col("rows_without")
    # The totals are one row.
    return (
        words.join(F.broadcast(rated.agg(*sums("all_"))), F.lit(True))
        .select("column_name", "word", F.inline(F.array(*[term(c) for c in LEXICON])))
        .where("rows_with > 0")
        .select(
            "category", "column_name", "word", "rows_with", "rows_without", "lead_with", "lead_without",
            ((F.col("lead_with") - F.col("lead_without")) * F.sqrt(n * m / (n + m))).alias("score"),
        )
    )


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation, null where a side is constant."""
    return F.covar_pop(x, y) / F.nullif(F.stddev_pop(x) * F.stddev_pop(y), F.lit(0.0))


def evaluate_weights(reviews: DataFrame) -> DataFrame:
    """How closely scores under four weightings follow the overall rating, over reviews and over firms."""
    derived = normalize_weights(keyword_net_scores(reviews).select("category", "net_score"))
    fitted = {r["term"]: r["coefficient"] for r in fit_category_multipliers(reviews).collect()}
    weightings = {
        "published": PUBLISHED_MULTIPLIERS,
        "derived": derived_multipliers(derived),
        "equal": dict.fromkeys(SCORED_COLUMNS, 1.0),
        "fitted": {c: fitted[c] for c in SCORED_COLUMNS} if fitted else None,
    }
    scores = [
        (weighted_sum(m) if m else F.lit(None).cast("double")).alias(name)
        for name, m in weightings.items()
    ]
    rated = reviews.where(complete() & present("overall_rating")).select(
        "firm", F.col("overall_rating").alias("overall"), *scores
    )
    firms = rated.groupBy("firm").agg(*[F.avg(c).alias(c) for c in ("overall", *weightings)])
    by_row = rated.agg(
        F.count("*").alias("rows_used"), *[_correlation(c, "overall").alias(c) for c in weightings]
    )
    by_firm = firms.agg(*[_correlation(c, "overall").alias(f"firm_{c}") for c in weightings])
    rows = [
        F.struct(
            F.lit(c).alias("weighting"), "rows_used",
            F.col(c).alias("correlation"), F.col(f"firm_{c}").alias("firm_correlation"),
        )
        for c in weightings
    ]
    # Both sides are one row.
    return by_row.join(by_firm, F.lit(True)).select(F.inline(F.array(*rows)))


def run_review_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a firm got far more reviews than in the year before."""
    return review_surges(review_store(spark, data_dir))


def run_firm_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each firm's pros and cons apart."""
    return firm_distinctive_terms(review_store(spark, data_dir))


def run_category_terms_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that go with more or fewer stars in a category than overall."""
    return category_terms_from_ratings(review_store(spark, data_dir))


def run_evaluate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of published, derived, equal and fitted weights with the overall rating."""
    return evaluate_weights(review_store(spark, data_dir))


REVIEW_SURGES_SQL = """
WITH d AS (
  SELECT firm, substr(date_review, 1, 7) AS month, CASE WHEN NOT isnan(overall_rating) THEN overall_rating END AS r
  FROM review_store
  WHERE regexp_full_match(date_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date_review AS DATE) IS NOT NULL
), m AS (
  SELECT firm, month, count(*) AS reviews, count(r) AS rated, sum(r) AS stars,
         12 * substr(month, 1, 4)::INT + substr(month, 6, 2)::INT AS at
  FROM d GROUP BY firm, month
), p AS (
  SELECT m.firm, m.month, any_value(m.reviews) AS reviews, any_value(m.stars / nullif(m.rated, 0)) AS avg_overall_rating,
         coalesce(sum(q.reviews) FILTER (WHERE q.at >= m.at - 12), 0)::BIGINT AS prior_reviews,
         sum(q.stars) FILTER (WHERE q.at >= m.at - 12)
           / nullif(sum(q.rated) FILTER (WHERE q.at >= m.at - 12), 0) AS prior_avg_overall_rating,
         coalesce(min(q.at) <= any_value(m.at) - 12, false) AS full_year
  FROM m LEFT JOIN m q ON q.firm IS NOT DISTINCT FROM m.firm AND q.at < m.at
  GROUP BY m.firm, m.month
)
SELECT firm, month, reviews, avg_overall_rating, prior_reviews, prior_avg_overall_rating,
       CASE WHEN full_year THEN reviews >= 10 AND reviews > 3 * prior_reviews / 12 END AS surge
FROM p
"""

FIRM_DISTINCTIVE_TERMS_SQL = """
WITH w AS (
  SELECT firm, 'pros' AS column_name, unnest(list_distinct(list_transform(
           regexp_extract_all(pros, '\\pL+'), lambda x: lower(x)))) AS word FROM review_store
  UNION ALL
  SELECT firm, 'cons', unnest(list_distinct(list_transform(
           regexp_extract_all(cons, '\\pL+'), lambda x: lower(x)))) FROM review_store
), c AS (
  SELECT firm, column_name, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY column_name, word)::BIGINT AS t
  FROM w GROUP BY firm, column_name, word
), f AS (SELECT firm, count(*) AS n, sum(count(*)) OVER ()::BIGINT AS every FROM review_store GROUP BY firm
), s AS (
  SELECT c.firm, column_name, word, a, t,
         2 * (a * ln(a::DOUBLE * every / (n::DOUBLE * t))
              + CASE WHEN t > a THEN (t - a) * ln((t - a)::DOUBLE * every / ((every - n)::DOUBLE * t)) ELSE 0 END) AS score
  FROM c JOIN f ON c.firm IS NOT DISTINCT FROM f.firm WHERE a * every > n * t
)
SELECT firm, column_name, row_number() OVER (PARTITION BY firm, column_name ORDER BY score DESC, word) AS position,
       word, a AS firm_rows, t AS all_rows, score
FROM s QUALIFY position <= 10
"""

CATEGORY_TERMS_FROM_RATINGS_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS id, pros, cons, overall_rating AS overall, work_life_balance, culture_values,
         diversity_inclusion, career_opp, comp_benefits, senior_mgmt
  FROM review_store
), l AS (
  SELECT id, category, stars - overall AS lead
  FROM (UNPIVOT r ON work_life_balance, culture_values, diversity_inclusion, career_opp, comp_benefits, senior_mgmt
        INTO NAME category VALUE stars)
  WHERE NOT isnan(stars) AND NOT isnan(overall)
), w AS (
  SELECT id, 'pros' AS column_name, unnest(list_distinct(list_transform(
           regexp_extract_all(pros, '\\pL+'), lambda x: lower(x)))) AS word FROM r
  UNION ALL
  SELECT id, 'cons', unnest(list_distinct(list_transform(
           regexp_extract_all(cons, '\\pL+'), lambda x: lower(x)))) FROM r
), a AS (SELECT category, count(*) AS n, sum(lead) AS total FROM l GROUP BY category
), s AS (
  SELECT category, column_name, word, count(*) AS rows_with, any_value(n) - count(*) AS rows_without,
         avg(lead) AS lead_with, (any_value(total) - sum(lead)) / nullif(any_value(n) - count(*), 0) AS lead_without
  FROM l JOIN w USING (id) JOIN a USING (category) GROUP BY category, column_name, word
)
SELECT *, (lead_with - lead_without) * sqrt(rows_with * rows_without / (rows_with + rows_without)) AS score FROM s
"""
