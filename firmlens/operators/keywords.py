"""Keyword mention counts per lexicon category.

All categories and both text columns are counted in one aggregation (one
scan), with ``count_if`` over substring tests that stay inside whole-stage
codegen. The one-row (or one-row-per-group) result is unpivoted with a
generator into one row per category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlens.functions.keywords import LEXICON, hit_count_columns, mentions, unpivot_hits


def keyword_hits(
    df: DataFrame,
    lexicon: Mapping[str, Sequence[str]] = LEXICON,
    cols: Sequence[str] = ("pros", "cons"),
) -> DataFrame:
    """Per category and text column, the number of rows mentioning the category."""
    aggs = [
        F.count_if(mentions(c, terms)).alias(f"{cat}__{c}")
        for cat, terms in lexicon.items()
        for c in cols
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(cat).alias("category"),
                F.lit(c).alias("column_name"),
                F.col(f"{cat}__{c}").cast("bigint").alias("hits"),
            )
            for cat in lexicon
            for c in cols
        ]
    )
    return df.select(*cols).agg(*aggs).select(F.inline(rows))


def keyword_net_scores(
    df: DataFrame,
    lexicon: Mapping[str, Sequence[str]] = LEXICON,
    positive: str = "pros",
    negative: str = "cons",
    by: Sequence[str] = (),
) -> DataFrame:
    """Per category (and optional grouping keys): positive hits, negative hits, their difference.

    Every category appears, with zeros, for every group present in the input.
    """
    counts = hit_count_columns(lexicon, positive, negative)
    texts = df.select(*by, positive, negative)
    agg = texts.groupBy(*by).agg(*counts) if by else texts.agg(*counts)
    return agg.select(*by, unpivot_hits(lexicon)).withColumn(
        "net_score", F.col("pros_hits") - F.col("cons_hits")
    )


def total_scores(*score_dfs: DataFrame) -> DataFrame:
    """Sum net scores per category across datasets."""
    union = score_dfs[0]
    for other in score_dfs[1:]:
        union = union.unionByName(other)
    return union.groupBy("category").agg(F.sum("net_score").cast("bigint").alias("net_score"))


def normalize_weights(scores: DataFrame) -> DataFrame:
    """weight = net_score / sum(|net_score|) over all categories; 0 when that sum is 0.

    The input has one row per lexicon category, so the whole-table window
    covers a handful of rows regardless of data size.
    """
    total = F.sum(F.abs("net_score")).over(Window.partitionBy())
    return scores.select(
        "category",
        "net_score",
        F.when(total == 0, F.lit(0.0))
        .otherwise(F.col("net_score") / total)
        .alias("weight"),
    )


def weights_to_multipliers(
    weights: DataFrame, exclude: Sequence[str] = ("diversity_inclusion",)
) -> DataFrame:
    """multiplier = 1 + weight for every scored category."""
    return weights.filter(~F.col("category").isin(*exclude)).select(
        "category", (F.lit(1.0) + F.col("weight")).alias("multiplier")
    )


def collect_multipliers(multipliers: DataFrame, order: Sequence[str]) -> dict[str, float]:
    """Bring the per-category multipliers (one row per category) to the driver in scoring order."""
    got = {r["category"]: float(r["multiplier"]) for r in multipliers.collect()}
    return {c: got[c] for c in order}


def term_net_scores(df: DataFrame, positive: str = "pros", negative: str = "cons") -> DataFrame:
    """Every word with the rows mentioning it in pros, in cons, and the difference.

    Words are maximal runs of Unicode letters, lower-cased; a row counts once
    per word. The explode happens before the partial aggregation in the same
    stage, so a very common word shuffles one partial count per task.
    """

    def words(c: str):
        found = F.regexp_extract_all(F.col(c), F.lit(r"\p{L}+"), 0)
        # Null text has no words; keep the other column's words for that row.
        found = F.coalesce(found, F.array().cast("array<string>"))
        return F.array_distinct(F.transform(found, F.lower))

    def tagged(c: str, side: int):
        return F.transform(words(c), lambda w: F.struct(w.alias("word"), F.lit(side).alias("side")))

    return (
        df.select(positive, negative)
        .select(F.inline(F.concat(tagged(positive, 1), tagged(negative, 2))))
        .groupBy("word")
        .agg(
            F.count_if(F.col("side") == 1).alias("pros_rows"),
            F.count_if(F.col("side") == 2).alias("cons_rows"),
        )
        .withColumn("net_score", F.col("pros_rows") - F.col("cons_rows"))
    )


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose text matches the pattern anywhere (case-sensitive); null never matches."""
    return df.filter(F.col(column).rlike(pattern))
