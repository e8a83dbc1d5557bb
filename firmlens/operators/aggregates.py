"""Grouped counts and means over reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlens.functions.ratings import present_value


def mean_present(c: str) -> Column:
    """Mean over values that are neither null nor NaN (null when there are none)."""
    return F.avg(present_value(c))


def merge_partial_means(
    partials: DataFrame, key: str, count: str = "n", total: str = "total",
    count_name: str = "review_count", mean_name: str = "weighted_rating",
) -> DataFrame:
    """Combine (count, sum) partials per key into count and mean."""
    return partials.groupBy(key).agg(
        F.sum(count).cast("bigint").alias(count_name), F.sum(total).alias("_total")
    ).select(key, count_name, F.try_divide(F.col("_total"), F.col(count_name)).alias(mean_name))


def group_mean(df: DataFrame, key: str, value, count_name: str = "review_count",
               mean_name: str = "mean") -> DataFrame:
    """Rows per key and the mean of a column or expression (the mean skips nulls)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.avg(v).alias(mean_name))


def filter_complete(df: DataFrame, cols) -> DataFrame:
    """Rows whose listed columns are all non-null (and not NaN for doubles).

    Written as ``isNotNull`` tests so they reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return df.filter(cond)


def having_min_count(
    df: DataFrame, min_count: int = 1000, count: str = "review_count"
) -> DataFrame:
    """Keep groups with at least ``min_count`` rows (applied after aggregation)."""
    return df.filter(F.col(count) >= min_count)
