"""Sorting, top-k and dense positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.session import cut_lineage


def leaderboard_order(by: str, key: str | Sequence[str]) -> list[Column]:
    """Metric descending, then key ascending with nulls last (deterministic ties)."""
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(by).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, by: str, key: str | Sequence[str], k: int = 10) -> DataFrame:
    """The k rows with the highest metric. Planned as TakeOrderedAndProject:
    each task keeps only its own k best rows, so no full sort is shuffled."""
    return df.orderBy(*leaderboard_order(by, key)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    by: str,
    key: str | Sequence[str],
    k: int = 10,
    position: str = "position",
) -> DataFrame:
    """Top k rows within each group with a 1-based position.

    ``row_number() <= k`` lets Spark insert a WindowGroupLimit before the
    shuffle, so each task forwards at most k rows per group.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*leaderboard_order(by, key))
    return (
        df.withColumn(position, F.row_number().over(w).cast("bigint"))
        .filter(F.col(position) <= k)
    )


def global_position(
    df: DataFrame, order: Sequence[Column], position: str = "position"
) -> DataFrame:
    """Attach a gap-free 1-based position in a total order without a single-task window.

    A range-partitioned sort spreads rows over many tasks; each row gets a
    monotonically increasing id whose high bits name its partition. Per-partition
    counts (one row per partition) give each partition's offset, joined back by
    broadcast. The sorted rows are checkpointed first so the sort, its sampling
    and the ids are computed once and stay consistent between the two uses.
    """
    ordered = cut_lineage(
        df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    )
    with_part = ordered.withColumn("_part", F.shiftright("_row_id", 33)).withColumn(
        "_local", F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (
        with_part.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    )
    return (
        with_part.join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_row_id", "_part", "_local", "_offset")
    )


def keep_top_groups(df: DataFrame, key: str = "firm", k: int = 10) -> DataFrame:
    """Rows whose key is among the k most frequent keys (ties by key, nulls last).

    A semi join to the top-k keys: the right side has at most k rows, a proven
    bound, so it is broadcast. A null key never matches, as in an equi-join.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = top_k(counts, "_n", key, k).select(key)
    return df.join(F.broadcast(top), key, "left_semi")
