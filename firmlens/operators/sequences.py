"""Running (prefix) aggregates within ordered groups, without one task per group.

A plain ``sum(...) OVER (PARTITION BY file ORDER BY line_no)`` sends every
line of a file to one task; a single file holding a third of the data would
then run on one core. Here the order key is cut into fixed-size blocks: block
totals are computed by a partial aggregation, a window over the (few) blocks
of each group gives every block its starting offset, and the running value
inside a block is a window over at most ``block_size`` rows. Every window
partition is therefore bounded, however large a group is.

A switch that rows turn on, turn off or flip works the same way: rows are
functions of its state, and a block of them is such a function again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmlens.session import cut_lineage

DEFAULT_BLOCK = 1 << 16


def running_sums(
    df: DataFrame,
    group: str,
    order: str,
    values: Sequence[str],
    inclusive: bool = True,
    block_size: int = DEFAULT_BLOCK,
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``<value><suffix>`` = sum of ``value`` over earlier rows of the group.

    ``order`` must be an integral column, unique within the group. With
    ``inclusive`` the current row is counted, otherwise only earlier rows. Rows
    whose group is null form a group of their own.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    totals = blocked.groupBy(group, "_block").agg(
        *[F.sum(v).alias(f"_bt_{v}") for v in values]
    )
    before_block = Window.partitionBy(group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        F.col(group).alias("_of_group"),
        F.col("_block").alias("_of_block"),
        *[
            F.coalesce(F.sum(f"_bt_{v}").over(before_block), F.lit(0)).alias(f"_off_{v}")
            for v in values
        ],
    )
    frame_end = Window.currentRow if inclusive else -1
    in_block = (
        Window.partitionBy(group, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    same_block = F.col(group).eqNullSafe(F.col("_of_group")) & (F.col("_block") == F.col("_of_block"))
    joined = blocked.join(offsets, same_block, "left")
    return joined.select(
        *df.columns,
        *[
            (
                F.coalesce(F.col(f"_off_{v}"), F.lit(0))
                + F.coalesce(F.sum(v).over(in_block), F.lit(0))
            ).alias(f"{v}{suffix}")
            for v in values
        ],
    )


def _compose(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``_flips`` and ``_set``: what the rows before each row of the window do to a switch.

    ``_off`` and ``_on`` say where a row leaves a switch that was off or on.
    ``_set`` is null if none of the earlier rows fixes the state; otherwise it
    is the state that all ``_flips`` together turn into the present one.
    """
    flips = F.sum(F.when(F.col("_off") > F.col("_on"), 1).otherwise(0)).over(window)
    counted = df.withColumn("_flips", F.coalesce(flips, F.lit(0)) % 2)
    fixed = F.when(F.col("_off") == F.col("_on"), (F.col("_off") + F.col("_flips")) % 2)
    return counted.withColumn("_fixed", fixed).withColumn(
        "_set", F.last("_fixed", ignorenulls=True).over(window)
    )


def running_switch(
    df: DataFrame,
    group: str,
    order: str,
    from_off: Column,
    from_on: Column,
    name: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name``: whether a switch is on when a row is reached. It is off before the first.

    ``from_off`` and ``from_on`` are booleans: whether the row leaves the switch
    on if it was off, or on, before. ``order`` must be an integral column,
    unique within the group.
    """
    blocked = df.select(
        "*",
        F.floor(F.col(order) / F.lit(block_size)).alias("_block"),
        from_off.cast("int").alias("_off"),
        from_on.cast("int").alias("_on"),
    )
    earlier = (Window.unboundedPreceding, -1)
    # Both the totals and the rows below read this.
    rows = cut_lineage(
        _compose(blocked, Window.partitionBy(group, "_block").orderBy(order).rowsBetween(*earlier))
    )
    flips = F.sum(F.when(F.col("_off") > F.col("_on"), 1).otherwise(0)) % 2
    fixed = F.max(F.when(F.col("_fixed").isNotNull(), F.struct(order, "_fixed")))["_fixed"]
    totals = rows.groupBy(F.col(group).alias("_of_group"), F.col("_block").alias("_of_block")).agg(
        ((F.coalesce(fixed, F.lit(0)) + flips) % 2).alias("_off"),
        ((F.coalesce(fixed, F.lit(1)) + flips) % 2).alias("_on"),
    )
    starts = _compose(
        totals, Window.partitionBy("_of_group").orderBy("_of_block").rowsBetween(*earlier)
    ).select(
        "_of_group",
        "_of_block",
        ((F.coalesce("_set", F.lit(0)) + F.col("_flips")) % 2).alias("_start"),
    )
    same_block = F.col(group).eqNullSafe(F.col("_of_group")) & (F.col("_block") == F.col("_of_block"))
    state = (F.coalesce("_set", "_start") + F.col("_flips")) % 2 == 1
    return rows.join(starts, same_block).select(*df.columns, state.alias(name))
