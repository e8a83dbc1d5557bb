"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.corpus import store


def _all_stars(pairs: DataFrame) -> bool:
    """Whether each node u of ``pairs`` (u, v) has one v only, and no v has one itself."""
    ends = pairs.select(
        F.inline(F.array(
            F.struct(F.col("u").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs")),
            F.struct(F.col("v").alias("node"), F.lit(0).alias("ups"), F.lit(1).alias("downs")),
        ))
    )
    nodes = ends.groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs"))
    return nodes.where("ups > 1 OR ups = 1 AND downs = 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``edges`` (a, b), except itself.

    Alternates two steps until every component is a star around its smallest
    node: every node hands its larger neighbours, then its smaller ones, to the
    smallest of them. Each step is one aggregation and one join. The aggregated
    side is stored in between, which lets Spark split the neighbours of a node
    that has very many. The number of steps grows with the logarithm of the
    graph, not with its diameter.
    """
    pairs = edges.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    pairs = store(pairs.distinct(), "components")
    while not _all_stars(pairs):
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = store(both.groupBy("u").agg(F.min("v").alias("m")), "components")
        larger = (
            both.where("v > u")
            .join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        larger = store(larger, "components")
        least = store(larger.groupBy("u").agg(F.min("v").alias("m")), "components")
        smaller = (
            larger.join(least, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        pairs = store(smaller, "components")
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
