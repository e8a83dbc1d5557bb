"""Mixing sources to target weights by balanced sampling (the cube method).

Each source should contribute a given share of the words. A document is taken
a whole number of times: the whole part of its expected number of copies for
certain, and once more with the fraction that is left as its probability. The
cube method settles those fractions together instead of tossing a coin for
each: it moves the vector of probabilities along directions that leave both
the expected number of documents and the expected number of words unchanged,
until all but a few entries are 0 or 1. Those few, the landing problem, are
settled last, by the combination that comes closest to the words expected of them.

Blocks of documents are settled in parallel. What stays undecided in a block
(at most two documents) meets the rest of its source in the next pass, so a
source of any size is balanced as a whole and no task holds more than a block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.llm.corpus import WORD_PATTERN, documents, row_key, store, text_of

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
BLOCK = 4096
LANDING = 12  # documents left to the landing, which tries all their combinations
EPS = 1e-9


def source_targets(
    sizes: dict[str | None, int],
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
) -> dict[str | None, float]:
    """Words to take from each source.

    The sources, in code-point order with null last, take the weights in turn
    and share the total. No source gives more than ``max_repeats`` times what
    it has; the excess goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), list(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * unit > max_repeats * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in free}
        target |= {s: max_repeats * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free = [s for s in free if s not in full]
    return target


def flight(
    chance: np.ndarray, words: np.ndarray, rng: np.random.Generator, leave: int = 2
) -> np.ndarray:
    """Settle all but ``leave`` probabilities, keeping their sum and their sum of words.

    Three undecided documents always allow a move that changes neither total.
    The two possible moves are weighted so that every expected value stays put.
    """
    out = chance.copy()
    queue = [int(i) for i in np.flatnonzero((chance > EPS) & (chance < 1 - EPS))]
    queue.reverse()
    draws = rng.random(len(queue) + 1)
    used = 0
    active: list[int] = []
    while len(active) + len(queue) > max(leave, 2):
        while len(active) < 3:
            active.append(queue.pop())
        a, b, c = active
        xa, xb, xc = float(words[a]), float(words[b]), float(words[c])
        # A vector orthogonal to (1, 1, 1) and to the three sizes.
        u = (xc - xb, xa - xc, xb - xa)
        if not any(u):
            u = (1.0, -1.0, 0.0)
        p = (float(out[a]), float(out[b]), float(out[c]))
        up = min((1 - x) / d if d > 0 else -x / d for x, d in zip(p, u) if d)
        down = min(x / d if d > 0 else (x - 1) / d for x, d in zip(p, u) if d)
        step = up if draws[used] * (up + down) < down else -down
        used += 1
        for i, x, d in zip(active, p, u):
            moved = x + step * d
            out[i] = 0.0 if moved < EPS else 1.0 if moved > 1 - EPS else moved
        active = [i for i in active if 0 < out[i] < 1]
    return out


def land(chance: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Settle the last undecided documents so that the words taken come closest to their expectation."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    expected = float((chance[open_] * words[open_]).sum())
    choices = np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1
    out = chance.copy()
    out[open_] = choices[int(np.abs(choices @ words[open_] - expected).argmin())]
    return out


def _settle_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Cube flight over one block; the landing too where the block is its source's last."""
    # Documents of all sizes come last: the landing chooses among them, and
    # their sums come close to any total.
    rows = rows.sort_values(["size", "place", "doc_id"], ignore_index=True)
    late = np.isin(np.arange(len(rows)), np.linspace(0, len(rows) - 1, LANDING).astype(int))
    rows = rows.iloc[np.argsort(late, kind="stable")].reset_index(drop=True)
    words = rows["size"].to_numpy(np.float64)
    seed = int(rows["place"].min()) & 0x7FFFFFFF
    last = bool(rows["last"].iloc[0])
    start, rng = rows["chance"].to_numpy(np.float64), np.random.default_rng(seed)
    chance = flight(start, words, rng, leave=LANDING if last else 2)
    rows["chance"] = land(chance, words) if last else chance
    return rows


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    seed: int = 17,
) -> DataFrame:
    """(key, doc_id, source, size, source_size, target, copies) for every document row.

    ``key`` identifies the row's id and text. The result depends only on the
    rows and the seed, not on how they are partitioned. Null or empty texts
    have no words and are never taken; rows without a source form a source of
    their own; an empty table gives an empty result.
    """
    sized = store(
        docs.select(
            docs["doc_id"].cast("long").alias("doc_id"),
            docs["source"].cast("string").alias("source"),
            F.regexp_count(text_of(docs["text"]), F.lit(WORD_PATTERN)).cast("long").alias("size"),
            row_key(docs["doc_id"], docs["text"]).alias("key"),
        ).withColumn("place", F.xxhash64(F.lit(seed), "key")),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    # One row per source reaches the driver, which plans the shares.
    found = {r["source"]: (int(r["size"]), int(r["n"])) for r in totals.collect()}
    targets = source_targets({s: n for s, (n, _) in found.items()}, weights, max_repeats)
    plan = sized.sparkSession.createDataFrame(
        [(s, n, targets[s], targets[s] / n if n else 0.0, rows) for s, (n, rows) in found.items()],
        "source string, source_size long, target double, expected double, rows long",
    )
    joined = sized.join(
        F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])
    ).drop(plan["source"])
    whole = F.floor(F.col("expected") + EPS)
    chance = F.greatest(F.col("expected") - whole, F.lit(0.0))
    undecided = joined.select(
        "*",
        whole.cast("long").alias("whole"),
        F.when(F.col("size") > 0, chance).otherwise(0.0).alias("chance"),
    )
    largest = max((n for _, n in found.values()), default=0)
    parts = []
    while True:
        # Each pass leaves at most two undecided documents of a block.
        blocks = F.ceil(F.col("rows") / BLOCK)
        schema = undecided.select("*", F.lit(True).alias("last")).schema
        settled = store(
            undecided.withColumn("last", F.col("rows") <= BLOCK)
            .groupBy("source", F.pmod(F.col("place"), blocks).alias("block"))
            .applyInPandas(_settle_block, schema),
            "mix-settled",
        )
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        parts.append(settled.where(~is_open))
        if largest <= BLOCK:
            break
        largest = 2 * math.ceil(largest / BLOCK)
        # The next pass deals the few that are left anew.
        undecided = settled.where(is_open).select(
            *[c for c in undecided.columns if c not in ("rows", "place")],
            F.xxhash64("place").alias("place"),
            (2 * F.ceil(F.col("rows") / BLOCK)).alias("rows"),
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.round("chance")).otherwise(0)
    return result.select(
        "key", "doc_id", "source", "size", "source_size", "target",
        copies.cast("long").alias("copies"),
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each as often as its copies say, in its own columns."""
    # Rows that repeat an id and a text share what the mix takes of them.
    taken = (
        mix_sources(docs)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
        .where("copies > 0")
    )
    keyed = docs.select(
        F.struct("*").alias("doc"), row_key(docs["doc_id"], docs["text"]).alias("doc_key")
    )
    # The text goes through one shuffle at any size: the merge join keeps memory bounded.
    joined = keyed.join(taken.hint("merge"), keyed["doc_key"] == taken["key"])
    nth = F.row_number().over(Window.partitionBy("doc_key").orderBy("doc_key"))
    share = F.floor(F.col("copies") / F.col("rows")) + (
        nth <= F.col("copies") % F.col("rows")
    ).cast("int")
    return joined.select("doc", share.alias("times")).where("times > 0").select(
        "doc", F.explode(F.sequence(F.lit(1).cast("long"), "times"))
    ).select("doc.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
