"""Fuzzy passages shared between documents, by chaining seeds.

Seeds are hashes of eight consecutive words, thinned out so that any run of 23
common words still shares one. A seed found in several documents is linked to
its first occurrence, in order of doc_id, never to all the others. A passage may
consist of pieces that first occur in different documents; where the seeds of two
such pieces meet, the run of seeds is linked to its own first occurrence. The links
between two documents are chained: a chain is a series of seeds that ascends in
both, scored by its seeds less the gaps between them, and a Fenwick tree finds
the best predecessor of each seed. Chains are then aligned word by word, which
fills the gaps, extends the ends and measures how alike the passages are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.llm.corpus import documents, row_key, row_number_for, slices, store, text_of

SEED = 8
SPACING = 16  # of this many neighbouring seeds, the least is kept
GAP_COST = 0.1  # per word skipped in either document
MARGIN = 48  # words looked at beyond the ends of a chain
MIN_WORDS = 30
MIN_IDENTITY = 0.8
NO_ID = 1 << 62  # rows without an id get numbers above all real ids
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(texts: pd.Series) -> list[np.ndarray]:
    """Each text's words as hashes, without regard to the case of A-Z."""
    split = [t.encode("utf-8", "replace").lower().split() for t in texts]
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set().union(*split)} if split else {}
    return [np.fromiter(map(known.__getitem__, w), np.uint64, len(w)) for w in split]


def _seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the seeds kept from one text."""
    n = len(words) - SEED + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = np.zeros(n, np.uint64)
    for i in range(SEED):
        key = (key ^ (key >> np.uint64(29))) * _MIX + words[i : i + n]
    key = (key ^ (key >> np.uint64(32))) * _MIX
    windows = np.lib.stride_tricks.sliding_window_view(key, min(SPACING, n))
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    # A word repeated many times gives the same seed again and again; its first place will do.
    at = at[np.r_[True, key[at[1:]] != key[at[:-1]]]]
    return key[at].view(np.int64), at


def _find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for texts in slices(batch["text"]):
            found = [_seeds(words) for words in _hashes(texts)]
            yield pd.DataFrame(
                {
                    "node": np.repeat(batch.loc[texts.index, "node"], [len(at) for _, at in found]),
                    "seed": np.concatenate([key for key, _ in found]),
                    "at": np.concatenate([at for _, at in found]),
                }
            )


def chain_seeds(a: list[int], b: list[int]) -> list[list[int]]:
    """Chains of seeds ascending in both positions, best first; ``b`` is ascending.

    The score of a chain is the number of its seeds times SEED, less GAP_COST
    for each word skipped. The cost is linear in the positions, so the best
    predecessor is a prefix maximum over ``a``.
    """
    places = {p: i + 1 for i, p in enumerate(sorted(set(a)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(places) + 1)
    score, before = [0.0] * len(a), [-1] * len(a)
    i = 0
    while i < len(a):
        stop = i
        while stop < len(a) and b[stop] == b[i]:  # seeds at one position cannot follow each other
            stop += 1
        for j in range(i, stop):
            at, best = places[a[j]] - 1, (0.0, -1)
            while at:
                if tree[at][1] >= 0 and (best[1] < 0 or tree[at] > best):
                    best = tree[at]
                at &= at - 1
            gain = best[0] - GAP_COST * (a[j] + b[j]) if best[1] >= 0 else 0.0
            score[j], before[j] = SEED + max(gain, 0.0), best[1] if gain > 0 else -1
        for j in range(i, stop):
            at, own = places[a[j]], (score[j] + GAP_COST * (a[j] + b[j]), j)
            while at < len(tree):
                if tree[at][1] < 0 or own > tree[at]:
                    tree[at] = own
                at += at & -at
        i = stop
    used, chains = [False] * len(a), []
    for end in sorted(range(len(a)), key=lambda j: -score[j]):
        chain = []
        while end >= 0 and not used[end]:
            used[end] = True
            chain.append(end)
            end = before[end]
        if chain:
            chains.append(chain[::-1])
    return chains


def _chain_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chains from links sorted by document, partner and position; a pair may span batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (rows["node"] == rows["node"].iloc[-1]) & (rows["first"] == rows["first"].iloc[-1])
        rest = rows[last]
        yield _chains_of(rows[~last])
    if rest is not None:
        yield _chains_of(rest)


def _chains_of(rows: pd.DataFrame) -> pd.DataFrame:
    out = []
    node, first = rows["node"].to_numpy(), rows["first"].to_numpy()
    b, a = rows["at"].to_numpy(), rows["first_at"].to_numpy()
    edges = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (first[1:] != first[:-1])])
    for start, stop in zip(edges, [*edges[1:], len(rows)]) if len(rows) else ():
        one, other = a[start:stop], b[start:stop]
        for chain in chain_seeds(one.tolist(), other.tolist()):
            x, y = one[chain], other[chain]
            # Seeds on one diagonal align without a gap; only its first and last are needed.
            turn = np.flatnonzero(np.diff(x - y))
            ends = np.unique(np.r_[0, turn, turn + 1, len(x) - 1])
            out.append((node[start], first[start], y[ends], x[ends]))
    return pd.DataFrame(out, columns=["node", "first", "at", "first_at"])


def align(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[int, ...]:
    """Align words ``x`` and ``y`` along a chain of positions.

    Returns the start and end in ``x``, those in ``y``, and the matching words.
    Between two diagonals the words follow the first and then, from the best
    point on, the second.
    """

    def extend(u: np.ndarray, v: np.ndarray) -> tuple[int, int]:
        n = min(len(u), len(v))
        same = u[:n] == v[:n]
        gain = np.cumsum(np.where(same, 1, -2))
        if not n or gain.max() <= 0:
            return 0, 0
        best = int(gain.argmax()) + 1
        return best, int(same[:best].sum())

    left, matched = extend(x[: a[0]][::-1], y[: b[0]][::-1])
    for i in range(len(a) - 1):
        p, q = int(a[i + 1] - a[i]), int(b[i + 1] - b[i])
        n = min(p, q)
        u, v = x[a[i] : a[i + 1]], y[b[i] : b[i + 1]]
        ahead = np.r_[0, np.cumsum(u[:n] == v[:n])]
        behind = np.r_[np.cumsum((u[p - n :] == v[q - n :])[::-1])[::-1], 0]
        matched += int((ahead + behind).max())
    right, more = extend(x[a[-1] :], y[b[-1] :])
    return int(a[0]) - left, int(a[-1]) + right, int(b[0]) - left, int(b[-1]) + right, matched + more


def _fragments(docs: DataFrame, node: Column, ranges: DataFrame) -> DataFrame:
    """(node, start, stop, words): the word hashes of the requested ranges of each document."""

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, wanted in batches:
            words = [w for part in slices(texts) for w in _hashes(part)]
            yield pd.Series(
                [[w[r["start"] : r["stop"]].tobytes() for r in rs] for w, rs in zip(words, wanted)],
                dtype=object,
            )

    requests = ranges.distinct().groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges")
    )
    # The text goes through one shuffle at any size: the merge join keeps memory bounded.
    joined = docs.select(node.alias("node"), text_of(docs["text"]).alias("text")).join(
        requests.hint("merge"), "node"
    )
    words = F.pandas_udf(cut, "array<binary>")("text", "ranges")
    parts = joined.select("node", "ranges", words.alias("words"))
    return store(
        parts.select("node", F.inline(F.arrays_zip("ranges", "words")))
        .select("node", "ranges.*", "words")
        .dropDuplicates(["node", "start", "stop"]),
        "passage-words",
    )


def _first_links(seeds: DataFrame) -> DataFrame:
    """(seed, node, at, first, first_at): each seed's place beside that in the first document with it."""
    # Stored first, which lets Spark split the places of a very common seed.
    repeated = store(
        seeds.groupBy("seed")
        .agg(F.min(F.struct("node", "at")).alias("f"), F.max("node").alias("last"))
        .where("f.node != last")
        .select("seed", F.col("f.node").alias("first"), F.col("f.at").alias("first_at")),
        "passage-firsts",
    )
    return seeds.join(repeated, "seed").where("node != first").select(
        "seed", "node", "at", "first", "first_at"
    )


def _seams(links: DataFrame) -> DataFrame:
    """(seed, node, at): runs of two and three linked seeds that do not follow one earlier document."""
    in_order = Window.partitionBy("node").orderBy("at", "seed")
    link = F.struct("seed", "at", "first", (F.col("at") - F.col("first_at")).alias("shift"))
    runs = links.select(
        "node", link.alias("a"), F.lead(link, 1).over(in_order).alias("b"),
        F.lead(link, 2).over(in_order).alias("c"),
    )

    def near(x: str, y: str) -> Column:
        # Neighbours among the kept seeds of a text are never further apart.
        return F.col(f"{y}.at") - F.col(f"{x}.at") <= SPACING

    def turns(x: str, y: str) -> Column:
        return (F.col(f"{x}.first") != F.col(f"{y}.first")) | (
            F.col(f"{x}.shift") != F.col(f"{y}.shift")
        )

    two = F.when(near("a", "b") & turns("a", "b"), F.xxhash64("a.seed", "b.seed"))
    three = F.when(
        near("a", "b") & near("b", "c") & (turns("a", "b") | turns("b", "c")),
        F.xxhash64("a.seed", "b.seed", "c.seed"),
    )
    return runs.select(
        F.explode(F.array_compact(F.array(two, three))).alias("seed"), "node", F.col("a.at").alias("at")
    )


ALIGNED = "start long, stop long, other_start long, other_stop long, matched long"


def _align_rows(
    x: pd.Series, y: pd.Series, a: pd.Series, b: pd.Series, x_start: pd.Series, y_start: pd.Series
) -> pd.DataFrame:
    rows = []
    for u, v, p, q, s, t in zip(x, y, a, b, x_start, y_start):
        u, v = np.frombuffer(u, np.uint64), np.frombuffer(v, np.uint64)
        x0, x1, y0, y1, matched = align(u, v, np.asarray(p) - s, np.asarray(q) - t)
        rows.append((y0 + t, y1 + t, x0 + s, x1 + s, matched))
    names = ["start", "stop", "other_start", "other_stop", "matched"]
    return pd.DataFrame(rows, columns=names).astype("int64")


def shared_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Passages that a document shares with an earlier one.

    (doc_id, start, stop, other_id, other_start, other_stop, matched, identity):
    word positions, ends exclusive, and the share of words that agree. A
    passage in many documents is reported once for each of them, beside the
    first. Null and short texts share nothing; rows repeating an id count as
    one document; rows without an id come last and are reported with a null;
    an empty table gives an empty result. A run of one repeated word is compared
    only with the first document that has such a run.
    """
    key = row_key(docs["doc_id"], docs["text"])
    node = F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID) + row_number_for(key))
    seeds = store(
        docs.select(node.alias("node"), text_of(docs["text"]).alias("text")).mapInPandas(
            _find_seeds, "node long, seed long, at int"
        ),
        "passage-seeds",
    )
    single = store(_first_links(seeds), "passage-links")
    links = (
        single.drop("seed")
        .union(_first_links(store(_seams(single), "passage-seams")).drop("seed"))
        .repartition("node")
        .dropDuplicates()
        .sortWithinPartitions("node", "first", "at", "first_at")
    )
    chains = links.mapInPandas(
        _chain_pairs, "node long, first long, at array<int>, first_at array<int>"
    )

    def bound(positions: str, last: bool) -> Column:
        # Rounded, so that documents with the same passage ask for the same words.
        if last:
            return F.ceil((F.element_at(positions, -1) + SEED + MARGIN) / MARGIN) * MARGIN
        return F.greatest(F.floor((F.col(positions)[0] - MARGIN) / MARGIN) * MARGIN, F.lit(0))

    chains = store(
        chains.select(
            "*",
            bound("at", False).cast("int").alias("start"),
            bound("at", True).cast("int").alias("stop"),
            bound("first_at", False).cast("int").alias("first_start"),
            bound("first_at", True).cast("int").alias("first_stop"),
        ),
        "passage-chains",
    )
    ranges = chains.select("node", "start", "stop").union(
        chains.select("first", "first_start", "first_stop")
    )
    words = _fragments(docs, node, ranges)
    firsts = words.select(
        F.col("node").alias("first"),
        F.col("start").alias("first_start"),
        F.col("stop").alias("first_stop"),
        F.col("words").alias("first_words"),
    )
    both = chains.join(words, ["node", "start", "stop"]).join(
        firsts, ["first", "first_start", "first_stop"]
    )
    aligned = F.pandas_udf(_align_rows, ALIGNED)(
        "first_words", "words", "first_at", "at", "first_start", "start"
    )
    length = F.greatest(F.col("stop") - F.col("start"), F.col("other_stop") - F.col("other_start"))

    def real(column: str) -> Column:
        return F.when(F.col(column) < NO_ID, F.col(column))

    return (
        both.select("node", "first", aligned.alias("p"))
        .select("node", "first", "p.*")
        .withColumn("identity", F.col("matched") / length)
        .where((length >= min_words) & (F.col("identity") >= min_identity))
        .select(
            real("node").alias("doc_id"), "start", "stop",
            real("first").alias("other_id"), "other_start", "other_stop", "matched", "identity",
        )
    )


def run_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares, perhaps with small changes, with an earlier one."""
    return shared_passages(documents(spark, data_dir))
