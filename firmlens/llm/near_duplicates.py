"""MinHash near-duplicate detection with odd sketches.

A document is the set of its word shingles. Documents with the same set form
a class, and each class takes part once. MinHash samples of a set serve two
purposes. Grouped into bands they find candidates: two sets that agree on a
whole band share a bucket. Folded into a bitmap that keeps only the parity of
each bit (an odd sketch) they tell how similar two members of a bucket are:
the number of bits in which two sketches differ estimates high similarities
closely, so few pairs need the exact comparison of full sets that follows.

Buckets larger than a chunk are dealt over chunks, and the member that shares
the most buckets joins each of them: the original of many edited copies is
such a member, and every copy meets it. Within a chunk a set first proposes
only its closest partners; that connects most groups with a number of pairs in
proportion to their members. A second pass makes the result whole: in buckets
whose members are still in different groups, it compares every pair across
groups that the first pass left out. There an odd sketch of the whole set helps:
two such sketches never differ in more bits than the sets differ in shingles,
so it rules out most pairs just below the similarity without losing a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.llm.components import connected_components
from firmlens.llm.corpus import documents, row_key, row_number_for, slices, store, text_of

SHINGLE = 5
SIMILARITY = 0.8  # shared shingles over all shingles of two sets

BANDS, ROWS = 32, 4  # two sets at 0.8 miss every band once in 20 million pairs
SKETCH_BITS = 512
# Sets at 0.8 differ in 46 bits on average with a deviation of 8; none in 100,000 exceeds this.
MAX_BITS = 84
WHOLE_BITS = 2048
CHUNK = 2048
PARTNERS = 4  # proposed by each set in the first pass

# Rows without an id get numbers above all real ids.
NO_ID = 1 << 62

_rng = np.random.default_rng(20_240_229)
_FACTORS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pd.Series, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct word shingles as 64-bit hashes.

    Words are compared without regard to the case of A-Z. A text shorter than a
    shingle is one shingle as a whole; one without words has none.
    """
    split = [t.encode("utf-8", "replace").lower().split() for t in texts]
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set().union(*split)} if split else {}
    sets = []
    for words in split:
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = len(h) - size + 1
        if n < 1:
            size_here, n = len(h), min(len(h), 1)
        else:
            size_here = size
        key = np.full(n, size_here, np.uint64)
        for i in range(size_here):
            key = _scramble(key + h[i : i + n])
        sets.append(np.unique(key))
    return sets


def _whole_sketch(hashes: np.ndarray) -> bytes:
    """Odd sketch of a whole set: the parity of the number of hashes that fall on each bit."""
    places = (hashes % np.uint64(WHOLE_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=WHOLE_BITS) & 1).astype(np.uint8)).tobytes()


def _signatures(sets: list[np.ndarray]) -> pd.DataFrame:
    """Size, digest, band keys and odd sketches of each set; empty sets have no band."""
    sizes = np.array([len(s) for s in sets], np.int64)
    out = pd.DataFrame({"n_shingles": sizes})
    out["digest"] = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
    out["bands"] = [np.zeros(0, np.int64)] * len(sets)
    out["sketch"] = None
    out["whole"] = [_whole_sketch(s) for s in sets]
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    items = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
    starts = np.r_[0, np.cumsum(sizes[full])[:-1]]
    samples = np.empty((len(full), BANDS * ROWS), np.uint32)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        samples[:, i] = np.minimum.reduceat(items * factor + offset, starts)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
    for i in range(ROWS):
        keys = _scramble(keys + samples[:, i::ROWS])
    place = _scramble(samples + (np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)))
    bits = (place % np.uint64(SKETCH_BITS)).astype(np.int64)
    bits += np.arange(len(full))[:, None] * SKETCH_BITS
    parity = np.bincount(bits.ravel(), minlength=len(full) * SKETCH_BITS) & 1
    sketches = np.packbits(parity.astype(np.uint8).reshape(len(full), -1), axis=1)
    bands = pd.Series(list(keys.view(np.int64)), index=full, dtype=object)
    out["bands"] = bands.reindex(out.index).where(sizes > 0, out["bands"])
    out["sketch"] = pd.Series([s.tobytes() for s in sketches], index=full, dtype=object)
    return out.astype({"sketch": object}).where(out.notna(), None)


def _close_pairs(node: np.ndarray, group: np.ndarray, sketch: np.ndarray) -> pd.DataFrame:
    """Pairs of one group whose sketches are close, at most PARTNERS proposed by each member."""
    found = []
    last = np.searchsorted(group, group, side="right")
    for gap in range(1, len(node)):
        left = np.flatnonzero(np.arange(len(node)) + gap < last)
        if not len(left):
            break
        differing = np.bitwise_count(sketch[left] ^ sketch[left + gap]).sum(axis=1)
        close = differing <= MAX_BITS
        found.append((left[close], left[close] + gap, differing[close]))
    if not found:
        return pd.DataFrame({"a": node[:0], "b": node[:0]})
    a, b, bits = (np.concatenate(x) for x in zip(*found))
    one, other = np.r_[a, b], np.r_[b, a]
    order = np.lexsort((other, np.r_[bits, bits], one))
    one, other = one[order], other[order]
    rank = np.arange(len(one)) - np.searchsorted(one, one)
    one, other = node[one[rank < PARTNERS]], node[other[rank < PARTNERS]]
    return pd.DataFrame({"a": np.minimum(one, other), "b": np.maximum(one, other)})


def _by_bucket(
    batches: Iterator[pd.DataFrame], pairs_of: Callable[[pd.DataFrame], pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Candidate pairs from rows sorted by bucket; a bucket may continue in the next batch."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        key = rows["band"].to_numpy(), rows["chunk"].to_numpy()
        cut = len(rows)
        while cut and key[0][cut - 1] == key[0][-1] and key[1][cut - 1] == key[1][-1]:
            cut -= 1
        rest = rows.iloc[cut:]
        if cut:
            yield pairs_of(rows.iloc[:cut])
    if rest is not None and len(rest):
        yield pairs_of(rest)


def _groups_and_sketches(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's bucket chunk, ascending, and the sketches as rows of 64-bit words."""
    band, chunk = rows["band"].to_numpy(), rows["chunk"].to_numpy()
    group = np.cumsum(np.r_[0, (band[1:] != band[:-1]) | (chunk[1:] != chunk[:-1])])
    words = SKETCH_BITS // 64
    return group, np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(-1, words)


def _closest_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    return _close_pairs(rows["node"].to_numpy(), *_groups_and_sketches(rows)).drop_duplicates()


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(band, node, n): the buckets of each set that hold others too, with their number of sets."""
    members = classes.select("node", F.explode("bands").alias("band"))
    # Stored first, which lets Spark split the sets of a very common band.
    sizes = store(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "near-sizes")
    return store(members.join(sizes, "band"), "near-buckets")


def candidate_pairs(classes: DataFrame, shared: DataFrame) -> DataFrame:
    """(a, b): each set's closest partners by sketch among those that share a bucket."""
    # Buckets beyond one chunk: dealt over chunks, each with the member that meets most others.
    large = shared.where(f"n > {CHUNK}")
    weight = shared.join(large.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.sum("n").alias("weight")
    )
    chunks = F.ceil(F.col("n") / CHUNK).cast("long")
    hubs = (
        large.join(weight, "node")
        .groupBy("band", "n")
        .agg(F.max_by("node", F.struct("weight", "node")).alias("node"))
        .select("node", "band", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"))
    )
    dealt = shared.select("node", "band", F.pmod(F.xxhash64("node", "band"), chunks).alias("chunk"))
    rows = (
        dealt.union(hubs)
        .distinct()
        .join(classes.select("node", "sketch"), "node")
        .repartition("band", "chunk")
        .sortWithinPartitions("band", "chunk")
    )
    return rows.mapInPandas(lambda b: _by_bucket(b, _closest_pairs), "a long, b long").distinct()


def _pairs_across(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Every close pair of a stray and a member of another component, chunk by chunk."""
    group, sketch = _groups_and_sketches(rows)
    node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
    size, stray = rows["n_shingles"].to_numpy(), rows["stray"].to_numpy(bool)
    whole = np.frombuffer(b"".join(rows["whole"]), np.uint64).reshape(-1, WHOLE_BITS // 64)
    edges = np.searchsorted(group, np.arange(group[-1] + 2))
    found = [np.zeros((2, 0), np.int64)]
    for start, stop in zip(edges, edges[1:]):
        strays = start + np.flatnonzero(stray[start:stop])
        members = start + np.flatnonzero(~stray[start:stop])
        for part in np.array_split(strays, len(strays) // 64 + 1):
            one = part[:, None]
            # Sets whose sizes differ by more cannot be similar enough.
            fits = (component[one] != component[members]) & (
                100 * np.minimum(size[one], size[members])
                >= percent * np.maximum(size[one], size[members])
            )
            i, j = np.nonzero(fits)
            i, j = part[i], members[j]
            close = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1) <= MAX_BITS
            i, j = i[close], j[close]
            # Similar sets differ in at most this share of their shingles, and in no more bits.
            differing = np.bitwise_count(whole[i] ^ whole[j]).sum(axis=1, dtype=np.int64)
            close = (100 + percent) * differing <= (100 - percent) * (size[i] + size[j])
            found.append(np.stack([node[i[close]], node[j[close]]]))
    a, b = np.concatenate(found, axis=1)
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()


def remaining_pairs(
    classes: DataFrame, shared: DataFrame, roots: DataFrame, tried: DataFrame, similarity: float
) -> DataFrame:
    """(a, b): all pairs not tried yet that share a bucket, have close sketches and could join two components.

    Nothing is left to do in a bucket that lies in one component, nor in one so
    small that its members have proposed each other. Elsewhere the strays, the
    members outside the bucket's largest component, meet all members. Strays and
    members are dealt over the rows and columns of a grid, so no task holds
    more than a chunk of each.
    """
    members = store(
        shared.where(f"n > {PARTNERS + 1}")
        .join(roots, "node", "left")
        .select("band", "node", "n", F.coalesce("root", "node").alias("component")),
        "near-members",
    )
    split = store(
        members.groupBy("band", "component")
        .agg(F.count("*").alias("m"))
        .groupBy("band")
        .agg(
            F.max_by("component", F.struct("m", "component")).alias("main"),
            (F.sum("m") - F.max("m")).alias("strays"),
        )
        .where("strays > 0"),
        "near-split",
    )
    open_ = members.join(split, "band")
    rows, columns = (F.ceil(F.col(n) / CHUNK).cast("long") for n in ("strays", "n"))
    place = F.xxhash64("node", "band")

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))

    kept = ["band", "node", "component"]
    strays = open_.where("component != main").select(
        *kept, F.lit(True).alias("stray"), columns.alias("w"), F.pmod(place, rows).alias("y"), every(columns).alias("x")
    )
    others = open_.select(
        *kept, F.lit(False).alias("stray"), columns.alias("w"), every(rows).alias("y"), F.pmod(place, columns).alias("x")
    )
    dealt = (
        strays.union(others)
        .select(*kept, "stray", (F.col("y") * F.col("w") + F.col("x")).alias("chunk"))
        .join(classes.select("node", "sketch", "whole", "n_shingles"), "node")
        .repartition("band", "chunk")
        .sortWithinPartitions("band", "chunk")
    )
    percent = round(100 * similarity)
    across = dealt.mapInPandas(
        lambda b: _by_bucket(b, lambda rows: _pairs_across(rows, percent)), "a long, b long"
    )
    return across.distinct().join(tried, ["a", "b"], "left_anti")


def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Number of hashes that two sorted sets share."""

    def shared(a: bytes, b: bytes) -> int:
        both = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
        both.sort()
        return int((both[1:] == both[:-1]).sum())

    return pd.Series([shared(a, b) for a, b in zip(left, right)], dtype="int64")


def linked_pairs(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity; ``texts`` is (node, text)."""

    def full_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sets = [s.tobytes() for part in slices(batch) for s in shingle_sets(part, size)]
            yield pd.Series(sets, dtype=object)

    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = texts.join(needed.hint("merge"), "node", "left_semi")
    sets = store(
        wanted.select("node", F.pandas_udf(full_sets, "binary")(text_of()).alias("set")),
        "near-sets",
    )
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b"
    )
    shared = F.pandas_udf(_overlap, "long")("x", "y")
    union = (F.length("x") + F.length("y")) / 8 - F.col("shared")
    return (
        both.withColumn("shared", shared)
        .where(100 * F.col("shared") >= round(100 * similarity) * union)
        .select("a", "b")
    )


def group_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY
) -> DataFrame:
    """(key, doc_id, n_shingles, component_id, kept) for every document row.

    Documents are linked when their shingle sets reach the similarity;
    ``component_id`` is the smallest doc_id reachable over links, and the
    document with that id is kept. Null and empty texts have no shingles and
    stand alone. Rows that repeat an id belong together. Rows without an id
    come after all others; a group of only such rows has the component null and
    keeps them. An empty table gives an empty result.
    """

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for_parts = [_signatures(shingle_sets(part, shingle)) for part in slices(batch)]
            yield pd.concat(for_parts or [_signatures([])], ignore_index=True)

    kind = "n_shingles long, digest binary, bands array<long>, sketch binary, whole binary"
    key = row_key(docs["doc_id"], docs["text"])
    node = F.coalesce(
        docs["doc_id"].cast("long"), F.lit(NO_ID) + row_number_for(key)
    )
    signed = store(
        docs.select(
            key.alias("key"),
            docs["doc_id"],
            node.alias("node"),
            F.pandas_udf(sign, kind)(text_of(docs["text"])).alias("s"),
        ).select("key", "doc_id", "node", "s.*"),
        "near-signatures",
    )
    classes = store(
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("node", "bands", "sketch", "whole", "n_shingles")).alias("c"))
        .select("digest", "c.*"),
        "near-classes",
    )
    shared = shared_buckets(classes)
    pairs = store(candidate_pairs(classes, shared), "near-candidates")
    texts = docs.select(node.alias("node"), docs["text"])
    roots = connected_components(linked_pairs(pairs, texts, shingle, similarity))
    rest = store(remaining_pairs(classes, shared, roots, pairs, similarity), "near-remaining")
    if not rest.isEmpty():
        joined = linked_pairs(rest, texts, shingle, similarity)
        roots = connected_components(roots.toDF("a", "b").union(joined))
    labels = classes.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("component")
    )
    component = F.coalesce("component", "node")
    return signed.join(labels, "digest", "left").select(
        "key",
        "doc_id",
        "n_shingles",
        F.when(component < NO_ID, component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component >= NO_ID).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near-duplicates, in its own columns; repeated rows go too."""
    kept = group_near_duplicates(docs).where("kept").select("key").distinct()
    keyed = docs.select(
        F.struct("*").alias("doc"), row_key(docs["doc_id"], docs["text"]).alias("key")
    )
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    # The text goes through one shuffle at any size: the merge join keeps memory bounded.
    return keyed.join(kept.hint("merge"), "key").withColumn("nth", nth).where("nth = 1").select(
        "doc.*"
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, compared by pairs of consecutive words."""
    grouped = group_near_duplicates(documents(spark, data_dir), shingle=2)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
