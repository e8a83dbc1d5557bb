"""Exact dedup with counting quotient filters.

Each text has a 64-bit fingerprint. A counting quotient filter stores
fingerprints compactly: the leading bits (the quotient) name a slot, which
keeps only the remaining bits, sorted, each with a count. Every partition
builds its own filter; filters merge without loss by merging the sorted
remainders of each slot and adding their counts. Only slots in use are stored,
so a filter's size follows the fingerprints it holds, not those of the corpus.
Fingerprints with a count above one may be copies, and only their texts are
compared, byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.corpus import ascii_lower, documents, store, text_of

SLOT_BITS = 17
PER_SLOT = 8  # expected fingerprints of a slot, which sets the number of segments
FILTER = "segment long, slots binary, runs binary, remainders binary, counts binary"


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, segment_bits: int) -> pd.DataFrame:
    """Sorted distinct fingerprints and their counts as one row per filter segment.

    A segment covers the fingerprints that share their first bits. ``slots``
    holds those of its slots that are in use, ``runs`` their numbers of remainders.
    """
    rest = 64 - segment_bits
    shift = np.uint64(rest - SLOT_BITS)
    segment = fingerprints >> np.uint64(rest) if segment_bits else np.zeros_like(fingerprints)
    names, starts = np.unique(segment, return_index=True)
    rows = []
    for name, start, stop in zip(names, starts, [*starts[1:], len(fingerprints)]):
        own = fingerprints[start:stop]
        slots, runs = np.unique((own >> shift) & np.uint64((1 << SLOT_BITS) - 1), return_counts=True)
        remainders = own & np.uint64((1 << int(shift)) - 1)
        rows.append(
            (
                int(name),
                slots.astype(np.uint32).tobytes(),
                runs.astype(np.uint32).tobytes(),
                remainders.tobytes(),
                counts[start:stop].tobytes(),
            )
        )
    return pd.DataFrame(rows, columns=["segment", "slots", "runs", "remainders", "counts"])


def read_filter(row, segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that a filter segment holds."""
    shift = 64 - segment_bits - SLOT_BITS
    used = np.frombuffer(row.slots, np.uint32).astype(np.uint64)
    slots = np.repeat(used, np.frombuffer(row.runs, np.uint32))
    first = np.uint64((int(row.segment) << SLOT_BITS) << shift)
    keys = first | slots << np.uint64(shift) | np.frombuffer(row.remainders, np.uint64)
    return keys, np.frombuffer(row.counts, np.int64)


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal fingerprints as one, with their counts added, in ascending order."""
    order = np.argsort(keys, kind="stable")  # merges runs that are already sorted
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else []
    return (keys[starts], np.add.reduceat(counts, starts)) if len(keys) else (keys, counts)


def segment_bits(rows: float) -> int:
    """First bits that name a filter's segments, for a corpus of so many rows."""
    return max(0, math.ceil(math.log2(max(rows, 1) / (PER_SLOT << SLOT_BITS))))


def repeated_fingerprints(hashed: DataFrame) -> DataFrame:
    """(fingerprint): those that occur more than once in ``hashed``, through merged filters."""
    bits = segment_bits(hashed.count())

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            keys, counts = merge_counts(
                np.concatenate([keys, own]), np.concatenate([counts, np.ones(len(own), np.int64)])
            )
        yield build_filter(keys, counts, bits)

    def merge(segment: pd.DataFrame) -> pd.DataFrame:
        parts = [read_filter(row, bits) for row in segment.itertuples(index=False)]
        keys, counts = merge_counts(*(np.concatenate(x) for x in zip(*parts)))
        return build_filter(keys, counts, bits)

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys, counts = read_filter(row, bits)
                yield pd.DataFrame({"fingerprint": keys[counts > 1].view(np.int64)})

    filters = hashed.select("fingerprint").mapInPandas(build, FILTER)
    merged = filters.groupBy("segment").applyInPandas(merge, FILTER)
    return merged.mapInPandas(repeated, "fingerprint long")


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document row.

    Texts are equal when they match after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest doc_id stays; rows repeating
    that id stay with it. Rows without an id go if their text has a row with
    one, and stay otherwise. An empty table gives an empty result.
    """
    text = ascii_lower(text_of(docs["text"]))
    hashed = store(
        docs.select(
            docs["doc_id"], F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("sha")
        ),
        "exact-hashes",
    )
    repeated = store(repeated_fingerprints(hashed), "exact-repeated")
    # The text goes through one shuffle at any size: the merge join keeps memory bounded.
    suspects = store(
        docs.select(docs["doc_id"], F.xxhash64(text).alias("fingerprint"), text.alias("text")).join(
            repeated.hint("merge"), "fingerprint", "left_semi"
        ),
        "exact-suspects",
    )
    # Copies find their group by its digest, without their texts. The groups are stored first,
    # which lets Spark split the copies of a very common text.
    groups = store(
        suspects.groupBy("fingerprint", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("sha"), "keep_id", "group_size"),
        "exact-groups",
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return hashed.join(groups, "sha", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    return group_exact_duplicates(documents(spark, data_dir))
