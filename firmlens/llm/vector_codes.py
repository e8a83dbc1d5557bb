"""Vectors compressed to short codes by product quantisation, in exact integer arithmetic.

Vectors are cut into parts, and each part position has a codebook of a few
entries. Rounds assign every part to its nearest entry and move the entries to
the floored means of their parts. The result does not depend on how the rows
are dealt over tasks.

Most parts keep their entry from round to round, and bounds tell so without
comparing them anew. Each part remembers its closest entries, each with a lower
bound on its distance, and one outer bound for all other entries. As entries
move, the bounds fall by as much as they moved. Only where the entry at hand is
not certainly nearest are distances computed: to the remembered entries if the
outer bound rules out the rest, to all otherwise. How many entries are
remembered follows from how many the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.corpus import store
from firmlens.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096  # components become whole numbers of this fraction
LARGEST = 32768  # components below this keep squared distances within 64 bits
SLACK = 1e-6  # bounds closer than this are settled with integers


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite, and of a size that fits."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))


def to_parts(vectors: pd.Series) -> np.ndarray:
    """(vector, part position, component) as whole numbers; the last part is filled up with zeros."""
    whole = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE).astype(np.int64)
    width = -(-whole.shape[1] // PARTS)
    return np.pad(whole, ((0, 0), (0, PARTS * width - whole.shape[1]))).reshape(-1, PARTS, width)


def bounds_type(listed: int) -> np.dtype:
    """What is remembered of a part: its closest entries, bounds for all but the first, the outer bound."""
    return np.dtype(
        [("near", "u1", (listed,)), ("low", "f4", (listed - 1,)), ("outer", "f4"), ("needed", "u1")]
    )


def _pack(near: np.ndarray, low: np.ndarray, outer: np.ndarray, needed: np.ndarray, listed: int) -> np.ndarray:
    """Keep the ``listed`` closest entries; the bounds of others join the outer one."""
    packed = np.zeros(len(near), bounds_type(listed))
    packed["near"] = near[:, :listed]
    rest = low[:, listed - 1 :].min(axis=1, initial=np.inf)
    # Rounded down, so that they stay lower bounds.
    packed["low"] = np.nextafter(low[:, : listed - 1].astype("f4"), np.float32(-np.inf))
    packed["outer"] = np.nextafter(np.minimum(outer, rest).astype("f4"), np.float32(-np.inf))
    packed["needed"] = needed
    return packed


def _ranked(parts: np.ndarray, near: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries ``near`` of each part by distance, then number, with their distances."""
    squared = ((parts[:, None, :] - codebook[near]) ** 2).sum(axis=2)
    order = np.lexsort((near, squared), axis=1)
    return np.take_along_axis(near, order, 1), np.sqrt(np.take_along_axis(squared, order, 1))


def assign_anew(parts: np.ndarray, codebook: np.ndarray, listed: int) -> np.ndarray:
    """Compare parts with every entry."""
    every = np.broadcast_to(np.arange(len(codebook)), (len(parts), len(codebook)))
    near, distance = _ranked(parts, every, codebook)
    return _pack(near, distance[:, 1:], np.full(len(parts), np.inf), np.full(len(parts), listed), listed)


def assign_again(
    parts: np.ndarray, before: np.ndarray, codebook: np.ndarray, moved: np.ndarray, listed: int
) -> np.ndarray:
    """The new bounds of parts whose entries have moved by at most ``moved``."""
    near = before["near"].astype(np.int64)
    low = before["low"] - moved[near[:, 1:]]
    outer = before["outer"] - moved.max()
    order = np.argsort(low, axis=1, kind="stable")
    low = np.take_along_axis(low, order, 1)
    near[:, 1:] = np.take_along_axis(near[:, 1:], order, 1)
    own = np.sqrt(((parts - codebook[near[:, 0]]) ** 2).sum(axis=1))
    rivals = (low <= own[:, None] + SLACK).sum(axis=1)
    beyond = outer <= own + SLACK
    contested = np.flatnonzero((rivals > 0) & ~beyond)
    near[contested], distance = _ranked(parts[contested], near[contested], codebook)
    low[contested] = distance[:, 1:]
    packed = _pack(near, low, outer, 1 + rivals, listed)
    packed[beyond] = assign_anew(parts[beyond], codebook, listed)
    return packed


def _bounds_udf(codebooks: np.ndarray, moved: np.ndarray | None, before: int, listed: int):
    """A function of vectors, and of their bounds if they have any, to new bounds."""

    def update(parts: np.ndarray, old: np.ndarray | None) -> list[bytes]:
        new = np.empty(parts.shape[:2], bounds_type(listed))
        for p in range(PARTS):
            if old is None:
                new[:, p] = assign_anew(parts[:, p], codebooks[p], listed)
            else:
                new[:, p] = assign_again(parts[:, p], old[:, p], codebooks[p], moved[p], listed)
        return [row.tobytes() for row in new]

    def first(vectors: pd.Series) -> pd.Series:
        return pd.Series(update(to_parts(vectors), None) if len(vectors) else [], dtype=object)

    def later(vectors: pd.Series, bounds: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        old = np.frombuffer(b"".join(bounds), bounds_type(before)).reshape(-1, PARTS)
        return pd.Series(update(to_parts(vectors), old), dtype=object)

    return F.pandas_udf(first if moved is None else later, "binary")


def _entry_totals(assigned: DataFrame, entries: int, width: int, listed: int) -> pd.DataFrame:
    """Per part position, entry and component: count and sum; ``needed`` is the most entries any part used.

    Tasks add up their own rows, so what is shuffled and sent to the driver is
    the size of the codebooks.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((PARTS, entries, width), np.int64)
        counts = np.zeros((PARTS, entries), np.int64)
        needed = 0
        for batch in batches:
            if not len(batch):
                continue
            parts = to_parts(batch["vector"])
            bounds = np.frombuffer(b"".join(batch["bounds"]), bounds_type(listed)).reshape(-1, PARTS)
            needed = max(needed, int(bounds["needed"].max()))
            for p in range(PARTS):
                own = bounds["near"][:, p, 0]
                order = np.argsort(own, kind="stable")
                names, starts = np.unique(own[order], return_index=True)
                totals[p, names] += np.add.reduceat(parts[order, p], starts)
                counts[p] += np.bincount(own, minlength=entries)
        place = np.indices(totals.shape).reshape(3, -1)
        yield pd.DataFrame(
            {
                "part": place[0],
                "entry": place[1],
                "component": place[2],
                "n": np.repeat(counts.ravel(), width),
                "total": totals.ravel(),
                "needed": needed,
            }
        )

    found = assigned.select("vector", "bounds").mapInPandas(
        add, "part int, entry int, component int, n long, total long, needed int"
    )
    return (
        found.groupBy("part", "entry", "component")
        .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.max("needed").alias("needed"))
        .toPandas()
    )


def encode_vectors(table: DataFrame, vector: str, order: str) -> tuple[DataFrame, np.ndarray]:
    """Codes for every usable vector, and the codebooks (part position, entry, component).

    Returns (doc, code, error): the caller's columns, each part's entry as two
    hexadecimal digits, and the squared distance to what the code stands for.
    The codebooks start from the first vectors by ``order``. Vectors that are
    null or empty, or hold a null, a non-finite number or one of 32768 or more,
    are left out, and so are those of another length than the first. Of equal
    distances the lower entry counts; repeated rows count as often as they
    occur; a table without usable vectors gives an empty result and codebooks.
    """
    rows = table.select(F.struct(*table.columns).alias("doc"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    start = rows.orderBy(F.col(f"doc.{order}").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()
    size = len(start[0].vector) if start else 0
    seeds = pd.Series([np.array(r.vector) for r in start if len(r.vector) == size], dtype=object)
    if not len(seeds):
        return rows.where("false").select("doc", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    rows = rows.where(F.size("vector") == size)
    codebooks = to_parts(seeds).transpose(1, 0, 2)
    entries, width = codebooks.shape[1:]
    listed = max(1, min(ENTRIES // 4, entries))
    assigned = rows.withColumn("bounds", _bounds_udf(codebooks, None, 0, listed)("vector"))
    done = None
    for _ in range(ROUNDS):
        # Kept on the executors' disks; a lost part is computed again from the table.
        assigned = assigned.persist(StorageLevel.DISK_ONLY)
        sums = _entry_totals(assigned, entries, width, listed)
        changed = codebooks.copy()
        for r in sums[sums["n"] > 0].itertuples():
            changed[r.part, r.entry, r.component] = int(r.total) // int(r.n)
        moved = np.sqrt(((changed - codebooks) ** 2).sum(axis=2)) + SLACK
        codebooks, before = changed, listed
        listed = max(min(2, entries), min(listed, int(sums["needed"].max())))
        update = _bounds_udf(codebooks, moved, before, listed)
        if done is not None:
            done.unpersist()
        done, assigned = assigned, assigned.withColumn("bounds", update("vector", "bounds"))

    def finish(vectors: pd.Series, bounds: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "error": []})
        parts = to_parts(vectors)
        near = np.frombuffer(b"".join(bounds), bounds_type(listed)).reshape(-1, PARTS)["near"][:, :, 0]
        error = ((parts - codebooks[np.arange(PARTS), near]) ** 2).sum(axis=(1, 2))
        return pd.DataFrame({"code": [row.tobytes().hex() for row in near], "error": error})

    found = F.pandas_udf(finish, "code string, error long")("vector", "bounds")
    coded = store(assigned.select("doc", found.alias("found")).select("doc", "found.*"), "vector-codes")
    done.unpersist()
    return coded, codebooks


def vector_code_digest(vectors: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable vector.

    ``label_error`` adds up the errors of all vectors with the same label, those
    without one together.
    """
    coded, codebooks = encode_vectors(vectors, "embedding", "vec_id")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = coded.select("doc.vec_id", "code", "error", F.col("doc.label").alias("label"))
    # Stored first, which lets Spark split the rows of a very common label.
    labels = store(rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` of a data folder."""
    return vector_code_digest(read_table(spark, data_dir, "embeddings"))
