"""Vector codes against plain k-means in Python integers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import ODD, SF, SMALL
from firmlens.llm.vector_codes import vector_code_digest


def by_hand(rows):
    """(code, error, label error) per id and the digest of the codebooks, comparing every entry each round."""
    kept = {
        r["vec_id"]: ([math.floor(4096 * x) for x in r["embedding"]], r["label"])
        for r in rows
        if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    ids = sorted(kept)
    parts = np.array([kept[i][0] for i in ids]).reshape(len(ids), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        distances = ((parts[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        near = distances.argmin(axis=2)
        if turn < 6:
            for p in range(8):
                for e in range(books.shape[1]):
                    own = parts[near[:, p] == e, p]
                    if len(own):
                        books[p, e] = [int(t) // len(own) for t in own.sum(axis=0)]
    errors = distances.min(axis=2).sum(axis=1)
    label = defaultdict(int)
    for i, e in zip(ids, errors):
        label[kept[i][1]] += int(e)
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    return {
        i: ("".join(f"{int(x):02x}" for x in n), int(e), label[kept[i][1]], digest)
        for i, n, e in zip(ids, near, errors)
    }


@pytest.mark.parametrize("folder", [SMALL, SF, ODD])
def test_codes_match_plain_python(spark, folder):
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    got = {r[0]: tuple(r)[1:] for r in vector_code_digest(vectors).collect()}
    assert got == by_hand([r.asDict() for r in vectors.collect()])


def test_ties_copies_and_unusable_vectors(spark):
    # Made-up vectors on a coarse grid, so that many distances are equal.
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 16)], int(i % 3) or None) for i in range(400)]
    rows += [(400 + i, rows[0][1], 7) for i in range(200)]
    rows += [(900, None, 1), (901, [1.0] * 15 + [None], 1), (902, [float("nan")] * 16, 1), (903, [], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame(rows, schema).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in vector_code_digest(table).collect()}
    assert got == by_hand([dict(zip(("vec_id", "embedding", "label"), r)) for r in rows])
    few = spark.createDataFrame(rows[:3], schema)
    assert {r[0]: tuple(r)[1:] for r in vector_code_digest(few).collect()} == by_hand(
        [dict(zip(("vec_id", "embedding", "label"), r)) for r in rows[:3]]
    )
    assert vector_code_digest(spark.createDataFrame(rows[-4:], schema)).collect() == []
    assert vector_code_digest(spark.createDataFrame([], schema)).collect() == []
