"""Periodic runs of words, found with a recompressed grammar.

A run repeats its first words over and over. Recompression shrinks a sequence
of words by turns: equal neighbours become one block symbol with its length,
then certain pairs of neighbours become one symbol. Equal stretches are parsed
alike but for their edges, so comparing two places climbs from words to ever
longer symbols and back down, a few steps a level. That answers how far two
places agree without a suffix array.

A run of period p agrees with itself p words on over a stretch longer than the
step of a grid for p, so a grid point lies inside. The grids of all periods
together are little more than the text, and each of their matches is extended
both ways exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.corpus import slices, text_of

LEAST_WORDS, LEAST_REPEATS = 24, 3
FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"


class Level(NamedTuple):
    """One round of the grammar: its symbols and how they combine into those of the next."""

    symbols: np.ndarray
    into: np.ndarray  # the next level's symbol that each symbol goes into
    first: np.ndarray  # where each of the next level's symbols starts; the length comes last
    blocks: bool  # equal neighbours combine, otherwise pairs


def _combine(symbols: np.ndarray, starts: np.ndarray, keys: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    into = np.zeros(len(symbols), np.int64)
    into[starts[1:]] = 1
    level = Level(symbols, np.cumsum(into), np.append(starts, len(symbols)), blocks)
    return level, np.unique(keys, return_inverse=True)[1]


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar, up to the first at which no symbol occurs twice."""
    symbols = np.unique(symbols, return_inverse=True)[1]
    rng = np.random.default_rng(0)
    levels = []
    while symbols.max() + 1 < len(symbols):
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        lengths = np.diff(starts, append=len(symbols))
        level, symbols = _combine(symbols, starts, symbols[starts] * (len(symbols) + 1) + lengths, True)
        levels.append(level)
        # Each symbol may stand on the left of a pair or on its right, never on both sides.
        right = rng.random(symbols.max() + 1) < 0.5
        second = np.append(False, ~right[symbols[:-1]] & right[symbols[1:]])
        starts = np.flatnonzero(~second)
        follower = np.where(np.append(second[1:], False), np.append(symbols[1:], 0) + 1, 0)
        level, symbols = _combine(
            symbols, starts, symbols[starts] * (len(symbols) + 1) + follower[starts], False
        )
        levels.append(level)
    # Nothing repeats here, so two places always differ.
    return [*levels, Level(symbols, symbols, symbols, False)]


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from the end."""
    return [
        Level(x.symbols[::-1], x.into[-1] - x.into[::-1], len(x.symbols) - x.first[::-1], x.blocks)
        for x in levels[:-1]
    ] + [levels[-1]._replace(symbols=levels[-1].symbols[::-1])]


def _agreeing(level: Level, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols places i and j share before either one's symbol of the next level ends."""
    same = level.symbols[i] == level.symbols[j]
    if not level.blocks:
        return same.astype(np.int64)
    rest = np.minimum(level.first[level.into[i] + 1] - i, level.first[level.into[j] + 1] - j)
    return np.where(same, rest, 0)


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words agree from places ``i`` and ``j`` on; i is never j.

    The last word of the text must occur nowhere else.
    """
    at_i, at_j = i.copy(), j.copy()
    height = np.zeros(len(i), np.int64)
    climbing = np.arange(len(i))
    for k, level in enumerate(levels[:-1]):
        a, b = at_i[climbing], at_j[climbing]
        inside = (level.first[level.into[a]] != a) | (level.first[level.into[b]] != b)
        step = np.where(inside, _agreeing(level, a, b), 0)
        a, b = a + step, b + step
        at_i[climbing], at_j[climbing] = a, b
        # Places that still agree, or that just left their symbols together, go on a level higher.
        aligned = (level.first[level.into[a]] == a) & (level.first[level.into[b]] == b)
        up = aligned & (level.symbols[a] == level.symbols[b])
        climbing = climbing[up]
        at_i[climbing], at_j[climbing] = level.into[a[up]], level.into[b[up]]
        height[climbing] = k + 1
    for k in range(len(levels) - 2, -1, -1):
        level = levels[k]
        down = np.flatnonzero(height > k)
        a, b = level.first[at_i[down]], level.first[at_j[down]]
        step = _agreeing(level, a, b)
        at_i[down], at_j[down] = a + step, b + step
    return at_i - i


def _grid(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the grid points of all texts, which lie one after the other."""
    periods = lengths // LEAST_REPEATS
    text = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # What agrees one period on is at least this long.
    step = np.maximum(LEAST_WORDS, LEAST_REPEATS * period) - period
    points = np.where(lengths[text] >= LEAST_WORDS, (lengths[text] - period - 1) // step + 1, 0)
    nth = np.arange(points.sum()) - np.repeat(np.cumsum(points) - points, points)
    start = (np.cumsum(lengths) - lengths)[text]
    return np.repeat(start, points) + nth * np.repeat(step, points), np.repeat(period, points)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
    """(start, length, period) of every run, by start and period.

    ``words`` holds the word numbers of texts with the given ``lengths``, one
    after the other; starts count from the first text's first word. A run has at
    least 24 words and three repeats, its period is the smallest, and no word
    next to it continues it.
    """
    # The same word in two texts gets two numbers, so nothing agrees across texts.
    owner = np.repeat(np.arange(len(lengths)), lengths)
    own = owner * (words.max(initial=0) + 1) + words + 1
    symbols = np.concatenate([[0], own, [own.max(initial=0) + 1]])
    at, period = _grid(lengths)
    at += 1  # the mark before the first text
    same = symbols[at] == symbols[at + period]
    at, period = at[same], period[same]
    if not len(at):
        return pd.DataFrame({"start": at, "length": at, "period": at})
    levels = recompress(symbols)
    after = common_extension(levels, at, at + period)
    last = len(symbols) - 1
    before = common_extension(mirrored(levels), last - (at + period - 1), last - (at - 1))
    runs = pd.DataFrame(
        {"start": at - 1 - before, "length": before + after + period, "period": period}
    )
    long_enough = runs["length"] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * runs["period"])
    # A run is also found at multiples of its period.
    runs = runs[long_enough].sort_values(["start", "length", "period"])
    return runs.drop_duplicates(["start", "length"]).sort_values(["start", "period"])


def _search(texts: pd.Series) -> pd.DataFrame:
    split = [t.encode("utf-8").split() for t in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    words = np.empty(lengths.sum(), object)
    ends = np.cumsum(lengths)
    for own, end in zip(split, ends):
        words[end - len(own) : end] = own
    runs = find_runs(pd.factorize(words)[0], lengths)
    # Each run drops its words after the first period.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs["start"] + runs["period"], 1)
    np.add.at(change, runs["start"] + runs["length"], -1)
    kept = np.cumsum(change[:-1]) == 0
    found: list[list[dict]] = [[] for _ in split]
    owner = np.searchsorted(ends, runs["start"], side="right")
    for text, start, length, period in zip(owner, *runs.to_numpy().T):
        begin = ends[text] - lengths[text]
        found[text].append({"start": start - begin, "length": length, "period": period})
    return pd.DataFrame(
        {
            "runs": pd.Series(found, texts.index, dtype=object),
            "text": [
                b" ".join(words[e - n : e][kept[e - n : e]]).decode("utf-8") for e, n in zip(ends, lengths)
            ],
        }
    )


def _search_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [_search(texts) for texts in slices(batch)]
        yield pd.concat(parts) if parts else pd.DataFrame({"runs": [], "text": []})


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """(doc, runs, text) for every row: the caller's columns, its periodic runs and what is left.

    ``runs`` lists (start, length, period) in words, by start and period.
    ``text`` holds the words outside the repeats, separated by single spaces;
    each run keeps its first period. Null and empty texts have no runs and leave
    an empty text; repeated rows are treated alike; an empty table gives an
    empty result.
    """
    found = F.pandas_udf(_search_batches, FOUND)(text_of(docs["text"]))
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).select(
        "doc", "found.runs", "found.text"
    )


def run_digest(docs: DataFrame) -> DataFrame:
    """Each document's most repetitive run, with digests of all its runs and of what is left.

    (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256). The run with the greatest length for its period counts,
    then the first one, then the one with the smallest period; without runs its
    columns are null. ``exponent_milli`` is a thousand times length by period.
    """
    found = collapse_repetitions(docs)

    def worse(a, b):
        """Compares length by period exactly, through the products across."""
        x, y = a["length"] * b["period"], b["length"] * a["period"]
        return (x < y) | ((x == y) & (F.struct(a["start"], a["period"]) > F.struct(b["start"], b["period"])))

    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda a, b: F.when(worse(a, b), b).otherwise(a),
    )
    lines = F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    )
    return found.select("doc.doc_id", "runs", "text", best.alias("best"), lines.alias("lines")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
