"""Language-model scores from a probabilistic suffix tree.

The model spells texts: it predicts each byte from the bytes before it, where a
text is its words in turn and then an end mark. Contexts have variable length.
A longer context is kept only if what follows it diverges from what follows its
suffix; each prediction uses the longest kept suffix of what has been read. Its
distribution is smoothed with that of the next shorter one, down to the uniform
distribution.

The tree grows with the corpus and is never in one place. Documents are cut into
blocks, and a block lists its distinct words and grams (a byte with the bytes
before it). These lists are dealt by key over buckets, where the counts of all
blocks meet. The tree is built from the counted grams in parts that share their
last bytes, and every bucket sends each block the values it listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.corpus import documents, slices, store, text_of

DEPTH = 5  # longest context, in bytes; contexts and the byte after them fit in one integer
MIN_COUNT = 2  # how often a byte must follow a context to have a chance of its own there
MIN_GAIN = 4.0  # bits by which a context must improve on its suffix over the corpus
FOLDS, HELD_OUT = 5, 1
BLOCK = 16_000_000  # characters whose words and grams are listed together
CHUNK = 1_000_000  # characters that are spelled out at once
BUCKET = 16_000_000  # bytes of keys; buckets grow in number with the corpus, not in size
GRAMS_A_PART = 500_000
MIX = 0x9E3779B97F4A7C15  # odd, so multiplying by it spreads grams over buckets and can be undone
UNMIX = pow(MIX, -1, 1 << 64)


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def spell(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of "word word ... word\\n" for each text, and how many each text has.

    A gram holds the byte and the DEPTH bytes before it, which fill an integer
    from the right. A space and then zeros come before a text.
    """
    lines = [b"\0" * DEPTH + b" " + b" ".join(words) + b"\n" for words in texts]
    one = np.frombuffer(b"".join(lines), np.uint8).astype(np.uint64)
    two, six = one.copy(), np.zeros_like(one)
    two[1:] |= one[:-1] << np.uint64(8)
    six |= two
    six[2:] |= two[:-2] << np.uint64(16)
    six[4:] |= two[:-4] << np.uint64(32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    inner = np.ones(len(one), bool)
    starts = np.cumsum(lengths) - lengths
    for i in range(DEPTH + 1):
        inner[starts + i] = False
    return six[inner], lengths - DEPTH - 1


def add_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.int64)


def pack_lines(split: list[list[bytes]]) -> bytes:
    """Texts as lines of words, compressed; the length comes first."""
    lines = b"".join(b" ".join(words) + b"\n" for words in split)
    return len(lines).to_bytes(8, "big") + pa.compress(lines, codec="zstd", asbytes=True)


def unpack_lines(packed: bytes) -> list[list[bytes]]:
    size = int.from_bytes(packed[:8], "big")
    lines = pa.decompress(packed[8:], decompressed_size=size, codec="zstd", asbytes=True)
    return [line.split() for line in lines.split(b"\n")[:-1]]


class Chunk(NamedTuple):
    """Texts as numbers: their words and grams in turn, each by its place among the distinct ones."""

    lengths: np.ndarray  # words of each text
    tokens: np.ndarray
    words: np.ndarray  # hashes of the distinct words
    sizes: np.ndarray  # grams of each text
    codes: np.ndarray
    grams: np.ndarray  # the distinct grams, mixed


def read_chunk(split: list[list[bytes]]) -> Chunk:
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    place = {w: i for i, w in enumerate(set(chain.from_iterable(split)))}
    tokens = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int32, lengths.sum())
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, place), np.uint64, len(place))
    every, sizes = spell(split)
    codes, grams = pd.factorize(every)
    return Chunk(lengths, tokens, words, sizes, codes.astype(np.int32), grams * np.uint64(MIX))


BLOCKS = (
    "block string, doc_ids array<long>, held_out array<boolean>, chunks array<binary>,"
    " words binary, word_counts binary, grams binary, gram_counts binary"
)


def _list_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of documents with their distinct words and grams and how often training texts have them."""
    number = 0
    for batch in batches:
        for texts in slices(batch["text"], BLOCK):
            rows = batch.loc[texts.index]
            chunks, words, word_counts, grams, gram_counts = [], [], [], [], []
            for chunk in slices(texts, CHUNK):
                learns = ~rows.loc[chunk.index, "held_out"].to_numpy(bool)
                split = [split_words(t) for t in chunk]
                chunks.append(pack_lines(split))
                own = read_chunk(split)
                words.append(own.words)
                word_counts.append(np.bincount(own.tokens, np.repeat(learns, own.lengths), len(own.words)))
                grams.append(own.grams)
                gram_counts.append(np.bincount(own.codes, np.repeat(learns, own.sizes), len(own.grams)))
            listed = [x.tobytes() for pair in ((words, word_counts), (grams, gram_counts)) for x in add_counts(*pair)]
            number += 1
            ids = [None if pd.isna(i) else int(i) for i in rows["doc_id"]]
            block = f"{TaskContext.get().partitionId()}-{number}"
            yield pd.DataFrame(
                [(block, ids, rows["held_out"].tolist(), chunks, *listed)],
                columns=["block", "doc_ids", "held_out", "chunks", "words", "word_counts", "grams", "gram_counts"],
            )


def _deal(blocks: DataFrame, keys: str, counts: str | None, bits: int) -> DataFrame:
    """(bucket, block, keys, counts): each block's sorted list cut at the first bits of the keys."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                own, n = np.frombuffer(row.keys, np.uint64), np.frombuffer(row.counts, np.int64).astype(np.uint32)
                bucket = (own >> np.uint64(64 - bits)).astype(np.int64)
                names, starts = np.unique(bucket, return_index=True)
                ends = np.append(starts[1:], len(own))
                yield pd.DataFrame(
                    {
                        "bucket": names,
                        "block": row.block,
                        "keys": [own[a:b].tobytes() for a, b in zip(starts, ends)],
                        "counts": [n[a:b].tobytes() for a, b in zip(starts, ends)],
                    }
                )

    listed = blocks.select(
        "block", F.col(keys).alias("keys"), (F.col(counts) if counts else F.lit(b"")).alias("counts")
    )
    return listed.mapInPandas(cut, "bucket long, block string, keys binary, counts binary")


def _merge(dealt: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return add_counts(
        [np.frombuffer(k, np.uint64) for k in dealt["keys"]],
        [np.frombuffer(c, np.uint32) for c in dealt["counts"]],
    )


REPLIES = "block string, bucket long, answers binary, distinct long, total long"


def _count_words(dealt: pd.DataFrame) -> pd.DataFrame:
    """Tell each block how often all training texts have its words; the first row also sums up the bucket."""
    keys, counts = _merge(dealt)
    answers = [counts[np.searchsorted(keys, np.frombuffer(k, np.uint64))].tobytes() for k in dealt["keys"]]
    first = np.arange(len(dealt)) == 0
    return pd.DataFrame(
        {
            "block": dealt["block"],
            "bucket": dealt["bucket"],
            "answers": answers,
            "distinct": np.where(first, (counts > 0).sum(), 0),
            "total": np.where(first, counts.sum(), 0),
        }
    )


def _count_grams(dealt: pd.DataFrame) -> pd.DataFrame:
    keys, counts = _merge(dealt)
    return pd.DataFrame({"gram": (keys * np.uint64(UNMIX)).astype(np.int64), "n": counts})


def grow_tree(grams: np.ndarray, counts: np.ndarray, chances: np.ndarray, lengths: range) -> np.ndarray:
    """The chance of each gram's last byte, once contexts of these ``lengths`` are added to shorter ones.

    ``grams`` are distinct and hold all that share a context; ``chances`` are
    those under the shorter contexts. Grams that never occur in training have
    a count of zero and get a chance as well.
    """
    alive = np.ones(len(grams), bool)  # a context is reached only through its suffix
    for k in lengths:
        own, first, at = np.unique(grams & ((1 << (8 * (k + 1))) - 1), return_index=True, return_inverse=True)
        n = np.bincount(at, counts, len(own))
        shorter = chances[first]
        contexts, of = np.unique(own >> 8, return_inverse=True)
        listed = n >= MIN_COUNT
        whole = np.bincount(of, n, len(contexts))
        kinds = np.bincount(of, listed, len(contexts))
        # What rare bytes took, and one for each listed byte, goes to the shorter context.
        rest = whole - np.bincount(of, n * listed, len(contexts)) + kinds
        base = np.maximum(whole + kinds, 1)
        chance = np.where(listed, n, 0) / base[of] + (rest / base)[of] * shorter
        gain = np.bincount(of[listed], (n * np.log2(np.maximum(chance, 1e-300) / shorter))[listed], len(contexts))
        kept = (kinds > 0) if k == 0 else (gain >= MIN_GAIN)
        alive &= kept[of][at]
        chances = np.where(alive, chance[at], chances)
    return chances


def gram_chances(counted: DataFrame, bits: int) -> DataFrame:
    """(bucket, gram, chance) of every row of ``counted`` (gram, n): the whole tree, as its predictions.

    Contexts of up to one byte have at most 65,792 entries, whatever the
    corpus; they are worked out first. Longer ones are grown in parts that share
    the last two bytes of context.
    """
    pairs = counted.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    pairs = pairs.sort_values("gram")
    short = pairs["gram"].to_numpy(np.int64)
    short_chances = grow_tree(short, pairs["n"].to_numpy(np.float64), np.full(len(short), 1 / 256), range(2))

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        grams = part["gram"].to_numpy(np.int64)
        start = short_chances[np.searchsorted(short, grams & 0xFFFF)]
        chances = grow_tree(grams, part["n"].to_numpy(np.float64), start, range(2, DEPTH + 1))
        bucket = (grams.astype(np.uint64) * np.uint64(MIX)) >> np.uint64(64 - bits)  # as in _deal
        return pd.DataFrame({"bucket": bucket.astype(np.int64), "gram": grams, "chance": chances})

    parts = max(8, counted.count() // GRAMS_A_PART)
    context = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    return counted.groupBy(F.pmod(F.xxhash64(context), F.lit(parts))).applyInPandas(
        grow, "bucket long, gram long, chance double"
    )


def _send_chances(dealt: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Tell each block the logarithms of the chances of its grams."""
    keys = known["gram"].to_numpy(np.int64).astype(np.uint64) * np.uint64(MIX)
    order = np.argsort(keys)
    logs = np.log10(known["chance"].to_numpy()[order])
    answers = [logs[np.searchsorted(keys[order], np.frombuffer(k, np.uint64))].astype("f4").tobytes() for k in dealt["keys"]]
    return pd.DataFrame(
        {"block": dealt["block"], "bucket": dealt["bucket"], "answers": answers, "distinct": 0, "total": 0}
    )


SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    One document in five is held out by its id; model and word counts come from
    all others. ``base_score`` is the score by word frequency alone. A null or
    empty text is its end mark only; rows without an id are never held out;
    repeated rows count and score as often as they occur; an empty table gives
    an empty result.
    """
    held_out = F.coalesce(
        F.crc32(docs["doc_id"].cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False)
    )
    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        held_out.alias("held_out"),
        text_of(docs["text"]).alias("text"),
    )
    blocks = store(rows.mapInPandas(_list_blocks, BLOCKS), "score-blocks")
    size = blocks.agg(
        F.sum(F.length("words") + F.length("grams")), F.sum(F.size(F.filter("held_out", lambda h: ~h)))
    ).first()
    bits = max(3, math.ceil(math.log2(max(1, (size[0] or 0) / BUCKET))))
    texts = size[1] or 0

    words = _deal(blocks, "words", "word_counts", bits)
    word_replies = store(words.groupBy("bucket").applyInPandas(_count_words, REPLIES), "score-words")
    seen = word_replies.agg(F.sum("distinct"), F.sum("total")).first()
    vocabulary, total = (seen[0] or 0) + (texts > 0), (seen[1] or 0) + texts
    spread = total + 0.5 * (vocabulary + 1)

    grams = _deal(blocks, "grams", "gram_counts", bits)
    counted = store(grams.groupBy("bucket").applyInPandas(_count_grams, "gram long, n long"), "suffix-grams")
    chances = gram_chances(counted, bits)
    asked = _deal(blocks, "grams", None, bits)
    gram_replies = (
        asked.groupBy("bucket").cogroup(chances.groupBy("bucket")).applyInPandas(_send_chances, REPLIES)
    )

    def score(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        replies = replies.sort_values("bucket")
        counts = np.frombuffer(b"".join(replies.loc[replies["kind"] == "words", "answers"]), np.int64)
        logs = np.frombuffer(b"".join(replies.loc[replies["kind"] == "grams", "answers"]), "f4").astype(np.float64)
        chunks = [read_chunk(unpack_lines(c)) for c in row.chunks]
        # The answers follow the order in which the block listed its words and grams.
        words = np.unique(np.concatenate([c.words for c in chunks]))
        grams = np.unique(np.concatenate([c.grams for c in chunks]))
        out = []
        for c in chunks:
            count = counts[np.searchsorted(words, c.words)][c.tokens].astype(np.float64)
            spelled = logs[np.searchsorted(grams, c.grams)][c.codes]
            owner = np.repeat(np.arange(len(c.lengths)), c.lengths)
            out.append(
                pd.DataFrame(
                    {
                        "n_tokens": c.lengths + 1,
                        "n_known": np.bincount(owner, count > 0, len(c.lengths)).astype(np.int64) + (texts > 0),
                        "train_tokens": total,
                        "base_score": np.bincount(owner, np.log10((count + 0.5) / spread), len(c.lengths))
                        + np.log10((texts + 0.5) / spread),
                        "score": np.add.reduceat(spelled, np.cumsum(c.sizes) - c.sizes),
                    }
                )
            )
        scores = pd.concat(out, ignore_index=True)
        scores.insert(0, "doc_id", pd.array(row.doc_ids, "Int64"))
        scores.insert(1, "held_out", row.held_out)
        return scores

    replies = word_replies.withColumn("kind", F.lit("words")).union(gram_replies.withColumn("kind", F.lit("grams")))
    needed = blocks.select("block", "doc_ids", "held_out", "chunks")
    return needed.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(score, SCORES)


def run_suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, beside that of a model of word frequencies."""
    return score_documents(documents(spark, data_dir))
