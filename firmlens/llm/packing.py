"""Sequence packing with a controlled mixture: deficit round-robin over source queues.

Documents become token ids and queue up by source. Each round grants every
source its share of one window; a source sends the next packet of its queue
once its grants cover it, and carries what it has not used into later rounds.
The packets, in the order they are sent, fill windows of a fixed length without
gaps, so every stretch of windows holds the sources in their target
proportions and only the very last window is short.

The round in which a packet leaves follows from the tokens queued up to its
end, ``ceil(queued / grant)``, and its position from the tokens sent before it.
Both are running sums, which Spark computes in parallel; deficits thus carry
across windows and partitions without a sequential pass.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.corpus import documents, slices, store, text_of
from firmlens.operators.sequences import running_sums

WINDOW = 2048
PACKET = 512
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
HELD_WORDS = 300_000
LATIN_END = "\u0250"  # letters below have one form only, and every version of Unicode knows them
MARKS = string.punctuation.encode()


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@cache
def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, others as later letters."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """The ids of words as little-endian unsigned 32-bit integers, encoded when first asked for.

    Words asked for lately stay: once this many are held, those not asked for
    since the last time are forgotten.
    """

    def __init__(self, vocabulary: str, held: int = HELD_WORDS):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = self.tokenizer.model.tokenize
        self.held, self.earlier = held, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self._merged(word.lower().decode()) if word.isalpha() else self._encode(word)
        if len(self) >= self.held:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _merged(self, letters: str) -> bytes:
        """Plain words need nothing but the vocabulary's merges."""
        return array("I", [t.id for t in self.merge(letters)]).tobytes()

    def _encode(self, word: bytes) -> bytes:
        stem = _without_marks(word)
        if len(stem) < len(word):
            return self[stem] + self[word[len(stem) :]]
        text = word.decode().lower()
        if text.isalpha() and max(text) < LATIN_END:
            return self._merged(text.encode().decode("latin-1").translate(_byte_letters()))
        return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()


@cache
def _word_ids(vocabulary: str) -> WordIds:
    """One for each Python process."""
    return WordIds(vocabulary)


def _words(text: str) -> list[bytes]:
    """A text's words; A-Z are lower-cased here, as the vocabulary does, to meet fewer words.

    The names of special tokens are only special as they are spelt, so texts
    that may hold one stay as they are.
    """
    raw = text.encode("utf-8", "replace")
    return (raw if b"<|" in raw else raw.lower()).split()


def _without_marks(word: bytes) -> bytes:
    """The word up to its closing marks, if the vocabulary always splits it there."""
    stem = word.rstrip(MARKS)
    splits = stem and b"<|" not in word and stem.decode()[-1].isalnum()
    return stem if splits else word


def _encode(texts: pd.Series, vocabulary: str, end_id: int) -> list[bytes]:
    """Each text's ids and the end id, as little-endian unsigned 32-bit integers.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its words in turn. Nor does
    it join a letter or digit and the marks after it, so "word," is "word" and ",".
    """
    ids_of = _word_ids(vocabulary).__getitem__
    end = array("I", [end_id]).tobytes()
    return [b"".join(map(ids_of, _words(t))) + end for t in texts]


def tokenize(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """(row, doc_id, source, ids, tokens): the token ids of every document row, stored.

    ``row`` numbers the rows, so that rows repeating an id stay apart.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            ids = chain.from_iterable(_encode(p, vocabulary, end_id) for p in slices(batch))
            yield pd.Series(list(ids), dtype=object)

    ids = F.pandas_udf(encode, "binary")(text_of(docs["text"]))
    source = docs["source"] if "source" in docs.columns else F.lit(None)
    return store(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            docs["doc_id"],
            source.cast("string").alias("source"),
            ids.alias("ids"),
        ).withColumn("tokens", (F.length("ids") / 4).cast("long")),
        "token-ids",
    )


def pack(
    tokenized: DataFrame,
    window: int = WINDOW,
    packet: int = PACKET,
    weights: dict[str | None, float] | None = None,
) -> DataFrame:
    """(row, start, length, sequence_id, offset): where every part of every document goes.

    Without ``weights`` each source is granted its share of all tokens, so the
    whole run keeps the mixture of the corpus. With weights, which must cover
    every source, their proportions hold until a source runs out; the others
    then fill the windows.
    """
    spark = tokenized.sparkSession
    totals = tokenized.groupBy("source").agg(F.sum("tokens").alias("total")).collect()
    share = {r["source"]: float(weights[r["source"]] if weights else r["total"]) for r in totals}
    whole = sum(share.values())
    order = sorted(share, key=lambda s: (s is None, s or ""))
    # One row per source: what a round grants it, and its place within the round.
    grants = spark.createDataFrame(
        [(s, i, share[s] / whole * window) for i, s in enumerate(order)],
        "queue string, place long, grant double",
    )
    queued = running_sums(
        tokenized.select("row", "source", "tokens"), "source", "row", ["tokens"], inclusive=False
    )
    packets = (
        queued.join(F.broadcast(grants), queued["source"].eqNullSafe(grants["queue"]))
        .withColumn("start", F.explode(F.expr(f"sequence(0L, tokens - 1, {packet}L)")))
        .withColumn("length", F.least(F.lit(packet), F.col("tokens") - F.col("start")))
        .withColumn("from", F.col("tokens_cum") + F.col("start"))
        .withColumn("round", F.ceil((F.col("from") + F.col("length")) / F.col("grant")))
        .withColumn("turn", F.col("round") * len(order) + F.col("place"))
        .select("row", "start", "length", "from", "turn")
    )
    turns = packets.groupBy("turn").agg(
        F.sum("length").alias("sent"), F.min("from").alias("first")
    )
    before = running_sums(
        turns.withColumn("all", F.lit(0)), "all", "turn", ["sent"], inclusive=False
    ).select("turn", "first", F.col("sent_cum").alias("before"))
    at = F.col("before") + F.col("from") - F.col("first")
    placed = packets.join(before, "turn").select("row", "start", "length", at.alias("at"))
    # A packet that crosses the end of a window goes on in the next one.
    begins = F.greatest(F.col("at"), F.col("sequence_id") * window)
    ends = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return placed.withColumn(
        "sequence_id",
        F.explode(F.expr(f"sequence(at div {window}, (at + length - 1) div {window})")),
    ).select(
        "row",
        (F.col("start") + begins - F.col("at")).alias("start"),
        (ends - begins).alias("length"),
        "sequence_id",
        (begins - F.col("sequence_id") * window).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    weights: dict[str | None, float] | None = None,
) -> DataFrame:
    """The packed sequences as pieces of documents, with their token ids.

    (doc_id, source, start, length, doc_tokens, sequence_id, offset, ids): the
    ids from ``start`` on in their document lie at ``offset`` in the sequence,
    as unsigned 32-bit integers, little-endian. Every id of every row, its end
    id included, lies in exactly one piece. Null texts count as empty and leave
    their end id; repeated rows are packed as often as they occur; rows without
    a source queue up together; an empty table gives an empty result.
    """
    tokenized = tokenize(docs, vocabulary, end_id)
    pieces = pack(tokenized, window, weights=weights)
    # All pieces of a document travel together, so its ids go through the shuffle once.
    parts = F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("parts")
    joined = tokenized.join(pieces.groupBy("row").agg(parts).hint("merge"), "row")
    return joined.select(
        "doc_id", "source", F.col("tokens").alias("doc_tokens"), "ids", F.inline("parts")
    ).select(
        "doc_id",
        "source",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
        .alias("ids"),
    )


def run_sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    vocabulary = read_vocabulary(tokenizer or tokenizer_path())
    packed = pack_documents(documents(spark, data_dir), vocabulary)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "source",
    )


def read_vocabulary(path: str) -> str:
    """The tokenizer file's content, which travels to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()
