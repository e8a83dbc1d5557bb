"""Secret scanning with a ledger of contents already scanned.

Versions of files (here: documents) are addressed by the hash of their
content. The ledger records every pair of content and rule version that has
been scanned, with its findings. A run scans only pairs the ledger lacks, each
content once however many versions hold it, and joins the findings back to
every version. Changing a rule means raising its version: only that rule is
then run again. The ledger is a table that each run reads and appends to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.corpus import documents, row_key, store, text_of
from firmlens.session import work_dir
from firmlens.sources.tables import read_or_empty


class Rule(NamedTuple):
    """What a kind of secret looks like; ``group`` is the part whose length counts."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule(
        "assign",
        1,
        r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    # Runs are matched whole, so asking for their length here finds the same ones faster.
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
LEDGER = "blob string, rule string, version int, spans array<struct<start: long, end: long>>"


def find_spans(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Code-point spans of a rule's matches, from left to right without overlap."""
    return [
        m.span()
        for m in re.finditer(rule.pattern, text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    ]


def scan_unseen(
    versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Scan what the ledger lacks.

    ``versions`` is (path, text). Returns (path, blob) for every version, and
    the new ledger rows (blob, rule, version, spans). Null texts count as empty.
    Rows that repeat path and text stay in the result, each content is scanned
    once; an empty table gives empty results.
    """
    text = text_of(versions["text"])
    key = row_key(versions["path"], versions["text"])
    paths = store(
        versions.select(versions["path"], F.sha2(text, 256).alias("blob"), key.alias("key")),
        "secret-versions",
    )
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    pairs = (
        paths.groupBy("blob")
        .agg(F.min("key").alias("key"))
        .select("blob", "key", F.inline(wanted))
    )
    if ledger is not None:
        pairs = pairs.join(ledger, ["blob", "rule", "version"], "left_anti")
    # One row per content to scan, with the rules that it still needs.
    due = pairs.groupBy("key").agg(
        F.min("blob").alias("blob"), F.collect_set("rule").alias("due")
    )
    by_kind = {r.kind: r for r in rules}

    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, kinds in batches:
            yield pd.Series(
                [
                    [
                        {
                            "rule": k,
                            "version": by_kind[k].version,
                            "spans": [
                                {"start": a, "end": b} for a, b in find_spans(t, by_kind[k])
                            ],
                        }
                        for k in sorted(due_here)
                    ]
                    for t, due_here in zip(texts, kinds)
                ],
                dtype=object,
            )

    kind = "array<struct<rule: string, version: int, spans: array<struct<start: long, end: long>>>>"
    # The text goes through one shuffle at any size: the merge join keeps memory bounded.
    scanned = (
        versions.select(key.alias("key"), text.alias("text"))
        .join(due.hint("merge"), "key")
        .select("blob", F.pandas_udf(scan, kind)("text", "due").alias("found"))
        .select("blob", F.inline("found"))
    )
    # Rows repeating path and text lead to the same content twice.
    return paths.drop("key"), store(scanned, "secret-ledger").dropDuplicates(["blob", "rule"])


def findings_by_version(
    paths: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """(path, found) for every version: its spans as (start, place, kind, end), in that order.

    ``place`` is the rule's place among ``rules``. Findings of other rule versions are left out.
    """
    current = ledger.sparkSession.createDataFrame(
        [(r.kind, r.version, i) for i, r in enumerate(rules)], "rule string, version int, place int"
    )
    # Stored first, which lets Spark split the versions of a very common content.
    spans = store(
        ledger.where(F.size("spans") > 0)
        .join(F.broadcast(current), ["rule", "version"])
        .select("blob", "rule", "place", F.inline("spans"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", "place", F.col("rule").alias("kind"), "end"))).alias("found")),
        "secret-findings",
    )
    return paths.join(spans, "blob", "left").select("path", "found")


def scan_with_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, found) for every version, scanning only what the ledger at ``path`` lacks.

    What is scanned is appended to the ledger, which the first run creates. A
    run that stops before that is repeated by the next; runs at the same time may
    both append a content, which does no harm.
    """
    spark = versions.sparkSession
    schema = spark.createDataFrame([], LEDGER).schema
    paths, scanned = scan_unseen(versions, read_or_empty(spark, path, schema), rules)
    scanned.select(*schema.names).write.mode("append").parquet(path)
    ledger = spark.read.schema(schema).parquet(path).dropDuplicates(["blob", "rule", "version"])
    return findings_by_version(paths, ledger, rules)


def secret_digest(versions: DataFrame, ledger_path: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, spans, base_sha256): counts by kind, spans as kind:start:end."""
    found = scan_with_ledger(versions, ledger_path)

    def count(kind: str):
        return F.greatest(F.size(F.filter("found", lambda s: s["kind"] == kind)), F.lit(0))

    named = F.transform(
        F.coalesce("found", F.array()), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(r.kind).cast("long").alias(f"n_{r.kind}") for r in RULES],
        F.array_join(named, ",").alias("spans"),
    ).select("*", F.sha2("spans", 256).alias("base_sha256"))


def run_secret_scan(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document, as counts by kind and spans.

    Give the same ``ledger_path`` to every run to scan only what is new since;
    without one the run starts a ledger of its own and scans everything.
    """
    versions = documents(spark, data_dir).select(F.col("doc_id").alias("path"), "text")
    return secret_digest(versions, ledger_path or work_dir(spark, "secret-ledger"))
