"""Category lexicon and keyword-mention expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlens.functions.text import _col

# Category -> terms. A text mentions a category when it contains any term as a
# case-sensitive substring (no word boundaries).
LEXICON = {
    "work_life_balance": ("work life balance", "flexibility", "flexible work", "flexible hours"),
    "culture_values": ("culture", "values", "ethic", "environment"),
    "diversity_inclusion": ("diversity", "inclusion", "equality"),
    "career_opp": ("progression", "career", "training", "promotion"),
    "comp_benefits": ("salary", "pay", "benefits", "compensation"),
    "senior_mgmt": ("senior management", "management", "manager", "leadership"),
}


def mentions(c, terms: Sequence[str]) -> Column:
    """True when the text contains any of the terms; null text is False."""
    c = _col(c)
    cond = None
    for t in terms:
        hit = c.contains(t)
        cond = hit if cond is None else cond | hit
    return F.coalesce(cond, F.lit(False))


def pattern_for(terms: Sequence[str]) -> str:
    """Regex alternation of literal terms."""
    import re

    return "|".join(re.escape(t) for t in terms)


def hit_count_columns(
    lexicon: Mapping[str, Sequence[str]], positive: str, negative: str
) -> list[Column]:
    """Aggregate columns ``<category>__pos`` / ``<category>__neg`` counting matching rows."""
    cols = []
    for cat, terms in lexicon.items():
        cols.append(F.count_if(mentions(positive, terms)).alias(f"{cat}__pos"))
        cols.append(F.count_if(mentions(negative, terms)).alias(f"{cat}__neg"))
    return cols


def unpivot_hits(lexicon: Mapping[str, Sequence[str]]) -> Column:
    """Generator turning the per-category hit columns into (category, pros_hits, cons_hits) rows."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(cat).alias("category"),
                    F.col(f"{cat}__pos").cast("bigint").alias("pros_hits"),
                    F.col(f"{cat}__neg").cast("bigint").alias("cons_hits"),
                )
                for cat in lexicon
            ]
        )
    )
