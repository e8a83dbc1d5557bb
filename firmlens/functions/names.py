"""Firm-name keys for grouping spelling variants.

Spark has no Unicode normalisation function, so the key is computed with a
vectorised pandas UDF. Callers apply it to *distinct* firm names after a
first aggregation, never to every review row, so the Python work scales with
the number of spellings rather than the number of reviews.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SEPARATORS = re.compile(r"[-\s]+")


def fold_case_accents(s: str | None) -> str | None:
    """NFKD, drop combining marks, lower-case. Spaces and hyphens still count."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


def spelling_key(s: str | None) -> str | None:
    """fold_case_accents, then hyphens and white-space runs become one space, ends stripped."""
    folded = fold_case_accents(s)
    if folded is None:
        return None
    return _SEPARATORS.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def collation_key(names: pd.Series) -> pd.Series:
    """Vectorised fold_case_accents over a column of names."""
    return names.map(fold_case_accents, na_action="ignore")


@F.pandas_udf(T.StringType())
def variant_key(names: pd.Series) -> pd.Series:
    """Vectorised spelling_key over a column of names."""
    return names.map(spelling_key, na_action="ignore")
