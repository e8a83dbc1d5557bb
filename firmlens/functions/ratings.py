"""Parsing and validity tests for star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlens.functions.text import _col, strip_white_space

# A finite decimal or exponent literal written with ASCII digits.
NUMBER_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional sign followed by ASCII digits.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"


def is_number_literal(c) -> Column:
    """True when the trimmed text is a decimal or exponent literal; null input gives False."""
    return F.coalesce(strip_white_space(c).rlike(NUMBER_LITERAL), F.lit(False))


def parse_rating(c) -> Column:
    """Text -> double, only for finite ASCII decimal/exponent literals; anything else is null.

    Spark's own cast would also accept ``4f``, ``NaN`` or ``Infinity``; the
    literal guard rejects those and the finiteness test rejects ``1e999``.
    """
    text = strip_white_space(c)
    value = text.try_cast("double")
    return F.when(
        text.rlike(NUMBER_LITERAL) & (F.abs(value) < F.lit(float("inf"))), value
    )


def parse_int(c) -> Column:
    """Text -> int when it is an optional sign and ASCII digits that fit 32 bits."""
    text = strip_white_space(c)
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("int"))


def present(c) -> Column:
    """A rating that is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def present_value(c) -> Column:
    """The rating itself when present, else null (so averages skip NaN)."""
    c = _col(c)
    return F.when(present(c), c)
