"""Review-date helpers. Dates stay strings in the table; these test and split them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlens.functions.text import _col

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c) -> Column:
    """The date when the text is exactly a valid calendar date written YYYY-MM-DD, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def review_year(c) -> Column:
    """Year of a valid YYYY-MM-DD date, else null."""
    return F.year(iso_date(c))


def review_month(c) -> Column:
    """``YYYY-MM`` of a valid YYYY-MM-DD date, else null."""
    c = _col(c)
    return F.when(iso_date(c).isNotNull(), F.substring(c, 1, 7))
