"""Text normalisation expressions (all JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 characters with the Unicode White_Space property: U+0009-U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CHARS = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``trim(BOTH chars FROM s)`` scans from both ends without a regex engine.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_text(c) -> Column:
    """Cleaner for free-text fields.

    Deletes commas and apostrophes, turns each tab, LF and CR into one space,
    then strips Unicode white space from both ends. Applying it twice gives the
    same result as applying it once.
    """
    # translate: the three control characters map to spaces, "," and "'" have no
    # counterpart in the replacement and are deleted.
    return strip_white_space(F.translate(_col(c), "\t\n\r,'", "   "))


def remove_trailing_cr(c) -> Column:
    """Drop one trailing carriage return, as left by CRLF files split on LF."""
    return F.regexp_replace(_col(c), "\r\\z", "")
