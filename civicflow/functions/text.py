"""Whitespace handling that matches Python's ``str.strip``.

``F.trim`` only removes spaces; source labels also carry tabs, no-break
spaces and other Unicode white space, which must go too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's UNICODE_CHARACTER_CLASS \s) plus the four
# information separators U+001C..U+001F that Python also treats as space.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# The same characters listed one by one (Python's str.isspace set).
SPACE_CHARS = (
    "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", " ", "\x85",
    "\xa0", "\u1680", "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005",
    "\u2006", "\u2007", "\u2008", "\u2009", "\u200a", "\u2028", "\u2029", "\u202f",
    "\u205f", "\u3000",
)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Most values carry no padding, so the regular expression only runs when
    the first or last character is white space; the check is two one-
    character substrings."""
    edge = F.substring(c, 1, 1).isin(*SPACE_CHARS) | F.substring(c, -1, 1).isin(*SPACE_CHARS)
    return F.when(edge, F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def is_blank(c: Column) -> Column:
    """True for a non-null value that is empty after ``strip``."""
    return c.isNotNull() & (strip(c) == "")


def null_if_blank(c: Column) -> Column:
    """``strip`` the value and turn an empty result into null."""
    return F.nullif(strip(c), F.lit(""))
