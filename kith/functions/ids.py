"""Parsing decimal user ids the way the adjacency format allows them.

An id is optional white space, an optional sign, ASCII digits and optional white space, and must
fit a signed 64-bit integer. ``1_0`` and empty text are not ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space under Python's str.split() and str.strip(): U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
ASCII_WHITESPACE = r"\t-\r\x1c-\x20"  # the ASCII part, as a Java regex class body
WIDE_WHITESPACE = (
    "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)  # the non-ASCII part, as a string of characters

ID_PATTERN = rf"^[{ASCII_WHITESPACE}]*([+-]?[0-9]+)[{ASCII_WHITESPACE}]*$"


def narrow_whitespace(text: Column) -> Column:
    """``text`` with every non-ASCII white-space character replaced by a space.

    A character map is much cheaper than a regex class of wide code points, and afterwards all
    white space can be matched with an ASCII class.
    """
    return F.translate(text, WIDE_WHITESPACE, " " * len(WIDE_WHITESPACE))


def parse_id(text: Column) -> Column:
    """The id written in ``text`` as BIGINT, or null when ``text`` is not an id."""
    digits = F.regexp_extract(narrow_whitespace(text), ID_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
