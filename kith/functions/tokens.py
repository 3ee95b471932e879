"""The four tokenizers of the word-count engines, as array-valued column expressions.

- ``space``: cut at every space, CR or LF (CR LF is one cut); empty tokens are kept. This is a
  Python ``line.split(' ')`` over lines whose line ends were removed by the text reader.
- ``space_lf``: cut at every space and LF only; empty tokens and CRs are kept, as the
  ``tr ' ' '\\n' | sort | uniq -c`` shell pipeline sees the bytes.
- ``ascii_ws``: maximal runs of characters other than space, tab, LF, CR and form feed, as the
  stock Hadoop word-count program's tokenizer splits.
- ``unicode_ws``: maximal runs of non white space under Python's ``str.split()`` definition.

No mode folds case or strips punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kith.functions.ids import ASCII_WHITESPACE, narrow_whitespace

MODES = ("space", "space_lf", "ascii_ws", "unicode_ws")

# Separators of the two splitting modes, as Java regular expressions.
SPACE_SEPARATOR = r"\r\n|[ \r\n]"
SPACE_LF_SEPARATOR = r"[ \n]"

# Token patterns of the two extracting modes, as Java regular expressions. The Unicode mode first
# maps wide white space to spaces, so its pattern only needs the ASCII white space.
ASCII_WS_TOKEN = r"[^ \t\n\r\f]+"
UNICODE_WS_TOKEN = rf"[^{ASCII_WHITESPACE}]+"


def tokens(text: Column, mode: str = "space") -> Column:
    """The tokens of ``text`` under ``mode``, in order, as ARRAY<STRING>."""
    if mode == "space":
        return F.split(text, SPACE_SEPARATOR, -1)
    if mode == "space_lf":
        return F.split(text, SPACE_LF_SEPARATOR, -1)
    if mode == "ascii_ws":
        return F.regexp_extract_all(text, F.lit(ASCII_WS_TOKEN), 0)
    if mode == "unicode_ws":
        return F.regexp_extract_all(narrow_whitespace(text), F.lit(UNICODE_WS_TOKEN), 0)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
