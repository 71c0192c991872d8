"""Tokenisation rules for the three word-count variants.

* ``loose``: lower-cased, split at runs of any white space - the characters
  Python's ``str.split()`` treats as white space: the ASCII controls tab to
  carriage return, the separators 0x1C-0x1F, space, NEL, no-break space and the
  Unicode spaces - keeping tokens of at least four code points as they are.
* ``alpha``: lower-cased, split at runs of ASCII white space, keeping only
  tokens made entirely of four or more letters a-z.
* ``raw``: split at every single space, case kept, empty tokens kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("loose", "alpha", "raw")

# Every character Python's str.isspace() accepts, as a Java regex class.
UNICODE_SPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
# ASCII white space only (space, tab, line feed, vertical tab, form feed, carriage return).
ASCII_SPACE = r"[ \t\n\x0B\f\r]+"
# A whole token of four or more ASCII letters.
ALPHA_WORD = r"^[a-z]{4,}\z"
MIN_LOOSE_LENGTH = 4


def split_tokens(value: Column, mode: str) -> Column:
    """Array of tokens of a line under ``mode``, before filtering."""
    if mode == "loose":
        return F.split(F.lower(value), UNICODE_SPACE)
    if mode == "alpha":
        return F.split(F.lower(value), ASCII_SPACE)
    if mode == "raw":
        return F.split(value, " ")
    raise ValueError(f"unknown tokenization mode {mode!r}; expected one of {MODES}")


def keep_token(word: Column, mode: str) -> Column:
    """Predicate that keeps a token under ``mode``."""
    if mode == "loose":
        return F.length(word) >= MIN_LOOSE_LENGTH
    if mode == "alpha":
        return word.rlike(ALPHA_WORD)
    if mode == "raw":
        return F.lit(True)
    raise ValueError(f"unknown tokenization mode {mode!r}; expected one of {MODES}")
