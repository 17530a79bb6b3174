"""What a word is, as a pattern and as column expressions.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. ``bytes.split()`` cuts UTF-8 text at the same
characters, so Python helpers and expressions agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"\x20\x09-\x0D"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words in order; an empty array for null."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner != "", F.split(inner, f"[{SPACE_CLASS}]+")).otherwise(F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, _UPPER, _LOWER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once even where ``body``
    uses it inside the lambda of another array function."""
    return F.transform(F.array(value), body)[0]
