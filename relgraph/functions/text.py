"""String expressions on event codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def code_letter(col: Column) -> Column:
    """Lower-cased first character of the trimmed code; null for a null or blank code."""
    first = F.substring(trim_ws(col), 1, 1)
    return F.when(first != "", F.lower(first))


def first_char(col: Column) -> Column:
    """First character of the code as stored: no trimming, case kept."""
    return F.substring(col, 1, 1)


def letter_index(letter: Column) -> Column:
    """0-based position of a single letter in a..z, or -1 (also for null)."""
    found = F.when(F.length(letter) == 1, F.instr(F.lit(ALPHABET), letter) - 1)
    return F.coalesce(found, F.lit(-1)).cast("int")


def letter_indicator(letter: Column, width: int = 26) -> Column:
    """``width``-wide 0/1 vector with 1.0 at the letter's position in a..z."""
    idx = letter_index(letter)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.when(i == idx, 1.0).otherwise(0.0))
