"""Column helpers for whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: blank, tab, line feed, vertical tab,
#: form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that names an outer expression computes it again for every
    element; a lambda variable is computed once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def whole(text: Column) -> Column:
    """The text, a null read as empty."""
    return F.coalesce(text, F.lit(""))


def blank_split_words(text: Column) -> Column:
    """Words between runs of ``BLANKS``; none for an empty or null text."""
    trimmed = F.btrim(whole(text), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def window_starts(count: Column, size: int) -> Column:
    """0-based starts of the windows of ``size`` items in a row of ``count`` items."""
    return F.when(count >= size, F.sequence(F.lit(0), count - size)).otherwise(
        F.array().cast("array<int>"))
