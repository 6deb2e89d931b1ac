"""Date and timestamp parsing for dirty source text.

Every parse is a ``try_`` form, so a value that fits no pattern gives NULL
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forms of an order's transaction date, tried in this order. The quoted 'Z'
# is a literal, which is right because sessions run in UTC; X reads an hour
# offset such as +02.
ORDER_DATE_FORMATS = (
    "M/d/yyyy'T'HH:mm:ss'Z'",
    "M/d/yyyy'T'HH:mm:ssX",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd'T'HH:mm:ssX",
)

# Forms of a point-of-sale business date.
BUSINESS_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")


def separated_like(text: Column, fmt: str) -> Column:
    """Whether ``text`` has the separators of a pattern, and its closing ``Z``; without them it cannot fit."""
    marks = [text.contains(mark) for mark in "/-:" if mark in fmt]
    if fmt.endswith("'Z'"):
        marks.append(text.endswith("Z") | text.endswith("z"))
    return reduce(lambda a, b: a & b, marks, F.lit(True))


def first_timestamp(text: Column, formats: tuple[str, ...], general: bool = False,
                    fallbacks: tuple[Column, ...] = ()) -> Column:
    """The first pattern in ``formats`` that parses ``text``.

    With ``general`` the session's own ISO reading is tried after the
    patterns; ``fallbacks`` are used, in order, when nothing parses. A failed
    parse is slow, so a pattern is only tried on text with its separators.
    """
    candidates = [F.when(separated_like(text, fmt), F.try_to_timestamp(text, F.lit(fmt))) for fmt in formats]
    if general:
        candidates.append(F.try_to_timestamp(text))
    candidates.extend(fallbacks)
    return F.coalesce(*candidates)


def order_timestamp(transaction_date: Column, event_time: Column,
                    ingested_at: Column) -> Column:
    """Resolve an order's time: the date forms, ISO, the event time, the load time."""
    return first_timestamp(transaction_date, ORDER_DATE_FORMATS, general=True,
                           fallbacks=(event_time, ingested_at))


def business_timestamp(text: Column) -> Column:
    """A trimmed business date at midnight UTC, or NULL."""
    return first_timestamp(F.trim(text), BUSINESS_DATE_FORMATS)
