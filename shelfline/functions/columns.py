"""Id, money and comparison helpers.

Money is summed as decimals and rounded half up only at the end, so sums do
not depend on the order in which partitions are combined. An amount beyond 28
digits before the point fails the query instead of dropping out of a sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used for exact money sums: 38 digits, 10 after the point.
MONEY_DECIMAL = "decimal(38,10)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def id_text(col: Column | str) -> Column:
    """An id as decimal text (``1064`` becomes ``'1064'``); NULL stays NULL."""
    return _col(col).cast("string")


def nan_to_null(col: Column | str) -> Column:
    """A double with NaN replaced by NULL."""
    c = _col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def as_money(col: Column | str) -> Column:
    """A double as an exact decimal; NaN and infinities become NULL."""
    c = _col(col)
    return F.when(F.abs(c) < F.lit(float("inf")), c).cast(MONEY_DECIMAL)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, NULLs skipped, as a decimal."""
    return F.sum(as_money(col))


def round_money(col: Column, places: int = 2) -> Column:
    """Round an exact decimal half up and return it as a double."""
    return F.round(col, places).cast("double")


def null_safe_changed(columns: list[str], left: str, right: str) -> Column:
    """True when any column differs between two aliases, NULLs compared as values.

    Spark compares NaN as equal to NaN, so a NaN that stays NaN is no change.
    """
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    return reduce(lambda a, b: a | b, diffs)
