"""Return and cleaning expressions.

Every division goes through ``try_divide``: a zero or missing divisor yields
NULL without raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fraction_change(new: Column | str, old: Column | str) -> Column:
    """(new - old) / old as a fraction; NULL when old is 0 or either is NULL."""
    return F.try_divide(_col(new) - _col(old), _col(old))


def percent_change(new: Column | str, base: Column | str) -> Column:
    """(new - base) / base * 100; NULL when base is 0 or either is NULL."""
    return fraction_change(new, base) * F.lit(100.0)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that one NaN cannot turn a whole mean into NaN."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    return _col(c).isNull() | F.isnan(_col(c))
