"""Date expressions: parsing delivered day text and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A delivered day starts with its calendar date written as yyyy-mm-dd.
_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_trade_date(text: Column | str) -> Column:
    """The calendar date written in the first ten characters of ``text``.

    The time of day and UTC offset after it are ignored and no time-zone shift
    is applied, so the result never depends on the session time zone. Text that
    does not start with a valid yyyy-mm-dd date (``NaT``, an empty string, an
    impossible day such as 2019-02-30) gives NULL instead of an error.
    """
    head = F.substring(F.col(text) if isinstance(text, str) else text, 1, 10)
    return F.when(head.rlike(_DAY_PATTERN), head.try_cast("date"))


def day_text(timestamp: Column | str) -> Column:
    """A timestamp written as delivered day text, ``yyyy-MM-dd HH:mm:ss+hh:mm``,
    in the session time zone; ``parse_trade_date`` reads back its date."""
    return F.date_format(timestamp, "yyyy-MM-dd HH:mm:ssXXX")


def weekday(date: Column | str) -> Column:
    """Day of the week numbered Sunday 0, Monday 1, through Saturday 6."""
    return F.dayofweek(date) - 1


def calendar_fields(date: str = "date") -> list[Column]:
    """Year, month, day of month and weekday of a date column."""
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        weekday(date).alias("weekday"),
    ]


def period_of(date: Column | str, period: str) -> Column:
    """The partition value of a date for a period of ``year``, ``month`` or ``day``."""
    column = F.col(date) if isinstance(date, str) else date
    if period == "year":
        return F.year(column)
    if period == "month":
        return F.trunc(column, "month")
    if period == "day":
        return column
    raise ValueError(f"unknown date period {period!r}; use year, month or day")
