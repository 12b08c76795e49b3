"""Column expressions shared by the operators."""

from pricelake.functions.dates import calendar_fields, day_text, parse_trade_date, period_of, weekday
from pricelake.functions.returns import fraction_change, is_missing, nan_to_null, percent_change

__all__ = [
    "calendar_fields",
    "day_text",
    "fraction_change",
    "is_missing",
    "nan_to_null",
    "parse_trade_date",
    "percent_change",
    "period_of",
    "weekday",
]
