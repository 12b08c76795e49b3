"""Default parameters of the daily job.

Every operator takes these as arguments; the defaults describe the production
run: returns are anchored on the first trading day of the history, the basket
is the ``core_seven`` watchlist and the backfill covers ten calendar years.
"""

from __future__ import annotations

import datetime as dt

BASE_DATE = dt.date(2015, 1, 2)
BASKET_LIST = "core_seven"
FIRST_YEAR = 2015
LAST_YEAR = 2024
# Trailing frames: the current row plus this many earlier rows.
MOVING_WINDOWS = (50, 100, 200)
INDEX_LABEL = "Member Index"
INDEX_TICKER = "index"
PREVIEW_ROWS = 20
TOP_K = 10
COMPARISON_START = dt.date(2020, 1, 1)
COMPARISON_END = dt.date(2024, 12, 31)
ONE_TICKER = "QVR"
