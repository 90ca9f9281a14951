"""Calendar keys derived directly from dates, independent of time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, trunc, try_element_at

MONTH_NAMES = "January February March April May June July August September October November December".split()


def month_start(date_col: str) -> Column:
    """Return the first day of the month as a string, such as ``2021-03-01``."""
    return trunc(date_col, "month").cast("string")


def month_name(date_col: str) -> Column:
    """Return the full English name of the month."""
    return try_element_at(lit(MONTH_NAMES), month(date_col))
