"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    datediff,
    lit,
    make_date,
    to_date,
    trunc,
    when,
)

from recoup.functions import ColumnOrName
from recoup.periods import BUSINESS_ZONE

# The shipping system uses this date or an earlier one as a placeholder for missing dates.
SHIPPING_PLACEHOLDER = date(2000, 1, 1)


def quarter_start(date_col: ColumnOrName) -> Column:
    return trunc(to_date(date_col), "quarter")


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(to_date(date_col), "month")


def first_of_month(year: str, month: str) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    is_valid = col(year).between(1, 9999) & col(month).between(1, 12)
    return make_date(when(is_valid, col(year)), col(month), lit(1))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, so 23:59 to 00:01 is one day."""
    return datediff(to_date(end), to_date(start))


def months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, so 31 January to 1 February is one month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def to_local_date(
    utc_timestamp: ColumnOrName, time_zone: str = BUSINESS_ZONE
) -> Column:
    """Convert a timezone-naive UTC timestamp to its date in ``time_zone``."""
    return to_date(convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp))


def placeholder_to_null(
    timestamp_col: str, placeholder: date = SHIPPING_PLACEHOLDER
) -> Column:
    """Replace timestamps at or before the missing-date placeholder with null."""
    return when(col(timestamp_col) > placeholder, col(timestamp_col))
