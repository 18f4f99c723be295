"""Normalize serial numbers and style codes, whose formats differ between source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    lit,
    replace,
    substring,
    to_date,
    trim,
    upper,
)

from recoup.functions import ColumnOrName
from recoup.functions.text import normalize_code, empty_to_null, remove_spaces

SERIAL_PREFIX = "s"
STOCK_SERIAL_LENGTH = 30
MEXICO_SUFFIX = "-MX"

# Parcels leave the country this many days after dispatch.
EXPORT_LAG_DAYS = 1


def normalize_shipped_serial(serial_number: ColumnOrName) -> Column:
    """Normalize a shipped or claimed unit's serial number by removing every lowercase 's'."""
    return replace(serial_number, lit(SERIAL_PREFIX))


def normalize_stock_serial(serial_number: ColumnOrName) -> Column:
    """Truncate a received unit's serial number to the length used for matching claims."""
    return substring(serial_number, 1, STOCK_SERIAL_LENGTH)


def format_serial(serial_number: ColumnOrName) -> Column:
    """Add the prefix used on claims to a normalized serial number."""
    return concat(lit(SERIAL_PREFIX), serial_number)


def purchase_style(style_code: str, style_number: str, color: str) -> Column:
    """Return a purchase line's style code, falling back to its style number plus colour."""
    fallback_code = concat(replace(trim(style_number), lit(" "), lit("-")), trim(color))
    return coalesce(normalize_style_code(style_code), upper(fallback_code))


def normalize_style_code(style_code: ColumnOrName) -> Column:
    """Uppercase the code and remove all spaces, returning null if the result is empty."""
    return upper(empty_to_null(remove_spaces(style_code)))


def is_mexican_order(factory_po_number: ColumnOrName) -> Column:
    """Check whether a factory order is for Mexico. Any other suffix, or none, means the US."""
    return coalesce(
        normalize_code(factory_po_number).endswith(MEXICO_SUFFIX), lit(False)
    )


def export_date(dispatched_at: ColumnOrName) -> Column:
    return date_add(to_date(dispatched_at), EXPORT_LAG_DAYS)
