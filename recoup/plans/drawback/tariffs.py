"""Select the import lines that can support a claim, as a direct match or as a substitute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, unix_date, when

from recoup.functions.text import remove_spaces
from recoup.operators.ordering import sequence_within_groups
from recoup.operators.picking import Order, first_per_key, nulls_last
from recoup.sources.catalog import Sources

# Customs declaration columns. Also used as ascending tie-breakers between lines, in this order.
_DECLARATION_COLUMNS = (
    "entry_no",
    "hs_code",
    "hs_code2",
    "adv_rate",
    "adv_rate2",
    "unit_1",
    "description",
)
_STYLE_ORDER_KEY = ("stylecode", "po_numbers")
_STYLE_ENTRY_ORDER_KEY = ["stylecode", "entry_no", "po_numbers"]


def normalize_style_codes(import_lines: DataFrame) -> DataFrame:
    """Remove the spaces that older import entries have in ``stylecode``."""
    return import_lines.withColumn("stylecode", remove_spaces("stylecode"))


def get_allowed_lines(sources: Sources) -> DataFrame:
    """Return the import lines with a claimable tariff code."""
    allowed_codes = sources.lookup("tariff", "hs_code")
    return normalize_style_codes(sources["import_lines"]).join(
        allowed_codes, "hs_code", "left_semi"
    )


def rank_lines_by_recency(lines: DataFrame) -> DataFrame:
    """Assign each line a row number ``rn`` within its style and purchase order, newest first."""
    ranked = sequence_within_groups(lines, _STYLE_ORDER_KEY, _newest_first())
    row_number = col("position").cast("int").alias("rn")
    return ranked.select(
        *_DECLARATION_COLUMNS, "import_date", *_STYLE_ORDER_KEY, row_number
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest line per style and purchase order without ranking every line."""
    return first_per_key(lines, _STYLE_ORDER_KEY, _newest_first())


def get_first_dutiable_entries(lines: DataFrame) -> DataFrame:
    """Return each style's earliest dutiable entry and the order on it with the highest rate."""
    dutiable_import_date = when(col("adv_rate") > 0, col("import_date"))
    rate_sort_key = struct(*_highest_rate_first("po_numbers"))
    entries = lines.groupBy("stylecode", "entry_no").agg(
        F.max("adv_rate").alias("highest_rate"),
        F.min(dutiable_import_date).alias("import_date"),
        min_by("po_numbers", rate_sort_key).alias("po_numbers"),
    )
    dutiable = entries.where(col("highest_rate") > 0).drop("highest_rate")
    first_entries = first_per_key(
        dutiable, "stylecode", nulls_last("import_date", "entry_no")
    )
    return first_entries.dropna(subset=["stylecode", "entry_no"])


def get_substitute_lines(lines: DataFrame) -> DataFrame:
    """Return the highest-rate line per tariff code on each style's first dutiable entry and order.

    A style has at most one row per allowed tariff code. If the selected purchase order is null,
    it has a single row with only the style and entry number populated.
    """
    highest_rate_lines = first_per_key(
        lines,
        [*_STYLE_ENTRY_ORDER_KEY, "hs_code"],
        _highest_rate_first(*_DECLARATION_COLUMNS),
    )
    first_entries = get_first_dutiable_entries(lines).select(*_STYLE_ENTRY_ORDER_KEY)
    other_columns = [name for name in _DECLARATION_COLUMNS if name != "hs_code"]
    return first_entries.join(
        highest_rate_lines, _STYLE_ENTRY_ORDER_KEY, "left"
    ).select("stylecode", "hs_code", *other_columns)


def _newest_first() -> Order:
    """Return sort keys for descending import date, with null dates first."""
    return [-unix_date("import_date"), *nulls_last(*_DECLARATION_COLUMNS)]


def _highest_rate_first(*tie_breakers: str) -> Order:
    """Return sort keys for descending duty rate, with null rates first."""
    return [-col("adv_rate"), *nulls_last(*tie_breakers)]
