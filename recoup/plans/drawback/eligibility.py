"""Determine which exported units qualify for a duty refund."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from recoup.functions import ColumnOrName
from recoup.functions.amounts import sum_amounts
from recoup.functions.dates import days_between, quarter_start
from recoup.operators.joins import left_join_many
from recoup.periods import Period
from recoup.plans.drawback.history import (
    HISTORY_TABLES,
    get_dispatched_units,
    is_exported_in,
    mask_details_outside_window,
    build_serial_history,
)
from recoup.plans.drawback.origin import (
    ORIGIN_COLUMNS,
    get_latest_receipts,
    get_received_units,
    with_factory_orders,
)
from recoup.plans.drawback.parameters import MAX_DAYS_TO_EXPORT, ClaimTerms
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources

EXPORT_TABLES = (*HISTORY_TABLES, "inventory_items", "po_lines")

# History columns needed to check a serial's age at export.
_AGE_COLUMNS = ("serial", "firstshipmentcountry_us", "firstintlshipmentdate")


def find_eligible_exports(
    sources: Sources, window: Period, terms: ClaimTerms = ClaimTerms()
) -> DataFrame:
    """Return own-brand units whose latest shipment was exported in ``window``, once per origin.

    Unless its first shipment is known to be international, a unit must have shipped abroad within
    ``terms.max_days`` of its receipt.
    """
    sources.require(*EXPORT_TABLES)
    units = mask_details_outside_window(
        get_dispatched_units(sources["shipped_units"]), window
    )
    serials = materialize(
        get_exported_units(sources, window).select("serial").distinct()
    )
    history = build_serial_history(
        units.join(serials, "serial", "left_semi"), sources, few=True
    )
    return select_eligible_exports(
        history, window.contains("exportdate"), sources, terms
    )


def get_exported_units(sources: Sources, window: Period) -> DataFrame:
    """Return units shipped abroad in ``window``. History is needed only for these serials."""
    units = get_dispatched_units(sources["shipped_units"]).where(
        is_exported_in(window) & _has_shipped()
    )
    foreign_countries = sources.lookup("country", "shippingcountry").where(_is_abroad())
    return units.join(foreign_countries, "shippingcountry", "left_semi")


def select_eligible_exports(
    history: DataFrame, in_window: Column, sources: Sources, terms: ClaimTerms
) -> DataFrame:
    """Filter a serial history to eligible rows and add the export price and origin columns."""
    exports = history.where(reduce(and_, _shipment_checks(in_window).values()))
    receipts = get_received_units(sources["inventory_items"], terms.first_receipt).drop(
        "unit_cost"
    )
    with_receipts = left_join_many(exports, receipts, "serial")
    with_origins = with_factory_orders(
        with_receipts.where(_is_exported_in_time(terms.max_days)), sources["po_lines"]
    )
    history_columns = [name for name in history.columns if name != "serial"]
    return with_origins.select(
        *history_columns, col("ssales").alias("exportprice"), *ORIGIN_COLUMNS
    ).distinct()


def build_eligibility_funnel(
    sources: Sources, window: Period, max_days: int = MAX_DAYS_TO_EXPORT
) -> DataFrame:
    """Aggregate serial counts and sales value by export quarter and first failed eligibility check."""
    sources.require(*HISTORY_TABLES, "inventory_items")
    units = get_dispatched_units(sources["shipped_units"])
    product_totals = build_serial_history(
        units, sources, summary=lambda df: _preaggregate_serials(df, window)
    )
    checks = _shipment_checks(col("in_window"))
    first_failure = coalesce(
        *[when(~check.eqNullSafe(True), stage) for stage, check in checks.items()]
    )
    check_totals = _totals(
        product_totals, "quarter", first_failure.alias("failure"), *_AGE_COLUMNS
    )
    # The latest receipt gives the shortest time to export, so it passes whenever any receipt does.
    with_receipts = check_totals.join(
        get_latest_receipts(sources["inventory_items"]), "serial", "left"
    )
    age_stage = when(_is_exported_in_time(max_days), "eligible").otherwise(
        "age_not_proven"
    )
    return _totals(
        with_receipts, "quarter", coalesce("failure", age_stage).alias("stage")
    )


def _preaggregate_serials(history: DataFrame, window: Period) -> DataFrame:
    """Pre-aggregate serials with identical check inputs to shrink the product and receipt joins.

    The product and serial join keys are set to null unless their join can still affect the stage.
    """
    is_exported = _is_abroad() & _has_shipped()
    in_window = window.contains("exportdate")
    needs_receipt = (
        is_exported & in_window & ~_is_first_shipment_abroad().eqNullSafe(True)
    )
    return _totals(
        history.withColumns({"serials": lit(1), "sales_value": col("ssales")}),
        quarter_start("exportdate").alias("quarter"),
        "us",
        "sstatus",
        in_window.alias("in_window"),
        *_null_unless(is_exported, "productcode", "firstshipmentcountry_us"),
        *_null_unless(needs_receipt, "serial", "firstintlshipmentdate"),
    )


def _null_unless(condition: Column, *column_names: str) -> list[Column]:
    return [when(condition, col(name)).alias(name) for name in column_names]


def _totals(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    serial_count = coalesce(F.sum("serials"), lit(0)).alias("serials")
    return df.groupBy(*keys).agg(
        serial_count, sum_amounts("sales_value").alias("sales_value")
    )


def _shipment_checks(in_window: Column) -> dict[str, Column]:
    """Return the conditions a serial's latest shipment must satisfy, keyed by failure reason."""
    return {
        "not_abroad": _is_abroad(),
        "not_shipped": _has_shipped(),
        "not_own_brand": col("isportfolio") == 1,
        "outside_window": in_window,
    }


def _is_abroad() -> Column:
    return col("us") == 0


def _has_shipped() -> Column:
    return col("sstatus") == "shipped"


def _is_first_shipment_abroad() -> Column:
    return col("firstshipmentcountry_us") == 0


def _is_exported_in_time(max_days: int) -> Column:
    days_to_export = days_between("receivedate", "firstintlshipmentdate")
    return _is_first_shipment_abroad() | (days_to_export <= max_days)
