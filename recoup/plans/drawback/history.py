"""Build the shipment history of each serial number."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from recoup.functions.dates import SHIPPING_PLACEHOLDER, days_between
from recoup.functions.goods import (
    EXPORT_LAG_DAYS,
    export_date,
    format_serial,
    normalize_shipped_serial,
)
from recoup.functions.text import normalize_code
from recoup.operators.joins import enrich
from recoup.operators.ordering import sequence_within_groups
from recoup.operators.picking import last_per_key, nulls_last
from recoup.operators.skew import find_skewed_keys, split_by_skew
from recoup.periods import Period
from recoup.sources.catalog import Sources

HISTORY_TABLES = ("shipped_units", "shipments", "order_headers", "products", "lookups")

HISTORY_COLUMNS = (
    "serialnumber",
    "invoice",
    "transactionid",
    "shipmentid",
    "trackingnumber",
    "sstatus",
    "sitename",
    "customercountry",
    "customercountrycode",
    "us",
    "dispatchdate",
    "exportdate",
    "deliverydate",
    "productcode",
    "productname",
    "isportfolio",
    "ssales",
    "cost",
    "shippingoption",
    "firstshipmentcountry_us",
    "firstintlshipmentdate",
)

# A serial's latest shipment is the one that sorts last by these columns.
_RECENCY_ORDER = (
    "rdate",
    "shipmentid",
    "invoice",
    "transactionid",
    "sstatus",
    "sitename",
    "customercountry",
    "productcode",
    "ssales",
)
_SHIPPING_COLUMNS = ("trackingnumber", "deliverydate", "cost")
_PARCEL_COLUMNS = (*_SHIPPING_COLUMNS, "shippingoption")


def get_dispatched_units(shipped_units: DataFrame) -> DataFrame:
    """Return dispatched units that have a serial number, adding the normalized ``serial``."""
    return shipped_units.withColumn(
        "serial", normalize_shipped_serial("serialnumber")
    ).where((col("rdate") >= SHIPPING_PLACEHOLDER) & (col("serial") != ""))


def is_exported_in(window: Period) -> Column:
    """Return a filter for export dates in ``window`` that supports predicate pushdown."""
    return window.shifted(days=-EXPORT_LAG_DAYS).contains("rdate")


def mask_details_outside_window(units: DataFrame, window: Period) -> DataFrame:
    """Return all dispatched ``units``, with detail columns set to null outside ``window``.

    Histories that end in the window need only the serial, date, country and ID of shipments
    outside it. Pruning the other columns avoids reading and shuffling them.
    """
    in_window = is_exported_in(window)
    pruned_units = units.where(~in_window).select(
        "serial", "rdate", "shipmentid", "shippingcountry"
    )
    return units.where(in_window).unionByName(pruned_units, allowMissingColumns=True)


def build_serial_history(
    units: DataFrame,
    sources: Sources,
    per: Sequence[str] = (),
    *,
    few: bool = False,
    summary: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per dispatched serial with its latest, first and first international shipment.

    Returned units are resold, and duty is refunded only if the unit ultimately stays abroad. Units
    with no matching parcel or order are excluded. ``per`` adds columns to the grouping key. Set
    ``few`` when ``units`` is a small subset of all units; it affects only the query plan.

    Most serials ship once, so partial aggregation before the shuffle would only widen the rows.
    It is used only with ``few`` and for skewed serials, such as a placeholder on millions of rows.
    Lookups are deduplicated up front to the maximum row per key, which gives the same result as
    joining every duplicate and allows products to be joined last.

    Aggregate reports can pass a ``summary`` function. It receives the history without parcel or
    product columns, and its output is returned instead, joined to products on ``productcode``.
    """
    with_parcel = summary is None

    def build_history(subset: DataFrame, by_serial: bool) -> DataFrame:
        enriched_units = _join_shipment_details(
            subset, sources, few, by_serial=by_serial, with_parcel=with_parcel
        )
        return _aggregate_history(enriched_units, sources, per, with_parcel)

    skewed_keys = None if few else find_skewed_keys(units, "serial")
    if skewed_keys is None:
        history = build_history(units, by_serial=not few)
    else:
        unskewed_units, skewed_units = split_by_skew(units, skewed_keys)
        history = build_history(unskewed_units, by_serial=True).union(
            build_history(skewed_units, by_serial=False)
        )
    derived_columns = {
        "serialnumber": format_serial("serial"),
        "dispatchdate": to_date("rdate"),
        "exportdate": export_date("rdate"),
    }
    if summary is not None:
        return enrich(
            summary(history.withColumns(derived_columns)),
            _build_product_lookup(sources),
            "productcode",
        )
    with_products = enrich(history, _build_product_lookup(sources), "productcode")
    return with_products.withColumns(derived_columns).select(
        *per, "serial", *HISTORY_COLUMNS
    )


def get_first_intl_shipments(units: DataFrame, sources: Sources) -> DataFrame:
    """Return ``firstintlshipmentdate`` for serials that have one, without building full history."""
    intl_shipments = _join_shipment_details(units, sources).where(
        _is_abroad_or_unknown()
    )
    return intl_shipments.groupBy("serial").agg(
        F.min("rdate").alias("firstintlshipmentdate")
    )


def number_shipments_per_serial(units: DataFrame) -> DataFrame:
    """Return the distinct shipments of the dispatched ``units``, numbered within each serial."""
    shipments = sequence_within_groups(
        units.select("serial", "rdate", "shipmentid", "shippingcountry"),
        "serial",
        ["rdate", *nulls_last("shipmentid", "shippingcountry")],
        previous=["rdate", "shippingcountry"],
        distinct=True,
    )
    return shipments.select(
        format_serial("serial").alias("serialnumber"),
        col("position").cast("int").alias("trip_no"),
        col("group_size").alias("trips"),
        "rdate",
        "shipmentid",
        "shippingcountry",
        col("previous_shippingcountry").alias("previous_country"),
        days_between("previous_rdate", "rdate").alias("gap_days"),
    )


def _aggregate_history(
    enriched_units: DataFrame, sources: Sources, per: Sequence[str], with_parcel: bool
) -> DataFrame:
    """Compute each serial's latest-shipment and first-shipment columns in a single aggregation."""
    shipments = enrich(enriched_units, _build_site_lookup(sources), "ordertype")
    first_shipment = F.min(struct("rdate", "shipmentid", *nulls_last("least_us")))
    aggregations = {
        "latest": F.max(struct(*_RECENCY_ORDER, "customercountrycode", "us"))
    }
    if with_parcel:
        # Separate from ``latest`` so the parcel columns are pruned when a report doesn't use them.
        aggregations["parcel"] = max_by(
            struct(*_PARCEL_COLUMNS), struct("rdate", "shipmentid")
        )
    history = shipments.groupBy(*per, "serial").agg(
        *[expr.alias(name) for name, expr in aggregations.items()],
        first_shipment["least_us"].alias("firstshipmentcountry_us"),
        F.min(when(_is_abroad_or_unknown(), col("rdate"))).alias(
            "firstintlshipmentdate"
        ),
    )
    return history.select("*", *[f"{name}.*" for name in aggregations])


def _join_shipment_details(
    units: DataFrame,
    sources: Sources,
    few: bool = False,
    *,
    by_serial: bool = False,
    with_parcel: bool = True,
) -> DataFrame:
    """Add parcel and country columns, dropping units with no matching parcel or order.

    ``by_serial`` repartitions the units by serial before joining the country lookup.
    Parcel columns may be omitted if ``with_parcel`` is false.
    """
    order_key = col("transactionid").alias("parcel_order")
    parcels = sources["shipments"].select("shipmentid", order_key, *_SHIPPING_COLUMNS)
    orders = sources["order_headers"].select(order_key, "shippingoption")
    matched_parcels = parcels.join(orders, "parcel_order")
    if by_serial and not with_parcel:
        return _join_countries(_drop_unmatched_units(units, matched_parcels), sources)
    if by_serial:
        return _join_countries(
            units.join(matched_parcels, "shipmentid").repartition("serial"), sources
        )
    with_countries = _join_countries(units, sources)
    if few:
        return with_countries.join(parcels, "shipmentid").join(orders, "parcel_order")
    return with_countries.join(matched_parcels, "shipmentid")


def _drop_unmatched_units(units: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return units with a match in ``parcels``, repartitioned by serial.

    Only keys are shuffled for the anti join. Unmatched keys are unioned back in as marker rows
    that flag the units to drop.
    """
    keys = ["serial", "shipmentid"]
    unmatched_keys = units.select(*keys).join(parcels, "shipmentid", "left_anti")
    with_markers = units.unionByName(
        unmatched_keys.withColumn("stray", lit(True)), allowMissingColumns=True
    )
    is_unmatched = F.max("stray").over(Window.partitionBy(*keys))
    flagged_units = with_markers.repartition("serial").withColumn("stray", is_unmatched)
    return flagged_units.where(isnull("stray")).drop("stray")


def _join_countries(units: DataFrame, sources: Sources) -> DataFrame:
    column_renames = {"invoicenum": "invoice", "shippingcountry": "customercountry"}
    return enrich(
        units.withColumnsRenamed(column_renames),
        _build_country_lookup(sources),
        "customercountry",
    )


def _build_site_lookup(sources: Sources) -> DataFrame:
    order_types = sources.lookup("site", "ordertype").groupBy("ordertype")
    return order_types.agg(F.max("sitename").alias("sitename"))


def _build_country_lookup(sources: Sources) -> DataFrame:
    max_row = F.max(struct("countrycode", "us"))
    countries_by_name = sources.lookup("country", "customercountry").groupBy(
        "customercountry"
    )
    return countries_by_name.agg(
        max_row["countrycode"].alias("customercountrycode"),
        max_row["us"].alias("us"),
        F.min("us").alias("least_us"),
        bool_and(col("us").eqNullSafe(1)).alias("surely_us"),
    )


def _is_abroad_or_unknown() -> Column:
    """Return a filter for non-US destinations, including countries missing from the lookup."""
    return ~col("surely_us").eqNullSafe(True)


def _build_product_lookup(sources: Sources) -> DataFrame:
    products = sources["products"].select(
        normalize_code("code").alias("productcode"),
        col("name").alias("productname"),
        "isportfolio",
    )
    return last_per_key(products, "productcode", ["productname", "isportfolio"])
