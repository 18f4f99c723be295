"""Collect the supporting records that a customs audit requires for each filed claim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, to_date, when

from recoup.functions.goods import export_date, normalize_shipped_serial
from recoup.functions.text import empty_to_null, remove_spaces
from recoup.operators.joins import enrich, semi_join
from recoup.operators.picking import last_per_key, first_per_key, nulls_last
from recoup.plans.drawback.origin import get_received_units, with_factory_orders
from recoup.plans.drawback.parameters import FIRST_RECEIPT
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources
from recoup.sources.schemas import TIMESTAMP

_CLAIM_COLUMNS = ("serialnumber", "exportdate", "stylecode", "entry_no")
_EXPORT_KEY = ["serial", "exportdate"]
_PARCEL_COLUMNS = ("shipmentid", "trackingnumber", "deliverydate")
_RECEIPT_COLUMNS = ("receivedate", "masterfponum", "ponum")

# Maps each link in the audit trail, in order, to the column that is null when it is missing.
_EVIDENCE_LINK_COLUMNS = {
    "shipment": "shipmentid",
    "receipt": "receivedate",
    "factory_order": "masterfponum",
    "import_line": "import_date",
}


def build_evidence_trail(sources: Sources, filed_claims: DataFrame) -> DataFrame:
    """Return each distinct claim with its parcel, receipt, import date and first ``missing`` link.

    Uses the serial's last parcel on the day before export and its latest receipt before export.
    The import date is the earliest for the entry and style, or null if that is after the export.
    """
    claims = filed_claims.select(*_CLAIM_COLUMNS).distinct()
    claims = claims.withColumn(
        "serial", empty_to_null(normalize_shipped_serial("serialnumber"))
    )
    exports = materialize(claims.select(*_EXPORT_KEY).distinct())
    imports = (
        sources["import_lines"]
        .groupBy("entry_no", remove_spaces("stylecode").alias("style"))
        .agg(F.min("import_date").alias("first_import"))
        .where((col("entry_no") != "") & (col("style") != ""))
    )
    trail = claims.join(_match_parcels(sources, exports), _EXPORT_KEY, "left")
    trail = trail.join(_match_receipts(sources, exports), _EXPORT_KEY, "left")
    trail = trail.withColumn("style", remove_spaces("stylecode"))
    valid_import_date = when(
        col("first_import") <= col("exportdate"), col("first_import")
    )
    trail = enrich(trail, imports, ["entry_no", "style"]).withColumn(
        "import_date", valid_import_date
    )
    missing = coalesce(
        *[when(isnull(column), link) for link, column in _EVIDENCE_LINK_COLUMNS.items()]
    )
    return trail.select(
        *_CLAIM_COLUMNS,
        *_PARCEL_COLUMNS,
        *_RECEIPT_COLUMNS,
        "import_date",
        missing.alias("missing"),
    )


def _match_parcels(sources: Sources, exports: DataFrame) -> DataFrame:
    units = sources["shipped_units"].select(
        normalize_shipped_serial("serialnumber"), export_date("rdate"), "shipmentid"
    )
    claimed_units = semi_join(
        units.toDF(*_EXPORT_KEY, "shipmentid"), exports, _EXPORT_KEY
    )
    matched_parcels = claimed_units.join(
        sources["shipments"].select(*_PARCEL_COLUMNS), "shipmentid"
    )
    return last_per_key(matched_parcels, _EXPORT_KEY, ["shipmentid"])


def _match_receipts(sources: Sources, exports: DataFrame) -> DataFrame:
    """Return the latest receipt before each export, deduplicating by serial and day before joining."""
    received_units = get_received_units(sources["inventory_items"])
    units = received_units.withColumn("serial", normalize_shipped_serial("serial"))
    origins = with_factory_orders(
        semi_join(units, exports, "serial"), sources["po_lines"]
    )
    origins = origins.select(
        "serial", to_date("receivedate").alias("day"), *_RECEIPT_COLUMNS
    )
    latest_first = lit(FIRST_RECEIPT).cast(TIMESTAMP) - col("receivedate")
    sort_order = [latest_first, *nulls_last("masterfponum", "ponum")]
    daily_receipts = enrich(
        exports,
        first_per_key(origins, ["serial", "day"], sort_order),
        "serial",
        "inner",
    )
    prior_receipts = daily_receipts.where(col("day") < col("exportdate")).drop("day")
    return first_per_key(prior_receipts, _EXPORT_KEY, sort_order)
