"""Deduplicate dispute notices to the current chargeback for each invoice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct

from recoup.functions.text import normalize_text, is_blank
from recoup.operators.picking import Order, last_per_key, nulls_last
from recoup.plans.disputes.currency import convert_at_daily_rate
from recoup.runtime.scratch import materialized
from recoup.sources.catalog import Sources
from recoup.sources.stored import Warehouse

# Start date for chargeback reporting.
FIRST_NOTICE_DATE = date(2017, 1, 1)

# Terminal statuses: the bank either dropped the dispute or reversed the payment.
WON, LOST = "Dropped", "Charged back"

# Sentinel values the dispute system uses for unset dates.
UNSETTLED_DATE = date(1970, 1, 1)
NOT_CHARGED_BACK_DATE = date(1971, 1, 1)

_REGISTER_COLUMNS = ("id", "status", "amount", "currency", "receivedate", "reasoncode")


def notice_sort_order() -> Order:
    """Return the sort keys for selecting the latest notice; a null date ranks as the latest."""
    return [*nulls_last("receivedate"), "id"]


def filter_invoiced_notices(chargebacks: DataFrame) -> DataFrame:
    return chargebacks.where(col("invoice") != "")


def with_sale_key(df: DataFrame) -> DataFrame:
    """Drop rows with a blank invoice and add ``sale``, the normalized cross-system join key."""
    return df.where(~is_blank("invoice")).withColumn("sale", normalize_text("invoice"))


def get_current_notices(
    sources: Sources, as_of: date, since: date = FIRST_NOTICE_DATE
) -> DataFrame:
    """Return each invoice's latest notice if it was received between ``since`` and ``as_of``.

    The date filter runs after deduplication, so an invoice with an undated or future notice is
    excluded rather than reported in a stale state.
    """
    latest = last_per_key(
        filter_invoiced_notices(sources["chargebacks"]), "invoice", notice_sort_order()
    )
    return latest.where(col("receivedate").between(since, as_of))


def current_chargebacks(
    sources: Sources, as_of: date, since: date = FIRST_NOTICE_DATE
) -> DataFrame:
    """Return current notices converted at the receipt date's rate, as in the chargeback tables."""
    columns = list(sources["chargebacks"].columns)
    columns.insert(columns.index("currency") + 1, "converted")
    notices = get_current_notices(sources, as_of, since)
    return convert_at_daily_rate(notices, sources.lookup("fx")).select(*columns)


class ChargebackRegister:
    """An incrementally updated table of each invoice's current notice.

    A separate log table stores each distinct notice, sorted by invoice. An invoice's row is always
    recomputed from the log, so merges are idempotent: batches may overlap, repeat, arrive out of
    order or be retried after an interruption.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._log = warehouse.table("chargeback_notices", sort_by="invoice")
        self._current = warehouse.keyed_table("current_chargebacks", ["invoice"])

    def current(self) -> DataFrame:
        """Return one row per invoice, with its number of distinct notices in ``versions``."""
        return self._current.read()

    def merge(self, batch: DataFrame) -> None:
        """Upsert the invoices in ``batch`` without rewriting other invoices."""
        notices = filter_invoiced_notices(batch).select("invoice", *_REGISTER_COLUMNS)
        self._log.create(notices.schema)
        existing = self._log.look_up(notices).withColumn("logged", lit(True))
        combined = existing.unionByName(notices.withColumn("logged", lit(False)))
        deduplicated = combined.groupBy(*notices.columns).agg(
            bool_or("logged").alias("logged")
        )
        with materialized(deduplicated) as history:
            self._log.append(history.where(~col("logged")))
            updates = history.groupBy("invoice").agg(
                max_by(struct(*_REGISTER_COLUMNS), struct(*notice_sort_order())).alias(
                    "notice"
                ),
                count("*").alias("versions"),
            )
            self._current.upsert(updates.select("invoice", "notice.*", "versions"))
