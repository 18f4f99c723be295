"""Streaming aggregation of chargeback notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, max_by, struct, when

from recoup.functions.amounts import sum_amounts
from recoup.operators import union_all
from recoup.operators.picking import last_per_key
from recoup.plans.disputes.notices import filter_invoiced_notices, notice_sort_order
from recoup.runtime.scratch import materialized
from recoup.sources.schemas import (
    BIGINT,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from recoup.sources.stored import Warehouse
from recoup.streaming.job import StreamJob, build_batch_metadata, is_batch_committed

TOTALS_SCHEMA = build_schema(
    status=TEXT, currency=TEXT, invoices=BIGINT, amount=MONEY_TOTAL
)
_NOTICE_SCHEMA = build_schema(
    invoice=TEXT,
    id=BIGINT,
    receivedate=TIMESTAMP,
    status=TEXT,
    currency=TEXT,
    amount=MONEY,
)


class StatusTotals(StreamJob):
    """Maintain totals by status and currency using the latest notice for each invoice.

    Each micro-batch subtracts superseded notices from the totals and adds the latest ones, which
    limits reads, shuffles and writes to roughly the affected invoices.
    """

    name = "chargeback_status_totals"
    reads = "chargebacks"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._notices = warehouse.keyed_table("chargeback_status_notices", ["invoice"])
        self._notices.create(_NOTICE_SCHEMA)
        self._totals = warehouse.table(self.name)
        self._totals.create(TOTALS_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        return filter_invoiced_notices(df).select(*_NOTICE_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self._notices, batch_id):
            return
        stored_notices = self._notices.look_up(batch_df).withColumn("stored", lit(True))
        notice = struct(*_NOTICE_SCHEMA.names)
        sort_key = struct(*notice_sort_order())
        invoices = (
            stored_notices.unionByName(batch_df, allowMissingColumns=True)
            .groupBy("invoice")
            .agg(
                F.max(when(col("stored"), notice)).alias("former"),
                max_by(notice, sort_key).alias("present"),
            )
        )
        with materialized(invoices.where(~equal_null("former", "present"))) as changes:
            previous_notices = changes.where(col("former").isNotNull()).select(
                "former.*"
            )
            latest_notices = changes.select("present.*")
            # Commit totals first: until the notices are committed, a retry sees the same changes.
            if not is_batch_committed(self._totals, batch_id):
                totals = _update_totals(
                    self._totals.read(), previous_notices, latest_notices
                )
                self._totals.replace(totals, build_batch_metadata(batch_id))
            self._notices.upsert(latest_notices, build_batch_metadata(batch_id))

    def result(self) -> DataFrame:
        return self._totals.read()


def _update_totals(
    totals: DataFrame, previous_notices: DataFrame, latest_notices: DataFrame
) -> DataFrame:
    combined_df = union_all(
        [
            totals,
            _to_signed_deltas(previous_notices, -1),
            _to_signed_deltas(latest_notices, 1),
        ]
    )
    updated_totals = combined_df.groupBy("status", "currency").agg(
        F.sum("invoices").alias("invoices"), sum_amounts("amount").alias("amount")
    )
    return updated_totals.where(col("invoices") > 0)


def _to_signed_deltas(notices: DataFrame, sign: int) -> DataFrame:
    delta_columns = {"invoices": lit(sign), "amount": col("amount") * sign}
    return notices.withColumns(delta_columns).select(*TOTALS_SCHEMA.names)
