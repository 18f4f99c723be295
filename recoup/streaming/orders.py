"""Streaming jobs for verified orders and the order log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, explode, sequence, to_date, when

from recoup.functions.amounts import sum_amounts, safe_ratio
from recoup.operators.joins import join_many
from recoup.plans.orders.facts import is_address_edit, is_score
from recoup.plans.orders.outcomes import get_decided_orders, is_shipped
from recoup.runtime.scratch import materialized
from recoup.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, TIMESTAMP, build_schema
from recoup.sources.stored import Warehouse
from recoup.streaming.dated_log import DatedLog
from recoup.streaming.job import (
    AggregateJob,
    StreamJob,
    build_batch_metadata,
    is_batch_committed,
)

# Alert on address edits made within ALERT_DELAY after a fraud score of at least ALERT_SCORE.
ALERT_DELAY = timedelta(hours=24)
ALERT_SCORE = 0.2

ALERT_SCHEMA = build_schema(
    score_id=BIGINT,
    change_id=BIGINT,
    transactionid=BIGINT,
    pfraud=DOUBLE,
    fieldname=TEXT,
    scored_at=TIMESTAMP,
    changed_at=TIMESTAMP,
)
_EVENT_SCHEMA = build_schema(
    log_id=BIGINT,
    feed=TEXT,
    transactionid=BIGINT,
    pfraud=DOUBLE,
    fieldname=TEXT,
    logged_at=TIMESTAMP,
    day=DATE,
)


class DailyAcceptance(AggregateJob):
    """Maintain daily totals of decided and shipped orders by site and region.

    State holds one row per day, site and region, so orders are counted however late they arrive.
    """

    name = "daily_acceptance"
    reads = "order_reviews"
    keys = ("orderdate", "site", "region")

    def transform(self, df: DataFrame) -> DataFrame:
        grouped_orders = get_decided_orders(df).groupBy(*self.keys)
        return grouped_orders.agg(
            count("invoice").alias("orders"),
            sum_amounts("amount").alias("amount"),
            count(when(is_shipped(), col("invoice"))).alias("shippedorders"),
            sum_amounts("amount", is_shipped()).alias("shippedamount"),
        ).withColumn("acceptance", safe_ratio("shippedamount", "amount"))


class AddressChangeAlerts(StreamJob):
    """Emit one alert per pair of a high fraud score and an address edit up to a day later.

    Events may arrive out of order. The alert is emitted in the batch that completes the pair.
    """

    name = "address_change_alerts"
    reads = "order_log"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._events = DatedLog(
            warehouse, "address_change_events", _EVENT_SCHEMA, "day"
        )
        self._alerts = warehouse.table(self.name)
        self._alerts.create(ALERT_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        is_high_score = is_score() & col("pfraud").between(ALERT_SCORE, 1.0)
        return (
            df.where(is_high_score | is_address_edit())
            .dropna(subset=["objectid", "logged_at"])
            .withColumns(
                {"transactionid": col("objectid"), "day": to_date("logged_at")}
            )
            .select(*_EVENT_SCHEMA.names)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._events.holds(batch_id):
            return
        existing_df = self._events.around(batch_df, margin=ALERT_DELAY.days)
        with materialized(
            batch_df.distinct().join(existing_df, "log_id", "left_anti")
        ) as new_df:
            # Write alerts first: a retry can only recompute them until the events are committed.
            if not is_batch_committed(self._alerts, batch_id):
                alerts_df = _alerts(new_df, existing_df.unionByName(new_df)).union(
                    _alerts(existing_df, new_df)
                )
                self._alerts.append(alerts_df, build_batch_metadata(batch_id))
            self._events.append(new_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


def _alerts(score_events_df: DataFrame, edit_events_df: DataFrame) -> DataFrame:
    """Join scores to edits in the alert window. Joining on day reduces skew from hot orders."""
    scores_df = score_events_df.where(is_score()).select(
        "transactionid",
        explode(sequence("day", date_add("day", ALERT_DELAY.days))).alias("day"),
        col("log_id").alias("score_id"),
        col("logged_at").alias("scored_at"),
        "pfraud",
    )
    edits_df = edit_events_df.where(is_address_edit()).select(
        "transactionid",
        "day",
        col("log_id").alias("change_id"),
        col("logged_at").alias("changed_at"),
        "fieldname",
    )
    in_alert_window = col("changed_at").between(
        col("scored_at"), col("scored_at") + ALERT_DELAY
    )
    return (
        join_many(scores_df, edits_df, ["transactionid", "day"])
        .where(in_alert_window)
        .to(ALERT_SCHEMA)
    )
