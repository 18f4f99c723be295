"""Scheduler entry points. Each job takes directory paths, uses a warehouse and returns a DataFrame.

Dates default to today in the business time zone. Every job is safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from recoup.operators.text_model import WordModel
from recoup.periods import Period, business_today
from recoup.plans.disputes.calibration import Coverage, run_calibration
from recoup.plans.disputes.notices import ChargebackRegister
from recoup.plans.drawback.ledger import Ledger
from recoup.plans.drawback.parameters import (
    GENERAL_DESTINATIONS,
    MAX_DAYS_TO_EXPORT,
    SPECIAL_DESTINATIONS,
    Destinations,
    Pull,
    Scope,
    ClaimTerms,
)
from recoup.plans.drawback.runs import backfill, run_quarter
from recoup.plans.fraud import risk_model
from recoup.plans.fraud.reasons import ReasonModel
from recoup.plans.quality import tariff_codes
from recoup.sources.catalog import Sources, read_table
from recoup.sources.delimited import write_delimited
from recoup.sources.models import load_model
from recoup.sources.stored import Warehouse
from recoup.streaming.chargebacks import StatusTotals
from recoup.streaming.intake import ImportIngestion, read_import_line_stream
from recoup.streaming.job import read_table_stream
from recoup.streaming.orders import AddressChangeAlerts, DailyAcceptance
from recoup.streaming.shipments import ExportFeed, SerialState


class Stream(StrEnum):
    """Tables that can be updated incrementally from incoming Parquet files."""

    EXPORT_FEED = ExportFeed.name
    SERIAL_STATE = SerialState.name
    DAILY_ACCEPTANCE = DailyAcceptance.name
    ADDRESS_CHANGE_ALERTS = AddressChangeAlerts.name
    STATUS_TOTALS = StatusTotals.name


def claim_quarter(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    quarter: Period,
    pull_date: date | None = None,
    load: Destinations = GENERAL_DESTINATIONS,
    general: Destinations = GENERAL_DESTINATIONS,
    special: Destinations = SPECIAL_DESTINATIONS,
    max_days: int = MAX_DAYS_TO_EXPORT,
    broker_folder: str | None = None,
    backlog: Sequence[Scope] = (),
    export_window: Period | None = None,
    first_receipt: date = ClaimTerms.first_receipt,
    carrier: str = ClaimTerms.carrier,
    unit: str = ClaimTerms.unit,
) -> DataFrame:
    """Build a quarter's duty-drawback claim file from raw tables and return the ledger audit.

    Claims for the destinations in 'load' are loaded into the ledger. Those in 'general' are filed
    from this pull, and those in 'special' from any pull. If a broker folder is given, it must not
    already exist, and the quarter's claims are also written there as delimited files. Each backlog
    scope is loaded under the same pull date and filed instead of the special destinations.
    """
    pull = Pull(quarter, pull_date or business_today(), load, tuple(backlog))
    terms = ClaimTerms(export_window, max_days, first_receipt, carrier, unit)
    sources = Sources(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    result = run_quarter(sources, tables, pull, general, special, terms)
    if broker_folder:
        write_delimited(result.claim_lines, broker_folder)
    return result.audit


def replay_pulls(
    spark: SparkSession, data_dir: str, warehouse: str, pulls: Sequence[Pull]
) -> DataFrame:
    """Backfill the ledger by replaying past pulls in order, and count claims per pull date."""
    ledger = Ledger(Warehouse(spark, warehouse))
    backfill(Sources(spark, data_dir), ledger, pulls)
    return ledger.claims().groupBy("pull_date").count().orderBy("pull_date")


def calibrate(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    as_of: date | None = None,
    first_order_date: date = Coverage.first_order_date,
    first_cost_month: date = Coverage.first_cost_month,
    first_notice_date: date = Coverage.first_notice_date,
    report: str = Coverage.report,
) -> DataFrame:
    """Rebuild the three chargeback calibration tables and return a summary of each."""
    coverage = Coverage(first_order_date, first_cost_month, first_notice_date, report)
    return run_calibration(
        Sources(spark, data_dir), Warehouse(spark, warehouse), as_of, coverage
    )


def merge_chargebacks(
    spark: SparkSession, warehouse: str, batches: Sequence[str]
) -> DataFrame:
    """Upsert Parquet batches of notices into the table of current chargebacks per invoice."""
    register = ChargebackRegister(Warehouse(spark, warehouse))
    for path in batches:
        register.merge(read_table(spark, path, "chargebacks"))
    return register.current()


def take_in_imports(
    spark: SparkSession, inbox: str, warehouse: str, every: str | None = None
) -> DataFrame:
    """Ingest new broker files, quarantine invalid lines, and count lines by problem.

    Set 'every' to a trigger interval, such as '10 minutes', to keep polling the inbox.
    """
    lines_df = ImportIngestion(Warehouse(spark, warehouse)).run(
        read_import_line_stream(spark, inbox), every
    )
    return lines_df.groupBy("problem").count().orderBy("problem")


def stream(
    spark: SparkSession,
    name: Stream,
    inbox: str,
    warehouse: str,
    data_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update a table from new files in an inbox directory.

    Set 'every' to a trigger interval, such as '1 minute', to keep polling the inbox. The two
    shipment streams read products and lookup tables from the data directory.
    """
    tables = Warehouse(spark, warehouse)
    sources = Sources(spark, data_dir)
    job = {
        Stream.EXPORT_FEED: lambda: ExportFeed(tables, sources),
        Stream.SERIAL_STATE: lambda: SerialState(tables, sources),
        Stream.DAILY_ACCEPTANCE: lambda: DailyAcceptance(tables),
        Stream.ADDRESS_CHANGE_ALERTS: lambda: AddressChangeAlerts(tables),
        Stream.STATUS_TOTALS: lambda: StatusTotals(tables),
    }[name]()
    return job.run(read_table_stream(spark, inbox, job.reads), every)


def score_orders(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Predict each order's chargeback probability with the model saved by chargeback_risk_model."""
    sources = Sources(spark, data_dir)
    model = load_model(Warehouse(spark, warehouse), risk_model.MODEL_NAME)
    orders_df = risk_model.with_order_features(
        sources["order_headers"], sources["order_log"]
    )
    return risk_model.with_probability(model, orders_df).select(
        "transactionid", "probability"
    )


def classify_notices(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Classify notices as fraud or non-fraud with the model saved by reason_family_from_text."""
    notices_df = Sources(spark, data_dir)["chargebacks"].select("id", "reason")
    return ReasonModel.load(Warehouse(spark, warehouse)).classify(notices_df)


def suggest_tariffs(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Suggest a code per import description with the model saved by tariff_code_suggestion."""
    model = WordModel.load(Warehouse(spark, warehouse), tariff_codes.MODEL_NAME)
    return tariff_codes.suggest_codes(model, Sources(spark, data_dir)["import_lines"])
