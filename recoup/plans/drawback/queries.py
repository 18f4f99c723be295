"""Drawback jobs and reports that read from a directory of source tables.

Defaults correspond to the 2023 Q4 claim. Jobs write their tables to the ``warehouse`` directory,
or to a new one under the cluster's shared directory. The ledger and the claim file are read from
there, falling back to ``claim_history`` if they have not been written yet.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recoup.periods import Period
from recoup.plans.drawback import (
    audits,
    balances,
    candidates,
    designation,
    eligibility,
    evidence,
    history,
    origin,
    refunds,
    runs,
    tariffs,
    volumes,
)
from recoup.plans.drawback.claim_file import (
    ClaimFile,
    sort_for_filing,
    select_claims_for_filing,
    get_rejected_claims,
)
from recoup.plans.drawback.ledger import Ledger, audit
from recoup.plans.drawback.parameters import (
    GENERAL_DESTINATIONS,
    MAX_DAYS_TO_EXPORT,
    SPECIAL_DESTINATIONS,
    Destinations,
    Pull,
    Scope,
    ClaimTerms,
)
from recoup.runtime.scratch import new_scratch_path
from recoup.sources.catalog import Sources
from recoup.sources.delimited import write_delimited
from recoup.sources.stored import Warehouse

PULL = Pull(Period.quarter(2023, 4), date(2024, 5, 1))
PREVIOUS_PULL_DATE = date(2024, 4, 11)
YEAR_PULLS = (
    Pull(
        Period.quarter(2023, 1),
        date(2023, 8, 30),
        Destinations.excluding("CA", "CL", "MX", "PR"),
    ),
    Pull(Period.quarter(2023, 2), date(2023, 10, 25)),
    Pull(Period.quarter(2023, 3), date(2024, 2, 22)),
    PULL,
)
CATCH_UP = Pull(
    Period.quarter(2023, 2),
    date(2023, 10, 25),
    Destinations.excluding(*SPECIAL_DESTINATIONS.codes),
)
BACKLOG = (Scope(Period(date(2020, 1, 1), CATCH_UP.quarter.end), SPECIAL_DESTINATIONS),)


def drawback_quarter_run(
    spark: SparkSession,
    data_dir: str,
    *,
    pull: Pull = PULL,
    general: Destinations = GENERAL_DESTINATIONS,
    special: Destinations = SPECIAL_DESTINATIONS,
    warehouse: str | None = None,
) -> DataFrame:
    """Run a quarter end to end, from shipments and import entries to numbered claim lines."""
    sources = Sources(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    return runs.run_quarter(sources, tables, pull, general, special).claim_lines


def drawback_catchup_run(
    spark: SparkSession,
    data_dir: str,
    *,
    pull: Pull = CATCH_UP,
    backlog: Sequence[Scope] = BACKLOG,
    export_window: Period | None = None,
    first_receipt: date = ClaimTerms.first_receipt,
    carrier: str = ClaimTerms.carrier,
    unit: str = ClaimTerms.unit,
    warehouse: str | None = None,
) -> DataFrame:
    """Load and file a quarter and a backlog in one pull; return the ledger and claim file rows."""
    sources = Sources(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    terms = ClaimTerms(
        export_window, first_receipt=first_receipt, carrier=carrier, unit=unit
    )
    pull = replace(pull, backlog=tuple(backlog))
    runs.run_quarter(sources, tables, pull, general=pull.destinations, terms=terms)
    ledger_claims = Ledger(tables).claims().select(lit("ledger").alias("book"), "*")
    return ledger_claims.union(ClaimFile(tables).claims().select(lit("filed"), "*"))


def eligible_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    window: Period = PULL.export_window,
    max_days: int = MAX_DAYS_TO_EXPORT,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the table of exported own-brand units that qualify for a refund."""
    terms = ClaimTerms(max_days=max_days)
    exports = eligibility.find_eligible_exports(Sources(spark, data_dir), window, terms)
    return Warehouse(spark, warehouse).rebuild("eligible_exports", exports)


def claim_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    pull: Pull = PULL,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the table of a quarter's exports matched to direct or substitute import entries."""
    claims = candidates.build_pull_candidates(Sources(spark, data_dir), pull)
    return Warehouse(spark, warehouse).rebuild("claim_candidates", claims)


def claims_load(
    spark: SparkSession,
    data_dir: str,
    *,
    pull: Pull = PULL,
    warehouse: str | None = None,
) -> DataFrame:
    """Load a pull's candidates into the ledger and return the whole ledger."""
    sources = Sources(spark, data_dir)
    ledger = _open_ledger(sources, warehouse)
    runs.load_pull(sources, ledger, pull)
    return ledger.claims()


def claims_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    pulls: Sequence[Pull] = YEAR_PULLS,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill a ledger from scratch by replaying past pulls, resuming after an interruption."""
    ledger = Ledger(Warehouse(spark, warehouse))
    runs.backfill(Sources(spark, data_dir), ledger, pulls)
    return ledger.claims()


def claims_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    destinations: Destinations = SPECIAL_DESTINATIONS,
    warehouse: str | None = None,
) -> DataFrame:
    """Count the ledger's claims, serials and pulls per quarter for the special destinations."""
    return audit(
        _open_ledger(Sources(spark, data_dir), warehouse).claims(), destinations
    )


def claim_file_general(
    spark: SparkSession,
    data_dir: str,
    *,
    pull: Pull = PULL,
    warehouse: str | None = None,
) -> DataFrame:
    """Overwrite a quarter of the claim file with the pull's valid claims; return the whole file."""
    sources = Sources(spark, data_dir)
    claim_file = _open_claim_file(sources, warehouse)
    claim_file.replace_period(
        pull.quarter, _select_pull_claims(pull, _open_ledger(sources, warehouse))
    )
    return claim_file.claims()


def claim_file_special(
    spark: SparkSession,
    data_dir: str,
    *,
    quarter: Period = PULL.quarter,
    destinations: Destinations = SPECIAL_DESTINATIONS,
    warehouse: str | None = None,
) -> DataFrame:
    """Append a quarter's unfiled claims for the special destinations; return the whole file."""
    sources = Sources(spark, data_dir)
    claim_file = _open_claim_file(sources, warehouse)
    claim_file.append(
        select_claims_for_filing(
            _open_ledger(sources, warehouse).claims(), quarter, destinations
        )
    )
    return claim_file.claims()


def claim_file_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    pull: Pull = PULL,
    warehouse: str | None = None,
) -> DataFrame:
    """Quarantine the pull's claims rejected from the general filing, with a rejection reason."""
    sources = Sources(spark, data_dir)
    prior_claims = _open_claim_file(sources, warehouse).claims_before(
        pull.quarter.start
    )
    rejects = get_rejected_claims(
        _select_pull_claims(pull, _open_ledger(sources, warehouse)), prior_claims
    )
    return Warehouse(spark, warehouse).rebuild("claim_file_rejects", rejects)


def claim_file_readout(
    spark: SparkSession,
    data_dir: str,
    *,
    quarter: Period = PULL.quarter,
    folder: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write a filed quarter, in filing order, to a new folder as delimited files for the broker."""
    lines = sort_for_filing(
        _open_claim_file(Sources(spark, data_dir), warehouse).claims_in(quarter)
    )
    write_delimited(lines, folder or new_scratch_path(spark, "claim-lines"))
    return lines


def repeat_claims_check(
    spark: SparkSession, data_dir: str, *, pull: Pull = PULL
) -> DataFrame:
    """Count a pull's candidates per serial and tariff code to detect duplicates before loading."""
    return candidates.count_duplicate_claims(
        candidates.build_pull_candidates(Sources(spark, data_dir), pull)
    )


def serial_shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each serial's latest shipment, first destination country and first export date."""
    sources = Sources(spark, data_dir)
    sources.require(*history.HISTORY_TABLES)
    return history.build_serial_history(_load_dispatched_units(sources), sources).drop(
        "serial"
    )


def serial_reshipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each serial's shipments, adding the previous one's country and the days since it."""
    return history.number_shipments_per_serial(
        _load_dispatched_units(Sources(spark, data_dir))
    )


def serial_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace received serials to their purchase order, factory order and style."""
    sources = Sources(spark, data_dir)
    return origin.get_serial_origins(sources["inventory_items"], sources["po_lines"])


def tariff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claimable import lines, ranked newest first per style and purchase order."""
    return tariffs.rank_lines_by_recency(
        tariffs.get_allowed_lines(Sources(spark, data_dir))
    )


def first_dutiable_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each style's earliest dutiable entry and the order on it with the highest duty rate."""
    return tariffs.get_first_dutiable_entries(
        tariffs.get_allowed_lines(Sources(spark, data_dir))
    )


def substitution_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each style's substitute import lines, used for exports without a direct match."""
    return tariffs.get_substitute_lines(
        tariffs.get_allowed_lines(Sources(spark, data_dir))
    )


def eligibility_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    window: Period = PULL.export_window,
    max_days: int = MAX_DAYS_TO_EXPORT,
) -> DataFrame:
    """Report the serial count and value filtered out by each eligibility rule, per quarter."""
    return eligibility.build_eligibility_funnel(
        Sources(spark, data_dir), window, max_days
    )


def unmatched_exports(
    spark: SparkSession, data_dir: str, *, quarter: Period = PULL.quarter
) -> DataFrame:
    """Report, per style, why eligible exports in a quarter produced no claim."""
    sources = Sources(spark, data_dir)
    return candidates.find_unmatched_styles(
        eligibility.find_eligible_exports(sources, quarter), sources
    )


def unfiled_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    pull: Pull = PULL,
    warehouse: str | None = None,
) -> DataFrame:
    """List claimable serials that were never filed, with their deadline and any blocking reason."""
    sources = Sources(spark, data_dir)
    ledger_claims = _open_ledger(sources, warehouse).claims()
    filed_claims = _load_filed_claims(sources, warehouse)
    return balances.find_unfiled_serials(sources, ledger_claims, filed_claims, pull)


def import_entry_balance(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find import entries with more units claimed than imported."""
    sources = Sources(spark, data_dir)
    return balances.compute_entry_balances(
        sources, _load_filed_claims(sources, warehouse)
    )


def fifo_entry_designation(
    spark: SparkSession,
    data_dir: str,
    *,
    pull: Pull = PULL,
    warehouse: str | None = None,
) -> DataFrame:
    """Allocate each style's substituted claims to its entries FIFO, up to each entry's balance."""
    sources = Sources(spark, data_dir)
    prior_claims = _open_claim_file(sources, warehouse).claims_before(
        pull.quarter.start
    )
    return designation.designate_entries(
        sources, candidates.build_pull_candidates(sources, pull), prior_claims
    )


def claim_evidence_trail(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Trace each filed claim from shipment to import line and report the first missing record."""
    sources = Sources(spark, data_dir)
    return evidence.build_evidence_trail(
        sources, _load_filed_claims(sources, warehouse)
    )


def claims_pull_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old: date = PREVIOUS_PULL_DATE,
    new: date = PULL.pull_date,
    warehouse: str | None = None,
) -> DataFrame:
    """Compare two pulls in the ledger and report the changes per serial."""
    return audits.compare_pulls(
        _open_ledger(Sources(spark, data_dir), warehouse).claims(), old, new
    )


def ledger_file_reconciliation(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Reconcile the ledger with the claim file by quarter and destination."""
    sources = Sources(spark, data_dir)
    return audits.reconcile(
        _open_ledger(sources, warehouse).claims(),
        _load_filed_claims(sources, warehouse),
    )


def double_filed_serials(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """List serials that appear more than once in the claim file."""
    return audits.find_duplicate_filings(
        _load_filed_claims(Sources(spark, data_dir), warehouse)
    )


def claim_entry_checks(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Flag filed claims whose import entry is unknown, undated, too late or too old."""
    sources = Sources(spark, data_dir)
    return audits.find_invalid_entry_claims(
        _load_filed_claims(sources, warehouse), sources["import_lines"]
    )


def filed_claims_reversed(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Find filed claims whose shipment was returned or whose sale was charged back."""
    sources = Sources(spark, data_dir)
    filed_claims = _load_filed_claims(sources, warehouse)
    return audits.find_reversed_claims(
        filed_claims, sources["shipments"], sources["chargebacks"]
    )


def claim_audit_sample(
    spark: SparkSession, data_dir: str, *, seed: int = 0, warehouse: str | None = None
) -> DataFrame:
    """Draw a deterministic 5% sample of filed serials, stratified by quarter and match type."""
    return audits.draw_audit_sample(
        _load_filed_claims(Sources(spark, data_dir), warehouse), seed
    )


def duty_refund_estimate(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate the duty refund on filed claims per quarter and import entry."""
    sources = Sources(spark, data_dir)
    filed_claims = _load_filed_claims(sources, warehouse)
    return refunds.estimate_refunds(
        filed_claims, sources["import_lines"], sources["inventory_items"]
    )


def claims_summary_rollup(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Roll up filed claims by quarter, destination and tariff code, with subtotals."""
    return refunds.summarize_claims(
        _load_filed_claims(Sources(spark, data_dir), warehouse)
    )


def shipped_serials_approx(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct shipped serials per quarter and country from stored, mergeable sketches."""
    sketches = volumes.serial_sketches(_load_dispatched_units(Sources(spark, data_dir)))
    stored_sketches = Warehouse(spark, warehouse).rebuild("serial_sketches", sketches)
    return volumes.estimate_serials(stored_sketches)


def frequent_shipped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.1% of a quarter's shipped units."""
    return volumes.find_frequent_products(Sources(spark, data_dir)["shipped_units"])


def days_to_export_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly percentiles of the days from receipt to first international shipment."""
    sources = Sources(spark, data_dir)
    first_exports = history.get_first_intl_shipments(
        _load_dispatched_units(sources), sources
    )
    return volumes.compute_export_wait_percentiles(
        first_exports, origin.get_latest_receipts(sources["inventory_items"])
    )


def _load_dispatched_units(sources: Sources) -> DataFrame:
    return history.get_dispatched_units(sources["shipped_units"])


def _open_ledger(sources: Sources, warehouse: str | None) -> Ledger:
    return Ledger(Warehouse(sources.spark, warehouse), sources.claim_book("ledger"))


def _open_claim_file(sources: Sources, warehouse: str | None) -> ClaimFile:
    return ClaimFile(Warehouse(sources.spark, warehouse), sources.claim_book("filed"))


def _load_filed_claims(sources: Sources, warehouse: str | None) -> DataFrame:
    return _open_claim_file(sources, warehouse).claims()


def _select_pull_claims(pull: Pull, ledger: Ledger) -> DataFrame:
    return select_claims_for_filing(
        ledger.claims(), pull.quarter, pull.destinations, pull.pull_date
    )
