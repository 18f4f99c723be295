"""Drawback pipelines: the quarterly run from raw tables to claim file, and the ledger backfill."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from recoup.functions.goods import export_date
from recoup.operators.joins import enrich
from recoup.periods import Period
from recoup.plans.drawback.candidates import (
    CANDIDATE_TABLES,
    match_claims,
    build_pull_candidates,
)
from recoup.plans.drawback.claim_file import (
    ClaimFile,
    sort_for_filing,
    select_claims_for_filing,
)
from recoup.plans.drawback.eligibility import (
    get_exported_units,
    find_eligible_exports,
    select_eligible_exports,
)
from recoup.plans.drawback.history import (
    get_dispatched_units,
    mask_details_outside_window,
    build_serial_history,
)
from recoup.plans.drawback.ledger import Ledger, audit
from recoup.plans.drawback.parameters import (
    GENERAL_DESTINATIONS,
    SPECIAL_DESTINATIONS,
    Destinations,
    Pull,
    Scope,
    ClaimTerms,
)
from recoup.runtime.parallel import run_concurrently
from recoup.runtime.scratch import materialize
from recoup.sources.catalog import Sources
from recoup.sources.stored import Warehouse


@dataclass(frozen=True)
class QuarterResult:
    """Output of a quarterly run: the numbered claim lines and the ledger audit."""

    claim_lines: DataFrame
    audit: DataFrame


def run_quarter(
    sources: Sources,
    warehouse: Warehouse,
    pull: Pull,
    general: Destinations = GENERAL_DESTINATIONS,
    special: Destinations = SPECIAL_DESTINATIONS,
    terms: ClaimTerms = ClaimTerms(),
) -> QuarterResult:
    """Rebuild the staging tables, load the ledger and overwrite the quarter in the claim file.

    The ``general`` destinations are filed from this pull, then the ``special`` ones from any
    pull; a catch-up pull files its backlog instead of the special ones. Every step is idempotent
    (it overwrites its output or appends only missing rows), so an interrupted run can be rerun.
    """
    sources.require(*CANDIDATE_TABLES, "claim_history")
    ledger = Ledger(warehouse, sources.claim_book("ledger"))
    claim_file = ClaimFile(warehouse, sources.claim_book("filed"))
    quarter = pull.quarter

    def rebuild_candidates() -> DataFrame:
        eligible = find_eligible_exports(
            sources, terms.export_window or pull.export_window, terms
        )
        eligible = warehouse.rebuild("eligible_exports", eligible)
        claims = build_pull_candidates(sources, pull, eligible, terms)
        return warehouse.rebuild("claim_candidates", claims)

    def file_quarter() -> DataFrame:
        claim_file.replace_period(
            quarter,
            select_claims_for_filing(ledger_claims, quarter, general, pull.pull_date),
        )
        for scope in pull.backlog or [Scope(quarter, special)]:
            claim_file.append(
                select_claims_for_filing(
                    ledger_claims, scope.period, scope.destinations
                )
            )
        return sort_for_filing(claim_file.claims_in(quarter))

    def audit_ledger() -> DataFrame:
        return warehouse.rebuild("claims_audit", audit(ledger_claims, special)).orderBy(
            "quarter"
        )

    candidates, *_ = run_concurrently(
        sources.spark, rebuild_candidates, ledger.open, claim_file.open
    )
    ledger.load(candidates, pull)
    ledger_claims = ledger.claims()
    return QuarterResult(*run_concurrently(sources.spark, file_quarter, audit_ledger))


def load_pull(sources: Sources, ledger: Ledger, pull: Pull) -> None:
    """Build and load a pull's candidates without updating the staging tables or the claim file."""
    sources.require(*CANDIDATE_TABLES)
    candidates, _ = run_concurrently(
        sources.spark, lambda: build_pull_candidates(sources, pull), ledger.open
    )
    ledger.load(candidates, pull)


def backfill(
    sources: Sources,
    ledger: Ledger,
    pulls: Sequence[Pull],
    terms: ClaimTerms = ClaimTerms(),
) -> None:
    """Replay past pulls in order, each using only the units dispatched before its pull date.

    Each pull is written before the next is loaded, because later pulls must exclude its serials.
    An interrupted backfill resumes at the first pull that the ledger has not finished loading.
    """
    if len({pull.pull_date for pull in pulls}) != len(pulls):
        raise ValueError("two pulls of one day would replace each other")
    resume_index = next(
        (i for i, pull in enumerate(pulls) if not ledger.has_loaded(pull)), len(pulls)
    )
    pending = pulls[resume_index:]
    if pending:
        candidates = materialize(_build_backfill_candidates(sources, pending, terms))
        for pull in pending:
            ledger.load(candidates, pull)


def _build_backfill_candidates(
    sources: Sources, pulls: Sequence[Pull], terms: ClaimTerms
) -> DataFrame:
    """Build the candidates for all ``pulls`` in one pass, since they don't depend on the ledger.

    A serial's history is computed separately for each pull in whose quarter it was exported.
    """
    sources.require(*CANDIDATE_TABLES)
    span = Period.spanning(pull.quarter for pull in pulls)
    quarter_conditions = [
        (col("pull_date") == pull.pull_date) & pull.quarter.contains("exportdate")
        for pull in pulls
    ]
    in_pull_quarter = reduce(or_, quarter_conditions)
    exports = get_exported_units(sources, span).select(
        "serial",
        export_date("rdate").alias("exportdate"),
        explode(lit([pull.pull_date for pull in pulls])).alias("pull_date"),
    )
    serial_pulls = (
        exports.where(in_pull_quarter).select("serial", "pull_date").distinct()
    )
    units = mask_details_outside_window(
        get_dispatched_units(sources["shipped_units"]), span
    )
    units_before_pull = enrich(units, serial_pulls, "serial", "inner").where(
        col("rdate") < col("pull_date")
    )
    history = build_serial_history(
        units_before_pull, sources, per=["pull_date"], few=True
    )
    return match_claims(
        select_eligible_exports(history, in_pull_quarter, sources, terms),
        sources,
        terms,
    )
