"""Ledger of all loaded claims, stored by pull date."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from recoup.functions.dates import quarter_start
from recoup.operators.joins import anti_join
from recoup.plans.drawback.books import ClaimTable
from recoup.plans.drawback.parameters import SPECIAL_DESTINATIONS, Destinations, Pull


class Ledger(ClaimTable):
    """Table of all claims loaded by any pull, including invalid ones."""

    table_name = "claims_ledger"
    slice_by = "pull_date"

    def load(self, candidates: DataFrame, pull: Pull) -> None:
        """Overwrite the pull's claims, excluding serials already claimed for an earlier quarter.

        A previous load with the same pull date is removed even if there are no rows to load.
        """
        self.open()
        is_current_pull = col("pull_date") == pull.pull_date
        in_scope = candidates.where(
            is_current_pull & reduce(or_, (scope.admit() for scope in pull.scopes))
        )
        prior_claims = self.claims().where(
            ~is_current_pull & (col("exportdate") < pull.quarter.start)
        )
        new_claims = anti_join(in_scope, prior_claims, "serialnumber")
        self._table.replace_slices(
            [pull.pull_date], new_claims, _build_pull_metadata(pull)
        )

    def has_loaded(self, pull: Pull) -> bool:
        """Return whether the latest completed load for this pull date used the same scopes."""
        return _build_pull_metadata(pull).items() <= self._table.marks().items()


def audit(
    claims: DataFrame, destinations: Destinations = SPECIAL_DESTINATIONS
) -> DataFrame:
    """Count claims, distinct serials and distinct pulls per export quarter, oldest first."""
    quarterly_counts = (
        claims.where(destinations.admit())
        .groupBy(quarter_start("exportdate").alias("quarter"))
        .agg(
            count("*").alias("claims"),
            count_distinct("serialnumber").alias("serials"),
            count_distinct("pull_date").alias("pulls"),
        )
    )
    return quarterly_counts.orderBy("quarter")


def _build_pull_metadata(pull: Pull) -> dict[str, str]:
    scope_labels = (f"{scope.period} to {scope.destinations}" for scope in pull.scopes)
    return {f"pull {pull.pull_date}": " and ".join(scope_labels)}
