"""Base class for the two claim tables: the ledger and the claim file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recoup.sources.schemas import CLAIM
from recoup.sources.stored import Warehouse, create_empty_df


class ClaimTable:
    """A warehouse table of claims, initialized from ``history`` or empty if none is given.

    The table is not persisted until the first write. Until then, reads return ``history``.
    """

    table_name: str
    slice_by: str

    def __init__(self, warehouse: Warehouse, history: DataFrame | None = None) -> None:
        self._table = warehouse.table(self.table_name, self.slice_by)
        self._history = (
            create_empty_df(warehouse.spark, CLAIM)
            if history is None
            else history.to(CLAIM)
        )

    def claims(self) -> DataFrame:
        return self._rows().to(CLAIM)

    def open(self) -> None:
        """Create the table from its history if it does not exist. Called before every write."""
        if not self._table.exists():
            # Without the rebalance, every task would write a small file to every partition.
            self._table.replace(
                self._as_stored(self._history).hint("rebalance", self.slice_by)
            )

    def _rows(self) -> DataFrame:
        return (
            self._table.read()
            if self._table.exists()
            else self._as_stored(self._history)
        )

    def _as_stored(self, claims: DataFrame) -> DataFrame:
        """Return the claims with the table's partition column."""
        return claims
