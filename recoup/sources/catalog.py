"""Read the source tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recoup.runtime.parallel import run_concurrently
from recoup.runtime.session import apply_default_settings
from recoup.sources.schemas import LOOKUP_COLUMNS, TABLES, check_schema


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read source table ``name`` from Parquet, failing on a missing column or type mismatch."""
    check_schema(name, spark.read.parquet(path).schema, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(path).selectExpr(*TABLES[name].names)


class Sources:
    """Catalog of source tables for a run: ``sources["shipments"]``, ``sources.lookup("country")``.

    Each table is read from ``<data_dir>/<name>.parquet`` (a file or directory) unless ``tables``
    provides a DataFrame for it, such as a catalog table. Schemas are validated on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = apply_default_settings(spark)
        self._data_dir = data_dir
        self._given = dict(tables or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def require(self, *names: str) -> None:
        """Load and validate these tables concurrently so a job fails before doing any work."""
        unloaded_names = [
            name for name in dict.fromkeys(names) if name not in self._opened
        ]
        tables = run_concurrently(
            self.spark, *[partial(self._open, name) for name in unloaded_names]
        )
        self._opened.update(zip(unloaded_names, tables))

    def lookup(self, kind: str, code_alias: str = "code") -> DataFrame:
        """Return lookup table ``kind`` from ``lookups``, renaming ``code`` to ``code_alias``."""
        lookup_df = self["lookups"].where(col("kind") == kind)
        return lookup_df.select(col("code").alias(code_alias), *LOOKUP_COLUMNS[kind])

    def claim_book(self, book: str) -> DataFrame:
        """Return the claims recorded by previous pulls in the ``ledger`` or ``filed`` book."""
        return self["claim_history"].where(col("book") == book).drop("book")

    def _open(self, name: str) -> DataFrame:
        if name in self._given:
            check_schema(name, self._given[name].schema, TABLES[name])
            return self._given[name].selectExpr(*TABLES[name].names)
        if self._data_dir is None:
            raise KeyError(f"table {name} was not given and there is no data folder")
        return read_table(self.spark, f"{self._data_dir}/{name}.parquet", name)
