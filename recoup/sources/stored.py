"""Parquet output tables with atomic commits.

Spark's overwrite mode deletes before it writes, and dynamic partition overwrite keeps the old rows
when the new partition is empty. Instead, each change is written to a new ``version=...`` directory
and committed by publishing a small manifest that lists the active directories. A failed write
leaves the table unchanged, a job can read the table it is modifying, and no files are ever deleted.
Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from recoup.operators.joins import semi_join
from recoup.operators.ordering import sort_rows
from recoup.operators.picking import last_per_key
from recoup.operators.ranges import build_key_range_filter
from recoup.runtime.files import Folder, Journal
from recoup.runtime.scratch import new_scratch_path
from recoup.runtime.session import apply_default_settings
from recoup.sources.schemas import TEXT, check_schema, extend_schema

# Compaction threshold: this many directories in one tier are merged into one in the next tier.
# After n appends, both write amplification and the active directory count are O(log n).
MAX_FOLDERS = 8

# Lookups in a sorted table read whole Parquet pages and skip the rest using min/max statistics.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# Progress metadata committed atomically with a change, such as a stream's last committed batch ID.
CommitMetadata = Mapping[str, int | str]

_VERSION = "version"
_TIER = "-tier"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


class _Manifest(NamedTuple):
    """A table snapshot. ``number`` is 0 if the table does not exist yet."""

    number: int
    schema: Mapping = {}
    keys: Sequence[str] = ()
    folders: Sequence[str] = ()
    marks: CommitMetadata = {}


class StoredTable:
    """A table that supports full overwrite, append, and partition overwrite on a date column.

    If ``sort_by`` is set, files are sorted by that column so ``look_up`` can skip most data.
    """

    keys: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_by: str | None = None,
        max_folders: int = MAX_FOLDERS,
        sort_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.slice_by = slice_by
        self.max_folders = max_folders
        self.sort_by = sort_by
        self._folder = Folder(spark, path)
        self._manifests = Journal(spark, f"{path}/_manifests")

    def exists(self) -> bool:
        return self._manifest().number > 0

    def marks(self) -> CommitMetadata:
        return self._manifest().marks

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        return self._read(self._manifest())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose key (or ``sort_by`` value if unkeyed) is non-null and in ``keys_df``."""
        return self._read(self._manifest(), keys_df)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        manifest = self._manifest()
        if not manifest.number:
            self._publish(manifest, schema, [], None)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        manifest = self._manifest()
        self._publish(manifest, df.schema, self._write(manifest, df), metadata)

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        manifest = self._manifest()
        self._add(manifest, manifest.folders, df, metadata)
        self._merge_full_tiers()

    def replace_slices(
        self,
        partition_dates: Iterable[date],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Drop the given date partitions, even if ``df`` is empty, and append ``df``."""
        if self.slice_by is None:
            raise ValueError(f"{self.path} is not sliced")
        dropped_partitions = {f"{self.slice_by}={day}" for day in partition_dates}
        manifest = self._manifest()
        retained_dirs = [
            name
            for name in manifest.folders
            if _parse_partition(name) not in dropped_partitions
        ]
        self._add(manifest, retained_dirs, df, metadata)

    def superseded(self) -> list[str]:
        """List version directories no longer referenced, for a retention policy to expire."""
        manifest = self._manifest()
        active_versions = {name.partition("/")[0] for name in manifest.folders}
        return [
            f"{self.path}/{name}"
            for name in self._folder.names(f"{_VERSION}=*")
            if name not in active_versions and name < _next_version(manifest)
        ]

    def _manifest(self) -> _Manifest:
        version, entry = self._manifests.latest()
        return _Manifest(version, **entry)

    def _read(self, manifest: _Manifest, keys_df: DataFrame | None = None) -> DataFrame:
        if not manifest.number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if not manifest.folders:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(extend_schema(schema, **{_VERSION: TEXT}))
            .option("basePath", self.path)
            .parquet(*[f"{self.path}/{name}" for name in manifest.folders])
        )
        if keys_df is not None:
            pruned_df = df.where(build_key_range_filter(keys_df, self.sort_by))
            df = semi_join(pruned_df, keys_df, manifest.keys or self.sort_by)
        if manifest.keys and len(manifest.folders) > 1:
            df = last_per_key(df, manifest.keys, [_VERSION])
        return df.to(schema)

    def _merge_full_tiers(self) -> None:
        """Compact each partition's tiers that have reached ``max_folders`` directories.

        Lower tiers are included so the compacted data is newer than the rest of the partition.
        """
        while True:
            manifest = self._manifest()
            dir_counts = Counter(
                (_parse_tier(name), _parse_partition(name)) for name in manifest.folders
            )
            full_tiers = {
                group
                for group, count in dir_counts.items()
                if count >= self.max_folders
            }
            if not full_tiers:
                return
            tier = min(full_tiers)[0]
            dirs_to_compact = []
            retained_dirs = []
            for name in manifest.folders:
                should_compact = (
                    tier,
                    _parse_partition(name),
                ) in full_tiers and _parse_tier(name) <= tier
                (dirs_to_compact if should_compact else retained_dirs).append(name)
            df = self._read(manifest._replace(folders=dirs_to_compact))
            df = sort_rows(df, [self.sort_by]) if self.sort_by else df
            self._add(manifest, retained_dirs, df, None, tier + 1)

    def _add(
        self,
        manifest: _Manifest,
        retained_dirs: Sequence[str],
        df: DataFrame,
        metadata: CommitMetadata | None,
        tier: int = 0,
    ) -> None:
        schema = StructType.fromJson(manifest.schema) if manifest.number else df.schema
        check_schema(self.path, df.schema, schema)
        new_dirs = self._write(manifest, df.to(schema), tier)
        self._publish(manifest, schema, [*retained_dirs, *new_dirs], metadata)

    def _write(self, manifest: _Manifest, df: DataFrame, tier: int = 0) -> list[str]:
        """Write to a version directory unique to this attempt and return its data directories."""
        version_dir = f"{_next_version(manifest)}-{uuid.uuid4().hex[:12]}{_TIER}{tier}"
        writer = df.write
        if self.sort_by:
            writer = df.sortWithinPartitions(self.sort_by).write.options(
                **_SORTED_WRITE_OPTIONS
            )
        writer.parquet(f"{self.path}/{version_dir}", partitionBy=self.slice_by)
        if self.slice_by is None:
            return [version_dir]
        return [
            f"{version_dir}/{name}"
            for name in self._folder.names(f"{version_dir}/{self.slice_by}=*")
        ]

    def _publish(
        self,
        previous: _Manifest,
        schema: StructType,
        data_dirs: list[str],
        metadata: CommitMetadata | None,
    ) -> None:
        entry = {
            "schema": schema.toNullable().jsonValue(),
            "keys": self.keys or previous.keys,
            "folders": data_dirs,
            "marks": {**previous.marks, **(metadata or {})},
        }
        self._manifests.publish(previous.number, entry)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only the changed rows, and reads return the latest version of each key. Keys
    are unique within a directory, and older versions are dropped during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_folders: int = MAX_FOLDERS,
    ) -> None:
        super().__init__(spark, path, max_folders=max_folders, sort_by=keys[0])
        self.keys = list(keys)

    def upsert(
        self, updates_df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Insert or replace rows by key. ``updates_df`` must not contain duplicate keys."""
        self.append(updates_df, metadata)


class Warehouse:
    """A root directory for stored tables. Defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = apply_default_settings(spark)
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "warehouse")

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(
        self, name: str, slice_by: str | None = None, sort_by: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, self.location(name), slice_by, sort_by=sort_by)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.location(name), keys)

    def rebuild(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the new snapshot."""
        table = self.table(name)
        table.replace(df)
        return table.read()


def _next_version(manifest: _Manifest) -> str:
    return f"{_VERSION}={manifest.number + 1:010d}"


def _parse_tier(data_dir: str) -> int:
    """Return the compaction tier of a directory, or 0 if it has never been compacted."""
    return int(data_dir.partition("/")[0].partition(_TIER)[2] or 0)


def _parse_partition(data_dir: str) -> str:
    """Return a directory's ``column=value`` partition spec, or an empty string if unpartitioned."""
    return data_dir.partition("/")[2]
