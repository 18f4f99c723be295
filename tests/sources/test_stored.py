"""Tests for stored tables: atomic commits, partition overwrites, upserts and compaction."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from recoup.sources.schemas import SchemaError
from recoup.sources.stored import KeyedTable, StoredTable
from tests.support.cluster import count_scanned_rows
from tests.support.comparing import to_multiset, index_by_key
from tests.support.stops import stopped_before_change
from tests.support.tables import create_df

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "day date, n int", values).coalesce(1)


@pytest.fixture
def table(warehouse, rows):
    partitioned_table = warehouse.table("numbers", slice_by="day")
    partitioned_table.replace(rows((MAY, 1), (JUNE, 2)))
    return partitioned_table


def test_read_fails_on_missing_table_but_allows_empty_table(warehouse, rows):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(rows().schema)
    assert table.read().dtypes == rows().dtypes and table.read().isEmpty()


def test_empty_overwrite_clears_partition(table, rows):
    table.replace_slices([MAY], rows())
    assert to_multiset(table.read()) == Counter([(JUNE, 2)])


def test_partition_overwrite_preserves_files_of_other_partitions(table, rows):
    old_files = set(table.read().inputFiles())
    table.replace_slices([MAY], rows((MAY, 3)))
    assert to_multiset(table.read()) == Counter([(MAY, 3), (JUNE, 2)])
    assert [
        str(JUNE) in file for file in old_files & set(table.read().inputFiles())
    ] == [True]


def test_self_overwrite_keeps_previous_snapshot_readable(table):
    snapshot = table.read()
    table.replace(snapshot.withColumn("n", col("n") * 10))
    assert to_multiset(table.read(), "n") == Counter([(10,), (20,)])
    assert to_multiset(snapshot, "n") == Counter([(1,), (2,)])
    (superseded_dir,) = table.superseded()
    assert all(superseded_dir in file for file in snapshot.inputFiles())


def test_failed_commit_leaves_rows_and_metadata_unchanged(table, rows):
    with stopped_before_change("numbers"):
        table.replace_slices([MAY], rows((MAY, 3)), {"batch": 1})
    assert to_multiset(table.read(), "n") == Counter([(1,), (2,)])
    assert not table.marks() and not table.superseded()
    table.append(rows((MAY, 4)), {"batch": 1})
    assert to_multiset(table.read(), "n") == Counter([(1,), (2,), (4,)])
    assert table.marks() == {"batch": 1} and len(table.superseded()) == 1


def test_overwrite_preserves_unrelated_files(table, rows):
    unrelated_file = Path(table.path, "notes.txt")
    unrelated_file.write_text("not part of the table")
    table.replace(rows())
    assert unrelated_file.exists() and table.read().isEmpty()


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(SchemaError, match="n is string, not int"):
        table.append(rows((MAY, 1)).withColumn("n", lit("1")))


def test_compacts_only_fragmented_partitions(spark, table, rows):
    compacting_table = StoredTable(spark, table.path, slice_by="day", max_folders=3)
    june_files = [
        file for file in compacting_table.read().inputFiles() if str(JUNE) in file
    ]
    for i in range(3, 8):
        compacting_table.append(rows((MAY, i)))
    files = compacting_table.read().inputFiles()
    assert to_multiset(compacting_table.read(), "n") == Counter(
        (i,) for i in range(1, 8)
    )
    assert (
        set(june_files) < set(files) and len({Path(file).parent for file in files}) <= 4
    )


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["day"], max_folders=2)
    for updates in (
        [(MAY, 9), (JUNE, 9), (None, 9)],
        [(MAY, 5), (None, 5)],
        [(MAY, 1)],
        [],
    ):
        table.upsert(rows(*updates))
    for reader in (table, StoredTable(spark, table.path)):
        assert index_by_key(reader.read(), "day", "n") == {MAY: 1, JUNE: 9, None: 5}
    assert index_by_key(table.look_up(rows((MAY, 0), (MAY, 0))), "day", "n") == {MAY: 1}


def test_compaction_rewrites_each_row_once_per_tier(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), max_folders=4)
    for i in range(4**3 + 4 + 1):
        table.append(rows((MAY, i)))
    assert to_multiset(table.read(), "n") == Counter((i,) for i in range(69))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written == 64 * 4 + 4 * 2 + 1


def test_point_lookup_avoids_full_table_scan(spark, configure, warehouse):
    configure({"spark.sql.adaptive.enabled": "false"})
    invoices = spark.range(400_000).select(
        concat(lit("I"), "id").alias("invoice"), "id"
    )
    table = warehouse.keyed_table("invoices", ["invoice"])
    table.upsert(invoices.repartition(2))
    result = table.look_up(
        create_df(spark, "invoice string", [("I11",), ("I234567",), ("I99999",)])
    )
    assert sorted(row.id for row in result.collect()) == [11, 99_999, 234_567]
    assert 0 < count_scanned_rows(result) < 20_000
