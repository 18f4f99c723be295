"""Tests for session settings, shared scratch storage, journals and concurrent steps."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier, Event
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from recoup.runtime.files import Journal
from recoup.runtime.parallel import run_concurrently
from recoup.runtime.scratch import (
    WORKING_SETTINGS,
    checkpoint,
    materialize,
    materialized,
    get_shared_folder,
    working_tables,
)
from recoup.runtime.session import REQUIRED_SETTINGS, apply_default_settings


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_default_settings_preserve_user_overrides(spark):
    key, value = next(iter(REQUIRED_SETTINGS.items()))
    assert apply_default_settings(spark.newSession()).conf.get(key) == value
    configured_session = spark.newSession()
    configured_session.conf.set(key, "false")
    assert apply_default_settings(configured_session).conf.get(key) == "false"


def test_shared_folder_comes_from_cluster_config():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


@pytest.mark.parametrize("cut", [materialize, checkpoint])
def test_materialized_data_does_not_depend_on_source_or_executor_cache(
    spark, tmp_path, cut
):
    source = tmp_path / "source.txt"
    source.write_text("kept")
    materialized_df = cut(spark.read.text(str(source)))
    source.unlink()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    assert [row.value for row in materialized_df.collect()] == ["kept"]


def test_materialized_deletes_scratch_table_on_exception(spark):
    with pytest.raises(ZeroDivisionError), materialized(spark.range(3)) as df:
        table_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert table_dir.parent == Path(urlparse(get_shared_folder(spark)).path)
        raise ZeroDivisionError
    assert table_dir.parent.exists() and not table_dir.exists()


def test_working_tables_cleans_up_shuffle_files_and_restores_settings(spark):
    def list_shuffle_files() -> set[Path]:
        folders = spark.sparkContext._jsc.env().blockManager().getLocalDiskDirs()
        return {
            file for folder in folders for file in Path(folder).glob("*/shuffle_*.data")
        }

    original_settings = {key: spark.conf.get(key, None) for key in WORKING_SETTINGS}
    files_before = list_shuffle_files()
    with working_tables(spark) as store:
        df = store(spark.range(10).repartition(3))
        assert list_shuffle_files() <= files_before
        assert df.count() == 10
    assert {
        key: spark.conf.get(key, None) for key in WORKING_SETTINGS
    } == original_settings
    shuffled_df = spark.range(10).repartition(3)
    assert len(shuffled_df.collect()) == 10 and list_shuffle_files() - files_before


def test_journal_returns_latest_entry(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    assert writer.latest() == (0, {})
    for version in range(1, 12):
        writer.publish(version - 1, {"note": f"é{version}"})
        assert Journal(spark, str(tmp_path)).latest() == (
            version,
            {"note": f"é{version}"},
        )
    assert writer.latest()[0] == 11


def test_journal_rejects_conflicting_write(spark, tmp_path):
    Journal(spark, str(tmp_path)).publish(0, {"writer": 1})
    with pytest.raises(FileExistsError):
        Journal(spark, str(tmp_path)).publish(0, {"writer": 2})
    assert Journal(spark, str(tmp_path)).latest() == (1, {"writer": 1})


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=30)
    sc.setLocalProperty("team", "customs")

    def step(name: str) -> tuple[str, str]:
        start_barrier.wait()
        return name, sc.getLocalProperty("team")

    results = run_concurrently(spark, lambda: step("first"), lambda: step("second"))
    assert results == [("first", "customs"), ("second", "customs")]


def test_step_failure_is_raised_after_other_steps_finish(spark):
    finished = Event()

    def slow_step() -> None:
        finished.wait(0.2)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert finished.is_set()
