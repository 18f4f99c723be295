"""Fault injection helpers that simulate failed commits and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Event, Thread
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from recoup.runtime.files import Folder


@contextmanager
def stopped_before_change(table: str, skip: int = 0) -> Iterator[None]:
    """Fail a commit to ``table`` after its data is written, and assert that the block raises.

    The first ``skip`` commits to that table succeed.
    """
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if f"/{table}/" in folder.path and next(commit_counter) >= skip:
            raise RuntimeError("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def losing_executors(
    spark: SparkSession, seconds_apart: float, times: int
) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle outputs during the block."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(times):
            if stop_event.wait(seconds_apart):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
