"""Run the independent steps of a job concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run all steps concurrently and return their results in input order.

    This lets one step's Spark jobs use the cores that another leaves idle between stages. Jobs
    inherit the caller's job group and scheduler pool. If a step fails, the others finish before
    its exception is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
