"""Run queries concurrently, since a single query on small tables leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.comparing import CollectedResult, collect_result


class QueryRunner:
    """Run the queries given by the ``name`` parameter of the selected tests that use a fixture.

    The queries share a dedicated Spark session, and each runs in the job group named by ``group``.
    """

    def __init__(
        self,
        request: pytest.FixtureRequest,
        queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
        data_dir: str,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        self.data_dir = data_dir
        session = request.getfixturevalue("spark").newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)

        def run_query(name: str) -> CollectedResult:
            session.sparkContext.setJobGroup(self.group(name), name)
            return collect_result(queries[name](session, data_dir))

        tests = [
            test
            for test in request.session.items
            if request.fixturename in test.fixturenames
        ]
        query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
        with ThreadPoolExecutor(6) as pool:
            self._runs = {name: pool.submit(run_query, name) for name in query_names}

    def __getitem__(self, name: str) -> CollectedResult:
        """Return the query's result, or re-raise its exception if it failed."""
        return self._runs[name].result()

    def group(self, name: str) -> str:
        return f"{name} over {self.data_dir}"
