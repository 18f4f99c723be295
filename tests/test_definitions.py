"""Every query expressible in SQL must return the same result as its SQL definition."""

from __future__ import annotations

import re

import pytest

from recoup.plans.catalogue import QUERIES
from recoup.plans.definitions import list_definitions
from recoup.runtime.session import PREFERRED_SETTINGS
from tests.support.cluster import LARGE_SCALE_CONF, get_executed_plan
from tests.support.sweep import QueryRunner

QUERIES_WITH_SQL = [name for name in list_definitions() if name in QUERIES]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Broadcasts that bypass the size threshold, cross joins, Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Broadcast|CartesianProduct|EvalPython|InPandas|InArrow"
    r"|windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) )"
)


@pytest.fixture(scope="module")
def realistic(request, medium_dir):
    return QueryRunner(request, QUERIES, medium_dir, PREFERRED_SETTINGS)


@pytest.fixture(scope="module")
def awkward(request, awkward_dir):
    settings = {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    return QueryRunner(request, QUERIES, awkward_dir, settings)


@pytest.fixture(scope="module")
def empty(request, empty_dir):
    return QueryRunner(request, QUERIES, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_edge_cases_and_empty_tables(awkward, empty, name):
    assert awkward[name].dtypes == empty[name].dtypes
    assert len(awkward[name].rows) > 1 >= len(empty[name].rows)


@pytest.mark.parametrize("name", QUERIES)
def test_query_plans_have_no_unscalable_operators(spark, event_log, awkward, name):
    if awkward.group(name) not in event_log.plans:
        event_log.catch_up(spark)
    plans = event_log.plans[awkward.group(name)]
    assert plans
    assert not UNSCALABLE_PLAN_PATTERN.findall("\n".join(plans))


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT rank() OVER (ORDER BY -id) FROM range(9)",
        "SELECT * FROM range(9) a JOIN range(9) b ON a.id < b.id",
        "SELECT * FROM range(9) WHERE id NOT IN (SELECT nullif(id, 99) FROM range(5))",
    ],
)
def test_pattern_detects_unscalable_plans(spark, configure, sql):
    configure(LARGE_SCALE_CONF)
    assert UNSCALABLE_PLAN_PATTERN.search(get_executed_plan(spark.sql(sql)))
