"""Results stay correct and tasks balanced when a third of each table's rows share a hot key."""

from __future__ import annotations

import pytest

from recoup.operators.skew import MAX_GROUP_ROWS_SETTING
from recoup.plans.catalogue import QUERIES
from recoup.plans.definitions import resolve_definition
from recoup.sources.schemas import TABLES
from tests.support.cluster import LARGE_SCALE_CONF
from tests.support.comparing import assert_matches_sql
from tests.support.sweep import QueryRunner
from tests.support.tables import write_skewed_tables

SPARK_CONF = {
    **LARGE_SCALE_CONF,
    MAX_GROUP_ROWS_SETTING: "100",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": "12",
}

# Stages that shuffle fewer rows than this are too small to predict skew at scale.
MIN_ROWS_FOR_SKEW_CHECK = 1000

HOT_ENTITY_KEYS = {
    "shipped_units": ["serialnumber"],
    "shipments": ["transactionid", "trackingnumber"],
    "order_headers": ["shippingstreet"],
    "order_reviews": ["transactionid", "invoice"],
    "order_log": ["objectid"],
    "chargebacks": ["invoice"],
    "inventory_items": ["serialnumber"],
    "po_lines": ["ponum", "productcode"],
    "import_lines": ["stylecode", "po_numbers"],
    "claim_history": ["serialnumber"],
}
HOT_JOIN_KEYS = {
    "shipped_units": ["shipmentid", "productcode"],
    "shipments": ["trackingnumber", "verifiedby"],
    "order_headers": ["invoicenum", "ccstreet"],
    "order_log": ["logged_at"],
    "inventory_items": ["ponum", "product"],
    "import_lines": ["entry_no"],
    "claim_history": ["exportdate", "invoice", "trackingnumber", "entry_no", "hs_code"],
}
TABLES_WITHOUT_UNIQUE_KEY = (
    "shipped_units",
    "order_reviews",
    "order_log",
    "products",
    "inventory_items",
    "import_lines",
    "claim_history",
)


@pytest.fixture(scope="module")
def sweep_with(spark, event_log, medium_dir, tmp_path_factory):
    def run(request, hot_columns):
        data_dir = write_skewed_tables(
            tmp_path_factory.mktemp("hot"), medium_dir, hot_columns
        )
        runner = QueryRunner(request, QUERIES, data_dir, SPARK_CONF)
        event_log.catch_up(spark)
        return runner

    return run


@pytest.fixture(scope="module")
def hot_subjects(request, sweep_with):
    return sweep_with(request, HOT_ENTITY_KEYS)


@pytest.fixture(scope="module")
def hot_links(request, sweep_with):
    return sweep_with(request, HOT_JOIN_KEYS)


@pytest.fixture(scope="module")
def copies(request, sweep_with):
    return sweep_with(
        request, {name: TABLES[name].names for name in TABLES_WITHOUT_UNIQUE_KEY}
    )


def is_lopsided(tasks: list[int]) -> bool:
    """Return whether a stage is skewed, with one task handling far more than 1/16 of its rows.

    A hot key with a third of one join input accounts for only a sixth of both inputs combined.
    Small tasks are allowed 25%, because a single input file is never split and can be that large.
    """
    max_share = 0.15 if max(tasks) >= MIN_ROWS_FOR_SKEW_CHECK else 0.25
    return sum(tasks) >= MIN_ROWS_FOR_SKEW_CHECK and max(tasks) > max_share * sum(tasks)


def assert_complete_and_balanced(event_log, runner, name):
    assert_matches_sql(runner[name], resolve_definition(name), runner.data_dir)
    stages = event_log.shuffled_rows[runner.group(name)].values()
    assert stages
    assert not list(filter(is_lopsided, stages))


@pytest.mark.parametrize(
    "name",
    [
        "eligible_exports",
        "serial_reshipments",
        "tariff_lines",
        "claim_file_readout",
        "order_outcomes",
        "days_to_export_quantiles",
    ],
)
def test_queries_handle_skew_from_duplicate_rows(event_log, copies, name):
    assert_complete_and_balanced(event_log, copies, name)
