"""Tests for source schema validation, predicate pushdown, column pruning and bucketing."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from recoup.plans.catalogue import QUERIES
from recoup.plans.orders.facts import (
    get_address_edited_orders_since,
    aggregate_parcels_by_order,
)
from recoup.plans.orders.outcomes import label_outcomes
from recoup.sources.catalog import Sources
from recoup.sources.schemas import TABLES, SchemaError
from tests.support.cluster import get_executed_plan
from tests.support.comparing import to_multiset
from tests.support.tables import create_df


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    products = create_df(spark, "code string, isportfolio bigint", [])
    with pytest.raises(
        SchemaError, match="products: name is missing; isportfolio is bigint"
    ):
        Sources(spark, tables={"products": products})["products"]


def test_read_normalises_column_order_and_case_and_drops_extra_columns(spark):
    products = create_df(
        spark, "x int, IsPortfolio int, NAME string, code string", [(1, 0, "n", "c")]
    )
    result = Sources(spark, tables={"products": products})["products"]
    assert result.columns == TABLES["products"].names
    assert tuple(result.first()) == ("c", "n", 0)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("drawback_quarter_run", "import_lines", "adv_rate"),
        ("claims_load", "po_lines", "factory_pos"),
        ("calibration_run", "shipments", "verifiedby"),
    ],
)
def test_missing_column_fails_before_any_write(
    spark, data_folder, tmp_path, job, table, column
):
    data_dir = data_folder()
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(SchemaError, match=f"{table}: {column} is missing"):
        QUERIES[job](spark, data_dir, warehouse=str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "claims_audit",
            "In(destination",
            "book pull_date exportdate destination serialnumber",
        ),
        ("fraud_scores", "In(feed", "feed objectid pfraud"),
        ("frequent_shipped_products", "GreaterThanOrEqual(rdate", "rdate productcode"),
        ("eligibility_funnel", "IsNotNull(shipmentid)", "shipmentid transactionid"),
    ],
)
def test_scan_pushes_down_filters_and_prunes_columns(
    spark, small_dir, name, pushed, columns
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    scans = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    read_columns = [
        re.findall(r"(\w+):", schema) for filters, schema in scans if pushed in filters
    ]
    assert columns.split() in read_columns


def test_tables_bucketed_by_order_aggregate_and_join_without_shuffle(
    spark, small_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    bucket_keys = {
        "shipments": "transactionid",
        "order_reviews": "transactionid",
        "order_log": "objectid",
    }
    for name, key in bucket_keys.items():
        writer = Sources(session, small_dir)[name].write.bucketBy(4, key)
        writer.saveAsTable(name, path=str(tmp_path / name))
    sources = Sources(
        session, tables={name: session.table(name) for name in bucket_keys}
    )
    assert "Exchange" not in get_executed_plan(
        aggregate_parcels_by_order(sources["shipments"])
    )
    assert "Exchange" not in get_executed_plan(
        get_address_edited_orders_since(sources["order_log"], sources["shipments"])
    )
    assert "Exchange" not in get_executed_plan(label_outcomes(sources))
    assert to_multiset(label_outcomes(sources)) == to_multiset(
        label_outcomes(Sources(spark, small_dir))
    )
