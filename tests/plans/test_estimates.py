"""Test that sketch and sample estimates stay within their documented error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from recoup.plans.definitions import resolve_definition
from recoup.plans.drawback import queries, volumes
from recoup.plans.drawback.history import get_dispatched_units
from recoup.sources.catalog import Sources
from recoup.sources.schemas import TIMESTAMP
from tests.support.comparing import to_multiset, run_reference_sql
from tests.support.tables import create_df


def assert_serial_counts_are_close(estimates_df, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_reference_sql(
            resolve_definition("exact_shipped_serials"), data_dir
        )
    }
    estimates = {row[:3]: row[3:] for row in estimates_df.collect()}
    assert estimates.keys() == exact.keys()
    for key, (unit_count, serial_count) in exact.items():
        assert estimates[key][0] == unit_count
        assert abs(estimates[key][1] - serial_count) <= max(2, 0.05 * serial_count)


def assert_frequent_products_are_close(estimates_df, exact):
    estimates = {row[:2]: row[2:] for row in estimates_df.collect()}
    assert estimates and estimates.keys() <= {row[:2] for row in exact}
    for quarter, product, unit_count, total in exact:
        if (quarter, product) in estimates:
            estimate, reported_total = estimates[quarter, product]
            assert reported_total == total
            assert abs(estimate - unit_count) <= total / 2000 <= unit_count
        else:
            assert unit_count < total / 1000


def test_distinct_serial_estimates_are_within_five_percent(spark, large_dir):
    assert_serial_counts_are_close(
        queries.shipped_serials_approx(spark, large_dir), large_dir
    )


def test_incremental_sketches_merge_with_stored_sketches(spark, warehouse, awkward_dir):
    units_df = get_dispatched_units(Sources(spark, awkward_dir)["shipped_units"])
    in_first_batch = F.hash("shipmentid") > 0
    sketch_table = warehouse.table("serial_sketches")
    for batch_df in (units_df.where(in_first_batch), units_df.where(~in_first_batch)):
        sketch_table.append(volumes.serial_sketches(batch_df))
    assert_serial_counts_are_close(
        volumes.estimate_serials(sketch_table.read()), awkward_dir
    )


def test_frequent_products_on_realistic_and_edge_case_data(
    spark, large_dir, awkward_dir
):
    for data_dir in (large_dir, awkward_dir):
        exact = run_reference_sql(resolve_definition("exact_product_units"), data_dir)
        estimates_df = queries.frequent_shipped_products(spark, data_dir)
        assert_frequent_products_are_close(estimates_df, exact)


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"BEST": 60_000, **{f"NEAR{n}": n for n in range(90, 230, 5)}}
    counts |= {f"RARE{n}": 1 for n in range(200_000 - sum(counts.values()))}
    codes = list(Counter(counts).elements())
    random.Random(0).shuffle(codes)
    units_df = create_df(spark, "productcode string", list(zip(codes))).coalesce(4)
    quarter = date(2023, 1, 1)
    estimates_df = volumes.find_frequent_products(
        units_df.withColumn("rdate", lit(quarter).cast(TIMESTAMP))
    )
    exact = [(quarter, code, count, len(codes)) for code, count in counts.items()]
    assert_frequent_products_are_close(estimates_df, exact)


def test_audit_sample_represents_every_stratum(spark, awkward_dir):
    claims_sql = f"({resolve_definition('claims_by_quarter')}) WHERE book = 'filed'"
    population_sql = (
        f"SELECT DISTINCT quarter, substituted, serialnumber FROM {claims_sql}"
    )
    filed_claims = run_reference_sql(population_sql, awkward_dir)
    sample = to_multiset(queries.claim_audit_sample(spark, awkward_dir, seed=3))
    assert {row[:3] for row in sample} <= set(filed_claims) and set(
        sample.values()
    ) == {1}
    for stratum, size in Counter(row[:2] for row in filed_claims).items():
        sample_size = math.ceil(size / 20)
        sizes_and_weights = [row[3:] for row in sample if row[:2] == stratum]
        assert (
            sizes_and_weights == [(size, sample_size, size / sample_size)] * sample_size
        )
