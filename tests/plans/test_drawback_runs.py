"""Test that drawback runs are idempotent and resumable, with no lost or duplicate claims."""

from __future__ import annotations

import csv
from collections import Counter
from dataclasses import replace
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from recoup.periods import Period
from recoup.plans.definitions import resolve_definition
from recoup.plans.drawback import queries
from recoup.plans.drawback.claim_file import FILING_ORDER, ClaimFile
from recoup.plans.drawback.ledger import Ledger, audit
from recoup.plans.drawback.queries import PULL, YEAR_PULLS
from recoup.plans.drawback.runs import backfill, run_quarter
from recoup.sources.catalog import Sources
from recoup.sources.delimited import read_delimited
from recoup.sources.schemas import CLAIM
from tests.support.cluster import LARGE_SCALE_CONF
from tests.support.comparing import assert_matches_sql, to_multiset, collect_result
from tests.support.stops import stopped_before_change
from tests.support.tables import create_df


@pytest.fixture
def claims(spark):
    """Return a factory that builds valid claims for the default pull from serial=export_date kwargs."""
    defaults = {"pull_date": PULL.pull_date, "exportprice": 5, "trackingnumber": "T"}
    return lambda **exports: create_df(
        spark,
        CLAIM,
        [
            {**defaults, "serialnumber": serial, "exportdate": day}
            for serial, day in exports.items()
        ],
    )


def test_backfill_resumes_from_first_incomplete_pull(spark, warehouse, small_dir):
    sources = Sources(spark, small_dir)
    ledger = Ledger(warehouse)
    ledger.open()
    with stopped_before_change("claims_ledger", skip=2):
        backfill(sources, ledger, YEAR_PULLS)
    with patch.object(ledger, "load", wraps=ledger.load) as load_spy:
        backfill(sources, ledger, YEAR_PULLS)
        backfill(sources, ledger, YEAR_PULLS)
    assert tuple(call.args[1] for call in load_spy.call_args_list) == YEAR_PULLS[2:]
    assert_matches_sql(
        collect_result(ledger.claims()),
        resolve_definition("claims_backfill"),
        small_dir,
    )


def test_backfill_rejects_duplicate_pull_dates(spark, warehouse, empty_dir):
    pulls = [replace(PULL, quarter=Period.quarter(2023, 3)), PULL]
    with pytest.raises(ValueError, match="one day"):
        backfill(Sources(spark, empty_dir), Ledger(warehouse), pulls)


def test_empty_input_clears_previous_run_output(warehouse, claims):
    ledger = Ledger(warehouse, claims(stale="2021-01-01"))
    ledger.load(claims(), PULL)
    assert ledger.claims().isEmpty()
    claim_file = ClaimFile(warehouse, claims(stale="2023-10-01", older="2023-09-30"))
    claim_file.replace_period(PULL.quarter, claims())
    assert to_multiset(claim_file.claims(), "serialnumber") == Counter([("older",)])


def test_replace_period_supports_custom_date_ranges(warehouse, claims):
    history_df = claims(before="2023-08-31", inside="2023-09-01", after="2023-11-01")
    claim_file = ClaimFile(warehouse, history_df)
    incoming_df = claims(new="2023-10-31", before="2023-09-15")
    claim_file.replace_period(Period.parse("2023-09-01..2023-11-01"), incoming_df)
    assert to_multiset(claim_file.claims(), "serialnumber") == Counter(
        zip(["before", "new", "after"])
    )


def test_append_is_idempotent_and_preserves_existing_files(warehouse, claims):
    claim_file = ClaimFile(warehouse, claims(old="2023-10-01"))
    claim_file.open()
    original_files = set(claim_file.claims().inputFiles())
    for _ in range(2):
        claim_file.append(claims(new="2023-10-02"))
    assert to_multiset(claim_file.claims(), "serialnumber") == Counter(
        zip(["old", "new"])
    )
    assert original_files < set(claim_file.claims().inputFiles())


def test_new_claims_are_stored_in_filing_order(spark, configure, awkward_dir):
    configure(LARGE_SCALE_CONF)
    file_uris = queries.claim_file_general(spark, awkward_dir).inputFiles()
    files = sorted(
        unquote(urlparse(uri).path) for uri in file_uris if "2023-10-01" in uri
    )
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    sort_keys = [
        [(row[column] is None, row[column]) for column in FILING_ORDER] for row in rows
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_broker_files_are_sorted_by_line_number(
    spark, configure, awkward_dir, tmp_path
):
    configure(LARGE_SCALE_CONF)
    output_dir = tmp_path / "for-broker"
    lines_df = queries.claim_file_readout(spark, awkward_dir, folder=str(output_dir))
    files = sorted(output_dir.glob("part-*"))
    line_numbers = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            line_numbers += [int(line["line_no"]) for line in csv.DictReader(csv_file)]
    assert len(files) > 1 and line_numbers == list(range(1, lines_df.count() + 1))
    assert to_multiset(
        read_delimited(spark, str(output_dir), lines_df.schema)
    ) == to_multiset(lines_df)
