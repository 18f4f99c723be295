"""Tests for the CLI and the scheduled jobs it runs."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from recoup.cli import JOBS, build_parser, main
from recoup.periods import Period
from recoup.plans.catalogue import QUERIES
from recoup.plans.definitions import resolve_definition
from recoup.plans.disputes.notices import ChargebackRegister
from recoup.plans.disputes.targets import Economics
from recoup.plans.drawback.ledger import Ledger
from recoup.plans.drawback.parameters import Destinations, Pull
from recoup.sources.delimited import write_delimited
from tests.support.comparing import assert_matches_sql, to_multiset, collect_result
from tests.support.tables import read_rows, write_rows


@pytest.fixture
def recoup(spark, warehouse, small_dir, tmp_path):
    """Return a CLI runner that replaces DATA, WAREHOUSE and TMP with the test's directories."""
    paths = {"DATA": small_dir, "WAREHOUSE": warehouse.path, "TMP": str(tmp_path)}
    placeholder = re.compile("|".join(paths))
    return lambda cmd: main(
        [placeholder.sub(lambda m: paths[m[0]], arg) for arg in cmd.split()]
    )


def test_every_command_has_help_and_is_documented_in_readme(capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    parser = build_parser()
    for command in [*zip(JOBS), *[("report", name) for name in QUERIES]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "--output" in capsys.readouterr().out
        assert f"`{command[-1]}`" in readme


def test_options_are_parsed_by_parameter_type():
    cmd = 'report acceptance_target_tuning --data-dir d --economics {"margin":0.4}'
    assert build_parser().parse_args(cmd.split()).economics == Economics(margin=0.4)
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(
            "report claim_file_readout --data-dir d --quarter 2023Q5".split()
        )


def test_report_prints_to_stdout_or_writes_parquet(
    spark, recoup, small_dir, tmp_path, capsys
):
    recoup("report claims_audit --data-dir DATA --destinations only:CA")
    assert "serials" in capsys.readouterr().out
    recoup("report claims_audit --data-dir DATA --output TMP/audit")
    actual = collect_result(spark.read.parquet(str(tmp_path / "audit")))
    assert_matches_sql(actual, resolve_definition("claims_audit"), small_dir)


def test_claim_quarter_defaults_to_today_and_writes_broker_files(
    recoup, warehouse, tmp_path
):
    recoup(
        "claim-quarter --data-dir DATA --warehouse WAREHOUSE --quarter 2024Q1 --load except:"
        " --broker-folder TMP/broker"
    )
    todays_pull = Pull(Period.quarter(2024, 1), destinations=Destinations.excluding())
    assert Ledger(warehouse).has_loaded(todays_pull)
    assert any(
        ",2024-02-" in file.read_text() for file in tmp_path.glob("broker/part-*")
    )


def test_replay_pulls_loads_claims_into_ledger(recoup, warehouse):
    recoup(
        "replay-pulls --data-dir DATA --warehouse WAREHOUSE --pulls 2023Q3@2024-02-22@only:CA"
    )
    assert to_multiset(Ledger(warehouse).claims(), "destination").keys() == {("CA",)}


def test_chargebacks_are_calibrated_and_merged(recoup, warehouse):
    recoup("calibrate --data-dir DATA --warehouse WAREHOUSE")
    recoup("merge-chargebacks --warehouse WAREHOUSE --batches DATA/chargebacks.parquet")
    detail_ids = to_multiset(warehouse.table("chargeback_details").read(), "id")
    current_ids = to_multiset(ChargebackRegister(warehouse).current(), "id")
    assert detail_ids and detail_ids.keys() <= current_ids.keys()


def test_inbox_files_are_ingested(spark, recoup, warehouse, small_dir, tmp_path):
    write_delimited(
        spark.read.parquet(f"{small_dir}/import_lines.parquet"), f"{tmp_path}/imports"
    )
    recoup("take-in-imports --inbox TMP/imports --warehouse WAREHOUSE")
    assert not warehouse.table("import_lines_accepted").read().isEmpty()
    write_rows(
        tmp_path / "units/1.parquet",
        "shipped_units",
        read_rows(small_dir, "shipped_units"),
    )
    recoup(
        "stream --name export_feed --inbox TMP/units --warehouse WAREHOUSE --data-dir DATA"
    )
    assert not warehouse.table("export_feed").read().isEmpty()
