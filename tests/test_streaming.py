"""Check streaming jobs against plain Python references, with out-of-order input and restarts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recoup.sources.catalog import Sources
from recoup.sources.schemas import TABLES
from recoup.streaming.chargebacks import StatusTotals
from recoup.streaming.intake import ImportIngestion, read_import_line_stream
from recoup.streaming.job import read_table_stream
from recoup.streaming.orders import AddressChangeAlerts, DailyAcceptance
from recoup.streaming.shipments import ExportFeed, SerialState
from tests.support.comparing import assert_same_rows, to_multiset, index_by_key
from tests.support.stops import stopped_before_change
from tests.support.tables import read_rows, write_rows


@pytest.fixture
def stream(spark, tmp_path, awkward_dir):
    """Stream a job's input as three files, interrupting the second batch's write to each table."""

    def run(make_job, *tables):
        source = make_job().reads
        inbox = tmp_path / "inbox"
        rows = read_rows(awkward_dir, source)
        random.Random(0).shuffle(rows)

        def run_job():
            return make_job().run(
                read_table_stream(spark, str(inbox), source, files_per_batch=1)
            )

        for file_index in (0, 1):
            write_rows(inbox / f"{file_index}.parquet", source, rows[file_index::3])
        for table in tables:
            with stopped_before_change(table, skip=1 if table == tables[0] else 0):
                run_job()
        write_rows(inbox / "2.parquet", source, rows[2::3])
        return rows, run_job().collect()

    return run


def iter_shipped_units(units):
    for unit in units:
        serial = (unit["serialnumber"] or "").replace("s", "")
        if serial and unit["rdate"] and unit["rdate"].year >= 2000:
            yield f"s{serial}", unit


def read_countries(data_dir, us):
    lookups = read_rows(data_dir, "lookups")
    return [
        row
        for row in lookups
        if row["kind"] == "country" and row["code"] and row["us"] == us
    ]


def total(rows):
    return sum((row["amount"] or 0 for row in rows), Decimal("0.00"))


def test_export_feed(spark, warehouse, awkward_dir, stream):
    units, actual = stream(
        lambda: ExportFeed(warehouse, Sources(spark, awkward_dir)), "export_feed"
    )
    products = read_rows(awkward_dir, "products")
    own_brand_codes = {
        row["code"].strip(" ").upper() for row in products if row["isportfolio"] == 1
    }
    country_codes = defaultdict(list)
    for country in read_countries(awkward_dir, us=0):
        country_codes[country["code"]].extend(filter(None, [country["countrycode"]]))
    expected = {
        (
            serial,
            unit["shipmentid"],
            unit["rdate"].date() + timedelta(days=1),
            min(country_codes[unit["shippingcountry"]], default=None),
            unit["productcode"],
            unit["ssales"],
        )
        for serial, unit in iter_shipped_units(units)
        if unit["sstatus"] == "shipped"
        and unit["productcode"] in own_brand_codes
        and unit["shippingcountry"] in country_codes
    }
    assert_same_rows(actual, list(expected))


def test_serial_state(spark, warehouse, awkward_dir, stream):
    sources = Sources(spark, awkward_dir)
    units, actual = stream(lambda: SerialState(warehouse, sources), "serial_state")
    us_codes = {country["code"] for country in read_countries(awkward_dir, us=1)}
    by_serial = defaultdict(list)
    for serial, unit in iter_shipped_units(units):
        by_serial[serial].append(
            (unit["rdate"], unit["shipmentid"], unit["shippingcountry"])
        )
    expected = [
        (
            serial,
            min(ts for ts, _, _ in shipments),
            min(
                (ts for ts, _, country in shipments if country not in us_codes),
                default=None,
            ),
            *max(
                shipments, key=lambda row: [(value is not None, value) for value in row]
            ),
        )
        for serial, shipments in by_serial.items()
    ]
    assert_same_rows(actual, expected)


def test_daily_acceptance(warehouse, stream):
    reviews, actual = stream(lambda: DailyAcceptance(warehouse), "daily_acceptance")
    groups = defaultdict(list)
    for row in reviews:
        is_recent = (row["orderdate"] or date.min).year >= 2019
        if is_recent and row["cancelcategory"] not in (None, "Pending"):
            region = "US" if row["country"] == "US" else "INTL"
            groups[row["orderdate"], row["site"], region].append(row)
    expected = []
    for key, orders in groups.items():
        shipped = [row for row in orders if row["cancelcategory"] == "Shipped"]
        counts = [
            sum(row["invoice"] is not None for row in rows)
            for rows in (orders, shipped)
        ]
        rate = float(total(shipped) / total(orders)) if total(orders) > 0 else None
        expected.append(
            (*key, counts[0], total(orders), counts[1], total(shipped), rate)
        )
    assert_same_rows(actual, expected)


def test_address_change_alerts(warehouse, stream):
    tables = ("address_change_alerts", "address_change_events")
    log, actual = stream(lambda: AddressChangeAlerts(warehouse), *tables)
    log = [row for row in log if row["objectid"] is not None and row["logged_at"]]
    scores = [
        row
        for row in log
        if "score" in row["feed"] and 0.2 <= (row["pfraud"] or 0) <= 1
    ]
    fields = ("shipping.city", "shipping.zipCode")
    edits = [
        row for row in log if row["feed"] == "field" and row["fieldname"] in fields
    ]
    expected = {
        (
            score["log_id"],
            edit["log_id"],
            edit["objectid"],
            score["pfraud"],
            edit["fieldname"],
        )
        + (score["logged_at"], edit["logged_at"])
        for score in scores
        for edit in edits
        if score["objectid"] == edit["objectid"]
        and timedelta(0)
        <= edit["logged_at"] - score["logged_at"]
        <= timedelta(hours=24)
    }
    assert len(expected) > 20
    assert_same_rows(actual, list(expected))


def test_alerts_when_edit_arrives_before_score_at_max_timestamp(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    edit = {"log_id": 1, "feed": "field", "fieldname": "shipping.name"}
    score = {"log_id": 2, "feed": "score_old", "pfraud": 0.2}
    for event in (edit, score):
        log_row = {**event, "objectid": 7, "logged_at": datetime.max}
        write_rows(inbox / f"{event['log_id']}.parquet", "order_log", [log_row])
        alerts = AddressChangeAlerts(warehouse).run(
            read_table_stream(spark, str(inbox), "order_log")
        )
    assert to_multiset(alerts, "score_id", "change_id") == Counter([(2, 1)])


def test_status_totals(warehouse, stream):
    tables = ("chargeback_status_totals", "chargeback_status_notices")
    notices, actual = stream(lambda: StatusTotals(warehouse), *tables)
    notices.sort(key=lambda row: (row["receivedate"] or datetime.max, row["id"]))
    groups = defaultdict(list)
    for row in {row["invoice"]: row for row in notices if row["invoice"]}.values():
        groups[row["status"], row["currency"]].append(row)
    assert_same_rows(
        actual, [(*key, len(rows), total(rows)) for key, rows in groups.items()]
    )


def test_status_totals_drops_status_with_no_remaining_invoices(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    for notice_id, status in enumerate(["Open", "Dropped"]):
        notice = {"id": notice_id, "invoice": "I1", "status": status}
        write_rows(inbox / f"{notice_id}.parquet", "chargebacks", [notice])
        totals = StatusTotals(warehouse).run(
            read_table_stream(spark, str(inbox), "chargebacks")
        )
        assert to_multiset(totals) == Counter([(status, None, 1, 0)])


def test_import_lines_are_accepted_or_quarantined_exactly_once(
    spark, warehouse, tmp_path
):
    # Synthetic broker lines, some deliberately invalid.
    lines = {
        "sound": 'M1,A,2023-01-01,6104.10.0001,"",0.1,,DOZ," two\n""lines"", padded "',
        " ": "M1,,2023-01-01,6104.10.0001,,0.1,,DOZ,x",
        "no_style": "M1, ,,6104.10.0001,,0.1,,DOZ,x",
        "no_date": "M1,A,,bad,,0.1,,DOZ,x",
        "bad_tariff": "M1,A,2023-01-01,６104.10.0001,,-1,,DOZ,x",
        "bad_rate": "M1,A,2023-01-01,6104.10.0001,,,,DOZ,x",
        "unreadable": "M1,A,yesterday,6104.10.0001,,0.1,,DOZ,x",
    }
    header = ",".join(TABLES["import_lines"].names)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_csv(filename: str, *entries: str) -> None:
        text = "\n".join([header, *[f"{entry},{lines[entry]}" for entry in entries]])
        (inbox / filename).write_text(text, encoding="utf-8")

    job = ImportIngestion(warehouse)
    write_csv("monday.csv", *lines, "sound")
    with stopped_before_change("import_lines_quarantine"):
        job.run(read_import_line_stream(spark, str(inbox)))
    write_csv("tuesday.csv", "sound")
    for _ in range(2):
        ingested_df = job.run(read_import_line_stream(spark, str(inbox)))
    expected = {entry: (1, entry) for entry in lines} | {
        "sound": (3, None),
        " ": (1, "no_entry"),
    }
    assert index_by_key(ingested_df, "entry_no", "copies", "problem") == expected
    accepted = to_multiset(job.accepted.read(), "hs_code2", "adv_rate2", "description")
    assert accepted.keys() == {("", None, ' two\n"lines", padded ')}
    corrupt_records = index_by_key(job.quarantine.read(), "problem", "unreadable_text")
    assert "yesterday" in corrupt_records["unreadable"]


@pytest.mark.parametrize("column", ["sstatus", "rdate", "ssales", "shipmentid"])
def test_stream_fails_on_missing_column(
    spark, warehouse, awkward_dir, tmp_path, column
):
    def run_job():
        return job.run(
            read_table_stream(spark, str(tmp_path / "inbox"), "shipped_units")
        )

    job = ExportFeed(warehouse, Sources(spark, awkward_dir))
    source = "shipped_units"
    write_rows(
        tmp_path / "inbox/0.parquet", source, read_rows(awkward_dir, source)[::2]
    )
    committed_rows = to_multiset(run_job())
    next_batch = pq.read_table(f"{awkward_dir}/{source}.parquet")
    pq.write_table(next_batch.drop_columns(column), tmp_path / "inbox/1.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"{column} is missing from .*1.parquet"
    ):
        run_job()
    assert committed_rows and to_multiset(job.result()) == committed_rows


def test_broker_files_support_lf_and_crlf_line_endings(spark, warehouse, tmp_path):
    header = ",".join(TABLES["import_lines"].names)
    (tmp_path / "inbox").mkdir()
    for entry, eol in {"unix": "\n", "dos": "\r\n"}.items():
        line = f'{entry},M,A,2023-01-01,6104.10.0001,,0.1,,NO,"knit\rtop"'
        (tmp_path / f"inbox/{entry}.csv").write_bytes(
            f"{header}{eol}{line}{eol}".encode()
        )
    lines = ImportIngestion(warehouse).run(
        read_import_line_stream(spark, str(tmp_path / "inbox"))
    )
    expected = dict.fromkeys(["unix", "dos"], ("knit\rtop", None))
    assert index_by_key(lines, "entry_no", "description", "problem") == expected
