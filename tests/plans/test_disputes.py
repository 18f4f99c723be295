"""Test the chargeback rules on handwritten cases, and the jobs that persist their results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pytest import approx

from recoup import jobs
from recoup.plans.disputes import queries
from recoup.plans.disputes.calibration import run_calibration
from recoup.plans.disputes.details import describe_chargebacks
from recoup.plans.disputes.exposure import GUARANTEE_ACTION
from recoup.plans.disputes.notices import ChargebackRegister
from recoup.sources.catalog import Sources
from recoup.sources.schemas import TABLES
from tests.support.comparing import to_multiset, index_by_key
from tests.support.stops import stopped_before_change
from tests.support.tables import create_df, read_rows


def make_notices(*rows):
    defaults = {
        "receivedate": "2023-03-01",
        "amount": 100,
        "currency": "USD",
        "status": "Open",
    }
    return [
        {"id": n, "invoice": f"I{n}", **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]


def make_fx_rate(update_date, rate, feed="a"):
    return {
        "kind": "fx",
        "code": "EUR",
        "updatedate": update_date,
        "feedname": feed,
        "rate": rate,
    }


def test_excludes_invoices_with_undated_or_future_notices(spark, data_folder):
    chargebacks = make_notices(
        *[{"invoice": "tied"}, {"invoice": "tied"}, {"invoice": "TIED"}],
        *[{"invoice": "undated", "receivedate": None}, {"invoice": "undated"}],
        *[
            {"invoice": "future", "receivedate": "2024-05-01 00:00:01"},
            {"invoice": "future"},
        ],
        {"invoice": ""},
    )
    latest_df = queries.latest_chargebacks(spark, data_folder(chargebacks=chargebacks))
    assert index_by_key(latest_df, "invoice", "id") == {"tied": 2, "TIED": 3}


def test_booking_uses_exact_date_fx_rate_and_revaluation_uses_asof_rate(
    spark, data_folder
):
    timestamps = ("2023-03-01", "2023-03-01 09:00", "2023-03-02", "2023-02-28")
    data_dir = data_folder(
        chargebacks=make_notices(
            *[{"currency": "EUR", "receivedate": ts} for ts in timestamps]
        ),
        lookups=[
            make_fx_rate("2023-03-01", 4),
            make_fx_rate("2023-03-01", 2, "b"),
            make_fx_rate("2023-03-02", 0),
        ],
    )
    booked = index_by_key(
        queries.latest_chargebacks(spark, data_dir), "id", "amount", "converted"
    )
    assert booked == {1: (50, True), 2: (100, False), 3: (100, False), 4: (100, False)}
    revalued = index_by_key(
        queries.chargeback_fx_asof(spark, data_dir), "id", "amount_usd"
    )
    assert revalued == {1: 50, 2: 50, 3: 50, 4: None}


def test_guarantee_covers_fraud_on_approved_orders_only(spark, data_folder):
    fraud = {"reasoncode": "R_F01"}
    approval = {"feed": "action", "action_name": GUARANTEE_ACTION}
    data_dir = data_folder(
        chargebacks=make_notices(
            fraud,
            {"reasoncode": "R_C01"},
            {"status": "Dropped", "cbcovered": "Yes"},
            {**fraud, "cbcovered": "Yes"},
            fraud,
        ),
        order_headers=[
            {"transactionid": n, "invoicenum": f" i{n}"} for n in (1, 2, 3, 4)
        ],
        order_log=[
            {**approval, "log_id": n, "invoice": f"I{n} "} for n in (1, 1, 2, 4, 5)
        ],
        shipments=[
            {"shipmentid": n, "transactionid": n, "refunddate": "2023-02-27"}
            for n in (2, 3)
        ],
    )
    exposure_df = queries.chargeback_exposure(spark, data_dir)
    assert index_by_key(
        exposure_df, "id", "approved", "cbcovered", "amount_dropped", "cb_at_risk"
    ) == {
        1: ("Yes", "Yes", None, 0),
        2: ("Yes", "No", None, 100),
        3: ("No", "Yes", 100, 0),
        4: ("Yes", "Yes", None, 0),
        5: ("No", "No", None, 100),
    }
    assert to_multiset(queries.guarantee_recoveries(spark, data_dir), "id") == Counter(
        [(1,)]
    )
    refunded_df = queries.refunded_chargebacks(spark, data_dir)
    assert index_by_key(refunded_df, "id", "days_after_refund", "finding") == {
        2: (2, "contestable")
    }


def test_accepts_custom_aliases_and_reason_labels(spark, data_folder):
    # The email addresses are fictitious.
    rows = make_notices(
        {"reasoncode": "X1", "entryby": "kit@x"}, {"reasoncode": "x1", "entryby": "a.b"}
    )
    labels_df = create_df(
        spark, "code string, label string", [("X1", "Late"), ("Kit", "Kit Vale")]
    )
    sources = Sources(spark, data_folder(chargebacks=rows))
    details_df = describe_chargebacks(
        sources, date(2023, 3, 1), aliases=labels_df, reasons=labels_df
    )
    columns = ("standardized_reason_code", "entryby", "gateway", "verifiedby")
    assert index_by_key(details_df, "id", *columns) == {
        1: ("X1 - Late", "Kit Vale", "Others", ""),
        2: (None, "A B", "Others", ""),
    }


def test_forecast_applies_historical_development_factors_to_recent_months(
    spark, data_folder
):
    order_and_dispute_months = [(2, 2), (2, 3), (2, 4), (3, 1), (3, 4), (3, 4), (4, 4)]
    data_dir = data_folder(
        order_reviews=[
            {
                "invoice": f"I{n}",
                "cancelcategory": "Shipped",
                "orderdate": date(2024, month, 9),
            }
            for n, (month, _) in enumerate(order_and_dispute_months, 1)
        ],
        chargebacks=make_notices(
            *[
                {"receivedate": datetime(2024, month, 1)}
                for _, month in order_and_dispute_months
            ]
        ),
    )
    forecast = index_by_key(
        queries.chargeback_ultimate_forecast(spark, data_dir), "age", "ultimate"
    )
    assert forecast == approx({2: 3, 1: 3 * (3 / 2), 0: 1 * (5 / 2) * (3 / 2)})


@pytest.mark.parametrize("stopped_table", ["chargeback_notices", "current_chargebacks"])
def test_register_merge_handles_unordered_overlapping_and_interrupted_batches(
    spark, warehouse, awkward_dir, stopped_table
):
    rows = read_rows(awkward_dir, "chargebacks")
    random.Random(stopped_table).shuffle(rows)
    first_df, second_df = (
        create_df(spark, TABLES["chargebacks"], batch)
        for batch in (rows[:150], rows[100:])
    )
    ChargebackRegister(warehouse).merge(first_df)
    with stopped_before_change(stopped_table):
        ChargebackRegister(warehouse).merge(second_df)
    for batch_df in (second_df, first_df):
        ChargebackRegister(warehouse).merge(batch_df)

    versions_by_invoice = defaultdict(list)
    for row in filter(lambda row: row["invoice"], rows):
        versions_by_invoice[row["invoice"]].append(
            (row["receivedate"] or datetime.max, row["id"])
        )
    expected = {
        invoice: (max(versions)[1], len(versions))
        for invoice, versions in versions_by_invoice.items()
    }
    assert (
        index_by_key(
            ChargebackRegister(warehouse).current(), "invoice", "id", "versions"
        )
        == expected
    )


@pytest.fixture
def yen_dir(data_folder):
    """Create a dataset with two JPY chargebacks and two SEK chargebacks.

    The JPY cases are 15,000 each at 150 JPY per USD: one is open and matches two orders,
    and the other is lost. SEK has no exchange rate.
    """
    jpy = {
        "amount": 15_000,
        "currency": "JPY",
        "receivedate": "2023-03-01 09:00",
        "site": "R",
    }
    sek = {"amount": 900, "currency": "SEK", "site": "R"}
    lost = {"status": "Charged back"}
    return data_folder(
        chargebacks=make_notices(jpy, jpy | lost, sek, sek | lost),
        order_headers=[
            {"transactionid": 1, "invoicenum": "I1", "cctype": "Visa"},
            {"transactionid": 2, "invoicenum": "I1", "cctype": "PayPal"},
        ],
        lookups=[
            make_fx_rate("2023-03-01", 150) | {"code": "JPY"},
            {
                "kind": "cost",
                "code": "R",
                "yr": 2023,
                "mo": 3,
                "cb_count": 1,
                "cb_cost": 100,
            },
        ],
    )


def test_reserve_is_in_usd_and_counts_each_case_once(spark, yen_dir):
    rows = queries.dispute_reserve(spark, yen_dir).collect()
    assert [sum(row[column] for row in rows) for column in ("cases", "reserve")] == [
        4,
        100,
    ]
    assert [amount for row in rows for amount in row.unpriced] == ["SEK 900.00"]


def test_jpy_loss_reconciles_with_cost_booked_in_usd(spark, yen_dir):
    (row,) = queries.booked_cost_reconciliation(spark, yen_dir).collect()
    assert (row.lost_cases, row.lost_amount, row.gap, row.unpriced) == (
        2,
        100,
        0,
        ["SEK 900.00"],
    )


def test_balance_rolls_forward_from_first_notice_to_last_activity(spark, data_folder):
    notices = make_notices(
        {"receivedate": "2023-01-30"},
        {"receivedate": "2023-01-29", "amount": 7},
        {"receivedate": "2023-01-05", "invoice": "X"},
        {"invoice": "X", "status": "Dropped", "amount": 20, "settledate": "2023-04-02"},
        {"currency": "SEK"},
    )
    data_dir = data_folder(chargebacks=notices)
    rollforward_df = queries.dispute_rollforward(
        spark, data_dir, as_of=date(2023, 5, 9)
    )
    assert sorted(
        (row.close_month.month, *row[1:]) for row in rollforward_df.collect()
    ) == [
        (1, 0, 127, 0, 0, 127, 0, 3, 0),
        (2, 127, 0, 0, 0, 127, 0, 3, 0),
        (3, 127, 0, 0, 0, 127, 0, 4, 1),
        (4, 127, 0, 20, 0, 107, 7, 3, 1),
    ]


def test_calibration_applies_date_and_report_filters(spark, data_folder, warehouse):
    order = {"cancelcategory": "Shipped", "pfraudrange": 1}
    data_dir = data_folder(
        order_reviews=[
            order | {"orderdate": f"2015-0{month}-01"} for month in range(1, 5)
        ],
        chargebacks=make_notices(
            *[{"receivedate": f"2015-0{month}-01"} for month in range(1, 5)]
        ),
        lookups=[
            {"kind": "target", "code": "OPS", "pfraudrange": 1},
            *[{"kind": "cost", "yr": 2015, "mo": month} for month in range(1, 5)],
        ],
    )
    summary_df = jobs.calibrate(
        spark,
        data_dir,
        warehouse.path,
        first_order_date=date(2015, 2, 1),
        first_cost_month=date(2015, 3, 1),
        first_notice_date=date(2015, 4, 1),
        report="OPS",
    )
    expected = {
        "acceptance_rate": 3,
        "monthly_chargeback_rate": 2,
        "chargeback_details": 1,
    }
    assert index_by_key(summary_df, "table_name", "row_count") == expected
