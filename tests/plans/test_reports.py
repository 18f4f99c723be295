"""Test the periodic reports on small cases that can be verified by hand. All names are fictitious."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from decimal import Decimal

from pytest import approx

from recoup.functions.labels import SCORE_BUCKETS
from recoup.plans.disputes import queries as disputes
from recoup.plans.disputes.exposure import GUARANTEE_ACTION
from recoup.plans.fraud import queries as fraud
from tests.support.comparing import to_multiset, index_by_key

SEGMENT = {"gateway": "G", "payment": "Card", "pfraudrange": 3}


def review(number, orderdate="2023-03-01", **others):
    defaults = {
        "site": "R",
        "country": "US",
        "cancelcategory": "Shipped",
        "amount": 100,
        **SEGMENT,
    }
    order = {"transactionid": number, "invoice": f"I{number}", "orderdate": orderdate}
    return defaults | order | others


def header(number, **others):
    return {"transactionid": number, "invoicenum": f"I{number}", **others}


def make_notice(number, receivedate="2023-03-05", **others):
    defaults = {
        "invoice": f"I{number}",
        "amount": 100,
        "currency": "USD",
        "status": "Open",
    }
    return {"id": number, "receivedate": receivedate, **defaults, **others}


def test_booked_cost_joins_monthly_orders_once_per_target_row(spark, data_folder):
    cost = {"kind": "cost", "code": "R", "region": "US", **SEGMENT}
    target = {"kind": "target", "code": "CB", "pfraudrange": 3}
    months = [(2023, 3), (2023, 3), (2023, 4), (2023, 13), (2017, 6), (2024, 6)]
    data_dir = data_folder(
        order_reviews=[
            review(1),
            review(2, amount="40.25", cancelcategory="Cancelled Fraud"),
            review(3, cancelcategory="Pending"),
            review(4, country="FR"),
        ],
        lookups=[
            *[cost | {"yr": year, "mo": month} for year, month in months],
            *[target | {"r_dom_target": rate} for rate in ("0.8", "0.9")],
            target | {"code": "OPS", "r_dom_target": 1},
        ],
    )
    rates_df = disputes.monthly_chargeback_rate(spark, data_dir)
    columns = (
        "mo",
        "amount",
        "orders",
        "shippedamount",
        "cancelfraudorders",
        "r_dom_target",
    )
    assert to_multiset(rates_df, *columns) == Counter(
        {(3, Decimal("280.50"), 4, 200, 2, Decimal("0.9")): 2, (4, *[None] * 5): 1}
    )


def test_monthly_exposure_counts_case_once_when_multiple_orders_match(
    spark, data_folder
):
    data_dir = data_folder(
        chargebacks=[
            make_notice(1),
            make_notice(2, amount=20, status="Dropped"),
            make_notice(3, amount=3, status="Charged back"),
            make_notice(4, "2023-04-30", amount=50, reasoncode="R_F01"),
        ],
        order_headers=[*map(header, range(1, 5)), header(5, invoicenum="i1")],
        order_log=[
            {
                "log_id": 1,
                "feed": "action",
                "action_name": GUARANTEE_ACTION,
                "invoice": "I4",
            }
        ],
    )
    measures = (
        "cases",
        "covered_cases",
        "received",
        "dropped",
        "chargedback",
        "at_risk",
    )
    exposure_df = disputes.exposure_by_gateway_month(spark, data_dir)
    assert index_by_key(exposure_df, "received_month", *measures) == {
        date(2023, 3, 1): (3, 0, 123, 20, 3, 100),
        date(2023, 4, 1): (1, 1, 50, 0, 0, 0),
    }


def test_rolling_rate_excludes_orders_outside_30_day_window(spark, data_folder):
    data_dir = data_folder(
        order_reviews=[
            review(1),
            review(1, "2023-03-09"),
            review(2),
            review(3, "2023-03-02"),
        ],
        chargebacks=[
            make_notice(1, "2023-03-30 23:00"),
            make_notice(2, "2023-03-31", invoice=" i2"),
            make_notice(3, "2023-04-01"),
            make_notice(4, "2023-04-02", invoice="I1"),
            make_notice(5, "2023-04-03"),
        ],
    )
    rolling_df = disputes.gateway_rolling_dispute_rate(spark, data_dir)
    assert index_by_key(
        rolling_df, "report_date", "orders_30d", "disputes_30d", "dispute_rate"
    ) == {
        date(2023, 3, 1): (2, 0, 0),
        date(2023, 3, 2): (3, 0, 0),
        date(2023, 3, 30): (3, 1, approx(1 / 3)),
        date(2023, 3, 31): (1, 2, 2),
        date(2023, 4, 1): (0, 3, None),
    }


def test_reviewers_are_ranked_by_fraud_rate_of_approved_orders(spark, data_folder):
    reviewers = {
        1: "ann.roe@shop",
        2: "ANN.ROE@shop",
        3: "bo@shop",
        4: "cy@shop",
        5: "di@shop",
        6: "",
    }
    data_dir = data_folder(
        order_headers=list(map(header, reviewers)),
        shipments=[
            {
                "shipmentid": n,
                "transactionid": n,
                "orderdate": "2023-03-01",
                "verifiedby": email,
            }
            for n, email in reviewers.items()
        ],
        order_reviews=[
            *map(review, [1, 1, 2, 3, 4, 6]),
            review(5, cancelcategory="Pending"),
        ],
        chargebacks=[
            *[make_notice(n, reasoncode="R_F01") for n in (1, 5)],
            make_notice(3, reasoncode="R_S"),
        ],
    )
    scorecard_df = fraud.reviewer_scorecard(spark, data_dir)
    assert index_by_key(
        scorecard_df, "reviewer", "orders", "passed", "missed", "miss_rate", "place"
    ) == {
        "Bo": (1, 1, 0, 0, 1),
        "Cy": (1, 1, 0, 0, 1),
        "Ann Roe": (2, 2, 1, 0.5, 3),
        "Di": (1, 0, 0, None, None),
    }


def test_score_drift_detects_distribution_shift(spark, data_folder):
    scores = (
        [("2023-01-09", 0.0)] * 10
        + [("2023-02-09", 0.0)] * 10
        + [("2023-03-09", 1.0)] * 20
    )
    scores += [("2023-03-09", 1.5), ("2024-04-09", 0.5)]
    log_rows = [
        {
            "log_id": n,
            "feed": "score_new",
            "objectid": n,
            "logged_at": day,
            "pfraud": score,
        }
        for n, (day, score) in enumerate(scores)
    ]
    drift_df = fraud.score_drift(spark, data_folder(order_log=log_rows + log_rows[:3]))
    # 20 scores move from one bucket to another, and smoothing adds 0.5 to every bucket count.
    expected_psi = 2 * 20 / (20 + SCORE_BUCKETS / 2) * math.log(20.5 / 0.5)
    assert index_by_key(
        drift_df, "month", "scores", "baseline_scores", "stability_index", "verdict"
    ) == {
        date(2023, 1, 1): (10, 0, None, None),
        date(2023, 2, 1): (10, 10, 0, "stable"),
        date(2023, 3, 1): (20, 20, approx(expected_psi), "shifted"),
        date(2024, 4, 1): (1, 0, None, None),
    }
