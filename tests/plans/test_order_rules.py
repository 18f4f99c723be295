"""Test the order rules on small cases that can be verified by hand. All names are fictitious."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from recoup.plans.orders import queries
from tests.support.comparing import to_multiset, index_by_key


def review(order=1, category="Shipped", amount=10, **others):
    defaults = {
        "orderdate": "2023-01-15",
        "site": "R",
        "country": "US",
        "pfraudrange": 1,
    }
    review_fields = {
        "cancelcategory": category,
        "amount": amount,
        "invoice": f"I{order}",
    }
    return {**defaults, "transactionid": order, **review_fields, **others}


def target(rate, report="CB"):
    return {"kind": "target", "code": report, "pfraudrange": 1, "r_dom_target": rate}


def parcels(column, values_by_order):
    pairs = [
        (order_id, value)
        for order_id, values in values_by_order.items()
        for value in values
    ]
    return [
        {
            "shipmentid": shipment_id,
            "transactionid": order_id,
            "orderdate": "2023-01-15",
            column: value,
        }
        for shipment_id, (order_id, value) in enumerate(pairs)
    ]


def test_outcomes_distinguish_empty_and_null_tracking_numbers(spark, data_folder):
    address_change = {"feed": "field", "fieldname": "shipping.zipCode"}
    data_dir = data_folder(
        order_reviews=[
            *map(review, range(1, 6)),
            review(6, "Pending"),
            review(7, None),
        ],
        shipments=parcels(
            "trackingnumber", {1: ["", "T"], 2: ["T"], 3: ["", None], 4: [None]}
        ),
        order_log=[
            {**address_change, "log_id": order_id, "objectid": order_id}
            for order_id in (2, 3)
        ],
    )
    outcomes_df = queries.order_outcomes(spark, data_dir)
    label_columns = ("customershipped", "fraudshipped", "canceledbeforeshipment")
    assert index_by_key(outcomes_df, "transactionid", *label_columns) == {
        1: ("Customer Shipped", "Not Fraud Shipped", 0),
        2: ("Not Customer Shipped", "Fraud Shipped", 0),
        3: ("Not Customer Shipped", "Not Fraud Shipped", 1),
        4: ("Not Customer Shipped", "Not Fraud Shipped", 0),
        5: ("Not Customer Shipped", "Not Fraud Shipped", 0),
    }


def test_acceptance_rate_includes_only_bands_with_a_report_target(spark, data_folder):
    data_dir = data_folder(
        order_reviews=[
            review(amount=30),
            review(category="Cancelled Fraud", invoice=None),
            review(pfraudrange=0),
            review(orderdate="2022-12-31"),
        ],
        lookups=[target("0.9"), target("0.7", "OPS")],
    )
    acceptance_df = queries.acceptance_rate(
        spark, data_dir, since=date(2023, 1, 1), report="OPS"
    )
    measures = (
        "amount",
        "orders",
        "cancelfraudamount",
        "r_dom_amt",
        "f_dom_amt",
        "r_dom_target",
    )
    assert index_by_key(acceptance_df, "shipped", *measures) == {
        "Shipped": (30, 1, 0, 30, 0, Decimal("0.7")),
        "Not Shipped": (10, 0, 10, 10, 0, Decimal("0.7")),
    }


def test_detects_target_shortfall_below_double_precision(spark, data_folder):
    shipped_amounts = {
        "2023-01-01": "900000000000000.00",
        "2023-02-01": "899999999999999.99",
    }
    reviews = [
        review(amount=amount, orderdate=day) for day, amount in shipped_amounts.items()
    ]
    reviews += [
        review(category="Cancelled", amount=10**14, orderdate=day)
        for day in shipped_amounts
    ]
    data_dir = data_folder(order_reviews=reviews, lookups=[target("0.9")])
    below_target = index_by_key(
        queries.acceptance_vs_target(spark, data_dir), "order_month", "below_target"
    )
    assert below_target == {date(2023, 1, 1): False, date(2023, 2, 1): True}


def test_resolves_reviewer_name_from_alias_or_email(spark, data_folder):
    emails = {1: ["j.p.roe@x"], 2: ["ann-eli.roe2x"], 3: [" KIT @x"]}
    emails |= {4: ["zoe", "éva"], 5: [None]}
    data_dir = data_folder(
        shipments=parcels("verifiedby", emails),
        lookups=[{"kind": "alias", "code": "Kit", "label": "Kit Vale"}],
    )
    names = index_by_key(
        queries.order_reviewer(spark, data_dir), "transactionid", "verifiedby"
    )
    assert names == {1: "J P", 2: "Ann-Eli Roe2x", 3: "Kit Vale", 4: "Éva", 5: None}


def test_fraud_score_is_max_non_nan_value_across_score_feeds(spark, data_folder):
    nan = float("nan")
    entries = [(1, "score_old", 0.31), (1, "field", 0.9)]
    entries += [(1, "score_new", nan), (2, "score_new", nan)]
    log_rows = [
        {"log_id": log_id, "objectid": order_id, "feed": feed, "pfraud": score}
        for log_id, (order_id, feed, score) in enumerate(entries)
    ]
    scores_df = queries.fraud_scores(spark, data_folder(order_log=log_rows))
    assert to_multiset(scores_df) == Counter([(1, 0.31, 0.35), (2, None, None)])
