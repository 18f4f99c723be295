"""Tests for the street address queries. All addresses and typos are synthetic."""

from __future__ import annotations

from recoup.plans.fraud import queries
from recoup.plans.fraud.streets import compare_streets
from tests.support.comparing import index_by_key


def make_orders(*street_pairs):
    return [
        {
            "transactionid": i,
            "invoicenum": f"I{i}",
            "shippingstreet": shipping,
            "ccstreet": billing,
        }
        for i, (shipping, billing) in enumerate(street_pairs)
    ]


def test_fuzzy_match_handles_address_variants_and_typos(spark, data_folder):
    cases = [
        ("12 Oakfield Street", " 12 OAKFIELD STREET", "identical"),
        ("12 Oakfield St.", "12 Oakfield Street", "same_words"),
        ("12 Señwick Rd Apt 4", "12 Senwick Road #4", "same_words"),
        (f"12 Oakfield St ({'ring twice, ' * 500})", "12 Oakfield St", "same_words"),
        ("12 Oakfield St; leave with porter", "12 Oakfield St", "same_words"),
        ("12 Saint Marks Pl", "12 St Marks Pl", "same_words"),
        ("12 First Ave", "12 1st Ave", "same_words"),
        ("Apt 4, 12 Oak St", "12 Oak St Apt 4", "same_words"),
        ("12 Oak St leave at door", "Oak St 12", "same_words"),
        ("Lindenallee 5, please knock", "5 Lindenallee", "same_words"),
        ("12 Oakfeild St", "12 Oakfield Street", "typing_slip"),
        ("12 Oakfeld St", "12 Oak Field St", "typing_slip"),
        ("12 Oak St (Apt 4)", "12 Oak St (Apt 9)", "different"),
        ("12 Oak St Apt 4", "Apt 12, 4 Oak St", "different"),
        ("Unit 5, Ring Lane", "Unit 5, Call Lane", "different"),
        ("12 Hill St", "12 Mill St", "different"),
        ("3 Pine St", "3 Vine St", "different"),
        ("13 Oakfield St", "12 Oakfield St", "different"),
        ("21 Oakfield St", "12 Oakfield St", "different"),
        ("12 Oakfield St Unit A", "12 Oakfield St Unit B", "different"),
        ("12 Oakfield St", "12 Oakfield Ct", "different"),
        ("12 E Oakfield St", "12 W Oakfield St", "different"),
        ("(call first)", "(ask next door)", "missing"),
        ("", "", "missing"),
        ("12 Oakfield St", None, "missing"),
    ]
    data_dir = data_folder(order_headers=make_orders(*[case[:2] for case in cases]))
    actual = sorted(queries.street_fuzzy_match(spark, data_dir).collect())
    assert [(row.shippingstreet, row.ccstreet, row.verdict) for row in actual] == cases
    assert [row.same_address for row in actual] == [True] * 12 + [False] * 13


def test_precision_and_recall_against_manual_labels(spark, large_dir):
    pairs = spark.read.parquet(f"{large_dir}/street_pairs.parquet").where(
        "verdict != ''"
    )
    pairs = pairs.withColumnRenamed("pair_id", "transactionid").repartition(8)
    expected = {row.transactionid for row in pairs.where("verdict = 'same'").collect()}
    actual = {
        row.transactionid
        for row in compare_streets(pairs).collect()
        if row.same_address
    }
    precision = len(expected & actual) / len(actual)
    recall = len(expected & actual) / len(expected)
    # About 1% of pairs are mislabelled, 1% have a blank street and 1% have two typos.
    assert precision >= 0.98 and recall >= 0.96


def test_velocity_looks_back_29_days_and_counts_known_other_cards(
    spark, either_plan, data_folder
):
    cards_by_date = {
        "2023-01-01": ["a"],
        "2023-01-30": ["A ", "b", ""],
        "2023-01-31": ["b", "b"],
    }
    orders = [(day, card) for day, cards in cards_by_date.items() for card in cards]
    data_dir = data_folder(
        order_headers=make_orders(*[("1 Drop St", card) for _, card in orders]),
        shipments=[
            {"shipmentid": i, "transactionid": i, "orderdate": day}
            for i, (day, _) in enumerate(orders)
        ],
    )
    velocity = queries.street_order_velocity(spark, data_dir)
    counts = index_by_key(
        velocity, "transactionid", "recent_orders", "other_card_orders"
    )
    assert counts == {0: (0, 0), 1: (3, 1), 2: (3, 2), 3: (3, 0), 4: (4, 1), 5: (4, 1)}


def test_address_rings_count_each_order_once(spark, data_folder):
    headers = make_orders(
        ("c", "B"), ("b", "a"), ("a", "a"), (None, "c"), ("z", " "), ("", None)
    )
    rings = queries.address_rings(spark, data_folder(order_headers=headers))
    expected = {**dict.fromkeys("abc", ("a", 3, 4)), "z": ("z", 1, 1)}
    assert (
        index_by_key(rings, "street", "ring", "ring_streets", "ring_orders") == expected
    )
