"""Unit tests for column expressions. All names and addresses are fictional."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from recoup.functions import amounts, dates, goods, labels, streets, text
from tests.support.tables import create_df


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against (*inputs, expected) tuples."""

    def assert_cases(expression, schema, cases):
        inputs = [case[:-1] for case in cases]
        actual = create_df(spark, schema, inputs).select(expression).collect()
        assert [(*values, row[0]) for values, row in zip(inputs, actual)] == cases

    return assert_cases


def test_capitalize_words_treats_non_alphanumerics_as_word_boundaries(check):
    cases = [
        ("ann-eli.ROE2X", "Ann-Eli.Roe2x"),
        ("émil o'hara_ø9", "Émil O'Hara_Ø9"),
        (" 9lives\tkit ", " 9lives\tKit "),
        ("", ""),
        (None, None),
    ]
    check(text.capitalize_words("name"), "name string", cases)


def test_normalize_text_lowercases_and_trims_only_spaces(check):
    check(
        text.normalize_text("t"),
        "t string",
        [("  ÖAK St ", "öak st"), ("\tA\n", "\ta\n"), (None, None)],
    )


def test_is_blank_matches_null_empty_or_spaces(check):
    check(
        text.is_blank("t"),
        "t string",
        [(None, True), ("", True), ("  ", True), ("\t", False)],
    )


def test_shipped_serials_drop_lowercase_s_and_stock_serials_are_truncated(check):
    cases = [("s123", "123"), ("1s2s", "12"), ("S123", "S123"), ("s", ""), (None, None)]
    check(goods.normalize_shipped_serial("n"), "n string", cases)
    check(goods.normalize_stock_serial("n"), "n string", [("7" * 31, "7" * 30)])


def test_purchase_style_falls_back_to_number_and_color(check):
    cases = [
        (" ab 1 red", "X", "Y", "AB1RED"),
        ("  ", " ab  1 ", " dusty rose ", "AB--1DUSTY ROSE"),
        (None, "AB 1", None, None),
    ]
    check(goods.purchase_style("a", "b", "c"), "a string, b string, c string", cases)


def test_is_mexican_order_requires_mx_suffix(check):
    cases = [
        (" m1-mx ", True),
        ("M1-US", False),
        ("M1MX", False),
        ("", False),
        (None, False),
    ]
    check(goods.is_mexican_order("n"), "n string", cases)


def test_days_between_counts_calendar_days(check):
    cases = [
        ("2023-01-01 23:59", "2023-01-02 00:01", 1),
        ("2023-01-01 00:01", "2023-01-01 23:59", 0),
        ("2023-01-02 00:01", "2023-01-01 23:59", -1),
        (None, "2023-01-01", None),
    ]
    check(dates.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_to_local_date_handles_daylight_saving(check, configure, session_zone):
    configure({"spark.sql.session.timeZone": session_zone})
    cases = [
        ("2023-07-01 06:59:59.999999", date(2023, 6, 30)),
        ("2023-07-01 07:00", date(2023, 7, 1)),
        ("2023-12-01 07:59:59", date(2023, 11, 30)),
        ("2023-12-01 08:00", date(2023, 12, 1)),
        ("1969-12-31 07:59:59.5", date(1969, 12, 30)),
        (None, None),
    ]
    check(dates.to_local_date("t"), "t timestamp_ntz", cases)


def test_first_of_month_is_null_for_invalid_input(check):
    cases = [
        (2017, 7, date(2017, 7, 1)),
        (2017, 13, None),
        (2017, 0, None),
        (None, 1, None),
    ]
    check(dates.first_of_month("y", "m"), "y int, m int", cases)


def test_placeholder_to_null_cutoff_is_midnight_inclusive(check):
    cases = [
        ("2000-01-01", None),
        ("2000-01-01 00:00:01", datetime(2000, 1, 1, 0, 0, 1)),
    ]
    check(dates.placeholder_to_null("t"), "t timestamp_ntz", cases)


def test_payment_methods(check):
    cases = [
        (" MC", None, "Master Card"),
        ("visa amex", None, "Visa"),
        ("PAY-amex", None, "Amex"),
        ("Amazon", None, "Others"),
        ("Amazon Pay", None, "Amex"),
        ("team", None, "Others"),
        ("intl_alipay", None, "Alipay"),
        ("visa", " APPLEPAY ", "ApplePay"),
        ("  ", None, "Unknown"),
        (None, None, "Others"),
    ]
    check(labels.payment_method("card", "token"), "card string, token string", cases)


def test_gateway_type_overrides_card_type(check):
    cases = [
        ("visa", "GIP", "REACH"),
        ("visa", "gip", "Authorize"),
        ("Discover", None, "Discover"),
        ("applepay", None, "Others"),
        (None, "CITCON", "Citcon"),
    ]
    check(labels.payment_gateway("card", "kind"), "card string, kind string", cases)


def test_payment_gateway_accepts_custom_card_rules(check):
    rules = [
        labels.CardRule(labels.starts_with("jcb"), "JCB", "Tokyo"),
        *labels.CARD_RULES,
    ]
    cases = [("JCB gold", None, "Tokyo"), ("klarna", None, "Klarna")]
    check(
        labels.payment_gateway("card", "kind", rules), "card string, kind string", cases
    )


def test_region_from_country_name_does_not_trim_input(check):
    cases = [("U.S.A", "US"), (" us", "INTL"), (None, "INTL")]
    check(labels.region_from_country_name("c"), "c string", cases)


def test_empty_streets_match_but_null_streets_do_not(check):
    cases = [
        (" 1 ÖAK", "1 öak ", "Yes"),
        ("", " ", "Yes"),
        (None, None, "No"),
        ("a b", "ab", "No"),
    ]
    check(labels.streets_match("a", "b"), "a string, b string", cases)


def test_is_fraud_reason_treats_second_character_as_wildcard(check):
    cases = [
        ("R_F01", True),
        ("rxf", True),
        ("RF", False),
        ("R_C01", False),
        (None, None),
    ]
    check(labels.is_fraud_reason("c"), "c string", cases)


def test_score_bucket_returns_inclusive_upper_bound(check):
    cases = [(0.31, 0.35), (0.5, 0.5), (0.0, 0.0), (1e300, 1e300), (None, None)]
    check(labels.score_bucket("p"), "p double", cases)


def test_safe_ratio_is_null_for_non_positive_denominator(check):
    check(
        amounts.safe_ratio("a", "b"),
        "a int, b int",
        [(1, 4, 0.25), (1, 0, None), (1, -2, None)],
    )


def test_tokenize_address_returns_normalized_tokens(check):
    cases = [
        (
            "12 N. Señor's Blvd., #4",
            ["12", "north", "senors", "boulevard", "unit", "4"],
        ),
        ("3 Oak St (ring twice", ["3", "oak", "street"]),
        ("3 Oak St, leave at door", ["3", "oak", "street"]),
        ("Mill 3, Ring Rd", ["mill", "3", "ring", "road"]),
        (None, None),
    ]
    check(streets.tokenize_address("s"), "s string", cases)
