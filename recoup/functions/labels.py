"""Reporting labels for free-text payment, address and dispute fields."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, lower, when

from recoup.functions.text import NON_WORD_CHARACTER, normalize_text, yes_no

CardPredicate = Callable[[Column], Column]


class CardRule(NamedTuple):
    """A predicate on the normalized card type and the labels assigned when it matches."""

    test: CardPredicate
    payment: str
    gateway: str


def starts_with(prefix: str) -> CardPredicate:
    return lambda card: card.startswith(prefix)


def any_word_starts_with(prefix: str, unless: Sequence[str] = ()) -> CardPredicate:
    """Match card types with a word starting with ``prefix``, excluding the values in ``unless``.

    The substring check runs first so that most rows skip the regex.
    """
    pattern = f"(?:^|{NON_WORD_CHARACTER}){re.escape(prefix)}"
    return (
        lambda card: card.contains(prefix) & card.rlike(pattern) & ~card.isin(*unless)
    )


def one_of(*values: str) -> CardPredicate:
    return lambda card: card.isin(*values)


# Card types and their labels. The first matching rule applies.
CARD_RULES = (
    CardRule(starts_with("m"), "Master Card", "Authorize"),
    CardRule(starts_with("v"), "Visa", "Authorize"),
    CardRule(
        any_word_starts_with("am", unless=("amazon", "amzn")), "Amex", "Authorize"
    ),
    CardRule(starts_with("dis"), "Discover", "Discover"),
    CardRule(starts_with("pay"), "PayPal", "PayPal"),
    CardRule(any_word_starts_with("alipay"), "Alipay", "Alipay"),
    CardRule(starts_with("afterpay"), "Afterpay", "Afterpay"),
    CardRule(starts_with("klarna"), "Klarna", "Klarna"),
    CardRule(one_of("", "unknown"), "Unknown", "Unknown"),
)
OTHER_CARDS = "Others"

# Gateway types that determine the gateway label regardless of card type.
GATEWAY_TYPES = {"GIP": "REACH", "FACEBOOK": "Facebook", "CITCON": "Citcon"}

# This wallet determines the payment method regardless of the underlying card.
WALLET, WALLET_LABEL = "applepay", "ApplePay"

# Customer-entered spellings of the United States, lowercased.
US_SPELLINGS = ("us", "united states", "usa", "u.s.a.", "u.s.a", "u.s.")

# LIKE pattern for fraud dispute reason codes; the underscore matches any single character.
FRAUD_REASON_PATTERN = "R_F%"

SCORE_BUCKETS = 20


def payment_method(
    card_type: str, token_service: str, rules: Sequence[CardRule] = CARD_RULES
) -> Column:
    card = normalize_text(card_type)
    label = when(
        (card == WALLET) | (normalize_text(token_service) == WALLET), WALLET_LABEL
    )
    for rule in rules:
        label = label.when(rule.test(card), rule.payment)
    return label.otherwise(OTHER_CARDS)


def payment_gateway(
    card_type: str, gateway_type: str, rules: Sequence[CardRule] = CARD_RULES
) -> Column:
    card = normalize_text(card_type)
    type_labels = [
        when(col(gateway_type) == code, label) for code, label in GATEWAY_TYPES.items()
    ]
    card_labels = [when(rule.test(card), rule.gateway) for rule in rules]
    return coalesce(*type_labels, *card_labels, lit(OTHER_CARDS))


def region_from_country_name(country: str) -> Column:
    """Map a customer-entered country name to 'US' or 'INTL'."""
    return when(lower(country).isin(*US_SPELLINGS), "US").otherwise("INTL")


def region_from_country_code(country_code: str) -> Column:
    """Map a two-letter country code to 'US' or 'INTL'."""
    return when(col(country_code) == "US", "US").otherwise("INTL")


def streets_match(shipping_street: str, billing_street: str) -> Column:
    """Return 'Yes' if the streets match, ignoring case and surrounding spaces, otherwise 'No'."""
    return yes_no(normalize_text(shipping_street) == normalize_text(billing_street))


def is_fraud_reason(reason_code: str) -> Column:
    return col(reason_code).ilike(FRAUD_REASON_PATTERN)


def score_bucket(score: str) -> Column:
    """Return the upper bound of the score's 0.05-wide bucket."""
    scaled = col(score) * SCORE_BUCKETS
    # ``ceil`` returns a 64-bit integer, so skip it for very large doubles, which are already whole.
    return when(F.abs(scaled) < 2.0**53, ceil(scaled)).otherwise(scaled) / SCORE_BUCKETS
