"""Match standard PII formats with regular expressions and validate the matches.

The email and IP patterns end in an optional group so that a non-matching run of characters is
consumed in one pass. Otherwise the regex engine would rescan the run from every position.
"""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile(r"[^0-9]")

# Luhn checksum lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for the valid leftmost non-overlapping matches of each kind."""
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if any(digit in text for digit in "0123456789"):
        spans += [
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_ip_address(match)
        ]
        spans += [
            ("card", *match.span()) for match in _CARD.finditer(text) if _is_card(match)
        ]
        spans += [
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if _is_phone(match)
        ]
    return spans


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = [int(digit) for digit in _NOT_A_DIGIT.sub("", match[0])]
    checksum = sum(digits[-1::-2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_NOT_A_DIGIT.sub("", match[0])) <= 15
