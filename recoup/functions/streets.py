"""Tokenize, parse and fuzzy-match free-text street addresses."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from recoup.functions import ColumnOrName
from recoup.functions.text import WORD_CHARACTER

# Address terms and their common postal abbreviations. "St" means both street and saint.
STREET_TYPES = {
    "street": ("st", "str", "saint"),
    "avenue": ("ave", "av"),
    "boulevard": ("blvd",),
    "circle": ("cir",),
    "court": ("ct",),
    "drive": ("dr",),
    "highway": ("hwy",),
    "lane": ("ln",),
    "parkway": ("pkwy",),
    "place": ("pl",),
    "road": ("rd",),
    "square": ("sq",),
    "terrace": ("ter", "terr"),
    "way": ("wy",),
}
DIRECTIONALS = {
    "north": ("n",),
    "east": ("e",),
    "south": ("s",),
    "west": ("w",),
    "northeast": ("ne",),
    "southeast": ("se",),
    "southwest": ("sw",),
    "northwest": ("nw",),
}
PLACE_NAME_PREFIXES = {"fort": ("ft",), "mount": ("mt",)}
ORDINALS = """first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth
    thirteenth fourteenth fifteenth sixteenth seventeenth eighteenth nineteenth twentieth""".split()

# Words that precede a unit number or letter.
UNIT_DESIGNATORS = (
    "apartment",
    "apt",
    "building",
    "flat",
    "floor",
    "room",
    "ste",
    "suite",
    "unit",
)

# Words that start a delivery note, used to find the end of an address that has no street type.
DELIVERY_NOTE_PREFIXES = (
    "attn",
    "buzz",
    "c o",
    "call",
    "deliver",
    "knock",
    "leave",
    "please",
    "ring",
)

# Minimum name lengths at which a typo is more likely than a different street (e.g. Hill vs. Hall).
MIN_LENGTH_FOR_TYPO = 4
MIN_LENGTH_FOR_SUBSTITUTION = 5

_UNIT = rf"(?:\b(?:{'|'.join(UNIT_DESIGNATORS)})(?![a-z])[\s.#]*|#\s*)(\d+-?[a-z]?|[a-z]\d*)\b"
_BRACKETED = r"\([^)]*\)?|\[[^\]]*\]?"
_NUMBER = r"\d+[a-z]?"
_WAY, _POINT = (f"(?:{'|'.join(words)})" for words in (STREET_TYPES, DIRECTIONALS))
_ADDRESS = (
    rf"^(?:(?:{_NUMBER} )?(?:{_POINT} )?\S++.*? {_WAY}(?: {_WAY}| {_POINT}){{0,3}}(?: {_NUMBER})?"
    rf"(?= |$)|\S++ \S++.*?(?= (?:{'|'.join(DELIVERY_NOTE_PREFIXES)}) )|.*)"
)

# Strips Latin diacritics. Stroked letters have no Unicode decomposition, so are listed explicitly.
_ASCII_FOLDING_MAP = {"ø": "o", "ł": "l", "đ": "d"} | {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}
_IGNORED_MARKS = "'’" + "".join(map(chr, range(0x300, 0x370)))

_ABBREVIATION_EXPANSIONS = {
    abbr: word
    for word, abbrs in (STREET_TYPES | DIRECTIONALS | PLACE_NAME_PREFIXES).items()
    for abbr in abbrs
} | {f"{number}{word[-2:]}": word for number, word in enumerate(ORDINALS, start=1)}


def tokenize_address(street: ColumnOrName) -> Column:
    """Split an address into lowercase tokens with abbreviations expanded.

    Accents and delivery notes are removed. Units are extracted first, from any position, and
    appended as "unit" plus the unit number. The address ends at its street type, including any
    directional or house number that immediately follows.
    """
    accented = "".join(_ASCII_FOLDING_MAP)
    unaccented = "".join(_ASCII_FOLDING_MAP.values())
    normalized = translate(lower(street), accented + _IGNORED_MARKS, unaccented)
    units = transform(
        regexp_extract_all(lower(street), lit(_UNIT), 1),
        lambda unit: array(lit("unit"), replace(unit, lit("-"))),
    )
    stripped = regexp_replace(normalized, f"{_BRACKETED}|{_UNIT}", " ")
    tokens = regexp_extract_all(stripped, lit(f"{WORD_CHARACTER}+"), 0)
    expansions = map_from_arrays(
        lit(list(_ABBREVIATION_EXPANSIONS)),
        lit(list(_ABBREVIATION_EXPANSIONS.values())),
    )
    expanded = transform(
        tokens, lambda token: coalesce(try_element_at(expansions, token), token)
    )
    address = regexp_extract(array_join(expanded, " "), _ADDRESS, 0)
    return concat(array_remove(split(address, " "), ""), flatten(units))


def parse_address(tokens: str) -> Column:
    """Split ``tokenize_address`` output into the ``name`` and tokens that must match ``exactly``.

    ``exactly`` lists house and unit numbers ahead of street types, directionals, place name
    prefixes and single letters, so the house number may come first or last in the input.
    """

    def is_number(token: Column) -> Column:
        return token.rlike(f"^{_NUMBER}$")

    def is_name(token: Column) -> Column:
        return ~token.isin(
            *STREET_TYPES, *DIRECTIONALS, *PLACE_NAME_PREFIXES, "unit"
        ) & token.rlike(r"^\D\D+$")

    qualifiers = F.filter(tokens, lambda token: ~is_name(token) & ~is_number(token))
    return struct(
        array_join(F.filter(tokens, is_name), "").alias("name"),
        concat(F.filter(tokens, is_number), qualifiers).alias("exactly"),
    )


def differ_by_one_typo(left: Column, right: Column) -> Column:
    """Check if two names share an initial and differ by one deletion, substitution or swap."""
    distance = levenshtein(left, right, 2)
    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    is_substitution = (distance == 1) & (length(left) == length(right))
    min_length = when(is_substitution, MIN_LENGTH_FOR_SUBSTITUTION).otherwise(
        MIN_LENGTH_FOR_TYPO
    )
    return (
        (left.substr(1, 1) == right.substr(1, 1))
        & (greatest(length(left), length(right)) >= min_length)
        & ((distance == 1) | ((distance == 2) & is_anagram))
    )
