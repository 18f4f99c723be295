"""Expressions for cleaning free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    replace,
    transform,
    trim,
    upper,
    when,
)

from recoup.functions import ColumnOrName

WORD_CHARACTER = r"[\p{L}\p{N}]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}]"


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text, for comparing invoices and streets."""
    return lower(trim(text))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase text, for comparing product and purchase-order codes."""
    return upper(trim(text))


def remove_spaces(text: ColumnOrName) -> Column:
    return replace(text, lit(" "))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""


def capitalize_words(text: ColumnOrName) -> Column:
    """Lowercase the text, then uppercase the first character of each alphanumeric run.

    Spark's ``initcap`` starts a word only after a space, so it would give ``Ann-eli.roe`` where
    this gives ``Ann-Eli.Roe``.
    """
    runs = regexp_extract_all(
        lower(text), lit(f"{WORD_CHARACTER}+|{NON_WORD_CHARACTER}+"), 0
    )
    capitalized = transform(
        runs, lambda run: overlay(run, upper(run.substr(1, 1)), 1, 1)
    )
    return array_join(capitalized, "")


def yes_no(condition: Column) -> Column:
    """Return 'Yes' if the condition is true, or 'No' if it is false or null."""
    return when(condition, "Yes").otherwise("No")
