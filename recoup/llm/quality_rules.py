"""Threshold-based document quality rules, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from recoup.llm.rows import WORD, pack_columns, unpack_with_struct, text_or_empty
from recoup.llm.stop_words import STOP_WORDS

_WINDOW_WORDS = 3

_Step = Callable[[Column], Column]


class Rule(NamedTuple):
    """Inclusive ``low`` and ``high`` bounds for a measure; None means unbounded."""

    measure: str
    low: float | None = None
    high: float | None = None


# Maps each measure to its (numerator, denominator) counts. A None denominator means a raw count.
MEASURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

PROSE_RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_length", low=3, high=10),
    Rule("symbols_per_word", high=0.1),
    Rule("non_letter_share", high=0.4),
    Rule("capital_share", high=0.5),
    Rule("stop_word_share", low=0.03),
    Rule("repeat_word_share", high=0.5),
    Rule("duplicate_line_share", high=0.4),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts used by ``MEASURES``, a ``failed_rules`` array and a ``kept`` flag.

    - ``word_chars``: code points in words; ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.

    A ratio with a zero denominator is zero, so a null or empty text fails the length rule. Runs
    entirely in the JVM without a shuffle, in O(n log n) time for a text of n words.
    """
    packed_df = pack_columns(docs, text=text_or_empty())
    return unpack_with_struct(packed_df, verdict(col("text"), rules, stop_words))


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_rules`` flags as ``kept``, without adding columns."""
    return docs.where(verdict(text_or_empty(), rules, stop_words)["kept"])


def verdict(text: Column, rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    """Build a struct with the counts, ``failed_rules`` and ``kept`` flag for ``text``."""
    if unknown := {rule.measure for rule in rules} - MEASURES.keys():
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(MEASURES)}"
        )

    def apply_rules(counts: Column) -> Column:
        names = [when(_violates_rule(rule, counts), rule.measure) for rule in rules]
        failed = array_compact(array(*names).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        # Prose is mostly lowercase letters and spaces; strip them so character counts scan less.
        regexp_replace(text, f"[ {ascii_lowercase}]+", "").alias("rest"),
    )
    return _evaluate_once(
        _evaluate_once(parts, lambda x: _compute_counts(x, stop_words)), apply_rules
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    numer, denom = MEASURES[rule.measure]
    value = counts[numer] / greatest(counts[denom], lit(1)) if denom else counts[numer]
    too_low = lit(False) if rule.low is None else value < rule.low
    return too_low if rule.high is None else too_low | (value > rule.high)


def _compute_counts(parts: Column, stop_words: Collection[str]) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    other_chars = parts["rest"]
    variants = {
        case(word) for word in stop_words for case in (str.lower, str.title, str.upper)
    }

    def count_if(items: Column, predicate: _Step) -> Column:
        return size(F.filter(items, predicate))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = rtrim(line, lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(other_chars, lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count(other_chars, lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": regexp_count(other_chars, lit(r"\p{Lu}")),
        "n_stop_words": count_if(words, lambda word: word.isin(sorted(variants))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_if(
            lines, lambda line: ltrim(line).substr(1, 1).isin(*"-*•")
        ),
        "n_ellipsis_lines": count_if(lines, ends_with_ellipsis),
    }
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, prefiltering by a cheap hash before comparing exactly."""

    def get_ngram(pos: Column) -> list[Column]:
        return [
            words[pos],
            *[words[pos + offset] for offset in range(1, _WINDOW_WORDS)],
        ]

    candidates = _find_duplicate_positions(
        sequence(lit(0), size(words) - _WINDOW_WORDS),
        tag=lambda pos: shiftleft(xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos),
        key_of=lambda tag: shiftright(tag, 32),
        place_of=lambda tag: tag.bitwiseAND(0xFFFFFFFF),
    )
    starts = _find_duplicate_positions(
        candidates,
        tag=lambda pos: concat_ws(" ", *get_ngram(pos), pos),
        key_of=lambda tag: substring_index(tag, " ", _WINDOW_WORDS),
        place_of=lambda tag: substring_index(tag, " ", -1),
    )
    spans = transform(starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1))
    n_covered = size(array_distinct(flatten(spans)))
    return when(size(words) > _WINDOW_WORDS, n_covered).otherwise(0)


def _find_duplicate_positions(
    positions: Column, tag: _Step, key_of: _Step, place_of: _Step
) -> Column:
    """Return the positions with duplicate keys by sorting and comparing adjacent entries.

    ``tag`` encodes a key followed by its position as one scalar, which sorts faster than a struct.
    """

    def find_duplicates(tags: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key_of(entry).isin(
                key_of(get(tags, i - 1)), key_of(get(tags, i + 1))
            )

        return transform(
            F.filter(tags, is_duplicate), lambda entry: place_of(entry).cast("int")
        )

    return _evaluate_once(sort_array(transform(positions, tag)), find_duplicates)


def _evaluate_once(value: Column, func: _Step) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so it is evaluated once.

    During filter pushdown the optimizer would inline a plain column's expression at every
    reference, which inside a lambda means re-evaluating it for each word.
    """
    return transform(array(value), func)[0]
