"""Helpers for text batches within a task: Arrow batch size limits and word and line boundaries."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from recoup.runtime.session import apply_default_settings

# A task's arrays take tens of times the memory of its text batch. A text that exceeds the limit
# gets its own batch.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_NEWLINE = ord("\n")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    apply_default_settings(df.sparkSession, BATCH_SETTINGS)
    return df


class WordBoundaries(NamedTuple):
    """Start and end offsets of each word in a buffer, and whether it is the first on its line."""

    starts: np.ndarray
    ends: np.ndarray
    opens_line: np.ndarray


def find_words(buffer: np.ndarray) -> WordBoundaries:
    """Find the word boundaries in a byte array."""
    is_whitespace = (buffer == 0x20) | ((buffer >= 0x09) & (buffer <= 0x0D))
    boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    is_line_start = np.zeros(len(starts) + 1, bool)
    is_line_start[np.searchsorted(starts, np.flatnonzero(buffer == _NEWLINE))] = True
    is_line_start[0] = True
    return WordBoundaries(starts, ends, is_line_start[:-1])


def text_offsets(texts: Sequence[str | bytes]) -> np.ndarray:
    """Return the start offsets of the newline-joined texts, plus where the next would start."""
    return np.cumsum([0, *(len(text) + 1 for text in texts)])


def build_shape_table() -> np.ndarray:
    """Build a lookup table from code point to one-byte character shape.

    Shapes are A for capitals, a for other letters, 9 for digits and ~ for other symbols. ASCII
    punctuation and whitespace map to themselves.
    """

    def get_shape(character: str) -> str:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return "A" if category in ("Lu", "Lt") else "a"
        if category == "Nd":
            return "9"
        return character if character.isascii() else "~"

    return np.array(
        [ord(get_shape(chr(code_point))) for code_point in range(0x10000)], np.uint8
    )


def get_char_shapes(text: str, shape_table: np.ndarray) -> np.ndarray:
    """Return the shape of each code point, treating those outside the table as symbols."""
    return shape_table.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
