"""Fuzzy-match strings within an edit distance of one, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    upper,
    when,
    xxhash64,
)

from recoup.operators.joins import join_many

# Signature tags for insertions and deletions. Substitutions use the character position: 1, 2, ...
_LEFT_IS_LONGER = 0
_RIGHT_IS_LONGER = -1


def match_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of left and right strings with edit ``distance`` 0 or 1, ignoring case.

    Each input has one column of distinct, non-empty strings; the column names must differ. Two
    strings are one edit apart exactly when deleting the same position from both, or one character
    from the longer, makes them equal. Those deletions are hashed into signatures, and only strings
    that share a signature are compared. A shared signature implies a match, so the cost scales
    with the output size, regardless of how many strings have a common prefix.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    # Spark's size estimate ignores that a string explodes into two signatures per character, so
    # without the merge hint it would broadcast a side dozens of times larger than the threshold.
    pairs = join_many(
        _deletion_signatures(left, whole=_RIGHT_IS_LONGER, shortened=_LEFT_IS_LONGER),
        _deletion_signatures(
            right, whole=_LEFT_IS_LONGER, shortened=_RIGHT_IS_LONGER
        ).hint("merge"),
        "signature",
    )
    distance = levenshtein(upper(left_col), upper(right_col), 1)
    scored_pairs = (
        pairs.select(left_col, right_col).distinct().withColumn("distance", distance)
    )
    return scored_pairs.where(col("distance") >= 0)


def _deletion_signatures(df: DataFrame, whole: int, shortened: int) -> DataFrame:
    """Hash each string and its single-character deletions into tagged signatures.

    The full string is tagged with ``whole``. Each deletion yields two signatures, one tagged with
    its position and one with ``shortened``.
    """
    (text_col,) = df.columns
    positions_df = df.withColumn("text", upper(text_col)).withColumn(
        "position", explode(sequence(lit(0), length("text")))
    )
    variant = overlay("text", lit(""), "position", lit(1))
    full_hashes = array(xxhash64(lit(whole), "text"))
    deletion_hashes = array(
        xxhash64("position", variant), xxhash64(lit(shortened), variant)
    )
    signatures = when(col("position") == 0, full_hashes).otherwise(deletion_hashes)
    return positions_df.select(text_col, explode(signatures).alias("signature"))
