"""Learn text quality from pairwise preferences with a Bradley-Terry model.

A text's *strength* is a linear function of its own features. The probability that one text is
preferred to another is the logistic function of the difference between their strengths.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, exp, lit, percentile, xxhash64

from recoup.llm.batches import (
    limit_arrow_batch_size,
    build_shape_table,
    get_char_shapes,
)
from recoup.llm.optimize import minimize
from recoup.llm.rows import text_or_empty
from recoup.llm.stop_words import STOP_WORDS

_RIDGE = 1e-3

# Round strengths to this many decimals to keep cardinality low enough for an exact quantile.
_DECIMALS = 3

# Character shape groups. The fraction of characters in each group is a feature.
_CHARACTER_GROUPS = (b"a", b"A", b"9", b".,;:", b"!?", b"#*$%&|<>{}[]=_\\/^~")


class Ranker(NamedTuple):
    """Strength is ``features @ weights``; ``slope`` and ``shift`` convert it to log odds."""

    weights: np.ndarray
    slope: float
    shift: float


def preferences_from_labels(
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 10_000,
    pairs_per_id: int = 4,
) -> DataFrame:
    """Build (``winner``, ``loser``) pairs from ``doc_id`` values labelled 1 and 0 respectively.

    At most ``max_rows`` ids per class are sampled by hash. Each id in the majority class is paired
    with ``pairs_per_id`` ids from the other class. Null ids and other labels are ignored.
    """

    def sample_ids(value: int) -> np.ndarray:
        ids = (
            labels.where(F.col(label_col) == value)
            .select(F.col("doc_id").cast("bigint"))
            .dropna()
        )
        sample_df = ids.orderBy(xxhash64("doc_id")).limit(max_rows)
        return sample_df.toArrow()["doc_id"].to_numpy()

    pos, neg = sample_ids(1), sample_ids(0)
    pair_idx = np.arange(
        pairs_per_id * max(len(pos), len(neg)) if len(pos) and len(neg) else 0
    )
    majority_idx = pair_idx // pairs_per_id
    pos_idx, neg_idx = (
        (majority_idx, pair_idx) if len(pos) >= len(neg) else (pair_idx, majority_idx)
    )
    pairs = {
        "winner": pos.take(pos_idx, mode="wrap"),
        "loser": neg.take(neg_idx, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 50_000
) -> Ranker:
    """Minimise the logistic loss on the feature differences of ``winner`` and ``loser`` ids.

    At most ``max_pairs`` pairs are sampled by hash, and only their documents' features are
    collected. Pairs with an unknown id are ignored, and texts sharing an id are deduplicated
    deterministically. If there are no pairs, all texts get the same strength.
    """
    pairs = preferences.select(
        F.col("winner").cast("bigint"), F.col("loser").cast("bigint")
    )
    pairs = (
        pairs.dropna().orderBy(xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    )
    ids = pa.chunked_array(
        pairs["winner"].chunks + pairs["loser"].chunks, pa.int64()
    ).unique()
    doc_features = _features_by_id(docs, ids)
    indices = [
        pc.index_in(col, doc_features["doc_id"].combine_chunks())
        for col in pairs.columns
    ]
    matched_pairs = pa.table(indices, pairs.column_names).drop_null()
    winners = matched_pairs["winner"].to_numpy()
    losers = matched_pairs["loser"].to_numpy()
    if not len(winners):
        return Ranker(
            np.zeros(extract_text_features([""], build_shape_table()).shape[1]),
            0.0,
            0.0,
        )

    features = (
        pc.list_flatten(doc_features["features"])
        .to_numpy()
        .reshape(len(doc_features), -1)
    )
    # Clamp the scale so that features with low training variance can't dominate on unseen texts.
    scale = np.maximum(features.std(axis=0), 0.02)
    weights = (
        _fit_logistic((features[winners] - features[losers]) / scale, _RIDGE) / scale
    )

    strength = features @ weights
    midpoint = (strength[winners].mean() + strength[losers].mean()) / 2
    design = np.column_stack([strength - midpoint, np.ones(len(strength))])
    slope, intercept = _fit_logistic(
        np.vstack([design[winners], -design[losers]]), _RIDGE / 10
    )
    return Ranker(weights, float(slope), float(intercept - slope * midpoint))


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add ``strength`` and ``score``, the probability that the text is preferred in its pair.

    Both depend only on the text. A null text is scored as an empty string.
    """
    shape_table = build_shape_table()

    @arrow_udf("double")
    def strength_udf(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts.to_pylist(), shape_table)
        return pa.array((features * ranker.weights).sum(axis=1).round(_DECIMALS))

    log_odds = F.col("strength") * ranker.slope + ranker.shift
    scored_df = limit_arrow_batch_size(docs).withColumn(
        "strength", strength_udf(text_or_empty())
    )
    return scored_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def flag_top_ranked(scored_df: DataFrame, drop_fraction: float) -> DataFrame:
    """Add ``kept``, true where ``strength`` is at or above its exact ``drop_fraction`` quantile.

    All ties at the threshold are kept. ``scored_df`` is read twice, so materialize it first.
    """
    threshold = scored_df.agg(percentile("strength", drop_fraction)).first()[0]
    return scored_df.withColumn(
        "kept", F.col("strength") >= lit(threshold).cast("double")
    )


def extract_text_features(texts: Sequence[str], shape_table: np.ndarray) -> np.ndarray:
    """Return one row per text: its metrics and their square roots, to model diminishing returns."""
    metrics = np.array([_compute_text_metrics(text, shape_table) for text in texts])
    return np.hstack([metrics, np.sqrt(metrics)])


def _compute_text_metrics(text: str, shape_table: np.ndarray) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    counts = Counter(words)
    shape_counts = np.bincount(
        get_char_shapes(text, shape_table), minlength=128
    ).tolist()
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_chars = max(len(text), 1)
    trigrams = set(zip(words, words[1:], words[2:]))
    return [
        math.log1p(len(words)) / 10,
        math.log1p(len(words) / n_lines) / 10,
        math.log1p(len(text) / n_words),
        *(
            sum(shape_counts[shape] for shape in group) / n_chars
            for group in _CHARACTER_GROUPS
        ),
        sum(counts[word] for word in STOP_WORDS.intersection(counts)) / n_words,
        (len(words) - len(counts)) / n_words,
        (max(counts.values(), default=1) - 1) / n_words,
        (len(words[2:]) - len(trigrams)) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] not in ".!?\"'" for line in lines) / n_lines,
    ]


def _features_by_id(docs: DataFrame, ids: pa.Array) -> pa.Table:
    """Collect one row of ``features`` per requested ``doc_id``; ``ids`` is a bounded sample."""
    shape_table = build_shape_table()

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(extract_text_features(texts.to_pylist(), shape_table)),
            pa.list_(pa.float64()),
        )

    ids_df = broadcast(docs.sparkSession.createDataFrame(pa.table({"doc_id": ids})))
    texts = limit_arrow_batch_size(docs).select(F.col("doc_id").cast("bigint"), "text")
    sample_df = texts.join(ids_df, "doc_id", "left_semi")
    features_df = sample_df.withColumn("features", features_udf(text_or_empty()))
    deduplicated_df = features_df.groupBy("doc_id").agg(
        F.min("features").alias("features")
    )
    return deduplicated_df.toArrow().sort_by("doc_id")


def _fit_logistic(margins: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularised logistic regression weights, treating every row as a positive example."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -(margins @ weights))
        return losses.mean(), np.expm1(-losses) @ margins / len(margins)

    return minimize(loss_and_gradient, margins.shape[1], ridge)
