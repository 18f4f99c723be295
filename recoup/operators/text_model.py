"""Multinomial naive Bayes on the distinct words of short texts, stored as a sparse table.

The model is never loaded into a single task, so it scales to any number of labels and words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    log,
    log1p,
    lower,
    md5,
    regexp_extract_all,
    struct,
    unhex,
    when,
)

from recoup.functions.text import NON_WORD_CHARACTER, WORD_CHARACTER
from recoup.operators.joins import enrich, join_many, semi_join
from recoup.runtime.scratch import materialize
from recoup.sources.stored import Warehouse

# A text with no words is treated as one token, so even empty texts contribute to training.
_TOKEN = rf"{WORD_CHARACTER}+|\A{NON_WORD_CHARACTER}*\z"


@dataclass(frozen=True)
class WordModel:
    """``counts`` stores ``cases`` per ``label`` and ``word``; a null word marks the label total."""

    counts: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame, warehouse: Warehouse, name: str) -> WordModel:
        """Train on rows of ``text``, ``label`` and their number of ``cases``; save the model."""
        tokens_df = training_df.withColumn(
            "word", explode(array_append(_words(), None))
        )
        counts = tokens_df.groupBy("word", "label").agg(F.sum("cases").alias("cases"))
        return cls(warehouse.rebuild(name, counts))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> WordModel:
        return cls(warehouse.table(name).read())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, the most likely label for each ``text``; null if the model is empty.

        Uses Laplace smoothing and ignores out-of-vocabulary words. A text is joined only to the
        labels that share a word with it. Scores for the other labels depend only on its number
        of known words, so the best of those is found without cross joining texts and labels.
        """
        word_counts = self.counts.where(col("word").isNotNull())
        labels = materialize(
            self._labels(word_counts.select("word").distinct().count())
        )
        hashed_df = df.withColumn("digest", unhex(md5("text")))
        tokens_df = hashed_df.select(
            "digest", explode(_words()).alias("word")
        ).distinct()
        known_words = materialize(semi_join(tokens_df, word_counts, "word"))
        lengths = known_words.groupBy("digest").agg(count("*").alias("n_known"))

        # Decimal sums are order-independent, so ties are broken deterministically.
        evidence = F.sum(log1p("cases").cast("decimal(18,12)")).alias("evidence")
        evidence_df = (
            join_many(known_words, word_counts, "word")
            .groupBy("digest", "label")
            .agg(evidence)
        )
        cost = col("n_known") * col("word_cost") - col("prior") - col("evidence")
        by_text = enrich(
            enrich(evidence_df, labels, "label"), lengths, "digest"
        ).groupBy("digest")
        best_labels = by_text.agg(
            F.min(_cost_label_struct(cost, "label")).alias("best"),
            F.max("n_known").alias("n"),
        )

        n_known = coalesce("n", lit(0))
        default_candidates = [
            _cost_label_struct(n_known * row.word_cost - row.prior, lit(row.label))
            for row in _find_default_label_candidates(labels)
        ]
        predicted = array_min(array("best", *default_candidates))["label"].alias(
            "predicted"
        )
        return enrich(hashed_df, best_labels, "digest").select(*df.columns, predicted)

    def _labels(self, vocab_size: int) -> DataFrame:
        """Return each label's log ``prior`` and the ``word_cost`` of a word never seen with it."""
        label_count = F.sum(when(isnull("word"), col("cases")))
        return self.counts.groupBy("label").agg(
            log(label_count).alias("prior"),
            log(F.sum("cases") - label_count + vocab_size).alias("word_cost"),
        )


def _words() -> Column:
    return array_distinct(regexp_extract_all(lower("text"), lit(_TOKEN), 0))


def _cost_label_struct(cost: Column, label: Column | str) -> Column:
    return struct(cost, label).cast("struct<cost: double, label: string>")


def _find_default_label_candidates(labels: DataFrame) -> list:
    """Return the labels with the highest baseline score for some number of known words.

    Baseline scores are linear in that number, so these labels form the upper envelope. Collects
    one label per distinct prior to the driver, which is at most sqrt(2n) rows for n cases.
    """
    best_per_prior = labels.groupBy("prior").agg(
        F.min(struct("word_cost", "label")).alias("line")
    )
    lines = sorted(best_per_prior.select("line.*", "prior").collect())
    slopes, intercepts = (
        np.array([row[name] for row in lines]) for name in ("word_cost", "prior")
    )
    candidates, n_known = [], 0
    while lines and n_known < np.inf:
        best = np.argmax(intercepts - n_known * slopes)
        candidates.append(lines[best])
        is_flatter = slopes < slopes[best]
        intersections = (intercepts[best] - intercepts[is_flatter]) / (
            slopes[best] - slopes[is_flatter]
        )
        n_known = max(np.ceil(intersections.min(initial=np.inf)), n_known + 1)
    return candidates
