"""Classify disputes as fraud or non-fraud from free text when the reason code is unknown."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, substring, when

from recoup.operators.joins import enrich, flag_matches
from recoup.operators.text_model import WordModel
from recoup.sources.catalog import Sources
from recoup.sources.stored import Warehouse

# Notices received on or after this date are held out as the test set.
FIRST_TEST_DAY = date(2023, 10, 1)

_PHRASE_TABLE_NAME = "reason_phrases"
_WORD_MODEL_NAME = "reason_word_model"


def label_notices(sources: Sources, first_test_day: date = FIRST_TEST_DAY) -> DataFrame:
    """Assign each notice a ``split`` and ``label`` (1 fraud, 0 non-fraud, null if code unknown)."""
    known_codes = sources.lookup("reason", "reasoncode")
    notices = flag_matches(sources["chargebacks"], known_codes, "reasoncode", "known")
    label = when(col("known"), (substring("reasoncode", 3, 1) == "F").cast("int"))
    split = (
        when(~col("known"), "unlabelled")
        .when(col("receivedate") >= first_test_day, "test")
        .otherwise("train")
    )
    return notices.select("id", "reason", split.alias("split"), label.alias("label"))


@dataclass(frozen=True)
class ReasonModel:
    """Text classifier using the majority label for known phrases and a word model for unseen ones.

    Banks reuse standard phrases, so ``phrases`` counts training ``cases`` per ``text`` and ``label``.
    """

    phrases: DataFrame
    words: WordModel

    @classmethod
    def fit(cls, train_df: DataFrame, warehouse: Warehouse) -> ReasonModel:
        """Fit the model on notices with ``reason`` and ``label`` columns, and save it."""
        grouped = _with_text(train_df).groupBy(
            "text", col("label").cast("string").alias("label")
        )
        phrases = warehouse.rebuild(
            _PHRASE_TABLE_NAME, grouped.agg(count("*").alias("cases"))
        )
        return cls(phrases, WordModel.fit(phrases, warehouse, _WORD_MODEL_NAME))

    @classmethod
    def load(cls, warehouse: Warehouse) -> ReasonModel:
        return cls(
            warehouse.table(_PHRASE_TABLE_NAME).read(),
            WordModel.load(warehouse, _WORD_MODEL_NAME),
        )

    def classify(self, notices: DataFrame) -> DataFrame:
        """Add ``predicted`` (1 for fraud, otherwise 0), scoring each distinct ``reason`` once."""
        margin = F.sum(when(col("label") == "1", col("cases")).otherwise(-col("cases")))
        majority_labels = self.phrases.groupBy("text").agg(
            (margin > 0).cast("int").alias("usual")
        )
        normalized = _with_text(notices)
        scored = self.words.predict(
            normalized.select("text").distinct().join(majority_labels, "text", "left")
        )
        prediction = coalesce("usual", col("predicted").cast("int"), lit(0))
        predictions = scored.select("text", prediction.alias("predicted"))
        return enrich(normalized, predictions, "text").select(
            *notices.columns, "predicted"
        )


def _with_text(notices: DataFrame) -> DataFrame:
    return notices.withColumn("text", coalesce(lower("reason"), lit("")))
