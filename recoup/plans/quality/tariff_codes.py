"""Suggest a tariff code from an import line's description."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from recoup.functions.text import normalize_text, is_blank
from recoup.operators.text_model import WordModel
from recoup.sources.stored import Warehouse

MODEL_NAME = "tariff_code_model"

# Lines imported on or after this date are held out as the test set.
FIRST_TEST_DAY = date(2023, 7, 1)


def fit_tariff_model(
    import_lines: DataFrame, warehouse: Warehouse, first_test_day: date = FIRST_TEST_DAY
) -> WordModel:
    """Train and save a tariff code classifier using lines imported before ``first_test_day``."""
    training_df = _prepare_descriptions(import_lines).where(
        col("hs_code").isNotNull() & (col("import_date") < first_test_day)
    )
    examples = training_df.groupBy("text", col("hs_code").alias("label"))
    return WordModel.fit(examples.agg(count("*").alias("cases")), warehouse, MODEL_NAME)


def suggest_codes(model: WordModel, import_lines: DataFrame) -> DataFrame:
    """Return the line count and predicted tariff code for each distinct description."""
    description_counts = _prepare_descriptions(import_lines).groupBy("text").count()
    return model.predict(description_counts).toDF(
        "description", "line_count", "suggested_hs_code"
    )


def _prepare_descriptions(import_lines: DataFrame) -> DataFrame:
    return import_lines.where(~is_blank("description")).withColumn(
        "text", normalize_text("description")
    )
