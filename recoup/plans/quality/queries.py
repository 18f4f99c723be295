"""Data quality reports over a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recoup.plans.drawback.origin import get_stocked_styles
from recoup.plans.quality import links, styles, tariff_codes
from recoup.sources.catalog import Sources
from recoup.sources.stored import Warehouse


def source_link_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each join between sources would drop or duplicate, as a pre-run check."""
    return links.check_sources(Sources(spark, data_dir))


def style_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest import styles for stocked styles that match no import line due to a likely typo."""
    sources = Sources(spark, data_dir)
    stocked_styles = get_stocked_styles(sources["inventory_items"], sources["po_lines"])
    return styles.find_near_matches(stocked_styles, sources["import_lines"])


def style_tariff_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the styles that were imported under more than one tariff code."""
    return styles.find_tariff_conflicts(Sources(spark, data_dir)["import_lines"])


def style_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the style codes under which the same goods were ordered."""
    return styles.find_style_families(Sources(spark, data_dir)["po_lines"])


def tariff_code_suggestion(
    spark: SparkSession,
    data_dir: str,
    *,
    first_test_day: date = tariff_codes.FIRST_TEST_DAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Train a model on earlier import lines, save it, and predict a tariff code per description."""
    import_lines = Sources(spark, data_dir)["import_lines"]
    model = tariff_codes.fit_tariff_model(
        import_lines, Warehouse(spark, warehouse), first_test_day
    )
    return tariff_codes.suggest_codes(model, import_lines)
