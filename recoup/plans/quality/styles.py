"""Detect mistyped, renamed or ambiguous style codes that break export-to-import matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from recoup.functions.goods import normalize_style_code
from recoup.functions.text import normalize_code, is_blank
from recoup.operators.graph import connected_components
from recoup.operators.joins import enrich
from recoup.operators.near_match import match_within_one_edit
from recoup.plans.drawback.tariffs import normalize_style_codes
from recoup.runtime.scratch import materialize


def find_near_matches(stocked_styles: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Return the import styles within one edit of each stocked style that has no exact match."""
    has_style_code = col("stylecode") != ""
    imported_df = (
        normalize_style_codes(import_lines)
        .where(has_style_code)
        .select("stylecode")
        .distinct()
    )
    # Materialize first, or Spark would join before deduplicating and skew on common styles.
    stocked_df = materialize(stocked_styles.where(has_style_code))
    # Avoid a broadcast: style codes compress so well that file size understates their memory use.
    unmatched_df = stocked_df.join(imported_df.hint("merge"), "stylecode", "left_anti")
    return match_within_one_edit(unmatched_df, imported_df.toDF("import_stylecode"))


def find_tariff_conflicts(import_lines: DataFrame) -> DataFrame:
    """Return styles with multiple import tariff codes, which would duplicate substituted claims."""
    valid_lines = normalize_style_codes(import_lines).where(
        (col("stylecode") != "") & isnotnull("hs_code")
    )
    code_stats = valid_lines.groupBy("stylecode", "hs_code").agg(
        count("*").alias("lines"),
        F.min("adv_rate").alias("min_rate"),
        F.max("adv_rate").alias("max_rate"),
    )
    style_stats = code_stats.groupBy("stylecode").agg(
        sort_array(collect_list("hs_code")).alias("hs_codes"),
        min_by("hs_code", struct(-col("lines"), "hs_code")).alias("usual_hs_code"),
        F.sum("lines").alias("line_count"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    )
    return style_stats.where(size("hs_codes") > 1)


def find_style_families(po_lines: DataFrame) -> DataFrame:
    """Assign each style to a family: the connected component of styles used for the same goods.

    Each style of a product (or of a PO line with no product code) gets an edge to the minimum
    style code in that group. This yields the same components as linking all pairs.
    """
    is_product_missing = is_blank("productcode")
    goods_key = struct(
        when(~is_product_missing, normalize_code("productcode")).alias("product"),
        when(is_product_missing, col("id")).alias("line"),
    )
    factory_styles = coalesce("factory_pos.stylecode", array().cast("array<string>"))
    raw_style_codes = array_append(factory_styles, col("stylecode"))
    goods_styles = materialize(
        po_lines.withColumn("spelling", explode(raw_style_codes))
        .select(
            goods_key.alias("goods"),
            normalize_style_code("spelling").alias("stylecode"),
        )
        .where(col("stylecode").isNotNull())
        .distinct()
    )
    anchors = goods_styles.groupBy("goods").agg(F.min("stylecode").alias("anchor"))
    components = connected_components(
        enrich(goods_styles, anchors, "goods").select("stylecode", "anchor")
    )
    family_members = materialize(
        goods_styles.select("stylecode")
        .distinct()
        .join(components.withColumnRenamed("node", "stylecode"), "stylecode", "left")
        .withColumn("component", coalesce("component", "stylecode"))
    )
    families = family_members.groupBy("component").agg(
        F.min("stylecode").alias("family"), count("*").alias("family_size")
    )
    return enrich(family_members, families, "component", "inner").drop("component")
