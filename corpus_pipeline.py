"""Build a tokenised training mix from raw documents in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. All stages except the last preserve the input
columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from recoup.llm import bpe, mixing
from recoup.llm.boilerplate import remove_boilerplate
from recoup.llm.quality_rules import filter_by_rules
from recoup.llm.queries import (
    SIMHASH_CONFIG,
    SOURCE_WEIGHTS,
    read,
    load_word_vocabulary,
)
from recoup.llm.rows import WORD, unpack_columns
from recoup.llm.simhash import drop_near_duplicates
from recoup.runtime.scratch import materialize
from recoup.runtime.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null, empty and very short texts."""
    return filter_by_rules(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents left blank as a result.

    The first document containing a line keeps it, so one copy of a syndicated article remains.
    """
    stripped_df = remove_boilerplate(_pack_passthrough_columns(docs), spare_first=True)
    is_unchanged = col("n_removed_lines") == 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_columns(
        stripped_df.where(is_unchanged | col("text").rlike(WORD)), **updates
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, based on its source weight, into shuffled shards."""
    return unpack_columns(
        mixing.mix(_pack_passthrough_columns(docs), SOURCE_WEIGHTS), text=col("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and decoded text."""
    encoded_df = bpe.round_trip(docs, load_word_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack the other columns into ``row`` to avoid name clashes."""
    passthrough = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "source", "text", passthrough.alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the tokenised mix")
    given = parser.parse_args()
    run(build_session("corpus-pipeline"), given.data_dir).write.parquet(
        given.output_dir
    )
