"""Run each corpus operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    format_string,
    lit,
    sequence,
    sha2,
    size,
    transform,
)

from recoup.llm import bpe, mixing, pii, quality_rules, ranking, suffix_tree
from recoup.llm.boilerplate import remove_boilerplate
from recoup.llm.embeddings import find_near_duplicate_vectors
from recoup.llm.pii_examples import generate_labelled_examples
from recoup.llm.pii_patterns import KINDS
from recoup.llm.simhash import SimHashConfig, find_near_duplicate_groups
from recoup.llm.substrings import remove_repeated_spans
from recoup.llm.tokenizer_file import Vocabulary, read_vocabulary
from recoup.runtime.scratch import materialize
from recoup.runtime.session import apply_default_settings

SIMHASH_CONFIG = SimHashConfig(shingle_words=4, max_distance=4)
SOURCE_WEIGHTS = mixing.round_robin_weights(5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
GOOD_SCORE_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return apply_default_settings(spark).read.parquet(f"{data_dir}/{table}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return read_vocabulary(os.path.join(directory, TOKENIZER_FILE))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each text and report how much was removed."""
    return remove_repeated_spans(_read_texts(spark, data_dir))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SIMHASH_CONFIG
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII in each document.

    Returns pattern match counts by kind, a hash of those matches, and all spans as kind:start:end.
    """

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    tagger = pii.train_tagger(generate_labelled_examples(spark))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii.find_personal_data(_read_texts(spark, data_dir), tagger).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main counts and rule results; ``base_failed`` flags short or repetitive texts."""
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return quality_rules.evaluate_rules(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a suffix tree trained on 90% of the corpus.

    ``base_score`` uses only the root of the tree.
    """
    docs = _read_texts(spark, data_dir)
    tree = suffix_tree.fit_suffix_tree(docs.where(~_is_held_out(10)))
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("bigint").alias("train_tokens"),
        col("root_score").alias("base_score"),
        "score",
        "perplexity",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    vocabulary = load_word_vocabulary(tokenizer_dir)
    return bpe.round_trip(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by several sources from each text and report how many were removed.

    The first document containing a line keeps it, so one copy of a republished article remains.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, spare_first=True).drop("source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each text with a ranker trained on 80% of the labels.

    ``kept`` is false for the lowest-ranked texts, in the same proportion as negative training labels.
    """
    docs = _read_texts(spark, data_dir)
    labels = (
        read(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .where(~_is_held_out(5))
    )
    ranker = ranking.fit_ranker(docs, ranking.preferences_from_labels(labels))
    scored_df = materialize(ranking.score_quality(docs, ranker).drop("text"))
    negative_fraction = (
        labels.agg(avg((col("quality") == 0).cast("int"))).first()[0] or 0.0
    )
    return ranking.flag_top_ranked(scored_df, negative_fraction).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "kept",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    exploded_df = plan.withColumn("copy", explode(sequence(lit(1), "copies")))
    n_sampled = col("size") * size("draws")
    return exploded_df.select(
        "key.doc_id", "size", "source_size", "target", n_sampled.alias("taken")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int) -> Column:
    """Return true for rows whose id hashes to the holdout fold or is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))
