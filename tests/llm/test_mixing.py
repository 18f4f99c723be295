"""Tests for per-source targets, tree-based shard allocation and the resulting data mix."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import inline, spark_partition_id

from recoup.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    round_robin_weights,
    mix,
    plan_mix,
    allocate_shard_draws,
)
from recoup.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, split_words
from tests.support.cluster import get_executed_plan
from tests.support.comparing import to_multiset
from tests.support.tables import read_rows


def test_excess_target_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([10, 90, 900, 0], [5, 2, 1, 5], MixConfig()) == [
        30,
        270,
        700,
        0,
    ]
    assert compute_capped_targets([10, 1000], [1, 0], MixConfig()) == [30, 0]
    assert compute_capped_targets([400, 400], [3, 1], MixConfig(total_share=0.5)) == [
        300,
        100,
    ]
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets([1], [-1], MixConfig())


def test_shard_allocation_gives_exact_disjoint_ranges_with_hypergeometric_variance():
    quotas = np.array([60_000, 0, 7, 29_993])
    n_shards = 900
    offsets, counts = np.stack(
        [allocate_shard_draws(quotas, n_shards, n, 1) for n in range(n_shards)], axis=1
    )
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 100).all()
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * (2 / 3) * (1 / 3), rel=0.15)


def test_mix_meets_targets_and_interleaves_sources_regardless_of_partitioning(
    spark, either_plan
):
    rng = random.Random(10)
    sources = ["hot"] * 12 + ["mid"] * 4 + ["rare", None, None, "unwanted"]
    rows = [(n, "w " * rng.randint(1, 40), rng.choice(sources)) for n in range(2000)]
    weights = {"hot": 2, "mid": 3, "rare": 9, None: 1}
    config = MixConfig(block_words=100, shard_words=8000)
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    targets = compute_capped_targets(
        list(word_counts.values()),
        [weights.get(name, 0) for name in word_counts],
        config,
    )

    docs_df = create_documents_df(spark, rows)
    mixed_rows = (
        mix(docs_df, weights, config).withColumn("task", spark_partition_id()).collect()
    )
    for source, target in zip(word_counts, targets):
        sampled_words = sum(
            len(split_words(row.text)) for row in mixed_rows if row.source == source
        )
        assert abs(sampled_words - target) <= 20
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert {row.epoch for row in mixed_rows} == {0, 1, 2}
    for shard in range(6):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert {row.source for row in shard_rows[:80]} == set(weights)
        assert len({row.task for row in shard_rows}) == 1
    repartitioned_mix_df = mix(docs_df.repartition(7), weights, config)
    assert to_multiset(repartitioned_mix_df) == Counter(row[:-1] for row in mixed_rows)


def test_large_mix_scales_block_and_shard_sizes_and_shuffles_once(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs_df = create_documents_df(
        spark, [(n, "w " * 10, "ab"[n % 3 == 0]) for n in range(3000)]
    )
    weights = {"a": 1, "b": 3}
    config = MixConfig(block_words=5, shard_words=500, max_blocks=1000)
    mixed_df = mix(docs_df, weights, config)
    rows = mixed_df.collect()
    assert Counter(row.source for row in rows) == {"a": 750, "b": 2250}
    # The four started epochs total 50,000 words, so block and shard sizes scale up 10x.
    assert {row.shard for row in rows} == set(range(6))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", get_executed_plan(mixed_df)
    )
    assert [key for key in shuffle_keys if key != "_groupingexpression"] == ["shard"]

    assert to_multiset(
        mix(docs_df, weights, replace(config, broadcast_rows=0))
    ) == to_multiset(mixed_df)
    plan_df = plan_mix(docs_df, weights, config).select("key.doc_id", inline("draws"))
    assert to_multiset(plan_df) == to_multiset(mixed_df, "doc_id", "epoch", "shard")


def test_empty_texts_are_sampled_with_their_block_without_counting_toward_target(spark):
    rows = [(n, "w", "ab"[n % 2]) for n in range(8)] + [
        (n, "", "a") for n in range(8, 500)
    ]
    mixed_df = mix(create_documents_df(spark, rows), {"a": 1, "b": 3})
    assert to_multiset(mixed_df, "source", "text") == {
        ("a", "w"): 2,
        ("b", "w"): 6,
        ("a", ""): 492,
    }


def test_single_source_mix_preserves_edge_case_and_duplicate_rows(spark):
    docs_df = create_documents_df(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (3, "other"), (None, "nameless")],
    )
    assert to_multiset(mix(docs_df, {"web": 1}), *docs_df.columns) == to_multiset(
        docs_df
    )


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "～", "😀", None]
    docs_df = create_documents_df(
        spark, [(n, "w " * 3, source) for n, source in enumerate(sources)]
    )
    targets_df = plan_mix(docs_df, round_robin_weights(5, 2, 1)).select(
        "key.source", "target"
    )
    assert dict(targets_df.collect()) == dict(zip(sources, [5, 2, 1, 5, 2]))


def test_corpus_without_words_returns_no_rows(spark):
    assert (
        mix(
            create_documents_df(spark, [(1, None), (2, " ")]), round_robin_weights(1)
        ).collect()
        == []
    )


def test_source_mix_query_meets_targets_within_tolerance(spark, medium_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(medium_dir, "documents")}
    result_rows = source_mix(spark, medium_dir).collect()
    sampled_words = Counter()
    targets = {}
    for row in result_rows:
        assert row.size == len(split_words(docs_by_id[row.doc_id]["text"]))
        assert row.taken in [n_epochs * row.size for n_epochs in range(4)]
        sampled_words[docs_by_id[row.doc_id]["source"]] += row.taken
        targets[docs_by_id[row.doc_id]["source"]] = row.target
    assert len(result_rows) == len(docs_by_id)
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in result_rows))
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01)
