"""End-to-end pipeline tests, and edge-case input checks for every operator and stage."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from recoup.llm import bpe, mixing, pii, quality_rules, ranking, suffix_tree
from recoup.llm.boilerplate import remove_boilerplate
from recoup.llm.pii_examples import generate_labelled_examples
from recoup.llm.queries import load_word_vocabulary
from recoup.llm.substrings import remove_repeated_spans
from recoup.runtime.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.stops import losing_executors

INTERNAL_COLUMN_NAMES = (
    """row key cut seen span line lines place site fingerprint component_id group
    text_hash size words block shard EPOCH draws count kept results n_lines n_removed_lines spans
    strength score token_ids decoded part n a.b""".split()
)


def ranked(spark, docs, _):
    preferences = spark.createDataFrame([(3, 8)], "winner int, loser int")
    return ranking.score_quality(docs, ranking.fit_ranker(docs, preferences))


def tagged(spark, docs, _):
    return pii.find_personal_data(
        docs, pii.train_tagger(generate_labelled_examples(spark, 50))
    )


STEPS = {
    **dict(STAGES),
    "substrings": lambda spark, docs, _: remove_repeated_spans(docs),
    "assess": lambda spark, docs, _: quality_rules.evaluate_rules(docs),
    "boilerplate": lambda spark, docs, _: remove_boilerplate(docs),
    "mix": lambda spark, docs, _: mixing.mix(docs, mixing.round_robin_weights(1)),
    "tree": lambda spark, docs, _: suffix_tree.score_texts(
        docs, suffix_tree.fit_suffix_tree(docs)
    ),
    "ranking": ranked,
    "pii": tagged,
}


def collect_row_counts(df):
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("name", STEPS)
def test_step_handles_column_name_collisions_and_empty_input(spark, name):
    step = partial(STEPS[name], spark)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, generate_text(1), None)] * 2,
        (None, generate_text(2)),
    ]
    docs = create_documents_df(spark, rows)
    baseline_df = step(docs, "")
    extra_columns = [lit("mine").alias(column) for column in INTERNAL_COLUMN_NAMES]
    collision_df = materialize(step(docs.select("*", *extra_columns), ""))
    assert collect_row_counts(
        collision_df.select(baseline_df.columns)
    ) == collect_row_counts(baseline_df)
    passthrough_columns = [
        column
        for column in collision_df.columns
        if column.lower() not in baseline_df.columns
    ]
    assert name == "tree" or {"row", "key", "a.b"} <= set(passthrough_columns)
    assert all(
        row[column] == "mine"
        for row in collision_df.collect()
        for column in passthrough_columns
    )
    empty_df = step(create_documents_df(spark, []), "")
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []


def test_each_stage_produces_expected_output(spark):
    footer = "Subscribe to the newsletter."
    article = generate_text("article")
    long_text = generate_text("long", 200)
    rows = [
        (n, f"{generate_text(n)}\n{footer}", f"site{n % 12:02}") for n in range(120)
    ]
    rows += [(200 + n, article, f"site{n:02}") for n in range(12)]
    rows += [(300, long_text, "site00"), (301, f"{long_text} Edited.", "site01")]
    rows += [
        (400, "Too short.", "site00"),
        (401, None, None),
        (402, generate_text(0).upper(), "site00"),
    ]
    docs = create_documents_df(spark, rows)
    outputs = {}
    for name, stage in STAGES:
        assert docs.dtypes == create_documents_df(spark, []).dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs[name] = docs.collect()

    assert {row.doc_id for row in outputs["quality_rules"]} == {
        n for n, *_ in rows if n < 400
    }
    texts = {n: generate_text(n) for n in range(120)} | {
        0: rows[0][1],
        200: article,
        300: long_text,
    }
    assert {row.doc_id: row.text for row in outputs["line_dedup"]} == texts | {
        301: f"{long_text} Edited."
    }
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert sorted(row.doc_id for row in outputs["simhash_near_dedup"]) == sorted(texts)
    source_counts = Counter(row.source for row in outputs["source_mix"])
    assert source_counts["site03"] > 10 > source_counts["site05"] > 0
    encode = bpe.make_batch_encoder(load_word_vocabulary())
    assert len(outputs["bpe"]) == len(outputs["source_mix"])
    for row in outputs["bpe"]:
        assert [row.token_ids] == encode(
            pa.array([texts[row.doc_id]], pa.binary())
        ).to_pylist()


def test_pipeline_output_is_unchanged_by_executor_loss(spark, small_dir):
    with losing_executors(spark, seconds_apart=0.7, times=15):
        counts_with_failures = collect_row_counts(run(spark, small_dir))
    assert counts_with_failures and counts_with_failures == collect_row_counts(
        run(spark, small_dir)
    )
