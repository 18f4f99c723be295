"""Test the pairwise ranker on held-out labels and on preferences with a known order."""

from __future__ import annotations

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from recoup.llm.queries import quality_scores
from recoup.llm.ranking import (
    fit_ranker,
    flag_top_ranked,
    preferences_from_labels,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.comparing import to_multiset, index_by_key
from tests.support.tables import create_df, read_rows


def test_predicts_held_out_labels(spark, large_dir):
    rows_by_id = {row.doc_id: row for row in quality_scores(spark, large_dir).collect()}
    for row in rows_by_id.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for quality in (0, 1):
        labelled = [
            row for row in read_rows(large_dir, "labels") if row["quality"] == quality
        ]
        held_out = [
            rows_by_id[row["doc_id"]]
            for row in labelled
            if rows_by_id[row["doc_id"]].held_out
        ]
        assert (
            sum(row.predicted == quality for row in held_out)
            >= 0.97 * len(held_out)
            > 50
        )
        assert sum(row.kept == quality for row in held_out) >= 0.9 * len(held_out)


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path):
    flipped_labels = [
        row
        | {
            "quality": row["quality"]
            ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        }
        for row in read_rows(medium_dir, "labels")
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels[::-1]), tmp_path / "labels.parquet"
    )
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(
        quality_scores(spark, medium_dir)
    )


def test_learns_full_ranking_from_adjacent_grade_preferences(spark):
    # Synthetic texts with five levels of corruption.
    graded_rows = [
        (n, generate_text(n).replace(" ", " # ", 15 * (n % 5))) for n in range(200)
    ]
    rng = random.Random(8)
    pairs = [(n, 5 * rng.randrange(30) + n % 5 + 1) for n in range(150) if n % 5 < 4]
    preferences = create_df(
        spark, "winner int, loser int", [*pairs, (None, 1), (1, 999), (7, 7)]
    )
    docs = create_documents_df(spark, graded_rows)
    ranker = fit_ranker(docs.union(docs), preferences)
    strength_by_id = index_by_key(score_quality(docs, ranker), "doc_id", "strength")
    grades = [
        n % 5 for n in sorted(range(150, 200), key=strength_by_id.get, reverse=True)
    ]
    assert grades == sorted(grades)

    scored_df = score_quality(
        create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))), ranker
    )
    edge_case_scores = index_by_key(scored_df, "doc_id", "score")
    assert (
        all(0 <= score <= 1 for score in edge_case_scores.values())
        and edge_case_scores[0] == edge_case_scores[1]
    )


def test_single_class_labels_give_neutral_scores(spark):
    labels = create_df(
        spark, "doc_id bigint, quality int", [(1, 1), (2, None), (None, 0)]
    )
    docs = create_documents_df(spark, [(1, generate_text(1)), (2, None)])
    scored_df = score_quality(docs, fit_ranker(docs, preferences_from_labels(labels)))
    assert set(to_multiset(flag_top_ranked(scored_df, 0.5), "score", "kept")) == {
        (0.5, True)
    }


def test_quantile_threshold_keeps_ties(spark):
    scored_df = create_df(
        spark, "n int, strength double", list(enumerate([1.0, 2.0, 2.0, 2.0, 3.0]))
    )
    assert index_by_key(flag_top_ranked(scored_df, 0.5), "n", "kept") == {
        n: n > 0 for n in range(5)
    }
