"""Tests for removing boilerplate lines that appear on a minimum number of distinct sites."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    sequence,
)

from corpus_pipeline import strip_shared_lines
from recoup.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from recoup.llm.queries import line_dedup
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support.cluster import get_executed_plan
from tests.support.comparing import to_multiset, index_by_key


def test_matches_brute_force_without_python_udfs(spark, either_plan):
    rng = random.Random(7)

    def generate_line() -> str:
        content = rng.choice(["", " ", "Home", f"line {rng.randrange(40)}"])
        return content + rng.choice(" \r")

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(9))) for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "\n".join(f"Home\nown {n}" for n in range(30_000))]
    rows = [
        (n, text, rng.choice([None, "", *"aaabcde"])) for n, text in enumerate(texts)
    ]
    rows += [rows[5], (5, "Home\nmine", "a"), (None, "yours\nHome", None)]
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip()] |= {site} - {None}
    boilerplate_lines = {
        line for line, sites in sites_by_line.items() if line and len(sites) >= 4
    }

    def clean_text(text: str | None) -> tuple[str | None, int]:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if line.strip() not in boilerplate_lines
        ]
        return text and "\n".join(retained_lines), len(lines) - len(retained_lines)

    result_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=4)
    expected = Counter((doc_id, *clean_text(text)) for doc_id, text, _ in rows)
    assert 5 < len(boilerplate_lines) < 55
    assert to_multiset(result_df, "doc_id", "text", "n_removed_lines") == expected
    assert not re.search("Python|Pandas", get_executed_plan(result_df))


def test_exact_counts_correct_hll_estimation_errors(spark):
    lines_df = spark.range(500, 1500, 7).select(
        col("id").alias("line"),
        col("id").alias("doc_id"),
        explode(sequence(col("id") * 2000 + 1, col("id") * 2001)).alias("site"),
    )
    estimates_df = lines_df.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", 8))
    )
    assert any(
        (line >= 1004) != (estimate >= 1004)
        for line, estimate in estimates_df.collect()
    )
    result_df = find_boilerplate_lines(lines_df, min_sites=1004, sketch_bits=8)
    assert sorted(row.line for row in result_df.collect()) == list(range(1004, 1500, 7))


def test_spare_first_keeps_shared_line_in_first_document(spark):
    docs_df = create_documents_df(
        spark, [(2, "News", "a"), (1, "News", "b"), (None, "News", "c")]
    )
    result_df = remove_boilerplate(docs_df, min_sites=3, spare_first=True)
    assert index_by_key(result_df, "doc_id", "text") == {1: "News", 2: "", None: ""}


def test_deduplicates_footers_and_articles_shared_by_three_sources(spark, tmp_path):
    # The pages and footers are synthetic test data.
    rows = [
        (n, f"Story {n}\nRun by Example Media", site) for n, site in enumerate("abc")
    ]
    rows += [
        (n, f"Story {n}\nOn two sites only", site) for n, site in enumerate("aab", 3)
    ]
    rows += [(n, "A reprinted article", site) for n, site in enumerate("def", 6)]
    docs_df = create_documents_df(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = {n: text for n, text, _ in rows[:7]} | {1: "Story 1", 2: "Story 2"}
    assert index_by_key(
        line_dedup(spark, str(tmp_path)), "doc_id", "text"
    ) == expected | {7: "", 8: ""}
    assert (
        index_by_key(strip_shared_lines(spark, docs_df, ""), "doc_id", "text")
        == expected
    )
