"""Test the suffix tree against a dictionary-based reference implementation and on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, repeat

from recoup.llm.queries import language_model_scores
from recoup.llm.suffix_tree import TreeSettings, fit_suffix_tree, score_texts
from recoup.runtime.scratch import get_shared_folder
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, split_lowercase_words
from tests.support.comparing import index_by_key
from tests.support.tables import read_rows

END, UNKNOWN = "end token", "unknown token"


def tokens_of(text: str | None) -> tuple[str, ...]:
    return (*split_lowercase_words(text), END)


def build_reference_scorer(
    texts: list[str], settings: TreeSettings
) -> Callable[[str], float]:
    """Build a scorer from full distributions, computing KL divergences and states by definition."""
    counts = Counter(
        tokens[start : start + size]
        for tokens in map(tokens_of, texts)
        for size in range(1, settings.max_depth + 2)
        for start in range(len(tokens) - size + 1)
    )
    next_counts = defaultdict(dict)
    for ngram, count in counts.items():
        if count >= settings.min_count or len(ngram) == 1:
            next_counts[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_distribution(context: tuple) -> dict[str, float]:
        if not context:
            smoothed_counts = {
                word: n + settings.root_prior for word, n in next_counts[()].items()
            }
            smoothed_counts[UNKNOWN] = settings.root_prior
            return {
                word: n / sum(smoothed_counts.values())
                for word, n in smoothed_counts.items()
            }
        parent_probs = get_distribution(context[1:])
        denominator = counts[context] + settings.prior
        word_counts = next_counts[context].items()
        probs = {
            word: (n + settings.prior * parent_probs[word]) / denominator
            for word, n in word_counts
        }
        backoff_weight = (1 - sum(probs.values())) / (
            1 - sum(map(parent_probs.get, probs))
        )
        return {
            word: probs.get(word, backoff_weight * prob)
            for word, prob in parent_probs.items()
        }

    states = {()}
    for context in set(next_counts) - {()}:
        probs, parent_probs = get_distribution(context), get_distribution(context[1:])
        assert sum(probs.values()) == pytest.approx(1)
        divergence = sum(
            prob * math.log(prob / parent_probs[word]) for word, prob in probs.items()
        )
        if counts[context] * divergence >= settings.min_gain * len(
            next_counts[context]
        ):
            states.update(context[start:] for start in range(len(context)))
    assert len(states) < len(next_counts) and {len(state) for state in states} == {
        0,
        1,
        2,
        3,
    }

    def score(text: str) -> float:
        tokens, total = tokens_of(text), 0.0
        for pos, word in enumerate(tokens):
            suffixes = (tokens[start:pos] for start in range(max(pos - 3, 0), pos + 1))
            probs = get_distribution(
                next(suffix for suffix in suffixes if suffix in states)
            )
            total += math.log10(probs.get(word, probs[UNKNOWN]))
        return total

    return score


@pytest.mark.parametrize(
    "settings",
    [
        TreeSettings(cached_words=0),
        TreeSettings(cached_words=1000),
        TreeSettings(cached_sequences=20),
        TreeSettings(cached_words=0, cached_sequences=0, filter_cells=1),
    ],
)
def test_matches_brute_force_whether_rare_entries_are_joined_or_cached(spark, settings):
    rng = random.Random(5)
    phrases = ["a", "b", "c", "one b c then", "two b c else", "New York", "new\tideas"]

    def sample_text() -> str:
        rare_words = [f"rare{rng.randrange(150)}"]
        return " ".join(rng.choices(phrases + rare_words, k=rng.randrange(25)))

    train_texts = [sample_text() for _ in range(150)] + EDGE_CASE_TEXTS[:8]
    texts = [sample_text() for _ in range(30)] + EDGE_CASE_TEXTS
    tree = fit_suffix_tree(
        create_documents_df(spark, [(None, text) for text in train_texts]), settings
    )
    actual = index_by_key(
        score_texts(create_documents_df(spark, list(enumerate(texts))), tree),
        "doc_id",
        "score",
    )
    assert actual == pytest.approx(
        dict(enumerate(map(build_reference_scorer(train_texts, settings), texts)))
    )


def test_context_seen_five_times_is_retained_in_large_corpus(spark):
    filler_df = spark.range(60).select(repeat(lit("a "), 100_000).alias("text"))
    phrases_df = create_documents_df(
        spark, [(None, "hocus pocus")] * 5 + [(None, "helter skelter")] * 4
    )
    tree = fit_suffix_tree(filler_df.unionByName(phrases_df.select("text")))
    scored_df = score_texts(
        create_documents_df(spark, [(5, "hocus pocus"), (4, "helter skelter")]), tree
    )
    score_gains = {
        row.doc_id: row.score - row.root_score for row in scored_df.collect()
    }
    assert tree.n_tokens > 6_000_000
    assert score_gains[5] > 9 and score_gains[4] == 0


def test_uncached_ngrams_are_batched_for_shuffle(spark, event_log):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(400)}" for _ in range(1000)) for _ in range(50)]
    docs = create_documents_df(spark, list(enumerate(texts)))
    spark.sparkContext.setJobGroup(
        "suffix tree", "50,000 words, most of whose pairs occur once"
    )
    rows = score_texts(
        docs, fit_suffix_tree(docs, TreeSettings(cached_words=0))
    ).collect()
    event_log.catch_up(spark)
    assert sorted(row[:3] for row in rows) == [(n, 1001, 1001) for n in range(50)]
    assert 0 < sum(map(sum, event_log.shuffled_rows["suffix tree"].values())) < 10_000


def test_ngrams_ending_at_same_token_share_one_lookup(spark, event_log):
    text = " ".join(f"w{n}" for n in range(500))
    settings = TreeSettings(cached_words=0, cached_sequences=0)
    tree = fit_suffix_tree(create_documents_df(spark, [(None, text)] * 5), settings)
    spark.sparkContext.setJobGroup(
        "nested", "200,000 tokens that each end four entries"
    )
    scored_row = score_texts(
        create_documents_df(spark, [(None, " ".join([text] * 400))]), tree
    ).first()
    event_log.catch_up(spark)
    assert scored_row.n_known == 200_001 and scored_row.score > scored_row.root_score
    # Each document stores four bytes per lookup.
    assert 0 < event_log.shuffled_bytes["nested"] < 2 * 4 * scored_row.n_tokens


def test_frequent_ngram_text_is_written_once_per_shuffle(spark, event_log, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words = [f"{n:0200}" for n in range(30)]
    bigrams = [f"{first} {second}" for first in words for second in words]
    spark.sparkContext.setJobGroup("long pairs", "900 frequent pairs of 30 long words")
    fit_suffix_tree(
        create_documents_df(spark, [(None, " ".join(bigrams))] * 5),
        TreeSettings(max_depth=1),
    )
    event_log.catch_up(spark)
    # Each bigram is joined to its suffix, its context and that context's state.
    assert 0 < event_log.shuffled_bytes["long pairs"] < 5 * sum(map(len, bigrams))


def test_training_and_scoring_include_null_empty_and_duplicate_rows(spark):
    rng = random.Random(5)
    phrases = ["a", "b", "c", "one b c then", "two b c else"]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(25))) for _ in range(150)]
    edge_cases = [
        (None, None),
        (1, ""),
        (1, " \n"),
        (2, "alone"),
        (2, "b c"),
        (None, "é\0 🙂 b c "),
    ] * 5
    train_rows = [(None, text) for text in texts] + edge_cases
    settings = TreeSettings(cached_words=0, cached_sequences=0)
    scored_df = score_texts(
        create_documents_df(spark, edge_cases),
        fit_suffix_tree(create_documents_df(spark, train_rows), settings),
    )
    reference_scorer = build_reference_scorer(
        [text for _, text in train_rows], settings
    )
    actual = Counter((row.doc_id, round(row.score, 6)) for row in scored_df.collect())
    assert actual == Counter(
        (doc_id, round(reference_scorer(text), 6)) for doc_id, text in edge_cases
    )


def test_only_model_and_score_files_remain_on_disk(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(shared_dir.glob("*/*.parquet"))
    docs = create_documents_df(spark, [(n, "hocus pocus") for n in range(5)])
    tree = fit_suffix_tree(docs, TreeSettings(max_depth=1))
    expected_uris = tree.entries.inputFiles() + score_texts(docs, tree).inputFiles()
    assert set(shared_dir.glob("*/*.parquet")) - existing_files == {
        Path(urlparse(uri).path) for uri in expected_uris
    }


def test_query_counts_are_exact_and_contexts_improve_held_out_scores(spark, medium_dir):
    tokens_by_id = {
        row["doc_id"]: tokens_of(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        word
        for n, tokens in tokens_by_id.items()
        if n not in held_out_ids
        for word in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    rows = language_model_scores(spark, medium_dir).collect()
    assert len(rows) == len(tokens_by_id) and {row.train_tokens for row in rows} == {
        counts.total()
    }
    for row in rows:
        token_counts = [counts[word] for word in tokens_by_id[row.doc_id]]
        assert row[1:4] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        expected = sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        assert row.base_score == pytest.approx(expected, rel=1e-11)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    result = score_texts(
        create_documents_df(spark, [(1, "a b")] * 2),
        fit_suffix_tree(create_documents_df(spark, [])),
    )
    assert [tuple(row) for row in result.collect()] == [
        pytest.approx((1, 3, 0, 0, 0, 1))
    ] * 2
