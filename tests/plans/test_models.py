"""Test models against simple baselines on held-out data, and fitted curves against brute-force search."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pytest import approx

from recoup import jobs
from recoup.operators.text_model import WordModel
from recoup.plans.disputes.queries import acceptance_target_tuning
from recoup.plans.disputes.targets import Economics
from recoup.plans.fraud import queries as fraud
from recoup.plans.orders.queries import fraud_scores
from recoup.plans.quality import tariff_codes
from recoup.plans.quality.queries import tariff_code_suggestion
from tests.support.comparing import index_by_key
from tests.support.tables import create_df, read_rows


def compute_roc_auc(scores: list[float], labels: list[int]) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    scores, is_positive = np.array(scores), np.array(labels) == 1
    negative_scores = np.sort(scores[~is_positive])
    rank_bounds = [
        np.searchsorted(negative_scores, scores[is_positive], side)
        for side in ("left", "right")
    ]
    return np.mean(rank_bounds) / len(negative_scores)


def train_naive_bayes(examples: list[tuple[str, str]]):
    """Fit naive Bayes on each text's distinct words with add-one smoothing and return a predict function."""

    def tokenize(text: str) -> set[str]:
        return set(re.findall(r"[^\W_]+", text))

    label_counts = Counter(label for _, label in examples)
    word_counts = defaultdict(Counter)
    for text, label in examples:
        word_counts[label].update(tokenize(text))
    vocabulary = set().union(*word_counts.values())
    denominators = {
        label: word_counts[label].total() + len(vocabulary) for label in label_counts
    }

    def log_score(label: str, text: str) -> float:
        likelihoods = [
            (word_counts[label][word] + 1) / denominators[label]
            for word in tokenize(text) & vocabulary
        ]
        return sum(map(math.log, [label_counts[label], *likelihoods]))

    return lambda text: max(label_counts, key=lambda label: log_score(label, text))


def test_risk_model_is_calibrated_and_matches_fraud_score_auc(
    spark, warehouse, large_dir
):
    orders = fraud.chargeback_risk_model(
        spark, large_dir, warehouse=warehouse.path
    ).collect()
    train, test = (
        [row for row in orders if row.split == split] for split in ("train", "test")
    )
    dispute_rate = mean(row.label for row in train)
    assert mean(row.probability for row in train) == approx(dispute_rate, rel=0.02)
    scores = index_by_key(fraud_scores(spark, large_dir), "transactionid", "pfraud")
    labels = [row.label for row in test]
    baseline_auc = compute_roc_auc(
        [scores.get(row.transactionid) or 0 for row in test], labels
    )
    assert (
        compute_roc_auc([row.probability for row in test], labels)
        >= baseline_auc - 0.02
    )

    rescored_df = jobs.score_orders(spark, large_dir, warehouse.path)
    probabilities = index_by_key(rescored_df, "transactionid", "probability")
    assert all(probabilities[row.transactionid] == row.probability for row in orders)


def test_held_out_disputes_do_not_leak_into_risk_model(spark, data_folder):
    order_dates = {
        order_id: "2023-09-30" if order_id < 30 else "2023-10-01"
        for order_id in range(40)
    }
    tables = {
        "order_headers": [
            {"transactionid": n, "invoicenum": f"I{n}", "amount": 3**n % 500}
            for n in order_dates
        ],
        "order_reviews": [
            {
                "transactionid": n,
                "cancelcategory": "Shipped",
                "orderdate": order_dates[n],
            }
            for n in order_dates
        ],
    }

    def fit_and_score(*disputed_ids: int) -> dict[int, float]:
        notices = [{"id": n, "invoice": f"i{n}"} for n in disputed_ids]
        orders_df = fraud.chargeback_risk_model(
            spark, data_folder(**tables, chargebacks=notices)
        )
        scored = index_by_key(orders_df, "transactionid", "label", "probability")
        assert {order_id for order_id, (label, _) in scored.items() if label} == set(
            disputed_ids
        )
        return {order_id: probability for order_id, (_, probability) in scored.items()}

    assert fit_and_score(3, 7, 8) == approx(
        fit_and_score(3, 7, 8, 30, 31, 39), abs=1e-12
    )


def test_reason_model_accuracy_matches_majority_label_baseline(spark, large_dir):
    chargebacks = read_rows(large_dir, "chargebacks")
    texts = {row["id"]: (row["reason"] or "").lower() for row in chargebacks}
    notices = fraud.reason_family_from_text(spark, large_dir).collect()
    assert sorted(row.id for row in notices) == sorted(texts)
    assert len({(texts[row.id], row.predicted) for row in notices}) == len(
        set(texts.values())
    )
    net_votes = Counter()
    for row in filter(lambda row: row.split == "train", notices):
        net_votes[texts[row.id]] += 1 if row.label else -1
    test = [row for row in notices if row.split == "test"]
    baseline_accuracy = mean(
        (net_votes.get(texts[row.id], net_votes.total()) > 0) == row.label
        for row in test
    )
    assert mean(row.predicted == row.label for row in test) >= baseline_accuracy - 0.03


def test_saved_reason_model_classifies_new_text_using_training_vocabulary(
    spark, warehouse, data_folder
):
    train_date = datetime(2023, 9, 30)
    test_date = datetime(2023, 10, 1)
    cases = [("Card stolen", "R_F01", train_date), ("parcel late", "R_C01", None)]
    cases += [
        ("card stolen", "R_C01", test_date),
        ("parcel late", "r_f01", train_date),
    ] * 5
    data_dir = data_folder(
        chargebacks=[
            {"id": notice_id, "reason": reason, "reasoncode": code, "receivedate": day}
            for notice_id, (reason, code, day) in enumerate(cases)
        ],
        lookups=[{"kind": "reason", "code": code} for code in ("R_F01", "R_C01")],
    )
    fraud.reason_family_from_text(spark, data_dir, warehouse=warehouse.path)
    expected = {"CARD STOLEN": 1, "my wallet was stolen": 1, "very late": 0}
    inference_dir = data_folder(
        chargebacks=[{"id": n, "reason": text} for n, text in enumerate(expected)]
    )
    classified_df = jobs.classify_notices(spark, inference_dir, warehouse.path)
    assert index_by_key(classified_df, "reason", "predicted") == expected


def test_tariff_model_accuracy_matches_naive_bayes_baseline(spark, large_dir):
    line_counts, train, test = Counter(), [], []
    for line in read_rows(large_dir, "import_lines"):
        if text := (line["description"] or "").lower().strip(" "):
            line_counts[text] += 1
            if line["hs_code"] is not None and line["import_date"]:
                is_held_out = line["import_date"] >= tariff_codes.FIRST_TEST_DAY
                (test if is_held_out else train).append((text, line["hs_code"]))
    suggestions_df = tariff_code_suggestion(spark, large_dir)
    assert index_by_key(suggestions_df, "description", "line_count") == line_counts
    suggested_codes = index_by_key(suggestions_df, "description", "suggested_hs_code")
    assert set(suggested_codes.values()) <= {code for _, code in train}
    predict_baseline = train_naive_bayes(train)
    baseline_accuracy = mean(predict_baseline(text) == code for text, code in test)
    assert (
        mean(suggested_codes[text] == code for text, code in test)
        >= baseline_accuracy - 0.01
    )


def test_tariff_model_does_not_truncate_labels_or_vocabulary(spark, data_folder):
    codes = {f"word{number}": f"code{number}" for number in range(20_000)}
    lines = [
        {"description": text, "hs_code": code, "import_date": "2023-01-01"}
        for text, code in codes.items()
    ]
    suggestions_df = tariff_code_suggestion(spark, data_folder(import_lines=lines))
    assert index_by_key(suggestions_df, "description", "suggested_hs_code") == codes


def test_prediction_considers_labels_with_no_word_overlap(spark, warehouse):
    examples = [("a", "common", 41), ("b c d e f g h", "wordy", 43), ("i", "brief", 11)]
    examples += [(word, word, 1) for word in "jklmnop"]
    texts = [
        " ".join(words)
        for size in range(1, 6)
        for words in combinations("abjklmnz", size)
    ]
    train_df = create_df(spark, "text string, label string, cases bigint", examples)
    model = WordModel.fit(train_df, warehouse, "model")
    predictions_df = model.predict(create_df(spark, "text string", list(zip(texts))))
    actual = index_by_key(predictions_df, "text", "predicted")
    predict_baseline = train_naive_bayes(
        [(text, label) for text, label, count in examples for _ in range(count)]
    )
    assert actual == {text: predict_baseline(text) for text in texts}
    assert (actual["z"], actual["j"]) == ("wordy", "common")


def test_saved_tariff_model_predicts_only_training_codes(spark, warehouse, data_folder):
    lines = [("knit top", "TOP", "2023-06-30"), ("silk dress", "DRESS", "2023-06-30")]
    lines += [
        ("knit top", "HELD OUT", "2023-07-01"),
        ("silk dress", "UNDATED", None),
    ] * 5
    rows = [
        dict(zip(("description", "hs_code", "import_date"), line)) for line in lines
    ]
    tariff_code_suggestion(
        spark, data_folder(import_lines=rows), warehouse=warehouse.path
    )
    expected = {"wool top": "TOP", f"{'filler ' * 2000}dress": "DRESS"}
    inference_dir = data_folder(
        import_lines=[{"description": text} for text in expected]
    )
    suggestions_df = jobs.suggest_tariffs(spark, inference_dir, warehouse.path)
    assert index_by_key(suggestions_df, "description", "suggested_hs_code") == expected


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_isotonic_calibration_matches_least_squares_fit(
    spark, request, either_plan, tables
):
    data_dir = request.getfixturevalue(tables)
    points = sorted(fraud.score_isotonic_calibration(spark, data_dir).collect())
    cum_orders, cum_frauds = np.cumsum(
        [(0, 0), *[point[1:3] for point in points]], axis=0
    ).T
    for i, point in enumerate(points, 1):
        # Fraud rate of every score interval containing this point, indexed by start and end.
        rates = (cum_frauds[i:] - cum_frauds[:i, None]) / (
            cum_orders[i:] - cum_orders[:i, None]
        )
        assert point.calibrated == approx(rates.min(axis=1).max(), abs=1e-12)


def test_tuned_targets_step_towards_maximum_profit(spark, large_dir):
    economics = Economics()
    rows = acceptance_target_tuning(spark, large_dir).collect()
    assert len(rows) == len({(row.segment, row.pfraudrange) for row in rows}) > 1
    for row in rows:
        acceptance_grid = np.linspace(0, row.ceiling, 100_001)
        losses = (
            row.loss_rate
            * row.acceptance
            * (acceptance_grid / row.acceptance) ** row.steepness
        )
        optimal_rate = acceptance_grid[
            np.argmax(economics.margin * acceptance_grid - losses)
        ]
        assert row.best_acceptance == approx(optimal_rate, abs=1e-4)
        initial_rate = (
            row.acceptance if row.current_target is None else float(row.current_target)
        )
        step = np.clip(
            optimal_rate - initial_rate, -economics.max_step, economics.max_step
        )
        assert float(row.new_target) == approx(initial_rate + step, abs=1e-4)
        assert row.expected_gain >= -0.01


def test_target_decreases_with_losses_and_increases_without(spark, data_folder):
    decisions = ["Shipped"] * 8 + ["Cancelled Fraud"] * 2
    order = {"orderdate": "2023-01-01", "site": "R", "country": "US", "amount": 1000}
    dispute = {"amount": 1000, "currency": "USD", "receivedate": "2023-02-01"}
    data_dir = data_folder(
        order_reviews=[
            {
                **order,
                "pfraudrange": band,
                "invoice": f"{band}-{n}",
                "cancelcategory": decision,
            }
            for band in (1, 9)
            for n, decision in enumerate(decisions)
        ],
        chargebacks=[{**dispute, "id": n, "invoice": f"9-{n}"} for n in range(4)],
        lookups=[
            {"kind": "target", "code": "CB", "pfraudrange": band, "r_dom_target": 0.8}
            for band in (1, 9)
        ],
    )
    tuned_df = acceptance_target_tuning(
        spark, data_dir, economics=Economics(suspect_loss_share=0.1)
    )
    targets = index_by_key(
        tuned_df.selectExpr("*", "double(new_target) AS new"), "pfraudrange", "new"
    )
    assert targets == {1: 0.85, 9: 0.75}
