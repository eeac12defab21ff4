"""Tests that compare threshold tuning with brute-force reference searches."""

import json

import numpy as np
import pytest

from labelloom.operators import evaluation
from labelloom.operators.class_thresholds import tune_class_thresholds
from labelloom.plans.common_sql import MODEL_CTES
from labelloom.plans.evaluation import per_class_thresholds
from labelloom.plans.validation import (
    validate_multi_label,
    validate_with_class_thresholds,
)
from tests.building import frame
from tests.comparing import mean_f2, fetch_sql_rows

CASE_SCHEMA = "scores array<double>, true_idx array<int>"


def tune_classes_sequentially(cases):
    thresholds = [0.15] * len(cases[0][0])
    f2_history = []

    def compute_f2(class_idx, threshold):
        trial_thresholds = [
            *thresholds[:class_idx],
            threshold,
            *thresholds[class_idx + 1 :],
        ]
        return mean_f2(
            (
                true_idx,
                [i for i, score in enumerate(scores) if score > trial_thresholds[i]],
            )
            for scores, true_idx in cases
        )

    for class_idx in range(len(thresholds)):
        best_f2 = compute_f2(class_idx, 0.15)
        for candidate in (thousandths / 1000 for thousandths in range(1, 982, 10)):
            if (f2 := compute_f2(class_idx, candidate)) > best_f2 + 1e-12:
                best_f2, thresholds[class_idx] = f2, candidate
        f2_history.append(best_f2)
    return thresholds, f2_history


def test_sweep_uses_strict_comparison_at_every_whole_percent(spark):
    thresholds = np.arange(0, 101) / 100
    rows = [
        (list(np.nextafter(thresholds, direction)), [0, 7, 29, 57, 100])
        for direction in (0, thresholds, 1)
    ]
    rows += [([0.0], []), ([], [])]
    cases_df = evaluation.to_evaluation_cases(frame(spark, CASE_SCHEMA, rows))
    actual = evaluation.compute_outcomes_by_percent(cases_df, []).collect()
    expected = evaluation.compute_outcomes_at_thresholds(
        cases_df, [], thresholds[1:100].tolist()
    ).collect()
    assert sorted((row[0] / 100, *row[1:]) for row in actual) == sorted(expected)


def test_tune_threshold_breaks_ties_by_lowest_threshold(spark):
    cases_df = evaluation.to_evaluation_cases(
        frame(spark, CASE_SCHEMA, [([0.8, 0.3, 0.29], [0]), ([0.1, 0.1, 0.1], [])])
    )
    assert evaluation.tune_threshold(cases_df) == (0.3, 0.5, 2)
    assert evaluation.tune_threshold(cases_df.filter("size(true_idx) = 0")) == (
        0.01,
        0.0,
        1,
    )
    assert evaluation.tune_threshold(cases_df.limit(0)) == (0.01, 0.0, 0)


def test_class_thresholds_match_sequential_search(spark):
    rng = np.random.default_rng(5)
    scores = rng.choice(
        [0.0, 0.001, 0.011, 0.15, 0.151, 0.981, 1.0, *rng.random(12)], (30, 9)
    )
    rows = [
        (row.tolist(), np.flatnonzero(rng.random(9) < row * 0.5).tolist())
        for row in scores
    ]
    result = tune_class_thresholds(frame(spark, CASE_SCHEMA, rows), 9)
    thresholds, f2_history = tune_classes_sequentially(rows)
    assert result.thresholds.tolist() == thresholds
    assert result.f2_after == pytest.approx(f2_history, abs=1e-12)
    assert (np.diff(result.f2_after) >= 0).all()


def test_class_threshold_job(spark, awkward_dir, empty_dir):
    statement = f"""with {MODEL_CTES}
        select list(sigmoid order by class_idx) as scores, coalesce(list(class_idx) filter (y), []) as true_idx
        from case_cells where model_name = 'slice_lo' group by image_id"""
    thresholds, f2_history = tune_classes_sequentially(
        [tuple(row.values()) for row in fetch_sql_rows(awkward_dir, statement)]
    )
    rows = sorted(per_class_thresholds(spark, awkward_dir).collect())
    assert [row[:3] for row in rows] == [
        (i, f"/c/00{i}", threshold) for i, threshold in enumerate(thresholds)
    ]
    assert [row.f2_after for row in rows] == pytest.approx(f2_history, abs=1e-12)
    assert per_class_thresholds(spark, empty_dir).isEmpty()


def dense_threshold_search(scores, y_true):
    thresholds = np.full(scores.shape[1], 0.15)
    f2_history = []
    candidates = np.append(0.15, np.arange(1, 982, 10) / 1000)
    num_predicted = (scores > 0.15).sum(axis=1)
    tp = ((scores > 0.15) & y_true).sum(axis=1)
    num_true = y_true.sum(axis=1)
    for class_idx, (class_scores, is_positive) in enumerate(zip(scores.T, y_true.T)):
        delta = (class_scores > candidates[:, None]).astype(int) - (class_scores > 0.15)
        f2 = (
            5
            * (tp + delta * is_positive)
            / np.maximum(4 * num_true + num_predicted + delta, 1)
        ).mean(axis=1)
        best_idx = 1 + np.argmax(f2[1:] >= f2[1:].max() - 1e-12)
        best_idx *= f2[best_idx] > f2[0] + 1e-12
        thresholds[class_idx], num_predicted, tp = (
            candidates[best_idx],
            num_predicted + delta[best_idx],
            tp + delta[best_idx] * is_positive,
        )
        f2_history.append(f2[best_idx])
    return thresholds.tolist(), f2_history


@pytest.mark.parametrize(
    ("folder", "activation"), [("sample_dir", "softmax"), ("awkward_dir", "sigmoid")]
)
def test_validation_tunes_every_class_of_the_full_model(
    spark, request, tmp_path, folder, activation
):
    data_dir = request.getfixturevalue(folder)
    (head,) = fetch_sql_rows(
        data_dir, "select * from model_heads where model_name = 'net_full'"
    )
    cases_sql = "select * from images join usable_features using (image_id) where subset = 'val' and obj_num <= 10"
    images = fetch_sql_rows(data_dir, f"with {MODEL_CTES} {cases_sql}")
    exp_logits = np.exp(
        np.array([row["features"] for row in images]) @ np.array(head["weights"]).T
        + head["bias"]
    )
    scores = exp_logits / (
        exp_logits.sum(axis=1, keepdims=True)
        if activation == "softmax"
        else 1 + exp_logits
    )
    thresholds, f2_history = dense_threshold_search(
        scores, np.array([np.isin(head["classes"], row["labels"]) for row in images])
    )

    rows = sorted(
        validate_with_class_thresholds(
            spark, data_dir, str(tmp_path), activation=activation
        ).collect()
    )
    assert [row[:3] for row in rows] == [
        (i, *pair) for i, pair in enumerate(zip(head["classes"], thresholds))
    ]
    assert [row.f2_after for row in rows] == pytest.approx(f2_history, abs=1e-12)
    (losses,) = {row[4:] for row in rows}
    assert losses == pytest.approx(
        validate_multi_label(spark, data_dir, activation=activation).first()[:4]
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert (
        report["sweeps"] < 30 and report["active_postings"][0] == (scores > 0.001).sum()
    )
    assert report["active_postings"][-1] < report["active_postings"][0] / 2


def test_class_threshold_validation_handles_empty_input_and_rejects_invalid_options(
    spark, empty_dir
):
    assert validate_with_class_thresholds(spark, empty_dir).collect() == []
    for invalid_options in ({"model": "net_x"}, {"activation": "tanh"}):
        with pytest.raises(ValueError, match="unknown"):
            validate_with_class_thresholds(spark, empty_dir, **invalid_options)
