"""Tests for training: finite-difference gradient checks, quality on held-out images and checkpoint recovery."""

from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from labelloom.numerics.head import Head, apply_layer
from labelloom.operators.regression import fit_least_squares
from labelloom.operators.training import Training, train, make_loss_function
from labelloom.plans import training as jobs
from labelloom.plans.common_sql import MODEL_CTES
from labelloom.plans.validation import checkpoint_decisions, validate_multi_label
from labelloom.sources.model_store import ModelStore
from tests.building import frame
from tests.comparing import mean_f2, run_concurrently, fetch_sql_rows

HEAD_JOBS = (
    jobs.train_multi_label_head,
    jobs.train_single_label_head,
    jobs.train_label_count_head,
    jobs.train_tuning_head,
)
EXAMPLE_SCHEMA = "features array<float>, target_idx array<int>, target_count int"


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return dict(
        zip(
            HEAD_JOBS,
            run_concurrently(
                *(lambda job=job: job(spark, sample_dir).collect() for job in HEAD_JOBS)
            ),
        )
    )


@pytest.fixture(scope="module")
def images(sample_dir):
    return fetch_sql_rows(
        sample_dir,
        f"with {MODEL_CTES} select * from images semi join usable_features using (image_id)",
    )


def held_out(images, max_labels):
    val_rows = [
        row for row in images if row["subset"] == "val" and row["obj_num"] <= max_labels
    ]
    return {row["image_id"]: row["label_idx"] for row in val_rows}


def test_multi_label_head_beats_class_frequency_baseline(trained, images):
    rows = trained[jobs.train_multi_label_head]
    true_labels = {
        image_id: sorted({i for i in labels if i < 100})
        for image_id, labels in held_out(images, 10).items()
    }
    assert {row.image_id: row.true_idx for row in rows} == true_labels
    assert all(
        row.predicted_idx == [i for i in range(100) if row.scores[i] > 0.5]
        for row in rows
    )
    baseline = mean_f2((row.true_idx, range(3)) for row in rows)
    assert mean_f2((row.true_idx, row.predicted_idx) for row in rows) >= baseline + 0.15


def test_single_label_head_beats_class_frequency_baseline(trained, images):
    rows = trained[jobs.train_single_label_head]
    first_labels = {
        image_id: next(i for i in labels if i < 100)
        for image_id, labels in held_out(images, 3).items()
        if min(labels) < 100
    }
    assert {row.image_id: row.true_idx for row in rows} == first_labels
    assert all(len(set(row.top_idx)) == 10 for row in rows)
    assert (
        fmean(row.true_idx == row.top_idx[0] for row in rows)
        >= fmean(row.true_idx == 0 for row in rows) + 0.05
    )
    assert (
        fmean(row.true_idx in row.top_idx for row in rows)
        >= fmean(row.true_idx < 10 for row in rows) + 0.15
    )


def test_count_head_halves_mse_of_mean_baseline(trained, images):
    rows = trained[jobs.train_label_count_head]
    true_counts = {
        image_id: len(set(labels)) for image_id, labels in held_out(images, 10).items()
    }
    assert {row.image_id: row.true_count for row in rows} == true_counts
    mean_count = fmean(
        len(set(row["labels"]))
        for row in images
        if row["subset"] == "train" and row["obj_num"] <= 10
    )
    baseline = fmean((mean_count - row.true_count) ** 2 for row in rows)
    assert (
        fmean((row.predicted_count - row.true_count) ** 2 for row in rows)
        <= baseline / 2
    )


def test_tuning_head_reports_optimal_threshold(trained):
    rows = trained[jobs.train_tuning_head]
    cases = [(row.true_idx, np.array(row.scores)) for row in rows]
    f2_curve = [
        mean_f2(
            (true_idx, np.flatnonzero(scores > pct / 100)) for true_idx, scores in cases
        )
        for pct in range(1, 100)
    ]
    best_pct = next(
        pct for pct, f2 in enumerate(f2_curve, 1) if f2 >= max(f2_curve) - 1e-12
    )
    assert {row.threshold for row in rows} == {best_pct / 100}
    assert max(f2_curve) >= mean_f2((row.true_idx, range(3)) for row in rows) + 0.15


def random_examples(count):
    rng = np.random.default_rng(8)
    features = rng.normal(1, 1, (count, 4)).astype(np.float32)
    targets = (features[:, :3] + rng.normal(size=(count, 3))).argmax(axis=1)
    return [
        (row.tolist(), [int(target)], int(rng.integers(1, 5)))
        for row, target in zip(features, targets)
    ]


def blank_head(activation):
    return Head(
        "head", "trainable", activation, tuple("abc"), np.zeros((5, 4), np.float32)
    )


def make_stub_validator(scores):
    score_iter = iter(scores)
    return lambda head: (1.0, 0.5, next(score_iter))


@pytest.mark.parametrize("activation", ["sigmoid", "softmax"])
def test_loss_matches_formula_and_gradient_matches_finite_differences(
    spark, activation
):
    rows = random_examples(9)
    class_weights = np.array([1.0, 3.0, 0.5])
    features, targets, counts = map(np.array, zip(*rows))
    y = np.eye(3)[targets[:, 0]]

    def compute_reference_loss(params):
        outputs = apply_layer(params.reshape(5, 4), features)
        exp_logits = np.exp(outputs[:, :-1])
        penalty = 0.3 * (params.reshape(5, 4)[:-1, :-1] ** 2).sum() / 2
        if activation == "sigmoid":
            terms = -class_weights * (
                21 * y * np.log(exp_logits / (1 + exp_logits))
                + (1 - y) * np.log(1 / (1 + exp_logits))
            )
            class_loss = terms.mean() + penalty / 3
        else:
            class_loss = (
                np.average(
                    -np.log(exp_logits[y == 1] / exp_logits.sum(axis=1)),
                    weights=y @ class_weights,
                )
                + penalty
            )
        return class_loss + 0.01 * np.mean((outputs[:, -1] - counts) ** 2)

    params = np.random.default_rng(1).normal(size=20)
    examples_df = frame(spark, EXAMPLE_SCHEMA, rows)
    result = make_loss_function(
        examples_df, blank_head(activation), Training(weight_decay=0.3), class_weights
    )(params)
    assert result.loss == pytest.approx(compute_reference_loss(params))
    numerical_gradient = [
        (compute_reference_loss(params + 1e-7 * step) - compute_reference_loss(params))
        / 1e-7
        for step in np.eye(20)
    ]
    assert result.gradient == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize("activation", ["sigmoid", "softmax"])
def test_weights_are_independent_of_partitioning(spark, tmp_path, activation):
    def run_training(num_partitions):
        examples_df = frame(spark, EXAMPLE_SCHEMA, random_examples(200)).repartition(
            num_partitions
        )
        store = ModelStore(spark, tmp_path / str(num_partitions))
        return train(
            blank_head(activation),
            examples_df,
            make_stub_validator([0, 1]),
            store,
            Training(steps=5),
        ).layer

    layer_1, layer_3, layer_16 = run_concurrently(
        *(lambda count=count: run_training(count) for count in (1, 3, 16))
    )
    assert layer_1[:3, :3].argmax(axis=0).tolist() == [0, 1, 2]
    np.testing.assert_allclose(
        [layer_3, layer_16], [layer_1, layer_1], rtol=1e-6, atol=1e-7
    )


def test_resumed_run_matches_uninterrupted_run_and_completed_run_skips_training(
    spark, tmp_path
):
    examples_df = frame(spark, EXAMPLE_SCHEMA, random_examples(40))
    initial_head = blank_head("sigmoid")

    def run_training(run_name, steps, scores, head=initial_head, examples=examples_df):
        store = ModelStore(spark, tmp_path / run_name)
        return train(
            head,
            examples,
            make_stub_validator(scores),
            store,
            Training(steps, validate_every=1),
        ).layer

    uninterrupted_layer = run_training("unbroken", 3, [0.2, 0.1, 0.3, 0.3])
    assert (
        uninterrupted_layer.any() and not run_training("resumed", 1, [0.2, 0.1]).any()
    )
    np.testing.assert_allclose(
        run_training("resumed", 3, [0.3, 0.3]), uninterrupted_layer, rtol=1e-6
    )
    np.testing.assert_allclose(
        run_training("resumed", 3, [], examples=None), uninterrupted_layer, rtol=1e-6
    )

    decisions_df = checkpoint_decisions(spark, str(tmp_path / "resumed")).drop("run_id")
    assert sorted(decisions_df.collect()) == [
        (1, 0.1, False, 0.2),
        (2, 0.3, True, 0.3),
        (3, 0.3, False, 0.3),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "resumed/validation_log.parquet")).count()
        == 4
    )
    with pytest.raises(ValueError, match="other classes"):
        run_training("resumed", 5, [], replace(initial_head, classes=tuple("cba")))


@pytest.mark.parametrize(("class_weights", "favourite"), [(None, 0), ([1, 20], 1)])
def test_class_weights_favour_rare_class_and_always_save_checkpoints_every_step(
    spark, tmp_path, class_weights, favourite
):
    examples_df = frame(
        spark, EXAMPLE_SCHEMA, [([0.0], [int(n % 4 == 0)], 1) for n in range(40)]
    )
    initial_head = Head(
        "head", "trainable", "softmax", ("common", "rare"), np.zeros((2, 3), np.float32)
    )
    config = Training(steps=2, validate_every=1, always_save=True)
    store = ModelStore(spark, tmp_path)
    head = train(
        initial_head,
        examples_df,
        make_stub_validator([0.9, 0.1, 0.0]),
        store,
        config,
        class_weights,
    )
    assert head.layer[-1, favourite] > head.layer[-1, 1 - favourite]
    assert [entry.saved for entry in store.latest().history] == [False, True, True]


def test_least_squares_handles_constant_feature_and_empty_input(spark):
    examples_df = frame(
        spark, EXAMPLE_SCHEMA, [([n, 0], [], 3 * n + 2) for n in range(20)]
    )
    assert fit_least_squares(examples_df, "target_count", 2) == pytest.approx([3, 0, 2])
    assert fit_least_squares(examples_df.limit(0), "target_count", 2).tolist() == [
        0,
        0,
        0,
    ]


def test_warm_start_validates_initial_head_then_improves_score(
    spark, sample_dir, empty_dir, tmp_path
):
    (initial_row,) = jobs.continue_head_training(
        spark, sample_dir, str(tmp_path), validate_only=True
    ).collect()
    (saved_head,) = fetch_sql_rows(
        sample_dir, "select * from model_heads where model_name = 'slice_lo'"
    )
    report = validate_multi_label(
        spark, sample_dir, model="slice_lo", activation="sigmoid"
    ).first()
    assert initial_row[:6] == pytest.approx(
        (0, report.val_loss, report.threshold, report.f2, False, report.f2)
    )
    assert initial_row[6:] == tuple(
        saved_head[name] for name in ("weights", "bias", "count_weights", "count_bias")
    )

    rows = (
        jobs.continue_head_training(spark, sample_dir, str(tmp_path))
        .orderBy("iteration")
        .collect()
    )
    assert [row.iteration for row in rows] == [0, 5, 10, 15] and rows[0] == initial_row
    assert (
        rows[-1].best_score
        == max(row.score for row in rows)
        >= initial_row.score + 0.03
    )
    assert jobs.continue_head_training(spark, empty_dir).collect() == []
