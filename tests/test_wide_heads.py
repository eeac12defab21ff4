"""Tests for wide heads, whose gradients, optimiser state and checkpoints are partitioned into class blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelloom.numerics import head as heads
from labelloom.numerics.head import MAX_BLOCK_VALUES, Head
from labelloom.numerics.lbfgs import LossEvaluation, LbfgsState, minimise
from labelloom.operators.class_blocks import LocalBackend
from labelloom.operators.reduction import VALUES_PER_CHUNK, sum_over_partitions
from labelloom.operators.training import Training, train
from labelloom.sources.model_store import ModelStore
from tests.building import frame
from tests.comparing import run_concurrently
from tests.watching import measure_shuffle_rows

EXAMPLE_SCHEMA = (
    "features array<float>, target_idx array<int>, target_count int, weight bigint"
)


def examples(count, num_features, num_classes):
    rng = np.random.default_rng(4)
    features = rng.normal(size=(count, num_features)).astype(np.float32)
    return [
        (row, [int(rng.integers(num_classes))], 1 + n % 3, 1 + n % 4)
        for n, row in enumerate(features)
    ]


def fit(
    examples_df, model_dir, shape, activation="softmax", steps=3, class_weights=None
):
    classes = tuple(f"class{n}" for n in range(shape[1]))
    initial_head = Head(
        "head",
        "trainable",
        activation,
        classes,
        np.zeros((shape[0] + 1, shape[1] + 1), np.float32),
    )
    store = ModelStore(examples_df.sparkSession, model_dir)
    config = Training(steps, always_save=True)
    return train(
        initial_head,
        examples_df,
        lambda _: (1.0, 0.5, 0.0),
        store,
        config,
        class_weights,
    ).layer


def test_vector_free_lbfgs_matches_dense_bfgs_steps():
    rng = np.random.default_rng(0)
    factor = rng.normal(size=(12, 12))
    scales = rng.uniform(0.01, 0.02, 12)
    hessian = factor @ factor.T + 10 * np.eye(12)

    def evaluate(point):
        return LossEvaluation(
            point @ hessian @ point / 2,
            hessian @ point,
            lambda _, values: values * scales,
        )

    state = LbfgsState(np.ones(12))
    for _, next_state in zip(
        range(7), minimise(evaluate, state, LocalBackend(None, (12, 1)))
    ):
        curvature_pairs = list(zip(state.memory[::2], state.memory[1::2]))
        inv_hessian = np.diag(scales)
        for s, y in curvature_pairs[-1:]:
            inv_hessian *= s @ y / (y @ inv_hessian @ y)
        for s, y in curvature_pairs:
            projection = np.eye(12) - np.outer(s, y) / (s @ y)
            inv_hessian = projection @ inv_hessian @ projection.T + np.outer(s, s) / (
                s @ y
            )
        assert next_state.point == pytest.approx(
            state.point - inv_hessian @ hessian @ state.point
        )
        state = next_state


def test_vector_sum_shuffles_chunks_instead_of_elements(spark):
    size = 2 * VALUES_PER_CHUNK + 5
    df = spark.range(10, numPartitions=4)
    sums = []

    def compute_sum():
        sums.append(
            sum_over_partitions(
                df, size, lambda batches: np.arange(size) * sum(map(len, batches))
            )
        )

    assert measure_shuffle_rows(spark, compute_sum) == 4 * 3
    assert np.array_equal(sums[0], 10 * np.arange(size))


@pytest.mark.parametrize("activation", ["sigmoid", "softmax"])
def test_sample_weights_are_equivalent_to_repeated_examples(
    spark, tmp_path, activation
):
    weighted_df = frame(spark, EXAMPLE_SCHEMA, examples(40, 4, 3))
    repeated_df = weighted_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "weight"))
    ).drop("weight")
    datasets = {
        "weighted": weighted_df,
        "repeated": repeated_df,
        "once": weighted_df.drop("weight"),
    }
    weighted_layer, repeated_layer, unweighted_layer = run_concurrently(
        *(
            lambda name=name: fit(
                datasets[name], tmp_path / name, (4, 3), activation, 3, [1, 2, 5]
            )
            for name in datasets
        )
    )
    np.testing.assert_allclose(weighted_layer, repeated_layer, rtol=1e-6, atol=1e-7)
    assert not np.allclose(weighted_layer, unweighted_layer, atol=1e-3)


def test_resumed_multi_block_fit_matches_single_block_fit(spark, tmp_path, monkeypatch):
    examples_df = frame(spark, EXAMPLE_SCHEMA, examples(60, 4, 6))
    activations = ("sigmoid", "softmax")
    expected = run_concurrently(
        *(
            lambda name=name: fit(examples_df, tmp_path / name, (4, 6), name)
            for name in activations
        )
    )

    def fit_and_resume(activation):
        fit(examples_df, tmp_path / f"{activation} blocks", (4, 6), activation, steps=2)
        return fit(examples_df, tmp_path / f"{activation} blocks", (4, 6), activation)

    monkeypatch.setattr(heads, "MAX_BLOCK_OUTPUTS", 3)
    actual = run_concurrently(
        *(lambda name=name: fit_and_resume(name) for name in activations)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-7)

    store = ModelStore(spark, tmp_path / "softmax blocks")
    class_rows = store.best_by_class().orderBy("class_idx").collect()
    assert [row[:2] for row in class_rows] == [(f"class{n}", n) for n in range(6)]
    last_checkpoint = store.checkpoints().orderBy("iteration").collect()[-1]
    assert (
        last_checkpoint.weights
        == [row.weights for row in class_rows]
        == actual[1][:-1, :-1].T.tolist()
    )


def test_wide_head_is_checkpointed_and_resumed_with_bounded_row_size(spark, tmp_path):
    rows = examples(8, 2048, 7172)
    shape = (2048, 7172)
    examples_df = frame(spark, EXAMPLE_SCHEMA, rows).coalesce(1)
    assert not fit(examples_df, tmp_path, shape, "sigmoid", steps=0).any()
    layer = fit(examples_df, tmp_path, shape, "sigmoid", steps=1)
    assert [[np.argmax(features @ layer[:-1, :-1])] for features, *_ in rows] == [
        row[1] for row in rows
    ]

    state_df, head_df = (
        spark.read.parquet(str(tmp_path / f"{prefix}-000001"))
        for prefix in ("optimiser", "step")
    )
    max_row_values, total_values = state_df.selectExpr(
        "max(length(values)) div 8", "sum(length(values)) div 8"
    ).first()
    assert max_row_values <= MAX_BLOCK_VALUES and total_values == 3 * layer.size
    assert head_df.selectExpr("max(size(bias))").first()[0] * 2049 <= MAX_BLOCK_VALUES
