"""Check column expressions against hand-computed expected values."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from labelloom.functions import arrays, losses, scores, targets, text, weights


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def floats(*values):
    return F.array(*(F.lit(value) for value in values)).cast("array<float>")


def test_split_codes_splits_on_any_whitespace(evaluate):
    strings = [None, "", " \t", "a", "\ta  B\na "]
    assert evaluate(*(text.split_codes(F.lit(string)) for string in strings)) == [
        [],
        [],
        [],
        ["a"],
        ["a", "B", "a"],
    ]


def test_builds_and_parses_image_path(evaluate):
    path = text.build_image_path("train", F.lit("x.jpg"))
    assert evaluate(path, text.extract_folder(path), text.extract_image_id(path)) == [
        "train/x.jpg.jpg",
        "train",
        "x.jpg",
    ]


def test_all_finite_is_never_null(evaluate):
    vectors = [
        (),
        (0.0, -800.0),
        (1.0, None),
        (None,),
        (math.nan, 1.0),
        (math.inf,),
        (-math.inf, 1.0),
    ]
    assert (
        evaluate(*(arrays.all_finite(floats(*vector)) for vector in vectors))
        == [True, True] + [False] * 5
    )


def test_inverse_frequency_weight_is_clipped_at_both_bounds(evaluate):
    counts = [None, 1, 50, 400, 10_000, 70_000]
    assert evaluate(
        *(weights.inverse_frequency_weight(F.lit(count)) for count in counts)
    ) == [200, 200, 200, 25, 1, 1]


def test_range_weights(evaluate):
    cases = [(4, 4, 100), (100, 4, 100), (1, 1, 90_000), (9, 9, 9)]
    assert evaluate(
        *(weights.sqrt_range_weight(*map(F.lit, args)) for args in cases)
    ) == [4, 0.8, 100, 0]
    minmax = evaluate(*(weights.minmax_weight(*map(F.lit, args)) for args in cases))
    assert minmax == pytest.approx([1.01, 0.01, 1.01, None])


def test_targets(evaluate):
    labels = F.lit([3, 0, 3])
    empty_labels = F.lit([]).cast("array<int>")
    assert evaluate(targets.multi_hot(labels, 5), targets.multi_hot(labels, 0)) == [
        [1, 0, 0, 1, 0],
        [],
    ]
    assert evaluate(
        targets.distinct_ascending(labels), targets.label_at(labels, 4)
    ) == [[0, 3], 0]
    assert evaluate(
        targets.label_at(empty_labels, 2), targets.random_label(empty_labels, 1, "id")
    ) == [None, None]


def test_activations_are_stable_for_extreme_logits(evaluate):
    logits = floats(800.0, -800.0, 800.0, 0.0)
    softmax, sigmoid = evaluate(
        *(
            scores.apply_activation(logits, F.lit(name))
            for name in ("softmax", "sigmoid")
        )
    )
    assert softmax == [0.5, 0, 0.5, 0]
    assert sigmoid == [1, 0, 1, 0.5]


def test_unknown_activation_fails(evaluate):
    with pytest.raises(PySparkException, match="unknown activation: tanh"):
        evaluate(scores.apply_activation(floats(1.0), F.lit("tanh")))


def test_ranking_breaks_ties_by_lowest_class_index(evaluate):
    logits = floats(-0.0, 2.0, 0.0, 2.0)
    assert evaluate(
        scores.top_k_indexes(logits, 3), scores.top_k_indexes(logits, 9)
    ) == [[1, 3, 0], [1, 3, 0, 2]]
    assert evaluate(
        *(scores.rank_of(logits, F.lit(target)) for target in range(4))
    ) == [2, 0, 3, 1]


def test_fbeta_weights_recall_by_beta(evaluate):
    actual = F.lit(list("aab"))
    predicted = F.lit(list("acdee"))
    assert evaluate(
        *(scores.fbeta_of_sets(actual, predicted, beta) for beta in (0.5, 1, 2))
    ) == [5 / 18, 1 / 3, 5 / 12]
    assert evaluate(
        scores.fbeta_of_sets(actual, actual), scores.fbeta(F.lit(0), F.lit(0), F.lit(0))
    ) == [1, 0]


def test_losses_are_finite_and_unclamped(evaluate):
    logits = floats(800.0, -800.0, 0.0)
    bce = evaluate(
        *(
            losses.weighted_bce_term(logits[index], F.lit(index == 1))
            for index in range(3)
        )
    )
    focal = evaluate(
        *(
            losses.sigmoid_focal_term(logits[index], F.lit(index == 1))
            for index in range(3)
        )
    )
    (cross_entropy,) = evaluate(losses.cross_entropy(logits, F.lit(1)))
    assert bce == pytest.approx([800, 21 * 800, math.log(2)])
    assert cross_entropy == 1600
    assert focal == pytest.approx([0.75 * 800, 0.25 * 800, 0.75 * 0.25 * math.log(2)])


def test_focal_loss_with_zero_gamma_equals_cross_entropy(evaluate):
    ce_losses = [0.0, 0.3, 1600.0]
    assert (
        evaluate(
            *(
                losses.softmax_focal_term(F.lit(ce_loss), F.lit(0))
                for ce_loss in ce_losses
            )
        )
        == ce_losses
    )
