"""End-to-end job tests on small tables with hand-calculated expected results."""

import json
from math import log

import numpy as np
import pytest

from labelloom.numerics.head import Head
from labelloom.operators.validation import (
    build_multi_label_report,
    build_single_label_report,
)
from labelloom.plans import evaluation, prediction, validation
from labelloom.plans.prediction import RunMode
from tests.building import NOON, frame, write_tables


def logit(score):
    return log(score / (1 - score))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write input tables for a cat/dog model. Image p is labelled cat, q is labelled dog, and r and s are unlabelled."""
    scores = {
        ("p", 0): [0.5, 0.25],
        ("q", 0): [0.2, 0.75],
        ("r", 0): [0.1, 0.2],
        ("r", 1): [0.34, 0.28],
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        model_heads=[
            (
                "pets",
                "tuning",
                "sigmoid",
                ["cat", "dog"],
                [[0.0], [0.0]],
                [0, 0],
                [0.0],
                0,
                [0.9, 0.9],
            )
        ],
        model_outputs=[
            (image, "pets", n, list(map(logit, probs)), 3.0, NOON)
            for (image, n), probs in scores.items()
        ],
        tuning_labels=[("p", "cat"), ("q", "dog")],
        sample_submission=[
            ("r", 1, None),
            ("s", 2, None),
            ("q", 5, None),
            ("p", 9, None),
        ],
    )


def test_losses_match_hand_calculated_values(spark, data_dir):
    def collect_metrics(job):
        return job(spark, data_dir).collect()

    bce = -(21 * log(0.5) + log(0.75) + log(0.8) + 21 * log(0.75)) / 4
    assert collect_metrics(validation.weighted_bce_loss) == [
        pytest.approx(("pets", 2, bce, 200 * bce, 4, bce + 0.04))
    ]
    # The odds are 1 : 1/3 for p and 1/4 : 3 for q, so the true-class softmax probabilities are 3/4 and 12/13.
    ce = -(log(3 / 4) + log(12 / 13)) / 2
    assert collect_metrics(validation.cross_entropy_loss) == [
        pytest.approx(("pets", 2, ce, ce, 4, ce + 0.04))
    ]
    focal_loss_sum = -(log(3 / 4) / 4**2 + log(12 / 13) / 13**2)
    loss_by_gamma = {
        row.gamma: row.loss_sum
        for row in collect_metrics(validation.focal_loss_softmax)
    }
    assert loss_by_gamma == pytest.approx({0: 2 * ce, 2: focal_loss_sum})
    pos = log(0.5) / 2**2 + log(0.75) / 4**2
    neg = log(0.75) / 4**2 + log(0.8) / 5**2
    assert collect_metrics(validation.focal_loss_sigmoid) == [
        pytest.approx(("pets", 2, -(0.25 * pos + 0.75 * neg) / 4))
    ]


def test_class_thresholds_are_tuned_stored_and_applied(spark, data_dir, tmp_path):
    def run(**mode):
        return prediction.class_threshold_submission(
            spark, data_dir, str(tmp_path), model="pets", mode=RunMode(**mode)
        )

    # Each class threshold is tuned to just above the score of its negative example.
    assert run(tune_only=True).collect() == [(0, "cat", 0.201), (1, "dog", 0.251)]
    # The mean scores for r are 0.22 (cat) and 0.24 (dog); only the lower score exceeds its class threshold.
    expected = [
        ("r", 1, "cat", 1.0),
        ("s", 2, "", 1.0),
        ("q", 3, "dog", 1.0),
        ("p", 4, "cat", 1.0),
    ]
    assert (
        run(check=True).collect() == expected
        and not (tmp_path / "submission.csv").exists()
    )
    assert (
        run().orderBy("line_no").collect()
        == run().orderBy("line_no").collect()
        == expected
    )
    assert (
        tmp_path / "submission.csv"
    ).read_text() == "image_id,labels\nr,cat\ns,\nq,dog\np,cat\n"


def test_empty_input_writes_header_only_submission(spark, empty_dir, tmp_path):
    assert (
        prediction.class_threshold_submission(spark, empty_dir, str(tmp_path)).collect()
        == []
    )
    assert (tmp_path / "submission.csv").read_text() == "image_id,labels\n"
    assert {
        row.threshold
        for row in spark.read.parquet(str(tmp_path / "class_thresholds")).collect()
    } == {0.15}


def test_prediction_respects_activation_and_run_mode(spark, data_dir, tmp_path):
    def run(**options):
        return prediction.predict_submission_from_tuning(
            spark, data_dir, str(tmp_path), model="pets", **options
        )

    # The highest negative-class score is 1/4 under both activations. The softmax of r is about 0.44 : 0.56.
    (tuned,) = run(mode=RunMode(tune_only=True)).collect()
    assert tuned.threshold in (0.25, 0.26) and tuned[1:] == (1.0, 2)
    assert (
        json.loads((tmp_path / "report.json").read_text())["threshold"]
        == tuned.threshold
    )
    assert not (tmp_path / "scores").exists()
    for activation, expected_r_labels in ("softmax", "cat dog"), ("sigmoid", ""):
        preview_rows = run(activation=activation, mode=RunMode(check=True)).collect()
        assert [row.labels for row in preview_rows] == [
            expected_r_labels,
            "",
            "dog",
            "cat",
        ]
    assert not (tmp_path / "submission").exists()


def test_submission_f2_with_partial_label_overlap(spark, tmp_path):
    tables = {
        "tuning_labels": [("p", "a b c d e")],
        "submissions": [("sub", 0, "p", "b c d e f g h i j k l")],
    }
    assert evaluation.submission_f2(
        spark, write_tables(tmp_path, **tables)
    ).first().f2 == pytest.approx(20 / 31)


def test_checkpoint_decisions(spark, tmp_path):
    scores = {0: 0.5, 10: 0.5, 20: float("nan"), 30: 0.7, 40: 0.6}
    rows = [
        (run, step, "multi_label", run == 2, score, 1.0, NOON)
        for run in (1, 2)
        for step, score in scores.items()
    ]
    assert sorted(
        validation.checkpoint_decisions(
            spark, write_tables(tmp_path, validation_log=rows)
        ).collect()
    ) == [
        (1, 10, 0.5, False, 0.5),
        (1, 30, 0.7, True, 0.7),
        (1, 40, 0.6, False, 0.7),
        (2, 10, 0.5, True, 0.5),
        (2, 30, 0.7, True, 0.7),
        (2, 40, 0.6, True, 0.6),
    ]


def test_validation_reports_apply_class_weights(spark):
    # For every image, the logits are 0 and ln 3 and the count output is 2.
    head = Head(
        "pets",
        "tuning",
        "sigmoid",
        ("cat", "dog"),
        np.array([[0, 0, 0], [0, log(3), 2]]),
    )
    rows = [("p", 3, [0.0], [0]), ("q", 1, [0.0], [1]), ("r", 2, [0.0], [1])]
    images_df = frame(
        spark,
        "image_id string, row_no long, features array<float>, label_idx array<int>",
        rows,
    )

    cat_loss = (5 * 21 * log(2) + log(4)) / 2
    dog_loss = (5 * log(2) + 21 * log(4 / 3)) / 2
    report = build_multi_label_report(
        images_df, head, 2, 20, class_weights=[5, 1], order="row_no"
    ).first()
    assert report == pytest.approx(
        (
            3,
            (dog_loss + cat_loss + 0.02) / 1.5,
            (dog_loss + cat_loss) / 2,
            1,
            0.01,
            5 / 6,
        )
    )

    cross_entropy = (5 * log(4) + 2 * log(4 / 3)) / 7
    report = build_single_label_report(images_df, head, 3, class_weights=[5, 1]).first()
    assert report == pytest.approx(
        (3, 2 / 3, 1, cross_entropy + 0.01, cross_entropy, 1)
    )
