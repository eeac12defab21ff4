"""Tests for building per-epoch network input and training classifier heads on it."""

import json
import shutil
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from labelloom.operators.classes import ClassSlice
from labelloom.operators.loading import LoaderConfig
from labelloom.operators.training import Training
from labelloom.plans import epochs
from labelloom.plans.common_sql import MODEL_CTES
from labelloom.sources.model_store import ModelStore
from labelloom.sources.picture_decoder import decode_pictures
from labelloom.sources.tables import read_table, table_path
from tests.building import make_relu_onnx_model, write_tables
from tests.comparing import (
    assert_near_expectation,
    mean_f2,
    collect_rows,
    run_concurrently,
    fetch_sql_rows,
)

SMALL_EPOCH = LoaderConfig(draws=6000, input_size=8)


@pytest.fixture(scope="module")
def pictures(spark, sample_dir):
    files_df = read_table(spark, sample_dir, "scene_files").filter(
        "file_path like 'train/%.jpg'"
    )
    return {
        row["file_path"][6:-4]: np.frombuffer(row["rgb"], np.uint8).reshape(
            row["height"], row["width"], 3
        )
        for row in collect_rows(decode_pictures(files_df).filter("fault is null"))
    }


@pytest.fixture(scope="module")
def images(sample_dir):
    rows = fetch_sql_rows(
        sample_dir, f"with {MODEL_CTES} select * from images where obj_num <= 10"
    )
    return {row["image_id"]: row for row in rows}


@pytest.fixture(scope="module")
def epoch(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("epoch")
    rows = collect_rows(
        epochs.epoch_network_input(
            spark, sample_dir, str(output_dir), loading=SMALL_EPOCH
        )
    )
    return sorted(rows, key=lambda row: row["draw_no"]), output_dir


def sampling_probabilities(images, weight_column):
    weights = 10_000 / np.clip([image[weight_column] for image in images], 50, 10_000)
    return weights / weights.sum()


def test_epoch_samples_full_batches_of_decodable_images_by_weight(
    spark, epoch, images, pictures
):
    rows, output_dir = epoch
    assert [(row["draw_no"], row["batch_no"]) for row in rows] == [
        (n, n // 96) for n in range(6000 // 96 * 96)
    ]
    for row in rows:
        assert row["target_idx"] == sorted(set(images[row["image_id"]]["label_idx"]))
        assert row["target_count"] == len(row["target_idx"])
    eligible = [
        image
        for key, image in images.items()
        if image["subset"] == "train" and key in pictures
    ]
    (weight_column,) = {row["weight_column"] for row in rows}
    probs = dict(
        zip(
            (image["image_id"] for image in eligible),
            sampling_probabilities(eligible, weight_column),
        )
    )
    for segment in (rows, rows[:960], rows[-960:]):
        for predicate in (
            lambda key: key < "4",
            lambda key: probs[key] < 1 / len(probs),
        ):
            expected = len(segment) * sum(
                prob for key, prob in probs.items() if predicate(key)
            )
            assert_near_expectation(
                sum(predicate(row["image_id"]) for row in segment), expected
            )

    unusable = collect_rows(spark.read.parquet(str(output_dir / "unusable_pictures")))
    assert {row["image_id"] for row in unusable} == images.keys() - pictures.keys()
    assert json.loads((output_dir / "report.json").read_text()) == Counter(
        row["reason"] for row in unusable
    )


def test_epoch_is_independent_of_input_row_order(spark, sample_dir, epoch, tmp_path):
    shutil.copy(table_path(sample_dir, "trainable_classes"), tmp_path)
    for table in ("human_labels", "scene_files"):
        rows = pq.read_table(table_path(sample_dir, table))
        shuffled = rows.take(np.random.default_rng(0).permutation(rows.num_rows))
        pq.write_table(shuffled, table_path(str(tmp_path), table), row_group_size=500)
    assert (
        collect_rows(
            epochs.epoch_network_input(
                spark, str(tmp_path), loading=SMALL_EPOCH
            ).orderBy("draw_no")
        )
        == epoch[0]
    )


def test_missing_files_do_not_change_remaining_samples_or_augmentations(
    spark, sample_dir, epoch, tmp_path
):
    for table in ("trainable_classes", "human_labels"):
        shutil.copy(table_path(sample_dir, table), tmp_path)
    files = pq.read_table(table_path(sample_dir, "scene_files"))
    keep_mask = [not path.endswith("0.jpg") for path in files["file_path"].to_pylist()]
    pq.write_table(files.filter(keep_mask), table_path(str(tmp_path), "scene_files"))
    rerun = collect_rows(
        epochs.epoch_network_input(spark, str(tmp_path), loading=SMALL_EPOCH).orderBy(
            "draw_no"
        )
    )
    before, after = (
        [(row["image_id"], row["crop"], row["jitter"]) for row in rows]
        for rows in (epoch[0], rerun)
    )
    remaining = [sample for sample in before if not sample[0].endswith("0")]
    assert (
        len(remaining) < len(before) == len(after)
        and after[: len(remaining)] == remaining
    )


def test_epoch_batches_match_network_input_samples(spark, sample_dir, epoch):
    rows, output_dir = epoch
    options = {
        "class_slice": ClassSlice("trainable", 0, 20),
        "loading": LoaderConfig(draws=70, batch_size=32, input_size=8),
    }
    batches = sorted(
        epochs.epoch_batches(spark, sample_dir, str(output_dir), **options).collect()
    )
    assert [batch.batch_no for batch in batches] == [0, 1]
    for batch, samples in zip(batches, (rows[:32], rows[32:64])):
        assert batch.image_ids == [row["image_id"] for row in samples]
        tile_means = (
            np.frombuffer(batch.pixels, "<f4")
            .reshape(32, 3, 4, 2, 4, 2)
            .mean(axis=(3, 5))
            .reshape(32, -1)
        )
        np.testing.assert_allclose(
            tile_means, [row["tile_means"] for row in samples], atol=1e-5
        )
        targets = np.array([np.isin(range(20), row["target_idx"]) for row in samples])
        assert np.array_equal(
            np.frombuffer(batch.targets, "<f4").reshape(32, 20), targets
        )
        assert np.array_equal(np.frombuffer(batch.counts, "<f4"), targets.sum(axis=1))


def test_train_from_pictures_beats_frequency_baseline_and_resumes(
    spark, sample_dir, images, pictures, tmp_path
):
    def train(num_epochs):
        options = {
            "training": Training(steps=5, epochs=num_epochs),
            "loading": LoaderConfig(draws=4800),
        }
        return epochs.train_from_pictures(
            spark, sample_dir, str(tmp_path), **options
        ).collect()

    train(1)
    rows = train(2)
    val_ids = {
        key
        for key, image in images.items()
        if image["subset"] == "val" and key in pictures
    }
    assert (
        spark.read.parquet(f"{tmp_path}/features/*/*").count()
        == len(val_ids) + 2 * 4800
    )
    expected_labels = {
        key: sorted({i for i in images[key]["label_idx"] if i < 100}) for key in val_ids
    }
    assert {row.image_id: row.true_idx for row in rows} == expected_labels
    assert np.sum([row.scores for row in rows], axis=1) == pytest.approx(1)

    cases = [(row.true_idx, np.array(row.scores)) for row in rows]
    curve = [
        mean_f2(
            (labels, np.flatnonzero(scores > pct / 100)) for labels, scores in cases
        )
        for pct in range(1, 100)
    ]
    ((threshold, f2),) = {(row.threshold, row.f2) for row in rows}
    assert threshold == next(
        pct / 100 for pct, score in enumerate(curve, 1) if score >= max(curve) - 1e-12
    )
    assert (
        f2 == pytest.approx(max(curve))
        and f2 >= mean_f2((labels, range(3)) for labels, _ in cases) + 0.15
    )
    history = ModelStore(spark, tmp_path / "body_a_head/trainable_0_100").history()
    assert [entry.progress for entry in history] == [(0, 0, 0), (5, 0, 5), (10, 1, 5)]
    assert {entry.trainer for entry in history} == {"multi_label"} and f2 == max(
        entry.score for entry in history
    )


def test_train_all_classes_reports_validation_metrics_and_predicts_rare_classes(
    spark, sample_dir, tmp_path
):
    config = Training(steps=2, validate_every=2, epochs=2)
    rows = (
        epochs.train_all_classes(spark, sample_dir, str(tmp_path), training=config)
        .orderBy("class_idx")
        .collect()
    )
    ranking = fetch_sql_rows(
        sample_dir,
        f"with {MODEL_CTES} select label_code, class_idx from ranking order by class_idx",
    )
    assert [row[:2] for row in rows] == [tuple(row.values()) for row in ranking]
    assert (
        all(row[5:] == rows[0][5:] for row in rows) and len(rows[0].weight_columns) == 2
    )

    features_sql = "select * from images join usable_features using (image_id) where obj_num <= 3 order by ordinal"
    images = fetch_sql_rows(sample_dir, f"with {MODEL_CTES} {features_sql}")
    train_images, val_images = (
        [image for image in images if image["subset"] == name]
        for name in ("train", "val")
    )
    expected = np.zeros(len(rows))
    for weight_column in rows[0].weight_columns:
        for image, prob in zip(
            train_images, sampling_probabilities(train_images, weight_column)
        ):
            np.add.at(expected, image["label_idx"], 102_400 * prob / image["obj_num"])
    assert sum(row.picks for row in rows) == 2 * 102_400
    for row in rows:
        assert_near_expectation(row.picks, expected[row.class_idx])

    features, counts = (
        np.array([image[name] for image in val_images])
        for name in ("features", "obj_num")
    )
    targets = np.array(
        [
            [image["label_idx"][v % image["obj_num"]] for v in (0, 2)]
            for image in val_images
        ]
    )
    logits = features @ np.array([row.weights for row in rows]).T + [
        row.bias for row in rows
    ]
    ranks = np.take_along_axis(
        np.argsort(np.argsort(-logits, kind="stable")), targets, axis=1
    )
    losses = np.log(np.exp(logits).sum(axis=1)) - np.take_along_axis(
        logits, targets, axis=1
    ).mean(axis=1)
    losses += (
        0.01 * (features @ rows[0].count_weights + rows[0].count_bias - counts) ** 2
    )
    val_loss = np.mean(
        [losses[start : start + 48].mean() for start in range(0, len(losses), 48)]
    )
    assert rows[0][-3:] == pytest.approx(
        ((ranks < 1).mean(), (ranks < 10).mean(), val_loss)
    )
    assert (
        rows[0].top10 >= (targets < 10).mean() + 0.15
        and (ranks[targets > 99] < 10).mean() >= 0.05
    )

    log = collect_rows(
        spark.read.parquet(
            str(tmp_path / "all_classes_head/trainable_0_all/validation_log.parquet")
        )
    )
    assert [(entry["iteration"], entry["epoch"]) for entry in log] == [
        (0, 0),
        (2, 0),
        (4, 1),
    ]
    assert rows[0].top10 == max(entry["score"] for entry in log)
    assert (
        min(
            dict(log[-1]["figures"])[name]
            for name in ("top1", "top10", "val_f2", "tuning_f2")
        )
        > 0.2
    )


def test_train_all_classes_supports_validate_only_and_start_epoch(
    spark, awkward_dir, tmp_path
):
    config = Training(steps=1, epochs=3, weigh_classes=True)
    run = partial(
        epochs.train_all_classes,
        spark,
        awkward_dir,
        str(tmp_path),
        training=config,
        draws=500,
    )
    store = ModelStore(spark, tmp_path / "all_classes_head/trainable_0_all")
    assert {
        (row.picks, len(row.weight_columns))
        for row in run(validate_only=True).collect()
    } == {(0, 0)}
    assert [entry.progress for entry in store.history()] == [(0, 0, 0)]
    run(start_epoch=2)
    assert [entry.progress for entry in store.history()] == [(0, 0, 0), (1, 2, 1)]


def test_jobs_handle_empty_input_and_reject_unknown_backbone_or_activation(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        trainable_classes=[("a",)],
        network_bodies=[("body_a", make_relu_onnx_model())],
    )
    jobs = (
        epochs.epoch_network_input,
        epochs.epoch_batches,
        epochs.train_from_pictures,
        epochs.train_all_classes,
    )
    assert (
        run_concurrently(
            *(lambda job=job: job(spark, data_dir).collect() for job in jobs)
        )
        == [[]] * 4
    )
    for invalid_options in ({"body": "body_x"}, {"activation": "tanh"}):
        with pytest.raises(ValueError, match="unknown"):
            epochs.train_from_pictures(spark, data_dir, **invalid_options)
