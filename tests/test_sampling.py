"""Tests for sampling jobs: exact checks for deterministic output and statistical checks for random output."""

import math
from collections import Counter, defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labelloom.operators.classes import ClassSlice
from labelloom.operators.sampling import (
    WEIGHT_COLUMNS,
    choose_weight_column,
    sample_weighted,
)
from labelloom.plans import datasets, resampling
from labelloom.plans.common_sql import LABEL_CTES
from labelloom.plans.validation import validate_multi_label
from tests.building import frame
from tests.comparing import (
    assert_near_expectation,
    collect_rows,
    run_concurrently,
    fetch_sql_rows,
)

WEIGHTS = {
    "light": 0.25,
    "plain": 1.0,
    "heavy": 30.0,
    "hot": 900.0,
    "zero": 0.0,
    "unknown": None,
}


@pytest.fixture(scope="module")
def images(awkward_dir):
    return {
        row["image_id"]: row
        for row in fetch_sql_rows(
            awkward_dir, f"with {LABEL_CTES} select * from images"
        )
    }


def training(images, max_labels=math.inf):
    return {
        image_id: row
        for image_id, row in images.items()
        if row["subset"] == "train" and row["obj_num"] <= max_labels
    }


def shares(images, column):
    weights = {
        image_id: 10_000 / min(max(row[column], 50), 10_000)
        for image_id, row in images.items()
    }
    return {
        image_id: weight / sum(weights.values()) for image_id, weight in weights.items()
    }


def assert_sampled_by_weight(draws, eligible):
    (column,) = {row["weight_column"] for row in draws}
    draw_counts = Counter(row["image_id"] for row in draws)
    assert sorted(row["draw_no"] for row in draws) == list(range(len(draws)))
    assert draw_counts.keys() <= eligible.keys()
    for image_id, probability in shares(eligible, column).items():
        assert_near_expectation(draw_counts[image_id], probability * len(draws))


def test_weighted_sample_depends_only_on_weights_and_seed(spark):
    weights_df = frame(spark, "image_id string, weight double", WEIGHTS.items())

    def collect_draws(df, seed, epochs):
        sample_df = sample_weighted(df, F.col("weight"), 40_000, seed, epochs)
        return dict(
            sample_df.filter("epoch = 3").select("draw_no", "image_id").collect()
        )

    baseline, repartitioned, reseeded = run_concurrently(
        partial(collect_draws, weights_df, 1, [3]),
        partial(collect_draws, weights_df.repartition(3), 1, [2, 3]),
        partial(collect_draws, weights_df, 2, [3]),
    )
    assert baseline == repartitioned != reseeded
    counts = Counter(baseline.values())
    assert counts.total() == 40_000 and not counts["zero"] and not counts["unknown"]
    for image_id, count in counts.items():
        assert_near_expectation(count, 40_000 * WEIGHTS[image_id] / 931.25)


def test_weight_column_is_chosen_uniformly():
    column_counts = Counter(
        choose_weight_column(epoch, seed) for epoch in range(100) for seed in range(100)
    )
    for column in WEIGHT_COLUMNS:
        assert_near_expectation(column_counts[column], 5000)


def test_multi_label_epoch(spark, awkward_dir, images):
    draws = collect_rows(resampling.multi_label_epoch(spark, awkward_dir))
    assert len(draws) == 102_400
    assert_sampled_by_weight(draws, training(images, 10))
    for row in draws:
        target = sorted(set(images[row["image_id"]]["label_idx"]))
        assert (row["target_idx"], row["target_count"]) == (target, len(target))


def test_single_label_epoch_with_class_slice(spark, awkward_dir, images):
    draws = collect_rows(
        resampling.single_label_epoch(
            spark, awkward_dir, class_slice=ClassSlice("trainable", 1, 20)
        )
    )
    slice_labels = {
        image_id: [index - 1 for index in row["label_idx"] if 1 <= index < 20]
        for image_id, row in images.items()
    }
    assert len(draws) == 102_400
    assert_sampled_by_weight(
        draws,
        {
            image_id: row
            for image_id, row in training(images, 3).items()
            if slice_labels[image_id]
        },
    )
    targets_by_image = defaultdict(list)
    for row in draws:
        assert row["target_count"] == len(slice_labels[row["image_id"]])
        targets_by_image[row["image_id"]].append(row["target_idx"])
    for image_id, targets in targets_by_image.items():
        assert set(targets) <= set(slice_labels[image_id])
        for label in slice_labels[image_id]:
            assert_near_expectation(
                targets.count(label),
                len(targets)
                * slice_labels[image_id].count(label)
                / len(slice_labels[image_id]),
            )


@pytest.mark.parametrize(
    "arguments", [("test", 0, 5), ("tuning", -1, 5), ("tuning", 6, 5)]
)
def test_class_slice_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        ClassSlice(*arguments)


def test_weighted_sample_frequency(spark, awkward_dir, images):
    rows = collect_rows(resampling.weighted_sample_frequency(spark, awkward_dir))
    expected = shares(training(images), "rare_counts")
    assert {row["image_id"]: row["expected"] / 50_000 for row in rows} == pytest.approx(
        expected, rel=1e-12
    )
    assert sum(row["times_drawn"] for row in rows) == 50_000
    for row in rows:
        assert_near_expectation(row["times_drawn"], row["expected"])


def test_sample_class_counts(spark, awkward_dir, images):
    expected_by_class = defaultdict(list)
    for image_id, probability in shares(training(images, 10), "rare_counts").items():
        for code in set(images[image_id]["labels"]):
            expected_by_class[code].append(102_400 * probability)
    rows = collect_rows(resampling.sample_class_counts(spark, awkward_dir))
    assert {row["label_code"]: row["images"] for row in rows} == {
        code: len(counts) for code, counts in expected_by_class.items()
    }
    for row in rows:
        assert row["expected"] == pytest.approx(
            sum(expected_by_class[row["label_code"]]), rel=1e-12
        )
        assert_near_expectation(row["drawn"], row["expected"])


def test_resample_epochs_resumes_without_modifying_completed_epochs(
    spark, awkward_dir, images, tmp_path
):
    resampling.resample_epochs(spark, awkward_dir, str(tmp_path), epochs=2, draws=150)
    completed_files = {
        file: file.read_bytes() for file in tmp_path.glob("epochs/epoch=*/part-*")
    }
    report = collect_rows(
        resampling.resample_epochs(
            spark, awkward_dir, str(tmp_path), epochs=5, start_epoch=2, draws=150
        )
    )
    assert completed_files and all(
        file.read_bytes() == content for file, content in completed_files.items()
    )

    eligible = training(images, 10)
    seen_ids = set()
    samples = set()
    assert sorted(row["epoch"] for row in report) == list(range(5))
    for row in sorted(report, key=lambda row: row["epoch"]):
        draws = pq.read_table(tmp_path / f"epochs/epoch={row['epoch']}").to_pylist()
        assert_sampled_by_weight(draws, eligible)
        assert all(
            draw["labels"] == images[draw["image_id"]]["labels"] for draw in draws
        )
        sampled_ids = frozenset(draw["image_id"] for draw in draws)
        seen_ids |= sampled_ids
        samples.add(sampled_ids)
        assert list(row.values())[1:] == [
            draws[0]["weight_column"],
            len(eligible),
            150,
            len(sampled_ids),
            len(seen_ids),
        ]
    assert len(samples) == 5


def test_stratified_split_is_exact_in_total_and_per_stratum(spark, awkward_dir, images):
    def collect_split(seed):
        return sorted(
            datasets.stratified_split(spark, awkward_dir, seed=seed).collect()
        )

    rows, rerun, reseeded = run_concurrently(
        partial(collect_split, 1), partial(collect_split, 1), partial(collect_split, 2)
    )
    assert rows == rerun != reseeded
    assert {row.image_id: row.stratum for row in rows} == {
        image_id: row["labels"][0] for image_id, row in images.items()
    }
    holdout_counts = Counter(row.stratum for row in rows if row.subset == "test")
    assert holdout_counts.total() == -(-3 * len(rows) // 10)
    for stratum, size in Counter(row.stratum for row in rows).items():
        assert holdout_counts[stratum] in (3 * size // 10, -(-3 * size // 10))


def test_slice_images_are_randomly_reordered(spark, awkward_dir, images):
    rows = sorted(
        collect_rows(datasets.slice_images_shuffled(spark, awkward_dir)),
        key=lambda row: row["shuffle_no"],
    )
    classes_by_image = {
        image_id: {index for index in row["label_idx"] if index >= 100}
        for image_id, row in training(images).items()
    }
    expected = {
        image_id: len(classes)
        for image_id, classes in classes_by_image.items()
        if classes
    }
    assert {row["image_id"]: row["slice_classes"] for row in rows} == expected
    assert [row["shuffle_no"] for row in rows] == list(range(len(rows)))
    shuffled_ids = [row["image_id"] for row in rows]
    assert (
        sorted(shuffled_ids)
        != shuffled_ids
        != sorted(shuffled_ids, key=lambda image_id: images[image_id]["ordinal"])
    )


def test_pick_single_labels(spark, sample_dir):
    labels_by_image = {
        row["image_id"]: row["labels"]
        for row in fetch_sql_rows(sample_dir, f"with {LABEL_CTES} select * from folded")
    }
    rows = datasets.pick_single_labels(spark, sample_dir).collect()
    expected = {
        image_id: (len(labels), labels[0], labels[2 % len(labels)])
        for image_id, labels in labels_by_image.items()
    }
    assert {
        row.image_id: (row.label_count, row.pick_0, row.pick_2) for row in rows
    } == expected
    assert all(row.random_pick in labels_by_image[row.image_id] for row in rows)
    for index in (0, -1):
        observed = sum(
            row.random_pick == labels_by_image[row.image_id][index] for row in rows
        )
        assert_near_expectation(
            observed,
            sum(
                labels.count(labels[index]) / len(labels)
                for labels in labels_by_image.values()
            ),
        )


def test_validation_sample_is_independent_of_batch_size(spark, awkward_dir):
    calls = (
        partial(
            validate_multi_label, spark, awkward_dir, sample_size=6, batch_size=size
        )
        for size in (3, 6, 24)
    )
    two_batches, full_batch, partial_batch = (
        result.first() for result in run_concurrently(*calls)
    )
    assert two_batches.cases == full_batch.cases == partial_batch.cases == 6
    assert tuple(two_batches) == pytest.approx(tuple(full_batch))
    assert (partial_batch.cls_loss, partial_batch.val_loss) == pytest.approx(
        (full_batch.cls_loss, 4 * full_batch.val_loss)
    )


def test_sampling_jobs_return_no_rows_for_empty_input(spark, empty_dir):
    jobs = [
        resampling.multi_label_epoch,
        resampling.resample_epochs,
        resampling.sample_class_counts,
        resampling.balanced_sample,
        datasets.stratified_split,
    ]
    assert run_concurrently(
        *(lambda job=job: job(spark, empty_dir).collect() for job in jobs)
    ) == [[]] * len(jobs)
