"""Tests for streaming live tables, including out-of-order input and recovery from a mid-batch failure."""

import gc
import os
import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from labelloom.numerics.head import to_scores
from labelloom.plans import monitoring
from labelloom.plans.common_sql import MODEL_CTES
from labelloom.session import BATCH_ROWS_SETTING
from labelloom.sources.tables import read_table, get_table_schema, table_path
from labelloom.streaming import running_mean, trackers, trackers_sql
from labelloom.streaming.copies import drop_recent_duplicates
from labelloom.streaming.live_table import read_stream
from labelloom.streaming.running_mean import FIXED_POINT_SCALE
from tests.building import NOON, make_arrow_table
from tests.comparing import assert_matches_sql, run_concurrently

SOURCES = {
    monitoring.watch_class_counts: "human_labels",
    monitoring.watch_folded_labels: "human_labels",
    monitoring.watch_predictions: "model_outputs",
    monitoring.watch_f2: "model_outputs",
    monitoring.watch_checkpoints: "validation_log",
    monitoring.watch_channel_statistics: "image_files",
}


def feed_with_a_stop(spark, job, source_dir, folder):
    data_dir = folder / "data"
    output_dir = folder / "live"
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{SOURCES[job]}.*")
    )
    data_dir.chmod(0o755)
    input_dir = Path(table_path(str(data_dir), SOURCES[job]))
    input_dir.mkdir()
    source_table = pq.read_table(table_path(source_dir, SOURCES[job]))
    early_indices, late_indices = np.array_split(
        np.random.default_rng(0).permutation(source_table.num_rows), 2
    )

    pq.write_table(source_table.take(early_indices), input_dir / "early.parquet")
    job(spark, str(data_dir), str(output_dir))
    # Simulate a failure after the batch is written but before Spark records it in the commit log.
    for commit_file in output_dir.glob("*progress/commits/*"):
        commit_file.unlink()
    pq.write_table(source_table.take(late_indices), input_dir / "late.parquet")
    return job(spark, str(data_dir), str(output_dir)), output_dir


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, sample_dir, tmp_path_factory):
    runs = []
    for job, table in SOURCES.items():
        source_dir = sample_dir if table == "image_files" else awkward_dir
        runs.append(
            partial(
                feed_with_a_stop,
                spark,
                job,
                source_dir,
                tmp_path_factory.mktemp("stream"),
            )
        )
    return dict(zip(SOURCES, run_concurrently(*runs)))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            monitoring.watch_class_counts,
            trackers_sql.CLASS_COUNTS_SQL,
            id="class counts",
        ),
        pytest.param(
            monitoring.watch_folded_labels,
            trackers_sql.FOLDED_LABELS_SQL,
            id="folded labels",
        ),
        pytest.param(
            monitoring.watch_predictions, trackers_sql.PREDICTIONS_SQL, id="predictions"
        ),
        pytest.param(monitoring.watch_f2, trackers_sql.F2_AT_THRESHOLDS_SQL, id="f2"),
        pytest.param(
            monitoring.watch_checkpoints,
            trackers_sql.CURRENT_CHECKPOINTS_SQL,
            id="checkpoints",
        ),
    ],
)
def test_final_live_table_matches_reference_sql(finished, awkward_dir, job, statement):
    assert_matches_sql(finished[job][0], awkward_dir, statement)


def test_invalid_outputs_are_quarantined_exactly_once(spark, finished, awkward_dir):
    quarantine_df = spark.read.parquet(
        str(finished[monitoring.watch_predictions][1] / "quarantine")
    )
    statement = f"""with {MODEL_CTES}
        select image_id, tta_pass from checked_outputs where model_name = 'net_a' and (wrong_length or not_finite)"""
    assert_matches_sql(
        quarantine_df.select("image_id", "tta_pass"), awkward_dir, statement
    )


def test_unreadable_files_are_counted_when_no_valid_image_has_arrived(spark, tmp_path):
    (tmp_path / "files").mkdir()
    files = [("train/a.jpg", NOON, b""), ("train/b.jpg", NOON, b"no picture")]
    pq.write_table(
        make_arrow_table(get_table_schema("image_files"), files),
        tmp_path / "files/0.parquet",
    )
    tracker = trackers.track_channel_statistics(
        read_stream(spark, str(tmp_path / "files"), "image_files"), str(tmp_path)
    )
    assert tracker.wait().isEmpty()
    assert tracker.table.read().select("pictures", "unreadable").collect() == [(0, 2)]


def test_live_table_is_readable_between_micro_batches(spark, tmp_path):
    (tmp_path / "log").mkdir()
    stream_df = read_stream(spark, str(tmp_path / "log"), "validation_log")
    tracker = trackers.track_checkpoints(stream_df, str(tmp_path), every="1 second")
    try:
        for iteration, score, expected in (
            (200, 0.4, (7, 1, 200, 0.4)),
            (0, 0.4, (7, 2, None, 0.4)),
        ):
            row = (7, iteration, "multi_label", False, score, 1.0, NOON)
            pq.write_table(
                make_arrow_table(get_table_schema("validation_log"), [row, row]),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(tmp_path / f"log/{iteration}.parquet")
            tracker.queries[0].processAllAvailable()
            assert tracker.read().collect() == [expected]
    finally:
        tracker.stop()


def test_state_is_one_vector_per_image_regardless_of_passes_and_duplicates(
    spark, awkward_dir, tmp_path
):
    logits = np.random.default_rng(2).normal(size=(200, 6)).astype(np.float32)
    logits[:, 0] = 0
    (tmp_path / "outputs").mkdir()
    heads_df, images_df = (
        read_table(spark, awkward_dir, table)
        for table in ("model_heads", "sample_submission")
    )
    for name, passes in (
        ("a", range(150, 50, -1)),
        ("b", [*range(200)] * 3),
        ("c", [3, 199]),
    ):
        rows = [
            ("test01", "slice_lo", tta_pass, logits[tta_pass], 1.0, NOON)
            for tta_pass in passes
        ]
        pq.write_table(
            make_arrow_table(get_table_schema("model_outputs"), rows),
            tmp_path / f"outputs/{name}.parquet",
        )
        os.utime(tmp_path / f"outputs/{name}.parquet", (ord(name), ord(name)))
    stream_df = read_stream(
        spark, str(tmp_path / "outputs"), "model_outputs", files_per_batch=1
    )
    tracker = trackers.track_predictions(
        stream_df, heads_df, images_df, str(tmp_path), "slice_lo", 0.5
    )

    means = (1 / (1 + np.exp(-logits.astype(np.float64)))).mean(axis=0)
    assert tracker.wait().collect() == [
        ("test01", 200, " ".join(f"/c/00{i}" for i in np.flatnonzero(means > 0.5)))
    ]
    assert [row.table_version for row in tracker.table.read().collect()] == [
        1
    ] and tracker.table.versions() == [0, 1, 2]
    (state,) = (
        spark.read.format("statestore")
        .load(str(tmp_path / "progress"))
        .select("value.groupState.*")
        .collect()
    )
    assert np.frombuffer(state.sums, "<i8") / (
        200 * FIXED_POINT_SCALE
    ) == pytest.approx(means, abs=1e-12)


def test_worker_dataframe_count_is_bounded_for_new_and_duplicate_images(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def to_scores_spy(logits, activation):
        if logits[0, 0]:
            gc.collect()
            with (tmp_path / "frames").open("a") as counts_file:
                print(
                    sum(type(obj) is pd.DataFrame for obj in gc.get_objects()),
                    file=counts_file,
                )
        return to_scores(logits, activation)

    monkeypatch.setattr(running_mean, "to_scores", to_scores_spy)
    session = spark.newSession()
    image_ids = [f"{i:03d}" for i in range(900)]
    session.conf.set("spark.sql.shuffle.partitions", 1)
    (tmp_path / "outputs").mkdir()
    for batch_id in range(2):
        rows = [
            (image_id, "slice_lo", 0, [0.0] * 6, 1.0, NOON) for image_id in image_ids
        ]
        rows.append(("last", "slice_lo", batch_id, [1.0] * 6, 1.0, NOON))
        pq.write_table(
            make_arrow_table(get_table_schema("model_outputs"), rows),
            tmp_path / f"outputs/{batch_id}.parquet",
        )
    stream_df = read_stream(
        session, str(tmp_path / "outputs"), "model_outputs", files_per_batch=1
    )
    images_df = session.createDataFrame(
        make_arrow_table(
            "image_id string", [(image_id,) for image_id in [*image_ids, "last"]]
        )
    )
    heads_df = read_table(session, awkward_dir, "model_heads")
    original_batch_size = session.conf.get(BATCH_ROWS_SETTING)
    result_df = trackers.track_predictions(
        stream_df, heads_df, images_df, str(tmp_path), "slice_lo", 0.5
    ).wait()

    assert dict(result_df.select("image_id", "passes").collect()) == dict.fromkeys(
        image_ids, 1
    ) | {"last": 2}
    assert [
        int(count) < 600 for count in (tmp_path / "frames").read_text().split()
    ] == [True, True]
    assert session.conf.get(BATCH_ROWS_SETTING) == original_batch_size


def test_duplicates_are_dropped_across_small_batches(spark):
    session = spark.newSession()
    session.conf.set(BATCH_ROWS_SETTING, 4)
    df = session.range(100, numPartitions=1).selectExpr(
        "id", "nullif(id % 3, 2) as key"
    )
    assert drop_recent_duplicates(df, ["key"]).collect() == [(0, 0), (1, 1), (2, None)]
