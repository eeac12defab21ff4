"""The shape of the plans that matter at scale, in a session where no table counts as small by Spark's own rule."""

import re
import shutil
from functools import partial

import pytest

from labelloom import sizing
from labelloom.operators import balancing, outputs
from labelloom.operators.classes import ClassSlice
from labelloom.operators.labels import upsert_profiles
from labelloom.operators.pictures import read_selected_files
from labelloom.operators.training import Training
from labelloom.plans import (
    datasets,
    evaluation,
    exploration,
    prediction,
    preparation,
    resampling,
    scoring,
    training,
    validation,
)
from labelloom.plans.datasets_sql import MULTI_LABEL_VALIDATION_SET
from labelloom.plans.evaluation_sql import CLASS_ERROR_REPORT, TTA_PASS_GAIN
from labelloom.plans.refresh import PROFILE_SCHEMA
from labelloom.plans.scoring_sql import TTA_MEAN_SCORES
from labelloom.sources.tables import read_table, get_table_schema
from labelloom.streaming import trackers
from labelloom.streaming.live_table import read_stream
from tests.building import NOON, frame
from tests.comparing import assert_matches_sql, assert_tables_equal, run_concurrently


@pytest.fixture(scope="module")
def cautious(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(cautious, awkward_dir, capsys):
    def explain(job):
        job(cautious, awkward_dir).explain()
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return plan

    return explain


def get_shuffle_keys(plan):
    """The first key of every shuffle, from the last one to the first."""
    return re.findall(r"- Exchange (?:hashpartitioning\()?(\w+)", plan)


def test_label_rows_are_described_without_a_shuffle(plan_of):
    assert get_shuffle_keys(plan_of(exploration.described_labels)) == []


def test_looking_for_files_reads_no_content_and_only_positive_verdicts(plan_of):
    plan = plan_of(preparation.missing_image_files)
    assert (
        "content" not in plan
        and "EqualTo(confidence,1)" in plan
        and "StringStartsWith(file_path,train/)" in plan
    )


@pytest.mark.parametrize(
    "job", [datasets.train_val_split, resampling.multi_label_epoch]
)
def test_numbering_and_sampling_shuffle_by_range_and_never_into_one_task(plan_of, job):
    assert get_shuffle_keys(plan_of(job)) == ["_bucket"]


def test_a_crowded_image_is_trimmed_before_the_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(datasets.pick_single_labels)
    )


def test_an_ensemble_shuffles_logits_once(plan_of):
    assert get_shuffle_keys(plan_of(scoring.ensemble_mean_scores)) == ["image_id"]


def test_a_sweep_shuffles_each_input_once_and_then_only_sums(plan_of):
    plan = plan_of(evaluation.f2_threshold_sweep)
    assert (
        get_shuffle_keys(plan) == ["model_name", "image_id", "image_id"]
        and "EqualTo(tta_pass,0)" in plan
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            datasets.multi_label_validation_set,
            MULTI_LABEL_VALIDATION_SET,
            id="class tables",
        ),
        pytest.param(
            evaluation.class_error_report, CLASS_ERROR_REPORT, id="model tables"
        ),
    ],
)
def test_results_stay_the_same_when_nothing_may_be_broadcast(
    cautious, awkward_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(job(cautious, awkward_dir), awkward_dir, statement)


def test_passes_that_do_not_fit_a_row_give_the_same_means(
    cautious, awkward_dir, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_GATHERED_PASSES", 2)
    assert_matches_sql(
        scoring.tta_mean_scores(cautious, awkward_dir), awkward_dir, TTA_MEAN_SCORES
    )


@pytest.mark.parametrize("gathered", [2, outputs.MAX_GATHERED_PASSES])
def test_pass_gains_are_the_same_whether_or_not_passes_fit_a_row(
    cautious, awkward_dir, monkeypatch, gathered
):
    monkeypatch.setattr(outputs, "MAX_GATHERED_PASSES", gathered)
    assert_matches_sql(
        evaluation.tta_pass_gain(cautious, awkward_dir), awkward_dir, TTA_PASS_GAIN
    )


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_balanced_sampling_scans_the_verdicts_twice_and_then_ever_fewer_candidates(
    cautious, awkward_dir, monkeypatch
):
    frames = type(cautious.range(0))
    scans = []
    candidates = []

    def watched(action):
        def run(rows, *arguments):
            scans.extend(
                re.findall(r"FileScan .*human_labels", get_executed_plan(rows))
            )
            result = action(rows, *arguments)
            candidates.extend(
                [result]
                if action.__name__ == "count" and "shown" in rows.columns
                else []
            )
            return result

        return run

    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(frames, name, watched(getattr(frames, name)))
    monkeypatch.setattr(balancing, "OFFERS_AT_ONCE", 400)
    options = {
        "class_slice": ClassSlice("trainable", 0, 8),
        "balance": balancing.Balance(50, 80),
    }
    resampling.balanced_sample(cautious, awkward_dir, **options).collect()
    assert len(scans) == 2
    assert candidates[0] > candidates[-1] and candidates == sorted(
        candidates, reverse=True
    )


def test_a_sample_reads_content_only_from_the_files_and_rows_that_it_chose(
    cautious, tmp_path
):
    rows = frame(
        cautious,
        get_table_schema("image_files"),
        [(f"train/{n}.jpg", NOON, b"") for n in range(30)],
    )
    rows.repartition(6).write.parquet(str(tmp_path / "image_files.parquet"))
    files = read_table(cautious, str(tmp_path), "image_files")
    chosen = files.select("file_path", "_metadata.file_name").take(2)
    # Files that are not needed are overwritten with made-up bytes, so reading any of them would fail.
    for part in tmp_path.glob("*/part-*"):
        if part.name not in dict(chosen).values():
            part.write_bytes(b"?" * part.stat().st_size)
    assert re.search(
        r"PushedFilters: \[.*In\(file_path",
        get_executed_plan(read_selected_files(files, chosen)),
    )
    assert {
        row.file_path for row in read_selected_files(files, chosen).collect()
    } == dict(chosen).keys()


def test_a_delivery_shuffles_only_its_own_images(cautious):
    stored = [
        ("old", 2, [(1, "a"), (2, "b")], 3, 1, 1, "inserted"),
        ("hit", 1, [(9, "b")], 2, 2, 2, "inserted"),
    ]
    delivery = frame(
        cautious, "image_id string, row_no bigint, label_code string", [("hit", 5, "a")]
    )
    merged = upsert_profiles(
        frame(cautious, PROFILE_SCHEMA, stored), delivery, {"a": 2, "b": 2}
    )
    folded, untouched = re.split(
        "BroadcastHashJoin .*LeftAnti", get_executed_plan(merged)
    )
    assert (
        get_shuffle_keys(folded) == ["image_id"]
        and get_shuffle_keys(untouched) == []
        and "Generate" not in folded + untouched
    )
    assert sorted(merged.collect()) == [
        ("hit", 2, [(5, "a"), (9, "b")], 4, 2, 2, "relabelled"),
        ("old", 2, [(1, "a"), (2, "b")], 4, 2, 2, "recounted"),
    ]


def test_the_f2_monitor_shuffles_no_class_lists_and_remembers_only_tuning_images(
    cautious, awkward_dir, tmp_path
):
    heads, tuning = (
        read_table(cautious, awkward_dir, table)
        for table in ("model_heads", "tuning_labels")
    )
    rows = [(f"test{n:02d}", "slice_lo", 0, [0.0] * 6, 1.0, NOON) for n in range(99)]
    frame(cautious, get_table_schema("model_outputs"), rows).write.parquet(
        str(tmp_path / "outputs")
    )
    arrivals = read_stream(cautious, str(tmp_path / "outputs"), "model_outputs")
    live = trackers.track_f2(arrivals, heads, tuning, str(tmp_path))
    live.wait()
    execution = live.queries[0]._jsq.streamingQuery().lastExecution()
    plan = cautious._jvm.PythonSQLUtils.explainString(execution, "formatted")
    exchanged = re.findall(r"\) Exchange\n(Input .*)", plan)
    assert len(exchanged) == 2 and not any(
        "classes" in columns for columns in exchanged
    )
    assert (
        max(state.numRowsTotal for state in live.queries[0].lastProgress.stateOperators)
        == 29
    )


def test_jobs_give_the_same_rows_from_prepared_labels_without_any_verdicts(
    spark, awkward_dir, tmp_path
):
    preparation.prepare_labels(spark, awkward_dir, str(tmp_path / "prepared"))
    shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=shutil.ignore_patterns("human_labels.*")
    )

    def compare(job, **options):
        prepared = job(
            spark,
            str(tmp_path / "data"),
            prepared_dir=str(tmp_path / "prepared"),
            **options,
        ).toArrow()
        assert prepared.num_rows
        assert_tables_equal(prepared, job(spark, awkward_dir, **options).toArrow())

    run_concurrently(
        partial(compare, resampling.multi_label_epoch, draws=500),
        partial(compare, resampling.resample_epochs, draws=50, epochs=2),
        partial(compare, resampling.balanced_sample, balance=balancing.Balance(5, 9)),
        partial(compare, validation.validate_single_label, weigh_classes=True),
        partial(compare, training.train_single_label_head, training=Training(steps=0)),
        partial(compare, prediction.predict_submission),
    )
