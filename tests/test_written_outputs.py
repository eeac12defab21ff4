"""Tests for job output files, rerun behaviour and input validation."""

import csv
import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labelloom.plans import (
    prediction,
    preparation,
    preparation_sql,
    scoring,
    validation,
)
from labelloom.plans.common_sql import MODEL_CTES
from labelloom.plans.ingest import import_scores
from labelloom.sources import score_matrix
from labelloom.sources.score_store import SCORE_SCHEMA, ScoreStore
from labelloom.sources.storage import Folder
from labelloom.sources.submission_files import export_single_files, export_submission
from tests.building import CLASSES, frame, read_csv_parts, write_tables
from tests.comparing import (
    assert_tables_equal,
    run_sql,
    run_concurrently,
    fetch_sql_rows,
)

SUBMISSION_JOBS = (
    prediction.predict_submission,
    prediction.predict_submission_from_tuning,
    prediction.fixed_threshold_submission,
    prediction.ensemble_submission,
    prediction.slice_models_submission,
    prediction.softmax_submission,
    prediction.top_three_submission,
    prediction.naive_submission,
)


def sql_to_csv_records(data_dir, statement):
    table = run_sql(data_dir, statement)
    return table.column_names, [
        [str(value) for value in row.values()] for row in table.to_pylist()
    ]


def assert_submission(submission_dir, result_df, ordered_ids):
    labels = dict(result_df.select("image_id", "labels").collect())
    assert read_csv_parts(submission_dir) == (
        ["image_id", "labels"],
        [[image_id, labels[image_id]] for image_id in ordered_ids],
    )


@pytest.fixture(scope="module")
def listed(awkward_dir):
    return [
        row["image_id"]
        for row in fetch_sql_rows(
            awkward_dir, "select image_id from sample_submission order by row_no"
        )
    ]


def test_prepare_labels_recovers_from_partial_write(spark, awkward_dir, tmp_path):
    # Simulate a truncated part file left by a run that was interrupted mid-write.
    (tmp_path / "rarity_profile").mkdir()
    (tmp_path / "rarity_profile/part-00000.parquet").write_bytes(b"PAR1")
    preparation.prepare_labels(spark, awkward_dir, str(tmp_path))

    count_statements = {
        "class_counts": preparation_sql.CLASS_COUNTS,
        "tuning_class_counts": preparation_sql.TUNING_CLASS_COUNTS,
    }
    for name, statement in count_statements.items():
        ordered_sql = f"select label_code, counts from ({statement}) order by class_idx"
        assert read_csv_parts(tmp_path / name) == sql_to_csv_records(
            awkward_dir, ordered_sql
        )
    header, records = read_csv_parts(tmp_path / "tuning_rarity_profile")
    assert (header, sorted(records)) == sql_to_csv_records(
        awkward_dir, f"{preparation_sql.TUNING_RARITY_PROFILE} order by 1"
    )
    profile = run_sql(awkward_dir, preparation_sql.RARITY_PROFILE)
    assert_tables_equal(pq.read_table(tmp_path / "rarity_profile"), profile)
    assert_tables_equal(
        pq.read_table(tmp_path / "folded_labels"),
        profile.select(["image_id", "ordinal", "labels"]),
    )
    rejected_labels = run_sql(awkward_dir, preparation_sql.REJECTED_TUNING_LABELS)
    assert_tables_equal(
        pq.read_table(tmp_path / "rejected_tuning_labels"), rejected_labels
    )


def test_prepare_labels_rejects_invalid_schema_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    pq.write_table(pa.table({"image_id": [7]}), f"{data_dir}/tuning_labels.parquet")
    with pytest.raises(
        ValueError,
        match="image_id should be string but is bigint; .*labels .* but is missing",
    ):
        preparation.prepare_labels(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_strict_lookup_raises_on_rejected_image(spark, awkward_dir):
    with pytest.raises(ValueError, match="is rejected"):
        preparation.tuning_rarity_profile(spark, awkward_dir, strict=True)


def test_submissions_are_written_in_sample_submission_order_with_report(
    spark, awkward_dir, listed, tmp_path
):
    results = run_concurrently(
        *(
            partial(job, spark, awkward_dir, str(tmp_path / job.__name__))
            for job in SUBMISSION_JOBS
        )
    )
    for job, result_df in zip(SUBMISSION_JOBS, results):
        assert_submission(tmp_path / job.__name__ / "submission", result_df, listed)
    for model in ("slice_lo", "slice_hi"):
        _, records = read_csv_parts(
            tmp_path / f"slice_models_submission/slices/model_name={model}"
        )
        assert [image_id for image_id, _ in records] == listed

    report = json.loads((tmp_path / "predict_submission/report.json").read_text())
    assert report["threshold"] == results[0].first().threshold and 0 < report["f2"] < 1
    assert (
        json.loads((tmp_path / "naive_submission/report.json").read_text())[
            "images_with_tuning_row"
        ]
        == 29
    )


def test_prediction_rerun_overwrites_outputs_and_ensemble_reads_stored_scores(
    spark, awkward_dir, listed, tmp_path
):
    prediction.predict_submission(spark, awkward_dir, str(tmp_path), threshold=0.5)
    result_df = prediction.predict_submission(
        spark, awkward_dir, str(tmp_path), threshold=0.1, passes=1
    )
    assert_submission(tmp_path / "submission", result_df, listed)
    assert set(pq.read_table(tmp_path / "scores")["passes"].to_pylist()) == {1}

    ensemble_dir = str(tmp_path / "later")
    score_dir = str(tmp_path / "scores")
    run_ensemble = partial(
        prediction.ensemble_submission,
        spark,
        awkward_dir,
        ensemble_dir,
        score_dir=score_dir,
    )
    preview_rows = run_ensemble(models=["net_a"], threshold=0.1, check=True).collect()
    assert [list(row) for row in preview_rows] == read_csv_parts(
        tmp_path / "submission"
    )[1][:10]
    assert not (tmp_path / "later").exists()
    with pytest.raises(ValueError, match="no score set for net_b"):
        run_ensemble(models=["net_a", "net_b"])


def test_score_matrix_is_imported_in_sample_submission_order(
    spark, awkward_dir, listed, tmp_path, monkeypatch
):
    monkeypatch.setattr(score_matrix, "BYTES_PER_TASK", 160)
    matrix = np.random.default_rng(0).random((len(listed), 6), np.float32)
    path = str(tmp_path / "scores.npy")
    np.save(path, matrix)
    scores_df = import_scores(
        spark, awkward_dir, str(tmp_path), model="slice_lo", matrix_path=path
    )
    assert dict(scores_df.select("image_id", "scores").collect()) == dict(
        zip(listed, matrix.tolist())
    )
    with pytest.raises(ValueError, match="should hold 40 x 5 floats"):
        import_scores(
            spark, awkward_dir, str(tmp_path), model="slice_hi", matrix_path=path
        )


def test_development_mode_processes_only_first_images(
    spark, awkward_dir, listed, tmp_path
):
    prediction.fixed_threshold_submission(
        spark, awkward_dir, str(tmp_path), development=True
    )
    assert_submission(
        tmp_path / "submission",
        prediction.fixed_threshold_submission(spark, awkward_dir),
        listed[:10],
    )


def test_merged_submissions_preserve_row_order_of_first_file(
    spark, awkward_dir, tmp_path
):
    rows = fetch_sql_rows(
        awkward_dir,
        "select * from submissions where file_name = 'sub_c' order by row_no, image_id",
    )
    for job in (prediction.merge_submissions, prediction.concat_submissions):
        result_df = job(
            spark, awkward_dir, str(tmp_path), first="sub_c", second="sub_a"
        )
        assert_submission(
            tmp_path / "submission", result_df, [row["image_id"] for row in rows]
        )


def test_concat_logs_and_skips_write_when_second_file_is_shorter(
    spark, awkward_dir, tmp_path, caplog
):
    prediction.concat_submissions(spark, awkward_dir, str(tmp_path))
    assert "sub_c is 3 lines shorter than sub_a" in caplog.text
    assert not list(tmp_path.iterdir())


def test_export_writes_single_file_and_rerun_overwrites_it(
    spark, awkward_dir, tmp_path
):
    prediction.export_submissions(spark, awkward_dir, str(tmp_path / "out"))
    statement = """select image_id, coalesce(labels, '') as labels from submissions
                   where file_name = 'sub_a' order by row_no, image_id"""
    with (tmp_path / "out/sub_a.csv").open(newline="") as file:
        header, *records = csv.reader(file)
    assert (header, records) == sql_to_csv_records(awkward_dir, statement)

    rows = [("sub_a", 9, "x", None), ("sub_a", 2, "y", ""), ("sub_a", 5, "z", " a ")]
    small_data_dir = write_tables(tmp_path / "data", submissions=rows)
    prediction.export_submissions(spark, small_data_dir, str(tmp_path / "out"))
    assert (
        tmp_path / "out/sub_a.csv"
    ).read_text() == "image_id,labels\ny,\nz, a \nx,\n"


def test_prediction_part_files_are_exported_as_single_ordered_file(
    spark, awkward_dir, listed, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    labels = dict(
        prediction.fixed_threshold_submission(
            session, awkward_dir, str(tmp_path)
        ).collect()
    )
    assert len(list(tmp_path.glob("submission/part-*"))) == 3
    prediction.export_prediction(session, str(tmp_path))
    expected = [
        "image_id,labels",
        *(f"{image_id},{labels[image_id]}" for image_id in listed),
    ]
    assert (tmp_path / "submission.csv").read_text().splitlines() == expected
    assert not list(tmp_path.glob("_staging*"))


def test_single_file_export_sorts_and_formats_rows_in_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    partition_ids = set()
    original_publish = Folder.publish
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.maxRecordsPerFile", 100)

    def publish_spy(folder, staged, name):
        partition_ids.update(
            part_file.name.split("-")[1]
            for part_file in tmp_path.glob("_staging*/*/part-*")
        )
        original_publish(folder, staged, name)

    monkeypatch.setattr(Folder, "publish", publish_spy)
    df = session.range(900).selectExpr(
        "-id as row_no", "string(id) as image_id", """'é,"\r\n' as labels"""
    )
    export_submission(df, str(tmp_path))
    expected = "image_id,labels\n" + "".join(
        f'{image_id},"é,""\r\n"\n' for image_id in reversed(range(900))
    )
    assert (tmp_path / "submission.csv").read_bytes() == expected.encode()
    assert len(partition_ids) == 3


def test_export_supports_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./out", tmp_path.as_uri()
    )
    df = spark.range(4).selectExpr(
        "-id as row_no", "string(id) as image_id", "'x' as labels"
    )
    export_single_files(
        df.selectExpr("*", "if(row_no < -1, 'a b', 'c/d') as file_name"),
        "viewfs://exports/out",
    )
    export_submission(df.limit(0), "viewfs://exports/out")
    assert {file.name: file.read_text() for file in tmp_path.glob("*.csv")} == {
        "a b.csv": "image_id,labels\n3,x\n2,x\n",
        "c%2Fd.csv": "image_id,labels\n1,x\n0,x\n",
        "submission.csv": "image_id,labels\n",
    }


def test_invalid_outputs_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    scoring.check_model_outputs(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        awkward_dir,
        f"""with {MODEL_CTES}
            select image_id, model_name, tta_pass, logits, if(wrong_length, 'wrong_length', 'not_finite') as reason
            from checked_outputs where wrong_length or not_finite""",
    )
    assert_tables_equal(
        pq.read_table(tmp_path / "quarantine", columns=expected.column_names), expected
    )


def test_score_store_overwrites_only_specified_models(spark, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    special_char_name = "007/b:c"
    rows = [
        ("a", "x", 1, [0.1]),
        ("emptied", "x", 1, [0.2]),
        (special_char_name, "x", 2, [0.3]),
    ]
    store.write(
        frame(spark, SCORE_SCHEMA, rows),
        {"a": ["k"], "emptied": ["k"], special_char_name: ["k"]},
    )
    rerun_df = frame(
        spark, SCORE_SCHEMA, [("a", "y", 3, [0.4]), (special_char_name, "y", 1, [0.5])]
    )
    store.write(rerun_df, {"a": ["l"], "emptied": ["k"]})
    assert sorted(store.read(["a", "emptied", special_char_name]).collect()) == [
        rows[2],
        ("a", "y", 3, [0.4]),
    ]
    assert store.class_lists(["a", special_char_name]) == {
        "a": ["l"],
        special_char_name: ["k"],
    }


def test_class_factors_scale_the_focal_loss(spark, awkward_dir):
    def compute_loss_sums(factors):
        losses_df = validation.focal_loss_softmax(
            spark, awkward_dir, class_factors=factors
        )
        return {
            (row.model_name, row.gamma): row.loss_sum for row in losses_df.collect()
        }

    unscaled, first_scaled, rest_scaled = run_concurrently(
        partial(compute_loss_sums, None),
        partial(compute_loss_sums, dict.fromkeys(CLASSES[:6], 3)),
        partial(compute_loss_sums, dict.fromkeys(CLASSES[6:], 3)),
    )
    assert {
        key: (first_scaled[key] + rest_scaled[key]) / 4 for key in unscaled
    } == pytest.approx(unscaled)
    assert first_scaled != rest_scaled


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        (preparation.class_slices, {"cls_types": ["machine"]}, "unknown class type"),
        (
            prediction.predict_submission,
            {"model": "nameless"},
            "unknown model nameless",
        ),
        (prediction.predict_submission, {"activation": "tanh"}, "unknown activation"),
        (
            prediction.predict_from_pictures,
            {"body": "nameless"},
            "unknown body nameless",
        ),
        (
            prediction.class_threshold_submission,
            {"model": "nameless"},
            "unknown model nameless",
        ),
        (
            prediction.softmax_submission,
            {"model": "nameless"},
            "unknown model nameless",
        ),
        (prediction.ensemble_submission, {"threshold": None}, "needs a threshold"),
        (
            prediction.ensemble_submission,
            {"models": ["net_a", "slice_lo"]},
            "class lists of net_a, slice_lo differ",
        ),
        (
            scoring.ensemble_mean_scores,
            {"models": ["net_a", "nameless"]},
            "unknown model nameless",
        ),
        (scoring.ensemble_mean_scores, {"models": ["net_a", "net_full"]}, "differ"),
        (scoring.ensemble_mean_scores, {"models": []}, "no model given"),
        (validation.validate_multi_label, {"activation": "tanh"}, "unknown activation"),
        (
            validation.validate_single_label,
            {"model": "nameless"},
            "unknown model nameless",
        ),
    ],
)
def test_jobs_reject_invalid_options(spark, awkward_dir, job, options, message):
    with pytest.raises(ValueError, match=message):
        job(spark, awkward_dir, **options)
