"""Test positional score matrices against NumPy's reader and the reference SQL query."""

import numpy as np
import pytest

from labelloom.plans.ingest import import_scores
from labelloom.plans.prediction import matrix_ensemble_submission
from labelloom.plans.scoring import export_score_matrices
from labelloom.plans.scoring_sql import SCORE_MATRIX_ROWS
from labelloom.sources import score_matrix
from labelloom.sources.score_matrix import ScoreMatrices
from tests.building import CLASSES, frame, read_csv_parts
from tests.comparing import assert_matches_sql, run_concurrently, fetch_sql_rows


def test_exported_rows_match_sql(spark, sample_dir, awkward_dir, empty_dir):
    def check_export(data_dir):
        assert_matches_sql(
            export_score_matrices(spark, data_dir), data_dir, SCORE_MATRIX_ROWS
        )

    run_concurrently(
        *(
            lambda data_dir=data_dir: check_export(data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        )
    )


def test_numpy_reads_multi_range_matrix_and_rerun_overwrites_only_selected_models(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(score_matrix, "BYTES_PER_TASK", 3 * 13 * 4)
    export_score_matrices(spark, awkward_dir, str(tmp_path))
    rows = fetch_sql_rows(
        awkward_dir,
        f"from ({SCORE_MATRIX_ROWS}) where model_name = 'net_b' order by matrix_row",
    )
    matrix = np.load(tmp_path / "net_b/pred.npy")
    assert (
        matrix.dtype.str == "<f4"
        and matrix.flags.c_contiguous
        and np.isnan(matrix).any()
    )
    np.testing.assert_allclose(
        matrix, [row["scores"] or [np.nan] * 13 for row in rows], rtol=1e-6
    )

    def snapshot_files():
        return {
            path.parent.name: (path.stat().st_mtime_ns, path.read_bytes())
            for path in tmp_path.glob("*/*.npy")
        }

    before = snapshot_files()
    export_score_matrices(spark, awkward_dir, str(tmp_path), models=["net_a"], passes=1)
    assert [
        name for name, snapshot in snapshot_files().items() if snapshot != before[name]
    ] == ["net_a"]
    assert (
        snapshot_files()["net_a"][1] != before["net_a"][1]
        and {path.name for path in tmp_path.iterdir()} == before.keys()
    )

    imported_df = import_scores(
        spark,
        awkward_dir,
        str(tmp_path),
        model="net_b",
        matrix_path=f"{tmp_path}/net_b/pred.npy",
    )
    assert {row.image_id for row in imported_df.collect()} == {
        row["image_id"] for row in rows if row["scores"]
    }


def test_write_includes_empty_ranges_and_prevents_path_traversal(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(score_matrix, "BYTES_PER_TASK", 16)
    matrices = ScoreMatrices(
        spark, str(tmp_path / "some scores"), 7, {"../up": 2, "none": 1}
    )
    matrices.write(
        frame(
            spark,
            "model_name string, matrix_row bigint, scores array<double>",
            [("../up", 3, [1, 2])],
        )
    )
    assert [path.name for path in tmp_path.iterdir()] == ["some scores"]
    assert np.nan_to_num(np.load(matrices.path_of("../up"))).sum(axis=1).tolist() == [
        0,
        0,
        0,
        3,
        0,
        0,
        0,
    ]
    assert [row for row in matrices.read().collect() if row.scores] == [
        ("../up", 3, [1, 2])
    ]
    assert matrices.read().count() == 14


def test_ensemble_averages_matrices_saved_by_numpy(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(score_matrix, "BYTES_PER_TASK", 1000)
    matrix_a, matrix_b = np.random.default_rng(0).random((2, 40, 13), np.float32)
    matrix_a[3:6] = matrix_b[5:9] = np.nan
    np.save(tmp_path / "a.npy", matrix_a)
    np.save(tmp_path / "b.npy", matrix_b.astype(">f8"))
    options = {"matrices": [f"{tmp_path}/a.npy", f"{tmp_path}/b.npy"], "threshold": 0.6}
    matrix_ensemble_submission(spark, awkward_dir, str(tmp_path), **options)

    means = (
        np.ma.masked_invalid([matrix_a, matrix_b]).astype(float).mean(axis=0).filled(0)
    )
    labels = [
        " ".join(np.array(CLASSES[:11][::-1] + CLASSES[-2:])[row > 0.6])
        for row in means
    ]
    image_ids = [
        row["image_id"]
        for row in fetch_sql_rows(awkward_dir, "from sample_submission order by row_no")
    ]
    assert read_csv_parts(tmp_path / "submission")[1] == list(
        map(list, zip(image_ids, labels))
    )
    for invalid_options, error_message in (
        ({"classes_of": "slice_lo"}, "should hold"),
        ({"matrices": ["c.npy"]}, "no score matrix"),
    ):
        with pytest.raises(ValueError, match=error_message):
            matrix_ensemble_submission(spark, awkward_dir, **options | invalid_options)


def test_export_rejects_unknown_model(spark, awkward_dir):
    with pytest.raises(ValueError, match="unknown model"):
        export_score_matrices(spark, awkward_dir, models=["net_x"])
