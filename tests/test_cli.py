"""Tests for the CLI and Spark session handling."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from labelloom import cli
from labelloom.session import get_shared_dir


def test_options_match_job_signature():
    parse = cli.build_parser().parse_args
    ensemble = parse(
        "ensemble_submission data --models a b --threshold none --check".split()
    )
    assert (
        ensemble.models,
        ensemble.threshold,
        ensemble.check,
        ensemble.output_dir,
    ) == (["a", "b"], None, True, None)
    head = parse("train_tuning_head data --steps 3 --end 7".split())
    assert (head.steps, head.cls_type, head.end, head.validate_every) == (
        3,
        "tuning",
        7,
        5,
    )
    with pytest.raises(SystemExit):
        parse("watch_f2 data".split())


def test_run_job_applies_cli_options(spark, awkward_dir, tmp_path):
    command = [
        "single_label_epoch",
        awkward_dir,
        "--cls-type",
        "tuning",
        "--end",
        "2",
        "--draws",
        "50",
    ]
    cli.run_job(
        spark,
        cli.build_parser().parse_args([*command, "--result", str(tmp_path / "epoch")]),
    )
    epoch = pq.read_table(tmp_path / "epoch")
    assert epoch.num_rows == 50 and set(epoch["target_idx"].to_pylist()) <= {0, 1}


def make_stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_dir_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///scratch"]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {})[0])


def test_shared_dir_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert (
        [get_shared_dir(session)]
        == checkpoint_dirs
        == [str(path) for path in tmp_path.iterdir()]
    )
