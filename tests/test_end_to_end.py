"""End-to-end tests covering raw file ingestion, model training and submission export."""

import json

import numpy as np
import pytest

from labelloom import cli
from labelloom.numerics.head import Head
from labelloom.operators.labels import BLOCKED_IMAGES_SETTING
from labelloom.plans.prediction import RunMode, predict_from_pictures
from labelloom.plans.preparation import missing_image_files
from labelloom.plans.publishing import publish_model
from labelloom.sources.model_store import Checkpoint, ModelStore
from labelloom.sources.tables import append_rows, get_table_schema
from tests.building import encode_jpeg, frame, make_relu_onnx_model, write_tables

# RGB values of the synthetic images, one solid colour per class.
COLOURS = {"red": (220, 30, 30), "cyan": (30, 220, 220)}
# Features that a single-ReLU backbone extracts from those colours.
FEATURES = {"red": [1.44, 0.0, 0.0], "cyan": [0.0, 1.56, 1.61]}


def write_input_files(spark, input_dir):
    train_labels = {f"image{n}": list(COLOURS)[n % 2] for n in range(200)}
    test_labels = {"z": "red", "y": "cyan", "x": "cyan", "w": "red"}
    jpegs = {
        label: encode_jpeg(spark, np.full((8, 8, 3), rgb))
        for label, rgb in COLOURS.items()
    }
    for split, labels in (("train", train_labels), ("test", test_labels)):
        (input_dir / split).mkdir()
        for image_id, label in labels.items():
            (input_dir / split / f"{image_id}.jpg").write_bytes(jpegs[label])
    annotations = [
        f"{image_id},staff,{label},1"
        for image_id, label in {**train_labels, "lost": "red"}.items()
    ]
    tables = {
        "human_labels": ["ImageID,Source,LabelName,Confidence", *annotations],
        "trainable_classes": ["label_code", *COLOURS],
        "tuning_labels": ["z,red", "y,cyan"],
        "sample_submission": [
            "image_id,labels",
            *(f"{image_id}," for image_id in [*test_labels, "absent"]),
        ],
    }
    for table, lines in tables.items():
        (input_dir / f"{table}.csv").write_text("\n".join(lines))
    return list(tables)


def test_pipeline_builds_submission_from_raw_files(spark, tmp_path):
    data_dir = f"{tmp_path}/data"
    parser = cli.build_parser()

    def run(job, options):
        cli.run_job(spark, parser.parse_args([job, data_dir, *options.split()]))

    for table in write_input_files(spark, tmp_path):
        run("import_csv", f"--table {table} --csv-path {tmp_path}/{table}.csv")
    run("import_pictures", f"--folders {tmp_path}/train {tmp_path}/test")

    assert [row.image_id for row in missing_image_files(spark, data_dir).collect()] == [
        "lost"
    ]
    blocklist_session = spark.newSession()
    blocklist_session.conf.set(BLOCKED_IMAGES_SETTING, "gone,lost")
    assert missing_image_files(blocklist_session, data_dir).isEmpty()

    features = [(f"image{n}", FEATURES[list(COLOURS)[n % 2]]) for n in range(200)]
    for table, rows in {
        "image_features": features,
        "network_bodies": [("relu", make_relu_onnx_model())],
    }.items():
        append_rows(frame(spark, get_table_schema(table), rows), data_dir, table)
    run("prepare_labels", f"--output-dir {tmp_path}/labels")
    run(
        "train_multi_label_head",
        f"--output-dir {tmp_path} --prepared-dir {tmp_path}/labels --feature-count 3",
    )
    run(
        "publish_model",
        f"--run-dir {tmp_path}/multi_label_head/trainable_0_100 --name colours --body relu --passes 2",
    )
    run(
        "predict_submission_from_tuning",
        f"--model colours --activation sigmoid --output-dir {tmp_path}",
    )
    cli.run_job(spark, parser.parse_args(["export_prediction", str(tmp_path)]))
    assert (
        tmp_path / "submission.csv"
    ).read_text() == "image_id,labels\nz,red\ny,cyan\nx,cyan\nw,red\nabsent,\n"


def test_predict_from_pictures_writes_single_submission_file(spark, tmp_path):
    jpegs = {
        name: encode_jpeg(spark, np.full((8, 8, 3), rgb))
        for name, rgb in COLOURS.items()
    } | {"cut": b""}
    jpeg_name_by_id = {
        "b": "red",
        "a": "cyan",
        "c": "cut",
        "unlisted": "cyan",
        "unsound": "red",
    }
    weights = [[1.0, 0.0, 0.0], [0.0, 0.5, 0.5]]
    data_dir = write_tables(
        tmp_path / "data",
        trainable_classes=[(name,) for name in COLOURS],
        scene_files=[
            (f"test/{image_id}.jpg", jpegs[name])
            for image_id, name in jpeg_name_by_id.items()
        ],
        sample_submission=[
            (image_id, index, None) for index, image_id in enumerate("bacd")
        ],
        tuning_labels=[
            ("b", "red"),
            ("unlisted", "cyan"),
            ("unsound", "cyan other"),
            ("c", "red"),
        ],
        network_bodies=[("body_a", make_relu_onnx_model())],
        model_heads=[
            (
                "net_a",
                "trainable",
                "sigmoid",
                list(COLOURS),
                weights,
                [0, 0],
                [0, 0, 0],
                0,
                [0.5, 0.5],
            )
        ],
    )

    def predict(**options):
        return predict_from_pictures(
            spark, data_dir, str(tmp_path), **options
        ).collect()

    # The softmax score is 1 / (1 + e^1.44) = 0.19 for cyan on the red image, and 0.17 for red on the cyan image.
    assert predict(mode=RunMode(tune_only=True)) == [(0.2, 1.0, 2)]
    check_rows = sorted(predict(mode=RunMode(check=True), passes=1, threshold=0.18))
    assert [row.labels for row in check_rows] == ["cyan", "red cyan", "", ""]
    assert {path.name for path in tmp_path.glob("[a-z]*")} == {"data", "report.json"}

    rows = {row.image_id: row for row in predict()}
    assert rows["b"].plain_scores == pytest.approx([0.81, 0.19], abs=0.01)
    assert rows["b"].scores != rows["b"].plain_scores
    assert rows["c"][1:] == rows["d"][1:] == (None, None, 0.2, "")
    lines = [f"{image_id},{rows[image_id].labels}" for image_id in "bacd"]
    assert (tmp_path / "submission.csv").read_text().splitlines() == [
        "image_id,labels",
        *lines,
    ]
    assert json.loads((tmp_path / "report.json").read_text())["f2"] == 1
    outputs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in ("unusable_pictures", "scores")
    }
    assert dict(outputs["unusable_pictures"].drop("file_path").collect()) == {
        "c": "unreadable",
        "d": "missing",
    }
    assert dict(outputs["scores"].select("image_id", "scores").collect()) == {
        key: rows[key].scores for key in "ab"
    }


def test_publish_model_scores_stored_features_and_rejects_duplicate_name(
    spark, tmp_path
):
    tables = {
        "sample_submission": [("a", 0, None), ("b", 1, None)],
        "image_features": [("a", [3.0]), ("c", [1.0])],
    }
    for table, rows in tables.items():
        append_rows(frame(spark, get_table_schema(table), rows), str(tmp_path), table)
    head = Head(
        "head", "tuning", "sigmoid", ("only",), np.array([[2.0, 1.0], [0.5, -1.0]])
    )
    ModelStore(spark, str(tmp_path / "saved")).save(Checkpoint(head))

    outputs_df = publish_model(
        spark, str(tmp_path), run_dir=str(tmp_path / "saved"), name="mine"
    )
    assert outputs_df.drop("scored_at").collect() == [("a", "mine", 0, [6.5], 2.0)]
    with pytest.raises(ValueError, match="already is a model mine"):
        publish_model(
            spark, str(tmp_path), run_dir=str(tmp_path / "saved"), name="mine"
        )
