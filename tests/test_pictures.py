"""Test picture jobs against Spark's built-in image data source and directly computed values."""

import colorsys
import json
import random
import time

import numpy as np
import pytest
from labelloom.operators.pictures import build_network_input
from labelloom.plans.ingest import import_pictures
from labelloom.sources.picture_decoder import decode_pictures
from tests.building import (
    NOON,
    encode_jpeg,
    make_solid_jpeg,
    frame,
    make_relu_onnx_model,
    write_tables,
)
from tests.comparing import fetch_sql_rows

LISTED_IMAGES = ["colour", "grey", "dot", "cut", "absent"]


def gradient(height, width):
    y, x = np.mgrid[0 : 1 : height * 1j, 0 : 1 : width * 1j]
    return np.dstack([40 + 180 * x, 60 + 120 * y, 200 - 90 * x * y])


@pytest.fixture(scope="module")
def sound_files(spark, sample_dir):
    largest_files_sql = "select content from image_files order by octet_length(content) desc, file_path limit 12"
    sample_rows = fetch_sql_rows(sample_dir, largest_files_sql)
    noise = np.random.default_rng(1).integers(0, 256, (21, 33))
    return {
        **{f"train/{i}.jpg": row["content"] for i, row in enumerate(sample_rows)},
        "train/twin.jpg": sample_rows[0]["content"],
        "train/noise.jpg": encode_jpeg(spark, noise),
        "test/colour.jpg": encode_jpeg(spark, gradient(37, 50), progressive=True),
        "test/grey.jpg": encode_jpeg(spark, gradient(12, 9)[:, :, 0]),
        "test/dot.jpg": encode_jpeg(spark, gradient(1, 1)),
        "test/unlisted.jpg": sample_rows[1]["content"],
    }


@pytest.fixture(scope="module")
def picture_root(sound_files, tmp_path_factory):
    root = tmp_path_factory.mktemp("pictures")
    for path, content in sound_files.items():
        (root / path).parent.mkdir(exist_ok=True)
        (root / path).write_bytes(content)
    return root


@pytest.fixture(scope="module")
def true_pixels(spark, picture_root):
    decoded = (
        spark.read.format("image").load(f"{picture_root}/*").select("image.*").collect()
    )
    return {
        "/".join(row.origin.split("/")[-2:]): (
            np.frombuffer(row.data, np.uint8).reshape(row.height, row.width, -1)[
                :, :, ::-1
            ]
            * np.ones(3)
        )
        for row in decoded
    }


@pytest.fixture(scope="module")
def data_dir(sound_files, tmp_path_factory):
    # Add deliberately corrupt or misnamed files.
    valid_jpeg = sound_files["train/noise.jpg"]
    corrupt_files = {
        "train/empty.jpg": b"",
        "train/text.jpg": b"no picture",
        "train/header.jpg": valid_jpeg[:90],
        "test/cut.jpg": valid_jpeg[:-40],
    }
    files = {
        **sound_files,
        **corrupt_files,
        "train/loud.JPG": valid_jpeg,
        "train/part.jpg.tmp": valid_jpeg,
    }
    head = (
        "colours",
        "trainable",
        "sigmoid",
        ["red"],
        [[1.0, -1.0, 0.0]],
        [0.5],
        [0.0, 0.0, 2.0],
        1.0,
        [0.5],
    )
    return write_tables(
        tmp_path_factory.mktemp("picture_tables"),
        image_files=[(path, NOON, content) for path, content in files.items()],
        sample_submission=[
            (image_id, row_no, None) for row_no, image_id in enumerate(LISTED_IMAGES)
        ],
        model_heads=[head],
        network_bodies=[("relu", make_relu_onnx_model())],
    )


def decode(spark, contents):
    return decode_pictures(
        frame(spark, "content binary", [(content,) for content in contents])
    ).collect()


def test_decoder_matches_spark_image_source(spark, sound_files, true_pixels):
    for path, row in zip(sound_files, decode(spark, sound_files.values())):
        assert np.array_equal(
            np.frombuffer(row.rgb, np.uint8).reshape(row.height, row.width, 3),
            true_pixels[path],
        )


def test_decoder_reads_progressive_and_extended_files_and_fill_bytes(spark):
    baseline = encode_jpeg(spark, gradient(37, 50))
    frame_marker = b"\xff\xc0"
    variants = [
        encode_jpeg(spark, gradient(37, 50), progressive=True),
        baseline.replace(frame_marker, b"\xff\xc1"),
        baseline.replace(frame_marker, b"\xff" + frame_marker),
    ]
    assert b"\xff\xc2" in variants[0]
    baseline_row, *variant_rows, lossless_row = decode(
        spark, [baseline, *variants, baseline.replace(frame_marker, b"\xff\xc3")]
    )
    assert baseline_row.means == pytest.approx(
        gradient(37, 50).mean(axis=(0, 1)), abs=1.5
    )
    assert variant_rows == [baseline_row] * 3 and lossless_row.fault == "unsupported"


def test_decoder_rejects_truncated_files_and_handles_corrupt_bytes(spark):
    jpegs = [
        encode_jpeg(spark, gradient(37, 50), progressive)
        for progressive in (False, True)
    ]
    rng = random.Random(2)
    truncated = [jpeg[:length] for jpeg in jpegs for length in range(len(jpeg))]
    assert {row.fault for row in decode(spark, [None, *truncated])} == {"unreadable"}
    offsets = rng.choices(range(len(jpegs[0])), k=500)
    corrupted = [
        jpegs[0][:offset] + bytes([rng.choice([0, 255, 7])]) + jpegs[0][offset + 1 :]
        for offset in offsets
    ]
    assert all(
        row.fault or len(row.rgb) == 3 * row.width * row.height
        for row in decode(spark, corrupted)
    )


def test_decoded_output_is_independent_of_strip_height(spark, sound_files):
    files_df = frame(
        spark, "content binary", [(content,) for content in sound_files.values()]
    )
    assert (
        decode_pictures(files_df, strip_pixels=500).collect()
        == decode_pictures(files_df).collect()
    )


def test_tall_picture_is_not_redecoded_per_strip(spark):
    files_df = frame(
        spark, "content binary", [(make_solid_jpeg(1000, 20_000, (0, -1, 1)),)]
    )
    start_time = time.monotonic()
    assert decode_pictures(files_df, max_side=0, strip_pixels=1000).first().means == [
        218,
        104,
        15,
    ]
    # Restarting the decoder for every strip would decode 2 x 10^11 pixels.
    assert time.monotonic() - start_time < 60


def test_decoder_converts_cmyk_and_ycck_to_rgb(spark):
    def with_adobe_marker(content, transform):
        return (
            content[:2]
            + b"\xff\xee\x00\x0eAdobe\x00\x64"
            + bytes([0, 0, 0, 0, transform])
            + content[2:]
        )

    cmyk_jpeg = make_solid_jpeg(24, 40, (0, -1, 1, 1))
    contents = [
        cmyk_jpeg,
        with_adobe_marker(cmyk_jpeg, 0),
        with_adobe_marker(cmyk_jpeg, 2),
        cmyk_jpeg[:-20],
    ]
    cmyk, adobe_cmyk, ycck, truncated = decoded = decode(spark, contents)
    assert cmyk == adobe_cmyk and cmyk.means == [
        round(value * 192 / 255) for value in (128, 64, 192)
    ]
    assert ycck.means == [round((255 - value) * 192 / 255) for value in (218, 104, 15)]
    assert (
        cmyk.rgb == bytes(map(int, cmyk.means)) * (24 * 40)
        and truncated.fault == "unreadable"
    )
    files_df = frame(spark, "content binary", [(content,) for content in contents])
    assert decode_pictures(files_df, strip_pixels=170).collect() == decoded
    assert (
        decode_pictures(files_df, max_side=7, strip_pixels=170).first().rgb
        == cmyk.rgb[: 3 * 7 * 7]
    )


def test_max_side_downsamples_by_area_averaging(spark):
    noise = np.random.default_rng(3).integers(0, 256, (40, 70, 3))
    files_df = frame(spark, "content binary", [(encode_jpeg(spark, noise),)])
    full_size = decode_pictures(files_df).first()
    downsampled = decode_pictures(files_df, max_side=10, strip_pixels=210).first()
    assert downsampled[:5] == full_size[:5] and downsampled.rgb_width == 10
    block_means = (
        np.frombuffer(full_size.rgb, np.uint8)
        .reshape(10, 4, 10, 7, 3)
        .mean(axis=(1, 3))
    )
    np.testing.assert_allclose(
        np.frombuffer(downsampled.rgb, np.uint8).reshape(10, 10, 3),
        block_means,
        atol=0.5,
    )


def test_import_pictures_includes_every_file(spark, tmp_path):
    files = {
        "train/a.jpg": b"",
        "train/b c.jpg": b"b",
        "train/_c.jpg": b"c",
        "test/.d.jpg": b"d",
        "test/e.gz": b"e",
    }
    for path, content in files.items():
        (tmp_path / "de livered" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "de livered" / path).write_bytes(content)
    folders = [str(tmp_path / "de livered" / name) for name in ("train", "test")]
    imported_df = import_pictures(spark, str(tmp_path), folders=folders)
    assert {row.file_path: bytes(row.content) for row in imported_df.collect()} == files


def test_network_input_is_rendered_once_without_sending_pixels_to_python(
    spark, data_dir
):
    rendered_df = build_network_input(
        spark.read.parquet(f"{data_dir}/image_files.parquet"), range(3), 1, tiles=4
    )
    valid_df = rendered_df.filter("pixels is not null")
    plan_lines = valid_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("rgb" in line for line in plan_lines if "MapInArrow" in line)
    assert [
        sum(name in line for line in plan_lines)
        for name in ("picturedecoder", "viewrenderer")
    ] == [1, 1]
    assert {(row.tta_pass, row.mirrored is None) for row in valid_df.collect()} == {
        (0, True),
        (1, True),
        (2, False),
    }
