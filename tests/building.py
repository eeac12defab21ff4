"""Test data builders. All ids, labels, descriptions and corrupt files are synthetic."""

import csv
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from labelloom.operators.labels import BLOCKED_IMAGE_IDS
from labelloom.sources.tables import (
    COLUMNS,
    ddl_to_arrow_schema,
    get_table_schema,
    table_path,
)

NOON = datetime(2024, 5, 1, 12)
CLASSES = [f"/c/{i:03d}" for i in range(130)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    " NaN",
    'say "when", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    "\n",
    "#hash",
    "  padded  ",
    "größe 大小 🙂",
    "long " * 400,
]


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = ddl_to_arrow_schema(ddl)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table to `data_dir` as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            make_arrow_table(get_table_schema(table), rows_by_table.get(table, [])),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def read_csv_parts(csv_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files in filename order and return their shared header and records."""
    headers, records = set(), []
    for part in sorted(csv_dir.glob("part-*.csv")):
        with part.open(newline="") as file:
            header, *part_records = csv.reader(file)
        headers.add(tuple(header))
        records += part_records
    assert len(headers) == 1
    return list(headers.pop()), records


def encode_jpeg(
    spark: SparkSession, pixels: np.ndarray, progressive: bool = False
) -> bytes:
    """Encode greyscale (height x width) or RGB pixels with the JVM's JPEG encoder, which uses chroma subsampling."""
    java, (height, width) = spark._jvm.java, pixels.shape[:2]
    image_class = java.awt.image.BufferedImage
    image = image_class(
        width,
        height,
        image_class.TYPE_BYTE_GRAY if pixels.ndim == 2 else image_class.TYPE_3BYTE_BGR,
    )
    image.getRaster().setDataElements(
        0, 0, width, height, pixels.astype(np.uint8).tobytes()
    )
    imageio = spark._jvm.javax.imageio
    output = java.io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(output)
    writer = imageio.ImageIO.getImageWritersByFormatName("jpg").next()
    options = imageio.plugins.jpeg.JPEGImageWriteParam(None)
    options.setProgressiveMode(int(progressive))
    _invoke_via_public_class(
        spark, "javax.imageio.ImageWriter", writer, "setOutput", stream
    )
    _invoke_via_public_class(
        spark,
        "javax.imageio.ImageWriter",
        writer,
        "write",
        None,
        imageio.IIOImage(image, None, None),
        options,
    )
    stream.close()
    return bytes(output.toByteArray())


def make_solid_jpeg(width: int, height: int, dc_steps: Sequence[int] = (0,)) -> bytes:
    """Build a solid-colour JPEG of any size from raw bytes. A DC step of -1, 0 or 1 sets a channel to 64, 128 or 192.

    The DC Huffman codes are 0 for a zero difference and 10 for a ten-bit one. The only AC code is 0 for end of block.
    """

    def encode_segment(marker: int, *payload: int) -> bytes:
        return bytes([0xFF, marker, *divmod(len(payload) + 2, 256), *payload])

    channels = range(1, len(dc_steps) + 1)
    size = (*divmod(height, 256), *divmod(width, 256))
    header = [
        encode_segment(0xDB, 0, *[1] * 64),
        encode_segment(
            0xC0,
            8,
            *size,
            len(channels),
            *(value for channel in channels for value in (channel, 0x11, 0)),
        ),
        encode_segment(0xC4, 0x00, 1, 1, *[0] * 14, 0, 10),
        encode_segment(0xC4, 0x10, 1, *[0] * 15, 0),
        encode_segment(
            0xDA,
            len(channels),
            *(value for channel in channels for value in (channel, 0)),
            0,
            63,
            0,
        ),
    ]
    bits = "".join(
        {0: "00", 1: "1010000000000", -1: "1001111111110"}[step] for step in dc_steps
    ).ljust(56, "0")
    first_blocks = int(bits, 2).to_bytes(7, "big").replace(b"\xff", b"\xff\x00")
    zero_blocks = bytes(
        math.ceil(width / 8) * math.ceil(height / 8) * len(channels) // 4 + 1
    )
    return b"".join([b"\xff\xd8", *header, first_blocks, zero_blocks, b"\xff\xd9"])


def _invoke_via_public_class(
    spark: SparkSession, public_class: str, target, method_name: str, *args
) -> None:
    """Invoke a method by reflection on a public class, because the JVM denies access to the class of `target`."""
    lang = spark._jvm.java.lang
    methods = lang.Class.forName(public_class).getMethods()
    method = next(
        m
        for m in methods
        if m.getName() == method_name and m.getParameterCount() == len(args)
    )
    java_args = spark.sparkContext._gateway.new_array(lang.Object, len(args))
    java_args[:] = args
    method.invoke(target, java_args)


def make_relu_onnx_model() -> bytes:
    """Build a single-ReLU ONNX backbone from raw protobuf fields. Its pooled features are the per-channel means."""

    def encode_field(field_number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return bytes([field_number << 3, value])
        return bytes([field_number << 3 | 2, len(value)]) + value

    def encode_value_info(name: bytes) -> bytes:
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1))
        )

    node = encode_field(1, b"x") + encode_field(2, b"y") + encode_field(4, b"Relu")
    graph = (
        encode_field(1, node)
        + encode_field(2, b"body")
        + encode_field(11, encode_value_info(b"x"))
        + encode_field(12, encode_value_info(b"y"))
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )


def _make_human_labels(rng: random.Random, image_ids: list[str]) -> list[tuple]:
    """Generate skewed label rows, where one image and one class each account for about a third of the rows."""
    image_pool = (
        image_ids
        + ["crowded"] * (len(image_ids) // 2)
        + [None, "", "0012", "1e5", "NA", *BLOCKED_IMAGE_IDS]
    )
    label_pool = (
        CLASSES
        + CLASSES[:12] * 6
        + CLASSES[:1] * 100
        + [None, "", "NA", "/C/000", " /c/001", "/c/other"]
    )
    row_numbers = rng.sample(range(-500, 10_000), 2398) + [2**40, 2**62]
    return [
        (
            row_no,
            rng.choice(image_pool),
            rng.choice(["staff", "staff", "staff", "crowd", None]),
            rng.choice(label_pool),
            rng.choice([1, 1, 1, 0, None]),
        )
        for row_no in row_numbers
    ]


def _make_label_strings(rng: random.Random, count: int) -> list[str | None]:
    edge_cases = [
        None,
        "",
        " \t ",
        "NA",
        "/C/000 /c/001",
        "/c/other /c/other",
        "\t/c/002  /c/002\n/c/000\v/c/003\f ",
    ]
    edge_cases.append(" ".join(CLASSES))
    return edge_cases + [
        " ".join(rng.choices(CLASSES[:16], k=rng.randint(1, 4)))
        for _ in range(count - len(edge_cases))
    ]


def _make_model_heads(rng: random.Random) -> list[tuple]:
    def sample_vector(count: int) -> list[float]:
        return [rng.randint(-8, 8) / 16 for _ in range(count)]

    def make_head(
        name: str, cls_type: str, activation: str, classes: list[str]
    ) -> tuple:
        weights = [sample_vector(32) for _ in classes]
        bias = sample_vector(len(classes))
        weights[1], bias[1] = weights[0], bias[0]
        return (
            name,
            cls_type,
            activation,
            classes,
            weights,
            bias,
            sample_vector(32),
            1.5,
            [0.5, *(abs(x) for x in bias[1:])],
        )

    shared_classes = CLASSES[:11][::-1] + CLASSES[-2:]
    return [
        *(
            make_head(name, "trainable", "softmax", shared_classes)
            for name in ("net_a", "net_b", "net_c")
        ),
        make_head("net_full", "trainable", "softmax", CLASSES[1:] + CLASSES[:1]),
        make_head("slice_lo", "tuning", "sigmoid", CLASSES[:6]),
        make_head("slice_hi", "tuning", "sigmoid", CLASSES[5:10]),
        make_head("never_run", "tuning", "sigmoid", CLASSES[:3]),
    ]


def _make_vectors(rng: random.Random, length: int) -> list[list]:
    """Generate a pool of vectors, about a fifth of which are invalid or extreme."""
    valid = [[rng.randint(-12, 12) / 4 for _ in range(length)] for _ in range(40)]
    invalid = [
        [value, *valid[0][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return valid + invalid + [[], valid[1][1:], valid[2] + [0.0], [0.0] * length]


def _make_model_outputs(
    rng: random.Random, heads: list[tuple], image_ids: list[str]
) -> list[tuple]:
    tta_passes = {
        "net_a": (0, 1, 2, 5),
        "net_b": (0, 1),
        "net_c": (0,),
        "net_full": (0,),
        "slice_lo": (0, 1),
        "slice_hi": (0, 1),
    }
    rows = []
    for name, _, _, classes, *_ in heads:
        pool = _make_vectors(rng, len(classes)) + [
            [800.0, -800.0] + [-0.0] * (len(classes) - 2)
        ]
        rows += [
            (
                image_id,
                name,
                tta_pass,
                rng.choice(pool),
                math.nan if name == "net_c" else rng.random() * 4,
                NOON,
            )
            for image_id in image_ids
            for tta_pass in tta_passes.get(name, ())
            if rng.random() < 0.9
        ]
    return rows + rng.sample(rows, 50) + rows[:1] * (len(rows) // 2)


def _make_validation_log(rng: random.Random) -> list[tuple]:
    scores = [None, math.nan, -0.5, -0.25, 0.0, 0.25, 0.5, 0.5, 0.75]
    rows = [
        (run, iteration, "multi_label", run % 3 == 0, rng.choice(scores), 1.0, NOON)
        for run in range(40)
        for iteration in rng.sample(
            [0, 1, 100, 65_535, 65_536, 70_000, 900_000, 2**31 - 1], rng.randint(1, 8)
        )
    ]
    return rows + rng.sample(rows, 40)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table, with nulls, duplicates, ties, hot keys, unusual text and extreme values."""
    rng = random.Random(7)
    train_ids = [f"{i:016x}" for i in range(400)]
    test_ids = [f"test{i:02d}" for i in range(40)]
    heads = _make_model_heads(rng)
    features = _make_vectors(rng, 32)
    feature_rows = [
        (image_id, rng.choice(features))
        for image_id in train_ids[5:] + test_ids[2:] + ["unlisted"]
    ]
    image_paths = [f"train/{image_id}.jpg" for image_id in train_ids[9:]] + [
        f"test/{image_id}.jpg" for image_id in test_ids[3:]
    ]
    mismatched_paths = [
        f"train/{train_ids[0]}.JPG",
        f"test/{train_ids[1]}.jpg",
        f"test/{test_ids[0]}.jpg.tmp",
    ]
    ids_by_submission = {
        "sub_a": test_ids,
        "sub_b": test_ids[5:] + ["unlisted"],
        "sub_c": test_ids[:-3],
        "a b+c%/é": test_ids[:9],
    }
    return {
        "human_labels": _make_human_labels(rng, train_ids),
        "machine_labels": [
            (row[1], row[3], 0.7)
            for row in _make_human_labels(rng, train_ids[300:] + test_ids)
        ],
        "trainable_classes": [(code,) for code in CLASSES + ["/c/unused"]],
        "class_descriptions": list(zip(CLASSES[1:], EDGE_CASE_TEXTS))
        + [("/c/other", "not trainable")],
        "tuning_labels": list(
            zip(test_ids[:29] + ["unlisted"], _make_label_strings(rng, 30))
        ),
        "tuning_order": [
            (image_id, 7 * i % 31)
            for i, image_id in enumerate(test_ids[:29] + ["unlisted"])
        ],
        "sample_submission": [
            (image_id, 2**i - 9, None)
            for i, image_id in enumerate(rng.sample(test_ids, 40))
        ],
        "submissions": [
            (name, rng.randint(0, 12), image_id, labels)
            for name, image_ids in ids_by_submission.items()
            for image_id, labels in zip(
                rng.sample(image_ids, len(image_ids)),
                _make_label_strings(rng, len(image_ids)),
            )
        ],
        "image_files": [
            (path, NOON, b"not a picture") for path in image_paths + mismatched_paths
        ],
        "image_features": feature_rows + feature_rows[-20:] * 10,
        "model_heads": heads,
        "model_outputs": _make_model_outputs(rng, heads, test_ids[1:] + ["unlisted"]),
        "validation_log": _make_validation_log(rng),
    }
