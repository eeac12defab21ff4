"""Tests for reading and importing CSV files written by Spark and by Python's csv module."""

import csv

import pytest

from labelloom.plans.ingest import import_csv
from labelloom.sources import label_files
from labelloom.sources.csv_files import NULL_TOKENS, read_csv, write_csv
from labelloom.sources.tables import validate_table_schemas
from tests.building import EDGE_CASE_TEXTS, frame, read_csv_parts

NUMBERED_TEXTS = [(str(index), text) for index, text in enumerate(EDGE_CASE_TEXTS)]
VERDICT_HEADER = ("row_no", "image_id", "origin", "label_name", "confidence")


def write_csv_file(path, records, line_end="\r\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(records)
    return str(path)


@pytest.fixture
def tiny_splits(spark):
    """Return a session with 256-byte input partitions, so that even small files are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 256)
    return session


@pytest.mark.parametrize("header", [True, False])
def test_round_trip_preserves_edge_case_text(spark, tmp_path, header):
    source_df = frame(spark, "key string, text string", NUMBERED_TEXTS)
    write_csv(source_df.repartition(len(EDGE_CASE_TEXTS)), str(tmp_path), header)
    expected = {key: text or "" for key, text in NUMBERED_TEXTS}
    assert (
        dict(
            read_csv(
                spark, str(tmp_path), dict(source_df.dtypes), header, keep_text=True
            ).collect()
        )
        == expected
    )
    if header:
        assert dict(read_csv_parts(tmp_path)[1]) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_class_table_preserves_text_and_parses_null_tokens(spark, tmp_path, line_end):
    descriptions_path = write_csv_file(
        tmp_path / "descriptions.csv",
        [("label_code", "description"), *NUMBERED_TEXTS],
        line_end,
    )
    classes_path = write_csv_file(
        tmp_path / "classes.csv", [["label_code"], ["3"], ["NA"]], line_end
    )
    expected = [
        (key, key == "3", text or "", None if text in NULL_TOKENS else text)
        for key, text in NUMBERED_TEXTS
    ]
    rows = label_files.read_class_table(
        spark, classes_path, descriptions_path
    ).collect()
    assert set(rows) == {*expected, ("NA", True, "", None)}


@pytest.mark.parametrize("header", ["key,text", '"key","text"'])
@pytest.mark.parametrize("cell", ["plain", "two\r\nlines"])
def test_read_csv_skips_blank_lines_in_crlf_files(spark, tmp_path, header, cell):
    (tmp_path / "file.csv").write_bytes(
        f'{header}\r\n1,"{cell}"\r\n\r\n2,\r\n3, x \r\n\r\n'.encode()
    )
    rows = read_csv(spark, str(tmp_path), {"key": "int", "text": "string"}).collect()
    assert sorted(rows) == [(1, cell), (2, None), (3, " x ")]


def test_load_verdicts_casts_columns_and_is_idempotent(spark, tmp_path):
    write_csv_file(
        tmp_path / "in/1.csv",
        [
            VERDICT_HEADER,
            (2**40, "001e5", "staff", " /c/A ", 1),
            (2, "N/A", "", "na", ""),
        ],
    )
    write_csv_file(
        tmp_path / "in/2.csv", [VERDICT_HEADER, (3, "image_id", "crowd", "nan", 0)]
    )
    for _ in range(2):
        rows = label_files.load_verdicts(
            spark, str(tmp_path / "in"), str(tmp_path / "table")
        ).collect()
        assert sorted(rows) == [
            (2, None, "na", None),
            (3, "image_id", None, 0),
            (2**40, "001e5", " /c/A ", 1),
        ]


def test_load_verdicts_rejects_files_missing_required_columns(spark, tmp_path):
    invalid_path = write_csv_file(
        tmp_path / "in/short.csv",
        [(*VERDICT_HEADER[:-1], "score"), (1, "a", "staff", "x", 1)],
    )
    with pytest.raises(ValueError, match="lacks the columns confidence"):
        label_files.load_verdicts(spark, invalid_path, str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()

    write_csv_file(
        tmp_path / "in/full.csv", [VERDICT_HEADER, *[(2, "b", "staff", "x", 1)] * 9]
    )
    with pytest.raises(ValueError, match="short.csv lacks the header"):
        label_files.load_verdicts(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()


def test_read_tuning_labels_treats_first_line_as_data(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "tuning.csv",
        [("007", " a\tB  a"), ("NA", "NULL"), ("", ""), ("#", " NA")],
    )
    rows = label_files.read_tuning_labels(spark, path).collect()
    assert sorted(rows) == [
        ("", [], 0),
        ("#", ["NA"], 1),
        ("007", ["a", "B", "a"], 3),
        ("NA", [], 0),
    ]


@pytest.mark.parametrize(
    ("text", "is_split"),
    [('a "quoted", plain cell', True), ("a cell of\ntwo lines", False)],
)
def test_large_files_are_split_unless_multiline(tiny_splits, tmp_path, text, is_split):
    records = [(index, text) for index in range(40)]
    path = write_csv_file(tmp_path / "large.csv", [("key", "text"), *records])
    df = read_csv(tiny_splits, path, {"key": "int", "text": "string"})
    assert sorted(df.collect()) == records
    assert (df.rdd.getNumPartitions() > 1) == is_split


def test_import_assigns_row_numbers_across_splits_and_files(tiny_splits, tmp_path):
    for name, row_numbers in (("a", range(30)), ("b", range(30, 90))):
        records = [
            (f"image{row_no}", "staff", "/c/x", row_no % 2) for row_no in row_numbers
        ]
        write_csv_file(
            tmp_path / f"in/{name}.csv",
            [("ImageID", "Source", "LabelName", "Confidence"), *records],
        )
    rows = import_csv(
        tiny_splits, str(tmp_path), table="human_labels", csv_path=str(tmp_path / "in")
    ).collect()
    assert sorted(rows) == [
        (row_no, f"image{row_no}", "staff", "/c/x", row_no % 2) for row_no in range(90)
    ]
    validate_table_schemas(tiny_splits, str(tmp_path), "human_labels")


def test_import_derives_submission_name_from_filename(spark, tmp_path):
    path = write_csv_file(
        tmp_path / "first try.csv", [("id", "labels"), ("x", ""), ("y", "NA")]
    )
    rows = import_csv(
        spark,
        str(tmp_path),
        table="submissions",
        csv_path=path,
        columns={"image_id": "id"},
    ).collect()
    assert sorted(rows) == [("first try", 0, "x", ""), ("first try", 1, "y", "NA")]
