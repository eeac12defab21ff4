"""Tests for listing and importing image folders on disk. The corrupt and misnamed files are synthetic."""

import hashlib
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelloom.plans.ingest import import_picture_folders
from labelloom.sources import picture_folders
from labelloom.sources.picture_folders import (
    PictureFolders,
    list_picture_folders,
    read_picture_folders,
)
from tests.building import make_solid_jpeg
from tests.watching import get_exchange_columns

VALID_JPEG = make_solid_jpeg(9, 9)
PICTURES = {
    **{f"train/{index}.jpg": VALID_JPEG for index in range(40)},
    "train/empty.jpg": b"",
    "train/_hidden.jpg": VALID_JPEG[:30],
    "test/.dot.jpg": b"text",
    "test/größe 100%:[1].jpg": VALID_JPEG,
}
IGNORED_FILES = {
    "train/loud.JPG": VALID_JPEG,
    "test/part.jpg.tmp": VALID_JPEG,
    "loose.jpg": VALID_JPEG,
    "train/folder.jpg/deep.jpg": VALID_JPEG,
}


@pytest.fixture
def root(tmp_path):
    for path, content in (PICTURES | IGNORED_FILES).items():
        (tmp_path / "the root" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "the root" / path).write_bytes(content)
    return tmp_path / "the root"


def test_lists_single_folder_in_parallel_without_reading_content(spark, root):
    # A 1 TiB sparse file, far too large to read during a test run.
    with (root / "train/huge.jpg").open("wb") as file:
        file.truncate(1 << 40)
    listing_df = list_picture_folders(spark, str(root / "train"), ending=".jpg")
    rows = listing_df.withColumn("task", F.spark_partition_id()).collect()
    sizes = {
        path: len(content)
        for path, content in PICTURES.items()
        if path.startswith("train/")
    }
    assert sorted((row.file_path, row.n_bytes) for row in rows) == sorted(
        (sizes | {"train/huge.jpg": 1 << 40}).items()
    )
    assert len({row.task for row in rows}) == 3


def test_data_source_reads_content_when_in_schema(spark, root):
    spark.dataSource.register(PictureFolders)
    reader = (
        spark.read.format("picture_folders")
        .schema("content binary, file_path string")
        .option("listers", 2)
    )
    actual = {
        path: content
        for content, path in reader.load((root / "test").as_uri()).collect()
    }
    assert actual == {
        path: content
        for path, content in (PICTURES | IGNORED_FILES).items()
        if path.startswith("test/")
    }


def test_shuffle_excludes_file_content(spark, root):
    files_df = read_picture_folders(
        spark, str(root / "train"), str(root / "test"), ending=".jpg"
    )
    assert "content" not in get_exchange_columns(files_df)
    assert [row.file_path for row in files_df.collect()] == sorted(PICTURES)


def test_reimport_appends_new_files_and_rejects_modified_files(spark, root, tmp_path):
    data_dir = str(tmp_path / "data")
    import_picture_folders(spark, data_dir, root=str(root))
    for path in ("train/0.jpg", "train/new.jpg"):
        (root / path).write_bytes(VALID_JPEG)
    assert (
        import_picture_folders(spark, data_dir, root=str(root)).count()
        == len(PICTURES) + 1
    )
    (root / "train/1.jpg").write_bytes(b"")
    with pytest.raises(ValueError, match="train/1.jpg differs"):
        import_picture_folders(spark, data_dir, root=str(root))


def test_import_returns_no_rows_for_empty_root_and_rejects_missing_root(
    spark, tmp_path
):
    (tmp_path / "bare").mkdir()
    assert (
        import_picture_folders(
            spark, str(tmp_path / "data"), root=str(tmp_path / "bare")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no folder"):
        import_picture_folders(
            spark, str(tmp_path / "data"), root=str(tmp_path / "absent")
        )


def read_in_one_task(folder):
    source = PictureFolders({"path": folder.as_uri(), "listers": "1"})
    reader = source.reader(
        StructType.fromDDL(
            "file_path string, modified_at timestamp_ntz, content binary"
        )
    )
    return reader.read(*reader.partitions())


def test_listing_uses_all_cores_when_folder_sizes_are_skewed(spark, root):
    listing_df = list_picture_folders(spark, str(root / "train"), str(root / "test"))
    rows = listing_df.select("file_path", F.spark_partition_id()).collect()
    assert (
        len({partition_id for path, partition_id in rows if path.startswith("train/")})
        == 3
    )


def test_reader_prefetches_files_in_groups(spark, tmp_path, monkeypatch):
    fadvise_calls = []
    monkeypatch.setattr(os, "posix_fadvise", lambda fd, *_: fadvise_calls.append(fd))
    monkeypatch.setattr(picture_folders, "BYTES_PER_BATCH", 1)
    for index in range(200):
        (tmp_path / f"{index}.jpg").write_bytes(VALID_JPEG)
    batches = read_in_one_task(tmp_path)
    assert next(batches).num_rows == 1 and len(fadvise_calls) == 64
    assert len(list(batches)) == 199 and len(fadvise_calls) == 200


def test_reader_preserves_content_and_mtime_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(picture_folders, "BYTES_PER_BATCH", 300_000)
    monkeypatch.setattr(picture_folders, "FILES_PER_BATCH", 70)
    expected = {}
    for index in range(150):
        file = tmp_path / f"{index}.jpg"
        content = b"%03d" % index * (index % 5 * 20_000)
        file.write_bytes(content)
        os.utime(file, ns=(0, 1000 * index + 999))
        expected[f"{tmp_path.name}/{file.name}"] = (
            datetime(1970, 1, 1, microsecond=index),
            content,
        )
    batches = list(read_in_one_task(tmp_path))
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert sorted(rows) == sorted((path, *values) for path, values in expected.items())
    assert max(batch.nbytes for batch in batches) < 600_000
