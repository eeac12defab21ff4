"""Tests for fetching pictures through the index and for content-addressed features."""

import random
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labelloom import sizing
from labelloom.operators import loading
from labelloom.operators.pictures import iter_row_dicts
from labelloom.plans.project import Project
from labelloom.sources import picture_index
from labelloom.sources.picture_decoder import decode_pictures
from labelloom.sources.picture_index import fetch_content, index_pictures
from labelloom.sources.tables import get_table_schema
from tests.building import make_arrow_table, encode_jpeg, make_solid_jpeg, frame
from tests.watching import (
    get_exchange_columns,
    measure_shuffle_bytes,
    session_without_auto_broadcast,
)

DARK, GREY, LIGHT = (make_solid_jpeg(8, 8, [step]) for step in (-1, 0, 1))


def write_files(path, files, **layout):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(get_table_schema("scene_files"), files.items()), path, **layout
    )


def spy_on_decode_counts(monkeypatch, module):
    """Patch `module.decode_pictures` and return a list that records the non-null picture count of each call."""
    counts = []

    def decode_spy(df, **options):
        counts.append(df.filter("content is not null").count())
        return decode_pictures(df, **options)

    monkeypatch.setattr(module, "decode_pictures", decode_spy)
    return counts


def test_fetch_content_handles_any_parquet_layout_and_row_order(spark, tmp_path):
    rng, contents = random.Random(1), {}
    layouts = [
        {},
        {"row_group_size": 7, "use_dictionary": False, "compression": "zstd"},
        {
            "row_group_size": 25,
            "write_page_index": True,
            "data_page_size": 1,
            "write_batch_size": 3,
        },
        {
            "write_page_index": True,
            "data_page_size": 900,
            "write_batch_size": 1,
            "data_page_version": "2.0",
        },
    ]
    for part_idx, layout in enumerate(layouts):
        # Synthetic bytes are enough because fetching does not require valid pictures.
        files = {
            f"train/{part_idx}-{n}.jpg": rng.choice(
                [None, b"", rng.randbytes(200), DARK]
            )
            for n in range(60)
        }
        write_files(
            tmp_path / "a table" / f"{part_idx}.parquet",
            {"train/notes.txt": b"", **files},
            **layout,
        )
        contents |= files
    index_df = index_pictures(spark, str(tmp_path / "a table"), str(tmp_path / "index"))
    is_valid = {path: content == DARK for path, content in contents.items()}
    assert {row.file_path: row.fault is None for row in index_df.collect()} == is_valid

    duplicated_df = index_df.union(index_df).coalesce(1)
    for ordered_df in (
        duplicated_df.sortWithinPartitions("stored_in", "stored_row"),
        duplicated_df.sortWithinPartitions(F.rand(1)),
    ):
        fetched = ordered_df.select("file_path", fetch_content(spark)).collect()
        assert len(fetched) == 2 * len(contents) and all(
            content == contents[path] for path, content in fetched
        )


def test_reindexing_decodes_only_changed_content(spark, tmp_path, monkeypatch):
    decode_counts = spy_on_decode_counts(monkeypatch, picture_index)
    table_dir = tmp_path / "table"

    def index_and_get_faults():
        return dict(
            index_pictures(spark, str(table_dir), str(tmp_path / "index"))
            .select("file_path", "fault")
            .collect()
        )

    write_files(table_dir / "0.parquet", {"a.jpg": DARK, "b.jpg": b""})
    write_files(table_dir / "1.parquet", {"c.jpg": GREY, "d.jpg": GREY[:-9]})
    assert (
        index_and_get_faults()
        == index_and_get_faults()
        == {"a.jpg": None, "b.jpg": "unreadable", "c.jpg": None, "d.jpg": "unreadable"}
    )
    write_files(
        table_dir / "1.parquet", {"d.jpg": LIGHT, "moved.jpg": GREY, "e.jpg": b""}
    )
    (table_dir / "0.parquet").unlink()
    assert index_and_get_faults() == {
        "d.jpg": None,
        "moved.jpg": None,
        "e.jpg": "unreadable",
    }
    assert decode_counts == [4, 1]


def test_stale_index_raises_error(spark, tmp_path):
    write_files(tmp_path / "table/0.parquet", {"a.jpg": DARK})
    index_df = index_pictures(spark, str(tmp_path / "table"), str(tmp_path / "index"))
    write_files(tmp_path / "table/0.parquet", {"b.jpg": GREY})
    with pytest.raises(Exception, match="is not the sound picture that was indexed"):
        loading.with_network_input(
            loading.build_unaugmented_requests(index_df), 4
        ).collect()


def test_skewed_requests_shuffle_no_content_and_decode_each_picture_once_per_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    session = session_without_auto_broadcast(spark)
    noise = np.random.default_rng(1).integers(0, 256, (12, 600, 600))
    files = {
        f"{i:02d}.jpg": encode_jpeg(spark, pixels) for i, pixels in enumerate(noise)
    }
    write_files(tmp_path / "table/0.parquet", files)
    index_df = index_pictures(session, str(tmp_path / "table"), str(tmp_path / "index"))
    requests_df = index_df.withColumn(
        "view_seed", F.expr("explode(sequence(1L, if(file_path = '05.jpg', 68, 2)))")
    )

    rendered_df = loading.with_network_input(requests_df, 8).withColumn(
        "task", F.spark_partition_id()
    )
    assert set(get_exchange_columns(rendered_df)) <= set(requests_df.columns)
    assert (
        measure_shuffle_bytes(session, rendered_df.collect)
        < min(map(len, files.values())) / 10
    )
    assert np.bincount([row.task for row in rendered_df.collect()]).tolist() == [
        30,
        30,
        30,
    ]
    decode_counts = spy_on_decode_counts(monkeypatch, loading)
    loading.with_network_input(requests_df, 8)
    assert decode_counts == [len(files) + 2]


def test_content_is_not_shuffled_when_test_list_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    session = session_without_auto_broadcast(spark)
    files = {f"test/{n}.jpg": random.Random(n).randbytes(90_000) for n in range(5)}
    write_files(tmp_path / "scene_files.parquet", files)
    image_ids_df = frame(session, "image_id string", [("1",), ("3",), ("absent",)])
    fetched = []

    def fetch():
        fetched.extend(
            Project(session, str(tmp_path))
            .test_files(image_ids_df, "scene_files")
            .collect()
        )

    assert measure_shuffle_bytes(session, fetch) < 9000
    assert fetched == [(path, files[path]) for path in ("test/1.jpg", "test/3.jpg")]


def test_iter_row_dicts_does_not_materialize_entire_batch(spark):
    batches = make_arrow_table(
        "number int, rgb binary", [(number, bytes(50_000)) for number in range(200)]
    ).to_batches()
    tracemalloc.start()
    try:
        assert [row["number"] for row in iter_row_dicts(batches)] == list(range(200))
        assert tracemalloc.get_traced_memory()[1] < 1_000_000
    finally:
        tracemalloc.stop()
