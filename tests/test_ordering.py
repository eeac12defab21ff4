"""Compare distributed row numbering with an in-memory sort."""

import hashlib
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from labelloom import sizing
from labelloom.functions.seeded import shuffle_key
from labelloom.operators import ordering
from tests.building import frame

LENGTHS = {
    image_id: index % 5
    for index, image_id in enumerate(["", " ", "é", *map(str, range(700))])
}


def digest(image):
    return hashlib.md5(f"1234:{image}".encode()).hexdigest()


@pytest.fixture
def images(spark):
    return frame(spark, "image_id string, length int", LENGTHS.items())


def test_cumulative_offsets_match_running_total(images):
    offsets_df, total = ordering.assign_cumulative_offsets(
        images, shuffle_key(), F.col("length"), "start"
    )
    sorted_ids = sorted(LENGTHS, key=digest)
    expected_offsets = accumulate(
        (LENGTHS[image_id] for image_id in sorted_ids), initial=0
    )
    assert dict(offsets_df.select("image_id", "start").collect()) == dict(
        zip(sorted_ids, expected_offsets)
    )
    assert total == sum(LENGTHS.values())


@pytest.mark.parametrize("search_rows", [1, ordering.SEARCH_ROWS])
@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 3), Fraction(9, 10), Fraction(1)]
)
def test_find_digest_quantile_is_exact(images, monkeypatch, share, search_rows):
    monkeypatch.setattr(ordering, "SEARCH_ROWS", search_rows)
    monkeypatch.setattr(ordering, "SEARCH_DIGITS", 1)
    cutoff = ordering.find_digest_quantile(images, shuffle_key(), share)
    assert sum(digest(image_id) < cutoff for image_id in LENGTHS) == int(
        share * len(LENGTHS)
    )


@pytest.mark.parametrize("broadcast_rows", [1, sizing.MAX_BROADCAST_ROWS])
def test_row_numbering_handles_skewed_partition_and_sort_keys(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [("big", 7 if n % 2 else n * n - 50, f"{n * 37 % 601}") for n in range(600)]
    rows += [("a", 2**62, ""), ("c", 0, "")]
    df = frame(spark, "file string, row_no bigint, id string", rows)
    numbered_rows = ordering.add_row_number_by_columns(
        df, ["row_no", "id"], "place", within=["file"]
    ).collect()
    for file in ("a", "big", "c"):
        expected = [
            (*row, index)
            for index, row in enumerate(sorted(row for row in rows if row[0] == file))
        ]
        assert (
            sorted(tuple(row) for row in numbered_rows if row.file == file) == expected
        )
