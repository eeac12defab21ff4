"""Test approximate reports against exact counts."""

import pytest

from labelloom.plans import exploration
from tests.comparing import collect_rows, fetch_sql_rows

ALL_LABELS_SQL = """(select 'human' as label_source, image_id, label_name from human_labels
               union all select 'machine', image_id, label_name from machine_labels)"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    estimates = {
        row.pop("label_source"): row
        for row in collect_rows(exploration.approx_label_cardinality(spark, data_dir))
    }
    assert estimates.keys() == {"human", "machine", "both"}
    for source, estimate in estimates.items():
        (exact_counts,) = fetch_sql_rows(
            data_dir,
            f"""select count(*) as label_rows, count(distinct image_id) as images,
                       count(distinct label_name) as classes,
                       count(distinct image_id || chr(1) || label_name) as pairs
                from {ALL_LABELS_SQL} where '{source}' in (label_source, 'both')""",
        )
        assert estimate["label_rows"] == exact_counts["label_rows"]
        assert estimate == pytest.approx(exact_counts, rel=0.05)


def test_frequent_class_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = fetch_sql_rows(
        data_dir,
        f"""select label_source, label_name, count(*) as size,
                   sum(size) over (partition by label_source)::bigint as total
            from {ALL_LABELS_SQL} where label_name is not null group by label_source, label_name""",
    )
    estimates = {
        row[:2]: row
        for row in exploration.approx_frequent_classes(spark, data_dir).collect()
    }
    for source, label, count, total in (row.values() for row in exact_counts):
        if row := estimates.pop((source, label), None):
            assert row.total_rows == total and count >= total / 1000 >= abs(
                row.estimated_rows - count
            )
        else:
            assert count < total / 500
    assert not estimates
