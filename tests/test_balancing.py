"""Compare the parallel balanced sampler with a sequential reference implementation."""

import json
import random
from collections import Counter

import pytest

from labelloom.operators import balancing
from labelloom.operators.balancing import (
    Balance,
    aggregate_image_classes,
    generate_candidates,
    sample_balanced,
)
from labelloom.operators.classes import ClassSlice
from labelloom.plans.common_sql import LABEL_CTES
from labelloom.plans.resampling import balanced_sample
from labelloom.session import materialise
from tests.building import frame
from tests.comparing import fetch_sql_rows

NUM_CLASSES = 6


def admit_sequentially(candidates, balance):
    class_counts = [0] * NUM_CLASSES
    background_count = 0
    admitted = set()
    for pass_no in range(1, balance.max_passes + 1):
        for candidate in sorted(
            (row for row in candidates if row.pass_no == pass_no),
            key=lambda row: row.turn,
        ):
            if any(
                class_counts[index] >= balance.max_labels
                for index in candidate.label_idx
            ):
                continue
            background_count += not candidate.label_idx
            if (
                candidate.label_idx
                or background_count <= balance.background_per_class * NUM_CLASSES
            ):
                admitted.add((pass_no, candidate.image_id))
            for index in candidate.label_idx:
                class_counts[index] += 1
        if min(class_counts) >= balance.min_labels:
            break
    return admitted, class_counts


@pytest.mark.parametrize(
    ("balance", "offers_at_once"),
    [
        pytest.param(
            Balance(40, 40), balancing.OFFERS_AT_ONCE, id="runs out of passes"
        ),
        pytest.param(
            Balance(6, 30), 70, id="stops early, in blocks shorter than a pass"
        ),
        pytest.param(
            Balance(1200, 1200, background_per_class=1),
            balancing.OFFERS_AT_ONCE,
            id="high caps",
        ),
    ],
)
def test_sample_matches_sequential_reference(
    spark, monkeypatch, balance, offers_at_once
):
    monkeypatch.setattr(balancing, "OFFERS_AT_ONCE", offers_at_once)
    rng = random.Random(3)
    rows = [
        (str(n), rng.choices(range(5), [30, 12, 6, 3, 1], k=rng.randint(0, 4)))
        for n in range(120)
    ]
    images_df = frame(
        spark,
        "image_id string, label_idx array<int>",
        [*rows, ("rare", [5]), ("repeats", [1] * 50)],
    )
    labels_df = images_df.selectExpr(
        "image_id", "posexplode_outer(label_idx) as (row_no, class_idx)"
    )
    image_classes_df = materialise(aggregate_image_classes(labels_df))
    sample_df, class_counts = sample_balanced(
        image_classes_df, NUM_CLASSES, balance, seed=9
    )
    candidates = generate_candidates(
        images_df, range(1, balance.max_passes + 1), balance, seed=9
    ).collect()
    admitted, expected_counts = admit_sequentially(candidates, balance)
    assert sorted(sample_df.select("pass_no", "image_id").collect()) == sorted(admitted)
    assert class_counts == expected_counts


def test_job_returns_slice_labels_and_reports_class_counts(
    spark, awkward_dir, tmp_path
):
    images = fetch_sql_rows(
        awkward_dir, f"with {LABEL_CTES} select * from images where subset = 'train'"
    )
    expected = {
        row["image_id"]: [
            code for code, i in zip(row["labels"], row["label_idx"]) if i < 8
        ]
        for row in images
    }
    options = {"class_slice": ClassSlice("trainable", 0, 8), "balance": Balance(50, 80)}
    rows = balanced_sample(spark, awkward_dir, str(tmp_path), **options).collect()
    assert all(row.slice_labels == expected[row.image_id] for row in rows)
    assert sum(not row.slice_labels for row in rows) == 80
    class_counts = json.loads((tmp_path / "report.json").read_text())["tallies"]
    assert class_counts == Counter(code for row in rows for code in row.slice_labels)
    assert len(class_counts) == 8 and min(class_counts.values()) >= 50
