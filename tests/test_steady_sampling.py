"""Test that consistent weighted sampling follows the weights and is stable under population changes."""

from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelloom.operators import steady_sampling
from labelloom.operators.steady_sampling import sample_weighted_consistent
from tests.building import frame
from tests.comparing import assert_near_expectation, run_concurrently
from tests.watching import measure_shuffle_rows

WEIGHTS = {
    "light": 0.25,
    "plain": 1.0,
    "heavy": 300.0,
    "hot": 900.0,
    "zero": 0.0,
    "negative": -1.0,
    "unknown": None,
}


def make_population_df(spark, count, weight_expr="1 + id % 7"):
    return spark.range(count).selectExpr(
        "id", "string(id) as image_id", f"{weight_expr} as weight"
    )


def drawn(images, draws, seed=1):
    rows = sorted(
        sample_weighted_consistent(images, F.col("weight"), draws, seed)
        .select("draw_no", "image_id", "turn")
        .collect()
    )
    assert [row.draw_no for row in rows] == list(range(len(rows)))
    return [row[1:] for row in rows]


def test_sample_segments_follow_weights_and_adjacent_draws_are_independent(spark):
    sample = drawn(
        frame(spark, "image_id string, weight double", WEIGHTS.items()), 40_000
    )
    assert len(set(sample)) == 40_000
    image_ids = [image_id for image_id, _ in sample]
    positive_weights = {image_id: w for image_id, w in WEIGHTS.items() if (w or 0) > 0}
    probabilities = {
        image_id: weight / sum(positive_weights.values())
        for image_id, weight in positive_weights.items()
    }
    assert set(image_ids) == set(probabilities)
    for segment in (image_ids, image_ids[:3000], image_ids[-3000:]):
        for image_id, probability in probabilities.items():
            assert_near_expectation(segment.count(image_id), probability * len(segment))
    for (first, second), count in Counter(zip(image_ids[::2], image_ids[1::2])).items():
        assert_near_expectation(
            count, probabilities[first] * probabilities[second] * 20_000
        )


def test_draw_counts_per_image_follow_poisson_distribution(spark):
    draw_counts = np.bincount(
        [
            int(image_id)
            for image_id, _ in drawn(make_population_df(spark, 30_000, "1"), 15_000)
        ],
        minlength=30_000,
    )
    for observed, probability in zip(
        np.bincount(draw_counts),
        np.exp(-0.5) * np.array([1, 1 / 2, 1 / 8, 1 / 48, 1 / 384]),
    ):
        assert_near_expectation(observed, 30_000 * probability)


def test_draws_are_stable_under_population_sample_size_and_partitioning_changes(spark):
    images = make_population_df(spark, 3000)
    variants = [images, images.repartition(5), images.filter("id % 50 != 0")]
    variants.append(
        images.withColumn("weight", F.expr("if(id % 50 = 0, weight / 3, weight)"))
    )
    runs = [partial(drawn, df, 1000) for df in variants] + [
        partial(drawn, images, 90, seed) for seed in (1, 2)
    ]
    baseline, repartitioned, filtered, reweighted, small_sample, reseeded = (
        run_concurrently(*runs)
    )
    assert (
        repartitioned == baseline
        and small_sample == baseline[:90]
        and len(set(reseeded) & set(small_sample)) < 9
    )
    unaffected = [draw for draw in baseline if int(draw[0]) % 50]
    assert 950 < len(unaffected) < 1000 == len(filtered) == len(reweighted)
    for sample in (filtered, reweighted):
        assert [draw for draw in sample if int(draw[0]) % 50][
            : len(unaffected)
        ] == unaffected


def test_sample_is_independent_of_oversampling_margin_and_chunk_size(
    spark, monkeypatch
):
    expected = drawn(make_population_df(spark, 5), 400)
    monkeypatch.setattr(steady_sampling, "SPARE_DEVIATIONS", -12)
    monkeypatch.setattr(steady_sampling, "CELLS_AT_ONCE", 7)
    assert drawn(make_population_df(spark, 5), 400) == expected


def test_only_sampled_rows_are_shuffled(spark):
    assert (
        measure_shuffle_rows(
            spark, partial(drawn, make_population_df(spark, 200_000), 100)
        )
        < 300
    )


def test_returns_no_rows_for_zero_weight_or_draws_and_rejects_non_finite_weights(spark):
    cases = [
        (make_population_df(spark, 0), 5),
        (make_population_df(spark, 9, "0"), 5),
        (make_population_df(spark, 9), 0),
    ]
    assert run_concurrently(*(partial(drawn, *case) for case in cases)) == [[]] * 3
    with pytest.raises(ValueError, match="finite"):
        drawn(make_population_df(spark, 9, "double('nan')"), 5)
