"""Weighted sampling with replacement, and per-epoch resampling by inverse frequency."""

import random
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.seeded import random_int_below, shuffle_key
from labelloom.functions.weights import inverse_frequency_weight
from labelloom.operators.ordering import assign_cumulative_offsets
from labelloom.sizing import broadcast_by_row_count

# The epoch size, and the two class frequency columns from which an epoch's weights can be derived.
SAMPLES_PER_EPOCH = 102_400
WEIGHT_COLUMNS = ("rare_counts", "avg_counts")

# Fixed-point scale for converting weights to integers, so that sums are exact in any order.
WEIGHT_SCALE = 1 << 16


def sample_weighted(
    images: DataFrame,
    weight: Column,
    draws: int,
    seed: int,
    epochs: Sequence[int] = (0,),
) -> DataFrame:
    """Sample `draws` rows per epoch from `images`, independently and with replacement, in proportion to `weight`.

    Each image covers an interval of the cumulative weight range, and each draw is a random point in that range. The
    range is split into buckets of about one point each, which turns the interval lookup into an equi-join.

    Returns the sampled rows with `epoch` and `draw_no`, or no rows if no weight is positive. `images` is read twice.
    """
    weighted = images.withColumn("_ticks", F.ceil(weight * WEIGHT_SCALE)).filter(
        "_ticks > 0"
    )
    intervals, total_weight = assign_cumulative_offsets(
        weighted, shuffle_key(f"line:{seed}"), F.col("_ticks"), "_start"
    )
    total_draws = draws * len(epochs) if total_weight else 0
    bucket_width = total_weight // max(total_draws, 1) + 1

    draw_ids = images.sparkSession.range(total_draws).select(
        array_literal(epochs, "int")[F.expr(f"int(id div {draws})")].alias("epoch"),
        F.expr(f"id % {draws} as draw_no"),
    )
    points = draw_ids.withColumn(
        "_point",
        random_int_below(f"draw:{seed}", F.lit(total_weight), "epoch", "draw_no"),
    )
    bucketed = intervals.withColumn(
        "_cell",
        F.expr(
            f"explode(sequence(_start div {bucket_width}, (_start + _ticks - 1) div {bucket_width}))"
        ),
    )
    join_condition = F.expr(
        f"_cell = _point div {bucket_width} and _point >= _start and _point < _start + _ticks"
    )
    sampled = bucketed.join(broadcast_by_row_count(points, total_draws), join_condition)
    return sampled.select("epoch", "draw_no", *images.columns)


def with_expected_counts(images: DataFrame, weight: Column, draws: int) -> DataFrame:
    """Add each image's `expected` count in a sample of `draws` rows drawn in proportion to `weight`."""
    total_weight = images.agg(F.sum(weight)).first()[0]
    return images.withColumn(
        "expected", F.try_divide(draws * weight, F.lit(total_weight).cast("double"))
    )


def with_sample_counts(
    images: DataFrame, weight: Column, draws: int, seed: int
) -> DataFrame:
    """Add each image's `expected` and actual (`times_drawn`) sample counts. `images` is read several times."""
    sample = sample_weighted(images, weight, draws, seed)
    counts = broadcast_by_row_count(
        sample.groupBy("image_id").agg(F.count("*").alias("times_drawn")), draws
    )
    return (
        with_expected_counts(images, weight, draws)
        .join(counts, "image_id", "left")
        .fillna({"times_drawn": 0})
    )


def choose_weight_column(epoch: int, seed: int) -> str:
    """Choose one of `WEIGHT_COLUMNS` with equal probability, deterministically for a given seed and epoch."""
    return WEIGHT_COLUMNS[random.Random(f"{seed}:{epoch}").random() < 0.5]


def sample_epochs(
    images: DataFrame, epochs: Iterable[int], draws: int, seed: int
) -> DataFrame:
    """Resample `images` for each of `epochs`, weighted by the inverse of that epoch's `weight_column`.

    An epoch's sample depends only on the seed and the epoch number, not on which other epochs are requested.
    """
    epochs_by_column: dict[str, list[int]] = {}
    for epoch in epochs:
        epochs_by_column.setdefault(choose_weight_column(epoch, seed), []).append(epoch)
    samples = [
        sample_weighted(
            images.withColumn("weight_column", F.lit(column)),
            inverse_frequency_weight(column),
            draws,
            seed,
            epoch_ids,
        )
        for column, epoch_ids in epochs_by_column.items() or [(WEIGHT_COLUMNS[0], [])]
    ]
    return reduce(DataFrame.unionByName, samples)


def compute_epoch_coverage(samples: DataFrame) -> DataFrame:
    """Count the `draws`, `distinct_images` and cumulative distinct `images_seen` per epoch of `sample_epochs` output."""
    image_counts = samples.groupBy("image_id", "epoch", "weight_column").agg(
        F.count("*").alias("draws")
    )
    flagged = image_counts.withColumn(
        "is_first", F.expr("epoch = min(epoch) over (partition by image_id)")
    )
    epoch_stats = flagged.groupBy("epoch", "weight_column").agg(
        F.sum("draws").alias("draws"),
        F.count("*").alias("distinct_images"),
        F.count_if("is_first").alias("new"),
    )
    return epoch_stats.withColumn(
        "images_seen", F.expr("sum(new) over (order by epoch)")
    ).drop("new")
