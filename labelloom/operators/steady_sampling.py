"""Consistent weighted sampling with replacement: draws remain stable when the population changes.

Each image has an independent Poisson process, determined by the seed and its ID, with a rate equal to its weight.
Ordered by time, the arrivals of all images are independent draws in proportion to weight. Adding, removing or
reweighting an image does not affect other images' arrivals, so expensive results cached per draw can be reused.

The input is scanned without a shuffle. Only the arrivals, roughly one per draw, are shuffled.
"""

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.seeded import random_uniform
from labelloom.operators.ordering import add_row_number_by_columns
from labelloom.session import materialise

# Each process is split into intervals (cells) with one expected arrival. Exceeding this cap has probability < 2^-53.
MAX_ARRIVALS_PER_CELL = 18
CELLS_AT_ONCE = 4096

# Oversampling margin: expected arrivals exceed draws by this many standard deviations. The horizon grows if needed.
SPARE_DEVIATIONS = 6


def sample_weighted_consistent(
    images: DataFrame, weight: Column, draws: int, seed: int | str
) -> DataFrame:
    """Sample `draws` rows independently from `images` in proportion to a finite `weight`. Image IDs must be unique.

    Returns the sampled rows with `draw_no` and `turn`, which distinguishes draws of the same image. (`image_id`, `turn`)
    is a stable key: removing other images keeps a draw in the sample and preserves its relative order. A smaller
    sample is a prefix of a larger one. The result is empty if no weight is positive. `images` is read twice.
    """
    weighted = images.withColumn("_weight", weight.cast("double")).filter("_weight > 0")
    total_weight = weighted.agg(F.sum("_weight")).first()[0] or 0
    if not math.isfinite(total_weight):
        raise ValueError("weights must be finite")
    horizon = (draws + SPARE_DEVIATIONS * math.sqrt(draws)) / (total_weight or 1)
    while (
        arrivals := materialise(_generate_arrivals(weighted, horizon, seed))
    ).count() < draws and total_weight:
        horizon *= 2
    numbered = add_row_number_by_columns(
        arrivals, ["_time", "image_id", "turn"], "draw_no"
    )
    return numbered.filter(F.col("draw_no") < draws).select(
        "draw_no", "turn", *images.columns
    )


def _generate_arrivals(
    weighted: DataFrame, horizon: float, seed: int | str
) -> DataFrame:
    """Generate one row per arrival with `_time` <= `horizon`. Cells are chunked to bound row size for large weights."""
    last_cell = F.floor(F.col("_weight") * horizon)
    chunk_starts = F.sequence(F.lit(0).cast("bigint"), last_cell, F.lit(CELLS_AT_ONCE))
    cells = F.sequence(
        "_first", F.least(F.col("_first") + CELLS_AT_ONCE - 1, last_cell)
    )
    num_arrivals = _poisson_inverse_cdf(
        random_uniform(f"arrivals:{seed}", "image_id", "_cell")
    )
    first_id = F.col("_cell") * MAX_ARRIVALS_PER_CELL
    return (
        weighted.withColumn("_first", F.explode(chunk_starts))
        .withColumn("_cell", F.explode(cells))
        .withColumn(
            "turn",
            F.explode(
                F.when(
                    num_arrivals > 0, F.sequence(first_id, first_id + num_arrivals - 1)
                )
            ),
        )
        .withColumn(
            "_time",
            (F.col("_cell") + random_uniform(f"time:{seed}", "image_id", "turn"))
            / F.col("_weight"),
        )
        .filter(F.col("_time") <= horizon)
        .drop("_weight", "_first", "_cell")
    )


def _poisson_inverse_cdf(probability: Column) -> Column:
    """Map a uniform `probability` to a Poisson-distributed count with mean 1."""
    cdf = list(
        accumulate(
            1 / (math.e * math.factorial(k)) for k in range(MAX_ARRIVALS_PER_CELL)
        )
    )
    zero_case = F.when(probability < cdf[0], 0)
    cases = reduce(
        lambda acc, k: acc.when(probability < cdf[k], k),
        range(1, MAX_ARRIVALS_PER_CELL),
        zero_case,
    )
    return cases.otherwise(MAX_ARRIVALS_PER_CELL)
