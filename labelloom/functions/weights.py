"""Class weighting schemes for losses and sampling. Rarer classes get higher weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts are clipped to this range before they are inverted, so that weights lie between 1 and 200.
MIN_COUNT = 50
MAX_COUNT = 10_000


def inverse_frequency_weight(counts: Column | str) -> Column:
    """Return `MAX_COUNT` divided by the clipped count. A null count gets the maximum weight."""
    return float(MAX_COUNT) / F.least(
        F.greatest(counts, F.lit(MIN_COUNT)), F.lit(MAX_COUNT)
    )


def sqrt_range_weight(
    counts: Column | str,
    min_count: Column,
    max_count: Column,
    max_weight: float = 100.0,
) -> Column:
    """Return (sqrt(`max_count`) - sqrt(`min_count`)) / sqrt(`counts`), capped at `max_weight`."""
    return F.least(
        F.try_divide(F.sqrt(max_count) - F.sqrt(min_count), F.sqrt(counts)),
        F.lit(float(max_weight)),
    )


def minmax_weight(
    counts: Column | str, min_count: Column, max_count: Column, floor: float = 0.01
) -> Column:
    """Min-max scale sqrt(`counts`) from 1 + `floor` at `min_count` to `floor` at `max_count`; null if they're equal."""
    return (
        1
        + floor
        - F.try_divide(
            F.sqrt(counts) - F.sqrt(min_count), F.sqrt(max_count) - F.sqrt(min_count)
        )
    )
