"""Arithmetic on array columns."""

import json
import zlib
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark inlines a named column into any lambda that references it, then recomputes it for every array element.
    """
    return F.transform(F.array(value), body)[0]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_lookup(mapping: Mapping[str, int]) -> Callable[[Column], Column]:
    """Build a join-free lookup for use in array functions. Keys are hash-bucketed because Spark scans maps linearly."""
    buckets = [{} for _ in range(len(mapping) // 4 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = array_literal(buckets, "map<string, bigint>")
    return lambda key: hash_table[F.crc32(key) % len(buckets)][key]


def count_above(values: Column, threshold: Column) -> Column:
    """Count the elements strictly greater than `threshold`."""
    return F.size(F.filter(values, lambda value: value > threshold))


def take(values: Column, indexes: Column) -> Column:
    """Return the elements at the zero-based `indexes`."""
    return let(values, lambda source: F.transform(indexes, lambda index: source[index]))


def mean_of_vectors(vectors: Column) -> Column:
    """Compute the element-wise mean of a non-empty array of equal-length vectors."""

    def compute_mean(rows: Column) -> Column:
        count = F.size(rows)
        sums = F.aggregate(
            F.slice(rows, 2, count),
            rows[0],
            lambda acc, row: F.zip_with(acc, row, lambda x, y: x + y),
        )
        return F.transform(sums, lambda total: total / count)

    return let(vectors, compute_mean)


def all_finite(values: Column) -> Column:
    """Check that an array contains no nulls, NaNs or infinities. Never returns null."""
    infinity = F.lit(float("inf")).cast("float")
    # array_contains returns null if there is no match and the array contains a null. NaN sorts above infinity.
    no_null_or_neg_inf = F.array_contains(values, -infinity).eqNullSafe(False)
    return no_null_or_neg_inf & F.coalesce(F.array_max(values) < infinity, F.lit(True))
