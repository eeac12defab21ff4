"""Training targets built from `label_idx`, an image's class indexes in label order, including duplicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelloom.functions.arrays import let
from labelloom.functions.seeded import random_int_below

# The single-label trainer is validated twice, against the labels at these positions.
VALIDATION_LABEL_POSITIONS = (0, 2)


def distinct_ascending(label_idx: Column | str) -> Column:
    """Build the sparse multi-label target: sorted, deduplicated class indexes."""
    return F.sort_array(F.array_distinct(label_idx))


def multi_hot(label_idx: Column | str, n_classes: int) -> Column:
    """Build the dense multi-label target: a multi-hot vector of length `n_classes`."""
    zeros = F.array_repeat(F.lit(0), n_classes)
    return let(
        label_idx,
        lambda labels: F.transform(
            zeros, lambda _, i: F.array_contains(labels, i).cast("int")
        ),
    )


def label_at(labels: Column | str, position: int) -> Column:
    """Return the label at `position` modulo the array length, or null if there are no labels."""
    return F.get(labels, F.try_mod(F.lit(position), F.size(labels)))


def random_label(labels: Column | str, seed: int | str, *keys: Column | str) -> Column:
    """Sample a label uniformly by position, so duplicates are more likely. Returns null if there are no labels."""
    return F.get(
        labels, random_int_below(f"label:{seed}", F.size(labels), *keys).cast("int")
    )


def multi_label_target() -> list[Column]:
    """Return the columns `target_idx` (distinct classes) and `target_count` (number of distinct classes)."""
    classes = distinct_ascending("label_idx")
    return [classes.alias("target_idx"), F.size(classes).alias("target_count")]


def single_label_target(seed: int | str, *keys: Column | str) -> list[Column]:
    """Return the columns `target_idx` (a class sampled using `seed` and `keys`) and `target_count` (label count)."""
    return [
        random_label("label_idx", seed, *keys).alias("target_idx"),
        F.size("label_idx").alias("target_count"),
    ]
