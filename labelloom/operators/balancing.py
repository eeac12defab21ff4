"""Class-balanced sampling: make repeated passes over the images, accepting each unless one of its classes is full.

That rule is sequential, but its result is determined by one cutoff per class: the `turn` (sort key) at which the class
reaches capacity. A candidate is accepted if and only if it comes no later than the cutoffs of all its classes. Given
estimated cutoffs, one parallel iteration recomputes the cutoff of every class. A class depends only on classes that
fill before it, so this fixed-point iteration converges to the exact cutoffs, in practice within ten iterations. The
sample is identical to the sequential one.

Candidates are processed in fixed-size batches, so the cost of an iteration is independent of the number of images.
Images of full classes are filtered out after each batch, which lets the next batch cover a much wider `turn` range.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.seeded import random_bits
from labelloom.session import materialise
from labelloom.sizing import get_shuffle_partitions

NEVER_FULL = (1 << 63) - 1
OFFERS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class Balance:
    """Sampling limits: stop once every class has `min_labels`, and reject images of classes that have `max_labels`."""

    min_labels: int = 500
    max_labels: int = 800
    max_passes: int = 21
    background_per_class: int = 10

    def __post_init__(self):
        if (
            not 0 < self.min_labels <= self.max_labels
            or self.max_passes < 1
            or self.background_per_class < 0
        ):
            raise ValueError(f"{self} describes no sample")

    @property
    def turns_per_pass(self) -> int:
        """The size of each pass's `turn` range. Pass n starts at n times this value."""
        return 1 << (63 - self.max_passes.bit_length())

    def most_admissions(self, classes: int) -> int:
        """Return the maximum sample size that these limits allow."""
        return classes * (self.max_labels + self.background_per_class)


def aggregate_image_classes(labels_df: DataFrame) -> DataFrame:
    """Aggregate per image into `labels` (those with a `class_idx`) and `shown` (distinct classes with their `repeats`).

    Sampling uses only `shown`, whose length is bounded by the number of classes.
    """
    image_class_df = labels_df.groupBy("image_id", "class_idx").agg(
        F.expr(
            "collect_list(if(class_idx is null, null, struct(row_no, class_idx))) as labels"
        )
    )
    return image_class_df.groupBy("image_id").agg(
        F.expr(
            "collect_list(if(class_idx is null, null, struct(class_idx, size(labels) as repeats))) as shown"
        ),
        F.expr("flatten(collect_list(labels)) as labels"),
    )


def ordered_class_indexes() -> Column:
    """Return the `class_idx` values of the `labels` column from `aggregate_image_classes`, in row order."""
    return F.sort_array("labels")["class_idx"]


def generate_candidates(
    images_df: DataFrame, passes: range, balance: Balance, seed: int
) -> DataFrame:
    """Generate one row per image and pass, with `pass_no` and a `turn` key that sorts by pass and then randomly."""
    random_key = random_bits(f"turn:{seed}", 63, "image_id", "pass_no")
    sort_key = (
        F.col("pass_no") * balance.turns_per_pass + random_key % balance.turns_per_pass
    )
    return images_df.withColumn(
        "pass_no", F.explode(array_literal(passes, "int"))
    ).withColumn("turn", sort_key)


def _with_full_classes(candidates_df: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Add `filled`: the candidate's classes that reach capacity before its `turn`."""
    cutoffs_col = array_literal(cutoffs, "bigint")
    return candidates_df.withColumn(
        "filled",
        F.filter("shown.class_idx", lambda index: cutoffs_col[index] < F.col("turn")),
    )


def _exclude_full_classes(candidates_df: DataFrame, cutoffs: list[int]) -> DataFrame:
    return (
        _with_full_classes(candidates_df, cutoffs)
        .filter("size(filled) = 0")
        .drop("filled")
    )


def _compute_class_cutoffs(
    candidates_df: DataFrame, cutoffs: list[int], room: list[int]
) -> list[int]:
    """When each class would use up its `room` if the other classes filled at `fill_turns`."""
    labels_df = _with_full_classes(candidates_df, cutoffs).selectExpr(
        "turn", "filled", "inline(shown)"
    )
    labels_df = labels_df.filter(
        "size(filled) = 0 or (size(filled) = 1 and get(filled, 0) = class_idx)"
    )
    window_sql = "over (partition by class_idx order by turn)"
    earliest_df = labels_df.withColumn(
        "place", F.expr(f"row_number() {window_sql}")
    ).filter(f"place <= {max(room)}")
    remaining_capacity = array_literal(room, "bigint")[F.col("class_idx")] - F.expr(
        f"sum(repeats) {window_sql}"
    )
    cutoffs_df = earliest_df.withColumn("room", remaining_capacity).filter(
        "room <= 0 and room + repeats > 0"
    )
    cutoff_by_class = dict(cutoffs_df.select("class_idx", "turn").collect())
    return [cutoff_by_class.get(index, NEVER_FULL) for index in range(len(room))]


def _select_within_capacity(candidates_df: DataFrame, room: list[int]) -> DataFrame:
    """Return the candidates that the sequential rule accepts, given each class's remaining label capacity (`room`)."""
    cutoffs, iterations = [NEVER_FULL] * len(room), 0
    while (
        new_cutoffs := _compute_class_cutoffs(candidates_df, cutoffs, room)
    ) != cutoffs:
        cutoffs, iterations = new_cutoffs, iterations + 1
        if iterations == 2:
            # Iteration 1 gives lower bounds on the cutoffs, so iteration 2 gives upper bounds: its rejections are final.
            candidates_df = materialise(_exclude_full_classes(candidates_df, cutoffs))
    return _exclude_full_classes(candidates_df, cutoffs)


def _sample_background(
    images_df: DataFrame, limit: int, passes: range, balance: Balance, seed: int
) -> DataFrame:
    """Return the first `limit` candidates. Later passes are used only if the first pass accepts every image."""
    first_pass_df = (
        generate_candidates(images_df, passes[:1], balance, seed)
        .orderBy("turn")
        .limit(limit)
        .select(*images_df.columns)
    )
    return (
        generate_candidates(first_pass_df, passes, balance, seed)
        .orderBy("turn")
        .limit(limit)
    )


def _cumulative_counts_by_pass(
    accepted_df: DataFrame, passes: range, before: np.ndarray
) -> np.ndarray:
    """Return cumulative label counts per class, one row per pass, starting from the counts in `before`."""
    counts_df = (
        accepted_df.selectExpr("pass_no", "inline(shown)")
        .groupBy("pass_no", "class_idx")
        .sum("repeats")
    )
    pass_no, class_idx, counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts_by_pass = np.zeros((len(passes), len(before)), int)
    counts_by_pass[pass_no - passes.start, class_idx] = counts
    return before + counts_by_pass.cumsum(axis=0)


def sample_balanced(
    images_df: DataFrame, classes: int, balance: Balance, seed: int
) -> tuple[DataFrame, list[int]]:
    """Sample the output of `aggregate_image_classes` across `classes` classes. Images with no class are background.

    Returns the `pass_no` and `image_id` of every accepted candidate, and each class's final label count. The last pass
    always runs to completion. The materialised `images_df` is read twice; later batches read only the remaining images.
    """
    images_df = images_df.select("image_id", "shown")
    remaining_df = images_df.filter("size(shown) > 0")
    class_counts = np.zeros(classes, int)
    accepted_dfs = []
    pass_length = balance.turns_per_pass
    last_pass = balance.max_passes
    start = pass_length
    while start < (last_pass + 1) * pass_length:
        remaining_df = materialise(
            remaining_df.repartition(
                get_shuffle_partitions(images_df.sparkSession), "image_id"
            )
        )
        if not (image_count := remaining_df.count()):
            break
        end = (
            min(
                start + OFFERS_AT_ONCE * pass_length // image_count,
                (last_pass + 1) * pass_length,
            )
            - 1
        )
        passes = range(start // pass_length, end // pass_length + 1)
        candidates_df = generate_candidates(remaining_df, passes, balance, seed).filter(
            F.col("turn").between(start, end)
        )
        if image_count > OFFERS_AT_ONCE:
            candidates_df = materialise(candidates_df.repartition("turn"))
        accepted_dfs.append(
            materialise(
                _select_within_capacity(
                    candidates_df, (balance.max_labels - class_counts).tolist()
                )
            )
        )

        for pass_no, class_counts in zip(
            passes, _cumulative_counts_by_pass(accepted_dfs[-1], passes, class_counts)
        ):
            if (class_counts >= balance.min_labels).all():
                last_pass = pass_no
                break
        full_classes = array_literal(
            np.flatnonzero(class_counts >= balance.max_labels).tolist(), "int"
        )
        remaining_df = remaining_df.filter(
            ~F.arrays_overlap("shown.class_idx", full_classes)
        )
        start = end + 1

    limit = balance.background_per_class * classes
    background_df = _sample_background(
        images_df.filter("size(shown) = 0"),
        limit,
        range(1, last_pass + 1),
        balance,
        seed,
    )
    sample_df = reduce(DataFrame.unionByName, accepted_dfs, background_df).filter(
        F.col("pass_no") <= last_pass
    )
    return sample_df.select("pass_no", "image_id"), class_counts.tolist()
