"""Class counts, and the rankings, slices and weights derived from them.

Only the counting step scans label rows. Window functions run on its output, which has one row per trainable class.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelloom.functions.text import split_codes
from labelloom.functions.weights import inverse_frequency_weight, sqrt_range_weight
from labelloom.operators.ordering import add_row_number_by_columns
from labelloom.sizing import broadcast_if_small, is_broadcastable

# The two class rankings: by human label rows, and by occurrences in the tuning labels.
CLASS_TYPES = ("trainable", "tuning")


def validate_class_type(cls_type: str) -> None:
    """Raise ValueError if `cls_type` is not supported."""
    if cls_type not in CLASS_TYPES:
        raise ValueError(
            f"unknown class type {cls_type!r}; choose from {', '.join(CLASS_TYPES)}"
        )


@dataclass(frozen=True)
class ClassSlice:
    """The classes of one model: ranks [`start`, `end`) of the `cls_type` ranking, open-ended if `end` is None."""

    cls_type: str = "trainable"
    start: int = 0
    end: int | None = None

    def __post_init__(self):
        validate_class_type(self.cls_type)
        if self.start < 0 or (self.end is not None and self.end < self.start):
            raise ValueError(
                f"a class slice cannot run from {self.start} to {self.end}"
            )

    @property
    def name(self) -> str:
        """A model directory name that is unique to this slice."""
        return f"{self.cls_type}_{self.start}_{'all' if self.end is None else self.end}"


def count_annotations(human_labels_df: DataFrame) -> DataFrame:
    """Count rows per `label_code` as `counts`, regardless of confidence or image."""
    return human_labels_df.groupBy(F.col("label_name").alias("label_code")).agg(
        F.count("*").alias("counts")
    )


def count_label_codes(label_strings_df: DataFrame) -> DataFrame:
    """Count occurrences of each `label_code` in the `labels` strings as `counts`, including duplicates."""
    codes_df = label_strings_df.select(
        F.explode(split_codes("labels")).alias("label_code")
    )
    return codes_df.groupBy("label_code").agg(F.count("*").alias("counts"))


def filter_trainable(df: DataFrame, trainable_classes_df: DataFrame) -> DataFrame:
    """Keep the rows whose `label_code` is a trainable class."""
    return df.join(broadcast_if_small(trainable_classes_df), "label_code", "left_semi")


def rank_classes(counts_df: DataFrame, trainable_classes_df: DataFrame) -> DataFrame:
    """Add a 0-based `class_idx` by count and then code, both descending. Small class lists are ranked in one task."""
    order = [F.desc("counts"), F.desc("label_code")]
    if is_broadcastable(trainable_classes_df):
        return counts_df.withColumn(
            "class_idx", F.row_number().over(Window.orderBy(*order)) - 1
        )
    return add_row_number_by_columns(counts_df, order, "class_idx").withColumn(
        "class_idx", F.col("class_idx").cast("int")
    )


def select_class_slice(ranking_df: DataFrame, class_slice: ClassSlice) -> DataFrame:
    """Select the classes in a slice, with `class_idx` relative to the slice's start."""
    if class_slice.end is not None:
        ranking_df = ranking_df.filter(F.col("class_idx") < class_slice.end)
    return ranking_df.withColumn(
        "class_idx", F.col("class_idx") - class_slice.start
    ).filter("class_idx >= 0")


def assign_class_slices(ranking_df: DataFrame, slice_size: int) -> DataFrame:
    """Assign classes to slices of `slice_size`, replacing `class_idx` with `slice_start` and the offset `local_idx`."""
    local_idx = F.col("class_idx") % slice_size
    return ranking_df.withColumns(
        {"slice_start": F.col("class_idx") - local_idx, "local_idx": local_idx}
    ).drop("class_idx")


def weigh_classes(counts_df: DataFrame) -> DataFrame:
    """Add inverse-frequency and square-root loss weights for each class."""
    global_window = Window.partitionBy()
    min_count = F.min("counts").over(global_window)
    max_count = F.max("counts").over(global_window)
    return counts_df.withColumns(
        {
            "inverse_weight": inverse_frequency_weight("counts"),
            "sqrt_weight": sqrt_range_weight("counts", min_count, max_count),
        }
    )


def get_most_frequent_classes(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequent codes with their 1-based rank in `place`, breaking ties by ascending code."""
    order = [F.desc("counts"), "label_code"]
    return (
        counts_df.orderBy(*order)
        .limit(limit)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def describe(df: DataFrame, class_descriptions_df: DataFrame) -> DataFrame:
    """Add the `description` of each row's `label_code`, or null if it has none."""
    return df.join(broadcast_if_small(class_descriptions_df), "label_code", "left")


def compute_class_coverage(
    ranking_df: DataFrame, tuning_codes_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """For each N in `sizes`, count the label rows and distinct tuning codes covered by the top N classes."""
    classes_df = ranking_df.join(
        tuning_codes_df.select("label_code", F.lit(True).alias("tuning")),
        "label_code",
        "full",
    )
    coverage_exprs = [F.expr(f"""struct(
                {size:d} as top_n,
                count_if(class_idx < {size}) as classes,
                coalesce(sum(if(class_idx < {size}, counts, 0)), 0) as label_rows,
                try_divide(sum(if(class_idx < {size}, counts, 0)), sum(counts)) as share,
                count_if(class_idx < {size} and tuning) as tuning_classes_covered,
                count(tuning) as tuning_classes)""") for size in sizes]
    return classes_df.agg(F.array(*coverage_exprs).alias("reports")).select(
        F.inline("reports")
    )
