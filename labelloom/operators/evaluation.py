"""Evaluate predictions against ground-truth labels.

An evaluation *case* is one (image, model) pair. It contains `scores`, which are unordered and may omit scores too low
to be predicted, and `true_scores`, one per true class. An *outcome* holds the counts for a case at one threshold:
true classes (`actual`), predicted classes (`predicted`) and true positives (`hits`).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal, count_above, take
from labelloom.functions.scores import class_indexes, fbeta, indexes_above, rank_of
from labelloom.functions.targets import distinct_ascending
from labelloom.functions.text import split_codes

# Thresholds used to compare models in reports.
STANDARD_THRESHOLDS = (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6)

# Threshold searches start at MIN_THRESHOLD and step by 1%. F2 differences within TIE_TOLERANCE count as ties.
MIN_THRESHOLD = 0.01
TIE_TOLERANCE = 1e-12


class TunedThreshold(NamedTuple):
    """The best threshold, its mean F2, and the number of cases used to tune it."""

    threshold: float
    f2: float | None = None
    cases: int = 0


def index_labels(df: DataFrame, classes: Column) -> DataFrame:
    """Map the codes in `labels` to indexes in `classes`: `label_idx` in input order, `true_idx` distinct and sorted."""
    indexed_df = df.withColumn(
        "label_idx", class_indexes(split_codes("labels"), classes)
    )
    return indexed_df.withColumn("true_idx", distinct_ascending("label_idx"))


def with_true_labels(df: DataFrame, labels_df: DataFrame, classes: Column) -> DataFrame:
    """Inner join `labels_df` on `image_id` and index the labels against `classes`."""
    return index_labels(
        df.join(labels_df.select("image_id", "labels"), "image_id"), classes
    )


def to_evaluation_cases(df: DataFrame) -> DataFrame:
    """Build evaluation cases from rows with `true_idx` and class-ordered `scores`."""
    return df.withColumn("true_scores", take(F.col("scores"), F.col("true_idx")))


def with_first_target(df: DataFrame) -> DataFrame:
    """Set `target` to the first model class of each `with_true_labels` row, dropping rows that have none."""
    return df.filter("size(label_idx) > 0").withColumn("target", F.get("label_idx", 0))


def compute_outcomes_at_thresholds(
    cases: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute each case's outcome at every `threshold` in a short list."""
    min_threshold = min(thresholds)
    pruned_df = cases.select(
        *group_cols,
        "true_scores",
        F.filter("scores", lambda score: score > min_threshold).alias("scores"),
    )
    threshold = F.col("threshold")
    return pruned_df.withColumn(
        "threshold", F.explode(array_literal(thresholds, "double"))
    ).select(
        *group_cols,
        threshold,
        F.size("true_scores").alias("actual"),
        count_above(F.col("scores"), threshold).alias("predicted"),
        count_above(F.col("true_scores"), threshold).alias("hits"),
    )


def compute_outcomes_by_percent(
    cases: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each case's outcome at every `threshold_pct` from 1 to 99 in a single pass over the scores.

    Each score is quantized to a level, the highest whole percent it exceeds. Outcomes are constant between consecutive
    levels, so the three counts are computed once per distinct level and only then exploded to the percents in between.
    """
    quantize_sql = "s -> least(int(rint(s * 100)) - int(s <= rint(s * 100) / 100), 99)"
    quantized_df = cases.selectExpr(
        *group_cols,
        f"sort_array(transform(filter(scores, s -> s > {MIN_THRESHOLD}D), {quantize_sql})) as levels",
        f"transform(true_scores, {quantize_sql}) as true_levels",
    )
    intervals_df = (
        quantized_df.selectExpr(
            "*", "posexplode_outer(concat(levels, array(99))) as (place, high)"
        )
        .selectExpr(
            "*",
            "coalesce(get(levels, place - 1), 0) + 1 as low",
            "size(levels) - place as predicted",
        )
        .filter("low <= high")
        .selectExpr(
            "*",
            "size(true_levels) as actual",
            "size(filter(true_levels, level -> level >= high)) as hits",
        )
    )
    return intervals_df.selectExpr(
        *group_cols,
        "explode(sequence(low, high)) as threshold_pct",
        "actual",
        "predicted",
        "hits",
    )


def mean_fbeta(beta: float = 2.0) -> Column:
    """Return an aggregate over outcomes for the mean per-image F-beta."""
    return F.avg(fbeta(F.col("hits"), F.col("actual"), F.col("predicted"), beta))


def confusion_totals() -> list[Column]:
    """Return aggregates over outcomes: true positives, false positives, true labels and the ratio TP / (FP + 1)."""
    return [
        F.expr("sum(hits) as true_positives"),
        F.expr("sum(predicted - hits) as false_positives"),
        F.expr("sum(actual) as true_labels"),
        F.expr("sum(hits) / (sum(predicted - hits) + 1) as ratio"),
    ]


def compute_f2_by_threshold(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the number of `cases`, mean `f2` and total `predicted_labels` per group and `threshold_pct`."""
    return (
        compute_outcomes_by_percent(cases, group_cols)
        .groupBy(*group_cols, "threshold_pct")
        .agg(
            F.expr("count(*) as cases"),
            mean_fbeta().alias("f2"),
            F.expr("sum(predicted) as predicted_labels"),
        )
    )


def find_best_thresholds(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the lowest whole-percent `threshold` that maximizes mean `f2` for each non-empty group."""
    curves_df = (
        compute_f2_by_threshold(cases, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("max(f2) as top"),
            F.expr("collect_list(struct(threshold_pct, f2, cases)) as curve"),
        )
    )
    best_point = F.expr(
        f"array_min(filter(curve, point -> point.f2 >= top - {TIE_TOLERANCE}))"
    )
    best_df = curves_df.filter("top is not null").withColumn("best", best_point)
    return best_df.selectExpr(
        *group_cols, "best.cases", "best.threshold_pct / 100 as threshold", "best.f2"
    )


def tune_threshold(cases: DataFrame) -> TunedThreshold:
    """Return the best threshold across all `cases`, or `MIN_THRESHOLD` if there are none."""
    best_rows = find_best_thresholds(cases, []).collect()
    return (
        TunedThreshold(**best_rows[0].asDict())
        if best_rows
        else TunedThreshold(MIN_THRESHOLD, 0.0, 0)
    )


def compute_topk_hits(
    df: DataFrame, group_cols: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Compute top-k accuracy per group and `k`: how often `target` is among the k highest `logits`."""
    ranked_df = df.select(
        *group_cols, rank_of(F.col("logits"), F.col("target")).alias("rank")
    )
    return (
        ranked_df.withColumn("k", F.explode(array_literal(k_values, "int")))
        .groupBy(*group_cols, "k")
        .agg(F.expr("count(*) as cases"), F.expr("count_if(rank < k) as hits"))
        .withColumn("accuracy", F.expr("hits / cases"))
    )


def count_class_errors(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count true positives, false positives and false negatives per group and `class_idx`.

    Requires `scores`, `true_idx` and `threshold`. Classes that are never true or predicted are omitted.
    """
    predicted_idx = indexes_above(F.col("scores"), F.col("threshold")).alias(
        "predicted_idx"
    )
    exploded_df = (
        df.select(*group_cols, "true_idx", predicted_idx)
        .withColumn("class_idx", F.explode(F.array_union("true_idx", "predicted_idx")))
        .withColumn("is_true", F.expr("array_contains(true_idx, class_idx)"))
        .withColumn(
            "is_predicted",
            F.expr("not is_true or array_contains(predicted_idx, class_idx)"),
        )
    )
    return exploded_df.groupBy(*group_cols, "class_idx").agg(
        F.expr("count_if(is_true and is_predicted) as true_positives"),
        F.expr("count_if(not is_true) as false_positives"),
        F.expr("count_if(not is_predicted) as false_negatives"),
    )
