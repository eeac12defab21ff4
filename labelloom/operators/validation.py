"""Validate heads on held-out images with `features` and `label_idx` columns.

The trainers average losses per batch, so images in a partial final batch carry more weight.
"""

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.functions.losses import COUNT_LOSS_SHARE
from labelloom.functions.seeded import shuffle_key
from labelloom.functions.targets import VALIDATION_LABEL_POSITIONS, label_at
from labelloom.numerics.head import Head
from labelloom.operators.class_thresholds import (
    MIN_CANDIDATE_THRESHOLD,
    ClassThresholds,
    tune_on_postings,
)
from labelloom.operators.evaluation import tune_threshold
from labelloom.operators.heads import build_multi_label_cases, build_single_label_cases
from labelloom.operators.losses import count_error
from labelloom.operators.ordering import (
    add_row_number_by_columns,
    add_row_number_by_digest,
)
from labelloom.session import run_in_parallel, materialise
from labelloom.sources.model_store import ValidationMetrics
from labelloom.sources.tables import ddl_to_arrow_schema

MULTI_LABEL_BATCH = 96
SINGLE_LABEL_BATCH = 48
LOSS_PARTS = ("cls_loss", "num_loss")
CLASS_THRESHOLD_REPORT_SCHEMA = """class_idx int, label_code string, threshold double, f2_after double,
    cases bigint, val_loss double, cls_loss double, num_loss double"""


def _assign_batches(
    cases: DataFrame, batch_size: int, order: str | None = None
) -> DataFrame:
    """Assign a `batch` number to materialised rows, sorted by the `order` column if given or else in shuffle order."""
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    if order is None:
        numbered_df, _ = add_row_number_by_digest(cases, shuffle_key(), "case_no")
    else:
        numbered_df = add_row_number_by_columns(cases, [order, "image_id"], "case_no")
    return numbered_df.withColumn("batch", F.expr(f"case_no div {batch_size}"))


def _compute_batch_means(
    cases: DataFrame, class_loss: Column, *extra_aggs: Column
) -> DataFrame:
    return cases.groupBy("batch").agg(
        F.expr("count(*) as size"),
        class_loss.alias("cls"),
        F.expr("avg(count_error) as num"),
        *extra_aggs,
    )


def _compute_multi_label_losses(cases: DataFrame, batch_size: int) -> DataFrame:
    return _compute_batch_means(
        cases.select("*", count_error("true_idx")), F.avg("class_loss")
    ).selectExpr(
        "sum(size) as cases",
        f"sum(cls + {COUNT_LOSS_SHARE}D * num) / (sum(size) / {batch_size}) as val_loss",
        "avg(cls) as cls_loss",
        "avg(num) as num_loss",
    )


def build_multi_label_report(
    images: DataFrame,
    head: Head,
    batch_size: int,
    positive_weight: float,
    class_weights: Sequence[float] | None = None,
    order: str | None = None,
) -> DataFrame:
    """Return one row with the batch-averaged losses, the best threshold and its F2, or no rows if `images` is empty."""
    cases = materialise(
        build_multi_label_cases(images, head, positive_weight, class_weights).drop(
            "features"
        )
    )
    tuned = tune_threshold(cases)
    losses_df = _compute_multi_label_losses(
        _assign_batches(cases.drop("scores", "true_scores"), batch_size, order),
        batch_size,
    )
    return losses_df.filter("cases > 0").withColumns(
        {"threshold": F.lit(tuned.threshold), "f2": F.lit(tuned.f2)}
    )


def build_class_threshold_report(
    images: DataFrame,
    head: Head,
    batch_size: int,
    positive_weight: float,
    class_weights: Sequence[float] | None = None,
) -> tuple[DataFrame, ClassThresholds | None]:
    """Tune per-class thresholds and return a report along with the tuning result.

    The report has one row per class with its `threshold`, the F2 after tuning it (`f2_after`) and the batch-averaged
    losses, or no rows if `images` is empty. The head is applied once, keeping only scores that can exceed a threshold.
    """
    cases = build_multi_label_cases(
        images, head, positive_weight, class_weights, MIN_CANDIDATE_THRESHOLD
    )
    cases = materialise(cases.drop("features", "true_scores"))

    def compute_mean_losses() -> Row:
        return _compute_multi_label_losses(
            _assign_batches(cases.drop("scored_idx", "scores"), batch_size), batch_size
        ).first()

    tuning_task = partial(tune_on_postings, cases, len(head.classes))
    losses, tuned = run_in_parallel(
        images.sparkSession, compute_mean_losses, tuning_task
    )
    class_results = (
        zip(head.classes, tuned.thresholds.tolist(), tuned.f2_after.tolist())
        if tuned
        else []
    )
    schema = ddl_to_arrow_schema(CLASS_THRESHOLD_REPORT_SCHEMA)
    rows = [
        dict(zip(schema.names, (class_idx, *result, *losses)))
        for class_idx, result in enumerate(class_results)
    ]
    return (
        images.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema)),
        tuned,
    )


def _validation_targets() -> list[Column]:
    return [label_at("label_idx", position) for position in VALIDATION_LABEL_POSITIONS]


def _compute_single_label_metrics(
    cases: DataFrame, class_weights: Sequence[float] | None
) -> DataFrame:
    weights = [
        array_literal(class_weights, "double")[target] if class_weights else F.lit(1.0)
        for target in _validation_targets()
    ]
    losses = (
        F.sum(weight * F.col("entropies")[i]) / F.sum(weight)
        for i, weight in enumerate(weights)
    )
    top_k_hits = (
        F.expr(f"sum(size(filter(ranks, rank -> rank < {k})) / size(ranks)) as top{k}")
        for k in (1, 10)
    )
    return _compute_batch_means(
        cases.select("*", count_error("label_idx")),
        sum(losses) / len(weights),
        *top_k_hits,
    ).selectExpr(
        "sum(size) as cases",
        "sum(top1) / sum(size) as top1",
        "sum(top10) / sum(size) as top10",
        f"avg(cls) + {COUNT_LOSS_SHARE}D * avg(num) as val_loss",
        "avg(cls) as cls_loss",
        "avg(num) as num_loss",
    )


def build_single_label_report(
    images: DataFrame,
    head: Head,
    batch_size: int,
    class_weights: Sequence[float] | None = None,
) -> DataFrame:
    """Return one row with top-1 and top-10 accuracy and batch-averaged losses, or no rows if `images` is empty.

    Metrics are averaged over the validation targets.
    """
    cases = materialise(
        build_single_label_cases(images, head, F.array(*_validation_targets())).drop(
            "features"
        )
    )
    return _compute_single_label_metrics(
        _assign_batches(cases, batch_size), class_weights
    ).filter("cases > 0")


def make_multi_label_validator(
    images: DataFrame, positive_weight: float, class_weights: Sequence[float] | None
) -> Callable[[Head], ValidationMetrics]:
    """Build a multi-label validation callback for the materialised `images`, scored by F2 at the best threshold."""
    batched_df = materialise(_assign_batches(images, MULTI_LABEL_BATCH))

    def validate(head: Head) -> ValidationMetrics:
        cases = build_multi_label_cases(
            batched_df, head, positive_weight, class_weights
        )
        losses_df = _compute_multi_label_losses(cases, MULTI_LABEL_BATCH)
        row, tuned = run_in_parallel(
            images.sparkSession, losses_df.first, lambda: tune_threshold(cases)
        )
        return ValidationMetrics(
            row.val_loss,
            tuned.threshold,
            tuned.f2,
            {name: row[name] for name in LOSS_PARTS},
        )

    return validate


def make_single_label_validator(
    images: DataFrame,
    class_weights: Sequence[float] | None,
    **multi_label_sets: DataFrame,
) -> Callable[[Head], ValidationMetrics]:
    """Build a single-label validation callback for the materialised `images`, scored by top-10 accuracy.

    For each of the materialised `multi_label_sets`, the callback also reports the best threshold and its F2 as
    `<name>_threshold` and `<name>_f2`. The first set's threshold is used as the head's threshold.
    """
    batched_df = materialise(_assign_batches(images, SINGLE_LABEL_BATCH))

    def validate(head: Head) -> ValidationMetrics:
        cases = build_single_label_cases(
            batched_df, head, F.array(*_validation_targets())
        )
        tuning_tasks = (
            partial(tune_threshold, build_multi_label_cases(df, head))
            for df in multi_label_sets.values()
        )
        row, *tuned = run_in_parallel(
            images.sparkSession,
            _compute_single_label_metrics(cases, class_weights).first,
            *tuning_tasks,
        )
        metrics = {name: row[name] for name in (*LOSS_PARTS, "top1", "top10")}
        for name, result in zip(multi_label_sets, tuned):
            metrics |= {f"{name}_threshold": result.threshold, f"{name}_f2": result.f2}
        return ValidationMetrics(
            row.val_loss,
            (tuned[0] if tuned else head).threshold,
            row.top10 or 0.0,
            metrics,
        )

    return validate
