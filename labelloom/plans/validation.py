"""Jobs that compute losses, validation metrics and checkpoint decisions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from labelloom.functions.losses import POSITIVE_WEIGHT
from labelloom.functions.seeded import shuffle_key
from labelloom.operators import losses
from labelloom.operators.classes import CLASS_TYPES
from labelloom.operators.evaluation import with_first_target
from labelloom.operators.training_log import compute_checkpoint_decisions
from labelloom.operators.validation import (
    MULTI_LABEL_BATCH,
    SINGLE_LABEL_BATCH,
    build_class_threshold_report,
    build_multi_label_report,
    build_single_label_report,
)
from labelloom.plans.project import (
    MULTI_LABEL_LIMIT,
    SINGLE_LABEL_LIMIT,
    Project,
    union_with_tag,
)
from labelloom.session import make_temp_path
from labelloom.sources.model_store import load_head
from labelloom.sources.storage import report
from labelloom.sources.tables import write_table


def _load_weighted_outputs(project: Project) -> DataFrame:
    counts_df = union_with_tag("cls_type", CLASS_TYPES, project.label_counts)
    return losses.with_class_weights(
        project.tuning_outputs(), project["model_heads"], counts_df
    )


def weighted_bce_loss(
    spark: SparkSession, data_dir: str, *, positive_weight: float = POSITIVE_WEIGHT
) -> DataFrame:
    """Compute each model's multi-label training loss on the tuning images, with and without class weights."""
    return losses.multi_label_loss(
        _load_weighted_outputs(Project(spark, data_dir)), positive_weight
    )


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's single-label training loss on the tuning images, with and without class weights."""
    return losses.single_label_loss(
        with_first_target(_load_weighted_outputs(Project(spark, data_dir)))
    )


def focal_loss_softmax(
    spark: SparkSession,
    data_dir: str,
    *,
    gammas: Sequence[float] = (0, 2),
    class_factors: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute each model's softmax focal loss for each value in `gammas`; a gamma of 0 gives cross-entropy."""
    labelled_outputs_df = with_first_target(Project(spark, data_dir).tuning_outputs())
    return losses.softmax_focal_loss(labelled_outputs_df, gammas, class_factors)


def focal_loss_sigmoid(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.25, gamma: float = 2.0
) -> DataFrame:
    """Compute each model's sigmoid focal loss against a one-hot target."""
    return losses.sigmoid_focal_loss(
        with_first_target(Project(spark, data_dir).tuning_outputs()), alpha, gamma
    )


def _sample(images_df: DataFrame, sample_size: int | None) -> DataFrame:
    return (
        images_df
        if sample_size is None
        else images_df.orderBy(shuffle_key()).limit(sample_size)
    )


def validate_multi_label(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "net_full",
    activation: str = "softmax",
    batch_size: int = MULTI_LABEL_BATCH,
    positive_weight: float = POSITIVE_WEIGHT,
    weigh_classes: bool = False,
    sample_size: int | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Validate a head with the multi-label trainer's metrics: batch-averaged losses, best threshold and F2.

    `weigh_classes` upweights rare classes in the loss. `sample_size` limits the number of images for a faster run.
    """
    project = Project(spark, data_dir, prepared_dir, activation)
    head = load_head(project["model_heads"], model)
    val_df = _sample(project.held_out_images(head, MULTI_LABEL_LIMIT), sample_size)
    class_weights = project.class_weights(head) if weigh_classes else None
    return build_multi_label_report(
        val_df, head, batch_size, positive_weight, class_weights
    )


def validate_with_class_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "net_full",
    activation: str = "softmax",
    batch_size: int = MULTI_LABEL_BATCH,
    positive_weight: float = POSITIVE_WEIGHT,
    weigh_classes: bool = False,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Tune a head's per-class thresholds on the validation set and return the losses, thresholds and F2.

    Classes are tuned in model order, so the last `f2_after` is the final validation score. Results are written to
    `class_thresholds`, and the report records the number of search sweeps.
    """
    project = Project(spark, data_dir, prepared_dir, activation)
    output_dir = output_dir or make_temp_path(spark, "tuned")
    head = load_head(project["model_heads"], model)
    val_df = project.held_out_images(head, MULTI_LABEL_LIMIT)
    class_weights = project.class_weights(head) if weigh_classes else None
    thresholds_df, result = build_class_threshold_report(
        val_df, head, batch_size, positive_weight, class_weights
    )
    report(spark, output_dir, model=model, **(result.summary() if result else {}))
    return write_table(thresholds_df.coalesce(1), f"{output_dir}/class_thresholds")


def validate_on_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "net_full",
    activation: str = "softmax",
    batch_size: int = MULTI_LABEL_BATCH,
    positive_weight: float = POSITIVE_WEIGHT,
    weigh_classes: bool = False,
) -> DataFrame:
    """Run multi-label validation in source file order on the tuning set, which resembles the test set."""
    project = Project(spark, data_dir, activation=activation)
    head = load_head(project["model_heads"], model)
    tuning_df = project.tuning_images(head.classes).join(
        project["tuning_order"], "image_id", "left"
    )
    class_weights = project.class_weights(head) if weigh_classes else None
    val_df = project.with_features(tuning_df, head)
    return build_multi_label_report(
        val_df, head, batch_size, positive_weight, class_weights, order="row_no"
    )


def validate_single_label(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "net_full",
    batch_size: int = SINGLE_LABEL_BATCH,
    max_labels: int = SINGLE_LABEL_LIMIT,
    weigh_classes: bool = False,
    sample_size: int | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Validate a head with the single-label trainer's metrics: top-1 and top-10 accuracy and batch-averaged losses."""
    project = Project(spark, data_dir, prepared_dir)
    head = load_head(project["model_heads"], model)
    val_df = project.held_out_images(head, max_labels).filter("size(label_idx) > 0")
    class_weights = project.class_weights(head) if weigh_classes else None
    return build_single_label_report(
        _sample(val_df, sample_size), head, batch_size, class_weights
    )


def checkpoint_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged validation, return whether a checkpoint was saved and the run's best score afterwards."""
    return compute_checkpoint_decisions(Project(spark, data_dir)["validation_log"])
