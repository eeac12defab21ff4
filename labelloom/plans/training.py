"""Training jobs. Each writes checkpoints and a log to `<output_dir>/<model>/<class slice>` and resumes from there.

A sigmoid head is trained on all of an image's labels and validated by F2 at the best threshold. A softmax head is
trained on one randomly chosen label and validated by top-10 accuracy. If `prepared_dir` (the output directory of
`prepare_labels`) is set, jobs skip reading the raw annotations.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.scores import indexes_above
from labelloom.functions.targets import distinct_ascending
from labelloom.numerics.head import FEATURE_COUNT, Head
from labelloom.operators import heads
from labelloom.operators.classes import ClassSlice
from labelloom.operators.labels import aggregate_by_image
from labelloom.operators.regression import fit_least_squares
from labelloom.operators.splits import split_images
from labelloom.operators.training import (
    MULTI_LABEL,
    Training,
    train,
    get_default_trainer,
    with_targets,
)
from labelloom.operators.validation import (
    make_multi_label_validator,
    make_single_label_validator,
)
from labelloom.plans.project import MULTI_LABEL_LIMIT, SINGLE_LABEL_LIMIT, Project
from labelloom.session import make_temp_path, materialise
from labelloom.sources.model_store import Checkpoint, ModelStore, load_head


def _open_model_store(
    spark: SparkSession, output_dir: str | None, head: Head, run_name: str
) -> ModelStore:
    return ModelStore(
        spark, f"{output_dir or make_temp_path(spark, 'models')}/{head.name}/{run_name}"
    )


def _prepare_feature_sets(
    project: Project, images_df: DataFrame, head: Head
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets with features, materialized once for reuse across steps."""
    features_df = materialise(project.with_features(images_df, head))
    return features_df.filter("subset = 'train'"), features_df.filter("subset = 'val'")


def _prepare_multi_label_sets(
    project: Project, head: Head
) -> tuple[DataFrame, DataFrame]:
    return _prepare_feature_sets(
        project,
        project.examples(project.index_of(head.classes), MULTI_LABEL_LIMIT),
        head,
    )


def _fit(
    project: Project,
    head: Head,
    train_df: DataFrame,
    val_df: DataFrame,
    store: ModelStore,
    training: Training,
) -> Head:
    class_weights = project.class_weights(head) if training.weigh_classes else None
    if get_default_trainer(head) == MULTI_LABEL:
        validate = make_multi_label_validator(
            val_df, training.positive_weight, class_weights
        )
    else:
        validate = make_single_label_validator(val_df, class_weights)
    return train(
        head,
        with_targets(train_df, head, training.seed),
        validate,
        store,
        training,
        class_weights,
    )


def train_multi_label_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    class_slice: ClassSlice = ClassSlice("trainable", 0, 100),
    training: Training = Training(),
    feature_count: int = FEATURE_COUNT,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Train a sigmoid head on stored features with the positive-weighted loss and predict on the validation set.

    `predicted_idx` holds the classes that the saved head scores above 0.5.
    """
    project = Project(spark, data_dir, prepared_dir)
    head = project.blank_head("multi_label_head", class_slice, "sigmoid", feature_count)
    train_df, val_df = _prepare_multi_label_sets(project, head)
    head = _fit(
        project,
        head,
        train_df,
        val_df,
        _open_model_store(spark, output_dir, head, class_slice.name),
        training,
    )
    return heads.with_head_scores(val_df, head).select(
        "image_id",
        distinct_ascending("label_idx").alias("true_idx"),
        "scores",
        indexes_above(F.col("scores"), 0.5).alias("predicted_idx"),
    )


def train_single_label_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    class_slice: ClassSlice = ClassSlice("trainable", 0, 100),
    max_labels: int = SINGLE_LABEL_LIMIT,
    training: Training = Training(),
    feature_count: int = FEATURE_COUNT,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Train a softmax head on stored features with one label per image and return top-10 validation predictions."""
    project = Project(spark, data_dir, prepared_dir)
    head = project.blank_head(
        "single_label_head", class_slice, "softmax", feature_count
    )
    images_df = project.examples(project.index_of(head.classes), max_labels).filter(
        "size(label_idx) > 0"
    )
    train_df, val_df = _prepare_feature_sets(project, images_df, head)
    head = _fit(
        project,
        head,
        train_df,
        val_df,
        _open_model_store(spark, output_dir, head, class_slice.name),
        training,
    )
    ranked_df = heads.with_best_classes(val_df, head, 10)
    return ranked_df.selectExpr(
        "image_id", "get(label_idx, 0) as true_idx", "predicted_idx as top_idx"
    )


def train_tuning_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    class_slice: ClassSlice = ClassSlice("tuning", 0, 100),
    training: Training = Training(),
    feature_count: int = FEATURE_COUNT,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Train a new head for the tuning classes on the training set and score the tuning images.

    The tuning images are used only as the validation set, to select the checkpoint and its threshold.
    """
    project = Project(spark, data_dir, prepared_dir)
    head = project.blank_head("tuning_head", class_slice, "sigmoid", feature_count)
    train_df, _ = _prepare_multi_label_sets(project, head)
    val_df = materialise(
        project.with_features(project.tuning_images(head.classes), head)
    )
    head = _fit(
        project,
        head,
        train_df,
        val_df,
        _open_model_store(spark, output_dir, head, class_slice.name),
        training,
    )
    scores_df = heads.with_head_scores(val_df, head)
    return scores_df.select(
        "image_id", "true_idx", "scores", F.lit(head.threshold).alias("threshold")
    )


def continue_head_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str = "slice_lo",
    training: Training = Training(steps=15, weight_decay=0.0),
    validate_only: bool = False,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Validate a saved head, fine-tune it on the current labels, and return metrics and weights per validation.

    The initial head remains the best checkpoint until the validation score improves. The run directory,
    `<output_dir>/<model>/continued`, contains a `validation_log` table that `checkpoint_decisions` can read.
    The run is skipped if the training or validation set is empty.
    """
    project = Project(spark, data_dir, prepared_dir)
    head = replace(load_head(project["model_heads"], model), activation="sigmoid")
    (train_df, val_df), store = _prepare_multi_label_sets(
        project, head
    ), _open_model_store(spark, output_dir, head, "continued")
    if not (train_df.isEmpty() or val_df.isEmpty()):
        _fit(
            project,
            head,
            train_df,
            val_df,
            store,
            replace(training, steps=0) if validate_only else training,
        )
    history_fields = (
        "iteration",
        "val_loss",
        "threshold",
        "score",
        "saved",
        "best_score",
    )
    return store.checkpoints().select(
        *(F.element_at("history", -1)[name].alias(name) for name in history_fields),
        F.col("weights").cast("array<array<double>>"),
        F.col("bias").cast("array<double>"),
        F.col("count_weights").cast("array<double>"),
        F.col("count_bias").cast("double"),
    )


def train_label_count_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feature_count: int = FEATURE_COUNT,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Fit a regression head for the number of distinct classes per image and predict on the validation set."""
    project = Project(spark, data_dir, prepared_dir)
    head = Head(
        "label_count_head", "trainable", "sigmoid", (), np.zeros((feature_count + 1, 1))
    )
    images_df = split_images(
        aggregate_by_image(
            project.verdicts(), F.size(F.collect_set("label_code")).alias("true_count")
        )
    )
    train_df, val_df = _prepare_feature_sets(
        project, images_df.filter(F.col("obj_num") <= MULTI_LABEL_LIMIT), head
    )

    store = _open_model_store(spark, output_dir, head, ClassSlice().name)
    store.save(
        Checkpoint(
            replace(
                head,
                layer=fit_least_squares(train_df, "true_count", feature_count)[:, None],
            )
        )
    )
    predictions_df = heads.with_logits(val_df, store.best())
    return predictions_df.selectExpr(
        "image_id", "true_count", "count_output as predicted_count"
    )
