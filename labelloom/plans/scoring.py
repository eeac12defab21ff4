"""Jobs that compute scores from raw model outputs and stored features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from labelloom.operators import outputs
from labelloom.operators.classes import describe
from labelloom.operators.heads import usable_features, with_logits
from labelloom.plans.project import DEFAULT_ENSEMBLE, Project
from labelloom.session import make_temp_path
from labelloom.sources.model_store import load_class_lists, load_head
from labelloom.sources.score_matrix import ScoreMatrices
from labelloom.sources.score_store import ScoreStore
from labelloom.sources.tables import write_table


def check_model_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw model outputs against the class lists and the test image list, and quarantine invalid rows."""
    project = Project(spark, data_dir)
    output_dir = output_dir or make_temp_path(spark, "check_model_outputs")
    checked_df = outputs.with_rejection_reason(
        project["model_outputs"], project["model_heads"]
    )
    write_table(checked_df.filter("reason is not null"), f"{output_dir}/quarantine")
    return outputs.build_output_quality_report(checked_df, project["sample_submission"])


def head_scores(
    spark: SparkSession, data_dir: str, *, model: str = "net_a"
) -> DataFrame:
    """Apply a saved head to the image features and return class logits and a predicted label count per image."""
    project = Project(spark, data_dir)
    head = load_head(project["model_heads"], model)
    return with_logits(
        usable_features(project["image_features"], head.feature_count), head
    ).drop("features")


def activated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw logits to scores using each model's activation (softmax or sigmoid)."""
    project = Project(spark, data_dir)
    scores_df = outputs.with_scores(
        outputs.get_valid_outputs(project["model_outputs"], project["model_heads"])
    )
    return scores_df.select("model_name", "image_id", "tta_pass", "scores")


def tta_mean_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: Sequence[str] | None = None,
    passes: int | None = None,
) -> DataFrame:
    """Average scores over test-time augmentation (TTA) passes and write one score set per model."""
    project = Project(spark, data_dir)
    class_lists = load_class_lists(project["model_heads"], models)
    store = ScoreStore(
        spark, f"{output_dir or make_temp_path(spark, 'tta_mean_scores')}/scores"
    )
    store.write(project.mean_scores(models, passes), class_lists)
    return store.read(list(class_lists))


def export_score_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models: Sequence[str] = DEFAULT_ENSEMBLE,
    passes: int | None = None,
) -> DataFrame:
    """Write each model's mean test scores to `<output_dir>/<model>/pred.npy` and read the files back.

    The matrices store no IDs, so rows follow the order of the test image list. An image without scores is written as
    a row of NaN and read back as null. A rerun overwrites only the files for the given `models`.
    """
    project = Project(spark, data_dir)
    widths = {
        model: len(classes)
        for model, classes in load_class_lists(project["model_heads"], models).items()
    }
    row_index_df, num_rows = project.matrix_rows()
    matrices = ScoreMatrices(
        spark, output_dir or make_temp_path(spark, "score_matrices"), num_rows, widths
    )
    matrices.write(project.mean_scores(models, passes).join(row_index_df, "image_id"))
    return (
        matrices.read()
        .join(row_index_df, "matrix_row")
        .select("model_name", "matrix_row", "image_id", "scores")
    )


def ensemble_mean_scores(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = DEFAULT_ENSEMBLE
) -> DataFrame:
    """Average the scores of several models with the same classes into one score vector per image."""
    project = Project(spark, data_dir)
    outputs.require_same_classes(load_class_lists(project["model_heads"], models))
    return outputs.mean_over_models(project.mean_scores(models))


def top_classes_per_image(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top `count` classes per image and model, with label code, description and score."""
    project = Project(spark, data_dir)
    scores_df = outputs.with_scores(
        outputs.get_valid_outputs(project.outputs(passes=1), project["model_heads"])
    )
    top_classes_df = describe(
        outputs.get_top_classes(scores_df, count), project["class_descriptions"]
    )
    return top_classes_df.select(
        "model_name",
        "image_id",
        "place",
        "class_idx",
        "label_code",
        "description",
        "score",
    )
