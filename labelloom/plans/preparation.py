"""Label preparation jobs: class rankings, per-image labels, and the rarity features used for sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.text import TRAIN_FOLDER, join_codes
from labelloom.operators.classes import CLASS_TYPES, assign_class_slices, weigh_classes
from labelloom.operators.labels import (
    RARITY_COLUMNS,
    collect_labels_by_image,
    look_up_codes,
    get_positive_annotations,
    rarity_features,
    get_rejected_images,
)
from labelloom.operators.pictures import with_file_presence
from labelloom.operators.splits import shuffle_and_split
from labelloom.plans.project import Project, union_with_tag
from labelloom.session import make_temp_path, run_in_parallel, materialise
from labelloom.sources.csv_files import write_csv
from labelloom.sources.tables import validate_table_schemas, write_table


def _write_ranking(project: Project, cls_type: str, path: str) -> DataFrame:
    ranking_df = materialise(project.ranking(cls_type))
    write_csv(
        ranking_df.coalesce(1)
        .sortWithinPartitions("class_idx")
        .select("label_code", "counts"),
        path,
    )
    return ranking_df


def _write_tuning_profile(
    project: Project, counts_df: DataFrame, output_dir: str, strict: bool
) -> DataFrame:
    images_df = materialise(
        look_up_codes(
            project["tuning_labels"], project.per_class(counts_df), *rarity_features()
        )
    )
    rejected_df = write_table(
        get_rejected_images(images_df), f"{output_dir}/rejected_tuning_labels"
    )
    if strict and (example := rejected_df.first()):
        raise ValueError(
            f"tuning image {example.image_id} is rejected: {example.reason} {example.unknown_codes}"
        )
    profile_df = images_df.filter("reason is null").select(
        "image_id", "obj_num", *RARITY_COLUMNS, "labels"
    )
    write_csv(profile_df, f"{output_dir}/tuning_rarity_profile")
    return profile_df


def _write_rarity_profile(
    project: Project, counts_df: DataFrame, output_dir: str
) -> DataFrame:
    annotations_df = get_positive_annotations(
        project["human_labels"], project.per_class(counts_df)
    )
    images_df = shuffle_and_split(
        collect_labels_by_image(annotations_df, *rarity_features()).withColumn(
            "labels", join_codes("labels")
        )
    )
    profile_df = images_df.select(
        "image_id", "ordinal", "obj_num", *RARITY_COLUMNS, "labels"
    )
    profile_df = write_table(profile_df, f"{output_dir}/rarity_profile")
    write_table(
        profile_df.select("image_id", "ordinal", "labels"),
        f"{output_dir}/folded_labels",
    )
    return profile_df


def prepare_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Aggregate raw annotations into one row per image, in shuffled order, with labels and rarity features.

    Writes both class rankings, the per-image labels, the rarity profile, and the tuning profile with its rejected
    images. Input schemas are validated before anything is written, and a rerun overwrites every output.
    """
    validate_table_schemas(
        spark, data_dir, "human_labels", "trainable_classes", "tuning_labels"
    )
    project, output_dir = Project(spark, data_dir), output_dir or make_temp_path(
        spark, "prepare_labels"
    )

    def write_tuning_outputs() -> DataFrame:
        counts_df = _write_ranking(
            project, "tuning", f"{output_dir}/tuning_class_counts"
        )
        return _write_tuning_profile(project, counts_df, output_dir, strict)

    def write_training_outputs() -> DataFrame:
        counts_df = _write_ranking(project, "trainable", f"{output_dir}/class_counts")
        return _write_rarity_profile(project, counts_df, output_dir)

    return run_in_parallel(spark, write_training_outputs, write_tuning_outputs)[0]


def class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the label rows of each trainable class, and write the class ranking used for slices and targets."""
    output_dir = output_dir or make_temp_path(spark, "class_counts")
    return _write_ranking(
        Project(spark, data_dir), "trainable", f"{output_dir}/class_counts"
    )


def tuning_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each trainable class in the tuning labels, and write the tuning class ranking."""
    output_dir = output_dir or make_temp_path(spark, "tuning_class_counts")
    return _write_ranking(
        Project(spark, data_dir), "tuning", f"{output_dir}/tuning_class_counts"
    )


def tuning_rarity_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the label count and rarity features of each tuning image.

    Images with no labels or an unknown class are quarantined with a rejection reason; with `strict` they fail the job.
    """
    project = Project(spark, data_dir)
    output_dir = output_dir or make_temp_path(spark, "tuning_rarity_profile")
    return _write_tuning_profile(
        project, project.class_counts("tuning"), output_dir, strict
    )


def rejected_tuning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tuning images that have no labels or a class that is not trainable."""
    project = Project(spark, data_dir)
    return get_rejected_images(
        look_up_codes(
            project["tuning_labels"], project.per_class(project["trainable_classes"])
        )
    )


def missing_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labelled images whose file is missing from the training folder."""
    project = Project(spark, data_dir)
    images_df = with_file_presence(
        project.verdicts().select("image_id").distinct(),
        project["image_files"],
        TRAIN_FOLDER,
    )
    return images_df.filter("not has_file").select(
        "image_id", F.col("file_path").alias("expected_path")
    )


def class_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 100,
    cls_types: Sequence[str] = CLASS_TYPES,
) -> DataFrame:
    """Split the class rankings into slices with local indexes, so that one model can be trained per slice."""
    return assign_class_slices(
        union_with_tag("cls_type", cls_types, Project(spark, data_dir).ranking), size
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse-frequency and square-root loss weights for each class."""
    project = Project(spark, data_dir)
    return union_with_tag(
        "cls_type",
        CLASS_TYPES,
        lambda cls_type: weigh_classes(project.class_counts(cls_type)),
    )
