"""Jobs that build the splits, targets and fixed image sets used for training and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.seeded import DEFAULT_SEED, shuffle_key
from labelloom.functions.targets import (
    VALIDATION_LABEL_POSITIONS,
    label_at,
    multi_hot,
    multi_label_target,
)
from labelloom.functions.text import TEST_FOLDER, build_image_path
from labelloom.functions.weights import inverse_frequency_weight, minmax_weight
from labelloom.operators.classes import ClassSlice
from labelloom.operators.labels import (
    collect_distinct_classes,
    aggregate_by_image,
    collect_labels_by_image,
    look_up_codes,
    select_target_labels,
)
from labelloom.operators.ordering import (
    add_row_number_by_columns,
    add_row_number_by_digest,
)
from labelloom.operators.pictures import with_file_presence
from labelloom.operators.splits import shuffle_and_split, split_by_stratum, split_images
from labelloom.plans.project import MULTI_LABEL_LIMIT, SINGLE_LABEL_LIMIT, Project


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled images 90/10 into training and validation sets using the default shuffle order."""
    images = shuffle_and_split(
        collect_labels_by_image(Project(spark, data_dir).verdicts())
    )
    return images.select("image_id", "ordinal", "subset", "labels", "obj_num")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a random fraction of the labelled images, stratified by each image's first label."""
    images = aggregate_by_image(
        Project(spark, data_dir).verdicts(),
        F.min_by("label_code", "row_no").alias("stratum"),
    )
    return split_by_stratum(images.select("image_id", "stratum"), test_share, seed)


def image_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling weights for each training image from its label frequencies."""
    images = Project(spark, data_dir).training_rarities()
    min_count, max_count = images.agg(
        F.min("rare_counts"), F.max("rare_counts")
    ).first()
    return images.select(
        "image_id",
        inverse_frequency_weight("rare_counts").alias("rare_weight"),
        inverse_frequency_weight("avg_counts").alias("avg_weight"),
        minmax_weight("rare_counts", F.lit(min_count), F.lit(max_count)).alias(
            "minmax_weight"
        ),
    )


def slice_images_shuffled(
    spark: SparkSession,
    data_dir: str,
    *,
    class_slice: ClassSlice = ClassSlice("trainable", 100, 200),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle the training images labelled with any class in the slice, a simple alternative to balanced sampling."""
    project = Project(spark, data_dir)
    annotations_df = project.verdicts(project.slice_index(class_slice))
    images = split_images(
        aggregate_by_image(
            annotations_df, F.size(collect_distinct_classes()).alias("slice_classes")
        )
    )
    train_df = images.filter("subset = 'train' and slice_classes > 0").select(
        "image_id", "slice_classes"
    )
    return add_row_number_by_digest(
        train_df, shuffle_key(f"slice:{seed}"), "shuffle_no"
    )[0]


def multi_hot_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    class_slice: ClassSlice = ClassSlice("trainable", 100, 200),
) -> DataFrame:
    """Encode each labelled image as a multi-hot target over a class slice, with its number of positive classes."""
    project = Project(spark, data_dir)
    classes = project.slice_classes(class_slice)
    images = aggregate_by_image(
        project.verdicts(project.index_of(classes)),
        collect_distinct_classes().alias("true_idx"),
    )
    return images.select(
        "image_id",
        multi_hot("true_idx", len(classes)).alias("target"),
        F.size("true_idx").alias("target_count"),
    )


def pick_single_labels(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Select single-label targets per labelled image: a random label for training and two fixed ones for validation."""
    return select_target_labels(Project(spark, data_dir).verdicts(), seed)


def multi_label_validation_set(
    spark: SparkSession,
    data_dir: str,
    *,
    class_slice: ClassSlice = ClassSlice(),
    max_labels: int = MULTI_LABEL_LIMIT,
) -> DataFrame:
    """Build the multi-label validation set and its targets, numbered in shuffle order."""
    project = Project(spark, data_dir)
    images = project.examples(project.slice_index(class_slice), max_labels).filter(
        "subset = 'val'"
    )
    return add_row_number_by_digest(images, shuffle_key(), "val_no")[0].select(
        "image_id", "val_no", *multi_label_target()
    )


def single_label_validation_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    class_slice: ClassSlice = ClassSlice("trainable", 0, 1000),
    max_labels: int = SINGLE_LABEL_LIMIT,
    size: int = 3000,
) -> DataFrame:
    """Build a deterministic single-label validation sample with two fixed targets per image."""
    project = Project(spark, data_dir)
    images = project.examples(project.slice_index(class_slice), max_labels)
    sample_df = (
        images.filter("subset = 'val' and size(label_idx) > 0")
        .orderBy(shuffle_key())
        .limit(size)
    )
    targets = [
        label_at("label_idx", position).alias(f"target_{position}")
        for position in VALIDATION_LABEL_POSITIONS
    ]
    return sample_df.select(
        "image_id", F.size("label_idx").alias("target_count"), *targets
    )


def tuning_set(
    spark: SparkSession,
    data_dir: str,
    *,
    class_slice: ClassSlice = ClassSlice("tuning", 0, 100),
) -> DataFrame:
    """Build the tuning evaluation set: the file path and multi-hot target of each tuning image with valid labels."""
    project = Project(spark, data_dir)
    classes = project.slice_classes(class_slice)
    lookup_df = project.per_class(
        project["trainable_classes"].join(
            project.index_of(classes), "label_code", "left"
        )
    )
    images = look_up_codes(
        project["tuning_labels"],
        lookup_df,
        collect_distinct_classes().alias("true_idx"),
    )
    return images.filter("reason is null").select(
        "image_id",
        build_image_path(TEST_FOLDER).alias("file_path"),
        multi_hot("true_idx", len(classes)).alias("target"),
        F.size("true_idx").alias("target_count"),
    )


def prediction_image_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test images in submission order and flag whether each image file exists."""
    project = Project(spark, data_dir)
    numbered_df = add_row_number_by_columns(
        project["sample_submission"].drop("labels"), ["row_no"], "ordinal"
    )
    file_status_df = with_file_presence(
        numbered_df, project["image_files"], TEST_FOLDER
    )
    return file_status_df.select("image_id", "ordinal", "file_path", "has_file")
