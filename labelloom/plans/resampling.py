"""Resampling jobs that oversample rare classes for training.

If `prepared_dir` (the output directory of `prepare_labels`) is set, jobs skip reading the raw annotations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal, take
from labelloom.functions.seeded import DEFAULT_SEED
from labelloom.functions.targets import multi_label_target, single_label_target
from labelloom.functions.weights import inverse_frequency_weight
from labelloom.operators.balancing import (
    Balance,
    aggregate_image_classes,
    ordered_class_indexes,
    sample_balanced,
)
from labelloom.operators.classes import ClassSlice
from labelloom.operators.sampling import (
    SAMPLES_PER_EPOCH,
    sample_epochs,
    compute_epoch_coverage,
    with_sample_counts,
)
from labelloom.operators.splits import split_images
from labelloom.plans.project import MULTI_LABEL_LIMIT, SINGLE_LABEL_LIMIT, Project
from labelloom.session import make_temp_path
from labelloom.sizing import broadcast_by_row_count
from labelloom.sources.storage import report


def multi_label_epoch(
    spark: SparkSession,
    data_dir: str,
    *,
    class_slice: ClassSlice = ClassSlice(),
    max_labels: int = MULTI_LABEL_LIMIT,
    draws: int = SAMPLES_PER_EPOCH,
    epoch: int = 0,
    seed: int = DEFAULT_SEED,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Build one multi-label training epoch: split, filter, resample by inverse frequency and encode the targets."""
    project = Project(spark, data_dir, prepared_dir)
    images_df = project.examples(
        project.slice_index(class_slice), max_labels, counted=True
    )
    samples_df = sample_epochs(
        images_df.filter("subset = 'train'"), [epoch], draws, seed
    )
    return samples_df.select(
        "draw_no", "image_id", "weight_column", *multi_label_target()
    )


def single_label_epoch(
    spark: SparkSession,
    data_dir: str,
    *,
    class_slice: ClassSlice = ClassSlice("trainable", 0, 1000),
    max_labels: int = SINGLE_LABEL_LIMIT,
    draws: int = SAMPLES_PER_EPOCH,
    epoch: int = 0,
    seed: int = DEFAULT_SEED,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Build one single-label training epoch: resample a class slice by inverse frequency and pick a label per draw."""
    project = Project(spark, data_dir, prepared_dir)
    images_df = project.examples(
        project.slice_index(class_slice), max_labels, counted=True
    )
    samples_df = sample_epochs(
        images_df.filter("subset = 'train' and size(label_idx) > 0"),
        [epoch],
        draws,
        seed,
    )
    return samples_df.select(
        "draw_no",
        "image_id",
        "weight_column",
        *single_label_target(seed, "epoch", "draw_no"),
    )


def resample_epochs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epochs: int = 10,
    start_epoch: int = 0,
    max_labels: int = MULTI_LABEL_LIMIT,
    draws: int = SAMPLES_PER_EPOCH,
    seed: int = DEFAULT_SEED,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Write a new sample for each epoch and return the training set coverage.

    The `epochs` table is partitioned by epoch. Set `start_epoch` to resume without overwriting earlier partitions.
    """
    if not 0 <= start_epoch < epochs:
        raise ValueError(f"epoch {start_epoch} is not among the {epochs} epochs")
    path = f"{output_dir or make_temp_path(spark, 'resample_epochs')}/epochs"
    images_df = Project(spark, data_dir, prepared_dir).training_labels(max_labels)
    draws_df = sample_epochs(images_df, range(start_epoch, epochs), draws, seed)
    draws_df = draws_df.select(
        "draw_no", "image_id", "weight_column", "labels", "epoch"
    )
    draws_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("epoch").parquet(path)

    stats_df = compute_epoch_coverage(
        spark.read.schema(draws_df.schema).parquet(path).filter(F.col("epoch") < epochs)
    )
    eligible_count = F.lit(images_df.count()).cast("bigint").alias("eligible")
    return stats_df.select(
        "epoch",
        "weight_column",
        eligible_count,
        "draws",
        "distinct_images",
        "images_seen",
    )


def weighted_sample_frequency(
    spark: SparkSession, data_dir: str, *, draws: int = 50_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample training images by inverse frequency and return the expected and actual sample count per image."""
    images_df = Project(spark, data_dir).training_rarities()
    sample_counts_df = with_sample_counts(
        images_df, inverse_frequency_weight("rare_counts"), draws, seed
    )
    return sample_counts_df.select("image_id", "expected", "times_drawn")


def sample_class_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_labels: int = MULTI_LABEL_LIMIT,
    draws: int = SAMPLES_PER_EPOCH,
    seed: int = DEFAULT_SEED,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Compare each class's image count with its expected and actual counts in one resampled epoch."""
    images_df = Project(spark, data_dir, prepared_dir).training_labels(max_labels)
    sample_counts_df = with_sample_counts(
        images_df, inverse_frequency_weight("rare_counts"), draws, seed
    )
    return (
        sample_counts_df.withColumn("label_code", F.explode(F.array_distinct("labels")))
        .groupBy("label_code")
        .agg(
            F.count("*").alias("images"),
            F.sum("expected").alias("expected"),
            F.sum("times_drawn").alias("drawn"),
        )
    )


def balanced_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    class_slice: ClassSlice = ClassSlice("trainable", 0, 500),
    balance: Balance = Balance(),
    seed: int = DEFAULT_SEED,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Build a class-balanced training sample over multiple passes and report the final count per class."""
    project = Project(spark, data_dir, prepared_dir)
    classes = project.slice_classes(class_slice)
    train_df = split_images(
        aggregate_image_classes(project.verdicts(project.index_of(classes)))
    ).filter("subset = 'train'")
    selected_df, class_counts = sample_balanced(train_df, len(classes), balance, seed)
    report(
        spark,
        output_dir or make_temp_path(spark, "balanced_sample"),
        tallies=dict(zip(classes, class_counts)),
    )

    samples_df = train_df.join(
        broadcast_by_row_count(selected_df, balance.most_admissions(len(classes))),
        "image_id",
    )
    label_codes = take(array_literal(classes, "string"), ordered_class_indexes())
    return samples_df.select("pass_no", "image_id", label_codes.alias("slice_labels"))
