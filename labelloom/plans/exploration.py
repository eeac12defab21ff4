"""Profiling reports for the label tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from labelloom.operators import profiling
from labelloom.operators.classes import (
    count_label_codes,
    compute_class_coverage,
    describe,
    filter_trainable,
    get_most_frequent_classes,
)
from labelloom.plans.project import Project, union_with_tag

LABEL_SOURCES = ("human", "machine")


def _summarise_by_source(
    project: Project, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_tag(
        "label_source",
        LABEL_SOURCES,
        lambda source: summarise(project[f"{source}_labels"]),
    )


def label_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, images and classes remaining after each cleaning stage of the human labels."""
    project = Project(spark, data_dir)
    return profiling.compute_cleaning_funnel(
        project["human_labels"], project["trainable_classes"]
    )


def label_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct images and distinct classes per label source (human and machine)."""
    return _summarise_by_source(Project(spark, data_dir), profiling.distinct_profile)


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct image, class and pair counts per label source and overall, without shuffling label rows."""
    sketches = _summarise_by_source(
        Project(spark, data_dir), profiling.cardinality_sketches
    )
    return profiling.estimate_cardinalities(sketches, total_name="both")


def approx_frequent_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.002,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find each label source's frequent classes with approximate counts, without shuffling label rows."""
    return _summarise_by_source(
        Project(spark, data_dir),
        lambda labels: profiling.estimate_frequent_classes(
            labels, min_share, tolerance
        ),
    )


def top_class_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (100, 200, 500, 1000, 2000),
) -> DataFrame:
    """Report the share of training labels and the number of tuning classes covered by the most frequent classes."""
    project = Project(spark, data_dir)
    return compute_class_coverage(
        project.ranking("trainable"), count_label_codes(project["tuning_labels"]), sizes
    )


def top_tuning_classes(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """List the most frequent tuning classes with their descriptions."""
    project = Project(spark, data_dir)
    top_classes = describe(
        get_most_frequent_classes(count_label_codes(project["tuning_labels"]), limit),
        project["class_descriptions"],
    )
    return top_classes.select("label_code", "place", "counts", "description")


def described_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human labels of trainable classes, joined with their class descriptions."""
    project = Project(spark, data_dir)
    labels = project["human_labels"].withColumnRenamed("label_name", "label_code")
    with_descriptions = describe(
        filter_trainable(labels, project["trainable_classes"]),
        project["class_descriptions"],
    )
    return with_descriptions.selectExpr(
        "row_no", "image_id", "label_code as label_name", "confidence", "description"
    )


def label_count_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images and classes retained at each labels-per-image cutoff, to help choose the training limits."""
    return profiling.compute_cutoff_retention(Project(spark, data_dir).verdicts())


def tuning_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test images with and without tuning labels, and tuning images missing from the sample submission."""
    project = Project(spark, data_dir)
    test_images = project["sample_submission"].selectExpr("image_id", "true as listed")
    tuning_images = project["tuning_labels"].selectExpr("image_id", "true as tuning")
    return test_images.join(tuning_images, "image_id", "full").selectExpr(
        "count_if(listed and tuning) as in_both",
        "count_if(tuning is null) as only_listed",
        "count_if(listed is null) as only_tuning",
    )
