"""Streaming jobs that monitor an input table's directory for new Parquet files.

Without `every`, a job processes the files added since its last run and returns the current table, which suits
scheduled runs. With a trigger interval such as '1 minute', it keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from labelloom.sources.tables import read_table, table_path
from labelloom.streaming import trackers
from labelloom.streaming.live_table import read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def watch_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Update class counts and weights as human annotations arrive."""
    classes = read_table(spark, data_dir, "trainable_classes")
    return trackers.track_class_counts(
        _read_table_stream(spark, data_dir, "human_labels"), classes, output_dir, every
    ).wait()


def watch_folded_labels(
    spark: SparkSession, data_dir: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Update each image's aggregated label string as annotations arrive, possibly out of order."""
    classes = read_table(spark, data_dir, "trainable_classes")
    return trackers.track_folded_labels(
        _read_table_stream(spark, data_dir, "human_labels"), classes, output_dir, every
    ).wait()


def watch_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    model: str = "net_a",
    threshold: float = 0.05,
    every: str | None = None,
) -> DataFrame:
    """Update each test image's predicted labels as its test-time augmentation passes arrive."""
    heads, test_images = (
        read_table(spark, data_dir, table)
        for table in ("model_heads", "sample_submission")
    )
    outputs = _read_table_stream(spark, data_dir, "model_outputs")
    return trackers.track_predictions(
        outputs, heads, test_images, output_dir, model, threshold, every
    ).wait()


def watch_f2(
    spark: SparkSession, data_dir: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Track each model's F2 on the tuning labels as its outputs arrive."""
    heads, tuning_labels = (
        read_table(spark, data_dir, table) for table in ("model_heads", "tuning_labels")
    )
    return trackers.track_f2(
        _read_table_stream(spark, data_dir, "model_outputs"),
        heads,
        tuning_labels,
        output_dir,
        every=every,
    ).wait()


def watch_channel_statistics(
    spark: SparkSession, data_dir: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Update per-channel means and standard deviations as training images arrive."""
    return trackers.track_channel_statistics(
        _read_table_stream(spark, data_dir, "image_files"), output_dir, every
    ).wait()


def watch_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str, *, every: str | None = None
) -> DataFrame:
    """Track the current checkpoint of each training run as validation results arrive."""
    return trackers.track_checkpoints(
        _read_table_stream(spark, data_dir, "validation_log"), output_dir, every
    ).wait()
