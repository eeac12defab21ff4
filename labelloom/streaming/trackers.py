"""Streaming versions of the batch jobs, built from the same operators.

Late data is always accepted, so none of them sets a watermark. State is kept per class, image or run.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import all_finite
from labelloom.functions.scores import indexes_above
from labelloom.functions.text import TRAIN_FOLDER, join_codes
from labelloom.functions.weights import inverse_frequency_weight
from labelloom.operators import evaluation, outputs, pictures
from labelloom.operators.classes import filter_trainable
from labelloom.operators.evaluation import STANDARD_THRESHOLDS
from labelloom.operators.labels import collect_labels_by_image, get_positive_annotations
from labelloom.operators.submissions import label_string
from labelloom.operators.training_log import (
    get_latest_checkpoints,
    filter_scored_validations,
)
from labelloom.session import batches_of_at_most
from labelloom.sizing import broadcast_if_small
from labelloom.sources.model_store import load_class_lists
from labelloom.streaming.copies import deduplicate_stream
from labelloom.streaming.live_table import (
    LiveTable,
    start_streaming_upsert,
    build_checkpointed_writer,
)
from labelloom.streaming.running_mean import (
    IMAGES_PER_BATCH,
    quantize_score,
    running_mean_scores,
)


def track_class_counts(
    annotations: DataFrame,
    trainable_classes: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain each trainable class's row count, positive annotation count and inverse-frequency weight."""
    counts = (
        filter_trainable(
            annotations.withColumnRenamed("label_name", "label_code"), trainable_classes
        )
        .groupBy("label_code")
        .agg(
            F.expr("count(*) as counts"),
            F.expr("count_if(confidence = 1) as positives"),
        )
        .withColumn("weight", inverse_frequency_weight("counts"))
    )
    return start_streaming_upsert(counts, ["label_code"], output_dir, every)


def track_folded_labels(
    annotations: DataFrame,
    trainable_classes: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain one label string per image. Labels are ordered by `row_no`, even when annotations arrive late."""
    images = collect_labels_by_image(
        get_positive_annotations(annotations, broadcast_if_small(trainable_classes))
    )
    label_strings = images.select(
        "image_id", join_codes("labels").alias("labels"), "obj_num"
    )
    return start_streaming_upsert(label_strings, ["image_id"], output_dir, every)


def track_predictions(
    model_outputs: DataFrame,
    heads: DataFrame,
    sample_submission: DataFrame,
    output_dir: str,
    model: str,
    threshold: float,
    every: str | None = None,
) -> LiveTable:
    """Update each submission image's labels as its passes arrive. Invalid rows go to `<output_dir>/quarantine`."""
    classes = load_class_lists(heads, [model])[model]
    is_target_model = F.col("model_name") == model
    target_outputs = model_outputs.filter(is_target_model)
    activation = heads.filter(is_target_model).select("activation").first()[0]
    valid_outputs = target_outputs.filter(
        (F.size("logits") == len(classes)) & all_finite(F.col("logits"))
    )
    means = running_mean_scores(
        valid_outputs, activation, sample_submission.select("image_id")
    )
    labels = label_string(
        classes, indexes_above(F.col("scores"), quantize_score(threshold))
    )
    predictions = means.select("image_id", "passes", labels.alias("labels"))
    with batches_of_at_most(model_outputs.sparkSession, IMAGES_PER_BATCH):
        live_table = start_streaming_upsert(
            predictions, ["image_id"], output_dir, every
        )

    invalid_outputs = outputs.with_rejection_reason(target_outputs, heads).filter(
        "reason is not null"
    )
    quarantine_writer = build_checkpointed_writer(
        invalid_outputs, f"{output_dir}/quarantine_progress", every
    )
    live_table.queries.append(
        quarantine_writer.start(f"{output_dir}/quarantine", format="parquet")
    )
    return live_table


def track_f2(
    model_outputs: DataFrame,
    heads: DataFrame,
    tuning_labels: DataFrame,
    output_dir: str,
    thresholds: Sequence[float] = STANDARD_THRESHOLDS,
    every: str | None = None,
) -> LiveTable:
    """Maintain each model's F2 score on the tuning labels. State holds running sums and the tuning images seen."""
    unaugmented = model_outputs.filter("tta_pass = 0").select(
        "model_name", "image_id", "logits"
    )
    tuning_outputs = unaugmented.join(
        broadcast_if_small(tuning_labels), "image_id"
    ).filter(all_finite(F.col("logits")))
    deduplicated = outputs.with_model_metadata(
        deduplicate_stream(tuning_outputs, ["model_name", "image_id"]), heads
    )
    labelled = evaluation.index_labels(
        deduplicated.filter("size(logits) = size(classes)"), F.col("classes")
    )
    scores = (
        evaluation.compute_outcomes_at_thresholds(
            evaluation.to_evaluation_cases(outputs.with_scores(labelled)),
            ["model_name"],
            thresholds,
        )
        .groupBy("model_name", "threshold")
        .agg(F.count("*").alias("cases"), evaluation.mean_fbeta().alias("f2"))
    )
    return start_streaming_upsert(
        scores, ["model_name", "threshold"], output_dir, every
    )


def track_channel_statistics(
    image_files: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain the channel statistics of the training images.

    The table stores the single `aggregate_pixel_stats` row, so it counts `unreadable` files even if none is readable.
    """
    totals = pictures.aggregate_pixel_stats(
        pictures.compute_image_stats(
            pictures.filter_jpeg_files(image_files, TRAIN_FOLDER)
        )
    )
    return replace(
        start_streaming_upsert(totals, [], output_dir, every),
        view=pictures.statistics_by_channel,
    )


def track_checkpoints(
    validation_log: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain each run's latest model checkpoint, handling late, duplicate and out-of-order validation results."""
    results = deduplicate_stream(
        filter_scored_validations(validation_log), ["run_id", "iteration"]
    )
    return start_streaming_upsert(
        get_latest_checkpoints(results), ["run_id"], output_dir, every
    )
