"""Apply a linear head to the `features` column.

The matrix multiplication runs in NumPy, one block of rows at a time. Each function reduces a block's logits to what the
caller needs before returning to the JVM, so a model with thousands of classes transfers only a few values per image.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import all_finite
from labelloom.functions.targets import distinct_ascending
from labelloom.numerics.batches import (
    from_coordinates,
    from_matrix,
    to_coordinates,
    to_matrix,
)
from labelloom.numerics.head import (
    Head,
    apply_layer,
    log_sum_exp,
    to_scores,
    weighted_bce_terms,
)
from labelloom.operators.evaluation import MIN_THRESHOLD
from labelloom.sizing import prefilter_for_join, repartition_if_few_splits

# Size blocks to fit in the CPU cache, and keep output batches small regardless of row width.
LOGITS_PER_BLOCK = 1 << 17
BYTES_PER_BATCH = 1 << 23


def rows_per_block(layer: np.ndarray) -> int:
    """Return how many rows to multiply by `layer` at once, enough to amortize reading a layer that exceeds the cache."""
    return max(1, LOGITS_PER_BLOCK // layer.shape[1], len(layer) // 8)


def usable_features(features_df: DataFrame, feature_count: int) -> DataFrame:
    """Keep rows whose `features` consist of `feature_count` finite values, deduplicated by `image_id`."""
    valid_df = features_df.filter(
        (F.size("features") == feature_count) & all_finite(F.col("features"))
    )
    return valid_df.dropDuplicates(["image_id"])


def with_features(
    images: DataFrame, features_df: DataFrame, feature_count: int
) -> DataFrame:
    """Join `features` onto `images`, dropping images without valid features."""
    valid_df = usable_features(
        prefilter_for_join(features_df, images, "image_id"), feature_count
    )
    return repartition_if_few_splits(
        images.join(valid_df, "image_id"), "image_id", source=features_df
    )


def _with_head_outputs(
    images: DataFrame,
    head: Head,
    schema: str,
    postprocess: Callable[..., list],
    *extra_cols: Column | str
) -> DataFrame:
    """Add the `schema` columns by calling `postprocess` on each block's logits, count outputs and `extra_cols`."""
    head_layer = head.layer
    field_names = [field.split()[0] for field in schema.split(",")]

    @F.arrow_udf(schema)
    def apply_head(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layer = head_layer.astype(np.float64)
        block_size = rows_per_block(layer)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for start in range(0, len(batch), block_size):
                features, *extra_arrays = batch.slice(start, block_size).flatten()
                outputs = apply_layer(layer, to_matrix(features).astype(np.float64))
                buffer.append(
                    pa.StructArray.from_arrays(
                        postprocess(outputs[:, :-1], outputs[:, -1], *extra_arrays),
                        field_names,
                    )
                )
                buffered_bytes += buffer[-1].nbytes
                if buffered_bytes >= BYTES_PER_BATCH or start + block_size >= len(
                    batch
                ):
                    yield pa.concat_arrays(buffer)
                    buffer, buffered_bytes = [], 0

    return images.withColumn(
        "_head", apply_head(F.struct("features", *extra_cols))
    ).select(*images.columns, "_head.*")


def with_logits(images: DataFrame, head: Head) -> DataFrame:
    """Add `logits` for all classes and `count_output`."""
    schema = "logits array<double>, count_output double"
    return _with_head_outputs(
        images,
        head,
        schema,
        lambda logits, count_output: [from_matrix(logits), count_output],
    )


def with_head_scores(images: DataFrame, head: Head) -> DataFrame:
    """Add `scores` for all classes."""
    activation = head.activation
    return _with_head_outputs(
        images,
        head,
        "scores array<double>",
        lambda logits, _: [from_matrix(to_scores(logits, activation))],
    )


def with_scores_and_count(images: DataFrame, head: Head) -> DataFrame:
    """Add `scores` for all classes and `count_output`."""
    activation = head.activation
    schema = "scores array<double>, count_output double"
    return _with_head_outputs(
        images,
        head,
        schema,
        lambda logits, count_output: [
            from_matrix(to_scores(logits, activation)),
            count_output,
        ],
    )


def with_classes_above(images: DataFrame, head: Head, threshold: float) -> DataFrame:
    """Add `predicted_idx`: the indexes of classes scoring strictly above `threshold`, in ascending order."""
    activation = head.activation

    def postprocess(logits: np.ndarray, _: np.ndarray) -> list:
        row_idx, class_idx = np.nonzero(to_scores(logits, activation) > threshold)
        return [from_coordinates(row_idx, class_idx.astype(np.int32), len(logits))]

    return _with_head_outputs(images, head, "predicted_idx array<int>", postprocess)


def with_best_classes(images: DataFrame, head: Head, count: int) -> DataFrame:
    """Add `predicted_idx`: the top `count` classes by descending logit, with ties broken by lowest class index."""

    def postprocess(logits: np.ndarray, _: np.ndarray) -> list:
        top_idx = np.empty((len(logits), min(count, logits.shape[1])), np.int32)
        for rank in range(top_idx.shape[1]):
            top_idx[:, rank] = logits.argmax(axis=1)
            logits[np.arange(len(logits)), top_idx[:, rank]] = -np.inf
        return [from_matrix(top_idx)]

    return _with_head_outputs(images, head, "predicted_idx array<int>", postprocess)


def build_multi_label_cases(
    images: DataFrame,
    head: Head,
    positive_weight: float | None = None,
    class_weights: Sequence[float] | None = None,
    min_threshold: float = MIN_THRESHOLD,
) -> DataFrame:
    """Build evaluation cases, including `true_idx` and `count_output`, from images with `label_idx`.

    `scores` holds only scores above `min_threshold`, and `scored_idx` their class indexes in ascending order. If
    `positive_weight` is set, `class_loss` is each image's weighted binary cross-entropy, averaged over the classes.
    """
    activation = head.activation
    weights = np.array(class_weights or 1.0)

    def postprocess(
        logits: np.ndarray, count_output: np.ndarray, true_idx: pa.ListArray
    ) -> list:
        scores = to_scores(logits, activation)
        true_coords = to_coordinates(true_idx)
        candidates = np.nonzero(scores > min_threshold)
        loss = pa.nulls(len(logits), pa.float64())
        if positive_weight is not None:
            loss = (
                weighted_bce_terms(logits, true_coords, positive_weight) * weights
            ).mean(axis=1)
        sparse_cols = [
            (candidates[0], candidates[1].astype(np.int32)),
            (candidates[0], scores[candidates]),
            (true_coords[0], scores[true_coords]),
        ]
        return [
            *(
                from_coordinates(row_idx, values, len(logits))
                for row_idx, values in sparse_cols
            ),
            count_output,
            loss,
        ]

    schema = """scored_idx array<int>, scores array<double>, true_scores array<double>,
        count_output double, class_loss double"""
    labelled_df = images.withColumn("true_idx", distinct_ascending("label_idx"))
    return _with_head_outputs(labelled_df, head, schema, postprocess, "true_idx")


def build_single_label_cases(
    images: DataFrame, head: Head, targets: Column
) -> DataFrame:
    """Add `count_output` and per-target `ranks` and `entropies`. All images must have the same number of `targets`.

    A rank is the number of classes ranked above the target, with ties broken by lowest class index.
    """

    def postprocess(
        logits: np.ndarray, count_output: np.ndarray, target_lists: pa.ListArray
    ) -> list:
        target_idx = to_matrix(target_lists)
        target_logits = np.take_along_axis(logits, target_idx, axis=1)
        cross_entropies = log_sum_exp(logits) - target_logits
        has_lower_idx = np.arange(logits.shape[1]) < target_idx[:, :, None]
        outranks_target = (logits[:, None] > target_logits[:, :, None]) | (
            has_lower_idx & (logits[:, None] == target_logits[:, :, None])
        )
        return [
            count_output,
            from_matrix(outranks_target.sum(axis=2, dtype=np.int32)),
            from_matrix(cross_entropies),
        ]

    schema = "count_output double, ranks array<int>, entropies array<double>"
    return _with_head_outputs(
        images, head, schema, postprocess, targets.alias("targets")
    )
