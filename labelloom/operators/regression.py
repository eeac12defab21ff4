"""Second moments of features, and the least-squares fit of the label-count output."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.numerics.batches import to_matrix
from labelloom.operators.reduction import sum_over_partitions


def compute_second_moments(
    examples: DataFrame,
    feature_count: int,
    *extra_cols: str,
    weight: Column | None = None
) -> np.ndarray:
    """Compute the Gram matrix of `features`, a constant 1 and `extra_cols` in a single scan.

    Rows are weighted by `weight`, which defaults to 1.
    """
    num_cols = feature_count + 1 + len(extra_cols)

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((num_cols, num_cols))
        for weights, features, *extra_values in (batch.columns for batch in batches):
            design_matrix = np.column_stack(
                [to_matrix(features), np.ones(len(features)), *extra_values]
            )
            gram += (design_matrix.T * weights.to_numpy()) @ design_matrix
        return gram.ravel()

    weighted = examples.select(
        F.lit(1) if weight is None else weight, "features", *extra_cols
    )
    return sum_over_partitions(
        weighted, num_cols * num_cols, compute_partial_gram
    ).reshape(num_cols, num_cols)


def fit_least_squares(
    examples: DataFrame, target_col: str, feature_count: int
) -> np.ndarray:
    """Fit a least-squares regression of `target_col` on `features` and return the weights followed by the bias.

    The solution to the normal equations is finite even with few, identical or no examples.
    """
    moments = compute_second_moments(examples, feature_count, target_col)
    return np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-12)[0]
