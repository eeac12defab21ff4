"""Per-class thresholds, tuned in class order to maximise the image-averaged F2 score.

One job per class would scan the cases thousands of times. Instead, each sweep tunes all classes in parallel, each
against an estimate of the preceding thresholds, and its result becomes the next estimate. A class depends only on
earlier classes, so every sweep extends the prefix of converged thresholds, and the fixed point is the sequential result.

Sweeps exploit sparsity in two ways. A case stores only its *postings*, the classes scoring above the lowest candidate
threshold, which is a few percent for a softmax over thousands of classes. After the first sweep, only *active* postings
are considered: those that follow, within their case, a class whose prediction flipped under the new estimate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelloom.functions.scores import indexes_above
from labelloom.numerics.batches import to_coordinates
from labelloom.operators.evaluation import TIE_TOLERANCE
from labelloom.session import materialise

# Every class starts at INITIAL_THRESHOLD and may be tuned to one of 0.001, 0.011, ..., 0.981.
INITIAL_THRESHOLD = 0.15
CANDIDATE_THRESHOLDS = np.arange(1, 982, 10) / 1000
MIN_CANDIDATE_THRESHOLD = float(CANDIDATE_THRESHOLDS[0])

THRESHOLD_GRID = np.sort(np.append(CANDIDATE_THRESHOLDS, INITIAL_THRESHOLD))
INITIAL_GRID_INDEX = int(np.searchsorted(THRESHOLD_GRID, INITIAL_THRESHOLD))
POSTINGS_PER_BATCH = 1 << 19


class ClassThresholds(NamedTuple):
    """Each class's threshold, and the mean F2 after tuning that class and all preceding ones.

    `active_postings` is the number of postings evaluated in each sweep. The first sweep evaluates all of them.
    """

    thresholds: np.ndarray
    f2_after: np.ndarray
    active_postings: list[int]

    def summary(self) -> dict:
        """Return summary metrics for the threshold search."""
        return {
            "f2": float(self.f2_after.max(initial=0.0)),
            "moved_classes": int((self.thresholds != INITIAL_THRESHOLD).sum()),
            "sweeps": len(self.active_postings),
            "active_postings": self.active_postings,
        }


class _Postings(NamedTuple):
    """Flat arrays sorted by case and class. A posting is predicted positive at grid indexes up to its `level`."""

    case: np.ndarray
    class_idx: np.ndarray
    level: np.ndarray
    is_true: np.ndarray
    actual: np.ndarray

    def earlier(self, flags: np.ndarray) -> np.ndarray:
        """For each posting, count the flagged postings that precede it in the same case."""
        totals = np.bincount(self.case, flags)
        return np.cumsum(flags) - flags - (np.cumsum(totals) - totals)[self.case]

    def in_case(self, flags: np.ndarray) -> np.ndarray:
        """For each posting, count all flagged postings in the same case."""
        return np.bincount(self.case, flags)[self.case]

    def gains(self, grid_idx: np.ndarray) -> np.ndarray:
        """Return the case's F2 gain from predicting each posting, with earlier classes at `grid_idx`, the rest untuned."""
        tuned = self.level >= grid_idx[self.class_idx]
        untuned = self.level >= INITIAL_GRID_INDEX

        def count_other_predictions(mask: np.ndarray | bool) -> np.ndarray:
            untuned_mask = untuned & mask
            return (
                self.earlier(tuned & mask)
                + self.in_case(untuned_mask)
                - self.earlier(untuned_mask)
                - untuned_mask
            )

        true_positives = count_other_predictions(self.is_true)
        predicted = count_other_predictions(True)
        return _f2(true_positives + self.is_true, self.actual, predicted + 1) - _f2(
            true_positives, self.actual, predicted
        )

    def untuned_f2(self) -> float:
        """Return the sum of F2 over all cases at the initial threshold."""
        predicted = self.level >= INITIAL_GRID_INDEX
        return _f2(predicted & self.is_true, self.actual, self.in_case(predicted)).sum()


def _f2(
    true_positives: np.ndarray, actual: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    return 5 * true_positives / np.maximum(4 * actual + predicted, 1)


def _build_postings(cases: pa.RecordBatch, classes: int) -> _Postings:
    (case, class_idx), (true_case, true_idx) = to_coordinates(
        cases["scored_idx"]
    ), to_coordinates(cases["true_idx"])
    is_true = np.isin(case * classes + class_idx, true_case * classes + true_idx)
    level = np.searchsorted(THRESHOLD_GRID, cases["scores"].flatten().to_numpy()) - 1
    return _Postings(
        case,
        class_idx,
        level,
        is_true,
        np.bincount(true_case, minlength=cases.num_rows)[case],
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_batch = max(
            1,
            batch.num_rows
            * POSTINGS_PER_BATCH
            // max(len(batch["scores"].flatten()), 1),
        )
        yield from (
            batch.slice(start, rows_per_batch)
            for start in range(0, batch.num_rows, rows_per_batch)
        )


def _compute_gain_deltas(
    cases: DataFrame, prev_grid_idx: np.ndarray | None, grid_idx: np.ndarray
) -> np.ndarray:
    """Compute the gain deltas per class and level from `prev_grid_idx` to `grid_idx`, or the full gains if it is None.

    Three metrics are appended: the case count and total untuned F2 (first sweep only), and the active posting count.
    """
    classes = len(grid_idx)

    def filter_affected_cases(cases: pa.RecordBatch) -> pa.RecordBatch:
        (case, class_idx), scores = (
            to_coordinates(cases["scored_idx"]),
            cases["scores"].flatten().to_numpy(),
        )
        return cases.take(
            np.unique(
                case[
                    (scores > THRESHOLD_GRID[prev_grid_idx][class_idx])
                    != (scores > THRESHOLD_GRID[grid_idx][class_idx])
                ]
            )
        )

    def compute_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(classes * len(THRESHOLD_GRID) + 3)
        for batch in _split_batches(batches):
            postings = _build_postings(
                batch if prev_grid_idx is None else filter_affected_cases(batch),
                classes,
            )
            cells = (
                postings.class_idx.astype(np.int64) * len(THRESHOLD_GRID)
                + postings.level
            )
            deltas = postings.gains(grid_idx)
            if prev_grid_idx is None:
                sums[-3:] += batch.num_rows, postings.untuned_f2(), len(cells)
            else:
                flipped = (postings.level >= prev_grid_idx[postings.class_idx]) != (
                    postings.level >= grid_idx[postings.class_idx]
                )
                is_active = postings.earlier(flipped) > 0
                cells = cells[is_active]
                deltas = (deltas - postings.gains(prev_grid_idx))[is_active]
                sums[-1] += len(cells)
            np.add.at(sums, cells, deltas)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "change": sums[sums != 0]})

    deltas = (
        cases.mapInArrow(compute_partition_deltas, "cell bigint, change double")
        .groupBy("cell")
        .sum("change")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in deltas.columns),
        classes * len(THRESHOLD_GRID) + 3
    )


def _choose(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each class's best grid index and its mean F2 improvement, given the mean gains per class and level."""
    cumulative_gains = gains[:, ::-1].cumsum(axis=1)[:, ::-1]
    candidate_gains = cumulative_gains - cumulative_gains[:, [INITIAL_GRID_INDEX]]
    candidate_gains[:, INITIAL_GRID_INDEX] = -np.inf
    best_idx = (
        candidate_gains >= candidate_gains.max(axis=1, keepdims=True) - TIE_TOLERANCE
    ).argmax(axis=1)
    best_gains = candidate_gains[np.arange(len(gains)), best_idx]
    return np.where(best_gains > TIE_TOLERANCE, best_idx, INITIAL_GRID_INDEX), np.where(
        best_gains > TIE_TOLERANCE, best_gains, 0.0
    )


def tune_on_postings(cases: DataFrame, classes: int) -> ClassThresholds | None:
    """Tune on materialised rows with `true_idx`, ascending `scored_idx` and `scores` above `MIN_CANDIDATE_THRESHOLD`.

    Each class gets the smallest candidate with the highest mean F2, but only if it improves on the initial threshold.
    Only sums per class and candidate are collected to the driver. Returns None if `cases` is empty.
    """
    cases = cases.select("scored_idx", "scores", "true_idx")
    grid_idx = np.full(classes, INITIAL_GRID_INDEX)
    sums = _compute_gain_deltas(cases, None, grid_idx)
    gains, (case_count, untuned_f2, posting_count) = (
        sums[:-3].reshape(classes, len(THRESHOLD_GRID)),
        sums[-3:],
    )
    if not case_count:
        return None
    active_counts = [int(posting_count)]
    while True:
        prev_grid_idx, (grid_idx, best_gains) = grid_idx, _choose(gains / case_count)
        if np.array_equal(prev_grid_idx, grid_idx):
            return ClassThresholds(
                THRESHOLD_GRID[grid_idx],
                untuned_f2 / case_count + np.cumsum(best_gains),
                active_counts,
            )
        sums = _compute_gain_deltas(cases, prev_grid_idx, grid_idx)
        gains += sums[:-3].reshape(gains.shape)
        active_counts.append(int(sums[-1]))


def tune_class_thresholds(cases: DataFrame, classes: int) -> ClassThresholds | None:
    """Convert rows with `true_idx` and dense `scores` for all `classes` to postings and run `tune_on_postings`."""
    scored_idx = indexes_above(F.col("scores"), MIN_CANDIDATE_THRESHOLD).alias(
        "scored_idx"
    )
    scores = F.filter("scores", lambda score: score > MIN_CANDIDATE_THRESHOLD).alias(
        "scores"
    )
    return tune_on_postings(
        materialise(cases.select(scored_idx, scores, "true_idx")), classes
    )
