"""An R-tree over the count vectors of sets, used to generate candidates for set similarity search."""

from collections.abc import Iterator

import numpy as np

from labelloom.llm.ragged import parent_indexes

NUM_GROUPS = 256
FANOUT = 8


def count_vectors(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each set's elements per hash bucket."""
    bins = parent_indexes(np.diff(offsets)) * NUM_GROUPS + hashes % NUM_GROUPS
    return (
        np.bincount(bins, minlength=(len(offsets) - 1) * NUM_GROUPS)
        .astype(np.int32)
        .reshape(-1, NUM_GROUPS)
    )


def _packing_order(points: np.ndarray, rows: np.ndarray, capacity: int) -> np.ndarray:
    """Order rows for sort-tile-recursive bulk loading: sort on the widest axis, split into full subtrees, recurse."""
    if capacity <= FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()], kind="stable")
    ]
    stride = capacity // FANOUT
    return np.concatenate(
        [
            _packing_order(points, rows[i : i + stride], stride)
            for i in range(0, len(rows), stride)
        ]
    )


class CountTree:
    """A packed R-tree over one or more count vectors.

    The overlap of two sets is at most the sum of their element-wise minima. For a bounding box, that sum uses its upper
    corner and the union is bounded by its minimum set size, so each level stores only these two values per box.
    """

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1)
        height = 1
        while FANOUT**height < len(points):
            height += 1
        self.order = _packing_order(
            np.column_stack([sizes, points]), np.arange(len(points)), FANOUT**height
        )
        self.levels = [(points[self.order], sizes[self.order])]
        for _ in range(height - 1):
            upper_corners, min_sizes = self.levels[-1]
            starts = np.arange(0, len(upper_corners), FANOUT)
            self.levels.append(
                (
                    np.maximum.reduceat(upper_corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                )
            )

    def candidates(self, queries: np.ndarray, percent: int) -> np.ndarray:
        """Return a boolean mask (queries x points) of the pairs whose Jaccard similarity may be at least `percent`."""
        mask = np.zeros((len(queries), len(self.order)), bool)
        all_ids = np.arange(len(queries))
        for query_ids, point in self._descend(
            queries, queries.sum(axis=1), percent, all_ids, len(self.levels) - 1, 0
        ):
            mask[query_ids, point] = True
        return mask

    def _descend(
        self, queries, sizes, percent, query_ids, level, start
    ) -> Iterator[tuple[np.ndarray, int]]:
        upper_corners, min_sizes = (
            values[start : start + FANOUT] for values in self.levels[level]
        )
        max_overlap = np.minimum(queries[query_ids, None], upper_corners).sum(axis=2)
        is_candidate = 100 * max_overlap >= percent * (
            sizes[query_ids, None] + np.maximum(min_sizes - max_overlap, 0)
        )
        for child in np.flatnonzero(is_candidate.any(axis=0)):
            active_ids = query_ids[is_candidate[:, child]]
            if level:
                yield from self._descend(
                    queries,
                    sizes,
                    percent,
                    active_ids,
                    level - 1,
                    (start + child) * FANOUT,
                )
            else:
                yield active_ids, self.order[start + child]
