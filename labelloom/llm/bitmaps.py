"""Compressed bitmaps over the documents in a block, vectorised across keys.

A bitmap stores only its non-zero words. A *cell* packs one word (low 16 bits) with its index (high 16 bits), so a rare
key costs four bytes per document and a common key two bits.

Occurrence counts are bit-sliced (O'Neil and Quass, "Improved Query Performance with Variant Indexes"): plane 0 marks
the documents that contain the key, and plane p > 0 marks those where bit p - 1 of (count - 1) is set.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from labelloom.llm.ragged import (
    from_binary,
    from_lists,
    parent_indexes,
    concat_ranges,
    run_start_mask,
    to_binary,
    to_lists,
)

WORD_BITS = 16
MAX_SLOTS = WORD_BITS << 16
CELLS_AT_ONCE = 1 << 17


class BitPlane(NamedTuple):
    """One bitmap per key, stored as non-zero `words` and their ascending `places` (key << 16 | word index)."""

    places: np.ndarray = np.zeros(0, np.int64)
    words: np.ndarray = np.zeros(0, np.uint16)

    def key_starts(self) -> np.ndarray:
        """Return the offset of each key's first word."""
        return np.flatnonzero(run_start_mask(self.places >> 16))


def _or_reduce_runs(positions: np.ndarray, words: np.ndarray) -> BitPlane:
    starts = np.flatnonzero(run_start_mask(positions))
    return BitPlane(positions[starts], np.bitwise_or.reduceat(words, starts))


def to_planes(occurrences: np.ndarray) -> list[BitPlane]:
    """Build bit planes from `occurrences`, each encoded as key * `MAX_SLOTS` + document slot."""
    occurrences = np.sort(occurrences)
    starts = np.flatnonzero(run_start_mask(occurrences))
    distinct = occurrences[starts]
    repeat_counts = np.diff(starts, append=len(occurrences)) - 1
    positions = distinct // WORD_BITS
    words = np.uint16(1) << (distinct.astype(np.uint16) & np.uint16(WORD_BITS - 1))
    planes = [_or_reduce_runs(positions, words)]
    while len(nonzero := np.flatnonzero(repeat_counts)):
        positions = positions[nonzero]
        words = words[nonzero]
        repeat_counts = repeat_counts[nonzero]
        set_indexes = np.flatnonzero(repeat_counts & 1)
        planes.append(_or_reduce_runs(positions[set_indexes], words[set_indexes]))
        repeat_counts >>= 1
    return planes


def merge_planes(fragments: Sequence[Sequence[BitPlane]]) -> list[BitPlane]:
    """OR-merge the planes of fragments that cover disjoint documents in the same block."""
    merged = []
    for level in range(max(map(len, fragments), default=1)):
        positions, words = map(
            np.concatenate,
            zip(BitPlane(), *(f[level] for f in fragments if level < len(f))),
        )
        order = np.argsort(positions, kind="stable")
        merged.append(_or_reduce_runs(positions[order], words[order]))
    return merged


def to_postings(
    planes: Sequence[BitPlane],
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Return the keys, their document frequencies (by popcount), and each key's planes as serialised cells."""
    key_starts = [plane.key_starts() for plane in planes]
    keys = planes[0].places[key_starts[0]] >> 16
    doc_counts = np.add.reduceat(
        np.bitwise_count(planes[0].words), key_starts[0], dtype=np.int64
    )

    # Bitmap 0 is an empty placeholder for missing planes below a key's highest plane.
    bitmaps = [pa.array([b""], pa.large_binary())]
    depths = np.zeros(len(keys), np.int64)
    bitmap_ids = np.zeros((len(keys), len(planes)), np.int64)
    for level, (plane, starts) in enumerate(zip(planes, key_starts)):
        key_indexes = np.searchsorted(keys, plane.places[starts] >> 16)
        bitmap_ids[key_indexes, level], depths[key_indexes] = (
            sum(map(len, bitmaps)) + np.arange(len(starts)),
            level + 1,
        )
        cells = np.column_stack([plane.words, plane.places.astype(np.uint16)]).astype(
            "<u2", copy=False
        )
        bitmaps.append(
            to_binary(cells.ravel().view(np.uint8), 4 * np.append(starts, len(cells)))
        )
    ordered_bitmaps = pa.concat_arrays(bitmaps).take(
        bitmap_ids[np.arange(len(planes)) < depths[:, None]]
    )
    return (
        keys,
        doc_counts,
        to_lists(ordered_bitmaps.cast(pa.binary()), np.append(0, np.cumsum(depths))),
    )


def accumulate_posting_weights(
    postings: pa.ListArray, weights: np.ndarray, totals: np.ndarray
) -> None:
    """Add `weights` (metrics x postings) to `totals` (metrics x slots) in place, once per occurrence in each slot."""
    bitmaps, plane_offsets = from_lists(postings)
    data, byte_offsets = from_binary(bitmaps)
    depths = np.diff(plane_offsets)
    cell_to_bitmap = parent_indexes(np.diff(byte_offsets) // 4)
    weights = weights[:, parent_indexes(depths)] << np.maximum(
        concat_ranges(0, depths) - 1, 0
    )
    for start in range(0, len(cell_to_bitmap), CELLS_AT_ONCE):
        words, word_indexes = (
            data[4 * start :][: 4 * CELLS_AT_ONCE].view("<u2").reshape(-1, 2).T.copy()
        )
        set_bits = np.flatnonzero(
            np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        )
        cell_ids = set_bits // WORD_BITS
        slots = set_bits + WORD_BITS * (word_indexes[cell_ids] - cell_ids)
        bitmap_ids = cell_to_bitmap[start + cell_ids]
        for total, weight in zip(totals, weights):
            np.add.at(total, slots, weight[bitmap_ids])
