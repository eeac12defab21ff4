"""Vectorised tokenisation, n-gram hashing and shingling of text batches, without a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelloom.llm.ragged import (
    counts_to_bounds,
    from_binary,
    concat_ranges,
    run_start_mask,
    to_binary,
)

WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIX, SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= FIRST_MIX
    mixed ^= mixed >> np.uint64(27)
    mixed *= SECOND_MIX
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, extra_blocks)
    offset = 8 * concat_ranges(1, extra_blocks)
    blocks = mix64(
        uint64_view[starts[span] + offset]
        & LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(blocks + offset.astype(np.uint64)), counts_to_bounds(extra_blocks)[:-1]
    )
    return mix64(hashes)


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span. Spans must be in ascending order and must not overlap."""
    offsets = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return to_binary(data, offsets).take(2 * np.arange(len(starts)))


class WordSpans(NamedTuple):
    """Word offsets into `data`, where each text is padded with a space on both sides. `bounds` groups them by text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_spans(self.data, self.starts, self.ends)

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words. Within this batch, two words share an ID if and only if they are equal."""
        return pc.dictionary_encode(
            extract_spans(self.data, self.starts, self.ends)
        ).indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
    """Split texts into non-empty words on any of the ASCII `separators`. A null text yields no words."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, text_bounds = from_binary(
        pc.binary_join_element_wise(space, texts.fill_null(""), space, empty)
    )
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return WordSpans(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def split_normalised_words(texts: pa.Array) -> WordSpans:
    """Lowercase the texts and split them on whitespace and ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), WHITE_SPACE_AND_PUNCTUATION)


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in text order, and their per-text bounds."""
    counts = np.maximum(np.diff(bounds) - ngram_size + 1, 0)
    rolling_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        rolling_hashes *= GOLDEN
        rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
    return mix64(rolling_hashes[concat_ranges(bounds[:-1], counts)]), counts_to_bounds(
        counts
    )


def deduplicate_per_text(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each text and their per-text bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[bounds[bounds < len(values)]] = True
    distinct_idx = np.flatnonzero(is_first)
    return values[distinct_idx], np.searchsorted(distinct_idx, bounds)
