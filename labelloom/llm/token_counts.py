"""Exact token counts for every prefix of a text, computed by dynamic programming over its bytes.

The last token of a prefix is the unique token that ends there and can follow the last token of the preceding prefix,
so the count is the preceding prefix's count plus one. Counts are not monotonic: they can drop when a longer token
completes. The truncation point therefore cannot be derived from the encoding of the full text, but it can be looked up
in the prefix counts.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.llm.lazy_table import LazyHashTable
from labelloom.llm.pieces import MAX_LOCK_STEP_BYTES, Splitter, iter_lock_step_positions
from labelloom.llm.ragged import counts_to_bounds, from_binary, to_binary, to_lists
from labelloom.llm.steps import broadcast_model, select_id_and_text, map_slices
from labelloom.llm.vocabulary import Vocabulary
from labelloom.llm.words import extract_spans

DELTA_DTYPE = np.dtype(np.int16)


class PrefixCounter:
    """Counts the tokens in each prefix of a text, as if the prefix were pre-tokenized and encoded on its own."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.merges is None or not all(
            token.isascii() for token in vocabulary.special
        ):
            raise ValueError(
                "prefixes are counted for vocabularies with a merge list and special tokens in ASCII"
            )
        self.vocabulary = vocabulary
        self._split = Splitter()
        self._special = "|".join(
            map(re.escape, sorted(vocabulary.special, key=len, reverse=True))
        ).encode()
        # Vocabulary trie nodes, indexed by node id. Tokens are identified by their node; the root means no token.
        self._nodes = [b"", *vocabulary.beginnings]
        self._numbers = {node: node_id for node_id, node in enumerate(self._nodes)}
        self._lengths = np.array([len(node) for node in self._nodes])
        self._reach = LazyHashTable(bits=19)
        self._choose = LazyHashTable(bits=21)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cumulative token count at every byte position of the concatenated texts.

        Counts are valid only at character boundaries, and relative to the count at the start of each text. A special
        token is treated as plain text until its last byte, where it becomes a single token.
        """
        matches = re.finditer(self._special, data.tobytes()) if self._special else ()
        starts, ends = (
            np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        )
        in_one_text = np.searchsorted(offsets, starts, "right") == np.searchsorted(
            offsets, ends
        )
        starts = starts[in_one_text]
        ends = ends[in_one_text]
        pieces, _, gaps, contractions = self._split(
            data, np.concatenate([offsets, ends - 1, ends])
        )

        counts = np.zeros(len(data) + 1, np.int32)
        counts[1:] = from_binary(self._steps(pieces.dictionary).take(pieces.indices))[
            0
        ].view(DELTA_DTYPE)
        np.cumsum(counts, out=counts)
        counts[contractions + 2] = counts[contractions] + 2
        gap_pieces = extract_spans(data, *gaps).dictionary_encode()
        deltas, delta_offsets = from_binary(
            self._steps(gap_pieces.dictionary).take(gap_pieces.indices)
        )
        counts[gaps[1]] = counts[gaps[0]] + np.diff(
            counts_to_bounds(deltas.view(DELTA_DTYPE))[
                delta_offsets // DELTA_DTYPE.itemsize
            ]
        )
        if len(ends):
            overcounts = np.cumsum(counts[ends] - counts[starts] - 1, dtype=np.int32)
            counts[ends[0] :] -= np.repeat(
                overcounts, np.diff(ends, append=len(counts))
            )
        return counts

    def _steps(self, pieces: pa.Array) -> pa.Array:
        """Return the token count delta at each byte of each piece."""
        data, offsets = from_binary(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = lengths > MAX_LOCK_STEP_BYTES
        counts = self._count_many(data, starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long], lengths[is_long]):
            counts[start : start + length] = self._count_one(
                data[start : start + length].tobytes()
            )
        deltas = np.diff(counts, prepend=0).astype(DELTA_DTYPE)
        deltas[starts] = 1
        return to_binary(deltas, offsets * DELTA_DTYPE.itemsize)

    def _count_one(self, piece: bytes) -> list[int]:
        """Compute the prefix counts of one piece, trying the tokens that end at each byte from longest to shortest."""
        vocabulary = self.vocabulary
        last_tokens = [b""]
        counts = [0]
        start = 0
        for end in range(1, len(piece) + 1):
            while (token := piece[start:end]) not in vocabulary.beginnings:
                start += 1
            while not (
                token in vocabulary.ids
                and vocabulary.may_follow(last_tokens[end - len(token)], token)
            ):
                token = token[1:]
            last_tokens.append(vocabulary.beginnings[token])
            counts.append(counts[end - len(token)] + 1)
        return counts[1:]

    def _count_many(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Vectorised `_count_one` over many pieces. The extra last element is a sentinel for the empty prefix."""
        last_tokens = np.zeros(len(data) + 1, np.int64)
        counts = np.zeros(len(data) + 1, np.int32)
        nodes = np.zeros(len(starts), np.int64)
        for offset, positions in enumerate(iter_lock_step_positions(starts, lengths)):
            candidates = nodes = self._reach.get(
                nodes[: len(positions)] << 8 | data[positions], self._longest_beginning
            )
            while len(positions):
                candidate_lengths = self._lengths[candidates]
                prev_positions = np.where(
                    candidate_lengths > offset, -1, positions - candidate_lengths
                )
                last_tokens[positions], counts[positions] = (
                    candidates,
                    counts[prev_positions] + 1,
                )
                next_candidates = self._choose.get(
                    last_tokens[prev_positions] * len(self._nodes) + candidates,
                    self._next_choice,
                )
                rejected_idx = np.flatnonzero(next_candidates != candidates)
                positions = positions[rejected_idx]
                candidates = next_candidates[rejected_idx]
        return counts[:-1]

    def _longest_beginning(self, node_and_byte: int) -> int:
        suffix = self._nodes[node_and_byte >> 8] + bytes([node_and_byte & 0xFF])
        while suffix not in self._numbers:
            suffix = suffix[1:]
        return self._numbers[suffix]

    def _next_choice(self, previous_and_candidate: int) -> int:
        """Return the candidate node if it is a token that can follow the previous one, else the next shorter token."""
        previous, candidate = divmod(previous_and_candidate, len(self._nodes))
        suffix = self._nodes[candidate]
        if suffix in self.vocabulary.ids and self.vocabulary.may_follow(
            self._nodes[previous], suffix
        ):
            return candidate
        while (suffix := suffix[1:]) not in self.vocabulary.ids:
            pass
        return self._numbers[suffix]


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = 1024,
    include_prefix_counts: bool = False,
) -> DataFrame:
    """Count the tokens in each document and find its longest prefix of at most `max_tokens` tokens.

    Returns one row per input row: doc_id, n_bytes, n_tokens, over_limit, and that prefix's fit_chars and fit_tokens. A
    text of exactly `max_tokens` tokens is not over the limit. `include_prefix_counts` adds a prefix_counts column for
    later lookups, holding the token count for each prefix length in characters, starting at 0.

    Null text counts as empty, and long texts are counted whole. Null and duplicate ids pass through, other columns are
    ignored, and empty input gives empty output. No shuffle is required.
    """
    if max_tokens < 0:
        raise ValueError("budget must not be negative")
    counter_bc = broadcast_model(docs.sparkSession, PrefixCounter(vocabulary))

    def count_batch(batch: pa.RecordBatch) -> list:
        data, offsets = from_binary(batch["text"])
        counts = counter_bc.value.counts(data, offsets)
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        spans = map(slice, offsets[:-1], offsets[1:] + 1)
        prefix_counts = [
            counts[span][is_char_boundary[span]] - counts[span.start] for span in spans
        ]
        totals = np.array([doc_counts[-1] for doc_counts in prefix_counts])
        fit_chars = [
            np.flatnonzero(doc_counts <= max_tokens)[-1] for doc_counts in prefix_counts
        ]
        columns = [batch["doc_id"], np.diff(offsets), totals, totals > max_tokens]
        columns += fit_chars, [
            doc_counts[n_chars] for doc_counts, n_chars in zip(prefix_counts, fit_chars)
        ]
        if include_prefix_counts:
            columns.append(
                to_lists(
                    np.concatenate(prefix_counts),
                    counts_to_bounds([len(doc_counts) for doc_counts in prefix_counts]),
                )
            )
        return columns

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return map_slices(
        select_id_and_text(docs),
        count_batch,
        schema + ", prefix_counts array<int>" * include_prefix_counts,
        slice_bytes=4 << 20,
    )


def tokens_in_prefix(prefix_counts: Column, n_chars: Column) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if it is shorter."""
    return F.get(prefix_counts, F.least(n_chars, F.size(prefix_counts) - 1).cast("int"))


def longest_prefix_within(prefix_counts: Column, max_tokens: Column) -> Column:
    """Return the length in characters of the longest prefix with at most `max_tokens` tokens."""
    return F.array_max(
        F.transform(
            prefix_counts,
            lambda n_tokens, n_chars: F.when(n_tokens <= max_tokens, n_chars),
        )
    )
