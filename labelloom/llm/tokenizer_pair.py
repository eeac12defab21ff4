"""Byte-offset alignment of two tokenizers: a byte-level BPE (A) and a SentencePiece model (B).

Neither tokenizer merges across a space that follows a non-whitespace character. Texts are therefore split at those
spaces into *segments* (mostly single words), and each distinct segment in a batch is encoded and aligned only once.
"""

from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken

from labelloom.llm.ragged import (
    counts_to_bounds,
    from_binary,
    from_lists,
    parent_indexes,
    concat_ranges,
    to_binary,
    to_lists,
)
from labelloom.llm.vocabulary import read_tokenizer_json

# Pre-tokenization pattern for byte-level BPE. The regex engine has a bounded stack, so runs are matched without
# backtracking, and long strings are split wherever a whitespace run would require it.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
BEFORE_LAST_SPACE = regex.compile(
    r"(?<=\p{White_Space})(?=\p{White_Space}\P{White_Space})"
)
LONG_STRING_THRESHOLD = 10_000
SPACE_MARK = "▁"

# Segments per tokenizer call: large enough to amortize call overhead, small enough to keep the merge queues short.
SEGMENTS_PER_CALL = 32


class Tokens(NamedTuple):
    """Flattened token `ids` for a set of segments, with each segment's offsets in `bounds`."""

    ids: np.ndarray
    bounds: np.ndarray

    def of(self, segments: np.ndarray) -> np.ndarray:
        """Return the concatenated ids of `segments`."""
        return self.ids[
            concat_ranges(self.bounds[segments], np.diff(self.bounds)[segments])
        ]


class Alignment(NamedTuple):
    """An aligned batch: segment indexes (`segments`), their offsets per text (`bounds`) and per-segment results.

    A *group* spans two consecutive token boundaries shared by both tokenizers; `groups` holds each segment's groups,
    serialized as `a1,a2|b1;a3|b2,b3`. A *link* is a pair of A and B tokens with overlapping byte ranges, packed as
    `a_id * b_vocab_size + b_id`.
    """

    segments: np.ndarray
    bounds: np.ndarray
    a: Tokens
    b: Tokens
    links: Tokens
    n_groups: np.ndarray
    groups: pa.Array

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum `counts`, which has one value per distinct segment, over each text."""
        return np.diff(counts_to_bounds(counts[self.segments])[self.bounds])

    def groups_of_texts(self) -> pa.Array:
        """Return the serialized groups of each text."""
        return _join_strings(self.groups.take(self.segments), self.bounds, ";")


def _join_strings(
    strings: pa.Array, bounds: np.ndarray, separator: str = ""
) -> pa.Array:
    return pc.binary_join(to_lists(strings, bounds), pa.scalar(separator, strings.type))


def _ends_in_word(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the character before each offset is guaranteed to be neither whitespace nor `SPACE_MARK`.

    In UTF-8, all such non-ASCII characters are two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    """
    last, second_last, third_last = (
        data.take(ends - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    return (last > ord(" ")) & (
        (last < 0x80)
        | ((second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3)))
    )


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of each space-prefixed text and their offsets per text. Null and empty texts have none."""
    raw = texts.cast(pa.large_binary())
    prefixed = pc.binary_join_element_wise(
        pa.scalar(b"", raw.type), raw, pa.scalar(b" ", raw.type)
    )
    data, bounds = from_binary(
        pc.if_else(pc.greater(pc.binary_length(raw), 0), prefixed, None)
    )
    is_boundary = data == ord(" ")
    # Keep a trailing space with the preceding segment, because B cannot encode it on its own.
    is_boundary[bounds[bounds > 0] - 1] = False
    space_offsets = np.flatnonzero(is_boundary)
    is_boundary[space_offsets] = _ends_in_word(data, space_offsets)
    is_boundary[bounds[bounds < len(data)]] = True
    segment_bounds = np.append(np.flatnonzero(is_boundary), len(data))
    return to_binary(data, segment_bounds), np.searchsorted(segment_bounds, bounds)


class _TokenizerAdapter:
    """Wraps an encoder for space-prefixed strings, with lookup tables from token id to bytes and decimal string."""

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        token_bytes: Sequence[bytes],
    ):
        self._encode = encode
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.decimals = pa.array(np.arange(len(token_bytes))).cast(pa.large_string())

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode byte strings, returning the flattened ids and a mask of the strings that round-trip exactly."""
        encoded = self._encode(
            [string.decode(errors="replace") for string in strings.to_pylist()]
        )
        ids, bounds = from_lists(pa.array(encoded, pa.list_(pa.int64())))
        is_lossless = pc.equal(_join_strings(self.spellings.take(ids), bounds), strings)
        return ids.to_numpy(), is_lossless.to_numpy(zero_copy_only=False)


class TokenizerPair:
    """Holds both tokenizers as serializable data. Each Python worker loads them lazily on its first `align` call."""

    def __init__(self, byte_bpe_json: str, sentencepiece_model: str):
        """Read both files on the driver only, rejecting models that cannot be encoded segment by segment."""
        vocabulary = read_tokenizer_json(byte_bpe_json)
        merged = [
            left + right
            for left, right in sorted(vocabulary.merges, key=vocabulary.merges.get)
        ]
        if np.any(np.diff([vocabulary.ids[token] for token in merged]) <= 0):
            raise ValueError(
                f"the ids of {byte_bpe_json} are not in the order of its merges"
            )
        self._ranks = {
            token: vocabulary.ids[token]
            for token in [*(bytes([byte]) for byte in range(256)), *merged]
        }
        self._model = Path(sentencepiece_model).read_bytes()
        self._sides = None
        pieces = self._piece_bytes(
            sentencepiece.SentencePieceProcessor(model_proto=self._model)
        )
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{sentencepiece_model} has pieces that span words")
        self.b_size = len(pieces)

    def align(self, texts: pa.Array) -> Alignment:
        """Align a batch. A text gets no segments unless its space-prefixed form round-trips through both tokenizers."""
        all_segments, bounds = split_segments(texts)
        encoded = pc.dictionary_encode(all_segments)
        distinct = encoded.dictionary
        segments = encoded.indices.to_numpy().astype(np.int64)
        (a_ids, b_ids), is_lossless = self._encode(distinct, SEGMENTS_PER_CALL)
        if not is_lossless.all():
            is_lossless[~is_lossless] = self._encode(distinct.filter(~is_lossless), 1)[
                1
            ]
            counts = np.diff(bounds)
            is_valid = (
                np.bincount(parent_indexes(counts), ~is_lossless[segments], len(counts))
                == 0
            )
            segments = (np.cumsum(is_lossless) - 1)[
                segments[np.repeat(is_valid, counts)]
            ]
            bounds = counts_to_bounds(counts * is_valid)
            distinct = distinct.filter(is_lossless)
            (a_ids, b_ids), is_lossless = self._encode(distinct, SEGMENTS_PER_CALL)
            if not is_lossless.all():
                raise ValueError(
                    "a tokenizer spells words differently by their neighbours"
                )
        return Alignment(
            segments, bounds, *self._overlay(a_ids, b_ids, from_binary(distinct)[1])
        )

    @staticmethod
    def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
        ids = list(range(model.get_piece_size()))
        return [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(model.id_to_piece(ids), model.is_byte(ids))
        ]

    def _loaded(self) -> tuple[_TokenizerAdapter, _TokenizerAdapter]:
        if self._sides is None:
            a = tiktoken.Encoding(
                "a",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
            b = sentencepiece.SentencePieceProcessor(model_proto=self._model)
            id_to_token = {rank: token for token, rank in self._ranks.items()}
            a_bytes = [id_to_token.get(rank, b"") for rank in range(a.n_vocab)]

            def encode_a(string: str) -> list[int]:
                if len(string) < LONG_STRING_THRESHOLD:
                    return a.encode_ordinary(string)
                return [
                    token
                    for chunk in BEFORE_LAST_SPACE.split(string)
                    for token in a.encode_ordinary(chunk)
                ]

            self._sides = (
                _TokenizerAdapter(
                    lambda strings: list(map(encode_a, strings)), a_bytes
                ),
                _TokenizerAdapter(
                    lambda strings: b.encode(
                        [string[1:] for string in strings], num_threads=1
                    ),
                    self._piece_bytes(b),
                ),
            )
        return self._sides

    def _encode(
        self, segments: pa.Array, chunk_size: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Encode in chunks, returning each tokenizer's ids and whether each segment's chunk round-trips in both."""
        data, bounds = from_binary(segments)
        is_chunk_start = (np.arange(len(segments)) % chunk_size == 0) | ~_ends_in_word(
            data, bounds[:-1]
        )
        chunks = to_binary(data, np.append(bounds[:-1][is_chunk_start], len(data)))
        ids, is_lossless = zip(
            *(tokenizer.encode(chunks) for tokenizer in self._loaded())
        )
        return ids, np.logical_and(*is_lossless)[np.cumsum(is_chunk_start) - 1]

    def _overlay(
        self, a_ids: np.ndarray, b_ids: np.ndarray, byte_bounds: np.ndarray
    ) -> tuple:
        """Align both encodings by byte offset. Each span between consecutive token boundaries (A or B) is one link."""
        a, b = self._loaded()
        flags = np.zeros(byte_bounds[-1] + 1, np.uint8)
        flags[counts_to_bounds(a.lengths[a_ids])] = 1
        flags[counts_to_bounds(b.lengths[b_ids])] += 2
        flags[byte_bounds] += 4
        flags = flags[flags > 0]
        # Number of A and B tokens preceding each flagged boundary.
        a_offsets = np.cumsum(flags & 1, dtype=np.int64) - 1
        b_offsets = np.cumsum((flags & 2) > 0) - 1
        segment_splits = np.flatnonzero(flags == 7)
        group_splits = np.flatnonzero((flags & 3) == 3)
        links = a_ids[a_offsets[:-1]] * self.b_size + b_ids[b_offsets[:-1]]

        a_groups = _join_strings(a.decimals.take(a_ids), a_offsets[group_splits], ",")
        b_groups = _join_strings(b.decimals.take(b_ids), b_offsets[group_splits], ",")
        groups = pc.binary_join_element_wise(
            a_groups, b_groups, pa.scalar("|", a_groups.type)
        )
        group_bounds = np.flatnonzero(flags[group_splits] == 7)
        tokens = Tokens(a_ids, a_offsets[segment_splits]), Tokens(
            b_ids, b_offsets[segment_splits]
        )
        return (
            *tokens,
            Tokens(links, segment_splits),
            np.diff(group_bounds),
            _join_strings(groups, group_bounds, ";"),
        )
