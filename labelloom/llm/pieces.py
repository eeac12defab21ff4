r"""Vectorised pre-tokenization: split a batch of texts into the pieces that a byte-level tokenizer encodes separately.

The pieces are the matches of `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from labelloom.llm.ragged import to_binary

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"

# Letters and numbers added after Unicode 16. The tokenizer libraries do not recognise them and treat them as symbols.
NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Pieces up to this length are processed in lock step with NumPy. Longer ones are too rare to benefit from vectorisation.
MAX_LOCK_STEP_BYTES = 200


class Split(NamedTuple):
    """The pieces of a batch of texts, plus the positions where truncating a text would change how it is split.

    Those positions are the ends of `gaps` (whitespace runs whose last character is split off because of the text that
    follows) and the middle of each of the three-character `contractions`.
    """

    pieces: pa.DictionaryArray
    piece_bounds: np.ndarray
    gaps: tuple[np.ndarray, np.ndarray]
    contractions: np.ndarray


class Splitter:
    """Pre-tokenizer backed by a lookup table from code point to character class."""

    def __init__(self):
        characters = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self.kinds = np.full(len(characters), OTHER, np.uint8)
        for kind, pattern in (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+"):
            for match in regex.finditer(pattern, characters):
                self.kinds[match.start() : match.end()] = kind
        for endpoints in (
            hex_range.split("-") for hex_range in NEWER_CHARACTERS.split()
        ):
            self.kinds[int(endpoints[0], 16) : int(endpoints[-1], 16) + 1] = OTHER

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> Split:
        """Split the UTF-8 texts in `data`, which are delimited by the byte offsets in `bounds`."""
        kinds = self._byte_kinds(data)
        is_text_bound = np.zeros(len(data) + 1, bool)
        is_text_bound[bounds] = True
        is_piece_bound = is_text_bound.copy()
        is_piece_bound[1:-1] |= kinds[1:] != kinds[:-1]

        run_bounds = np.flatnonzero(is_piece_bound)
        non_trailing_space_runs = np.flatnonzero(
            (kinds[run_bounds[:-1]] == SPACE) & ~is_text_bound[run_bounds[1:]]
        )
        starts = run_bounds[non_trailing_space_runs]
        ends = run_bounds[non_trailing_space_runs + 1]
        last_char_starts = ends - 1
        while (is_continuation := data[last_char_starts] & 0xC0 == 0x80).any():
            last_char_starts -= is_continuation
        is_piece_bound[last_char_starts], is_piece_bound[ends] = True, data[
            last_char_starts
        ] != ord(" ")

        apostrophes = np.flatnonzero((data == ord("'")) & is_piece_bound[:-1])
        long_contractions = []
        for contraction in CONTRACTIONS:
            positions = apostrophes
            for offset, byte in enumerate(contraction[1:], 1):
                positions = positions[~is_text_bound[positions + offset]]
                positions = positions[data[positions + offset] == byte]
            (
                is_piece_bound[positions + 1],
                is_piece_bound[positions + len(contraction)],
            ) = (False, True)
            long_contractions += [positions] * (len(contraction) > 2)

        piece_bounds = np.flatnonzero(is_piece_bound)
        gaps = (starts[starts < last_char_starts], ends[starts < last_char_starts])
        return Split(
            to_binary(data, piece_bounds).dictionary_encode(),
            piece_bounds,
            gaps,
            np.concatenate(long_contractions),
        )

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(bytearray(data).translate(self.kinds[:256]), np.uint8)
        non_ascii = np.flatnonzero(data > 0x7F)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[non_ascii] = np.repeat(
            self.kinds[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return kinds


def iter_lock_step_positions(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the positions of every piece's first byte, then second byte, and so on.

    Pieces are ordered longest first, so exhausted pieces are removed from the end of the yielded array.
    """
    starts = starts[np.argsort(-lengths.astype(np.int16), kind="stable")]
    for offset, n_finished in enumerate(np.bincount(lengths).cumsum()[:-1]):
        yield starts[: len(starts) - n_finished] + offset
