"""Byte-level BPE vocabularies: tokenizer file readers and a compatibility check for adjacent tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of that pair's
bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization"). This allows left-to-right encoding.
"""

import base64
import json
import math
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_PAIRS = 80_000

# Tokenizer files map these bytes to the same code points, and all other bytes to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary:
    """Maps token bytes to ids and pairs to merge ranks. Without `merges`, a pair's rank is its merged token's id."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Mapping[tuple, int] | None = None,
        special_tokens: Sequence[str] = (),
    ):
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ids = ids
        self.merges = merges
        self.special = tuple(special_tokens)
        self.beginnings = {
            token[:end]: token[:end]
            for token in ids
            for end in range(1, len(token) + 1)
        }
        self._histories, self._neighbours = {}, {}

    def may_follow(self, previous: bytes, token: bytes) -> bool:
        """Return whether `token` can follow `previous` in a valid encoding. `previous` is empty for the first token."""
        is_valid = self._neighbours.get((previous, token))
        if is_valid is None:
            if len(self._neighbours) >= MAX_CACHED_PAIRS:
                self._neighbours.clear()
            is_valid = self._history(token)[-3] == token and (
                not previous or self._stay_apart(previous, token)
            )
            self._neighbours[previous, token] = is_valid
        return is_valid

    def _rank(self, left: bytes, right: bytes) -> float:
        return (
            self.ids.get(left + right, math.inf)
            if self.merges is None
            else self.merges.get((left, right), math.inf)
        )

    def _history(self, token: bytes) -> tuple[bytes | float, ...]:
        """Return a token's merge history: the first part, last part and next merge rank at each step.

        The steps are flattened and reference the vocabulary's interned bytes, so each history adds only one object.
        """
        if token not in self._histories:
            parts = [self.beginnings[bytes([byte])] for byte in token]
            history = []
            while not history or history[-1] < math.inf:
                rank, idx = min(
                    zip(map(self._rank, parts, parts[1:]), range(len(parts))),
                    default=(math.inf, 0),
                )
                history += parts[0], parts[-1], rank
                parts[idx : idx + 2] = [self.beginnings[b"".join(parts[idx : idx + 2])]]
            self._histories[token] = tuple(history)
        return self._histories[token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Replay both tokens' merges in rank order (leftmost first) and return whether none crosses their boundary."""
        left_history = self._history(left)
        right_history = self._history(right)
        left_idx = 0
        right_idx = 0
        while True:
            last = left_history[left_idx + 1]
            left_rank = left_history[left_idx + 2]
            first = right_history[right_idx]
            right_rank = right_history[right_idx + 2]
            if left_rank > self._rank(last, first) <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_idx += 3
            else:
                right_idx += 3


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"name the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, filename)


def read_ranks(path: str) -> Vocabulary:
    """Read a `.tiktoken` file with one Base64 token and its rank per line. The file is only read on the driver."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def read_tokenizer_json(path: str) -> Vocabulary:
    """Read a plain byte-level BPE model from a `tokenizers` file, rejecting options that would change token counts."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        or any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    codepoint_to_byte = dict(enumerate(non_printable, 256))
    token_bytes = {
        token: token.translate(codepoint_to_byte).encode("latin-1")
        for token in model["vocab"]
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {token_bytes[token]: token_id for token, token_id in model["vocab"].items()},
        {
            (token_bytes[left], token_bytes[right]): rank
            for rank, (left, right) in enumerate(pairs)
        },
        [token["content"] for token in added_tokens],
    )
