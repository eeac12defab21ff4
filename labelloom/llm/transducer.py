"""BPE encoding as a lazily determinised finite-state transducer from bytes to token ids.

The nondeterministic transducer traverses the vocabulary trie. At the end of any token that may follow the previous
one, it can also emit that token and return to the root; for any input, exactly one path ends at the root. A
deterministic state is the set of active paths, each with its pending (not yet emitted) tokens. A token is emitted as
soon as all paths agree on it, after a lookahead that depends on the vocabulary rather than the text.
"""

import marshal
import struct
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelloom.llm.byte_pool import BytePool
from labelloom.llm.lazy_table import LazyHashTable
from labelloom.llm.pieces import MAX_LOCK_STEP_BYTES, iter_lock_step_positions
from labelloom.llm.ragged import (
    counts_to_bounds,
    from_binary,
    run_start_mask,
    to_binary,
)
from labelloom.llm.vocabulary import Vocabulary

# A path is (last emitted token, pending tokens..., prefix of the current token).
Paths = list[tuple[bytes, ...]]
START: Paths = [(b"", b"")]
END_OF_PIECE = 256
ALPHABET_SIZE = 257
GROUP_BYTES = 1 << 18


class Transducer:
    """Encodes pieces as little-endian 32-bit token ids. The state cache is reset when it exceeds `max_states`.

    A state is stored as its index times `ALPHABET_SIZE`, so `state + symbol` is the key of an arc. The start is 0.
    """

    def __init__(self, vocabulary: Vocabulary, max_states: int = 320_000):
        self.vocabulary = vocabulary
        self.max_states = max_states
        self._unfinished = {
            vocabulary.beginnings.get(prefix[:-1]) for prefix in vocabulary.beginnings
        } - {None}
        # With a rank file, a piece that exactly matches a token is encoded as that token, regardless of the merges.
        exact_matches = (
            {token: self._packed(token) for token in vocabulary.ids}
            if vocabulary.merges is None
            else {}
        )
        self._whole, self._whole_ids = (
            pa.array(list(items), pa.large_binary())
            for items in (exact_matches, exact_matches.values())
        )
        self._arcs = LazyHashTable(bits=20)
        self._forget()

    def encode(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed token ids of each piece."""
        ids = self._whole_ids.take(pc.index_in(pieces, self._whole))
        lengths = pc.binary_length(pieces).to_numpy()
        is_unmatched = ids.is_null().to_numpy(zero_copy_only=False)
        is_short = is_unmatched & (lengths <= MAX_LOCK_STEP_BYTES)
        is_long = is_unmatched & (lengths > MAX_LOCK_STEP_BYTES)
        groups = np.split(
            np.flatnonzero(is_short),
            np.flatnonzero(run_start_mask(lengths[is_short].cumsum() // GROUP_BYTES))[
                1:
            ],
        )
        ids = pc.replace_with_mask(
            ids,
            is_short,
            pa.concat_arrays([self._run_many(pieces.take(group)) for group in groups]),
        )
        return pc.replace_with_mask(
            ids,
            is_long,
            pa.array(map(self._run_one, pieces.filter(is_long).to_pylist()), ids.type),
        )

    def step(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Build the arc for a byte or `END_OF_PIECE`, returning the next state and the emitted ids."""
        paths = marshal.loads(self._paths[state // ALPHABET_SIZE])
        if symbol == END_OF_PIECE:
            return 0, b"".join(map(self._packed, paths[-1][1:-1]))
        paths, emitted = self._advance(paths, bytes((symbol,))), b""
        while len(paths[0]) > 2:
            if len({path[1] for path in paths}) > 1:
                # No new token can directly follow the last emitted one, so merge states that differ only in that token.
                return self._state_of([(b"", *path[1:]) for path in paths]), emitted
            paths, emitted = [path[1:] for path in paths], emitted + self._packed(
                paths[0][1]
            )
        return self._state_of(paths), emitted

    def _packed(self, token: bytes) -> bytes:
        return struct.pack("<I", self.vocabulary.ids[token])

    def _run_many(self, pieces: pa.Array) -> pa.Array:
        if len(self._paths) > self.max_states:
            self._forget()
        data, bounds = from_binary(pieces)
        symbols = np.insert(data.astype(np.int64), bounds[1:], END_OF_PIECE)
        bounds = counts_to_bounds(np.diff(bounds) + 1)
        states = np.zeros(len(pieces), np.int64)
        outputs = np.empty(len(symbols), np.int32)
        for positions in iter_lock_step_positions(bounds[:-1], np.diff(bounds)):
            arcs = self._arcs.get(
                states[: len(positions)] + symbols[positions], self._numbered_arc
            )
            states, outputs[positions] = arcs >> 32, arcs & 0xFFFFFFFF
        data, output_bounds = from_binary(self._outputs.take(outputs))
        return to_binary(data, output_bounds[bounds])

    def _run_one(self, piece: bytes) -> bytes:
        state, arcs, emitted = 0, {}, bytearray()
        for symbol in chain(piece, [END_OF_PIECE]):
            if state + symbol not in arcs:
                if len(self._paths) + len(arcs) > self.max_states:
                    state = self._forget(
                        keep=marshal.loads(self._paths[state // ALPHABET_SIZE])
                    )
                    arcs = {}
                arcs[state + symbol] = self.step(state, symbol)
            state, ids = arcs[state + symbol]
            emitted += ids
        return bytes(emitted)

    def _forget(self, keep: Paths = START) -> int:
        self._paths, self._outputs = BytePool(), BytePool()
        self._arcs.clear()
        self._state_of(START)
        return self._state_of(keep)

    def _numbered_arc(self, key: int) -> int:
        """Pack an arc into one integer, with the next state in the high bits and the output index in the low 32."""
        state, ids = self.step(key, key % ALPHABET_SIZE)
        return state << 32 | self._outputs.number_of(ids)

    def _state_of(self, paths: Paths) -> int:
        # Serialised paths use a third of the memory of nested tuples. Marshal v2 gives equal bytes for equal values.
        return self._paths.number_of(marshal.dumps(paths, 2)) * ALPHABET_SIZE

    def _advance(self, paths: Paths, byte: bytes) -> Paths:
        """Consume `byte` and return the active paths, ordered from the deepest in the trie to the one at the root."""
        vocabulary = self.vocabulary
        partial_paths = []
        root_paths = []
        for path in paths:
            prefix = vocabulary.beginnings.get(path[-1] + byte)
            if prefix in self._unfinished:
                partial_paths.append((*path[:-1], prefix))
            if (
                not root_paths
                and prefix in vocabulary.ids
                and vocabulary.may_follow(path[-2], prefix)
            ):
                root_paths.append((*path[:-1], prefix, b""))
        return partial_paths + root_paths
