"""Memoisation of an integer function, with vectorised lookups and one computation per uncached key."""

from collections.abc import Callable

import numpy as np

from labelloom.llm.words import GOLDEN

EMPTY = -1
MAX_LOAD = 0.7


class LazyHashTable:
    """An open-addressing hash table with 2^`bits` slots, populated on cache misses and cleared when full."""

    def __init__(self, bits: int):
        self.bits = bits
        self.clear()

    def clear(self) -> None:
        """Remove all entries. Slots are allocated on the next lookup, so an unused table is cheap to serialise."""
        self._keys = self._values = None
        self._room = int(MAX_LOAD * 2**self.bits)

    def get(self, keys: np.ndarray, compute: Callable[[int], int]) -> np.ndarray:
        """Return the values for the non-negative 64-bit `keys`, calling `compute` on cache misses."""
        slots = self._find(keys)
        values = self._values[slots]
        missing = self._keys[slots] == EMPTY
        if missing.any():
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            new_values = np.fromiter(
                map(compute, new_keys.tolist()), np.int64, len(new_keys)
            )
            values[missing] = new_values[inverse]
            if len(new_keys) > self._room:
                self.clear()
            self._insert(new_keys[: self._room], new_values[: self._room])
        return values

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by quadratic probing, or the first empty slot if the key is absent."""
        if self._keys is None:
            self._keys, self._values = np.full((2**self.bits, 2), EMPTY).T
        slots = (keys.view(np.uint64) * GOLDEN >> np.uint64(64 - self.bits)).view(
            np.int64
        )
        stored_keys, stride = self._keys[slots], 0
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != EMPTY))
        while len(pending):
            stride += 1
            slots[pending] = next_slots = (slots[pending] + stride) & (
                len(self._keys) - 1
            )
            stored_keys = self._keys[next_slots]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != EMPTY)]
        return slots

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._room -= len(keys)
        while len(keys):
            slots = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
