"""Interning pool that stores short byte strings in a contiguous buffer."""

from array import array

import numpy as np
import pyarrow as pa

from labelloom.llm.ragged import to_binary

EMPTY_SLOT = -1


class BytePool:
    """Assigns zero-based ids to distinct byte strings in insertion order.

    Overhead is about 20 bytes per string, compared with over 100 for a dict. All state lives in three flat buffers, so
    freeing a pool leaves no heap fragmentation that would prevent its memory from being returned to the OS.
    """

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0])
        self._slots = array("i", [EMPTY_SLOT]) * 16

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, number: int) -> bytearray:
        return self._data[self._bounds[number] : self._bounds[number + 1]]

    def __getstate__(self) -> tuple:
        return self._data, self._bounds

    def __setstate__(self, state: tuple) -> None:
        # Hashes of bytes are randomised per process, so the hash table must be rebuilt.
        self._data, self._bounds = state
        self._rehash()

    def number_of(self, value: bytes) -> int:
        """Return the id of `value`, inserting it if absent."""
        data = self._data
        offsets = self._bounds
        slots = self._slots
        slot = hash(value) % len(slots)
        while (string_id := slots[slot]) != EMPTY_SLOT:
            if data[offsets[string_id] : offsets[string_id + 1]] == value:
                return string_id
            slot -= 1
        slots[slot] = string_id = len(offsets) - 1
        data += value
        offsets.append(len(data))
        if 2 * string_id > len(slots):
            self._rehash()
        return string_id

    def take(self, string_ids: np.ndarray) -> pa.LargeBinaryArray:
        """Return the byte strings with the given ids."""
        return to_binary(bytes(self._data), np.array(self._bounds)).take(string_ids)

    def _rehash(self) -> None:
        self._slots = slots = array("i", [EMPTY_SLOT]) * (5 * len(self) + 16)
        for string_id in range(len(self)):
            slot = hash(bytes(self[string_id])) % len(slots)
            while slots[slot] != EMPTY_SLOT:
                slot -= 1
            slots[slot] = string_id
