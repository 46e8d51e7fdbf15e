"""A compact hash table with vectorized lookups and inserts."""

import numpy as np


class HashTable:
    """Map 64-bit hashes to non-zero values, using two flat arrays with linear probing."""

    def __init__(self, capacity: int, dtype: type = np.int32):
        self.capacity = capacity
        self.size = 0
        bits = max(2 * capacity - 1, 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.zeros(1 << bits, dtype)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, capacity: int = 0) -> "HashTable":
        """Build a table from distinct ``keys``. Extra ``capacity`` speeds up lookups of missing keys."""
        table = cls(max(len(keys), capacity), values.dtype)
        table.add(keys, values)
        return table

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        slots = (keys >> self._shift).view(np.int64)
        values = self._values.take(slots)
        pending = np.flatnonzero((values != 0) & (self._keys.take(slots) != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) % len(self._keys)
            values[pending] = slot_values = self._values[slots]
            is_collision = (slot_values != 0) & (self._keys[slots] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert ``keys``, which must be distinct and not already in the table."""
        if self.size + len(keys) > self.capacity:
            raise ValueError(f"the table holds at most {self.capacity} keys")
        self.size += len(keys)
        slots = (keys >> self._shift).view(np.int64)
        while len(keys):
            is_free = self._values[slots] == 0
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)
