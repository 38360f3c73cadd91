"""Multi-pattern search by block shifts (Wu and Manber, 1994), over arrays of integer symbols."""

from __future__ import annotations

import numpy as np

from surveystar.llm.batches import ranges

# Symbols per lane. The text is split into lanes with one cursor each, and all cursors advance in one vectorised step.
_LANE = 256
_MAX_BLOCK = 3
_MAX_TABLE_BITS = 25
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """Index of patterns of a fixed ``length``, given by their inclusive end positions ``ends`` in ``source``.

    Patterns are deduplicated: :meth:`find` returns distinct pattern ids, and :meth:`members` maps
    those ids back to indices into ``ends``.
    """

    def __init__(self, source: np.ndarray, ends: np.ndarray, length: int) -> None:
        self.length = length
        self._source = source
        self._block = min(_MAX_BLOCK, (length + 1) // 2)
        self._bits = min(_MAX_TABLE_BITS, (32 * len(ends)).bit_length())

        keys = self._bucket_keys(source, ends)
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        ends = ends[self._order]
        group_starts = np.flatnonzero(
            np.append(True, ~self._equal(source, ends[1:], ends[:-1]))
        )
        self._keys = keys[self._order[group_starts]]
        self._ends = ends[group_starts].astype(np.int32)
        self._first_members = np.append(group_starts, len(ends)).astype(np.int32)

        # The shift table maps each block hash to its minimum distance from the end of any pattern.
        max_shift = length - self._block + 1
        self._shifts = np.full(2**self._bits, min(max_shift, 255), np.uint8)
        for distance in reversed(range(min(max_shift, 255))):
            self._shifts[self._slots(source, self._ends - distance)] = distance

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and pattern id of every match in ``text``."""
        candidate_ends = self._stops(text)
        keys = self._bucket_keys(text, candidate_ends)
        candidate_indices, pattern_ids = ranges(
            np.searchsorted(self._keys, keys),
            np.searchsorted(self._keys, keys, "right"),
        )
        is_match = self._equal(
            text, candidate_ends[candidate_indices], self._ends[pattern_ids]
        )
        return candidate_ends[candidate_indices[is_match]], pattern_ids[is_match]

    def members(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand distinct pattern ids to the original patterns, as indices into ``pattern_ids`` and into ``ends``."""
        input_indices, positions = ranges(
            self._first_members[pattern_ids], self._first_members[pattern_ids + 1]
        )
        return input_indices, self._order[positions]

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return candidate end positions, where the shift is zero. Most other positions are skipped entirely."""
        cursors = np.arange(self.length - 1, len(text), _LANE)
        limits = np.minimum(cursors + _LANE, len(text))
        candidate_ends = [cursors[:0]]
        while cursors.size:
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hashes(symbols, ends, self._block) >> np.uint64(64 - self._bits)

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys that sort by suffix block bucket, then prefix hash, so buckets can be binary searched."""
        prefix_hashes = _hashes(symbols, ends - self._block, self.length - self._block)
        return self._slots(symbols, ends) << np.uint64(
            64 - self._bits
        ) | prefix_hashes >> np.uint64(self._bits)

    def _equal(
        self, symbols: np.ndarray, ends: np.ndarray, pattern_ends: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(ends), bool)
        for offset in range(self.length):
            is_equal &= symbols[ends - offset] == self._source[pattern_ends - offset]
        return is_equal


def _hashes(symbols: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length):
        hashes = (
            hashes ^ hashes >> np.uint64(29) ^ symbols[ends - offset].astype(np.uint64)
        ) * _GOLDEN_RATIO
    return hashes
