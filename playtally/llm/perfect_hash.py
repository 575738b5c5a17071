"""A minimal perfect hash function that maps n distinct keys to slots 0 to n - 1 without collisions.

Implements the BBHash bitmap cascade (Limasset, Rizk, Chikhi and Peterlongo, 2017). At each level,
keys that hash to a unique position set that bit, and colliding keys move to the next level. A key's
slot is its rank: the number of set bits before its own. The structure uses about 3.3 bits per key,
and a lookup visits 1.6 levels on average.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from playtally.llm.arrays import lengths_to_offsets, hash64

_BITS_PER_KEY_AND_LEVEL = 2
_WORD = np.dtype("<u8")


@dataclass(frozen=True)
class PerfectHash:
    """The bitmaps of all levels in 64-bit ``words``, and the number of words in each level."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over distinct integer keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct.")
        levels = []
        while len(keys):
            num_bits = 64 * -(-len(keys) * _BITS_PER_KEY_AND_LEVEL // 64)
            positions = _hash_to_slots(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(_WORD))
            keys = keys[~is_unique[positions]]
        level_sizes = np.array([len(level) for level in levels], _WORD)
        return cls(level_sizes, np.concatenate([level_sizes[:0], *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, num_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            positions = _hash_to_slots(keys[pending], level, 64 * num_words)
            word_index = level_offset + (positions >> 6)
            word = self.words[word_index]
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            rank = self._bits_before[word_index] + np.bitwise_count(
                word & (bit_mask - np.uint64(1))
            )
            found = (word & bit_mask) > 0
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            level_offset += num_words
        return slots

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _hash_to_slots(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (hash64(keys, seed=level + 1) % np.uint64(num_bits)).astype(np.int64)
