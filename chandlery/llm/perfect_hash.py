"""A minimal perfect hash over one shard's digests, stored as levels of bit arrays at about three bits per key.

The construction follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017):
at each level, keys without a collision set their bit, and colliding keys are rehashed at the next level. A key's slot
is the rank of its bit, i.e. the number of set bits before it.
"""

from dataclasses import dataclass

import numpy as np

from chandlery.llm.batches import lengths_to_offsets, splitmix64


@dataclass(frozen=True)
class PerfectHash:
    level_sizes: list[int]
    bits: bytes

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys, given as rows of 64-bit words."""
        levels = []
        while len(keys):
            size = (len(keys) + 63) // 64 * 64
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            b"".join(np.packbits(level).tobytes() for level in levels),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot: unique in [0, n) for the n original keys, and arbitrary or -1 for unknown keys."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = lengths_to_offsets(bits)
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (size, start) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            positions = start + _hash_to_slots(keys[unresolved], level, size)
            is_set = bits[positions]
            slots[unresolved[is_set]] = ranks[positions[is_set]]
            unresolved = unresolved[~is_set]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = splitmix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        state = splitmix64(state ^ word)
    return (state % np.uint64(size)).astype(np.int64)
