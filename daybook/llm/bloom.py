"""A sharded log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

A count c is quantised to level ``1 + floor(log2(c))``, and its key is inserted at every level up to
that one. A lookup probes successive levels until the first miss. False positives can only
overestimate a level, and the probability falls exponentially with each extra level.

The upper 32 bits of a key select its shard, and only the lower 32 are hashed within it. All bits of
an entry lie in one 64-bit block (Putze et al., WEA 2007), so a probe needs a single memory read.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from daybook.llm.batches import lengths_to_offsets, splitmix64

MAX_LEVEL = 64

# Together these give a false positive rate of about 2.5% per probe.
_BITS_PER_ENTRY = 9
_HASHES = 4

# Precomputed masks with up to ``_HASHES`` random bits set; an entry's hash selects one.
_PATTERNS = np.bitwise_or.reduce(
    1 << splitmix64(np.arange(_HASHES << 16, dtype=np.uint64)).reshape(_HASHES, -1) % 64
)
_MIDDLE_COUNTS = np.append(0.0, 0.75 * np.exp2(np.arange(1, MAX_LEVEL + 1)) - 0.5)


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so that sorted keys have sorted shard IDs."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


def shard_local_keys(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key, the only part used within a shard."""
    return keys.astype(np.uint32)


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return _MIDDLE_COUNTS[levels]


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a shard's bit array from distinct keys and their counts, sized to fit them."""
    levels = np.frexp(counts)[1]
    blocks = np.zeros(_BITS_PER_ENTRY * int(levels.sum()) // 64 + 8, "<u8")
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            blocks, *_blocks_and_masks(keys, level, np.uint64(len(blocks)))
        )
    return blocks.tobytes()


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Concatenated shards; ``starts`` holds each shard's block offset, then the end offset."""

    blocks: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, shard_bytes: Mapping[int, bytes], num_shards: int
    ) -> LogFrequencyFilter:
        shards = [
            np.frombuffer(shard_bytes.get(i, bytes(8)), "<u8")
            for i in range(num_shards)
        ]
        return cls(
            np.concatenate(shards), lengths_to_offsets([len(shard) for shard in shards])
        )

    def levels(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Return each key's level (0 if absent), probing only up to its ``max_levels`` entry."""
        shard_ids = shard_of(keys, len(self.starts) - 1)
        starts = self.starts[shard_ids]
        sizes = np.diff(self.starts).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active, level = np.flatnonzero(max_levels), 1
        while len(active):
            block_indices, masks = _blocks_and_masks(keys[active], level, sizes[active])
            active = active[
                (self.blocks[starts[active] + block_indices] & masks) == masks
            ]
            levels[active] = level
            active = active[max_levels[active] > level]
            level = level + 1
        return levels


def _blocks_and_masks(
    keys: np.ndarray, level: int, num_blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's shard-local block index and bit mask at ``level``."""
    hashes = splitmix64(shard_local_keys(keys) | np.uint64(level << 32))
    block_indices = (hashes >> np.uint64(32)) * num_blocks >> np.uint64(32)
    return block_indices.view(np.int64), _PATTERNS[hashes.astype(np.uint16)]
