"""A cache for expensive per-word computations, with constant-time lookups."""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.batches import from_bytes, splitmix64

_SLOT_BITS = 22
# Linear probing limit. A word that finds no free slot is recomputed on each call.
_PROBES = 4
_HASHED_BYTES = 64
_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordCache:
    """Cache the values of the first words seen, up to ``word_bytes`` bytes of words in total.

    Frequent words tend to appear early, so there is no eviction. ``compute`` maps distinct words
    to a binary array. The empty word maps to an empty value. Hashes only select slots: words are
    compared in full, so neither a collision nor a full cache changes a result.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], word_bytes: int):
        self._compute = compute
        self._word_bytes = word_bytes
        self._words = _StringBuffer(pa.string())
        self._values = _StringBuffer(pa.binary())
        # Free slots point to entry 0, the empty word.
        self._slots = np.zeros((1 << _SLOT_BITS) + _PROBES, np.int32)

    def values_of(self, words: pa.StringArray) -> pa.BinaryArray:
        entries, misses = self._find(words)
        new_words = words.take(misses).dictionary_encode()
        first_new_entry = len(self._words)
        if len(new_words):
            self._values.extend(self._compute(new_words.dictionary))
            self._words.extend(new_words.dictionary)
            entries[misses] = first_new_entry + new_words.indices.to_numpy()
        values = self._values.take(entries)
        n_retained = self._words.count_within(self._word_bytes)
        self._words.truncate(n_retained)
        self._values.truncate(n_retained)
        self._place(np.arange(first_new_entry, n_retained))
        return values

    def _find(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's entry index and the positions of the cache misses."""
        slots = _hash_to_slots(words)
        entries = self._slots[slots]
        misses = np.flatnonzero(self._differ(entries, words))
        for probe in range(1, _PROBES):
            entries[misses] = self._slots[slots[misses] + probe]
            misses = misses[self._differ(entries[misses], words.take(misses))]
        return entries, misses

    def _differ(self, entries: np.ndarray, words: pa.StringArray) -> np.ndarray:
        return pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )

    def _place(self, entries: np.ndarray) -> None:
        slots = _hash_to_slots(self._words.take(entries))
        for _ in range(_PROBES):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            is_collision = self._slots[slots] != entries
            slots = slots[is_collision] + 1
            entries = entries[is_collision]


class _StringBuffer:
    """An Arrow string or binary array, resizable in place and initialised with one empty value."""

    def __init__(self, kind: pa.DataType):
        self._kind = kind
        self._offsets = array("i", [0, 0])
        self._content = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def count_within(self, size: int) -> int:
        return bisect_right(self._offsets, size) - 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(self._kind, len(self), buffers).take(indices)

    def extend(self, strings: pa.Array) -> None:
        content, lengths = from_bytes(strings, np.uint8)
        self._offsets.frombytes(
            (len(self._content) + lengths.cumsum(dtype=np.int32)).tobytes()
        )
        self._content += content.tobytes()

    def truncate(self, count: int) -> None:
        del self._offsets[count + 1 :]
        del self._content[self._offsets[-1] :]


def _hash_to_slots(words: pa.StringArray) -> np.ndarray:
    """Hash each word's length and leading bytes, in 8-byte chunks, to a slot index."""
    content, lengths = from_bytes(words, np.uint8)
    chunks = np.ndarray(len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=1)
    starts = lengths.cumsum() - lengths
    hashes = lengths.astype(np.uint64) << np.uint64(56)
    hashes = splitmix64(hashes ^ chunks[starts] & _LOW_BYTES.take(lengths, mode="clip"))
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _HASHED_BYTES, 8):
        active = active[lengths[active] > offset]
        masks = _LOW_BYTES.take(lengths[active] - offset, mode="clip")
        hashes[active] = splitmix64(
            hashes[active] ^ chunks[starts[active] + offset] & masks
        )
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
