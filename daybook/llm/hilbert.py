"""Map documents onto a Hilbert curve so that similar documents get nearby keys."""

from __future__ import annotations

import numpy as np

from daybook.llm.batches import lengths_to_parent_indices, splitmix64

_KEY_BITS = 60
_FEATURES = 1024


def document_keys(
    token_ids: np.ndarray, lengths: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute each document's Hilbert key using feature hashing and a random projection.

    Counts are square-root scaled so that frequent tokens do not dominate. The projection uses only
    integer values, which makes a key independent of how documents are batched.
    """
    token_features = (
        splitmix64(np.arange(token_ids.max(initial=0) + 1, dtype=np.uint64)) % _FEATURES
    )
    flat_indices = (
        lengths_to_parent_indices(lengths) * _FEATURES
        + token_features.astype(np.int32)[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) * _FEATURES).reshape(
        -1, _FEATURES
    )
    scaled_counts = np.ceil(np.sqrt(counts))
    vectors = _FEATURES * scaled_counts - scaled_counts.sum(axis=1, keepdims=True)
    signs = np.where(
        splitmix64(np.arange(_FEATURES * dimensions, dtype=np.uint64)) >> 63, 1.0, -1.0
    )
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    # Projections are roughly standard normal; the approximate CDF spreads them evenly over (0, 1).
    coords = (
        1 + np.tanh(0.85 * (vectors @ signs.reshape(_FEATURES, dimensions)) / norms)
    ) / 2
    bits = _KEY_BITS // dimensions
    return hilbert_keys(
        np.minimum((coords * 2**bits).astype(np.int64), 2**bits - 1), bits
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = points.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    # The interleaved bits are now the key's Gray code.
    keys, parity = np.zeros((2, len(points)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys
