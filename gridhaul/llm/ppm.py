"""Compute code lengths using prediction by partial matching (PPM; Cleary and Witten, 1984) with static counts.

An n-gram (``gram``) is a byte plus the ``order`` bytes before it, packed into an integer with the
predicted byte in the least significant position. A byte's code length depends only on its n-gram.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from gridhaul.llm.batches import SLICE_BYTES, flatten_bytes

MAX_ORDER = 6
# Pads the positions before the start of a text. This byte never occurs in UTF-8.
_START_PADDING = 0xFF

Level = dict[str, np.ndarray]


def ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram of every byte in bounded-size windows, with all text offsets clipped to each window."""
    data, offsets = flatten_bytes(texts)
    data = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, offsets[-1], 2 * SLICE_BYTES):
        size = min(2 * SLICE_BYTES, offsets[-1] - start)
        grams = np.zeros((size, 4 if order < 4 else 8), np.uint8)
        for lag in range(order + 1):
            grams[:, lag] = data[start + order - lag :][:size]
        for depth in range(order):
            pad_rows = offsets[:-1] + depth - start
            grams[
                pad_rows[(pad_rows >= 0) & (pad_rows < size)], depth + 1 : order + 1
            ] = _START_PADDING
        yield grams.view(f"<u{grams.shape[1]}").ravel(), np.clip(
            offsets - start, 0, size
        )


def build_context_tree(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> list[Level]:
    """Build the tree of all contexts of up to ``order`` bytes, with one level per context length.

    Each level holds sorted ``grams`` with their ``counts``, and sorted ``contexts`` with the ``total``
    and ``distinct`` counts of the bytes that follow each. A context's parent drops its oldest byte,
    and ``excluded`` is the total count of those same following bytes in the parent.
    """
    levels = []
    for length in range(order + 1):
        suffixes, suffix_idx = np.unique(
            _last_bytes(grams, length + 1), return_inverse=True
        )
        level = {"grams": suffixes, "counts": np.bincount(suffix_idx, counts)}
        level["contexts"], context_idx = np.unique(suffixes >> 8, return_inverse=True)
        level["total"], level["distinct"] = np.bincount(
            context_idx, level["counts"]
        ), np.bincount(context_idx)
        parent_counts = (
            _lookup_counts(levels[-1], _last_bytes(suffixes, length))
            if levels
            else np.ones(len(suffixes))
        )
        level["excluded"] = np.bincount(context_idx, parent_counts)
        levels.append(level)
    return levels


def code_lengths(tree: Sequence[Level], grams: np.ndarray) -> np.ndarray:
    """Return the code length, in bits, of the last byte of each n-gram.

    Coding starts in the longest known context and escapes to shorter ones until the byte is found,
    falling back to a uniform distribution. The escape count is the number of distinct bytes seen in
    the context (method C), and bytes ruled out by an escape are excluded from all later steps.
    """
    probability = np.ones(len(grams))
    excluded = np.zeros(len(grams))
    uncoded = np.ones(len(grams), bool)
    for length, level in reversed(list(enumerate(tree))):
        rows = np.flatnonzero(uncoded)
        suffixes = _last_bytes(grams[rows], length + 1)
        context_idx, found = _search_sorted(level["contexts"], suffixes >> 8)
        rows = rows[found]
        context_idx = context_idx[found]
        count = _lookup_counts(level, suffixes[found])
        escapes = level["distinct"][context_idx]
        probability[rows] *= np.where(count > 0, count, escapes) / (
            level["total"][context_idx] - excluded[rows] + escapes
        )
        excluded[rows], uncoded[rows] = level["excluded"][context_idx], count == 0
    probability[uncoded] /= 256 - excluded[uncoded]
    return -np.log2(probability)


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def _search_sorted(
    keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return idx, keys[idx] == lookup_keys


def _lookup_counts(level: Level, grams: np.ndarray) -> np.ndarray:
    idx, found = _search_sorted(level["grams"], grams)
    return np.where(found, level["counts"][idx], 0)
