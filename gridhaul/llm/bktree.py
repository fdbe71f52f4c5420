"""Vectorised BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is stored as two parallel lists. ``nodes`` holds distinct fingerprints, root first.
``edges`` encodes each node's link to its parent as the parent's index times 65 plus the Hamming
distance to that parent, which is unique among siblings. All trees in a batch are built and
searched together, one level per step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridhaul.llm.batches import as_lists, flatten_values, concat_ranges

_NUM_DISTANCES = 65
_NO_PARENT = -1
# Maximum number of (probe, node) pairs visited in one search step.
_VISITS_PER_STEP = 1 << 17


def grow(nodes: pa.Array) -> pa.Array:
    """Build a BK-tree for each list in ``nodes`` and return its ``edges``."""
    values, offsets = flatten_values(nodes)
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    edges = np.full(len(values), _NO_PARENT)
    pending = np.flatnonzero(np.arange(len(values)) != roots)
    parents = roots[pending]
    while len(pending):
        candidate_edges = parents * _NUM_DISTANCES + _hamming_distance(
            values[pending], values[parents]
        )
        unique_edges, first_indices, edge_indices = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        edges[children] = unique_edges - roots[children] * _NUM_DISTANCES
        still_pending = children[edge_indices] != pending
        pending = pending[still_pending]
        parents = children[edge_indices][still_pending]
    return as_lists(edges, offsets)


def search(
    nodes: pa.Array, edges: pa.Array, probes: pa.Array, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree for its list of ``probes``, yielding probes and the nodes within ``radius`` of them.

    If a probe is at distance ``d`` from a node, the triangle inequality limits the search to
    subtrees with edge distances from ``d - radius`` to ``d + radius``.
    """
    values, offsets = flatten_values(nodes)
    parent_edges = flatten_values(edges)[0]
    children = np.flatnonzero(parent_edges != _NO_PARENT)
    keys = (parent_edges + np.repeat(offsets[:-1], np.diff(offsets)) * _NUM_DISTANCES)[
        children
    ]
    order = np.argsort(keys)
    keys, children = keys[order], children[order]

    probe_values, probe_offsets = flatten_values(probes)
    stack = [(probe_values, np.repeat(offsets[:-1], np.diff(probe_offsets)))]
    while stack:
        probe, node = stack.pop()
        if len(probe) > _VISITS_PER_STEP:
            stack.append((probe[_VISITS_PER_STEP:], node[_VISITS_PER_STEP:]))
            probe = probe[:_VISITS_PER_STEP]
            node = node[:_VISITS_PER_STEP]
        distance = _hamming_distance(probe, values[node])
        yield probe[distance <= radius], values[node[distance <= radius]]
        start = np.searchsorted(
            keys, node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        count = (
            np.searchsorted(
                keys,
                node * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            - start
        )
        if count.any():
            stack.append(
                (np.repeat(probe, count), children[concat_ranges(start, count)])
            )


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
