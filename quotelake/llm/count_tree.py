"""An R-tree over count vectors, for generating candidates in a Jaccard similarity search.

Each set's tokens are hashed into buckets, and the per-bucket counts form a point. For two sets, the
sum of the element-wise minima is an upper bound on the intersection size, and the sum of the maxima
is a lower bound on the union size. The same bounds hold for the corners of a bounding box, so an
entire subtree can be pruned at once. See Zhang et al., "A Transformation-Based Framework for
KNN Set Similarity Search" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 4
# Maximum number of coordinates compared per batch.
_CELLS_PER_BATCH = 2**20


class _BoundingBoxes(NamedTuple):
    """One tree level: each node's bounding box and the min and max set size in its subtree."""

    low: np.ndarray
    high: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.low), FANOUT)
        ufuncs = (np.minimum, np.maximum, np.minimum, np.maximum)
        return _BoundingBoxes(
            *(op.reduceat(bounds, starts) for op, bounds in zip(ufuncs, self))
        )


class CountTree:
    """A bulk-loaded R-tree over the rows of a non-empty count matrix."""

    def __init__(self, counts: np.ndarray):
        sizes = counts.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(
            np.column_stack([sizes, counts]), np.arange(len(counts))
        )
        points = counts[self._order]
        sizes = sizes[self._order]
        self._levels = [_BoundingBoxes(points, points, sizes, sizes)]
        while len(self._levels[-1].low) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(
        self, probes: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probe and point indices of pairs that may meet the threshold, sorted by probe."""
        probe_indices = np.arange(len(probes))
        root_level = len(self._levels) - 1
        batches = self._descend(
            probes,
            threshold_pct,
            root_level,
            probe_indices,
            np.zeros_like(probe_indices),
        )
        probe_idx, point_idx = np.concatenate(
            [np.empty((2, 0), np.int64), *batches], axis=1
        )
        return probe_idx, self._order[point_idx]

    def _descend(
        self,
        probes: np.ndarray,
        threshold_pct: int,
        level: int,
        probe_idx: np.ndarray,
        node_idx: np.ndarray,
    ) -> Iterator[np.ndarray]:
        boxes = self._levels[level]
        pairs = np.stack([probe_idx, node_idx])[:, node_idx < len(boxes.low)]
        batch_size = max(1, _CELLS_PER_BATCH // probes.shape[1])
        for start in range(0, pairs.shape[1], batch_size):
            batch = pairs[:, start : start + batch_size]
            batch = batch[
                :,
                _may_reach_threshold(probes[batch[0]], boxes, batch[1], threshold_pct),
            ]
            if level == 0:
                yield batch
            else:
                children = (batch[1, :, None] * FANOUT + np.arange(FANOUT)).ravel()
                child_probes = batch[0].repeat(FANOUT)
                yield from self._descend(
                    probes, threshold_pct, level - 1, child_probes, children
                )


def _may_reach_threshold(
    probes: np.ndarray, boxes: _BoundingBoxes, node_idx: np.ndarray, threshold_pct: int
) -> np.ndarray:
    def sum_rows(counts: np.ndarray) -> np.ndarray:
        return counts.sum(axis=1, dtype=np.int64)

    max_overlap = np.minimum(
        sum_rows(np.minimum(probes, boxes.high[node_idx])), boxes.most[node_idx]
    )
    min_union = np.maximum(
        sum_rows(np.maximum(probes, boxes.low[node_idx])),
        sum_rows(probes) + boxes.least[node_idx] - max_overlap,
    )
    return 100 * max_overlap >= threshold_pct * min_union


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order point indices top-down, splitting each node along its highest-variance axis."""
    if len(indices) <= FANOUT:
        return indices
    axis = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    child_size = FANOUT
    while child_size * FANOUT < len(indices):
        child_size *= FANOUT
    chunks = (
        indices[start : start + child_size]
        for start in range(0, len(indices), child_size)
    )
    return np.concatenate([_bulk_load_order(points, chunk) for chunk in chunks])
