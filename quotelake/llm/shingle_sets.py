"""Represent documents as sets of hashed word shingles, and partition those sets by hash."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    UINT64_MASK,
    GOLDEN_GAMMA,
    hash_words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """A minimum Jaccard similarity, in ``percent``, between sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie between 1 and 100"
            )

    def most_different(self, size: int) -> int:
        """Return the maximum size of the symmetric difference with any matching set."""
        return size * (100 - self.percent) // self.percent

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a set that can match a set of ``size`` shingles."""
        return -(-size * self.percent // 100)


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes.

    A text shorter than ``shingle_size`` words has a single shingle, or none if it has no words.
    """
    offsets, word_hashes = hash_words(texts)
    hashes = word_hashes[: max(len(word_hashes) - shingle_size + 1, 0)].copy()
    for i in range(1, shingle_size):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[i : i + len(hashes)]
    hashes = mix64(hashes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= shingle_size:
            sorted_hashes = np.sort(hashes[start : end - shingle_size + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            text_hash = 0
            for word_hash in word_hashes[start:end].tolist():
                text_hash = (text_hash * GOLDEN_GAMMA + word_hash) & UINT64_MASK
            yield np.array([mix64(text_hash)] if end > start else [], np.uint64)


def count_shingles_by_group(shingles: np.ndarray, level: int) -> np.ndarray:
    """Count the shingles in each of ``2 ** level`` groups, keyed by their leading bits."""
    return np.bincount((shingles >> (64 - level)).astype(np.intp), minlength=1 << level)


def hash_largest_groups(
    shingles: np.ndarray, level: int, num_groups: int
) -> np.ndarray:
    """Return content hashes of the largest groups, in an order that is consistent across sets."""
    counts = count_shingles_by_group(shingles, level)
    group_salts = np.arange(1 << level, 2 << level, dtype=np.uint64) * GOLDEN_GAMMA
    group_hashes = (
        segment_sums(shingles, lengths_to_offsets(counts)) + group_salts
    ).view(np.int64)
    return group_hashes[np.lexsort((group_hashes, -counts))[:num_groups]]


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for each pair of set indices. ``left`` must be sorted."""
    sizes = np.array([len(members) for members in sets])
    offsets = lengths_to_offsets(sizes)
    vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    in_left_set = np.zeros(len(vocabulary), bool)
    overlaps = np.zeros(len(left), np.int64)
    for left_id, start, count in zip(
        *np.unique(left, return_index=True, return_counts=True)
    ):
        left_tokens = tokens[offsets[left_id] : offsets[left_id + 1]]
        right_ids = right[start : start + count]
        in_left_set[left_tokens] = True
        hits = in_left_set[tokens[concat_ranges(offsets[right_ids], sizes[right_ids])]]
        overlaps[start : start + count] = segment_sums(
            hits, lengths_to_offsets(sizes[right_ids]), np.int64
        )
        in_left_set[left_tokens] = False
    return overlaps
