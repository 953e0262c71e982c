"""MinHash LSH bucketing and exact Jaccard checks on character shingles, for Arrow batches of lines.

Characters are UTF-16 code units. A line shorter than one shingle is treated as a single shingle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    UINT64_MASK,
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

# Lines are hashed in blocks small enough for their hashes to stay in the CPU cache.
_BLOCK_LINES = 128
_WORD_CHARS = 4
# Short lines are padded to one shingle with lone surrogates, which never occur in decoded text.
_PAD_BYTE = b"\xdc"


def build_probe_orders(
    bin_bits: int, band_starts: Sequence[int], rows_per_band: int
) -> np.ndarray:
    """Return the bin probe order per band and row: the row's own bin, then a fixed permutation."""
    primary_bins = np.add.outer(band_starts, np.arange(rows_per_band))
    counters = np.arange(1, (primary_bins.size << bin_bits) + 1, dtype=np.uint64)
    sort_keys = mix64(counters * GOLDEN_GAMMA).reshape(*primary_bins.shape, -1)
    np.put_along_axis(sort_keys, primary_bins[..., None], 0, axis=-1)
    return sort_keys.argsort()


def compute_band_buckets(
    lines: pa.Array,
    shingle_chars: int,
    bin_bits: int,
    band_starts: Sequence[int],
    rows_per_band: int,
) -> pa.Array:
    """Return one bucket hash per band of each line's one-permutation MinHash signature.

    Each band row uses the first non-empty bin in its own probe order.
    """
    probe_orders = build_probe_orders(bin_bits, band_starts, rows_per_band)
    ranks = probe_orders.argsort().astype(np.min_scalar_type(2**bin_bits))
    blocks = [np.empty(0, np.uint64)]
    for offsets, hashes in _iter_hashed_blocks(lines, shingle_chars):
        minima = np.full((len(offsets) - 1, 2**bin_bits), UINT64_MASK, np.uint64)
        flat_indices = offsets_to_segment_ids(offsets) << bin_bits
        flat_indices |= (hashes >> (64 - bin_bits)).view(np.int64)
        np.minimum.at(minima.ravel(), flat_indices, hashes)
        is_occupied = minima != UINT64_MASK
        band_values = minima[:, probe_orders[..., 0]]
        line, band, row = empty_indices = np.nonzero(band_values == UINT64_MASK)
        fallback_bins = np.where(
            is_occupied[line], ranks[band, row], 2**bin_bits
        ).argmin(axis=1)
        band_values[empty_indices] = minima[line, fallback_bins]
        buckets = np.array(band_starts, np.uint64)
        for row in range(rows_per_band):
            buckets = buckets * GOLDEN_GAMMA + band_values[..., row]
        blocks.append(buckets.ravel())
    all_buckets = mix64(np.concatenate(blocks)).view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(lines) + 1, dtype=np.int32) * len(band_starts), all_buckets
    )


def meets_jaccard_threshold(
    left: pa.Array, right: pa.Array, shingle_chars: int, percent: int
) -> pa.Array:
    """Check whether each pair of lines has a Jaccard similarity of at least ``percent / 100``."""
    matches = []
    for a, b in zip(
        _iter_shingle_hashes(left, shingle_chars),
        _iter_shingle_hashes(right, shingle_chars),
    ):
        union_size = _count_distinct(np.concatenate([a, b]))
        intersection_size = _count_distinct(a) + _count_distinct(b) - union_size
        matches.append(100 * intersection_size >= percent * union_size)
    return pa.array(matches, pa.bool_())


def _count_distinct(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return 1 + int(np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1]))


def _iter_shingle_hashes(lines: pa.Array, shingle_chars: int) -> Iterator[np.ndarray]:
    for offsets, hashes in _iter_hashed_blocks(lines, shingle_chars):
        yield from (
            hashes[start : end - shingle_chars + 1]
            for start, end in pairwise(offsets.tolist())
        )


def _iter_hashed_blocks(
    lines: pa.Array, shingle_chars: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's line offsets and the shingle hash at every character position.

    Shingles that would run past the end of their line get the maximum hash value as a sentinel.
    """
    texts = lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    for block_start in range(0, len(texts), _BLOCK_LINES):
        block = texts[block_start : block_start + _BLOCK_LINES]
        encoded = [text.decode(errors="replace").encode("utf-16-le") for text in block]
        encoded = [
            line_bytes.ljust(2 * shingle_chars, _PAD_BYTE) for line_bytes in encoded
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64) // 2)
        buffer = b"".join([*encoded, bytes(2 * (shingle_chars + _WORD_CHARS))])
        hashes = np.full(offsets[-1], GOLDEN_GAMMA, np.uint64)
        for char_offset in range(0, shingle_chars, _WORD_CHARS):
            # Read an overlapping 64-bit word at each character; shift out bits beyond the shingle.
            words = np.ndarray(
                len(hashes), "<u8", buffer, offset=2 * char_offset, strides=2
            )
            hashes ^= words << 16 * max(char_offset + _WORD_CHARS - shingle_chars, 0)
            hashes *= GOLDEN_GAMMA
            hashes ^= hashes >> 32
        hashes *= GOLDEN_GAMMA
        hashes[offsets[1:, None] - np.arange(1, shingle_chars)] = UINT64_MASK
        yield offsets, hashes
