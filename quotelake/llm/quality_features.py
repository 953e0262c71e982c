"""Feature extraction for the quality classifier: text statistics, hashed metadata and words."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    hash_strings,
    hash_words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_byte_buffers,
    segment_sums,
)
from quotelake.llm.factorisation_machine import SparseRows

# Feature index layout: text statistics, then hashed metadata, then hashed words.
STATISTIC_SLOTS = 16
_METADATA_BITS = 10
_WORD_BITS = 17
_WORD_FEATURE_OFFSET = STATISTIC_SLOTS + 2**_METADATA_BITS
NUM_FEATURES = _WORD_FEATURE_OFFSET + 2**_WORD_BITS

# Word weights are L2-normalised with their L1 norm capped here, so length alone is not a signal.
_MAX_WORD_MASS = 8

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<>@\\^_`{|}~=+",
    "line_ends": "\n",
}


def featurise(texts: pa.Array, metadata: Sequence[pa.Array] = ()) -> SparseRows:
    """Build a sparse feature row from each full text, with one hashed feature per metadata column."""
    offsets, word_hashes = hash_words(texts)
    word_row_ids, buckets, counts = _counted(
        offsets_to_segment_ids(offsets), word_hashes, _WORD_BITS
    )
    weights = 1 + np.log(counts.astype(np.float32))
    l2_norms = np.sqrt(np.bincount(word_row_ids, weights**2))
    weights /= np.maximum(
        l2_norms, np.bincount(word_row_ids, weights) / _MAX_WORD_MASS
    )[word_row_ids]

    statistics = _compute_text_statistics(texts, offsets, word_hashes)
    fixed_features = [np.full(len(texts), slot) for slot in range(len(statistics))] + [
        STATISTIC_SLOTS
        + (mix64(hash_strings(values.fill_null("")) + i) >> (64 - _METADATA_BITS))
        for i, values in enumerate(metadata)
    ]
    metadata_weights = [np.ones(len(texts))] * len(metadata)

    row_offsets = lengths_to_offsets(
        np.bincount(word_row_ids, minlength=len(texts)) + len(fixed_features)
    )
    is_fixed = np.zeros(row_offsets[-1], bool)
    is_fixed[row_offsets[:-1, None] + np.arange(len(fixed_features))] = True
    features = np.empty(row_offsets[-1], np.int32)
    values = np.empty(row_offsets[-1], np.float32)
    features[is_fixed], features[~is_fixed] = (
        np.column_stack(fixed_features).ravel(),
        _WORD_FEATURE_OFFSET + buckets,
    )
    values[is_fixed], values[~is_fixed] = (
        np.column_stack(statistics + metadata_weights).ravel(),
        weights,
    )
    return SparseRows(row_offsets, features, values)


def _counted(
    row_ids: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct (row id, bucket) pairs and counts, bucketing by leading hash bits."""
    keys = np.sort(row_ids << bits | (hashes >> (64 - bits)).view(np.int64))
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return (
        keys[run_starts] >> bits,
        keys[run_starts] & (2**bits - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _compute_text_statistics(
    texts: pa.Array, offsets: np.ndarray, word_hashes: np.ndarray
) -> list[np.ndarray]:
    """Compute text statistics, scaled so that prose of any length is within a few units of zero."""
    byte_offsets, data = to_byte_buffers(texts)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    n_words = np.maximum(np.diff(offsets), 1)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_lookup[list(chars.encode())] = class_id
    class_ids = class_lookup[data]
    match_positions = np.flatnonzero(class_ids)
    class_ids, match_offsets = class_ids[match_positions], np.searchsorted(
        match_positions, byte_offsets
    )
    class_ratios = [
        segment_sums(class_ids == class_id, match_offsets, np.int64) / n_bytes
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]

    row_ids = offsets_to_segment_ids(offsets)
    is_same_row = row_ids[1:] == row_ids[:-1]
    bigram_row_ids = row_ids[1:][is_same_row]
    left = word_hashes[:-1][is_same_row]
    right = word_hashes[1:][is_same_row]
    n_adjacent_duplicates = np.bincount(
        bigram_row_ids[left == right], minlength=len(texts)
    )
    distinct_bigram_row_ids, _, counts = _counted(bigram_row_ids, left * 31 + right, 32)
    n_duplicate_bigrams = np.bincount(distinct_bigram_row_ids, counts - 1, len(texts))
    return [
        np.clip(np.log(n_words) / 2 - 2.5, -2.5, 2),
        np.clip(2 * np.log(n_bytes / n_words / 6), -3, 3),
        3 * n_adjacent_duplicates / n_words,
        3 * n_duplicate_bigrams / n_words,
        *(4 * np.sqrt(ratio) for ratio in class_ratios),
    ]
