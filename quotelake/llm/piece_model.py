"""Vectorised SentencePiece byte-pair encoding (BPE) with BPE-dropout.

Adjacent symbol pairs that form a vocabulary piece go into a priority queue, ordered by highest
score and then leftmost position. Each step merges the top candidate and enqueues the new adjacent
pairs. With dropout (Provilkov et al., "BPE-Dropout", 2020) a candidate is skipped instead when a
hash of the document's key, the position and the piece falls below the dropout rate.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from quotelake.llm.arrays import (
    UINT64_MASK,
    GOLDEN_GAMMA,
    from_byte_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffers,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
# Sample text used to detect models that normalise their input or are not BPE.
_PROBE_TEXT = "  The ﬁrst  internationalisation\ttest: Ａ① naïve 123456 東京\n"

# A queue entry is packed into one integer that sorts by priority: rank, position, then piece id.
_PIECE_BITS, _PLACE_BITS = 20, 20
_RANK_SHIFT = _PIECE_BITS + _PLACE_BITS
_PIECE_MASK = 2**_PIECE_BITS - 1
_PLACE_MASK = 2**_PLACE_BITS - 1
_NO_MERGE = 1 << 62
_MERGED = -1

# Words up to _SHORT_WORD_LENGTH are merged in vectorised blocks of at most _BLOCK_SYMBOLS symbols.
_SHORT_WORD_LENGTH = 64
_BLOCK_SYMBOLS = 2**17


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(f(i) for f in special_checks)
        }
        self._unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._index_characters(vocab, len(pieces))
        self._index_merges(
            vocab, np.array([model.get_score(i) for i in range(len(pieces))])
        )

        piece_bytes = [b""] * len(pieces)
        for piece, piece_id in vocab.items():
            piece_bytes[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[self._unknown] = _REPLACEMENT
        self._surfaces = pa.array(piece_bytes, pa.large_binary())

        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in vocab)
        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0)[
            0
        ].as_py()
        if (
            spans_words
            or self._unknown in self._byte_ids
            or probe_ids != model.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{model_file} is not a lossless BPE model with pieces inside words"
            )

    def _index_characters(self, vocab: dict[str, int], vocab_size: int) -> None:
        self._character_ids = np.full(0x110000, self._unknown, np.int32)
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._character_ids[ord(" " if piece == _SPACE_MARK else piece)] = (
                    piece_id
                )
        self._mergeable = np.zeros(vocab_size, bool)
        mergeable_chars = {char for piece in vocab if len(piece) > 1 for char in piece}
        self._mergeable[[vocab[char] for char in mergeable_chars if char in vocab]] = (
            True
        )

    def _index_merges(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        merges = {
            vocab[piece[:split]] << _PIECE_BITS | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        ranks = np.unique(-scores, return_inverse=True)[1]
        merged_ids = np.array(list(merges.values()), np.int64)
        self._pairs = pd.Index(list(merges), np.int64)
        self._entries = np.append(
            ranks[merged_ids] << _RANK_SHIFT | merged_ids, _NO_MERGE
        )

    def encode(self, texts: pa.Array, seeds: np.ndarray, dropout: float) -> pa.Array:
        """Encode texts as token ids, preserving nulls. Each text has a 64-bit dropout seed."""
        prefixed_texts = [" " + text if text else "" for text in texts.to_pylist()]
        text_offsets = lengths_to_offsets(
            np.array([len(text) for text in prefixed_texts], np.int64)
        )
        code_points = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), np.uint32
        )
        symbols = self._character_ids[code_points]
        starts, lengths = self._words(code_points, symbols, text_offsets)
        salts = np.repeat(
            seeds - text_offsets[:-1].astype(np.uint64),
            np.diff(np.searchsorted(starts, text_offsets)),
        ) + starts.astype(np.uint64)
        threshold = min(int(dropout * 2**64), UINT64_MASK)

        for length in range(2, min(_SHORT_WORD_LENGTH, lengths.max(initial=0)) + 1):
            word_indices = np.flatnonzero(lengths == length)
            block_size = _BLOCK_SYMBOLS // length
            for block_start in range(0, len(word_indices), block_size):
                block = word_indices[block_start : block_start + block_size]
                positions = starts[block] + np.arange(length)[:, None]
                symbols[positions] = self._merge_side_by_side(
                    symbols[positions], salts[block], threshold
                )
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            positions = slice(starts[word_idx], starts[word_idx] + lengths[word_idx])
            symbols[positions] = self._merge_by_heap(
                symbols[positions], int(salts[word_idx]), threshold
            )

        offsets, ids = self._with_byte_fallback(code_points, symbols, text_offsets)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def _words(
        self, code_points: np.ndarray, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word starts and lengths, splitting at boundaries that no piece can cross."""
        is_space = code_points == ord(" ")
        is_mergeable = self._mergeable[symbols]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | ~(
            is_mergeable[1:] & is_mergeable[:-1]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return boundaries[:-1], np.diff(boundaries)

    def _entries_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._entries[self._pairs.get_indexer(left << _PIECE_BITS | right)]

    def _merge_side_by_side(
        self, words: np.ndarray, salts: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Apply BPE to a block of words, one per column, popping each word's best merge per round."""
        n_words = words.shape[1]
        padded = np.pad(
            words.astype(np.int64), ((1, 1), (0, 0)), constant_values=self._unknown
        )
        symbols = padded.ravel()
        positions = np.arange(padded.size)
        next_pos = positions + n_words
        prev_pos = positions - n_words
        salts = (salts + np.arange(len(padded), dtype=np.uint64)[:, None]).ravel()
        candidates = np.full(padded.size, _NO_MERGE)
        pair_starts = slice(n_words, -2 * n_words)
        candidates[pair_starts] = self._entries_for(
            symbols[pair_starts], symbols[2 * n_words : -n_words]
        )
        candidates |= positions << _PIECE_BITS
        while True:
            best = candidates.reshape(padded.shape).min(axis=0)
            best = best[best < _NO_MERGE]
            if not len(best):
                return padded[1:-1]
            pos = best >> _PIECE_BITS & _PLACE_MASK
            piece_ids = best & _PIECE_MASK
            candidates[pos] = _NO_MERGE
            keep_mask = _survives_dropout(
                salts[pos], piece_ids.view(np.uint64), threshold
            )
            pos = pos[keep_mask]
            piece_ids = piece_ids[keep_mask]
            before, right = prev_pos[pos], next_pos[pos]
            after = next_pos[right]
            symbols[pos], symbols[right], candidates[right] = (
                piece_ids,
                _MERGED,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[after] = after, pos
            candidates[before] = (
                self._entries_for(symbols[before], piece_ids) | before << _PIECE_BITS
            )
            candidates[pos] = (
                self._entries_for(piece_ids, symbols[after]) | pos << _PIECE_BITS
            )

    def _merge_by_heap(self, word: np.ndarray, salt: int, threshold: int) -> list[int]:
        """Apply the same merge order to one long word using a heap, in ``O(n log n)`` time."""
        symbols = [self._unknown, *word.tolist(), self._unknown]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, ...]] = []

        def push_candidate(pos: int) -> None:
            pair = symbols[pos] << _PIECE_BITS | symbols[next_pos[pos]]
            if pair in self._pairs:
                entry = int(self._entries[self._pairs.get_loc(pair)])
                heapq.heappush(
                    heap, (entry >> _RANK_SHIFT, pos, entry & _PIECE_MASK, pair)
                )

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            _, pos, piece_id, pair = heapq.heappop(heap)
            right = next_pos[pos]
            is_current = pair == symbols[pos] << _PIECE_BITS | symbols[right]
            if is_current and _survives_dropout(salt + pos, piece_id, threshold):
                symbols[pos], symbols[right] = piece_id, _MERGED
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[1:-1]

    def _with_byte_fallback(
        self, code_points: np.ndarray, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and ids, encoding out-of-vocabulary characters as UTF-8 bytes."""
        token_positions = np.flatnonzero(symbols != _MERGED)
        ids = symbols[token_positions]
        oov_indices = np.flatnonzero(ids == self._unknown)
        oov_code_points = code_points[token_positions[oov_indices]]
        widths = np.ones(len(ids), np.int64)
        widths[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = ids.repeat(widths)
        offsets = lengths_to_offsets(widths)
        oov_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[concat_ranges(offsets[oov_indices], widths[oov_indices])] = self._byte_ids[
            oov_bytes
        ]
        return offsets[np.searchsorted(token_positions, text_offsets)], ids

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets, data = to_byte_buffers(self._surfaces.take(ids))
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        byte_strings = from_byte_buffers(
            offsets[lengths_to_offsets(counts)], data
        ).to_pylist()
        texts = [
            text.removeprefix(b" ").decode(errors="replace") for text in byte_strings
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _survives_dropout(salt, piece_id, threshold: int):
    """Return whether a merge is kept under dropout. Accepts ``uint64`` arrays or integers."""
    return mix64(salt + piece_id * GOLDEN_GAMMA) >= threshold
