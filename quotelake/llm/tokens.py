"""Encode text with a ``tokenizers`` model, packing token ids as little-endian uint32 bytes."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from quotelake.llm.arrays import from_byte_buffers, lengths_to_offsets, to_byte_buffers
from quotelake.llm.workers import prepare_workers

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64
# Limit the batch size: the tokenizer keeps the full encoding of every word in a call in memory.
_WORDS_PER_CALL = 2048


def make_token_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[Column], Column]:
    """Return a UDF that encodes a text column as token ids, without adding special tokens.

    The tokenizer file is read once and broadcast. Null text is treated as empty.
    """
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    @arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _load_tokenizer(definition.value).encode(texts).cast(pa.binary())

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice for the same row.
    return token_ids.asNondeterministic()


class WordCachingTokenizer:
    """A tokenizer that caches token ids per distinct word when this does not change the output.

    A plain byte-level model never merges a space with the preceding visible character, so text can
    safely be split there. For any other model, texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(definition))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        text_offsets, data = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_visible = (data > ord(" ")) & (data < 0x7F)
            # Detect U+00C0 to U+07FF by their UTF-8 lead byte; none of them is whitespace.
            is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
            is_boundary[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            from_byte_buffers(word_offsets, data)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encodings = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_offsets, ids = to_byte_buffers(
            pa.array(encodings, pa.large_binary()).take(words.indices)
        )
        return from_byte_buffers(
            id_offsets[np.searchsorted(word_offsets, text_offsets)], ids
        )

    def _ids_of(self, words: list[str]) -> list[bytes]:
        encodings = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encodings) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                [words[i] for i in batch_indices],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            counts = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch_indices)
            )
            ids_per_word = from_byte_buffers(
                lengths_to_offsets(counts * ID_BYTES), np.array(encoded.ids, ID_TYPE)
            )
            for i, ids in zip(
                batch_indices, ids_per_word.to_numpy(zero_copy_only=False)
            ):
                encodings[i] = ids
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(words[i]) <= _MAX_CACHED_WORD_LENGTH
                ):
                    self._known[words[i]] = ids
        return encodings


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> WordCachingTokenizer:
    return WordCachingTokenizer(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    spans_spaces = (
        " " in t["content"] or t["rstrip"] for t in definition.get("added_tokens", [])
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(spans_spaces)
    )
