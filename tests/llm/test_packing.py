"""Test sequence packing with exact round trips, and its fast paths against the reference tokenizer.

All prompts and responses are synthetic.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelake.llm import packing
from quotelake.llm.packing import SequenceLimits
from quotelake.llm.queries import BYTE_BPE, packing_plan
from quotelake.llm.tables import get_tokenizer_path
from quotelake.llm.tokens import WordCachingTokenizer
from tests.llm.corpus import documents, sort_rows, generate_text, sample_rows

TOKENIZER_FILE = get_tokenizer_path(BYTE_BPE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
WORDWISE = WordCachingTokenizer(Path(TOKENIZER_FILE).read_text(encoding="utf-8"))
END = bytes(4)
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "the",
    "'s",
    "é",
    "ß",
    "7",
    ".",
    "\x00",
    "\x1c",
    "\x85",
]
FRAGMENTS += ["\u00a0", "\u2003", "東", "😀", "<|endoftext|>"]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def group_and_validate_sequences(pieces: list, limits: SequenceLimits) -> list[list]:
    """Group pieces by sequence, asserting that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= limits.tokens
        assert len(sequence) <= limits.segments and all(
            piece.length for piece in sequence
        )
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return list(sequences.values())


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_word_caching_tokenizer_matches_reference(texts):
    assert WORDWISE.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    texts = [" ", "Two  Words", "", generate_text(50, 1)]
    reference = Tokenizer.from_str(tokenizer_json)
    actual = WordCachingTokenizer(tokenizer_json).encode(pa.array(texts)).to_pylist()
    assert actual == [ids_of(text, reference) for text in texts]


def test_dot_product_packing_pairs_complementary_demands():
    demands = np.array([[6, 1, 1]] * 5 + [[4, 1, 4]] * 5 + [[3, 1, 0]])
    bins, offsets = packing.dot_product_packing(demands, np.array([10, 3, 5]))
    assert bins.tolist() == [0, 1, 2, 3, 4] * 2 + [5]
    assert offsets.tolist() == [4] * 5 + [0] * 6


def test_each_token_is_packed_exactly_once_for_edge_cases(spark):
    texts = [None, "", "a" + " a" * 1022, "a" + " a" * 1023, generate_text(30_000, 1)]
    rows = [*enumerate(texts), (None, "no id"), *[(9, "the same row")] * 400]
    examples = packing.tokenize_documents(documents(spark, rows), TOKENIZER_FILE)
    pieces = packing.pack(packing.split_examples(examples), shard_pieces=50).collect()
    group_and_validate_sequences(pieces, SequenceLimits())
    reassembled = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reassembled[piece.doc_id] += piece.ids
    for doc_id, text in rows:
        expected[doc_id] += ids_of(text) + END
    assert reassembled == expected
    assert len({piece.sequence_id >> 24 for piece in pieces if piece.doc_id == 9}) > 4


def test_instruction_packing_respects_limits_and_preserves_loss_tokens(spark):
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    rows = [
        (i, generate_text(i % 40, i), generate_text(i % 17, -i)) for i in range(120)
    ]
    rows.append((120, None, None))
    instructions = spark.createDataFrame(
        rows, "doc_id long, prompt string, response string"
    )
    examples = packing.tokenize_instructions(instructions.coalesce(2), TOKENIZER_FILE)
    packed_df = packing.pack(packing.split_examples(examples, limits), limits)
    group_and_validate_sequences(packed_df.collect(), limits)
    loss_segments = []
    for sequence in packing.assemble_sequences(packed_df, limits).collect():
        assert len(sequence.ids) == 4 * limits.tokens
        for segment in sequence.segments:
            end = 4 * (segment.offset + segment.length)
            loss_ids = sequence.ids[end - 4 * segment.loss_tokens : end]
            loss_segments.append((segment.doc_id, segment.start, loss_ids))
    all_loss_ids = b"".join(ids for _, _, ids in sorted(loss_segments))
    assert all_loss_ids == b"".join(ids_of(response) + END for _, _, response in rows)


def test_packing_plan_is_independent_of_row_order(spark):
    def build_plan(rows: list[tuple]) -> list[tuple]:
        examples = packing.tokenize_documents(documents(spark, rows), TOKENIZER_FILE)
        return sort_rows(
            packing.pack(
                packing.split_examples(examples).drop("ids"), shard_pieces=30
            ).collect()
        )

    rows = [(i, generate_text(40 * (i % 5), i % 7)) for i in range(90)]
    assert build_plan(rows) == build_plan(rows[::-1])
    assert build_plan([]) == []


def test_query_packs_sample_with_little_padding(spark, sample_dir):
    pieces = packing_plan(spark, sample_dir).collect()
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    token_ids_by_doc = {doc_id: ids_of(text) + END for doc_id, text in rows}
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids) // 4
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[4 * piece.start :][: 4 * piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids_by_doc.values())) // 4
    assert total_tokens > 0.99 * 1024 * len(
        group_and_validate_sequences(pieces, SequenceLimits())
    )


def test_uncached_words_are_tokenized_in_bounded_batches():
    texts = [" ".join(f"word{i}" for i in range(start, 20_000, 2)) for start in (0, 1)]
    caching_tokenizer = WordCachingTokenizer(TOKENIZER.to_str())
    tokenizer_spy = caching_tokenizer._tokenizer = Mock(wraps=TOKENIZER)
    assert caching_tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(ids_of, texts)
    )
    batch_sizes = [len(call.args[0]) for call in tokenizer_spy.encode.call_args_list]
    assert sum(batch_sizes) == 20_000 and max(batch_sizes) <= 2048
