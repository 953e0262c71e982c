"""Test encoding against SentencePiece and a naive BPE encoder, and decoding with round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quotelake.llm.arrays import GOLDEN_GAMMA, mix64
from quotelake.llm.piece_codec import PieceCodec
from quotelake.llm.piece_model import PieceModel
from quotelake.llm.queries import PIECE_BPE, sampled_pieces
from quotelake.llm.tables import get_tokenizer_path
from tests.llm.corpus import documents, sort_rows, generate_text, sample_rows

MODEL_FILE = get_tokenizer_path(PIECE_BPE)
TEXTS = [
    *(
        "",
        " ",
        "a",
        "  two  spaces ",
        " " * 70,
        "\n\t\r\x00",
        "😀ﬁ①東京タワー",
        "<s></s><unk><0x41>",
    ),
    *(
        "a" * 63,
        "a" * 64,
        "a" * 65,
        "international" * 12,
        "=" * 150,
        generate_text(40, 1),
    ),
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(MODEL_FILE)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=MODEL_FILE)


def encode(model: PieceModel, texts: list, dropout: float, key: int = 7) -> list:
    keys = np.full(len(texts), key, np.uint64)
    return model.encode(pa.array(texts, pa.string()), keys, dropout).to_pylist()


def naive_encoding(
    processor: SentencePieceProcessor, text: str, dropout: float, key: int
) -> list:
    """Encode with BPE-dropout by repeatedly applying the highest-scoring merge that is not dropped."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁") if text else "", 1))
    while merges := [
        (-processor.get_score(piece_id), i)
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (piece_id := processor.piece_to_id(left + right))
        > processor.piece_to_id("<0xFF>")
        if mix64(key + position + piece_id * GOLDEN_GAMMA) >= dropout * 2**64
    ]:
        i = min(merges)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    pieces_per_symbol = (
        (
            [symbol]
            if processor.piece_to_id(symbol)
            else [f"<0x{b:02X}>" for b in symbol.encode()]
        )
        for _, symbol in symbols
    )
    return [
        processor.piece_to_id(piece) for pieces in pieces_per_symbol for piece in pieces
    ]


def test_encoding_without_dropout_matches_sentencepiece(model, library, sample_dir):
    texts = TEXTS + [text for (text,) in sample_rows(sample_dir, "documents", "text")]
    assert encode(model, texts, 0) == library.encode(texts)


@pytest.mark.parametrize("dropout, key", [(0.1, 7), (0.5, 2**64 - 3), (1, 0)])
def test_dropout_matches_naive_encoding_and_decodes_with_sentencepiece(
    model, library, dropout, key
):
    actual = encode(model, TEXTS, dropout, key)
    assert actual == [naive_encoding(library, text, dropout, key) for text in TEXTS]
    assert [library.decode(ids) for ids in actual] == TEXTS


def test_piece_count_increases_with_dropout(model):
    piece_counts = [
        len(encode(model, [generate_text(300, 1)], rate)[0])
        for rate in (0, 0.1, 0.5, 1)
    ]
    assert (
        piece_counts == sorted(set(piece_counts))
        and piece_counts[-1] == len(generate_text(300, 1)) + 1
    )


def test_encode_handles_empty_and_null_input(model):
    assert encode(model, [], 0.1) == [] and encode(model, [None, ""], 0.1) == [None, []]


def test_decode_handles_special_and_invalid_ids(model, library):
    word_id = library.piece_to_id("▁the")
    partial_utf8_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [0, -1, 10**6, None],
        [word_id, partial_utf8_id],
    ]
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [None, "", "the", "\ufffd" * 4, "the\ufffd"]


def test_edge_cases_round_trip_and_encoding_depends_only_on_seed_id_and_text(spark):
    text = generate_text(200, 2)
    rows = [
        *enumerate([*TEXTS, None, "▁a ▁", generate_text(150_000, 3) + "ab" * 5000]),
        (None, text),
    ]
    docs = documents(spark, [*rows, *[(-1, text)] * 2])
    codec = PieceCodec(spark, MODEL_FILE)
    actual = codec.encode(docs).withColumn("decoded", codec.decode("ids")).collect()
    assert len(actual) == len(rows) + 2 and all(
        row.decoded == row.text for row in actual
    )
    same_text_rows = sort_rows(row[:3] for row in actual if row.text == text)
    assert (
        same_text_rows[0] == same_text_rows[1]
        and same_text_rows[1][2] != same_text_rows[2][2]
    )
    single_row_df = documents(spark, [(-1, text)])
    assert (
        codec.encode(single_row_df).first()
        == same_text_rows[0]
        != codec.encode(single_row_df, seed=1).first()
    )
    assert codec.encode(documents(spark, [])).collect() == []


def test_query_is_lossless_on_sample(spark, sample_dir):
    lossless_counts = (
        sampled_pieces(spark, sample_dir).groupBy("lossless").count().collect()
    )
    assert lossless_counts == [
        (True, len(sample_rows(sample_dir, "documents", "doc_id")))
    ]
