"""Test each pipeline stage on targeted documents. The texts and email address are synthetic."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.llm.queries import BYTE_BPE
from quotelake.llm.tables import get_tokenizer_path
from tests.llm.corpus import documents, generate_text


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    footer = generate_text(12, 500)
    words = generate_text(240, 501).split(" ")
    high_quality = {i: generate_text(60 + 3 * i, i) for i in range(40)}
    low_quality = {
        i: generate_text(3 * i - 60, i).replace(" ", "### ") for i in range(40, 80)
    }

    def wrap_words(width: int) -> str:
        return "\n".join(
            " ".join(words[i : i + width]) for i in range(0, len(words), width)
        )

    stage_cases = {
        100: f"{generate_text(70, 100)}\n{footer}",
        101: f"{footer}!\n{generate_text(70, 101)}",
        102: high_quality[0],
        103: wrap_words(20),
        104: wrap_words(80),
        105: f"{generate_text(900, 105)} jo [at] example [dot] com",
        106: generate_text(90, 106).replace(" ", "### "),
    }
    texts = high_quality | low_quality | stage_cases | {107: None, 108: ""}
    columns = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "n_chars": [0] * len(texts),
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    labels = {"doc_id": range(80), "quality": [1] * 40 + [0] * 40}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    token_ids = defaultdict(list)
    for chunk in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    assert {
        doc_id: tokenizer.decode(ids[:-1])
        for doc_id, ids in token_ids.items()
        if ids != [0]
    } == high_quality | {
        100: stage_cases[100],
        101: generate_text(70, 101),
        103: stage_cases[103],
        105: f"{generate_text(900, 105)} [EMAIL]",
    }


def test_text_editing_stages_update_n_chars(spark):
    docs = spark.createDataFrame(
        [(1, "to 10.0.0.1", 11)], "doc_id long, text string, n_chars long"
    )
    assert corpus_pipeline.mask_personal_data(spark, docs, "").collect() == [
        (1, "to [IP]", 7)
    ]


def test_stages_handle_empty_input_and_preserve_schema(spark, sample_dir):
    empty_df = documents(spark, [])
    results = [
        stage(spark, empty_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
