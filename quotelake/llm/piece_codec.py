"""Encode documents to SentencePiece ids with seeded BPE-dropout, and decode ids back to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from quotelake.llm.documents import only
from quotelake.llm.piece_model import PieceModel
from quotelake.llm.workers import prepare_workers


class PieceCodec:
    """Lossless BPE encoder and decoder.

    The model is loaded once and broadcast; its size is bounded by the vocabulary.

    Encoding and decoding are row-wise and need no shuffle. Nulls are preserved, and empty text
    produces no ids. Long texts are never truncated, and ties in merge score go to the leftmost
    merge. Duplicate rows get the same ids, extra columns are ignored, and empty input returns no
    rows.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        prepare_workers(spark)
        self._model = spark.sparkContext.broadcast(PieceModel(model_file))

    def encode(self, docs: DataFrame, dropout: float = 0.1, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``text`` and ``ids``, skipping merges with probability ``dropout``.

        Segmentation depends only on the seed, document id and text, so task retries are
        deterministic; use a different seed per epoch. Without dropout the output matches
        SentencePiece, except that U+2581, which SentencePiece cannot distinguish from a space, is
        encoded with byte fallback.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must lie between 0 and 1")
        model = self._model

        @arrow_udf("array<int>")
        def encoded(texts: pa.Array, row_seeds: pa.Array) -> pa.Array:
            return model.value.encode(
                texts, row_seeds.to_numpy().view(np.uint64), dropout
            )

        row_seed = xxhash64(lit(seed).cast("bigint"), col("doc_id").cast("string"))
        # Marked nondeterministic only to stop Spark from evaluating the UDF twice for one row.
        ids = encoded.asNondeterministic()(col("text").cast("string"), row_seed)
        return only(docs).withColumn("ids", ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token ids to text, regardless of how it was segmented.

        Control ids are skipped; unknown ids and invalid byte sequences decode to U+FFFD.
        """
        model = self._model

        @arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return model.value.decode(id_lists)

        return decoded(ids)
