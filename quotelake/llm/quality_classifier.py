"""Score document quality with a factorisation machine.

The model is trained on a bounded sample of labelled documents. It has a fixed size of a few
megabytes, so it is broadcast, and each document is then scored in full without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    floor,
    log2,
    octet_length,
    size,
    struct,
    xxhash64,
)

from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.documents import (
    DOCUMENT_COLUMNS,
    only,
    restore_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from quotelake.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from quotelake.llm.quality_features import STATISTIC_SLOTS, NUM_FEATURES, featurise
from quotelake.llm.workers import prepare_workers
from quotelake.sources.scratch import materialize

MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_VALUES = 5_000_000


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted text quality model and the ``metadata`` columns it uses as categorical features.

    A document size bucket is always included as a feature. Null text or metadata is treated as
    empty, and empty texts are scored normally. Rows are scored independently, so duplicates get the
    same score. Extra columns do not affect the score, and empty input returns no rows.
    """

    model: FactorisationMachine
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_rows: int = MAX_SAMPLE_ROWS,
        max_values: int = MAX_SAMPLE_VALUES,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on ``labels`` with columns ``(doc_id, quality)``, where 1 is good and 0 is bad.

        Samples the first ``max_rows`` labelled documents in id hash order, then truncates the
        sample to at most ``max_values`` feature values to bound the data collected to the driver.
        Null and conflicting labels are ignored. If no labels remain, every score is 0.5.
        """
        prepare_workers(docs.sparkSession)
        inputs = only(docs, (*DOCUMENT_COLUMNS, *metadata)).select(
            "doc_id", struct(*_build_input_columns(metadata)).alias("inputs")
        )
        sort_key = struct(xxhash64(col("doc_id").cast("string")), "doc_id")
        sampled_labels = (
            only(labels, ("doc_id", "quality"))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .filter(col("label").isin(0, 1))
            .join(inputs.select("doc_id").distinct(), "doc_id")
            .orderBy(sort_key)
            .limit(max_rows)
        )
        featurise_udf = arrow_udf(
            _extract_feature_lists, "features array<int>, values array<float>"
        )
        sample = materialize(
            inputs.join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("inputs").alias("inputs"))
            .select("doc_id", "label", featurise_udf("inputs").alias("row"))
        )
        running_total = F.sum(size("row.values")).over(Window.orderBy(sort_key))
        within_limit = sample.select("doc_id", running_total.alias("total")).filter(
            f"total <= {max_values}"
        )
        training_set = sample.join(broadcast(within_limit), "doc_id").select(
            "total", "label", "row.*"
        )
        model = _fit_model(training_set, config)
        # Otherwise Arrow's pool retains the sample's memory for the rest of a possibly long job.
        pa.default_memory_pool().release_unused()
        return cls(model, tuple(metadata))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of good quality, for each input row."""
        return self._scored(docs).select("doc_id", col("_score").alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns."""
        return restore_columns(
            self._scored(docs).filter(col("_score") >= threshold), docs, self._needed
        )

    @property
    def _needed(self) -> tuple[str, ...]:
        return (*DOCUMENT_COLUMNS, *self.metadata)

    def _scored(self, docs: DataFrame) -> DataFrame:
        prepare_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.model)

        @arrow_udf("double")
        def score(inputs: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.probabilities(_extract_features(inputs))
            )

        # Marked nondeterministic only so that a downstream filter does not evaluate the UDF twice.
        score_col = score.asNondeterministic()(
            struct(*_build_input_columns(self.metadata))
        )
        return alias_passthrough_columns(docs, self._needed).withColumn(
            "_score", score_col
        )


def _fit_model(sample: DataFrame, config: TrainingConfig) -> FactorisationMachine:
    table = sample.toArrow().sort_by("total")
    rows = SparseRows(
        lengths_to_offsets(pc.list_value_length(table["values"]).to_numpy()),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")),
    )
    labels = table["label"].to_numpy()
    return FactorisationMachine.fit(rows, labels, NUM_FEATURES, STATISTIC_SLOTS, config)


def _build_input_columns(metadata: Sequence[str]) -> list[Column]:
    size_bucket = floor(log2(octet_length(text_or_empty()) + 1))
    columns = [text_or_empty(), size_bucket, *map(col, metadata)]
    return [
        column.cast("string").alias(f"input{i}") for i, column in enumerate(columns)
    ]


def _extract_features(inputs: pa.StructArray) -> SparseRows:
    texts, *metadata = inputs.flatten()
    return featurise(texts, metadata)


def _extract_feature_lists(inputs: pa.Array) -> pa.Array:
    offsets, *flat_arrays = _extract_features(inputs)
    list_arrays = [
        pa.ListArray.from_arrays(offsets.astype(np.int32), array)
        for array in flat_arrays
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])
