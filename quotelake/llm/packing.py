"""Sequence packing for training examples, with limits on tokens, segments and loss tokens.

Examples are split into pieces that fit in a sequence, and the pieces are hash-partitioned into
shards. Each shard is packed independently with the dot-product heuristic of Panigrahy et al.,
"Heuristics for Vector Bin Packing" (2011), which repeatedly adds the piece whose demand vector has
the largest weighted dot product with the sequence's remaining capacity.

Every token of every row belongs to exactly one piece. Null and empty texts produce only the EOS
token, and long texts are split, never truncated. Duplicate rows are each packed, and ``doc_id`` may
be null. Pieces with equal demands are taken in ``doc_id`` and ``start`` order, so the result does
not depend on input partitioning, unless duplicate rows skew a shard enough that it has to be split.
Extra columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.documents import only, text_or_empty
from quotelake.llm.tokens import ID_BYTES, make_token_encoder
from quotelake.llm.workers import prepare_workers
from quotelake.operators.joins import join_lookup
from quotelake.sources.scratch import materialize

PIECES_PER_SHARD = 8192


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 16
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be positive")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int = 0
) -> DataFrame:
    """Tokenize texts into ``doc_id, ids, prompt_tokens``; all tokens contribute to the loss."""
    encode = make_token_encoder(docs.sparkSession, tokenizer_file)
    ids = _ended(encode(text_or_empty()), eos_id)
    return only(docs).select("doc_id", ids.alias("ids"), lit(0).alias("prompt_tokens"))


def tokenize_instructions(
    instructions: DataFrame, tokenizer_file: str, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``doc_id, prompt, response`` rows; only the response and EOS are loss tokens."""
    encode = make_token_encoder(instructions.sparkSession, tokenizer_file)
    tokenized = only(instructions, ("doc_id", "prompt", "response")).withColumns(
        {name: encode(col(name).cast("string")) for name in ("prompt", "response")}
    )
    return tokenized.select(
        "doc_id",
        _ended(concat("prompt", "response"), eos_id).alias("ids"),
        _count_tokens(col("prompt")).alias("prompt_tokens"),
    )


def _ended(ids: Column, eos_id: int) -> Column:
    return concat(ids, lit(eos_id.to_bytes(ID_BYTES, "little")))


def _count_tokens(ids: Column) -> Column:
    return (length(ids) / ID_BYTES).cast("bigint")


def split_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split each example into the fewest pieces within the limits; one that fits is not split.

    Columns: ``doc_id, start, length, loss_tokens, doc_tokens, ids, ids_crc32``. Loss tokens are
    always at the end of their piece.
    """
    prompt_tokens = col("prompt_tokens")
    doc_tokens = col("doc_tokens")
    start = col("start")

    def get_piece_end(offset: Column) -> Column:
        return least(
            offset + limits.tokens,
            greatest(offset, prompt_tokens) + limits.loss_tokens,
            doc_tokens,
        )

    last_prompt_start = prompt_tokens - prompt_tokens % limits.tokens
    starts = concat(
        sequence(lit(0), last_prompt_start, lit(limits.tokens)),
        sequence(
            get_piece_end(last_prompt_start),
            doc_tokens,
            lit(min(limits.tokens, limits.loss_tokens)),
        ),
    )
    end = get_piece_end(start)
    first_byte = start * ID_BYTES + 1
    byte_count = (end - start) * ID_BYTES
    return (
        only(examples, ("doc_id", "ids", "prompt_tokens"))
        .withColumn("doc_tokens", _count_tokens(col("ids")))
        .withColumn("start", explode(array_remove(starts, doc_tokens)))
        .select(
            "doc_id",
            "start",
            (end - start).alias("length"),
            greatest(end - greatest(start, prompt_tokens), lit(0)).alias("loss_tokens"),
            "doc_tokens",
            substring("ids", first_byte.cast("int"), byte_count.cast("int")).alias(
                "ids"
            ),
        )
        .withColumn("ids_crc32", crc32("ids"))
    )


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece from ``split_examples`` a ``sequence_id`` and an ``offset`` within it.

    Drop ``ids`` beforehand to compute only the packing plan, which shuffles a few bytes per piece.
    Sequence ids are unique but not consecutive.
    """
    prepare_workers(pieces.sparkSession)
    pieces = materialize(pieces)
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("doc_id", "start", "ids_crc32"), num_shards)
    )
    # Only duplicate rows can skew a shard. Salt such shards by row position into unused shard ids.
    skewed_shards = (
        sharded.groupBy("shard")
        .agg(ceil(count("*") / shard_pieces).alias("parts"))
        .filter(col("parts") > 2)
    )
    salt = pmod(xxhash64(monotonically_increasing_id()), coalesce("parts", lit(1)))
    output_schema = (
        StructType([*pieces.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        join_lookup(sharded, skewed_shards, ["shard"], "left")
        .select(*pieces.columns, (col("shard") + salt * num_shards).alias("shard"))
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, limits), output_schema)
    )


def assemble_sequences(
    packed_pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and ordered ``segments`` for masking."""
    fields = ("offset", "length", "loss_tokens", "doc_id", "start")
    sorted_pieces = sort_array(collect_list(struct(*fields, "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, limits.tokens * ID_BYTES, padding).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "segments"
            ),
        )
    )


def _pack_shard(shard: pa.Table, limits: SequenceLimits) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids_crc32")]
    )
    lengths = shard["length"].to_numpy()
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), shard["loss_tokens"].to_numpy()]
    )
    local_sequence_ids, offsets = dot_product_packing(
        demands, np.array(astuple(limits))
    )
    return (
        shard.drop_columns("shard")
        .append_column(
            "sequence_id",
            pa.array(shard["shard"].to_numpy() << 24 | local_sequence_ids),
        )
        .append_column("offset", pa.array(offsets))
    )


def dot_product_packing(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset along that bin's first dimension.

    Dimensions are weighted by mean demand relative to capacity, so the most constrained dominates.
    """
    if (demands > capacity).any():
        raise ValueError(
            "a piece exceeds the limits; cut it with the limits it is packed under"
        )
    unique_demands, group_ids, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    sorted_items = np.argsort(group_ids, kind="stable")
    cursors = lengths_to_offsets(pending_counts)
    weighted_demands = unique_demands / capacity**2 * (demands / capacity).mean(axis=0)
    demands_by_dim = unique_demands.T.copy()
    bins, offsets = np.empty((2, len(demands)), np.int64)
    current_bin, free_capacity = 0, capacity.copy()
    for _ in range(len(demands)):
        feasible = np.flatnonzero(
            (pending_counts > 0)
            & (demands_by_dim <= free_capacity[:, None]).all(axis=0)
        )
        if not len(feasible):
            current_bin = current_bin + 1
            free_capacity = capacity.copy()
            feasible = np.flatnonzero(pending_counts)
        best_group = feasible[(weighted_demands @ free_capacity)[feasible].argmax()]
        item = sorted_items[cursors[best_group]]
        bins[item], offsets[item] = current_bin, capacity[0] - free_capacity[0]
        cursors[best_group] += 1
        pending_counts[best_group] -= 1
        free_capacity -= unique_demands[best_group]
    return bins, offsets
