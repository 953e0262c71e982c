"""Skew-aware joins, for cases where one key may hold a third of the large side's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from quotelake.operators.ordered import (
    OrderedGroups,
    sample_split_points,
    last_non_null,
)
from quotelake.operators.selection import union_by_name
from quotelake.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.quotelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_FIELD_BYTES = 24
_SLOT_BYTES = 8

Order = tuple[Column, Column]


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a lookup table with at most one row per key.

    The few hot keys that would overload a task use a broadcast join, with one lookup row each, so
    their fact rows are never shuffled. Spark picks the join strategy for all other keys.
    """
    if facts.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes:
        raise TypeError(
            f"the keys {list(join_keys)} must have the same types on both sides"
        )
    split_points = sample_split_points(
        facts if sample_from is None else sample_from, join_keys
    )
    if split_points is None:
        return facts.join(lookup, list(join_keys), how)
    is_hot_key = split_points.oversized
    return union_by_name(
        facts.filter(is_hot_key).join(
            broadcast(lookup.filter(is_hot_key)), list(join_keys), how
        ),
        facts.filter(~is_hot_key).join(lookup, list(join_keys), how),
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join if the lookup's estimated size is small enough, else use ``join_skewed``."""
    lookup = materialize(lookup)
    threshold = facts.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    if _estimate_size_bytes(lookup) <= int(threshold):
        return facts.join(broadcast(lookup), list(join_keys), how)
    return join_skewed(facts, lookup, join_keys, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    field_sizes = (
        _FIELD_BYTES + _variable_length_bytes(df[f.name], f.dataType)
        for f in df.schema.fields
    )
    return df.agg(F.sum(sum(field_sizes))).first()[0] or 0


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the bytes a value occupies beyond its fixed-width slot in a row."""
    zero = lit(0).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), zero)
    if isinstance(data_type, StructType):
        field_sizes = (
            _SLOT_BYTES + _variable_length_bytes(value[f.name], f.dataType)
            for f in data_type.fields
        )
        return sum(field_sizes, zero)
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _variable_length_bytes(x, data_type.elementType),
        )
        return coalesce(element_bytes + _SLOT_BYTES * array_size(value), zero)
    return zero


def join_as_of(
    probes: DataFrame,
    facts: DataFrame,
    join_keys: Sequence[str],
    probe_order: Order,
    fact_order: Order,
    values: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join each probe row to the latest fact with the same key at or before its timestamp.

    The fact's ``values`` are returned in a ``match`` struct. Each ordering is a non-null timestamp
    and a unique numeric tiebreaker. Both sides are unioned into one timeline and the facts are
    forward-filled, so each probe matches at most one fact. If given, ``sample_from`` replaces
    ``probes`` when the timeline is sampled.
    """

    def to_events(
        df: DataFrame, order: Order, payload: Column, is_probe: bool
    ) -> DataFrame:
        timestamp, tiebreaker = order
        return df.select(
            *join_keys,
            timestamp.alias("_at"),
            lit(is_probe).alias("_probe"),
            tiebreaker.alias("_tie"),
            payload,
        )

    def build_timeline(probe_df: DataFrame) -> DataFrame:
        probe_payload = struct(
            *(name for name in probe_df.columns if name not in join_keys)
        ).alias("_own")
        return union_by_name(
            to_events(facts, fact_order, struct(*values).alias("_fact"), False),
            to_events(probe_df, probe_order, probe_payload, True),
        )

    sample_timeline = None if sample_from is None else build_timeline(sample_from)
    return (
        OrderedGroups(
            build_timeline(probes),
            join_keys,
            ["_at", "_probe", "_tie"],
            sample_timeline,
        )
        .scan(match=last_non_null(col("_fact")))
        .filter("_probe")
        .select(*join_keys, "_own.*", "match")
    )
