"""Exact, skew-tolerant running aggregates over ordered groups of any size.

A window over ``partitionBy(asset)`` puts all of an asset's rows in one task, and one asset can hold
a third of a table. This module uses a small sample to detect skewed groups and choose split points
within them. The window runs per slice (the rows between two split points), and its result is
combined with a one-row summary of the preceding slices. Sampling only affects load balancing: any
split points give the same result, and when no group is oversized the plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.sources.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.quotelake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
MAX_SLICES = 20_000
MAX_SPLIT_POINTS = 2 * MAX_SLICES

# Target rows per range partition, small enough for a task to sort in memory.
_RANGE_ROWS = 500_000
_SLICES_PER_TASK = 6
_SAMPLES_PER_SLICE = 20
_SLICE_COLUMN = "_slice"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class SplitPoints(NamedTuple):
    """Sorted JSON-encoded split points, their schema, and a predicate matching oversized groups."""

    points: list[str]
    point_type: StructType
    oversized: Column


def _group_hash(keys: Sequence[str]) -> str:
    return "xxhash64(" + ", ".join(["0", *(f"`{key}`" for key in keys)]) + ")"


def _point(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(expr(_group_hash(keys)).alias("_group"), *order_by)


def _compute_slice_size(df: DataFrame, total: int) -> int:
    """Return the rows per slice, targeting a few slices per task, up to about ``MAX_SLICES``."""
    spark = df.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(min_rows, total // min(num_tasks * _SLICES_PER_TASK, MAX_SLICES))


def sample_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SplitPoints | None:
    """Sample split points for groups larger than one slice, or return ``None`` if there are none.

    The count is capped at ``MAX_SPLIT_POINTS``, which bounds the size of the resulting broadcasts.
    The points are embedded in the plan as literals, so slicing is deterministic on task retry.
    """
    return _cuts(df, df.count(), keys, order_by)


def _cuts(
    df: DataFrame, total: int, keys: Sequence[str], order_by: Sequence[str]
) -> SplitPoints | None:
    slice_size = _compute_slice_size(df, total)
    if total <= slice_size:
        return None
    stride = min(_SAMPLES_PER_SLICE, slice_size)
    sample = df.sample(stride / slice_size, seed=0).select(
        _point(keys, order_by).alias("point")
    )
    row_num = F.row_number().over(Window.partitionBy("point._group").orderBy("point"))
    splits = sorted(
        sample.withColumn("place", row_num)
        .filter(col("place") % stride == 0)
        .select("point._group", "place", to_json("point", _JSON_TIMESTAMP_OPTIONS))
        .collect()
    )
    if not splits:
        return None
    splits = splits[:: math.ceil(len(splits) / MAX_SPLIT_POINTS)]
    group_hashes = ", ".join(dict.fromkeys(f"{group}L" for group, _, _ in splits))
    return SplitPoints(
        points=[point for _, _, point in splits],
        point_type=sample.schema["point"].dataType.toNullable(),
        oversized=expr(f"{_group_hash(keys)} IN ({group_hashes})"),
    )


def _with_slice_id(df: DataFrame, splits: SplitPoints, point: Column) -> DataFrame:
    """Add a slice ID: the number of split points at or before the row, or null in unsplit groups.

    Uses a binary search with one projection per level, which keeps it in generated code.
    """
    search_index = col("_found")
    search_df = df.withColumns(
        {"_point": point.cast(splits.point_type), "_found": when(splits.oversized, 0)}
    )
    for level in reversed(range(len(splits.points).bit_length())):
        midpoints = (
            "[" + ",".join(splits.points[2**level - 1 :: 2 ** (level + 1)]) + "]"
        )
        midpoint = get(
            from_json(
                lit(midpoints), ArrayType(splits.point_type), _JSON_TIMESTAMP_OPTIONS
            ),
            search_index,
        )
        next_bit = when(midpoint <= col("_point"), 1).otherwise(0)
        search_df = search_df.withColumn("_found", search_index * 2 + next_bit)
    return search_df.select(
        *df.columns, with_pushdown_barrier(search_index).alias(_SLICE_COLUMN)
    )


class RunningAggregate(NamedTuple):
    """A running aggregate, decomposed into four steps so it can be computed across slices.

    ``within`` computes the value within a slice and ``summary`` aggregates a whole slice.
    ``across`` combines the other slices' summaries; ``resume`` merges that with the local value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    resume: Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _aggregate_preceding_slices(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda summary, window: agg_func(summary).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_offset(local: Column, earlier: Column) -> Column:
    return coalesce(earlier + local, local)


def row_number() -> RunningAggregate:
    """Compute the 1-based row number within each group."""
    return RunningAggregate(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda sort_key: F.count("*"),
        across=_aggregate_preceding_slices(F.sum),
        resume=_add_offset,
    )


def running_sum(value: Column) -> RunningAggregate:
    """Compute the cumulative sum through the current row. ``value`` must not be null."""
    return RunningAggregate(
        within=lambda window: F.sum(value).over(_cumulative_window(window)),
        summary=lambda sort_key: F.sum(value),
        across=_aggregate_preceding_slices(F.sum),
        resume=_add_offset,
    )


def running_max(value: Column) -> RunningAggregate:
    """Compute the cumulative maximum through the current row."""
    return RunningAggregate(
        within=lambda window: F.max(value).over(_cumulative_window(window)),
        summary=lambda sort_key: F.max(value),
        across=_aggregate_preceding_slices(F.max),
        resume=greatest,
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Forward-fill with the last non-null value at or before the current row."""
    return RunningAggregate(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=_aggregate_preceding_slices(
            lambda summary: last(summary, ignorenulls=True)
        ),
        resume=coalesce,
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Get the previous row's ``columns`` as a struct, or null for a group's first row."""
    value = struct(*columns)
    return last_non_null(value)._replace(within=lambda window: lag(value).over(window))


def next_value(value: Column) -> RunningAggregate:
    """Get the next row's value, or null for a group's last row. ``value`` must not be null."""
    return RunningAggregate(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: lead(summary).over(window),
        resume=coalesce,
    )


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by`` (ascending, nulls first).

    ``order_by`` must be unique within each group. The constructor triggers a count and, for large
    inputs, a sample. Pass ``sample_from`` to run both on cheaper data with the same distribution.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._cuts = sample_split_points(
            df if sample_from is None else sample_from, keys, order_by
        )
        self._slice_keys = self._keys
        if self._cuts:
            df = _with_slice_id(df, self._cuts, _point(keys, order_by))
            self._slice_keys = [*keys, _SLICE_COLUMN]
        self._rows = df
        self._window = Window.partitionBy(*self._slice_keys).orderBy(*order_by)

    def scan(self, **columns: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        local = self._sorted().withColumns(
            {n: c.within(self._window) for n, c in columns.items()}
        )
        if not self._cuts:
            return local
        sort_key = struct(*self._order)
        summaries = (
            self._rows.filter(self._cuts.oversized)
            .groupBy(*self._slice_keys)
            .agg(
                *(
                    column.summary(sort_key).alias(name)
                    for name, column in columns.items()
                )
            )
        )
        carry_exprs = {
            name: c.across(col(name), self._slices()) for name, c in columns.items()
        }
        merge_exprs = {
            n: c.resume(col(n), col("_carried")[n]) for n, c in columns.items()
        }
        return self._carry(local, summaries, carry_exprs, merge_exprs)

    def lags(self, value: Column, output_cols: Sequence[str]) -> DataFrame:
        """Add ``value`` lagged by 1, 2, ... rows as ``output_cols``. ``value`` must not be null."""
        offsets = dict(zip(output_cols, range(1, len(output_cols) + 1)))
        lag_exprs = {
            name: lag(value, offset).over(self._window)
            for name, offset in offsets.items()
        }
        if not self._cuts:
            return self._sorted().withColumns(lag_exprs)
        local = self._sorted().withColumns(
            lag_exprs | {"_place": F.row_number().over(self._window)}
        )
        desc_window = Window.partitionBy(*self._slice_keys).orderBy(
            *map(desc, self._order)
        )
        tail = sort_array(
            collect_list(struct("_place", value.alias("value"))), asc=False
        )
        slice_tails = (
            self._rows.filter(self._cuts.oversized)
            .withColumn("_place", F.row_number().over(desc_window))
            .filter(col("_place") <= len(output_cols))
            .groupBy(*self._slice_keys)
            .agg(tail["value"].alias("tail"))
        )
        preceding_window = self._slices().rowsBetween(-len(output_cols), -1)
        carry_exprs = {"tail": flatten(collect_list("tail").over(preceding_window))}
        merge_exprs = {
            name: when(col("_place") > offset, col(name)).otherwise(
                try_element_at("_carried.tail", col("_place") - offset - 1)
            )
            for name, offset in offsets.items()
        }
        return self._carry(local, slice_tails, carry_exprs, merge_exprs).drop("_place")

    def _sorted(self) -> DataFrame:
        """Repartition and sort first, so that window inputs are computed after the shuffle."""
        if not self._slice_keys:
            return self._rows
        partitioned = self._rows.repartition(*self._slice_keys)
        return partitioned.sortWithinPartitions(*self._slice_keys, *self._order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)

    def _carry(
        self,
        local: DataFrame,
        summaries: DataFrame,
        carry_exprs: dict[str, Column],
        merge_exprs: dict[str, Column],
    ) -> DataFrame:
        """Merge carry-over state into each slice, broadcasting at most two rows per split point."""
        slice_state = summaries.select(
            struct(*self._slice_keys).alias("_to"),
            struct(*(value.alias(name) for name, value in carry_exprs.items())).alias(
                "_carried"
            ),
        )
        join_condition = [
            col(key).eqNullSafe(col("_to")[key]) for key in self._slice_keys
        ]
        return (
            local.join(broadcast(slice_state), join_condition, "left")
            .withColumns(merge_exprs)
            .drop(_SLICE_COLUMN, "_to", "_carried")
        )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, per group or globally, in ascending order. Ties are not allowed."""
    sort_cols = {
        f"_order{index}": col(value) if isinstance(value, str) else value
        for index, value in enumerate(order_by)
    }
    groups = OrderedGroups(df.withColumns(sort_cols), partition_by, list(sort_cols))
    return groups.scan(**{output_col: row_number()}).drop(*sort_cols)


def merge_range_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    merge_func: Callable[[DataFrame], DataFrame],
    ties: Sequence[str] = (),
    total: int | None = None,
) -> DataFrame:
    """Apply ``merge_func``, which groups by at least ``keys``, and range-partition by those keys.

    Both steps share one shuffle, provided that ``merge_func`` also groups by any column added here.
    If a key is too large for one task, the rows are merged first so that duplicates are reduced
    before the shuffle, and the tie-breaker columns in ``ties`` split the remaining rows. Triggers a
    count unless the row count is passed as ``total``.
    """
    total = df.count() if total is None else total
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total / _RANGE_ROWS),
        min(total // DEFAULT_MIN_SLICE_ROWS + 1, parallelism),
    )
    partitioned = _range_partition(df, total, keys, num_partitions)
    if partitioned is None:
        return merge_func(df).repartitionByRange(num_partitions, *keys, *ties)
    return merge_func(partitioned).drop(_SLICE_COLUMN)


def _range_partition(
    df: DataFrame, total: int, keys: Sequence[str], num_partitions: int
) -> DataFrame | None:
    """Split into at least ``num_partitions`` key ranges; return ``None`` if a key fills a slice.

    Spark rescans every column to compute range boundaries. When slices are small enough, their
    split points are reused instead. These are less accurate, so the target range size is halved.
    """
    step = total // _compute_slice_size(df, total) // (2 * num_partitions)
    if not step:
        return (
            None
            if _cuts(df, total, keys, ())
            else df.repartitionByRange(num_partitions, *keys)
        )
    splits = _cuts(df, total, (), keys)
    if splits is None or len(set(splits.points)) < len(splits.points):
        return None
    bounds = splits.points[step - 1 :: step]
    sliced = _with_slice_id(df, splits._replace(points=bounds), _point((), keys))
    return sliced.repartitionById(len(bounds) + 1, _SLICE_COLUMN)


def number_partitioned_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a 1-based row number without shuffling the rows; return the result and its row count.

    ``df`` must be range-partitioned by ``order_by``. Rows are materialized with their positions,
    so numbering is deterministic on task retry.
    """
    position_cols = {
        "_task": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    indexed = materialize(df.sortWithinPartitions(*order_by).withColumns(position_cols))
    partition_stats = (
        indexed.groupBy("_task").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets, total = {}, 0
    for partition_id, min_id, count in sorted(partition_stats):
        offsets[partition_id] = total + 1 - min_id
        total += count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_num = col(output_col) + expr(f"array({offsets_sql})[_task]")
    return indexed.withColumn(output_col, row_num).drop("_task"), total


def with_bucketed_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], bucket: Column
) -> DataFrame:
    """Like ``with_row_number``, but with the data-independent plan that a stored view requires.

    ``bucket`` must be non-null, increase with the sort order, and have a small, fixed cardinality,
    which bounds the size of the unpartitioned window over all buckets and of its broadcast.
    """
    df = df.withColumn("_bucket", bucket)
    cumulative_count = F.sum("count").over(Window.orderBy("_bucket"))
    offsets = (
        df.groupBy("_bucket")
        .count()
        .withColumn("_before", cumulative_count - col("count"))
    )
    bucket_row_num = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*order_by)
    )
    return (
        df.join(broadcast(offsets.drop("count")), "_bucket")
        .withColumn(output_col, col("_before") + bucket_row_num)
        .drop("_bucket", "_before")
    )
