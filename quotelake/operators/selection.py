"""Top-N and latest-record selection without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def get_top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall if ungrouped, numbered from 1.

    Each task keeps at most ``n`` rows per group before the shuffle.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per group according to ``order_by``, treating nulls as oldest."""
    return get_top_n(
        df, 1, [desc_nulls_last(name) for name in order_by], partition_by, "_age"
    ).drop("_age")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
