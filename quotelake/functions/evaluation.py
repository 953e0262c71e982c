"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a predicate pushdown barrier so it is not recomputed downstream.

    Spark pushes a filter below a projection by inlining the whole expression at every reference.
    Exploding a single-element array blocks that pushdown without changing the value.
    """
    return explode(array(value))
