"""Extract the leading market factor from the daily returns of all assets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    size,
    sqrt,
    struct,
    transform,
    unix_date,
    zip_with,
)

from quotelake.operators.prices import ASSET
from quotelake.operators.returns import MIN_RETURN_DAYS
from quotelake.sources.scratch import materialize


def compute_market_factor(returns: DataFrame) -> DataFrame:
    """Compute each asset's ``loading`` on the first singular vector of the L2-normalised returns.

    There are many assets but few dates, so tasks accumulate the date-by-date Gram matrix, whose
    leading eigenvector is the factor. This takes a single pass, with no iteration to convergence.
    """
    vectors = materialize(_build_unit_vectors(returns))
    days = sorted(
        day for (day,) in vectors.select(explode("days")).distinct().collect()
    )
    factor, explained_share = (
        _compute_leading_factor(vectors, days) if days else ([0.0], 0.0)
    )
    first_day = days[0] if days else 0
    weights = lit(factor)
    products = zip_with(
        "days", "values", lambda day, value: value * weights[day - first_day]
    )
    return vectors.select(
        ASSET,
        size("days").cast("bigint").alias("return_days"),
        aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("loading"),
        lit(explained_share).alias("explained_share"),
    )


def _build_unit_vectors(returns: DataFrame) -> DataFrame:
    """Build one sparse unit vector per asset, with at most one entry per calendar date."""
    entry = struct(unix_date("trade_date").alias("day"), "log_return")
    return (
        returns.groupBy(ASSET)
        .agg(
            collect_list(entry).alias("entries"),
            sqrt(F.sum(F.pow("log_return", 2))).alias("length"),
        )
        .filter((size("entries") >= MIN_RETURN_DAYS) & (col("length") > 0))
        .select(
            ASSET,
            col("entries.day").alias("days"),
            transform("entries.log_return", lambda r: r / col("length")).alias(
                "values"
            ),
        )
    )


def _compute_leading_factor(
    vectors: DataFrame, days: list[int]
) -> tuple[list[float], float]:
    """Return the factor weights, indexed from the first day, and the mean squared loading."""
    augmented_gram = _compute_gram_matrix(vectors, days)
    gram = augmented_gram[:-1, :-1]
    totals = augmented_gram[-1, :-1]
    num_assets = augmented_gram[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    factor = eigenvectors[:, -1]
    weights = np.zeros(days[-1] - days[0] + 1)
    weights[np.array(days) - days[0]] = factor if totals @ factor >= 0 else -factor
    return weights.tolist(), float(eigenvalues[-1] / num_assets)


def _compute_gram_matrix(vectors: DataFrame, days: list[int]) -> np.ndarray:
    """Compute the Gram matrix of the vectors augmented with a constant 1.

    The last row holds the per-day sums and the vector count.
    """
    dim = len(days) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim))
        for batch in batches:
            dense = np.zeros((batch.num_rows, dim))
            dense[:, -1] = 1
            row_indices = batch["days"].value_parent_indices().to_numpy()
            col_indices = np.searchsorted(days, batch["days"].flatten().to_numpy())
            dense[row_indices, col_indices] = batch["values"].flatten().to_numpy()
            sums += dense.T @ dense
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    cell_totals = (
        vectors.select("days", "values")
        .mapInArrow(compute_partial_sums, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    matrix = np.zeros(dim * dim)
    matrix[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return matrix.reshape(dim, dim)
