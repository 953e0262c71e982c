"""Approximate nearest-neighbour search for asset peers by cosine similarity of daily returns.

An inverted file (IVF) index avoids comparing all pairs: unit return vectors are assigned to the
cell of their nearest k-means centroid, and each asset probes only its nearest cells. The number of
probes is tuned by running an exact search for a sample of assets and choosing a value that reaches
the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from quotelake.operators.joins import join_lookup
from quotelake.operators.prices import ASSET
from quotelake.operators.returns import MIN_RETURN_DAYS
from quotelake.operators.selection import get_top_n
from quotelake.sources.scratch import materialize

NUM_PEERS = 5
TARGET_RECALL = 0.95
# Maximum number of assets on either side (query or candidate) of one task's comparison.
TILE_ASSETS = 2000

_MAX_CENTROIDS = 1024
_TRAINING_ASSETS = 20_000
_VALIDATION_ASSETS = 300
_KMEANS_ITERATIONS = 10


def find_similar_assets(
    returns: DataFrame,
    num_peers: int = NUM_PEERS,
    recall: float = TARGET_RECALL,
    tile_assets: int = TILE_ASSETS,
) -> DataFrame:
    """Return the top ``num_peers`` peers per asset, with ``position`` and ``similarity``.

    If there are fewer other assets, all of them are returned. An asset is eligible if it has at
    least ten returns, not all zero. Missing returns are treated as 0.
    """
    vectors = materialize(build_unit_vectors(returns))
    sample = vectors.orderBy(xxhash64(ASSET), ASSET).limit(_TRAINING_ASSETS).toPandas()
    schema = f"{ASSET} string, peer_id string, similarity double"
    if len(sample) < 2:
        return _select_top_peers(
            returns.sparkSession.createDataFrame([], schema), num_peers
        )
    num_centroids = min(math.isqrt(vectors.count()), _MAX_CENTROIDS)
    centroids = _fit_centroids(np.stack(sample["vector"]), num_centroids, num_peers + 1)
    num_probes = _estimate_num_probes(
        vectors, sample.head(_VALIDATION_ASSETS), centroids, num_peers, recall
    )

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        queries = tile[tile["asks"]]
        candidates = tile[~tile["asks"]]
        if queries.empty or candidates.empty:
            return pd.DataFrame(columns=[ASSET, "peer_id", "similarity"])
        candidates = candidates.sort_values(ASSET)
        similarities = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
        top_indices = np.argsort(-similarities, axis=1, kind="stable")[
            :, : num_peers + 1
        ]
        return pd.DataFrame(
            {
                ASSET: queries[ASSET].to_numpy().repeat(top_indices.shape[1]),
                "peer_id": candidates[ASSET].to_numpy()[top_indices].ravel(),
                "similarity": np.take_along_axis(similarities, top_indices, axis=1)
                .ravel()
                .clip(-1, 1),
            }
        )

    tiles = _build_tiles(
        materialize(
            vectors.withColumn("cells", _find_nearest_centroids(centroids, num_probes))
        ),
        tile_assets,
    )
    return _select_top_peers(
        tiles.groupBy("cell", "row", "column").applyInPandas(search_tile, schema),
        num_peers,
    )


def build_unit_vectors(returns: DataFrame) -> DataFrame:
    """Build a dense unit vector of returns per asset; its size is bounded by the number of dates."""
    returns = materialize(returns)
    days = sorted(day for (day,) in returns.select("trade_date").distinct().collect())
    returns_by_day = map_from_entries(collect_list(struct("trade_date", "log_return")))
    vector = transform(
        lit(days).cast("array<date>"),
        lambda day: zeroifnull(try_element_at("by_day", day)) / col("length"),
    )
    return (
        returns.groupBy(ASSET)
        .agg(
            returns_by_day.alias("by_day"),
            sqrt(F.sum(F.pow("log_return", 2))).alias("length"),
        )
        .where((size("by_day") >= MIN_RETURN_DAYS) & (col("length") > 0))
        .select(ASSET, vector.alias("vector"))
    )


def _select_top_peers(pairs_df: DataFrame, num_peers: int) -> DataFrame:
    candidates_df = pairs_df.where(col(ASSET) != col("peer_id"))
    top_peers_df = get_top_n(
        candidates_df, num_peers, [desc("similarity"), "peer_id"], [ASSET]
    )
    return top_peers_df.select(ASSET, "position", *pairs_df.columns[1:])


def _fit_centroids(
    points: np.ndarray, num_centroids: int, min_cell_size: int
) -> np.ndarray:
    """Fit spherical k-means, dropping small cells so an asset's own cell holds enough peers."""
    centroids = points[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    cell_sizes = np.bincount(
        (points @ centroids.T).argmax(axis=1), minlength=len(centroids)
    )
    return centroids[cell_sizes >= min(min_cell_size, cell_sizes.max())]


def _find_nearest_centroids(centroids: np.ndarray, num_probes: int) -> Column:
    @pandas_udf("array<int>")
    def find_nearest(vectors: pd.Series) -> pd.Series:
        order = np.argsort(-np.stack(vectors) @ centroids.T, axis=1, kind="stable")
        return pd.Series(list(order[:, :num_probes]))

    return find_nearest("vector")


def _estimate_num_probes(
    vectors: DataFrame,
    sample: pd.DataFrame,
    centroids: np.ndarray,
    num_peers: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach the target recall on the validation sample."""
    query_ids = sample[ASSET].to_numpy()
    queries = np.stack(sample["vector"])
    cell_ranks = np.argsort(
        np.argsort(-queries @ centroids.T, axis=1, kind="stable"), axis=1
    )

    def search_exhaustively(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            candidates = np.stack(batch["vector"])
            similarities = queries @ candidates.T
            cells = (candidates @ centroids.T).argmax(axis=1)
            top_indices = np.argsort(-similarities, axis=1)[:, : num_peers + 1]
            yield pd.DataFrame(
                {
                    ASSET: query_ids.repeat(top_indices.shape[1]),
                    "peer_id": batch[ASSET].to_numpy()[top_indices].ravel(),
                    "similarity": np.take_along_axis(
                        similarities, top_indices, axis=1
                    ).ravel(),
                    "probes": np.take_along_axis(
                        cell_ranks, cells[top_indices], axis=1
                    ).ravel()
                    + 1,
                }
            )

    schema = f"{ASSET} string, peer_id string, similarity double, probes long"
    exact_peers_df = _select_top_peers(
        vectors.mapInPandas(search_exhaustively, schema), num_peers
    )
    return math.ceil(exact_peers_df.agg(percentile("probes", recall)).first()[0])


def _build_tiles(assigned_df: DataFrame, tile_assets: int) -> DataFrame:
    """Split each cell into a grid of tiles, hashing queries to rows and candidates to columns.

    Each side is replicated along the other axis, so every query-candidate pair shares a tile.
    """
    probes_df = assigned_df.select(
        ASSET, "vector", posexplode("cells").alias("choice", "cell")
    )
    grid_df = probes_df.groupBy("cell").agg(
        ceil(count("*") / tile_assets).alias("rows"),
        ceil(count_if(col("choice") == 0) / tile_assets).alias("columns"),
    )
    probes_df = join_lookup(probes_df, grid_df.where("columns > 0"), ["cell"])

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_query: bool
    ) -> DataFrame:
        return df.select(
            *(ASSET, "vector", "cell"),
            lit(is_query).alias("asks"),
            pmod(xxhash64(ASSET), f"{hash_axis}s").alias(hash_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )

    candidates_df = assign_tiles(
        probes_df.where("choice = 0"), "column", "row", is_query=False
    )
    return assign_tiles(probes_df, "row", "column", is_query=True).unionByName(
        candidates_df
    )
