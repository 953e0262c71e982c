"""Segment assets by market cap, trading volume and volatility using k-means."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    when,
)

from quotelake.functions.moments import has_multiple_values
from quotelake.sources.schemas import CAP, CHANGE, VOLUME

NUM_SEGMENTS = 5
FEATURES = ("log_cap", "log_volume", "log_move")

_NUM_RESTARTS = 5
_MAX_ITERATIONS = 50
_TOLERANCE = 0.01


def segment_assets(assets: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each traded asset's features and segment, numbered by descending mean log cap."""
    features_df = assets.filter(
        (col(CAP) > 0) & (col(VOLUME) > 0) & col(CHANGE).isNotNull()
    ).select(
        "id",
        ln(CAP).alias("log_cap"),
        ln(VOLUME).alias("log_volume"),
        log1p(F.abs(CHANGE)).alias("log_move"),
    )
    standardised = _standardise_features(features_df)
    if standardised is None:
        return features_df.withColumn("segment", lit(1))
    # Retry with a different seed if any cluster ends up empty.
    for seed in range(_NUM_RESTARTS):
        cluster = _assign_cluster(
            standardised, _fit_centroids(features_df, standardised, num_segments, seed)
        )
        mean_caps = features_df.groupBy(cluster.alias("cluster")).agg(
            avg("log_cap").alias("size")
        )
        sorted_clusters = sorted(
            mean_caps.collect(), key=lambda row: (-row.size, row.cluster)
        )
        if len(sorted_clusters) == num_segments:
            break
    cluster_order = lit([row.cluster for row in sorted_clusters])
    return features_df.withColumn(
        "segment", array_position(cluster_order, cluster).cast("int")
    )


def _standardise_features(df: DataFrame) -> list[Column] | None:
    """Scale features to zero mean and unit variance, or return ``None`` if all are constant."""
    stddev_exprs = [
        when(has_multiple_values(col(name)), stddev_pop(name)) for name in FEATURES
    ]
    means, stddevs = df.agg(array(*map(avg, FEATURES)), array(*stddev_exprs)).first()
    if not any(stddevs):
        return None
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[np.ndarray]:
    vectors = df.select(array_to_vector(array(*features)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE).fit(vectors)
    return model.clusterCenters()


def _assign_cluster(features: list[Column], centroids: list[np.ndarray]) -> Column:
    def squared_distance(centroid: np.ndarray) -> Column:
        return sum(
            F.pow(value - coord, 2) for value, coord in zip(features, centroid.tolist())
        )

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(index).alias("cluster")
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))["cluster"]
