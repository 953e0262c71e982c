"""Exact top-k inner product search using distributed histogram selection.

Queries are broadcast in blocks of bounded size, and candidates are never shuffled. In each pass,
every task scores its candidates against the block and emits only a histogram per query. The merged
histogram identifies the bin containing the kth score, and later passes refine that bin until the
exact score is known. If too many candidates tie on that score, an id cutoff is found the same way.
A final pass keeps the rows within the cutoff, little more than k per query, and ranks them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    size,
    sqrt,
    transform,
    when,
)

from quotelake.llm.arrays import UINT64_MASK
from quotelake.llm.documents import only
from quotelake.llm.workers import prepare_workers
from quotelake.llm.workspace import workspace
from quotelake.operators.selection import get_top_n
from quotelake.sources.scratch import materialize

QUERIES_PER_BLOCK = 2048
BINS = 512
# Up to this many ties beyond k are ranked directly, without searching for an id cutoff.
MAX_EXTRA_TIES = 64

_BLOCK_COMPONENTS = 2**22
_SCORES_PER_BATCH = 2**20
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_SIGN_BIT = np.uint64(2**63)


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def quantise_component(value: Column) -> Column:
        value = value.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(vector, quantise_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
    bins: int = BINS,
    max_extra_ties: int = MAX_EXTRA_TIES,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``, so scores are identical in every pass.
    Ties go to the smaller ``vec_id``, and ``exclude_self`` skips the query's own id.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Neither queries nor candidates are deduplicated. Extra columns are ignored, and the
    result is empty if either input is. Raises ``OverflowError`` if the vector norms are so large
    that a score might not fit in 64 bits.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    spark = candidates.sparkSession
    prepare_workers(spark)
    with workspace(spark, "top-k") as scratch:
        candidates, queries = scratch.table(
            _filter_valid_vectors(candidates)
        ), scratch.table(_filter_valid_vectors(queries))
        dim, max_norm = candidates.agg(F.max(size("vector")), F.max(_l2_norm())).first()
        results_path = f"{scratch.folder}/found"
        spark.createDataFrame([], _RESULT_SCHEMA).limit(0).write.parquet(results_path)
        if dim is not None:
            block_size = max(1, min(block_queries, _BLOCK_COMPONENTS // max(dim, 1)))
            for ids, vectors in _iter_query_blocks(queries, block_size, dim):
                block = _QueryBlock.of(ids, vectors, max_norm, exclude_self)
                ranked_df = _TopKSearch(candidates, k, bins).best(block, max_extra_ties)
                ranked_df.write.parquet(results_path, mode="append")
        return materialize(spark.read.schema(_RESULT_SCHEMA).parquet(results_path))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = only(df, ("vec_id", "vector"))
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _l2_norm() -> Column:
    return sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _iter_query_blocks(
    queries: DataFrame, block_size: int, dim: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of query ids and vectors, fetching about one block to the driver at a time."""
    rows = queries.repartition(
        max(1, math.ceil(queries.count() / block_size))
    ).toLocalIterator()
    while block := list(islice(rows, block_size)):
        ids, vectors = zip(*block)
        yield np.array(ids, np.int64), _to_matrix(
            pa.array(vectors, pa.list_(pa.int64())), dim
        )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _descending_score_keys(scores: np.ndarray) -> np.ndarray:
    """Return unsigned sort keys that put scores in descending order."""
    return ~scores.view(np.uint64) ^ _SIGN_BIT


def _ascending_id_keys(ids: np.ndarray) -> np.ndarray:
    """Return unsigned sort keys that put ids in ascending order."""
    return ids.view(np.uint64) ^ _SIGN_BIT


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries. ``reach`` is an upper bound on each query's absolute scores."""

    ids: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray
    exclude_self: bool

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, max_norm: float, exclude_self: bool
    ) -> _QueryBlock:
        score_bounds = (
            np.linalg.norm(vectors.astype(float), axis=1) * max_norm * (1 + 1e-9) + 1
        )
        if score_bounds.max() >= 2**63:
            raise OverflowError("inner products of these vectors may not fit 64 bits")
        # float64 multiplication is much faster, and exact as long as every sum stays below 2 ** 53.
        dtype = np.float64 if score_bounds.max() < 2**53 else np.int64
        return cls(
            ids, vectors.astype(dtype), score_bounds.astype(np.int64), exclude_self
        )

    def take(self, rows: np.ndarray) -> _QueryBlock:
        return replace(
            self, ids=self.ids[rows], vectors=self.vectors[rows], reach=self.reach[rows]
        )

    def scored(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ids, scores (one row per query) and an eligibility mask per candidate chunk."""
        chunk_size = max(1, _SCORES_PER_BATCH // max(self.vectors.shape))
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                ids = chunk["vec_id"].to_numpy()
                candidate_vectors = _to_matrix(
                    chunk["vector"], self.vectors.shape[1]
                ).astype(self.vectors.dtype)
                eligible = (self.ids[:, None] != ids) | (not self.exclude_self)
                yield ids, (self.vectors @ candidate_vectors.T).astype(
                    np.int64
                ), eligible


@dataclass(frozen=True)
class _TopKSearch:
    candidates: DataFrame
    k: int
    bins: int

    def best(self, block: _QueryBlock, max_extra_ties: int) -> DataFrame:
        """Return the ranked top-k candidates for each query in the block."""
        ranks = np.full(len(block.ids), self.k)
        score_cut, ranks, tie_counts = self._select(
            block,
            _descending_score_keys(block.reach),
            _descending_score_keys(-block.reach),
            ranks,
        )
        id_cut = np.full(len(block.ids), UINT64_MASK, np.uint64)
        if (needs_id_cut := tie_counts > ranks + max_extra_ties).any():
            id_range = np.array(
                self.candidates.agg(F.min("vec_id"), F.max("vec_id")).first()
            )
            low, high = _ascending_id_keys(id_range)[:, None].repeat(
                needs_id_cut.sum(), axis=1
            )
            id_cut[needs_id_cut] = self._select(
                block.take(needs_id_cut),
                low,
                high,
                ranks[needs_id_cut],
                score_cut[needs_id_cut],
            )[0]
        schema = "query long, query_id long, vec_id long, score long"
        filtered_df = self._pass(_filter_by_cutoff, schema, block, score_cut, id_cut)
        ranked_df = get_top_n(
            filtered_df, self.k, [desc("score"), "vec_id"], ["query"], "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _select(
        self,
        block: _QueryBlock,
        low: np.ndarray,
        high: np.ndarray,
        ranks: np.ndarray,
        tied_at: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's nth smallest key, where ``ranks`` gives n.

        Returns the key, how many candidates with that key are needed, and how many have it. Keys
        encode scores or, if ``tied_at`` is given, the ids of the candidates tied at that score key.
        """
        low, high, ranks, tie_counts = (
            low.copy(),
            high.copy(),
            ranks.copy(),
            np.zeros_like(ranks),
        )
        while len(active := np.flatnonzero(low < high)):
            span = high[active] - low[active]
            shift = np.array(
                [(int(s) // self.bins).bit_length() for s in span], np.uint64
            )
            active_tied_at = None if tied_at is None else tied_at[active]
            counts = self._histograms(
                block.take(active), low[active], span, shift, active_tied_at
            )
            cumulative_counts = counts.cumsum(axis=1)
            too_few = cumulative_counts[:, -1] < ranks[active]
            low[active[too_few]] = high[active[too_few]]
            hist_rows = np.flatnonzero(~too_few)
            active = active[~too_few]
            shift = shift[~too_few]
            target_bins = (cumulative_counts[hist_rows] < ranks[active, None]).sum(
                axis=1
            )
            tie_counts[active] = counts[hist_rows, target_bins]
            ranks[active] -= (
                cumulative_counts[hist_rows, target_bins] - tie_counts[active]
            )
            low[active] += target_bins.astype(np.uint64) << shift
            high[active] = low[active] + np.minimum(
                high[active] - low[active], (1 << shift) - 1
            )
        return high, ranks, tie_counts

    def _histograms(
        self, block: _QueryBlock, *bin_args: np.ndarray | None
    ) -> np.ndarray:
        """Return a global histogram per query, collecting at most block size * bins counts."""
        cells = (
            self._pass(
                _count_bins,
                "cell long, count long",
                block,
                *bin_args,
                self.bins,
                self.k,
            )
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(block.ids), self.bins), np.int64)
        counts.ravel()[cells["cell"].to_numpy()] = cells["count"].to_numpy()
        return counts

    def _pass(self, func: Callable, schema: str, *args) -> DataFrame:
        broadcast = self.candidates.sparkSession.sparkContext.broadcast(args)
        return self.candidates.mapInArrow(
            lambda batches: func(batches, *broadcast.value), schema
        )


def _count_bins(
    batches: Iterator[pa.RecordBatch],
    block: _QueryBlock,
    low: np.ndarray,
    span: np.ndarray,
    shift: np.ndarray,
    tied_at: np.ndarray | None,
    bins: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(low), bins), np.int64)
    row_offsets = np.arange(0, counts.size, bins, dtype=np.uint64)[:, None]
    for ids, scores, eligible in block.scored(batches):
        keys = _descending_score_keys(scores)
        if tied_at is not None:
            eligible = eligible & (keys == tied_at[:, None])
            keys = _ascending_id_keys(ids)
        key_offsets = keys - low[:, None]
        in_range = eligible & (key_offsets <= span[:, None])
        cells = (row_offsets + (key_offsets >> shift[:, None]))[in_range]
        counts += np.bincount(cells.view(np.int64), minlength=counts.size).reshape(
            counts.shape
        )
    # Skip bins past this task's k smallest keys: they cannot contain the global kth key.
    cells = np.flatnonzero((counts > 0) & (counts.cumsum(axis=1) - counts < k))
    yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})


def _filter_by_cutoff(
    batches: Iterator[pa.RecordBatch],
    block: _QueryBlock,
    score_cut: np.ndarray,
    id_cut: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for ids, scores, eligible in block.scored(batches):
        keys = _descending_score_keys(scores)
        accepted_ties = (keys == score_cut[:, None]) & (
            _ascending_id_keys(ids) <= id_cut[:, None]
        )
        query_idx, candidate_idx = np.nonzero(
            eligible & ((keys < score_cut[:, None]) | accepted_ties)
        )
        columns = [
            query_idx.copy(),
            block.ids[query_idx],
            ids[candidate_idx],
            scores[query_idx, candidate_idx],
        ]
        yield pa.record_batch(columns, names=["query", "query_id", "vec_id", "score"])
