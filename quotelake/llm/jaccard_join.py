"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Shingles are hashed into groups, and each set's group counts are indexed as a point in an R-tree.
The tree bounds overlaps by summed coordinate minima, and the candidate pairs are verified exactly.
Each pair that meets the threshold is an edge in the similarity graph.

A corpus does not fit in one tree, so the sets are first partitioned into regions with one tree each,
such that every matching pair shares a region. This relies on the pigeonhole principle: sets that
differ in at most h shingles differ in at most h groups, so all their other groups are identical.
Each set is routed to the regions of its rarest shared groups (prefix filtering). Frequent groups,
such as those of a widely quoted passage, do not affect routing, and a set with too few shared
groups is pruned.

Identical sets are deduplicated first. A region that is still too large, because it holds many
near-duplicate texts, is split into tiles of bounded size. Listing or counting edges searches all
its tiles. Dropping duplicates needs only connected components, so it first searches the tiles of
the same or adjacent chunks, and then only the tiles of sets still outside the region's largest component.

Text is tokenised on ASCII whitespace with A-Z lowercased. A text with fewer words than a shingle
yields one shingle; a null or blank text yields none and matches nothing. Long texts are not
truncated, and the threshold is inclusive. Repeated rows are duplicates of each other, and null ids
sort last. Other columns do not affect matching, and an empty input returns no rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.llm.count_tree import CountTree
from quotelake.llm.documents import (
    document_key,
    only,
    restore_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from quotelake.llm.shingle_sets import (
    ShingleSimilarity,
    hash_largest_groups,
    count_shingles_by_group,
    compute_intersection_sizes,
    shingle_sets,
)
from quotelake.llm.union_find import union_find
from quotelake.llm.workers import prepare_workers
from quotelake.llm.workspace import Workspace, workspace
from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import sample_split_points
from quotelake.operators.selection import get_top_n
from quotelake.sources.scratch import materialize

# Target bytes of text per tree. Short texts count as _MIN_WEIGHT bytes, which also bounds the point count.
TREE_BYTES = 4 * 2**20
_MIN_WEIGHT = 4096

_ROUTE_TYPE = pa.struct(
    {
        "level": pa.int32(),
        "home": pa.bool_(),
        "spare": pa.int32(),
        "groups": pa.list_(pa.int64()),
    }
)
_PROFILE_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "routes": pa.list_(_ROUTE_TYPE)}
)


class SimilarityJoinResult(NamedTuple):
    """A similarity join result with pairs of distinct sets, not expanded to duplicate documents.

    ``members`` has ``doc_id, set_id, n_shingles`` per input row; identical sets share a ``set_id``.
    ``pairs`` has ``set_a < set_b, shared, similarity`` for each matching pair of distinct sets.
    """

    members: DataFrame
    pairs: DataFrame


class _PartitionedSets(NamedTuple):
    """Input rows with their set's representative ``node``, region assignments, and node texts."""

    rows: DataFrame
    members: DataFrame
    texts: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tree_bytes: int = TREE_BYTES,
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct shingle sets, with the document-to-set mapping."""
    with workspace(docs.sparkSession, "jaccard-join") as scratch:
        rows, members, texts = _partition_sets(
            only(docs), similarity, tree_bytes, scratch
        )
        pairs = _build_tiles(members, texts, tree_bytes).applyInArrow(
            lambda tile: _list_tile_edges(tile, similarity),
            "set_a long, set_b long, shared long, similarity double",
        )
        doc_sets = rows.select("key.doc_id", col("node").alias("set_id"), "n_shingles")
        return SimilarityJoinResult(materialize(doc_sets), materialize(pairs))


def find_similarity_components(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tree_bytes: int = TREE_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each input row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, including its own,
    and ``n_links`` is the number of rows it matches directly.
    """
    return _compute_components(
        only(docs), similarity, tree_bytes, every_link=True
    ).select(
        "key.doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tree_bytes: int = TREE_BYTES,
) -> DataFrame:
    """Keep one row per connected component, the one with the minimum ``doc_id``, with all its columns."""
    survivor_counts = (
        _compute_components(only(docs), similarity, tree_bytes, every_link=False)
        .where(col("n_links") > 0)
        .groupBy("key")
        .agg(count_if(col("key") == col("first")).alias("survivors"))
        .where(col("survivors") != 1)
    )
    aliased = alias_passthrough_columns(docs)
    joined = join_lookup(
        aliased.withColumn("key", document_key()), survivor_counts, ["key"], "left"
    )
    deduplicated = joined.where(col("survivors").isNull())
    if not survivor_counts.where(col("survivors") > 1).isEmpty():
        tiebreaker = to_json(struct(*aliased.columns))
        one_per_key = get_top_n(
            joined.where(col("survivors") > 1), 1, [tiebreaker], ["key"]
        )
        deduplicated = deduplicated.unionByName(
            one_per_key.select(*deduplicated.columns)
        )
    return restore_columns(deduplicated, docs)


def _compute_components(
    docs: DataFrame, similarity: ShingleSimilarity, tree_bytes: int, every_link: bool
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and its component's minimum key, ``first``.

    If ``every_link`` is false, edges that cannot change a component may not be counted.
    """
    with workspace(docs.sparkSession, "jaccard-join") as scratch:
        rows, members, texts = _partition_sets(docs, similarity, tree_bytes, scratch)

        def find_edges(members: DataFrame, adjacent_only: bool) -> DataFrame:
            return scratch.table(
                _build_tiles(members, texts, tree_bytes, adjacent_only).applyInArrow(
                    lambda tile: _aggregate_tile_edges(tile, similarity),
                    "a long, b long, links long",
                )
            )

        edges = find_edges(members, adjacent_only=not every_link)
        roots = union_find(edges, scratch)
        if not every_link:
            unresolved = scratch.table(
                _get_unresolved_members(members, roots, tree_bytes)
            )
            if not unresolved.isEmpty():
                edges = edges.unionByName(find_edges(unresolved, adjacent_only=False))
                roots = union_find(edges, scratch)
        degrees = edges.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        matched_nodes = degrees.join(roots, "node")
        labelled = join_lookup(rows, matched_nodes, ["node"], "left").select(
            "key",
            "n_shingles",
            coalesce("root", "node").alias("root"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        min_keys = (
            labelled.where("n_links > 0")
            .groupBy("root")
            .agg(F.min("key").alias("first"))
        )
        components = join_lookup(labelled, min_keys, ["root"], "left")
        return materialize(
            components.withColumn("first", coalesce("first", "key")).drop("root")
        )


def _partition_sets(
    docs: DataFrame, similarity: ShingleSimilarity, tree_bytes: int, scratch: Workspace
) -> _PartitionedSets:
    prepare_workers(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    profile_udf = arrow_udf(
        lambda batch: _build_profiles(batch, similarity), from_arrow_type(_PROFILE_TYPE)
    )
    profiles = scratch.table(
        texts.select(
            "key",
            greatest(octet_length("text"), lit(_MIN_WEIGHT)).alias("weight"),
            profile_udf("text").alias("profile"),
        ).select(
            monotonically_increasing_id().alias("row"), "key", "weight", "profile.*"
        )
    )
    rows = scratch.table(_merge_exact_duplicates(profiles))
    is_duplicate = col("row") != col("node")
    distinct = join_lookup(
        profiles, rows.where(is_duplicate).select("row"), ["row"], "left_anti"
    )
    leaders = _consolidate_leaders(scratch.table(_find_leaders(distinct)))
    candidates = scratch.table(leaders.join(rows.where(~is_duplicate), "node"))
    candidate_keys = candidates.select("key", "node").distinct()
    node_texts = (
        join_lookup(texts, candidate_keys, ["key"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return _PartitionedSets(rows, _assign_regions(candidates, tree_bytes), node_texts)


def _merge_exact_duplicates(profiles: DataFrame) -> DataFrame:
    duplicates = (
        profiles.where(col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("row").alias("node"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return join_lookup(profiles, duplicates, ["fingerprint"], "left").select(
        "row",
        "key",
        "weight",
        col("size").alias("n_shingles"),
        coalesce("node", "row").alias("node"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def _build_profiles(texts: pa.Array, similarity: ShingleSimilarity) -> pa.Array:
    return pa.array(
        [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                _compute_routes(shingles, similarity),
            )
            for shingles in shingle_sets(texts, similarity.words)
        ],
        _PROFILE_TYPE,
    )


def _compute_routes(shingles: np.ndarray, similarity: ShingleSimilarity) -> list[tuple]:
    """Return a set's group signatures for each level at which it may have a match.

    A pair is compared at the home level of its smaller set. If each side emits ``spare`` more
    signatures than can differ, the two sides share at least ``spare`` signatures.
    """

    def min_overlap(size: int) -> int:
        return 3 + similarity.most_different(size) // 3

    def signature_count(size: int) -> int:
        return similarity.most_different(size) + min_overlap(size)

    def home_level(size: int) -> int:
        return (signature_count(size) - 1).bit_length()

    size = len(shingles)
    if similarity.most_different(size) == 0:
        return []
    min_size = similarity.smallest_partner(size)
    return [
        (
            level,
            level == home_level(size),
            min_overlap(min_size),
            hash_largest_groups(shingles, level, signature_count(size)),
        )
        for level in range(home_level(min_size), home_level(size) + 1)
    ]


def _find_leaders(profiles: DataFrame) -> DataFrame:
    """For each node and level, return the leaders (minimum node ids) of its candidate groups.

    Prefix filter: the rarest group shared by a matching pair sorts before at least ``spare - 1``
    other shared groups, so both sides can drop that many of their most frequent groups.
    """
    signatures = (
        profiles.select(col("row").alias("node"), inline("routes"))
        .withColumn("group", explode("groups"))
        .drop("groups")
    )
    rarest_first = sort_array(collect_list(struct("holders", "group", "leader")))
    prefix_length = F.size("leaders") - col("spare") + 1
    return (
        _with_group_stats(signatures)
        .where(col("holders") > 1)
        .groupBy("node", "level", "home", "spare")
        .agg(rarest_first["leader"].alias("leaders"))
        .where(prefix_length > 0)
        .withColumn("leaders", array_distinct(F.slice("leaders", 1, prefix_length)))
    )


def _with_group_stats(signatures: DataFrame) -> DataFrame:
    """Add each group's node count (``holders``) and minimum node id (``leader``) in one shuffle.

    The few skewed groups that would overload a task are aggregated separately and broadcast instead.
    """
    aggregates = {"holders": count("*"), "leader": F.min("node")}
    windowed = {
        name: expr.over(Window.partitionBy("group"))
        for name, expr in aggregates.items()
    }
    split_points = sample_split_points(signatures, ["group"])
    if split_points is None:
        return signatures.withColumns(windowed)
    skewed = signatures.where(split_points.oversized)
    skewed_stats = skewed.groupBy("group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    non_skewed = signatures.where(~split_points.oversized).withColumns(windowed)
    return non_skewed.unionByName(skewed.join(broadcast(skewed_stats), "group"))


def _consolidate_leaders(candidates: DataFrame) -> DataFrame:
    """Replace each leader with its own minimum leader, so that a cluster spans few regions."""
    parents = candidates.select(
        col("node").alias("leader"), "level", array_min("leaders").alias("senior")
    )
    exploded = candidates.withColumn("leader", explode("leaders"))
    return (
        join_lookup(exploded, parents, ["leader", "level"], "left")
        .groupBy("node", "level", "home")
        .agg(collect_set(coalesce("senior", "leader")).alias("leaders"))
    )


def _assign_regions(candidates: DataFrame, tree_bytes: int) -> DataFrame:
    """Hash-partition nodes by leader, with enough regions per level to leave the trees half full."""
    bytes_by_level = dict(candidates.groupBy("level").agg(F.sum("weight")).collect())
    region_counts = [
        math.ceil(2 * bytes_by_level.get(level, 1) / tree_bytes) for level in range(64)
    ]

    def hash_to_region(leader: Column) -> Column:
        return pmod(xxhash64(leader), lit(region_counts)[col("level")])

    regions = array_distinct(transform("leaders", hash_to_region)).alias("regions")
    assigned = candidates.select("node", "level", "home", "copies", "weight", regions)
    return assigned.withColumns({"region": explode("regions"), "settled": lit(False)})


def _get_unresolved_members(
    members: DataFrame, roots: DataFrame, tree_bytes: int
) -> DataFrame:
    """Return the members of regions that the adjacent-chunk pass left partly searched and disconnected.

    Members of a region's largest component by weight are marked ``settled`` and need not be
    compared with each other again.
    """
    labelled = join_lookup(members, roots, ["node"], "left")
    labelled = labelled.withColumn("root", coalesce("root", "node"))
    unresolved_regions = (
        labelled.groupBy("level", "region", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("level", "region")
        .agg(
            F.max(struct("weight", "root"))["root"].alias("main"),
            ((count("*") > 1) & (F.sum("weight") > 2 * tree_bytes)).alias("open"),
        )
        .where("open")
    )
    unresolved = join_lookup(labelled, unresolved_regions, ["level", "region"])
    return unresolved.withColumn("settled", col("root") == col("main")).select(
        *members.columns
    )


def _build_tiles(
    members: DataFrame, texts: DataFrame, tree_bytes: int, adjacent_only: bool = False
) -> GroupedData:
    """Split each region into chunks that fit in a tree, and group members by chunk pair (tile).

    ``settled`` members go in the last chunks, which are not paired with each other. With
    ``adjacent_only``, each chunk is paired only with itself and the next one.
    """
    is_settled = col("settled")
    chunk = col("chunk")
    n_open_chunks = col("open_chunks")

    def count_chunks(condition: Column) -> Column:
        total_bytes = F.sum(when(condition, col("weight")))
        return least(ceil(total_bytes / tree_bytes), count_if(condition))

    chunk_counts = members.groupBy("level", "region").agg(
        count_chunks(~is_settled).alias("open_chunks"),
        count_chunks(is_settled).alias("settled_chunks"),
    )
    node_hash = xxhash64("node", "region")
    settled_chunk_id = n_open_chunks + pmod(node_hash, "settled_chunks")
    chunk_id = when(is_settled, settled_chunk_id).otherwise(
        pmod(node_hash, n_open_chunks)
    )
    first = lit(0)
    last = n_open_chunks + when(is_settled, 0).otherwise(col("settled_chunks")) - 1
    if adjacent_only:
        first = greatest(first, chunk - 1)
        last = least(last, chunk + 1)
    return (
        join_lookup(members, chunk_counts, ["level", "region"])
        .join(texts, "node")
        .withColumn("chunk", chunk_id)
        .withColumn("other", explode(sequence(first, last)))
        .select(
            *("level", "region", "node", "home", "copies", "text"),
            sort_array(array("chunk", "other")).alias("tile"),
            (col("chunk") <= col("other")).alias("indexed"),
            (col("chunk") >= col("other")).alias("probing"),
            F.filter("regions", lambda region: region < col("region")).alias("earlier"),
        )
        .groupBy("level", "region", "tile")
    )


def _search_tile(
    tile: pa.Table, similarity: ShingleSimilarity
) -> tuple[np.ndarray, ...]:
    """Return the matches this tile owns: left and right row indices, intersection and union sizes."""
    is_home, is_indexed, is_probe = (
        tile[name].to_numpy() for name in ("home", "indexed", "probing")
    )
    if not (is_indexed.any() and is_probe.any()):
        return tuple(np.empty((4, 0), np.int64))
    sets = list(shingle_sets(tile["text"].combine_chunks(), similarity.words))
    counts = np.stack(
        [
            count_shingles_by_group(shingles, tile["level"][0].as_py())
            for shingles in sets
        ]
    )
    sizes = counts.sum(axis=1)
    counts = counts.astype(np.min_scalar_type(counts.max()))
    probe_ids, point_ids = CountTree(counts[is_indexed]).candidates(
        counts[is_probe], similarity.percent
    )
    left = np.flatnonzero(is_probe)[probe_ids]
    right = np.flatnonzero(is_indexed)[point_ids]
    is_canonical = (~is_indexed[left] | (left < right)) & (
        is_home[left] | is_home[right]
    )
    left = left[is_canonical]
    right = right[is_canonical]
    is_first_shared_region = (
        compute_intersection_sizes(tile["earlier"].to_numpy(), left, right) == 0
    )
    left = left[is_first_shared_region]
    right = right[is_first_shared_region]
    intersection = compute_intersection_sizes(sets, left, right)
    union = sizes[left] + sizes[right] - intersection
    is_match = 100 * intersection >= similarity.percent * union
    return left[is_match], right[is_match], intersection[is_match], union[is_match]


def _list_tile_edges(tile: pa.Table, similarity: ShingleSimilarity) -> pa.Table:
    left, right, intersection, union = _search_tile(tile, similarity)
    a, b = np.sort(tile["node"].to_numpy()[np.stack([left, right])], axis=0)
    return pa.table(
        {
            "set_a": a,
            "set_b": b,
            "shared": intersection,
            "similarity": intersection / union,
        }
    )


def _aggregate_tile_edges(tile: pa.Table, similarity: ShingleSimilarity) -> pa.Table:
    """Aggregate edges to one row per matched node, with its tile-local root and matching document count."""
    left, right, _, _ = _search_tile(tile, similarity)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        endpoint_roots = np.stack([root[left], root[right]])
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"a": nodes, "b": nodes[root], "links": degrees}).filter(
        degrees > 0
    )
