"""Corpus-wide exact and near-duplicate line removal.

1. Identical lines are deduplicated first, so even a very frequent line is MinHashed only once.
2. Each distinct line gets a one-permutation MinHash signature (Li, Owen and Zhang, 2012) over all
   its character shingles. Empty bins are densified independently (Shrivastava, 2017), and the
   signature is split into LSH bands.
3. Lines that share a bucket are candidate pairs, and become edges if their exact Jaccard similarity
   meets the threshold. Members of a large bucket are first compared only with its hub, the most
   central line; a second pass compares only pairs that are still in different components. No edge
   that would change the components is skipped.
4. Union-find computes the connected components, and the first line of each component is kept.

Lines are split on ``\\n`` and trimmed before comparison. Only blank lines are exempt from removal.
A line shorter than one shingle is treated as a single shingle, so it matches its exact duplicates.
Lines are ordered by ``doc_id`` (nulls last), then by line number. Null and empty texts are left
unchanged, and long texts are never truncated. Rows with the same id and text are treated as one
document and produce the same output.

By default no Python UDFs are used. ``LineSimilarity(vectorised=True)`` computes signatures and
verifies candidates with NumPy instead, which uses much less CPU with the same joins and shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_union,
    arrays_overlap,
    arrow_udf,
    bit_or,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.llm.documents import (
    WHITESPACE,
    document_key,
    only,
    restore_columns,
    alias_passthrough_columns,
    text_or_empty,
)
from quotelake.llm.line_shingles import (
    compute_band_buckets,
    build_probe_orders,
    meets_jaccard_threshold,
)
from quotelake.llm.union_find import union_find
from quotelake.llm.workers import prepare_workers
from quotelake.llm.workspace import Workspace, workspace
from quotelake.operators.joins import join_lookup
from quotelake.operators.selection import union_by_name
from quotelake.sources.scratch import materialize

# Shingles are sliced from UTF-16, which allows constant-time access by offset. A character outside
# the Basic Multilingual Plane therefore counts as two.
_ENCODING = "UTF-16LE"
_CHAR_BYTES = 2

# Shingles are hashed in generated code, many per row, because each row costs an aggregate update.
_SHINGLE_COLUMNS = [f"shingle{i}" for i in range(32)]
_INDEX_BIT_POSITIONS = range((len(_SHINGLE_COLUMNS) - 1).bit_length())
# The JVM does not JIT-compile very long methods, so limit the hashes handled per generated method.
_HASHES_PER_STEP = 16
_BITMAP_COLUMNS = [f"word{i}" for i in range(32)]
# Large buckets are salted into slices of about this many lines to spread them across tasks.
_LINES_PER_SLICE = 128


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard similarity threshold and MinHash LSH parameters for line deduplication.

    The default bands give 99% recall for pairs exactly at the threshold, and 99.9% at 0.85.
    This holds to within one percentage point for lines of any length.
    The ``vectorised`` implementation uses a different hash, so its few false negatives differ.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 12
    rows_per_band: int = 5
    vectorised: bool = False

    def __post_init__(self) -> None:
        if min(self.shingle_chars, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingle length, bands and rows per band must be positive")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    @property
    def bin_bits(self) -> int:
        """The number of leading bits of a shingle hash that select its signature bin."""
        return max((self.bands * self.rows_per_band - 1).bit_length(), 1)

    @property
    def band_starts(self) -> list[int]:
        """The zero-based index of the first bin of each band."""
        return [band * 2**self.bin_bits // self.bands for band in range(self.bands)]

    def recall(self, similarity: float) -> float:
        """Return the LSH collision probability at this Jaccard similarity, for independent rows."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands


def repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each duplicate line with the line kept in its place. Line numbers are zero-based.

    Columns: ``doc_id, line_no, kept_doc_id, kept_line_no``. Empty input returns no rows.
    """
    return _find_duplicate_lines(only(docs), similarity).select(
        "place.document.doc_id",
        "place.line_no",
        col("keeper.document.doc_id").alias("kept_doc_id"),
        col("keeper.line_no").alias("kept_line_no"),
    )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and ``removed_lines`` for each input row."""
    return _apply_line_removals(only(docs), similarity).select(
        "doc_id", "text", "removed_lines"
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from each document's text, preserving all other columns.

    A document is dropped if removing its duplicate lines leaves only whitespace.
    """
    deduplicated = _apply_line_removals(alias_passthrough_columns(docs), similarity)
    is_emptied = (size("removed_lines") > 0) & (btrim("text", lit(WHITESPACE)) == "")
    return restore_columns(deduplicated.filter(~is_emptied), docs)


def _apply_line_removals(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    removals = (
        _find_duplicate_lines(only(docs), similarity)
        .groupBy("place.document")
        .agg(sort_array(collect_set("place.line_no")).alias("removed_lines"))
    )
    joined = join_lookup(
        docs.withColumn("document", document_key()), removals, ["document"], "left"
    )

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    # Passing the lines as a lambda argument splits the text once, not once per line.
    deduplicated_text = transform(array(split("text", "\n")), join_kept_lines)[0]
    is_unchanged = col("removed_lines").isNull()
    return joined.withColumns(
        {
            "text": when(is_unchanged, col("text")).otherwise(deduplicated_text),
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
        }
    )


def _find_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the positions of each duplicate (``place``) and its canonical line (``keeper``).

    ``node`` is a 64-bit hash of the line. To guard against collisions, a second hash must also
    match before a line is removed.
    """
    occurrences = _explode_lines(docs)
    assign_buckets = (
        _assign_lsh_buckets_arrow if similarity.vectorised else _assign_lsh_buckets
    )
    with workspace(docs.sparkSession, "line-dedup") as ws:
        distinct = occurrences.groupBy("node").agg(
            (count("*") > 1).alias("repeated"), first("line").alias("line")
        )
        line_buckets = ws.table(assign_buckets(distinct, similarity))
        pairs, non_hub_members = _generate_candidate_pairs(
            line_buckets.drop("repeated"), ws
        )
        candidates = ws.table(
            _filter_candidate_occurrences(
                occurrences, pairs, line_buckets.filter("repeated")
            )
        )
        texts = ws.table(
            candidates.drop("place")
            .filter(col("line").isNotNull())
            .dropDuplicates(["node"])
        )
        roots = union_find(_verify_pairs(pairs, texts.drop("check"), similarity), ws)
        cross_edges = ws.table(
            _find_cross_component_edges(
                non_hub_members, roots, texts.drop("check"), similarity, ws
            )
        )
        if not cross_edges.isEmpty():
            roots = union_find(roots.toDF("a", "b").unionByName(cross_edges), ws)
        root_lookup = roots.join(texts.drop("line"), "node")
        component_keys = {
            "head": coalesce("root", "node"),
            "own_check": when(isnull("root"), col("check")).otherwise(0),
        }
        labelled = join_lookup(
            candidates, root_lookup, ["node", "check"], "left"
        ).withColumns(component_keys)
        canonical_lines = labelled.groupBy(*component_keys).agg(
            F.min("place").alias("keeper")
        )
        resolved = join_lookup(labelled, canonical_lines, list(component_keys))
        return materialize(
            resolved.filter(col("place") != col("keeper")).select("place", "keeper")
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position (``place``) and hash (``node``)."""
    raw_lines = docs.select(
        document_key().alias("document"), text_or_empty().alias("text")
    ).select("document", posexplode(split("text", "\n")).alias("line_no", "raw"))
    trimmed = raw_lines.select(
        struct("document", "line_no").alias("place"),
        with_pushdown_barrier(_trim_line(col("raw"))).alias("line"),
    )
    return trimmed.filter(col("line") != "").withColumn("node", xxhash64("line"))


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only when present, since trimming scans the whole line."""
    whitespace_checks = (
        line.startswith(char) | line.endswith(char) for char in WHITESPACE
    )
    return when(reduce(or_, whitespace_checks), btrim(line, lit(WHITESPACE))).otherwise(
        line
    )


def _last_shingle_offset(encoded: Column, width: int) -> Column:
    """Return the one-based byte offset of the last shingle; a short line is a single shingle."""
    return greatest(length(encoded) - width + 1, lit(1))


def _shingle_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Explode each ``line`` into rows of sorted ``hashes``, padding the last with duplicates."""
    width = _CHAR_BYTES * similarity.shingle_chars
    stride = _CHAR_BYTES * len(_SHINGLE_COLUMNS)
    hashes = (
        expr(f"xxhash64(substring(encoded, least(start + {offset}, last), {width}))")
        for offset in range(0, stride, _CHAR_BYTES)
    )
    return (
        lines.withColumn("encoded", encode("line", _ENCODING))
        .withColumn("last", _last_shingle_offset(col("encoded"), width))
        .withColumn("start", explode(sequence(lit(1), "last", lit(stride))))
        .withColumns(dict(zip(_SHINGLE_COLUMNS, hashes)))
        .withColumn("hashes", sort_array(array(*_SHINGLE_COLUMNS)))
        .drop("line", "encoded", "last", "start", *_SHINGLE_COLUMNS)
    )


def _with_bin_starts(df: DataFrame, word_cols: Sequence[str], shift: int) -> DataFrame:
    """Add a bin occupancy bitmap in ``word_cols``, and each bin's start index in ``hashes``.

    The index is bit-sliced: it is stored in the bin's bit of ``<word>_start0``, ``<word>_start1``
    and so on.
    """

    def build_bin_mask(hash_idx: int, word_idx: int) -> Column:
        bin_expr = f"(hashes[{hash_idx}] >>> {shift})"
        in_word = (
            f"bigint({bin_expr} >>> 6 = {word_idx})" if len(word_cols) > 1 else "1L"
        )
        return expr(f"shiftleft({in_word}, int{bin_expr})")

    for word_idx, word in enumerate(word_cols):
        start_cols = [f"{word}_start{bit}" for bit in _INDEX_BIT_POSITIONS]
        df = df.withColumns(dict.fromkeys([word, *start_cols], expr("0L")))
        for offset in range(0, len(_SHINGLE_COLUMNS), _HASHES_PER_STEP):
            mask_cols = {i: f"bit{i}" for i in range(offset, offset + _HASHES_PER_STEP)}
            start_masks = {
                i: f"{name} & ~{mask_cols.get(i - 1, word)}"
                for i, name in mask_cols.items()
            }
            masks_by_col = {word: mask_cols.values()} | {
                name: [mask for i, mask in start_masks.items() if i >> bit & 1]
                for bit, name in enumerate(start_cols)
            }
            updates = {
                name: expr(" | ".join([name, *masks]))
                for name, masks in masks_by_col.items()
            }
            df = (
                df.withColumn("hashes", with_pushdown_barrier(col("hashes")))
                .withColumns(
                    {name: build_bin_mask(i, word_idx) for i, name in mask_cols.items()}
                )
                .withColumns(updates)
            )
    return df.withColumn("hashes", with_pushdown_barrier(col("hashes")))


def _assign_lsh_buckets(distinct: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace each line with one LSH ``bucket`` per band, keeping the existing partitioning.

    The leading bits of a hash select its bin, and each bin keeps its minimum hash. Each band row
    uses the first non-empty bin in its own probe order, so the rows sample shingles independently
    even when a line has very few.
    """
    passthrough_cols = [name for name in distinct.columns if name != "line"]
    shift = 64 - similarity.bin_bits
    num_bins = 2**similarity.bin_bits
    word_cols = [f"occupied{i}" for i in range((num_bins + 63) // 64)]

    def aggregate_bin_min(bin_idx: int) -> Column:
        word, bit = word_cols[bin_idx // 64], bin_idx % 64
        index_bits = (
            f"shiftleft(({word}_start{i} >>> {bit}) & 1L, {i})"
            for i in _INDEX_BIT_POSITIONS
        )
        # A row with no hash in this bin contributes one from another bin, but the XOR mask sorts
        # this bin's hashes below all others. This avoids a frequently mispredicted branch.
        return expr(
            f"min(hashes[int({' | '.join(index_bits)})] ^ {(bin_idx << shift) - 2**63}L)"
        )

    signatures = (
        _with_bin_starts(_shingle_lines(distinct, similarity), word_cols, shift)
        .groupBy(*passthrough_cols)
        .agg(
            array(*map(aggregate_bin_min, range(num_bins))).alias("minima"),
            *(bit_or(name).alias(name) for name in word_cols),
        )
        .withColumn("minima", with_pushdown_barrier(col("minima")))
    )
    band_values = (expr(f"minima[bin{row}]") for row in range(similarity.rows_per_band))
    bucket = xxhash64("band", *band_values).alias("bucket")
    return _with_first_bins(signatures, word_cols, similarity).select(
        *passthrough_cols, bucket
    )


def _with_first_bins(
    signatures: DataFrame, word_cols: Sequence[str], similarity: LineSimilarity
) -> DataFrame:
    """Explode to one row per ``band``, with each band row's selected bin in ``bin0``, ``bin1``, ...

    ``word_cols`` hold the bin occupancy bitmap. The first occupied bin in a probe order is found
    without a linear scan: for each bit of the rank, from high to low, the candidates are narrowed
    to the bins where that bit is 0, if there are any.
    """
    band_rows = range(similarity.rows_per_band)
    rank_bits = range(similarity.bin_bits)
    probe_orders = build_probe_orders(
        similarity.bin_bits, similarity.band_starts, similarity.rows_per_band
    )

    def iter_rank_masks(band: int) -> Iterator[str]:
        for row, bit in product(band_rows, rank_bits):
            order = probe_orders[band, row].tolist()
            mask = sum(
                1 << bin_idx
                for rank, bin_idx in enumerate(order)
                if not rank >> bit & 1
            )
            for i, word in enumerate(word_cols):
                signed_mask = ((mask >> 64 * i) + 2**63) % 2**64 - 2**63
                yield f"{signed_mask}L AS {word}_{row}_{bit}"

    band_structs = (
        f"struct({i} AS band, {', '.join(iter_rank_masks(i))})"
        for i in range(similarity.bands)
    )
    candidate_cols = [[f"{word}_{row}" for word in word_cols] for row in band_rows]
    bands = signatures.selectExpr(
        "*", f"inline(array({', '.join(band_structs)}))"
    ).withColumns(
        {
            name: col(word)
            for names in candidate_cols
            for name, word in zip(names, word_cols)
        }
    )
    for bit in reversed(rank_bits):
        updates = {}
        for names in candidate_cols:
            has_match = " OR ".join(f"{name} & {name}_{bit} != 0" for name in names)
            for name in names:
                updates[name] = expr(f"if({has_match}, {name} & {name}_{bit}, {name})")
        bands = bands.withColumns(updates)

    def get_set_bit_index(names: Sequence[str]) -> Column:
        cases = (
            f"WHEN {name} != 0 THEN {64 * i} + if({name} < 0, 63, bit_count({name} - 1))"
            for i, name in enumerate(names)
        )
        return expr(f"CASE {' '.join(cases)} END")

    return bands.withColumns(
        {f"bin{row}": get_set_bit_index(candidate_cols[row]) for row in band_rows}
    )


def _assign_lsh_buckets_arrow(
    distinct: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Assign LSH buckets like ``_assign_lsh_buckets``, using an Arrow UDF."""
    prepare_workers(distinct.sparkSession)
    band_layout = similarity.bin_bits, similarity.band_starts, similarity.rows_per_band

    @arrow_udf("array<bigint>")
    def compute_buckets(lines: pa.Array) -> pa.Array:
        return compute_band_buckets(lines, similarity.shingle_chars, *band_layout)

    return distinct.withColumn("bucket", explode(compute_buckets("line"))).drop("line")


def _generate_candidate_pairs(
    line_buckets: DataFrame, ws: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the first-pass candidate pairs and the non-hub members of large buckets.

    A large bucket has more than two lines. Its hub is the member whose large buckets have the
    greatest total size.
    """
    buckets = ws.table(
        line_buckets.groupBy("bucket")
        .agg(
            F.min("node").alias("a"), F.max("node").alias("b"), count("*").alias("size")
        )
        .filter(col("size") > 1)
    )
    large_buckets = buckets.filter(col("size") > 2).select("bucket", "size")
    node_window = Window.partitionBy("node")
    members = ws.table(
        join_lookup(line_buckets, large_buckets, ["bucket"]).withColumns(
            {
                "company": F.sum("size").over(node_window),
                "buckets": collect_list("bucket").over(node_window),
            }
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("hub")
    )
    non_hub_members = join_lookup(members, hubs, ["bucket"]).filter(
        col("node") != col("hub")
    )
    hub_pairs = non_hub_members.select(
        least("node", "hub").alias("a"), greatest("node", "hub").alias("b")
    )
    small_bucket_pairs = buckets.filter(col("size") == 2).select("a", "b")
    return (
        ws.table(small_bucket_pairs.unionByName(hub_pairs).distinct()),
        non_hub_members,
    )


def _filter_candidate_occurrences(
    occurrences: DataFrame, pairs: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return occurrences of exact duplicates and paired lines; only the latter keep their text."""
    paired_nodes = pairs.selectExpr("explode(array(a, b)) AS node", "true AS paired")
    grouped_nodes = union_by_name(
        paired_nodes, exact_duplicates.select("node")
    ).groupBy("node")
    candidate_nodes = grouped_nodes.agg(bool_or("paired").alias("paired"))
    return join_lookup(occurrences, candidate_nodes, ["node"]).select(
        "node",
        xxhash64(lit(1), "line").alias("check"),
        "place",
        when(col("paired"), col("line")).alias("line"),
    )


def _with_shingle_hashes(
    lines: DataFrame, columns: Sequence[str], similarity: LineSimilarity
) -> DataFrame:
    """Replace the text in ``columns`` with arrays of shingle hashes, including duplicates."""
    width = _CHAR_BYTES * similarity.shingle_chars

    def hash_shingles(encoded: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_offset(encoded, width), lit(_CHAR_BYTES)
        )
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, width))
        )

    for name in columns:
        # As a lambda argument the line is read in place; a column would be copied for each shingle.
        lines = lines.withColumn(
            name, transform(array(encode(name, _ENCODING)), hash_shingles)[0]
        )
    # Higher-order functions are interpreted. The barrier lets downstream steps still use codegen.
    for name in columns:
        lines = lines.withColumn(name, with_pushdown_barrier(col(name)))
    return lines


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct shingle hashes (``shingles``) of each node in ``nodes``."""
    lines = texts.join(nodes, "node", "left_semi").repartition("node")
    hashed = _with_shingle_hashes(lines, ["line"], similarity)
    return hashed.select(
        "node", with_pushdown_barrier(array_distinct("line")).alias("shingles")
    )


def _is_similar(
    left: Column, right: Column, union_size: Column, similarity: LineSimilarity
) -> Column:
    """Check whether two shingle sets meet the Jaccard threshold, using integer arithmetic."""
    total_size = size(left).cast("bigint") + size(right)
    return total_size * 100 >= union_size.cast("bigint") * (100 + similarity.percent)


def _build_bitmaps(shingle_sets: DataFrame) -> DataFrame:
    """Return each node's ``set_size`` and an XOR bitmap in which each shingle flips one bit.

    Shared shingles cancel out when two bitmaps are XORed, so long lines do not saturate them.
    """
    word_idx = shiftrightunsigned(
        "hash", 64 - (len(_BITMAP_COLUMNS) - 1).bit_length()
    ).alias("word")
    # Nullable words would make the generated comparison code too long to compile.
    word_aggs = (
        expr(f"coalesce(bit_or(if(word = {i}, bits, 0L)), 0L)").alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    )
    return (
        shingle_sets.select("node", explode("shingles").alias("hash"))
        .groupBy("node", word_idx)
        .agg(
            expr("bit_xor(shiftleft(1L, int(hash & 63))) AS bits"),
            count("*").alias("flips"),
        )
        .groupBy("node")
        .agg(F.sum("flips").alias("set_size"), *word_aggs)
    )


def _passes_bitmap_filter(left: str, right: str, similarity: LineSimilarity) -> Column:
    """Prefilter cheaply with no false negatives: each differing bit implies an unshared shingle."""
    hamming_distance = expr(
        " + ".join(f"bit_count({left}.{w} ^ {right}.{w})" for w in _BITMAP_COLUMNS)
    )
    total_size = col(f"{left}.set_size") + col(f"{right}.set_size")
    return hamming_distance * (100 + similarity.percent) <= total_size * (
        100 - similarity.percent
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold.

    Lines are shuffled as text, and pairs are repartitioned on both nodes to avoid skew from hubs.
    """
    for side in "ab":
        pairs = pairs.join(
            texts.selectExpr(f"node AS {side}", f"line AS line_{side}"), side
        )
    pairs = pairs.repartition("a", "b")
    if not similarity.vectorised:
        shingle_cols = [col("line_a"), col("line_b")]
        union_size = col("union")
        hashed = _with_shingle_hashes(pairs, ["line_a", "line_b"], similarity)
        hashed = hashed.withColumn(
            "union", with_pushdown_barrier(size(array_union(*shingle_cols)))
        )
        # Duplicate shingles can only inflate the score, so deduplicate only if a pair passes with them.
        exact_check = _is_similar(
            *map(array_distinct, shingle_cols), union_size, similarity
        )
        return hashed.filter(
            when(_is_similar(*shingle_cols, union_size, similarity), exact_check)
        ).select("a", "b")

    @arrow_udf("boolean")
    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        return meets_jaccard_threshold(
            left, right, similarity.shingle_chars, similarity.percent
        )

    # Marked nondeterministic only to stop the filter from being pushed below the repartition.
    return pairs.filter(
        meets_threshold.asNondeterministic()("line_a", "line_b")
    ).select("a", "b")


def _find_cross_component_edges(
    non_hub_members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    ws: Workspace,
) -> DataFrame:
    """Find edges between components that share a large bucket but were not connected by its hub.

    Pairs are prefiltered on bitmaps. The much larger shingle sets are shuffled only to buckets
    where they may have a match, and only pairs that meet the threshold are emitted.
    """
    labelled = join_lookup(non_hub_members, roots, ["node"], "left")
    labelled = labelled.withColumn("root", coalesce("root", "node"))
    multi_component_buckets = (
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            count("*").alias("parts"),
        )
        .filter(col("parts") > 1)
    )
    members = ws.table(
        join_lookup(labelled, multi_component_buckets, ["bucket"]).select(
            *("bucket", "node", "root"),
            (col("root") != col("main")).alias("stray"),
            ceil(col("size") / _LINES_PER_SLICE).alias("slices"),
            F.filter("buckets", lambda other: other < col("bucket")).alias("earlier"),
        )
    )
    bitmaps = materialize(
        _build_bitmaps(_build_shingle_sets(texts, members, similarity))
    ).hint("merge")
    prefiltered = ws.table(
        _match_bucket_members(members.join(bitmaps, "node"), similarity, lit(True))
        .select("bucket", explode(array("seeker.node", "host.node")).alias("node"))
        .distinct()
    )
    candidates = (
        members.join(prefiltered, ["bucket", "node"], "left_semi")
        .join(bitmaps, "node")
        .join(_build_shingle_sets(texts, prefiltered, similarity).hint("merge"), "node")
    )
    shingle_cols = col("seeker.shingles"), col("host.shingles")
    return (
        _match_bucket_members(
            candidates,
            similarity,
            _is_similar(*shingle_cols, size(array_union(*shingle_cols)), similarity),
        )
        .select(col("seeker.root").alias("a"), col("host.root").alias("b"))
        .distinct()
    )


def _match_bucket_members(
    members: DataFrame, similarity: LineSimilarity, condition: Column
) -> DataFrame:
    """Self-join bucket members, keeping pairs that pass the bitmap filter and then ``condition``.

    The left side (``seeker``) has only the lines outside a bucket's largest component; the right
    side (``host``) has all members. Each pair is compared only in its lowest shared bucket.

    Salting by slice already spreads a bucket across tasks, so both sides are repartitioned
    explicitly. Adaptive query execution would otherwise split both sides again and run a task for
    every pair of splits, and the metadata for that many tasks would exhaust the driver heap.
    """
    all_slices = explode(sequence(lit(0).cast("bigint"), col("slices") - 1))
    left = members.filter("stray").withColumn("slice", all_slices).alias("seeker")
    right = members.withColumn("slice", pmod(xxhash64("node"), "slices")).alias("host")
    is_candidate = (
        (~col("host.stray") | (col("host.root") > col("seeker.root")))
        & _passes_bitmap_filter("seeker", "host", similarity)
        & ~arrays_overlap("seeker.earlier", "host.earlier")
    )
    join_keys = ["bucket", "slice"]
    joined = left.repartition(*join_keys).join(
        right.repartition(*join_keys).hint("merge"), join_keys
    )
    return joined.filter(when(is_candidate, condition))
