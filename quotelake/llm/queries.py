"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from quotelake.llm import (
    jaccard_join,
    line_dedup,
    packing,
    pii,
    quality_rules,
    secret_scan,
    warc,
)
from quotelake.llm.documents import only
from quotelake.llm.piece_codec import PieceCodec
from quotelake.llm.quality_classifier import QualityClassifier
from quotelake.llm.shingle_sets import ShingleSimilarity
from quotelake.llm.tables import read_table, get_tokenizer_path
from quotelake.llm.top_k import quantise, top_k
from quotelake.operators.selection import union_by_name
from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.scratch import materialize, get_checkpoint_dir

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

_ARCHIVE_BYTES = 16 * 2**20


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top-k neighbours of every 50th vector by inner product of quantised embeddings."""
    embeddings = only(
        read_table(spark, data_dir, "embeddings"), ("vec_id", "embedding")
    )
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's payload metadata."""
    records = warc.build_page_records(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    checkpoint_dir = get_checkpoint_dir(spark)
    with HadoopFileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir, "archives"
    ) as archive_dir:
        warc.write_warc(records, archive_dir, fileBytes=_ARCHIVE_BYTES)

        def read_records(record_type: str, *columns: Column | str) -> DataFrame:
            type_filter = col("record_type") == record_type
            matching_records = warc.read_warc(
                spark, archive_dir, type_filter, partitionBytes=_ARCHIVE_BYTES
            )
            return materialize(
                matching_records.select(warc.page_id(), *columns, "record_type")
            )

        responses = read_records(
            "response",
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_id",
        )
        revisits = warc.resolve_revisits(
            read_records("revisit", "refers_to"), responses
        ).select(
            "page_id",
            "original.payload_bytes",
            "original.payload_digest",
            "record_type",
            col("original.page_id").alias("refers_to"),
        )
    return union_by_name(responses.drop("record_id"), revisits)


def sampled_pieces(
    spark: SparkSession,
    data_dir: str,
    dropout: float = 0.1,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize documents with SentencePiece BPE-dropout and flag whether each one round-trips."""
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_BPE, tokenizer_dir))
    return codec.encode(read_table(spark, data_dir, "documents"), dropout, seed).select(
        "doc_id",
        "ids",
        array_size("ids").cast("bigint").alias("n_tokens"),
        codec.decode("ids").eqNullSafe(col("text")).alias("lossless"),
    )


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    shingle_size: int = 3,
    threshold_percent: int = 90,
) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.find_similarity_components(
        docs, ShingleSimilarity(shingle_size, threshold_percent)
    )


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents, excluding the holdout set."""
    labels = only(read_table(spark, data_dir, "labels"), ("doc_id", "quality"))
    docs = read_table(spark, data_dir, "documents")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and holdout flag."""
    scores = fit_classifier(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the unobfuscated spans."""
    detections = pii.find_pii(read_table(spark, data_dir, "documents"))
    return _build_span_report(detections, pii.KINDS, lambda span: ~span["disguised"])


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    examples = packing.tokenize_documents(
        docs, get_tokenizer_path(BYTE_BPE, tokenizer_dir)
    )
    return packing.pack(packing.split_examples(examples).drop("ids")).select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "loss_tokens"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and base and prose policy results."""
    metrics = materialize(
        quality_rules.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    return quality_rules.apply_policy(metrics, quality_rules.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of generic rule matches."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    return _build_span_report(detections, kinds, lambda span: span["kind"].isin(kinds))


def deduplicated_lines(
    spark: SparkSession, data_dir: str, vectorised: bool = False
) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    similarity = line_dedup.LineSimilarity(vectorised=vectorised)
    deduplicated = line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents"), similarity
    )
    return deduplicated.select(
        "doc_id",
        "text",
        size("removed_lines").cast("bigint").alias("n_removed"),
        concat_ws(",", col("removed_lines").cast("array<string>")).alias(
            "removed_lines"
        ),
    )


def _build_span_report(
    detections: DataFrame, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    """Return per-kind counts and a digest of base spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("bigint")

    return detections.withColumn("base", F.filter("spans", is_base)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
