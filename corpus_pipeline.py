"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the corpus tables. All but the last preserve their input columns.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.documents import refresh_n_chars
from quotelake.llm.jaccard_join import drop_near_duplicates
from quotelake.llm.line_dedup import drop_repeated_lines
from quotelake.llm.packing import split_examples, pack, tokenize_documents
from quotelake.llm.pii import redact_pii
from quotelake.llm.queries import BYTE_BPE, fit_classifier
from quotelake.llm.shingle_sets import ShingleSimilarity
from quotelake.llm.tables import read_table, get_tokenizer_path
from quotelake.llm.workspace import workspace
from quotelake.session import build_session
from quotelake.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels."""
    return fit_classifier(spark, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no lines left."""
    return refresh_n_chars(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs, ShingleSimilarity(words=5, percent=80))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact emails, IP addresses, card numbers and phone numbers, including obfuscated ones."""
    return refresh_n_chars(redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk: its token ids and position in a 1,024-token sequence."""
    return pack(split_examples(tokenize_documents(docs, get_tokenizer_path(BYTE_BPE))))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(docs)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
