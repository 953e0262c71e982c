"""An inverted trigram index stored as two Parquet tables. No Python code runs on executors.

``documents`` assigns each row a ``slot`` number; 64 slots form a block and four blocks form a
``stripe``. ``postings`` has one row per trigram and stripe, with one bitmap column per block and
one bit per slot. This avoids skew even for a trigram that occurs in every document, and lets
posting lists be intersected 64 documents at a time. Trigrams are stored as hashes, so collisions
can cause false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
    when,
)

from quotelake.llm.documents import only, text_or_empty
from quotelake.llm.trigram_query import AllOf, Query, trigrams_in
from quotelake.operators.joins import join_lookup

# Adjacent blocks contain mostly the same trigrams, so they share postings rows.
_STRIPE_BLOCKS = 4
_SLOT_COLUMNS = [f"slots{i}" for i in range(_STRIPE_BLOCKS)]


def _block() -> Column:
    return shiftright("slot", 6).alias("block")


def _slot_bitmask() -> Column:
    return expr("shiftleft(1L, int(slot & 63))").alias("bit")


def _hash_trigram(trigram: str) -> Column:
    return F.hash(lit(trigram.encode()))


class TrigramIndex:
    """A trigram index stored at ``path``. It is pattern-independent and reusable across scans."""

    def __init__(self, spark: SparkSession, path: str):
        self.documents = spark.read.parquet(f"{path}/documents")
        self.postings = spark.read.parquet(f"{path}/postings")

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> TrigramIndex:
        """Index the byte trigrams of each lowercased text. ``path`` must not contain an index."""
        spark = docs.sparkSession
        only(docs).select(
            monotonically_increasing_id().alias("slot"),
            "doc_id",
            text_or_empty().alias("text"),
        ).write.parquet(f"{path}/documents", compression="zstd")
        starts = sequence(lit(1), greatest(length("folded") - 2, lit(1)))
        bitmap_columns = {
            name: when(col("block") % _STRIPE_BLOCKS == i, col("bit")).otherwise(0)
            for i, name in enumerate(_SLOT_COLUMNS)
        }
        postings = (
            spark.read.parquet(f"{path}/documents")
            .select(
                _block(), _slot_bitmask(), lower("text").cast("binary").alias("folded")
            )
            .withColumns(
                {"stripe": expr(f"block DIV {_STRIPE_BLOCKS}"), **bitmap_columns}
            )
            .withColumn("start", explode(starts))
            .withColumn("trigram_hash", F.hash(substring("folded", col("start"), 3)))
            .groupBy("trigram_hash", "stripe")
            .agg(*(bit_or(name).alias(name) for name in _SLOT_COLUMNS))
        )
        postings.sortWithinPartitions("trigram_hash").write.parquet(f"{path}/postings")
        return cls(spark, path)

    def candidates(self, queries: Sequence[Query]) -> DataFrame:
        """Return the documents that satisfy any query, with one flag per query in ``satisfies``.

        Each query must require at least one trigram. Only the postings for those trigrams are read.
        """
        trigrams = sorted(set().union(*map(trigrams_in, queries)))
        postings = map_from_entries(collect_list(struct("trigram_hash", "slots")))
        block_bitmaps = array(*_SLOT_COLUMNS)
        matching_blocks = (
            self.postings.filter(
                col("trigram_hash").isin(*map(_hash_trigram, trigrams))
            )
            .select(
                "trigram_hash",
                "stripe",
                posexplode(block_bitmaps).alias("place", "slots"),
            )
            .filter(col("slots") != 0)
            .groupBy((col("stripe") * _STRIPE_BLOCKS + col("place")).alias("block"))
            .agg(postings.alias("postings"))
            .select("block", array(*map(_matching_slots, queries)).alias("matches"))
            .filter(exists("matches", lambda bitmap: bitmap != 0))
        )
        flags = [
            col("matches")[i].bitwiseAND(col("bit")) != 0 for i in range(len(queries))
        ]
        return (
            join_lookup(
                self.documents.select("*", _block(), _slot_bitmask()),
                matching_blocks,
                ["block"],
            )
            .select(*self.documents.columns, array(*flags).alias("satisfies"))
            .filter(array_contains("satisfies", True))
        )


def _matching_slots(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("postings", _hash_trigram(query)), lit(0))
    bitmaps = map(
        _matching_slots, sorted(query.terms, key=lambda term: sorted(trigrams_in(term)))
    )
    if isinstance(query, AllOf):
        return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps)
    return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)
