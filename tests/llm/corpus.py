"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# The operators' internal column names, a duplicate name, and names that require quoting.
CLASHING_NAMES = (
    *(
        "key",
        "node",
        "root",
        "line",
        "document",
        "score",
        "_score",
        "ids",
        "spans",
        "slot",
    ),
    *(
        "start",
        "failures",
        "n_words",
        "removed_lines",
        "survivors",
        "position",
        "_passenger2",
    ),
    *("key", "TEXT", "a.b", "back`tick"),
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate a single line of random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = generate_text(1, rng.randrange(10**9))
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"v{i}").alias(name) for i, name in enumerate(CLASHING_NAMES))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, coalesced to two partitions, with clashing columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(2))


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    data = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*data.values()))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find(a), find(b)))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
