"""Schema helpers for the corpus operators, which require ``doc_id`` and ``text`` columns.

All other columns are passthrough columns. They are addressed by position, so their names cannot
collide with an operator's working columns, even if they are duplicated, differ only in case or
contain dots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_COLUMNS = ("doc_id", "text")

# Word delimiters.
WHITESPACE = " \t\n\v\f\r"


def _get_working_column_names(df: DataFrame, required: Sequence[str]) -> list[str]:
    names = df.columns
    if missing := [name for name in required if name not in names]:
        raise ValueError(f"the table lacks the columns {missing}")
    required_indices = {names.index(name) for name in required}
    return [
        name if i in required_indices else f"_passenger{i}"
        for i, name in enumerate(names)
    ]


def alias_passthrough_columns(
    df: DataFrame, required: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Rename all but the required columns to positional aliases to avoid name collisions."""
    return df.toDF(*_get_working_column_names(df, required))


def restore_columns(
    df: DataFrame, original_df: DataFrame, required: Sequence[str] = DOCUMENT_COLUMNS
) -> DataFrame:
    """Undo ``alias_passthrough_columns``: restore the original columns and drop working columns."""
    return df.select(*_get_working_column_names(original_df, required)).toDF(
        *original_df.columns
    )


def only(df: DataFrame, required: Sequence[str] = DOCUMENT_COLUMNS) -> DataFrame:
    """Select the required columns, taking the first occurrence of any duplicate name."""
    return alias_passthrough_columns(df, required).select(*required)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even with null or duplicate ids.

    Keys sort by ``doc_id``, nulls last. Only rows with the same id and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    required = ("text", "n_chars")
    aliased_df = alias_passthrough_columns(docs, required)
    length = F.length("text").cast(aliased_df.schema["n_chars"].dataType)
    return restore_columns(aliased_df.withColumn("n_chars", length), docs, required)
