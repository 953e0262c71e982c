"""Read corpus tables from a directory of ``<table>.parquet`` files or subdirectories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.files import HadoopFileSystem

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table.

    A single small file is repartitioned across all cores because text processing is expensive.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    fs = HadoopFileSystem(spark, path)
    if fs.is_file(path) and fs.size(path) <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
