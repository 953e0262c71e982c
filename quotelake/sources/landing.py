"""Batch and streaming reads of Parquet files that were landed or exported by other systems."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.schemas import Table


def export_path(data_dir: str, table: Table) -> str:
    """Return the path of the ``<table>.parquet`` file or folder under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a file or folder with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(path).select(*table.columns)


def read_landed(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read like ``read_files``, adding each file's modification time as ``landed_at``.

    Filtering on ``landed_at`` prunes files from the scan.
    """
    landed_at = unix_millis("_metadata.file_modification_time").alias("landed_at")
    return spark.read.schema(table.ddl).parquet(path).select(*table.columns, landed_at)


def stream_files(
    spark: SparkSession,
    path: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder or a single file as a stream with the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if HadoopFileSystem(spark, path).is_file(path):
        # The file stream source requires a folder or a glob, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path).select(*table.columns)
