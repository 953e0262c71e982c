"""Intermediate tables for multi-step jobs, kept on shared storage to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.scratch import get_checkpoint_dir

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A directory of Parquet tables. Unlike checkpoints, these support column pruning."""

    def __init__(self, folder: str):
        self.folder = folder

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back with no lineage and accurate size statistics."""
        path = f"{self.folder}/{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Create a temporary workspace under the checkpoint directory and delete it on exit.

    Call ``materialize`` on any result that must outlive the block. Shuffle cleanup is enabled
    inside the block, so each step's shuffle files are released as soon as its table is written.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with HadoopFileSystem(spark, checkpoint_dir).temporary_folder(
            checkpoint_dir, purpose
        ) as folder:
            yield Workspace(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
