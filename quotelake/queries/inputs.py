"""Default dates and table-loading helpers shared by the built-in queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.clock import TimeRange
from quotelake.sources.landing import export_path
from quotelake.sources.layout import Folder, read_folders
from quotelake.sources.schemas import Table
from quotelake.sources.scratch import new_scratch_path
from quotelake.sources.store import Store

AS_OF = datetime(2025, 3, 31, 18)
FIRST_TEST_DAY = date(2025, 3, 25)


def _get_table_folders(
    spark: SparkSession, data_dir: str, table: Table
) -> list[Folder]:
    source_store = Store(spark, data_dir)
    snapshot = source_store.snapshot()
    if table.name in snapshot.tables:
        return snapshot.folders(table)
    return [Folder(export_path(source_store.root, table))]


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    time_range: TimeRange = TimeRange(),
) -> DataFrame:
    """Read a table from a data directory or store.

    A store's date partitions outside ``time_range`` may be pruned; rows are not filtered.
    """
    folders = [
        folder
        for folder in _get_table_folders(spark, data_dir, table)
        if folder.may_hold(time_range)
    ]
    return read_folders(spark, table, folders).select(*table.columns)


def create_working_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store with ``tables`` attached from ``data_dir``, without copying files."""
    store = Store(spark, new_scratch_path(spark, "store"))
    with store.transaction() as txn:
        for table in tables:
            txn.attach(table, _get_table_folders(spark, data_dir, table))
    return store
