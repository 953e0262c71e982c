"""Set up a store and register its tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from quotelake.operators.selection import union_by_name
from quotelake.session import run_concurrently
from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.landing import export_path
from quotelake.sources.layout import ANY_DAY, Folder
from quotelake.sources.schemas import CORE_TABLES, TICKS, Table
from quotelake.sources.store import Store, Transaction


def set_up(
    store: Store,
    import_dir: str | None = None,
    import_tables: Sequence[Table] = (*CORE_TABLES, TICKS),
) -> None:
    """Create and register the nine core tables, preserving any existing data.

    Empty tables in ``import_tables`` are seeded once from the ``<table>.parquet`` exports
    found in ``import_dir``.
    """
    with store.transaction() as changes:
        changes.create(*CORE_TABLES)
        if import_dir is not None:
            tasks = [
                partial(_import_table, changes, table, import_dir)
                for table in import_tables
            ]
            run_concurrently(store.spark, tasks)
    register(store, CORE_TABLES)


def _import_table(changes: Transaction, table: Table, import_dir: str) -> None:
    path = export_path(import_dir, table)
    marker_key = f"imported.{table.name}"
    fs = HadoopFileSystem(changes.spark, path)
    if (
        not changes.folders(table)
        and marker_key not in changes.marks
        and fs.exists(path)
    ):
        changes.rewrite(table, [Folder(fs.qualified(path))])
        changes.marks[marker_key] = changes.version + 1


def _ensure_flat_layout(changes: Transaction, table: Table) -> None:
    """Copy external data into the store unless it is a flat folder, as catalog partitions require."""
    undated = [folder for folder in changes.folders(table) if folder.day == ANY_DAY]
    if non_flat := [
        f
        for f in undated
        if not HadoopFileSystem(changes.spark, f.path).is_flat_folder(f.path)
    ]:
        changes.rewrite(table, non_flat)


def register(store: Store, tables: Sequence[Table]) -> None:
    """Register tables in the catalog, which then reflects all subsequent commits."""
    with store.transaction() as changes:
        changes.create(*tables)
        run_concurrently(
            store.spark,
            [partial(_ensure_flat_layout, changes, table) for table in tables],
        )
    snapshot = store.snapshot()
    store.catalog.create_database()
    tasks = [
        partial(store.catalog.register, table, snapshot.folders(table))
        for table in tables
    ]
    run_concurrently(store.spark, tasks)


def describe_tables(store: Store, tables: Sequence[Table] = CORE_TABLES) -> DataFrame:
    """Profile the tables, returning one row per column with its type, row count and null count."""
    snapshot = store.snapshot()

    def profile_table(table: Table) -> DataFrame:
        df = snapshot.read(table).select(*table.columns)
        struct_exprs = ", ".join(
            f"named_struct('table_name', '{table.name}', 'column_name', '{name}',"
            f" 'data_type', '{dtype}', 'row_count', count(*),"
            f" 'null_count', count(*) - count(`{name}`))"
            for name, dtype in df.dtypes
        )
        return df.selectExpr(f"inline(array({struct_exprs}))")

    return union_by_name(*map(profile_table, tables))
