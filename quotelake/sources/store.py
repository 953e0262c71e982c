"""A transactional store of Parquet tables with versioned snapshots and atomic commits.

Plain Parquet cannot be updated in place safely. A job therefore writes its rows to new folders
and then commits a small versioned manifest that lists the folders of every table. Readers see all
of a job's changes or none, a job that fails before committing has no effect, and no file is ever
overwritten. Files are deleted only by ``Store.reclaim``, and only by the run that wrote them.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.clock import TimeRange, day_of, is_on_dates, whole_day
from quotelake.sources.catalog import Catalog, fingerprint
from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.layout import (
    ANY_DAY,
    Folder,
    day_label,
    read_folders,
    write_folders,
)
from quotelake.sources.schemas import Table
from quotelake.sources.scratch import materialize


class ConcurrentModificationError(RuntimeError):
    """The transaction conflicts with a concurrent commit. Nothing was committed; retry the job."""


def _union_for_write(
    table: Table, existing_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Union existing and new rows, rebalancing unpartitioned tables to avoid small-file buildup."""
    df = existing_df.unionByName(new_df, allowMissingColumns=True)
    return df if table.by_day else df.hint("rebalance")


class Snapshot:
    """The state of all tables as of one committed version.

    ``marks`` are metadata values that must be committed atomically with the tables, such as the
    last assigned id or the last applied micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        version: int,
        tables: dict[str, list[Folder]],
        marks: dict[str, int],
    ):
        self.spark = spark
        self.version = version
        self.tables = dict(tables)
        self.marks = dict(marks)

    def folders(self, table: Table) -> list[Folder]:
        """Return the folders that make up the table."""
        return self.tables.get(table.name, [])

    def read(self, table: Table, period: TimeRange | None = None) -> DataFrame:
        """Read the table, optionally filtered to a period with partition pruning."""
        if period is None:
            return read_folders(self.spark, table, self.folders(table))
        folders = [folder for folder in self.folders(table) if folder.may_hold(period)]
        return read_folders(self.spark, table, folders).filter(period.holds(table.time))

    def read_dates(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the rows for the given dates, pruning all other date partitions."""
        partition_values = {ANY_DAY, *(day.isoformat() for day in days)}
        folders = [
            folder for folder in self.folders(table) if folder.day in partition_values
        ]
        return read_folders(self.spark, table, folders).filter(
            is_on_dates(table.time, days)
        )

    def date_span(self, table: Table) -> tuple[date | None, date | None]:
        """Return the table's earliest and latest dates, scanning only ``ANY_DAY`` folders."""
        folders = self.folders(table)
        days = [
            date.fromisoformat(folder.day)
            for folder in folders
            if folder.day != ANY_DAY
        ]
        if undated_folders := [folder for folder in folders if folder.day == ANY_DAY]:
            day = day_of(table.time)
            bounds = (
                read_folders(self.spark, table, undated_folders)
                .agg(F.min(day), F.max(day))
                .first()
            )
            days += [bound for bound in bounds if bound is not None]
        return min(days, default=None), max(days, default=None)

    def folders_dated_like(
        self, table: Table, df: DataFrame, time_col: str
    ) -> list[Folder]:
        """Return the folders that may contain rows for any of the dates in ``df``."""
        folders = self.folders(table)
        if all(folder.day == ANY_DAY for folder in folders):
            return folders
        days = {day for (day,) in df.select(day_label(time_col)).distinct().collect()}
        return [
            folder for folder in folders if folder.day in days or folder.day == ANY_DAY
        ]

    def read_dated_like(self, table: Table, df: DataFrame, time_col: str) -> DataFrame:
        """Read the partitions that may contain duplicates of the rows in ``df``."""
        return read_folders(
            self.spark, table, self.folders_dated_like(table, df, time_col)
        )


class Transaction(Snapshot):
    """A snapshot plus uncommitted changes. Threads may modify different tables concurrently."""

    def __init__(self, store: Store, base: Snapshot):
        super().__init__(store.spark, base.version, base.tables, base.marks)
        self._store = store
        self.changed: set[Table] = set()
        self.written: list[Folder] = []

    def create(self, *tables: Table) -> None:
        """Create empty tables, skipping those that already exist."""
        for table in tables:
            if table.name not in self.tables:
                self._swap(table, [], [])

    def attach(self, table: Table, folders: list[Folder]) -> None:
        """Attach existing files to an empty table without copying or modifying them."""
        if self.folders(table):
            raise ValueError(f"{table.name} already has rows")
        self._swap(table, [], list(folders))

    def overwrite(self, table: Table, df: DataFrame, dated: bool = False) -> None:
        """Overwrite the table with ``df``.

        Set ``dated`` to skip the shuffle in ``write_folders`` if ``df`` is partitioned by date.
        """
        self._swap(table, self.folders(table), self._write(table, df, dated))

    def append(self, table: Table, df: DataFrame, dated: bool = False) -> DataFrame:
        """Append rows and return the contents of the newly written folders.

        An unpartitioned table is rewritten in full, so that it remains a single folder.
        """
        old_folders = [] if table.by_day else self.folders(table)
        df = df if table.by_day else _union_for_write(table, self.read(table), df)
        new_folders = self._write(table, df, dated)
        self._swap(table, old_folders, new_folders)
        return read_folders(self.spark, table, new_folders)

    def delete(self, table: Table, period: TimeRange) -> None:
        """Delete the rows in a period. Fully covered partitions are dropped without a scan."""
        self._swap(
            table,
            [folder for folder in self.folders(table) if folder.lies_in(period)],
            [],
        )
        overlapping_folders = [
            folder for folder in self.folders(table) if folder.may_hold(period)
        ]
        in_period = period.holds(table.time)
        for day in sorted({folder.day for folder in overlapping_folders}):
            folders = [folder for folder in overlapping_folders if folder.day == day]
            if not read_folders(self.spark, table, folders).filter(in_period).isEmpty():
                self.rewrite(table, folders, keep=~in_period)

    def replace(self, table: Table, period: TimeRange, df: DataFrame) -> None:
        """Replace the rows in a period with ``df``, even if it is empty."""
        if table.by_day:
            self.delete(table, period)
            self.append(table, df)
        else:
            self.replace_where(table, period.holds(table.time), df)

    def replace_dates(
        self, table: Table, days: Collection[date], df: DataFrame
    ) -> None:
        """Replace the rows for the given dates with ``df``, preserving those of other dates."""
        for day in days:
            self.delete(table, whole_day(day))
        self.append(table, df)

    def replace_where(self, table: Table, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching ``condition`` with ``df``, rewriting the whole table."""
        retained_df = self.read(table).filter(~condition.eqNullSafe(True))
        self.overwrite(table, _union_for_write(table, retained_df, df))

    def upsert(
        self, table: Table, df: DataFrame, key_cols: Sequence[str]
    ) -> list[Folder]:
        """Upsert rows on ``key_cols``, which must determine a row's date.

        Only the affected date partitions are rewritten; their new folders are returned.
        """
        if self.folders(table):
            df = materialize(df)
        old_folders = self.folders_dated_like(table, df, table.time)
        if old_folders:
            retained_df = read_folders(self.spark, table, old_folders).join(
                df, list(key_cols), "left_anti"
            )
            df = _union_for_write(table, retained_df, df)
        new_folders = self._write(table, df)
        self._swap(table, old_folders, new_folders)
        return new_folders

    def rewrite(
        self, table: Table, folders: list[Folder], keep: Column | None = None
    ) -> None:
        """Rewrite the given folders, optionally retaining only the rows that match ``keep``."""
        df = read_folders(self.spark, table, folders)
        if keep is not None:
            df = df.filter(keep)
        self._swap(table, folders, self._write(table, df))

    def move_onto(self, base: Snapshot, latest: Snapshot) -> None:
        """Rebase onto a newer snapshot, raising if it changed the same partitions or marks."""
        changed_marks = dict(self.marks.items() - base.marks.items())
        conflicts = [
            name
            for name in changed_marks
            if latest.marks.get(name) != base.marks.get(name)
        ]
        rebased_tables = {}
        for table in self.changed:
            pending_diff = set(self.folders(table)) ^ set(base.folders(table))
            committed_diff = set(latest.folders(table)) ^ set(base.folders(table))
            if {folder.day for folder in pending_diff} & {
                folder.day for folder in committed_diff
            }:
                conflicts.append(table.name)
            rebased_tables[table.name] = sorted(
                set(latest.folders(table)) ^ pending_diff
            )
        if conflicts:
            raise ConcurrentModificationError(
                f"another job changed {', '.join(sorted(conflicts))}"
            )
        self.marks, self.tables = (
            latest.marks | changed_marks,
            latest.tables | rebased_tables,
        )

    def _write(self, table: Table, df: DataFrame, dated: bool = False) -> list[Folder]:
        path = self._store.files.new_path(f"{self._store.root}/{table.name}")
        folders = write_folders(df, table, path, dated)
        self.written.extend(folders)
        return folders

    def _swap(
        self, table: Table, old_folders: list[Folder], new_folders: list[Folder]
    ) -> None:
        removed = set(old_folders)
        folders = [
            folder for folder in self.folders(table) if folder not in removed
        ] + new_folders
        if folders != self.tables.get(table.name):
            self.tables[table.name] = folders
            self.changed.add(table)


class Store:
    """The tables under one root folder. ``database`` is their namespace in the Spark catalog."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(root))
        self.root = self.files.qualified(str(root))
        database = database or f"quotelake_{fingerprint(self.root)}"
        self.catalog = Catalog(spark, database, f"{self.root}/catalog")
        self._written: set[str] = set()
        self._unused_since: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which remains readable after later commits."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, version, {}, {})
        manifest = json.loads(self.files.read_text(self._version_path(version)))
        tables = {
            name: [Folder(*entry).resolved(self.root) for entry in entries]
            for name, entries in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["marks"])

    def read(self, table: Table, period: TimeRange | None = None) -> DataFrame:
        """Read the table from the latest snapshot, optionally filtered to a period."""
        return self.snapshot().read(table, period)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        base = self.snapshot()
        txn = Transaction(self, base)
        yield txn
        if txn.changed or txn.marks != base.marks:
            self._publish(base, txn)
        self._written.update(folder.path for folder in txn.written)

    def reclaim(self, grace_period: timedelta = timedelta(0)) -> list[str]:
        """Delete unreferenced folders written by this instance and return their paths.

        A folder is deleted once it has been seen as unreferenced for ``grace_period``, which must
        outlast any reader of an older version. Attached input and folders from other runs are never
        deleted; see ``superseded_folders`` for the latter.
        """
        written_paths = set(self._written)
        now = monotonic()
        referenced_paths = {
            folder.path
            for folders in self.snapshot().tables.values()
            for folder in folders
        }
        expired_paths = [
            path
            for path in sorted(written_paths - referenced_paths)
            if now - self._unused_since.setdefault(path, now)
            >= grace_period.total_seconds()
        ]
        for path in expired_paths:
            self.files.remove_own(path)
            self._written.remove(path)
            del self._unused_since[path]
        return expired_paths

    def superseded_folders(self) -> list[str]:
        """List the store's folders that the latest version does not reference.

        This does not delete them. They are safe to delete once all currently running jobs and
        readers have finished, provided they are still unreferenced then.
        """
        tables = self.snapshot().tables
        referenced_paths = {
            folder.path for folders in tables.values() for folder in folders
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}

        def find_unreferenced(parent: str) -> Iterator[str]:
            for path in self.files.subfolders(parent):
                if path in referenced_parents:
                    yield from find_unreferenced(path)
                elif path not in referenced_paths:
                    yield path

        return [
            path
            for name in sorted(tables)
            for path in find_unreferenced(f"{self.root}/{name}")
        ]

    def _publish(self, base: Snapshot, txn: Transaction) -> None:
        """Commit the next version, rebasing onto any concurrent commits, and sync the catalog."""
        while not self._create_version(base.version + 1, txn):
            latest = self.snapshot()
            if latest.version == base.version:
                raise OSError(
                    f"could not publish version {base.version + 1} of {self.root}"
                )
            txn.move_onto(base, latest)
            base = latest
        if self.catalog.exists():
            for table in filter(self.catalog.has, txn.changed):
                self.catalog.point_at(table, txn.folders(table))

    def _create_version(self, version: int, snapshot: Snapshot) -> bool:
        tables = {
            name: [folder.relative_to(self.root) for folder in folders]
            for name, folders in snapshot.tables.items()
        }
        manifest_json = json.dumps({"tables": tables, "marks": snapshot.marks})
        return self.files.create_text(self._version_path(version), manifest_json)

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, avoiding a full directory listing.

        This relies on versions being numbered from 1 without gaps.
        """
        version, step = 0, 1
        while step:
            if self.files.exists(self._version_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
