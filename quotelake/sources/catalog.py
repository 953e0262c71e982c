"""Register store tables as external tables in the Spark catalog, for SQL access and statistics."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.clock import TimeRange
from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.layout import ANY_DAY, DAY_COLUMN, Folder
from quotelake.sources.schemas import Table

_FOLDER_COLUMN = "_folder"
_SINGLE_FOLDER_LABEL = "current"


def fingerprint(path: str) -> str:
    """Return a short hash of a path that is safe to use in catalog identifiers."""
    return hashlib.sha256(path.encode()).hexdigest()[:16]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(day: str, folder_label: str) -> str:
    return f"PARTITION ({DAY_COLUMN} = {_quote_sql_string(day)}, {_FOLDER_COLUMN} = {_quote_sql_string(folder_label)})"


class Catalog:
    """A Spark database whose tables have one partition per committed folder."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self._location = location

    def name(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return f"`{self.database}`.`{table.name}`"

    def has(self, table: Table) -> bool:
        """Return whether the table is registered."""
        return self.spark.catalog.tableExists(self.name(table))

    def exists(self) -> bool:
        """Return whether the database exists."""
        return self.spark.catalog.databaseExists(f"`{self.database}`")

    def create_database(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self._location)}"
        )

    def register(self, table: Table, folders: list[Folder]) -> None:
        """Create the external table if it does not exist, then sync its partitions."""
        location = f"{self._location}/{table.name}"
        HadoopFileSystem(self.spark, location).make_folder(location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({table.ddl}) USING parquet"
            f" PARTITIONED BY ({DAY_COLUMN} string, {_FOLDER_COLUMN} string)"
            f" COMMENT {_quote_sql_string(table.description)}"
            f" LOCATION {_quote_sql_string(location)}"
        )
        self.point_at(table, folders)

    def point_at(self, table: Table, folders: list[Folder]) -> None:
        """Sync the table's partitions to match ``folders``. Only metadata is changed.

        A table that is always fully overwritten has a single partition, whose location is updated
        atomically.
        """
        table_name = self.name(table)
        is_single_folder = not table.by_day and len(folders) == 1
        target_locations = {
            (
                folder.day,
                _SINGLE_FOLDER_LABEL if is_single_folder else fingerprint(folder.path),
            ): _quote_sql_string(folder.path)
            for folder in folders
        }
        existing_keys = {
            tuple(part.partition("=")[2] for part in row.partition.split("/"))
            for row in self.spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        if stale_specs := [
            _partition_spec(*key) for key in existing_keys - target_locations.keys()
        ]:
            self.spark.sql(
                f"ALTER TABLE {table_name} DROP IF EXISTS {', '.join(stale_specs)}"
            )
        if new_specs := [
            f"{_partition_spec(*key)} LOCATION {target_locations[key]}"
            for key in target_locations.keys() - existing_keys
        ]:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(new_specs)}"
            )
        single_folder_key = (ANY_DAY, _SINGLE_FOLDER_LABEL)
        if single_folder_key in existing_keys and single_folder_key in target_locations:
            self.spark.sql(
                f"ALTER TABLE {table_name} {_partition_spec(*single_folder_key)} SET LOCATION {target_locations[single_folder_key]}"
            )

    def read(self, table: Table, period: TimeRange = TimeRange()) -> DataFrame:
        """Read the table as of query execution time, pruning date partitions before the period."""
        df = self.spark.table(self.name(table))
        if period.start is not None:
            day = col(DAY_COLUMN)
            df = df.filter((day == ANY_DAY) | (day >= period.start.date().isoformat()))
        return df.select(*table.columns)

    def analyze(self, table: Table) -> None:
        """Refresh the size and row count statistics used by the optimizer."""
        self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS")
