"""Physical layout of tables in Parquet folders: ``<table>/<write>/_day=<date>/``."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when, year

from quotelake.functions.clock import TimeRange, day_of
from quotelake.sources.files import HadoopFileSystem
from quotelake.sources.schemas import Table

DAY_COLUMN = "_day"
ANY_DAY = "any"

_COMPRESSION = "zstd"


class Folder(NamedTuple):
    """Parquet files from a single write to one partition, either an ISO date or ``ANY_DAY``.

    ``last_id`` is the maximum row id in the files, if the table tracks it.
    """

    path: str
    day: str = ANY_DAY
    last_id: int | None = None

    def may_hold(self, period: TimeRange) -> bool:
        """Return whether the folder may contain rows in the period."""
        return self.day == ANY_DAY or period.touches(date.fromisoformat(self.day))

    def lies_in(self, period: TimeRange) -> bool:
        """Return whether all of the folder's rows are guaranteed to be in the period."""
        return self.day != ANY_DAY and period.covers(date.fromisoformat(self.day))

    def relative_to(self, root: str) -> Folder:
        """Return a copy with any ``root`` prefix stripped, so that the store is relocatable."""
        return self._replace(path=self.path.removeprefix(f"{root}/"))

    def resolved(self, root: str) -> Folder:
        """Return the folder with its path resolved against ``root``, unless already qualified."""
        return self if ":/" in self.path else self._replace(path=f"{root}/{self.path}")


def day_label(time_col: str) -> Column:
    """Return each row's partition value; null or out-of-range dates map to ``ANY_DAY``."""
    is_valid_date = year(time_col).between(date.min.year, date.max.year)
    return when(is_valid_date, day_of(time_col).cast("string")).otherwise(ANY_DAY)


def read_folders(spark: SparkSession, table: Table, folders: list[Folder]) -> DataFrame:
    """Read the folders with the table's schema, returning an empty DataFrame if there are none."""
    if not folders:
        return conform_to_schema(spark.range(0).select(), table).limit(0)
    return spark.read.schema(table.ddl).parquet(*(folder.path for folder in folders))


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in declared order, filling missing ones with null."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in table.stored_columns.items()
        )
    )


def write_folders(
    df: DataFrame, table: Table, path: str, prepartitioned: bool = False
) -> list[Folder]:
    """Write a DataFrame to a path that does not exist yet and return the resulting folders.

    Rebalancing by date gives evenly sized files: small partitions are coalesced and skewed ones are
    split. Set ``prepartitioned`` to skip that shuffle when ``df`` is already partitioned by date.
    """
    if missing_columns := table.columns.keys() - set(df.columns):
        raise ValueError(
            f"rows for {table.name} lack the columns {sorted(missing_columns)}"
        )
    spark = df.sparkSession
    df = conform_to_schema(df, table)
    if not table.by_day:
        df.write.parquet(path, compression=_COMPRESSION)
        return [Folder(path)]
    output_df = df.withColumn(DAY_COLUMN, day_label(table.time))
    if not prepartitioned:
        output_df = output_df.hint("rebalance", DAY_COLUMN)
    output_df.write.partitionBy(DAY_COLUMN).parquet(path, compression=_COMPRESSION)
    paths_by_day = {
        folder.rpartition("=")[2]: folder
        for folder in HadoopFileSystem(spark, path).subfolders(path)
    }
    max_id_by_day = {}
    if paths_by_day and table.notes_last_id:
        ids_df = spark.read.schema(f"id bigint, {DAY_COLUMN} string").parquet(path)
        max_id_by_day = dict(ids_df.groupBy(DAY_COLUMN).max("id").collect())
    return [
        Folder(folder, day, max_id_by_day.get(day))
        for day, folder in paths_by_day.items()
    ]
