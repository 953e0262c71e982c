"""Helpers for building small test tables and comparing results. All generated data is synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.joins import BROADCAST_BYTES_SETTING
from quotelake.operators.ordered import MIN_SLICE_ROWS_SETTING
from quotelake.queries.plain_sql import statement
from quotelake.sources import layout, schemas
from quotelake.sources.schemas import Table
from quotelake.sources.store import Store

INPUT_TABLES = (
    schemas.FEED_RESPONSES,
    schemas.FEED_LOOKUPS,
    schemas.TICKS,
    schemas.ASSETS,
    schemas.PRICE_HISTORY,
    schemas.WATCH_HISTORY,
    *schemas.ANALYSIS_TABLES,
)

# Force small inputs through the code paths for very large groups and lookups too big to broadcast.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "2",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _to_arrow_array(values: list, dtype: str) -> pa.Array:
    if dtype.startswith("decimal"):
        arrow_type = pa.decimal128(*map(int, dtype[len("decimal(") : -1].split(",")))
        return pa.array(
            [None if v is None else Decimal(str(v)) for v in values], arrow_type
        )
    parse = {"timestamp_ntz": datetime.fromisoformat, "date": date.fromisoformat}.get(
        dtype, str
    )
    return pa.array(
        [parse(v) if isinstance(v, str) else v for v in values], _ARROW_TYPES[dtype]
    )


def arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table in ``table``'s schema, parsing strings. Missing columns are null."""
    assert all(row.keys() <= table.columns.keys() for row in rows)
    columns = table.columns.items()
    return pa.table(
        {
            name: _to_arrow_array([r.get(name) for r in rows], dtype)
            for name, dtype in columns
        }
    )


def create_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in table.columns.items())
    return spark.createDataFrame(arrow_table(table, rows), schema)


def write_landing_file(folder: Path, table: Table, rows: list[dict]) -> str:
    """Write the rows to a new Parquet file in a landing folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )
    return str(folder)


def write_data_dir(folder: Path, tables: dict[Table, list[dict]]) -> str:
    """Write every input table to a data folder; tables missing from ``tables`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), folder / f"{table.name}.parquet"
        )
    return str(folder)


def populate_store(store: Store, tables: dict[Table, list[dict]]) -> None:
    """Overwrite the given tables in the store in a single transaction."""
    with store.transaction() as txn:
        for table, rows in tables.items():
            txn.overwrite(table, create_df(store.spark, table, rows))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_write_of(table: Table):
    """Raise ``SimulatedCrash`` immediately after a job writes the given table's files."""

    def write_then_crash(df, target_table: Table, *args):
        folders = layout.write_folders(df, target_table, *args)
        if target_table is table:
            raise SimulatedCrash(table.name)
        return folders

    with mock.patch("quotelake.sources.store.write_folders", write_then_crash):
        yield


def asset(asset_id: str, change=None, at="2025-03-31 12:00", **fields) -> dict:
    defaults = {
        "symbol": asset_id.upper(),
        "name": asset_id,
        "price_usd": 1,
        "market_cap_usd": 100,
    }
    return (
        defaults
        | {"id": asset_id, "change_percent_24hr": change, "created_at": at}
        | fields
    )


def tick(seq: int, asset_id: str, at, change=None, **fields) -> dict:
    row = asset(asset_id, change, **fields)
    del row["created_at"]
    return row | {"seq": seq, "observed_at": at}


def price(row_id: int, asset_id: str | None, at, value, **fields) -> dict:
    return dict(
        id=row_id, cryptocurrency_id=asset_id, timestamp=at, price_usd=value, **fields
    )


def quote(asset_id: str | None = "a", **fields) -> dict:
    return {"id": asset_id, "symbol": "A", "name": "Asset", "priceUsd": "1"} | fields


def response(
    poll_id: int, body: list | str | None, at="2025-03-31 12:00", status=200
) -> dict:
    text = json.dumps({"data": body}) if isinstance(body, list) else body
    return {
        "poll_id": poll_id,
        "observed_at": at,
        "request_limit": 10,
        "http_status": status,
        "body": text,
    }


def lookup(
    lookup_id: int, requested_id: str, body: dict | str | None, status=200
) -> dict:
    return {
        "lookup_id": lookup_id,
        "observed_at": "2025-03-31 12:00",
        "requested_id": requested_id,
        "http_status": status,
        "body": json.dumps({"data": body}) if isinstance(body, dict) else body,
    }


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = collect_sorted_rows(df, key, value)
    assert len(pairs) == len(dict(pairs)), f"{key} repeats"
    return dict(pairs)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert rows match in any order: doubles to nine significant digits, other values exactly."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            matches = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
                if both_floats
                else a == b
            )
            assert matches, f"{tuple(actual_row)} differs from {expected_row}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the named SQL query run in DuckDB."""
    connection = connect(data_dir)
    column_info = connection.sql(f"DESCRIBE {statement(query_name)}").fetchall()
    sql_dtypes = [(column, dtype.lower()) for column, dtype, *_ in column_info]
    assert df.dtypes == [
        (column, _DUCKDB_TYPES.get(dtype, dtype)) for column, dtype in sql_dtypes
    ]
    assert_same_rows(df.collect(), connection.sql(statement(query_name)).fetchall())


def read_files_recursively(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_job_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics for the last attempt of each of its stages."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return its total shuffle write records and bytes."""
    stages = get_job_stages(spark, action)
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
