"""A Spark data source for WARC archives on any file system supported by PyArrow.

The reader packs files into partitions by size. Filters on header columns are pushed down and
evaluated against each record's headers, so non-matching payloads are never decompressed or copied.
Each write task produces its own files, which get their final names only when the job commits.
"""

from __future__ import annotations

import io
import operator
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quotelake.llm import warc_format

# Maps column names to standard WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "path": pa.string(),
        "offset": pa.int64(),
    }
)

_COLUMN_TO_HEADER = {
    column: name.lower() for column, name in HEADER_COLUMNS.items()
} | {"content_length": "content-length"}
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_SUFFIXES = (".warc", ".warc.gz", ".wet.gz", ".wat.gz")
_PARTITION_BYTES = _FILE_BYTES = 128 * 2**20
_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES = 1024


class WarcDataSource(source.DataSource):
    """Data source for the ``warc`` format, with one row per record.

    ``headers`` holds headers that have no dedicated column, keyed by lowercase name. HTTP messages
    are split into ``http_head`` and ``payload``; any other block goes into ``payload`` unchanged.

    Read options: ``payloads`` (false leaves those two columns null and is faster) and
    ``partitionBytes``. Write options: ``fileBytes`` and ``level`` (0 disables compression).
    Writes are append-only.

    Filters are pushed down only if the ``pushdown`` option is enabled. Spark caches one planned
    reader per ``load``, so such a load must always use the same filters; ``read_warc`` ensures this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"],
            self.options.get("payloads", "true").lower() == "true",
            self.options.get("pushdown", "false").lower() == "true",
            int(self.options.get("partitionBytes", _PARTITION_BYTES)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode('append')"
            )
        return WarcWriter(
            self.options["path"],
            int(self.options.get("fileBytes", _FILE_BYTES)),
            int(self.options.get("level", 3)),
        )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    uri = location if ":/" in location else os.path.abspath(location)
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem, path.rstrip("/")


@dataclass
class FileGroup(source.InputPartition):
    """An input partition of whole files, read by a single task."""

    paths: list[str]


class WarcReader(source.DataSourceReader):
    """Reads a single archive, or all non-hidden archives under a directory recursively."""

    def __init__(
        self, location: str, payloads: bool, pushdown: bool, partition_bytes: int
    ):
        self._location = location
        self._partition_bytes = partition_bytes
        self._payloads = payloads
        self._pushdown = pushdown
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._filters = [f for f in filters if self._pushdown and _is_header_filter(f)]
        return [condition for condition in filters if condition not in self._filters]

    def partitions(self) -> list[FileGroup]:
        groups, group_bytes = [FileGroup([])], 0
        for file in sorted(self._files(), key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                groups.append(FileGroup([]))
                group_bytes = 0
            groups[-1].paths.append(file.path)
            group_bytes += file.size
        return groups

    def _files(self) -> list[fs.FileInfo]:
        filesystem, root = _resolve_filesystem(self._location)
        if (root_info := filesystem.get_file_info(root)).is_file:
            return [root_info]
        return [
            file
            for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            if file.is_file
            and file.path.endswith(_SUFFIXES)
            and not any(prefix in file.path[len(root) :] for prefix in ("/.", "/_"))
        ]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    def _rows(self, path: str) -> Iterator[dict]:
        with _resolve_filesystem(self._location)[0].open_input_file(path) as raw:
            file = io.BufferedReader(raw, 2**16)
            try:
                for record in warc_format.read_records(
                    file, self._is_wanted, self._payloads
                ):
                    yield _as_row(record, path)
            except warc_format.CorruptArchiveError as error:
                raise warc_format.CorruptArchiveError(f"{path}: {error}") from error

    def _is_wanted(self, headers: dict[str, str]) -> bool:
        return all(_evaluate_filter(condition, headers) for condition in self._filters)


def _get_header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(_COLUMN_TO_HEADER[column])
    return int(value) if column == "content_length" else value


def _as_row(record: warc_format.Record, path: str) -> dict:
    row = {
        column: _get_header_value(record.headers, column)
        for column in _COLUMN_TO_HEADER
    }
    row["headers"] = [
        item
        for item in record.headers.items()
        if item[0] not in _COLUMN_TO_HEADER.values()
    ]
    row |= {"payload": record.block, "path": path, "offset": record.offset}
    if record.block and (row["content_type"] or "").lower().startswith(
        "application/http"
    ):
        row["http_head"], row["payload"] = warc_format.split_http(record.block)
    return row


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    supported = (
        *_COMPARISONS,
        source.In,
        source.EqualNullSafe,
        source.IsNull,
        source.IsNotNull,
    )
    return (
        isinstance(condition, supported) and condition.attribute[0] in _COLUMN_TO_HEADER
    )


def _evaluate_filter(condition: source.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a filter with SQL three-valued logic; comparing a missing header returns None."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(headers, condition.attribute[0])
    match condition:
        case source.IsNull():
            return value is None
        case source.IsNotNull():
            return value is not None
        case source.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case source.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _COMPARISONS[type(condition)](value, condition.value)


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    """Names of the files staged by one task, which stay hidden until commit."""

    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes rows in the reader's schema as WARC records, omitting missing or null columns."""

    def __init__(self, location: str, file_bytes: int, level: int):
        self._location = location
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, root = _resolve_filesystem(self._location)
        filesystem.create_dir(root)
        records = (self._record(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                f"part-{uuid4().hex}.warc" + (".gz" if self._level else "")
            )
            with filesystem.open_output_stream(
                f"{root}/.{file_names[-1]}", None, 2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(file_names)

    def _record(self, row: dict) -> bytes:
        standard_headers = (
            (name, row.get(column)) for column, name in HEADER_COLUMNS.items()
        )
        headers = [
            field
            for field in (*standard_headers, *(row.get("headers") or ()))
            if field[1] is not None
        ]
        block = row.get("payload") or b""
        if row.get("http_head") is not None:
            block = row["http_head"].encode("latin-1", "replace") + b"\r\n\r\n" + block
        record = warc_format.serialise_record(headers, block)
        return warc_format.gzip_member(record, self._level) if self._level else record

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = _resolve_filesystem(self._location)
        filesystem.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/.{name}", f"{root}/{name}")
