"""Tests for WARC round trips and reading third-party archive layouts. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.llm import warc
from quotelake.llm.plain_sql import ARCHIVED_PAGES
from quotelake.llm.queries import archived_pages
from quotelake.llm.warc_format import (
    CorruptArchiveError,
    gzip_member,
    read_records,
    serialise_record,
    split_http,
)
from quotelake.llm.warc_source import WarcReader
from tests.llm.corpus import sort_rows, generate_text, with_clashing_columns

CAPTURED_AT = datetime(2025, 3, 31, 18)
PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [b"", generate_text(20_000, 1).encode(), b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x00"]
RECORDS = [
    serialise_record([("WARC-Type", f"t{i}")], block) for i, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members with lengths": b"".join(gzip_member(record, 6) for record in RECORDS),
    "members without": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_blocks(content: bytes, skip_type: str = "") -> list[bytes]:
    file = io.BufferedReader(io.BytesIO(content))
    return [
        r.block
        for r in read_records(file, lambda headers: headers["warc-type"] != skip_type)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_records_are_read_or_skipped_in_every_layout(layout):
    content = LAYOUTS[layout]
    assert read_blocks(content) == BLOCKS
    for i in range(3):
        assert read_blocks(content, f"t{i}") == BLOCKS[:i] + BLOCKS[i + 1 :]
    for skip_type in ("", "t1"):
        with pytest.raises(CorruptArchiveError):
            read_blocks(content[: len(content) // 2], skip_type)


def test_members_are_compatible_with_standard_gzip():
    assert gzip.decompress(LAYOUTS["members with lengths"]) == LAYOUTS["plain"]


def test_split_http_decodes_chunked_bodies():
    headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert (
        split_http(headers + b"3\r\na\r\n\r\n2;x=y\r\nbc\r\n0\r\n\r\n")[1] == b"a\r\nbc"
    )
    assert split_http(headers + b"<p>already joined")[1] == b"<p>already joined"


def test_files_are_packed_into_partitions_by_size(tmp_path):
    sizes = {"a.warc": 90, "b.warc.gz": 50, "c.warc": 40, ".d.warc": 1, "e.txt": 1}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), True, False, 100).partitions()
    names = [
        [path.rpartition("/")[2] for path in partition.paths]
        for partition in partitions
    ]
    assert names == [["a.warc"], ["b.warc.gz", "c.warc"]]


def test_filter_pushdown_does_not_decompress_excluded_payloads(spark, tmp_path):
    # Deliberately corrupt the end of the large record so that decompressing it raises an error.
    members = [gzip_member(record, 6) for record in RECORDS]
    members[1] = members[1][:-5000] + bytes(5000)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    filtered_df = warc.read_warc(
        spark, str(tmp_path), "record_type <> 't1' AND target_uri IS NULL"
    )
    assert filtered_df.filter("record_type = 't0'").count() == 1
    assert [row.payload for row in filtered_df.collect()] == [BLOCKS[0], BLOCKS[2]]
    with pytest.raises(Exception, match="a.warc.gz"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip_and_pushdown_matches_spark_filters(spark, tmp_path):
    large_html = "é" * 500
    rows = [
        (1, "http://a.example/\r\nX: y", large_html),
        (None, "b", large_html),
        *[(2, None, large_html)] * 2,
    ]
    rows.append((3, "c", None))
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(2)
    )
    warc.write_warc(
        warc.build_page_records(pages_df, CAPTURED_AT),
        str(tmp_path),
        fileBytes=1,
        level=0,
    )
    assert len(list(tmp_path.glob("part-*.warc"))) == 5
    records_df = warc.read_warc(spark, str(tmp_path)).cache()
    actual = records_df.select(
        warc.page_id(), "record_type", "target_uri", "payload"
    ).collect()
    assert sort_rows(actual) == [
        (1, "revisit", "http://a.example/%0D%0AX: y", b""),
        *[(2, "response", None, large_html.encode())] * 2,
        (3, "response", "c", b""),
        (None, "revisit", "b", b""),
    ]
    for condition in (
        "target_uri NOT IN ('b', 'x') AND content_length < 500",
        "NOT target_uri <=> 'c' AND record_type LIKE 'res%' AND offset = 0",
    ):
        pushdown_rows = warc.read_warc(
            spark, str(tmp_path), condition, payloads=False
        ).collect()
        expected = records_df.filter(condition).collect()
        assert sorted(row.path for row in pushdown_rows) == sorted(
            row.path for row in expected
        )
        assert [row.payload for row in pushdown_rows] == [None, None]


@pytest.mark.parametrize("count", [0, 60])
def test_archived_pages_matches_reference_sql(spark, tmp_path, count):
    bodies = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        "y" * 1001,
        "\r\n\r\nWARC/1.1\r\n\x00" * 99,
    ]
    html = [generate_text(400_000, 1), *bodies * 10][:count]
    columns = {"page_id": range(count), "url": ["u"] * count, "html": html}
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pq.write_table(pa.table(columns, schema), tmp_path / "pages.parquet")
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet'")
    with ThreadPoolExecutor() as thread_pool:
        result = thread_pool.submit(archived_pages, spark.newSession(), str(tmp_path))
    result = result.result().collect()
    assert sort_rows(result) == sort_rows(connection.sql(ARCHIVED_PAGES).fetchall())
    for row in result:
        assert (
            row.payload_digest
            == hashlib.sha1((html[row.page_id] or "").encode()).hexdigest()
        )
