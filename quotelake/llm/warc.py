"""Read and write web pages as WARC archives, deduplicating large payloads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.llm.documents import only
from quotelake.llm.warc_source import WarcDataSource
from quotelake.llm.workers import prepare_workers
from quotelake.operators.joins import join_lookup

MIN_REVISIT_BYTES = 1000
PAGE_ID_HEADER = "page-id"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


@contextmanager
def _registered_data_source(spark: SparkSession) -> Iterator[str]:
    """Register the WARC data source and yield its format name.

    Spark resolves the name in the thread's active session, so ``spark`` is made active until exit.
    """
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        spark.dataSource.register(WarcDataSource)
        yield WarcDataSource.name()
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    **options: int | bool,
) -> DataFrame:
    """Read records from a WARC file or directory. See ``WarcDataSource`` for the options.

    Predicates in ``where`` on header columns are pushed down to the reader. Later filters are
    evaluated by Spark, so the returned DataFrame is safe to reuse.
    A directory with no archives returns no rows, and a corrupt archive raises an error naming it.
    """
    with _registered_data_source(spark) as format_name:
        reader = spark.read.format(format_name).options(**options)
        if where is None:
            return reader.load(path)
        records = reader.load(path, pushdown=True).filter(where)
    return records.select(with_pushdown_barrier(struct("*")).alias("record")).select(
        "record.*"
    )


def write_warc(records: DataFrame, output_dir: str, **options: int) -> None:
    """Append records to a directory of WARC files. Failed task attempts leave no records behind."""
    with _registered_data_source(records.sparkSession) as format_name:
        records.write.format(format_name).options(**options).mode("append").save(
            output_dir
        )


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per ``page_id, url, html`` row, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored as a ``response``, and the others become ``revisit`` records that refer to
    it. Null HTML becomes an empty payload, and long HTML is never truncated. A null id sorts
    lowest, and null ids and URLs are omitted from the headers. Rows that match on all three columns
    produce identical records. Extra columns are ignored, and empty input returns no records.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = (
        only(pages, ("page_id", "url", "html"))
        .select("page_id", col("url").cast("string"), payload.alias("payload"))
        .withColumns({"sha1": sha1("payload"), "check": xxhash64("payload")})
        .withColumn(
            "record_id", _record_id(struct("page_id", "url", "sha1"), captured_at)
        )
    )
    originals = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1", "check")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    is_revisit = coalesce(col("record_id") != col("original.record_id"), lit(False))
    headers = {
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
    }
    return join_lookup(hashed_pages, originals, ["sha1", "check"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), "sha1").alias("payload_digest"),
        when(is_revisit, col("original.record_id")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit([*headers]), array(*headers.values())).alias("headers"),
        concat(lit(_HTTP_HEAD), length("payload").cast("string")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(content: Column, captured_at: datetime) -> Column:
    """Return a deterministic name-based UUID, so record ids are stable across task retries."""
    digest = md5(concat(to_json(content), lit(captured_at.isoformat())))
    uuid_pattern = "(.{8})(.{4}).(...).(...)(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def page_id() -> Column:
    """Extract the page id that ``build_page_records`` stored in a record's headers."""
    return (
        try_element_at("headers", lit(PAGE_ID_HEADER))
        .try_cast("bigint")
        .alias("page_id")
    )


def resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each revisit to the response it ``refers_to``, added as the ``original`` struct.

    Callers should project ``responses`` down to ``record_id`` and the columns they need. Only
    referenced responses are joined, and a response with very many revisits is broadcast.
    """
    originals = responses.select(
        col("record_id").alias("refers_to"),
        struct(*responses.columns).alias("original"),
    )
    referenced_df = originals.join(revisits.select("refers_to").distinct(), "refers_to")
    return join_lookup(
        revisits, referenced_df.dropDuplicates(["refers_to"]), ["refers_to"], "left"
    )
