"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendwork.llm.documents import broadcast_if_small
from mendwork.llm.warc_records import (
    format_record,
    resolve_filesystem,
    payload_digest,
    target_uri,
)
from mendwork.operators.columns import project
from mendwork.sources.files import Folder

FILE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and return the count.

    The payload is the UTF-8 encoded HTML, or empty if null. Among rows sharing a payload of at
    least `min_revisit_bytes`, the one with the highest ID (nulls lowest, ties broken by URL) is the
    `response` and the rest are `revisit` records referencing it. Exact duplicate rows are each
    written, as identical records. The ID is stored in `Page-ID`; extra columns are ignored.

    Files get their final names only once complete, and a retried task rewrites the same files.
    A `_SUCCESS` marker indicates that the directory is complete.
    """
    destination = Folder(pages.sparkSession, output_dir)
    if destination.names():
        raise FileExistsError(f"{output_dir} is not empty")
    destination.create()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, payload.as_py(), date, compress)
            for batch in batches
            for page, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            )
        )
        yield pa.record_batch(
            {"records": [_write_files(records, output_dir, suffix, file_bytes)]}
        )

    # Sort so that file boundaries are deterministic across task retries.
    sorted_pages = _with_originals(pages, min_revisit_bytes, date).sortWithinPartitions(
        "record_id"
    )
    count = (
        sorted_pages.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    destination.add_marker("_SUCCESS")
    return count or 0


def _with_originals(pages: DataFrame, min_revisit_bytes: int, date: str) -> DataFrame:
    """Add a `record_id` to each page and, for revisits, the original record's ID and URL."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    content_hash = F.unhex(F.sha2(payload, 256))
    hashed_df = project(
        pages, page=F.struct("page_id", "url"), payload=payload, content=content_hash
    )
    originals = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .select("content", "page")
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    def build_record_id(page_col: str) -> Column:
        return F.md5(
            F.to_json(F.struct(F.col(page_col).alias("page"), "content", F.lit(date)))
        )

    is_revisit = F.col("page") != F.col("original")
    return project(
        hashed_df.join(
            broadcast_if_small(originals, "original.url"), "content", "left"
        ),
        page_id="page.page_id",
        url="page.url",
        record_id=build_record_id("page"),
        original_id=F.when(is_revisit, build_record_id("original")),
        original_url=F.when(is_revisit, F.col("original.url")),
        payload="payload",
    )


def _format_page_record(page: dict, payload: bytes, date: str, compress: bool) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_urn(page["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(payload)
    if page["original_id"] is None:
        return format_record(fields, http_header + payload, compress)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_urn(page["original_id"]),
        "WARC-Refers-To-Target-URI": target_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields, http_header, compress)


def _format_urn(md5: str) -> str:
    return f"<{UUID(md5, version=3).urn}>"


def _write_files(
    records: Iterator[bytes], output_dir: str, suffix: str, file_bytes: int
) -> int:
    filesystem, root = resolve_filesystem(output_dir)
    partition_id = TaskContext.get().partitionId()
    count = 0
    for file_index, first_record in enumerate(records):
        tmp_path = f"{root}/.{uuid4().hex}.open"
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as file:
            size, count = file.write(first_record), count + 1
            while size < file_bytes and (record := next(records, None)):
                size, count = size + file.write(record), count + 1
        filesystem.move(
            tmp_path, f"{root}/pages-{partition_id:06d}-{file_index:04d}{suffix}"
        )
    return count
