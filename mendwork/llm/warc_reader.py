"""Read WARC archives in parallel byte ranges, without an index and without trusting magic bytes.

A payload can contain anything, including whole archives, so a magic-byte match may be a false
positive. A record is valid only if following record lengths from the start of the file reaches it.

1. Tasks scan ranges and emit the offset of each candidate record and its successor. Pointer
   jumping then gives the candidate's *exit*, the offset at which its chain leaves the range.
2. Pointer jumping over the exits, from offset 0, finds where the valid chain enters each range.
3. Tasks read their ranges from those entry offsets, which skips all false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mendwork.llm.warc_records import ArchiveRange, resolve_filesystem, payload_digest
from mendwork.operators.columns import project
from mendwork.operators.joins import lookup_join
from mendwork.sources.scratch import materialize, materialize_with_metrics

RANGE_BYTES = 4 << 20

_RANGES_PER_TASK = 16
_BATCH_BYTES = 8 << 20

_RECORD_COLUMNS = (
    "file string, offset long, record_type string, record_id string, refers_to string, "
    "url string, date string, page_id string, payload_bytes long, payload_digest string"
)
_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
}


def read_warc(
    spark: SparkSession,
    path: str,
    with_payload: bool = True,
    strict: bool = True,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` into one row per record.

    Returns `file`, `offset`, `record_type`, `record_id`, `refers_to`, `url`, `date`, `page_id`, the
    size and digest of the stored payload and, optionally, the `payload`. Missing fields are null,
    and the result is empty if no files match. A corrupt or truncated record fails the job if
    `strict` is set; otherwise the rest of that file is skipped.
    """
    files, metrics = materialize_with_metrics(
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.{warc,warc.gz}")
        .select(
            F.col("path").alias("file"),
            F.ceil(F.col("length") / range_bytes).alias("ranges"),
        )
        .where(F.col("ranges") > 0),
        total=F.sum("ranges"),
        most=F.max("ranges"),
    )
    num_ranges = metrics["total"] or 1
    num_tasks = min(
        num_ranges,
        max(spark.sparkContext.defaultParallelism, num_ranges // _RANGES_PER_TASK),
    )
    starts = F.sequence(
        F.lit(0), (F.col("ranges") - 1) * range_bytes, F.lit(range_bytes)
    )
    ranges = files.select("file", F.explode(starts).alias("offset")).repartition(
        num_tasks
    )
    links = materialize(_scan_candidate_links(ranges, range_bytes))
    entries = _find_chain_entries(files, links, metrics["most"] or 1).repartition(
        num_tasks
    )
    records = _read_records(entries, range_bytes, with_payload, strict)
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit record's payload columns from the record it references.

    `original_page_id` is the referenced record's page ID. Unmatched revisits get nulls.
    """
    records = materialize(records)
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(F.struct("page_id", *payload_cols)).alias("original"))
    )
    revisits = lookup_join(
        records.where(is_revisit).drop(*payload_cols), originals, ["refers_to"]
    )
    resolved = revisits.withColumns(
        {"original_page_id": F.col("original.page_id")}
        | {name: F.col("original")[name] for name in payload_cols}
    )
    non_revisits = records.where(~is_revisit.eqNullSafe(True))
    return non_revisits.unionByName(resolved.drop("original"), allowMissingColumns=True)


def _open_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[tuple[str, ArchiveRange]]:
    """Yield each row's `file` with an ArchiveRange from its `offset` to the end of that range."""
    for batch in batches:
        for row in batch.to_pylist():
            uri, offset = row["file"], row["offset"]
            filesystem, path = resolve_filesystem(uri)
            with filesystem.open_input_file(path) as file:
                end = min(offset - offset % range_bytes + range_bytes, file.size())
                if offset < end:
                    yield uri, ArchiveRange(file, offset, end, uri.endswith(".gz"))


def _scan_candidate_links(ranges: DataFrame, range_bytes: int) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, reader in _open_ranges(batches, range_bytes):
            links = [
                (pos, next_pos)
                for pos in reader.magic_offsets()
                if (next_pos := reader.successor(pos))
            ]
            if links:
                offsets, successors = np.array(links).T
                exits = _find_chain_ends(offsets, successors)
                columns = {
                    "file": [uri] * len(links),
                    "offset": offsets,
                    "successor": successors,
                }
                yield pa.record_batch(
                    columns | {"exit": pa.array(exits, mask=exits < reader.end)}
                )

    return ranges.mapInArrow(
        scan_partition, "file string, offset long, successor long, exit long"
    )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first non-candidate offset on each candidate's chain. `offsets` must be sorted."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        last_idx = last_idx[last_idx]
    return successors[last_idx]


def _find_chain_entries(
    files: DataFrame, links: DataFrame, max_ranges: int
) -> DataFrame:
    """Return the `file` and `offset` where the chain from each file's start enters each range."""
    join_keys = ["file", "offset"]
    exit_cols = ["file", F.col("exit").alias("offset")]
    entries = files.select("file", F.lit(0).cast("long").alias("offset"))
    exits = links.where(F.col("exit").isNotNull()).select(*join_keys, "exit")
    jumps = exits.join(
        exits.select(*exit_cols).distinct().union(entries), join_keys, "left_semi"
    )
    for iteration in range(max_ranges.bit_length()):
        if iteration:
            next_jumps = project(jumps, file="file", exit="offset", further="exit")
            two_hops = jumps.join(next_jumps, ["file", "exit"])
            jumps = materialize(
                project(two_hops, file="file", offset="offset", exit="further")
            )
        entries = materialize(
            entries.union(entries.join(jumps, join_keys).select(*exit_cols))
        )
    return entries


def _read_records(
    entries: DataFrame, range_bytes: int, with_payload: bool, strict: bool
) -> DataFrame:
    schema = StructType.fromDDL(
        _RECORD_COLUMNS + (", payload binary" if with_payload else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, reader in _open_ranges(batches, range_bytes):
            rows, buffered_bytes = [], 0
            for row in _follow_chain(uri, reader, strict):
                rows.append(row)
                if (
                    buffered_bytes := buffered_bytes + row["payload_bytes"]
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return entries.mapInArrow(read_partition, schema)


def _follow_chain(uri: str, reader: ArchiveRange, strict: bool) -> Iterator[dict]:
    offset = reader.start
    while offset < reader.end and (parsed := reader.record_at(offset)):
        record, next_offset = parsed
        yield {
            column: record.fields.get(field) for column, field in _FIELDS.items()
        } | {
            "file": uri,
            "offset": offset,
            "payload_bytes": len(record.payload),
            "payload_digest": payload_digest(record.payload),
            "payload": record.payload,
        }
        offset = next_offset
    if offset < reader.end and strict:
        raise ValueError(f"{uri} has no whole record at offset {offset}")
