"""Tests for the WARC reader and writer, using synthetic pages and some corrupted files."""

import gzip
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from mendwork.llm.warc_reader import read_warc
from mendwork.llm.warc_writer import write_warc
from tests.support import make_df, collect_sorted


def make_pages_df(spark, rows):
    return make_df(spark, "page_id long, url string, html string", rows)


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n {record_id}\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_read_warc_ignores_records_nested_in_payloads(spark, tmp_path):
    # Level 0 stores bytes uncompressed, so nested gzip members appear verbatim in the outer ones.
    encoders = {
        "a.warc": bytes,
        "b.warc.gz": lambda data: gzip.compress(data, compresslevel=0),
    }
    expected = []
    for name, encode in encoders.items():
        inner = b"".join(
            encode(make_warc_record("false", b"x" * n)) for n in range(0, 900, 70)
        )
        # The last nested record ends with its outer record, so it leads to a real record boundary.
        blocks = [
            b"first",
            inner,
            b"",
            inner[:-4],
            b"WARC/1.0\r\n" * 300,
            *[b"small"] * 20,
        ]
        records = [encode(make_warc_record(n, block)) for n, block in enumerate(blocks)]
        (tmp_path / name).write_bytes(b"".join(records))
        offsets = accumulate(map(len, records), initial=0)
        expected += [
            (str(n), pos, block) for n, (block, pos) in enumerate(zip(blocks, offsets))
        ]
    (tmp_path / "empty.warc").touch()
    result_df = read_warc(spark, str(tmp_path), range_bytes=701)
    assert collect_sorted(result_df, "record_id", "offset", "payload") == sorted(
        expected
    )


def test_truncated_record_raises_if_strict_and_stops_reading_otherwise(spark, tmp_path):
    valid = make_warc_record("whole", b"text")
    (tmp_path / "cut.warc").write_bytes(
        valid + make_warc_record("cut", b"x" * 99)[:-50] + valid * 3
    )
    assert collect_sorted(read_warc(spark, str(tmp_path), strict=False), "offset") == [
        (0,)
    ]
    with pytest.raises(
        PythonException, match=f"no whole record at offset {len(valid)}"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_write_warc_produces_valid_gzip_with_standard_headers(spark, tmp_path):
    write_warc(make_pages_df(spark, [(1, "http://example.com/", "")]), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    header, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1"
        and {"WARC-Record-ID", "WARC-Date", "WARC-Type"} <= fields.keys()
    )
    assert fields["WARC-Payload-Digest"] == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert (
        block.startswith(b"HTTP/1.1 200")
        and len(block) == int(fields["Content-Length"]) + 4
    )
