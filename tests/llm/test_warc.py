"""Tests for WARC archives: lossless round trips, on-disk format and corrupt input. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from tests.compare import records, collect_tuples
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tickstrata.llm import plans
from tickstrata.llm.warc import (
    chunk_pages,
    read_archives,
    build_record_index,
    write_archives,
)
from tickstrata.llm.warc_format import (
    WarcError,
    read_payload_chunks,
    build_record_header,
    read_record_headers,
)

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_PAYLOAD = random_text(random.Random(1), 30_000) + "é" * 5000
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_payloads(stream) -> list[bytes]:
    return [
        b"".join(chunk[1] for chunk in read_payload_chunks(stream, size, 4))
        for _, size in read_record_headers(stream)
    ]


def test_each_chunk_has_cumulative_payload_digest(spark):
    chunks = chunk_pages(
        documents(spark, [(1, "u", "abcdé"), (2, "u", None)], PAGES_SCHEMA),
        chunk_bytes=5,
    )
    assert collect_tuples(
        chunks, "chunk_no", "data", "payload_bytes", "payload_digest", "is_last"
    ) == [
        (0, b"abcd\xc3", 5, digest(b"abcd\xc3"), False),
        (1, b"\xa9", 6, digest("abcdé".encode()), True),
        (0, b"", 0, digest(b""), True),
    ]


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    rows = [
        (1, "http://a/x y\r\nWARC-Type: no", FAKE_WARC_HEADER),
        (3, None, LONG_PAYLOAD),
        (-2, "http://a/é", LONG_PAYLOAD),
    ]
    rows += [
        (4, "", None),
        (5, "http://b", ""),
        (5, "http://b", ""),
        (None, "http://c", FAKE_WARC_HEADER),
    ]
    rows += [(n, f"http://hot/{n}", "one page many times") for n in range(10, 310)]
    pages = with_conflicting_columns(
        documents(spark, rows, PAGES_SCHEMA), "data", "record_id", "head"
    )
    archives = write_archives(
        chunk_pages(pages, 1000).repartition(5),
        str(tmp_path / "a b"),
        min_revisit_bytes=1,
    )
    chunks = read_archives(archives, 777)

    payloads = defaultdict(bytes)
    for page_id, data in collect_tuples(
        chunks.filter("record_type = 'response'").orderBy("chunk_no"), "page_id", "data"
    ):
        assert len(data) <= 777
        payloads[page_id] += data
    assert payloads == {
        1: FAKE_WARC_HEADER.encode(),
        -2: LONG_PAYLOAD.encode(),
        4: b"",
        5: b"",
        10: b"one page many times",
    }

    index = {
        record["page_id"]: record for record in records(build_record_index(chunks))
    }
    assert (
        sum(count for (count,) in collect_tuples(archives, "records"))
        == len(index)
        == len(rows) - 1
    )
    for page_id, _, html in rows:
        payload, record = (html or "").encode(), index[page_id]
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len(payload),
            digest(payload),
        )
        assert record["is_intact"]
    assert [index[page_id]["refers_to"] for page_id in (3, None, 309, 5, -2)] == [
        -2,
        1,
        10,
        None,
        None,
    ]
    assert [index[n]["url"] for n in (1, 3, -2)] == [
        "http://a/x%20y%0D%0AWARC-Type:%20no",
        None,
        "http://a/é",
    ]


def test_record_is_a_single_gzip_member_in_standard_warc_format(spark, tmp_path):
    chunks = chunk_pages(documents(spark, [(7, "http://a/", "<p>")], PAGES_SCHEMA))
    write_archives(chunks, str(tmp_path), captured_at=datetime(2024, 5, 6, tzinfo=UTC))
    (archive_path,) = tmp_path.iterdir()
    decompressor = zlib.decompressobj(31)
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\n<p>"
    assert decompressor.decompress(archive_path.read_bytes()).decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{chunks.first().record_id}>\r\n"
        f"WARC-Date: 2024-05-06T00:00:00Z\r\nWARC-Target-URI: http://a/\r\n"
        f"WARC-Payload-Digest: sha1:{digest(b'<p>')}\r\nWARC-Page-ID: 7\r\n"
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n"
    )
    assert decompressor.eof and not decompressor.unused_data


def test_reading_large_record_uses_bounded_memory(tmp_path):
    size = 64 << 20
    (tmp_path / "huge").write_bytes(
        gzip.compress(build_record_header({}, {}, size) + bytes(size) + b"\r\n\r\n", 1)
    )
    tracemalloc.start()
    with gzip.open(tmp_path / "huge") as stream:
        sizes = [
            chunk[2]
            for _, length in read_record_headers(stream)
            for chunk in read_payload_chunks(stream, length, 1 << 16)
        ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == size and peak < 2 << 20


def test_reads_other_record_types_and_raises_on_corrupt_input():
    valid_record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    assert read_payloads(io.BytesIO(valid_record * 2)) == [b"a\r\n\r\nb"] * 2
    for corrupt_record in (
        valid_record[:-1],
        valid_record[:-6],
        b"junk" + valid_record,
        valid_record.replace(b": 6", b": -6"),
        valid_record.replace(b"6", b"5"),
    ):
        with pytest.raises(WarcError):
            read_payloads(io.BytesIO(corrupt_record))


def test_missing_chunk_raises_and_empty_input_writes_no_files(spark, tmp_path):
    pages = documents(spark, [(1, "u", "abcdef")], PAGES_SCHEMA)
    with pytest.raises(Exception, match="chunk 1 of"):
        write_archives(chunk_pages(pages, 2).filter("chunk_no != 1"), str(tmp_path))
    assert build_record_index(
        read_archives(write_archives(chunk_pages(pages.limit(0)), str(tmp_path)))
    ).isEmpty()
    assert not list(tmp_path.glob("*.warc.gz"))


def test_job_reports_every_page(spark, recorded_dir):
    pages = sorted(
        collect_tuples(
            plans.read_corpus_table(spark, recorded_dir, "pages"), "page_id", "html"
        )
    )
    canonical_ids, expected = {}, []
    for page_id, html in pages:
        payload = (html or "").encode()
        canonical_id = canonical_ids.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), digest(payload), *type_and_reference, True)
        )
    assert sorted(collect_tuples(plans.archived_pages(spark, recorded_dir))) == expected
