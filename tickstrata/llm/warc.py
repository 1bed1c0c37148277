"""Read and write WARC archives as a table of record chunks.

Each record has one row per payload chunk, keyed by ``record_id`` and ``chunk_no``. Rows carry the cumulative payload
size and SHA-1, so the ``is_last`` row describes the whole record. Reads and writes stream one chunk at a time, so a
record never has to fit in memory or in a single shuffled row.

Tasks open archives through ``pyarrow.fs``, so the files must be on a shared filesystem, HDFS or an object store.
"""

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnull,
    lit,
    md5,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickstrata.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    RECORD_END,
    WarcError,
    read_payload_chunks,
    build_record_header,
    read_record_headers,
)
from tickstrata.llm.workers import Batches, map_batches
from tickstrata.llm.workspace import workspace
from tickstrata.operators.keyed import null_safe_join
from tickstrata.sources.files import Folder
from tickstrata.sources.scratch import materialize

CHUNK_BYTES = 1 << 16

_PAGE_FIELDS = {"record_id": pa.string(), "page_id": pa.int64(), "url": pa.string()}
_STORED_FIELDS = {
    "record_type": pa.string(),
    "refers_to_record": pa.string(),
    "declared_digest": pa.string(),
}
_CHUNK_FIELDS = {
    "chunk_no": pa.int64(),
    "data": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "is_last": pa.bool_(),
}
_PAGE_CHUNKS = pa.schema(_PAGE_FIELDS | _CHUNK_FIELDS)
_STORED_CHUNKS = pa.schema(_PAGE_FIELDS | _STORED_FIELDS | _CHUNK_FIELDS)
_BATCH_BYTES = 1 << 25
_GZIP_LEVEL, _GZIP_FORMAT = 3, 16 + zlib.MAX_WBITS
_URL_ESCAPES = {code: f"%{code:02X}" for code in range(0x21)}


def chunk_pages(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split pages into chunks: ``record_id, page_id, url, chunk_no, data, payload_bytes, payload_digest, is_last``.

    The payload is UTF-8 encoded ``html``; a null or empty value produces one empty chunk. The digest is uppercase
    base32 without an algorithm prefix. The record id is derived from page_id, url and html, all nullable, so rows
    that match on all three are the same record. Other columns are ignored.
    """
    page_hash = md5(to_json(struct("page_id", "url", xxhash64("html"))))
    record_id = regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        record_id.alias("record_id"),
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
    )
    return map_batches(
        records, partial(_chunk_batches, chunk_bytes), from_arrow_schema(_PAGE_CHUNKS)
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files, one gzip member per record, and return ``path, records, bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the smallest page_id
    (nulls last) is written as a response and the rest as revisit records without a payload. Duplicate chunks are
    written once, and missing chunks fail the job. Spaces and control characters in URLs are percent-encoded. Empty
    input produces no files.

    Each file is renamed to its final path only once complete, and a retried task rewrites the same file.
    """
    spark = chunks.sparkSession
    target = Folder(spark, output_dir)
    target.make()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with workspace(spark) as scratch:
        records = scratch.store(
            chunks.where("is_last")
            .select(*_PAGE_FIELDS, "payload_bytes", "payload_digest")
            .distinct()
        )
        headers = _with_originals(records, min_revisit_bytes).select(
            "record_id", struct("*").alias("head")
        )
        record_rows = headers.unionByName(
            chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
        )
        sorted_rows = record_rows.repartition("record_id").sortWithinPartitions(
            "record_id", asc_nulls_first("chunk_no")
        )
        write_partition = partial(
            _write_archive, f"{target.uri}/{uuid.uuid4().hex}", date
        )
        return materialize(
            map_batches(
                sorted_rows, write_partition, "path string, records long, bytes long"
            )
        )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped files listed in ``path`` into a chunk table with computed sizes and digests.

    The result also includes ``record_type``, ``refers_to_record`` and ``declared_digest``; missing fields are
    null. The payload of an HTTP record is its body. A malformed or truncated file fails the job with a WarcError.
    """
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = archives.select("path").dropna().repartition(num_partitions)
    return map_batches(
        paths, partial(_read_archives, chunk_bytes), from_arrow_schema(_STORED_CHUNKS)
    )


def build_record_index(stored_chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving each revisit's payload size and digest from the referenced response.

    ``refers_to`` is the page_id of that response. ``is_intact`` indicates whether the payload matches the declared
    digest, and is null if no digest is declared or the response is missing.
    """
    records = materialize(
        stored_chunks.where("is_last").drop("chunk_no", "data", "is_last")
    )
    original = struct("page_id", "payload_bytes", "payload_digest").alias("original")
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("refers_to_record"), original
    )
    size, digest = (
        when(col("record_type") == "revisit", col("original")[name]).otherwise(
            col(name)
        )
        for name in ("payload_bytes", "payload_digest")
    )
    return records.join(responses, "refers_to_record", "left").select(
        *_PAGE_FIELDS,
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        (digest == col("declared_digest")).alias("is_intact"),
    )


def _with_originals(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the record that a revisit refers to. It is null for responses."""
    payload_keys = ["payload_digest", "payload_bytes"]
    first_record = F.min(
        struct(isnull("page_id").alias("is_unnumbered"), "page_id", "record_id", "url")
    )
    originals = (
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*payload_keys)
        .agg(first_record.alias("first"))
    )
    original = when(col("first.record_id") != col("record_id"), col("first"))
    return null_safe_join(records, originals, payload_keys, "left").select(
        *records.columns, original.alias("original")
    )


def _chunk_batches(chunk_bytes: int, batches: Batches) -> Batches:
    rows = (
        (*page, *chunk)
        for *page, payload in _iter_rows(batches)
        for chunk in read_payload_chunks(io.BytesIO(payload), len(payload), chunk_bytes)
    )
    return _rows_to_batches(rows, _PAGE_CHUNKS, chunk_bytes)


def _write_archive(stem: str, date: str, batches: Batches) -> Batches:
    rows = _iter_rows(batches)
    if (first_row := next(rows, None)) is None:
        return
    uri = f"{stem}-{TaskContext.get().partitionId():05d}.warc.gz"
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for _, record_rows in groupby(chain([first_row], rows), itemgetter(0)):
            _write_record(archive, date, record_rows)
            record_count += 1
        size = archive.tell()
    fs.move(temp_path, path)
    yield pa.record_batch({"path": [uri], "records": [record_count], "bytes": [size]})


def _write_record(archive: BinaryIO, date: str, record_rows: Iterator[tuple]) -> None:
    """Write a record as one gzip member. Expects the header row first, followed by the chunks in order."""
    record_id, header, _, _ = next(record_rows)
    if header is None:
        raise WarcError(f"the last chunk of {record_id} is missing")
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
    expected_chunk_no = 0
    remaining_bytes = 0 if header["original"] else header["payload_bytes"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": header["payload_bytes"],
    }
    archive.write(
        compressor.compress(
            build_record_header(_fields(header, date), http_fields, remaining_bytes)
        )
    )
    for _, _, chunk_no, data in record_rows:
        if remaining_bytes and chunk_no == expected_chunk_no:
            archive.write(compressor.compress(data))
            expected_chunk_no = expected_chunk_no + 1
            remaining_bytes = remaining_bytes - len(data)
    if remaining_bytes:
        raise WarcError(f"chunk {expected_chunk_no} of {record_id} is missing")
    archive.write(compressor.compress(RECORD_END) + compressor.flush())


def _fields(header: dict, date: str) -> dict[str, object]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{header['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": header["url"] and header["url"].translate(_URL_ESCAPES),
        "WARC-Payload-Digest": f"sha1:{header['payload_digest']}",
        "WARC-Page-ID": header["page_id"],
    }
    if original := header["original"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": original["url"]
            and original["url"].translate(_URL_ESCAPES),
            "WARC-Refers-To-Date": date,
        }
    return fields


def _read_archives(chunk_bytes: int, batches: Batches) -> Batches:
    rows = (
        row for (uri,) in _iter_rows(batches) for row in _read_archive(uri, chunk_bytes)
    )
    return _rows_to_batches(rows, _STORED_CHUNKS, chunk_bytes)


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression="detect"), 1 << 20
    ) as stream:
        for fields, size in read_record_headers(stream):
            record = (
                fields.get("warc-record-id", "").strip("<>") or None,
                (
                    int(page_id)
                    if (page_id := fields.get("warc-page-id", ""))
                    .removeprefix("-")
                    .isdecimal()
                    else None
                ),
                fields.get("warc-target-uri"),
                fields.get("warc-type"),
                fields.get("warc-refers-to", "").strip("<>") or None,
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            )
            yield from (
                record + chunk
                for chunk in read_payload_chunks(stream, size, chunk_bytes)
            )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, chunk_bytes: int
) -> Batches:
    rows_per_batch = min(max(_BATCH_BYTES // chunk_bytes, 1), 10_000)
    for _, indexed_rows in groupby(
        enumerate(rows), lambda entry: entry[0] // rows_per_batch
    ):
        yield pa.record_batch(
            list(zip(*(row for _, row in indexed_rows), strict=True)), schema=schema
        )
