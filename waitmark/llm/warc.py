"""WARC archives (ISO 28500): write pages, read records, and assemble records into captures.

A crawler stores each fetch as several records, possibly in different archives, that reference each other through
`WARC-Concurrent-To`. Joining on those IDs produces one nested row per fetch.

Archives are streamed through PyArrow's file systems (mounted disks, HDFS, S3, GCS and Azure), so a task
holds only a few records in memory regardless of archive size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waitmark.llm.common import SLICE_SIZE, Batches, prepare_workers, slices
from waitmark.operators.skew import broadcast_if_small, skew_join
from waitmark.sources.storage import Location, materialize, new_scratch_path

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, declared_digest string, http_head string, "
    "payload binary, payload_bytes long, payload_digest string, error string"
)

# A capture consists of one primary record and the auxiliary records linked to it.
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
UNKNOWN_URI = "about:blank"

# Records are compressed individually, and on such small inputs higher levels save only a few percent.
GZIP_LEVEL = 1

# The magic bytes that start every gzip member, and the chunk size for streaming decompression.
GZIP_MAGIC = b"\x1f\x8b\x08"
CHUNK_BYTES = 64 * 1024


def archived_pages(
    spark: SparkSession, input_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return a summary of each page's capture."""
    target = target or new_scratch_path(spark, "warc")
    write_warc(spark.read.parquet(f"{input_dir}/pages.parquet"), target)

    # The reader already computed payload sizes and digests, so drop the page payloads before the joins.
    records = read_warc(spark, target).select(
        *(
            "record_id",
            "record_type",
            "target_uri",
            "concurrent_to",
            "refers_to",
            "payload_bytes",
            "payload_digest",
        ),
        when(col("record_type") == "metadata", col("payload")).alias("payload"),
    )
    payload_record = coalesce("original.response", "response")
    return resolve_revisits(assemble_captures(records)).select(
        get_metadata_field("metadata", "page-id").cast("long").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        substring_index(payload_record["payload_digest"], ":", -1).alias(
            "payload_digest"
        ),
        "response.record_type",
        get_metadata_field("original.metadata", "page-id")
        .cast("long")
        .alias("refers_to"),
        "target_uri",
        F.size("requests").alias("n_requests"),
    )


def assemble_captures(records: DataFrame, *, part_records: int = 1_000) -> DataFrame:
    """Group the output of `read_warc` into one nested row per capture, across archives.

    Returns `capture_id`, `part`, `target_uri`, the primary record (response, revisit or resource) as `response`,
    and arrays of its auxiliary `requests` and `metadata` records.

    An auxiliary record belongs to a primary record if either references the other as concurrent, or if it
    references such an auxiliary record. Any other auxiliary record inherits the captures of the nearest assigned
    ones, following any number of links in either direction. If it reaches no primary record, it becomes its own
    capture with a null `response`. Records without an ID are identified by a content hash.

    Duplicate primary records produce duplicate rows, while auxiliary records are deduplicated. A capture with more
    than `part_records` auxiliary records is split into several parts; all others have only part 0. Other record
    types and error rows are dropped. Extra columns are kept in the nested records. Empty input gives empty output.
    """
    record_struct = struct(*records.columns)
    nested = materialize(
        records.where(
            col("record_type").isin(*PRIMARY_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
        ).select(
            coalesce("record_id", sha2(to_json(record_struct), 256)).alias("record_id"),
            col("record_type").isin(*PRIMARY_RECORD_TYPES).alias("is_anchor"),
            record_struct.alias("record"),
        )
    )
    primary_records = nested.where(col("is_anchor")).select(
        col("record_id").alias("capture_id"), "record"
    )
    aux_records = nested.where(~col("is_anchor"))

    # Shuffle only IDs until capture membership is resolved.
    primary_refs = primary_records.select(
        explode("record.concurrent_to").alias("record_id"), "capture_id"
    )
    aux_refs = aux_records.select(
        "record_id", explode("record.concurrent_to").alias("capture_id")
    )
    primary_ids = primary_records.select(
        "capture_id", lit(True).alias("known")
    ).distinct()
    aux_refs = materialize(
        skew_join(
            aux_refs.distinct(), primary_ids, "capture_id", "left", salt="record_id"
        )
    )
    direct = (
        aux_refs.where(col("known"))
        .select("record_id", "capture_id")
        .union(primary_refs)
        .distinct()
    )
    unresolved_refs = aux_refs.where(col("known").isNull()).select(
        "record_id", col("capture_id").alias("via")
    )
    indirect = skew_join(
        unresolved_refs, direct.toDF("via", "capture_id"), "via", salt="record_id"
    )
    members = materialize(
        direct.union(indirect.select("record_id", "capture_id")).distinct()
    )

    # Propagate capture IDs breadth-first, and only to unassigned records, so a shared record never merges captures.
    edges = unresolved_refs.union(unresolved_refs.select("via", "record_id"))
    frontier = members
    transitive_members = members.limit(0)
    while not (edges.isEmpty() or frontier.isEmpty()):
        edges = materialize(
            skew_join(
                edges,
                frontier.select("record_id"),
                "record_id",
                "left_anti",
                salt="via",
            )
        )
        neighbors = skew_join(
            edges, frontier.toDF("via", "capture_id"), "via", salt="record_id"
        )
        frontier = materialize(neighbors.select("record_id", "capture_id").distinct())
        transitive_members = transitive_members.union(frontier)

    # Drop dangling IDs: a path can pass through an ID whose record is not in any archive.
    members = members.union(
        transitive_members.join(aux_records, "record_id", "left_semi")
    )
    oversized_captures = materialize(
        members.groupBy("capture_id")
        .agg(ceil(count("*") / part_records).alias("parts"))
        .where(col("parts") > 1)
    )

    num_parts = coalesce("parts", lit(1))
    aux_by_part = (
        aux_records.dropDuplicates(["record_id"])
        .join(members, "record_id", "left")
        .withColumn("capture_id", coalesce("capture_id", "record_id"))
        .join(broadcast_if_small(oversized_captures), "capture_id", "left")
        .groupBy("capture_id", pmod(F.hash("record_id"), num_parts).alias("part"))
        .agg(sort_array(collect_list("record")).alias("attached"))
    )
    responses = (
        primary_records.groupBy("capture_id")
        .agg(F.min("record").alias("response"), count("*").alias("copies"))
        .join(broadcast_if_small(oversized_captures), "capture_id", "left")
        .withColumn("part", explode(sequence(lit(0), num_parts - 1)))
    )
    aux_array = coalesce("attached", array())
    return (
        responses.join(aux_by_part, ["capture_id", "part"], "full")
        .withColumn("copy", explode_outer(sequence(lit(1), "copies")))
        .select(
            "capture_id",
            "part",
            coalesce("response.target_uri", get(aux_array, 0)["target_uri"]).alias(
                "target_uri"
            ),
            "response",
            F.filter(
                aux_array, lambda record: record["record_type"] == "request"
            ).alias("requests"),
            F.filter(
                aux_array, lambda record: record["record_type"] == "metadata"
            ).alias("metadata"),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the `original` capture's `response` and `metadata` to each revisit, or null if the original is missing.

    For a multipart original, only the first metadata record containing each field is kept, across all parts. This
    keeps the row small while `get_metadata_field` returns the same values as it would for the full set of records.
    """
    captures = materialize(captures).withColumn(
        "original_id", col("response.refers_to")
    )
    revisits = captures.where(col("original_id").isNotNull())
    others = captures.where(col("original_id").isNull())
    originals = captures.where(col("part") == 0)
    if not (extra_parts := captures.where(col("part") > 0)).isEmpty():
        fields = regexp_extract_all(
            lower(col("record.payload").cast("string")), lit(r"(?m)^([^:\r\n]+):")
        )
        merged_metadata = (
            captures.join(
                extra_parts.select("capture_id").distinct(), "capture_id", "left_semi"
            )
            .select("capture_id", explode("metadata").alias("record"))
            .withColumn("field", explode(fields))
            .groupBy("capture_id", "field")
            .agg(F.min("record").alias("record"))
            .groupBy("capture_id")
            .agg(sort_array(array_distinct(collect_list("record"))).alias("stating"))
        )
        originals = originals.join(merged_metadata, "capture_id", "left")
        originals = originals.withColumn("metadata", coalesce("stating", "metadata"))
    originals = originals.select(
        col("capture_id").alias("original_id"),
        struct("response", "metadata").alias("original"),
    ).dropDuplicates(["original_id"])
    resolved = skew_join(revisits, originals, "original_id", "left", salt="capture_id")
    return others.unionByName(resolved, allowMissingColumns=True).drop("original_id")


def get_metadata_field(metadata_col: str, field_name: str) -> Column:
    """Return the first value of a field in a capture's array of metadata records, or null."""
    lines = array_join(
        transform(metadata_col, lambda record: record["payload"].cast("string")), "\n"
    )
    return nullif(
        regexp_extract(lines, rf"(?im)^\Q{field_name}\E:[ \t]*(.*)$", 1), lit("")
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` rows in a new directory, and return each `archive` with its `pages` count.

    Each page is written as a request, a response and a metadata record containing its ID. Payloads of at least
    `min_revisit_bytes` are deduplicated: only the page with the smallest ID (nulls last), then the smallest URL,
    is written as a response. The others are written as revisits that refer to it.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and invalid URI characters are
    percent-encoded. Record IDs are derived from the row, so duplicate rows produce duplicate records. Other columns
    are ignored, and empty input leaves the directory empty. Each task writes one archive to a hidden temporary
    file and then renames it, so retries leave no partial or duplicate archives.
    """
    location = Location(pages.sparkSession, output_dir)
    if location.holds_data():
        raise FileExistsError(f"{output_dir} is not empty")
    location.create_folder()
    uri = location.uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Batches) -> Batches:
        rows = (
            row for batch in slices(batches, "payload") for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{filename}.{TaskContext.get().taskAttemptId()}"
        page_count = 0
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(uri, filename, date),
            "WARC-Date": date,
        }
        headers |= {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_SIZE
        ) as stream:
            stream.write(
                format_record(
                    headers, b"software: waitmark\r\nformat: WARC File Format 1.1\r\n"
                )
            )
            for page_count, page in enumerate(chain([first_row], rows), start=1):
                stream.write(b"".join(_build_capture_records(page, date)))
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"archive": [f"{uri}/{filename}"], "pages": [page_count]})

    # Deduplicate payloads by SHA-256, because SHA-1 collisions exist on the web.
    hashed_pages = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    canonical_page = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    )
    originals = materialize(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(canonical_page.alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    prepare_workers(pages.sparkSession)
    pages_with_originals = skew_join(
        hashed_pages, originals, "content", "left", salt="page_id"
    )
    return materialize(
        pages_with_originals.mapInArrow(write_archive, "archive string, pages long")
    )


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    warc_header = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return gzip.compress(
        b"".join((warc_header, block, b"\r\n\r\n")), compresslevel=GZIP_LEVEL, mtime=0
    )


def _build_capture_records(page: dict, date: str) -> Iterator[bytes]:
    """Yield the request, response (or revisit) and metadata records for a page."""

    def make_id(record_type: str, row: dict = page) -> str:
        return _record_id(
            record_type, date, page["content"], row["page_id"], row["url"]
        )

    def make_record(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_headers: dict,
        block: bytes,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record(
            headers | extra_headers | {"Content-Type": content_type}, block
        )

    payload = page["payload"]
    original = page["original"] or page
    uri, original_uri = (
        quote(row["url"] or UNKNOWN_URI, URI_PUNCTUATION) for row in (page, original)
    )
    response_id = make_id("response")
    concurrent_header = {"WARC-Concurrent-To": response_id}

    host, resource = re.match(r"(?:[^/]*//([^/?#]*))?/?([^#]*)", uri).groups("")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield make_record(
        "request",
        make_id("request"),
        "application/http; msgtype=request",
        concurrent_header,
        request,
    )

    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, headers = "response", {"WARC-Payload-Digest": _payload_digest(payload)}
    if (original["page_id"], original["url"]) != (page["page_id"], page["url"]):
        record_type, payload = "revisit", b""
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_id("response", original),
        }
        headers |= {
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
        }
    yield make_record(
        record_type,
        response_id,
        "application/http; msgtype=response",
        headers,
        head.encode() + payload,
    )

    fields = (
        b""
        if page["page_id"] is None
        else f"page-id: {quote(str(page['page_id']))}\r\n".encode()
    )
    yield make_record(
        "metadata",
        make_id("metadata"),
        "application/warc-fields",
        concurrent_header,
        fields,
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in a directory, returning one row per record.

    `payload` is the record block as transferred, minus any HTTP headers, and `payload_digest` is computed from it.
    Each corrupt section produces a row with only an `error`, and reading resumes at the next record. If the gzip
    stream itself is corrupt, reading resumes at the first record of the next valid gzip member.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_archives(batches: Batches) -> Batches:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            buffer, buffered_bytes = [], 0
            for record in _read_archive(uri):
                buffer.append(record | {"archive": uri})
                buffered_bytes += 1024 + record.get("payload_bytes", 0)
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

    prepare_workers(spark)
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("_metadata.file_path").mapInArrow(read_archives, RECORD_SCHEMA)


def _read_archive(uri: str) -> Iterator[dict]:
    """Yield records, with error rows for corrupt data. File system errors may be transient, so they fail the task."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=SLICE_SIZE
    ) as source:
        stream = io.BufferedReader(
            GzipMemberReader(source) if path.endswith(".gz") else source, CHUNK_BYTES
        )
        skipping = False
        while True:
            try:
                if not (line := stream.readline(SLICE_SIZE)):
                    return
                if line.startswith(b"WARC/"):
                    skipping = False
                    yield _parse_record(stream)
                elif line.strip():
                    raise ValueError("bytes outside any record")
            except ValueError as error:
                if not skipping:
                    yield {"error": str(error)}
                skipping = True


class GzipMemberReader(io.RawIOBase):
    """Decompress concatenated gzip members. A corrupt member raises `ValueError`, and the next read skips past it.

    The latest chunk of a member is buffered until more data follows or the checksum is verified, so the record
    in a corrupt member is never returned in full.
    """

    def __init__(self, source: BinaryIO):
        self._chunks = self._inflate(source)
        self._ready = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if (chunk := self._ready or next(self._chunks, b"")) is None:
            raise ValueError("a damaged gzip member")
        size = min(len(buffer), len(chunk))
        buffer[:size], self._ready = chunk[:size], chunk[size:]
        return size

    @staticmethod
    def _inflate(source: BinaryIO) -> Iterator[bytes | None]:
        """Yield decompressed chunks, with `None` in place of the remainder of each corrupt member."""
        pending = b""
        while pending := pending or source.read(CHUNK_BYTES):
            # Decompressing a corrupt member can overrun into valid ones, so keep recent input for backtracking.
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            output = b""
            lookback = pending
            with suppress(zlib.error):
                while not decompressor.eof:
                    if not pending:
                        if not (pending := source.read(CHUNK_BYTES)):
                            break
                        lookback = lookback[-4 * CHUNK_BYTES :] + pending
                    output += decompressor.decompress(pending, CHUNK_BYTES)
                    pending = decompressor.unconsumed_tail
                    if len(output) > CHUNK_BYTES:
                        yield output[:-CHUNK_BYTES]
                        output = output[-CHUNK_BYTES:]
            if decompressor.eof:
                pending = decompressor.unused_data
                if output:
                    yield output
                continue

            yield None
            pending = lookback[1:]
            while GZIP_MAGIC not in pending:
                if not (chunk := source.read(CHUNK_BYTES)):
                    return
                pending = pending[-len(GZIP_MAGIC) :] + chunk
            pending = pending[pending.index(GZIP_MAGIC) :]


def _parse_record(stream: BinaryIO) -> dict:
    fields = []
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and fields:
            fields[-1][1] = f"{fields[-1][1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields.append([name.lower(), value.strip()])
    headers = dict(fields)
    if not (content_length := headers.get("content-length", "")).isdecimal():
        raise ValueError("a record without a valid length")
    # Content-Length may be corrupt, so read in chunks rather than allocating the whole block up front.
    block = bytearray()
    while remaining := int(content_length) - len(block):
        if not (chunk := stream.read(min(remaining, SLICE_SIZE))):
            raise ValueError("a record that is cut short")
        block += chunk

    http_head, payload = None, bytes(block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        # Some servers use LF line endings instead of CRLF.
        line_end = b"\r\n" if payload.partition(b"\n")[0].endswith(b"\r") else b"\n"
        head, _, payload = payload.partition(2 * line_end)
        http_head = head.decode("latin-1")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type", "").lower(),
        "target_uri": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": _payload_digest(payload),
    }
