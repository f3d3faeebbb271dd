"""Test WARC round trips and capture assembly. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from waitmark.llm.warc import (
    archived_pages,
    assemble_captures,
    get_metadata_field,
    read_warc,
    resolve_revisits,
    write_warc,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def reference_page_metadata(pages):
    first_id_by_payload, metadata_rows = {}, []
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_original_id = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        metadata_rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_original_id,
            )
        )
    return metadata_rows


def record(kind, record_id, *concurrent_ids, body="body"):
    headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{record_id}>",
        *(f"warc-concurrent-to:\r\n <{target_id}>" for target_id in concurrent_ids),
    ]
    return "\r\n".join(
        ["WARC/1.0", *headers, f"Content-Length: {len(body)}", "", body, "", ""]
    ).encode()


def test_sample_pages_round_trip(spark, medium_data):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    ]
    archived_rows = archived_pages(spark, medium_data).collect()
    assert_same_rows([row[:5] for row in archived_rows], reference_page_metadata(pages))
    assert {row.n_requests for row in archived_rows} == {1}


@pytest.mark.parametrize(
    "pages",
    [
        [],
        [
            (3, None, None),
            (2, "", ""),
            (4, "http://a.test/é b\r\nWARC-Type: x", "é🙂\r\n\r\nWARC/1.1\r\n\x00"),
        ]
        + [
            (5, "http://a.test", "long " * 1_200_000),
            (6, "x", "twice"),
            (6, "x", "twice"),
            (None, "y", "twice"),
        ]
        + [
            (None, "z", "no id"),
            *((page_id, "http://a.test", "common") for page_id in range(400, 10, -1)),
        ],
    ],
    ids=["empty", "odd"],
)
def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, without_broadcasts, pages
):
    corpus.with_conflicting_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    archived_df = archived_pages(
        spark, str(tmp_path), target=f"{tmp_path}/the archives"
    )
    assert_same_rows(
        [row[:5] for row in archived_df.collect()], reference_page_metadata(pages)
    )
    responses_df = read_warc(spark, f"{tmp_path}/the archives").filter(
        col("record_type") == "response"
    )
    assert {
        payload.decode() for (payload,) in collect_rows(responses_df, "payload")
    } == {html or "" for _, _, html in pages}


def test_write_warc_respects_min_revisit_bytes_and_never_overwrites(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGE_SCHEMA
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=3)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC-Type: response\r\n"),
        content.count(b"WARC-Type: revisit\r\n"),
    ) == (3, 1)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_captures_are_assembled_across_archives_regardless_of_link_direction(
    spark, tmp_path
):
    plain_records = [
        record("warcinfo", "about"),
        record("request", "ask-a", "a"),
        record("response", "b", "ask-b"),
    ]
    plain_records += [
        record("metadata", "note-b", "ask-b"),
        record("request", "stray", "lost"),
    ]
    gzip_records = [
        record("response", "a"),
        record("request", "ask-b"),
        record("request", "ask-a", "a"),
        record("resource", "c"),
    ]
    gzip_records += [record("metadata", f"note-{i}", "c") for i in range(30)]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures_df = assemble_captures(
        corpus.with_conflicting_columns(read_warc(spark, str(tmp_path))),
        part_records=10,
    )
    actual = collect_rows(
        captures_df,
        "capture_id",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    )
    assert sorted(row for row in actual if row[0] != "<c>") == [
        ("<a>", "<a>", ["<ask-a>"], []),
        ("<b>", "<b>", ["<ask-b>"], ["<note-b>"]),
        ("<stray>", None, ["<stray>"], []),
    ]
    parts = [
        metadata_ids
        for _, response_id, _, metadata_ids in actual
        if response_id == "<c>"
    ]
    assert len(parts) == 3 and sum(map(len, parts)) == 30


def test_revisit_resolves_metadata_fields_of_multipart_original(spark, tmp_path):
    fields = [f"field-{i}" for i in range(9)]
    records = [
        record("metadata", f"note-{i}", "a", body=f"outlink: {i}") for i in range(2_500)
    ]
    records += [
        record("metadata", field, "a", body=f"{field.upper()}: {field}")
        for field in fields
    ]
    records += [
        record("response", "a"),
        record("revisit", "b").replace(b"Content", b"WARC-Refers-To: <a>\r\nContent"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    resolved_df = resolve_revisits(assemble_captures(read_warc(spark, str(tmp_path))))
    actual = collect_rows(
        resolved_df,
        "capture_id",
        *(get_metadata_field("original.metadata", field) for field in fields),
    )
    assert sorted(actual) == [*[("<a>", *[None] * 9)] * 3, ("<b>", *fields)]


def test_link_chains_of_any_length_and_direction_resolve_to_nearest_capture(
    spark, tmp_path, without_broadcasts
):
    records = [
        record("response", "a"),
        record("request", "ask-a", "a", "named"),
        record("metadata", "named"),
    ]
    records += [
        record("metadata", "1", "ask-a"),
        record("metadata", "2", "1", "3"),
        record("metadata", "3", "lost"),
    ]
    records += [
        record("metadata", "4", "lost"),
        record("metadata", "shared", "ask-a", "ask-b"),
    ]
    records += [record("response", "b"), record("request", "ask-b", "b")]
    records += [record("metadata", "x", "y"), record("metadata", "y", "x")]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    captures_df = assemble_captures(read_warc(spark, str(tmp_path)), part_records=7)
    assert sorted(
        collect_rows(
            captures_df, "capture_id", "requests.record_id", "metadata.record_id"
        )
    ) == [
        ("<a>", ["<ask-a>"], ["<1>", "<2>", "<3>", "<4>", "<named>", "<shared>"]),
        ("<b>", ["<ask-b>"], ["<shared>"]),
        ("<x>", [], ["<x>"]),
        ("<y>", [], ["<y>"]),
    ]


def test_read_warc_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = record("response", "whole")
    (tmp_path / "a.warc").write_bytes(
        b"junk\njunk\n"
        + valid_record
        + b"WARC/1.0\r\n\r\n"
        + valid_record
        + valid_record[:-6]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"not compressed")
    records = read_warc(spark, str(tmp_path)).collect()
    assert [row.payload for row in records if not row.error] == [b"body", b"body"]
    assert sum(bool(row.error) for row in records) == 4


def test_corrupt_gzip_member_affects_only_its_own_record(spark, tmp_path):
    rng = random.Random(0)

    def flip_byte(member, offset):
        return member[:offset] + bytes([member[offset] ^ 0xFF]) + member[offset + 1 :]

    corruption_fns = [
        lambda member: flip_byte(member, 0),
        lambda member: flip_byte(member, rng.randrange(10, len(member) - 10)),
        lambda member: flip_byte(member, len(member) - 6),
        lambda member: member[: rng.randrange(10, len(member))],
    ]
    bodies = [
        corpus.generate_prose(seed, rng.choice([0, 5, 300, 300, 60_000]), 50_000)
        for seed in range(120)
    ]
    members = [
        gzip.compress(record("response", i, body=body), mtime=0)
        for i, body in enumerate(bodies)
    ]
    corrupt_indices = range(2, len(members), 3)
    for i in corrupt_indices:
        members[i] = corruption_fns[i % len(corruption_fns)](members[i])
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))

    expected = [
        None if i in corrupt_indices else body.encode() for i, body in enumerate(bodies)
    ]
    records = read_warc(spark, str(tmp_path)).collect()
    assert [row.payload for row in records] == expected
    assert [i for i, row in enumerate(records) if row.error] == list(corrupt_indices)


@pytest.mark.parametrize(
    "member_bytes", [1_000, 10**9], ids=["in blocks", "as a whole"]
)
def test_reads_gzip_members_not_aligned_with_record_boundaries(
    spark, tmp_path, member_bytes
):
    bodies = [corpus.generate_prose(seed, 2_000) for seed in range(50)] + [
        "a" * 1_000_000
    ]
    content = b"".join(
        record("resource", i, body=body) for i, body in enumerate(bodies)
    )
    blocks = [
        b"",
        *(
            content[start : start + member_bytes]
            for start in range(0, len(content), member_bytes)
        ),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, blocks)))
    assert [
        row.payload.decode() for row in read_warc(spark, str(tmp_path)).collect()
    ] == bodies
