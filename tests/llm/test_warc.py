"""Tests for the WARC source and sink. All pages, external archives and corrupt data are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cohortmill.llm import queries, warc, warc_records, warc_source
from tests.llm.support import get_executed_plan, generate_text, table
from tests.support.frames import assert_same_rows, create_dataframe, records, settings

PAGE_TYPES = {"page_id": "bigint", "url": "string", "html": "string"}


def brute_force_records(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        is_revisit = (
            page_id is not None
            and page_id > first_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", first_id) if is_revisit else ("response", None)
        )


def build_warc_record(record_type, block, *fields):
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *fields,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


EXTERNAL_WARC_RECORDS = [
    build_warc_record("warcinfo", b"software: none", "X-Note: folded\r\n over lines"),
    build_warc_record(
        "request",
        b"GET /\r\n\r\n",
        "Content-Type: application/http",
        "WARC-Target-URI: http://a.test/",
    ),
    build_warc_record(
        "resource",
        build_warc_record("response", b"inner") * 9000,
        "WARC-Target-URI: http://b.test/",
    ),
    build_warc_record(
        "response",
        b"HTTP/1.1 200\r\n\r\nbody",
        "Content-Type: application/http",
        "WARC-Target-URI: c",
    ),
]


def test_sample_table_round_trips(spark, sample_dir):
    rows = [tuple(row.values()) for row in table(sample_dir, "pages")]
    assert_same_rows(
        queries.archived_pages(spark, sample_dir), brute_force_records(rows)
    )


@pytest.mark.parametrize("least", [0, 3])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, no_broadcast, least
):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\x00😀"
    output_dir = str(tmp_path / "my archives")
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://x/\r\nWARC-Type: evil", adversarial_html),
        (-4, "é", adversarial_html),
    ]
    rows += [
        (None, "u", adversarial_html),
        (5, "u" * 9000, generate_text(1, 400_000)),
        (3, "u", "other"),
        (1, None, None),
        (2, "", ""),
    ]
    rows += [(n, "u", "hot") for n in range(10, 1500)]
    conflicting_df = create_dataframe(spark, PAGE_TYPES, rows).withColumns(
        dict.fromkeys(["payload", "first", "size"], lit(1))
    )
    warc.write_pages(conflicting_df, output_dir, min_revisit_bytes=least)
    assert_same_rows(
        warc.read_inventory(spark, output_dir), brute_force_records(rows, least)
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "my archives").glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\n\r\nhot\r\n\r\n") == 1
        and b"\nWARC-Type: evil" not in decompressed
    )


def test_empty_input_writes_no_records_and_overwrite_mode_is_rejected(spark, tmp_path):
    warc.write_pages(create_dataframe(spark, PAGE_TYPES, []), str(tmp_path / "none"))
    assert warc.read_inventory(spark, str(tmp_path / "none")).isEmpty()
    with pytest.raises(Exception, match="only ever added"):
        spark.range(1).write.format("warc").mode("overwrite").save(str(tmp_path))


def test_predicate_pushdown_on_external_archives_matches_spark_filters(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    warc_df = warc.read(spark, str(tmp_path))
    rows = records(warc_df)
    assert [row["payload"][:8] for row in rows] == [
        b"software",
        b"",
        b"WARC/1.0",
        b"body",
    ] * 2
    assert dict(rows[0]["headers"])["x-note"] == "folded over lines"

    reference_df = spark.createDataFrame(warc_df.drop("headers").toArrow())
    pushed_filters = (
        "target_uri != 'c' AND record_type IN ('request', 'warcinfo', 'response')",
        "content_length > 14",
    )
    for condition in (
        *pushed_filters,
        "target_uri LIKE 'http://%' AND length(payload) > 0",
        "offset % 2 = 0",
    ):
        filtered_df = warc.read(spark, str(tmp_path), condition).drop("headers")
        assert_same_rows(filtered_df, reference_df.filter(condition))
        assert condition not in pushed_filters or not re.search(
            r"Filter .*\w#\d", get_executed_plan(filtered_df)
        )


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    for warc_df in (
        warc.read(spark, str(tmp_path), "offset >= 0"),
        spark.read.format("warc").load(str(tmp_path)),
    ):
        requests_df, responses_df = (
            warc_df.filter(col("record_type") == record_type)
            for record_type in ("request", "response")
        )
        assert_same_rows(
            requests_df.union(responses_df).select("record_type"),
            [("request",), ("response",)],
        )
        assert warc_df.count() == len(EXTERNAL_WARC_RECORDS)


def test_filtered_or_pruned_payloads_are_not_decoded(spark, tmp_path):
    valid_record = warc_records.compress_record({"WARC-Type": "response"}, b"fine", 6)
    corrupt_record = bytearray(
        warc_records.compress_record(
            {"WARC-Type": "resource"}, generate_text(1, 9000).encode(), 6
        )
    )
    corrupt_record[-3000:] = bytes(3000)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    assert_same_rows(
        warc.read(spark, str(tmp_path), "record_type = 'response'").select("payload"),
        [(b"fine",)],
    )
    assert warc.read(spark, str(tmp_path), columns=["record_type"]).count() == 2
    with pytest.raises(Exception, match="a.warc.gz: The .* at byte 0"):
        warc.read(spark, str(tmp_path)).collect()


def test_truncated_archive_yields_complete_records_only_with_ignore_corrupt_files(
    spark, tmp_path
):
    archive = b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    (tmp_path / "a.warc.gz").write_bytes(archive[:-20])
    (tmp_path / "b.warc.gz").write_bytes(archive)
    with pytest.raises(Exception, match="a.warc.gz: .* breaks off"):
        warc.read(spark, str(tmp_path)).collect()
    record_types = [("warcinfo",), ("request",), ("resource",), ("response",)]
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        assert_same_rows(
            warc.read(spark, str(tmp_path)).select("record_type"),
            record_types[:-1] + record_types,
        )


def chunked(content, chunk_size=7):
    chunks = [
        *(
            content[offset : offset + chunk_size]
            for offset in range(0, len(content), chunk_size)
        ),
        b"",
    ]
    return b"".join(b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


def test_body_column_decodes_transfer_and_content_encodings(spark, tmp_path):
    page = b"<p>\r\n0\r\n\r\n" + generate_text(1, 50).encode()
    cases = [
        ("Content-Encoding: identity", page, page),
        ("Transfer-Encoding: chunked", chunked(page, 26), page),
        (
            "Transfer-Encoding: Chunked\r\ncontent-encoding: gzip",
            chunked(gzip.compress(page)),
            page,
        ),
        ("Content-Encoding: deflate, gzip", gzip.compress(zlib.compress(page)), page),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-15), page),
        ("Content-Encoding: gzip", b"", b""),
        ("Content-Encoding: gzip", gzip.compress(page)[:-9], None),
        ("Content-Encoding: br", page, None),
        ("Transfer-Encoding: chunked", chunked(page)[:40], None),
        ("Transfer-Encoding: chunked", b"F" * 40 + b"\r\nshort", None),
    ]
    blocks = (
        f"HTTP/1.1 200\r\n{headers}\r\n\r\n".encode() + payload
        for headers, payload, _ in cases
    )
    archive = b"".join(
        build_warc_record("response", block, "Content-Type: Application/HTTP")
        for block in blocks
    )
    (tmp_path / "crawl.warc").write_bytes(archive + EXTERNAL_WARC_RECORDS[0])
    expected = [*(case[1:] for case in cases), (b"software: none",) * 2]
    assert_same_rows(
        warc.read(spark, str(tmp_path), columns=["payload", "body"]), expected
    )


def test_exceeding_max_body_bytes_is_reported_separately_from_decode_errors(
    spark, tmp_path
):
    compressed = gzip.compress(bytes(1000))
    blocks = [
        b"gzip\r\n\r\n" + compressed,
        b"gzip\r\n\r\n" + compressed[:12],
        b"br\r\n\r\nx",
    ]
    blocks = (b"HTTP/1.1 200\r\nContent-Encoding: " + block for block in blocks)
    archive = b"".join(
        build_warc_record("response", block, "Content-Type: application/http")
        for block in blocks
    )
    (tmp_path / "crawl.warc").write_bytes(archive)
    for limit, expected_first_row in (
        (1000, (bytes(1000), None)),
        (999, (None, "too_large")),
    ):
        result_df = warc.read(
            spark, str(tmp_path), columns=["body", "body_problem"], max_body_bytes=limit
        )
        assert_same_rows(
            result_df,
            [expected_first_row, (None, "damaged"), (None, "unknown_encoding")],
        )


def test_uncommitted_attempts_add_no_output_and_large_files_are_split(tmp_path):
    batch = pa.record_batch(
        {"record_id": list(map(str, range(300))), "payload": [b"page"] * 300}
    )
    writer = warc_source.WarcWriter(
        str(tmp_path), file_bytes=20_000, level=1, cut_bytes=500
    )
    orphaned, aborted, committed = (writer.write(iter([batch])) for _ in range(3))
    writer.abort([aborted, None])
    writer.commit([committed])
    assert len(orphaned.paths) == len(list(tmp_path.glob("*.warc.gz"))) == 2

    for partition_bytes, max_rows in ((3000, 50), (1 << 20, 300)):
        reader = warc_source.WarcReader(
            str(tmp_path), warc_source.SCHEMA, partition_bytes
        )
        partition_rows = [
            [
                row
                for record_batch in reader.read(partition)
                for row in record_batch.to_pylist()
            ]
            for partition in reader.partitions()
        ]
        assert sorted(
            int(row["record_id"]) for rows in partition_rows for row in rows
        ) == list(range(300))
        assert max_rows / 2 < max(map(len, partition_rows)) <= max_rows


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        EXTERNAL_WARC_RECORDS[2][:-9],
        EXTERNAL_WARC_RECORDS[0][:20],
        gzip.compress(EXTERNAL_WARC_RECORDS[2])[:-9],
        gzip.compress(EXTERNAL_WARC_RECORDS[0] * 2),
    ],
    ids=["foreign", "cut block", "cut header", "cut member", "one member for all"],
)
def test_malformed_archive_raises(content):
    with pytest.raises(warc_records.MalformedArchiveError):
        list(warc_records.records(io.BytesIO(content), 0, len(content)))
