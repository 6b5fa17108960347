"""Test writing, deduplicating and reading WARC archives."""

from __future__ import annotations

import gzip
import zlib

import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import with_conflicting_columns
from visitflow.llm.corpus_sql import ARCHIVED_PAGES
from visitflow.llm.warc import (
    archived_pages,
    deduplicate_records,
    build_response_records,
    read_archives,
    resolve_revisit_records,
    write_archives,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic content that mimics the boundary between two WARC records.
FORGED_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\0" * 3
)
EDGE_CASE_PAGES = [
    (9, "http://example.org/late", "é" * 50),
    (3, "http://example.org/first", "é" * 50),
    (3, "http://example.org/first", "é" * 50),
    (7, None, "é" * 50),
    (7, None, "é" * 50),
    (10, "http://example.org/small", "x" * 99),
    (11, "http://example.org/small", "x" * 99),
    (12, "", None),
    (13, "http://example.org/", ""),
    (-1, f"http://example.org/{FORGED_WARC_HEADERS}", FORGED_WARC_HEADERS),
    (0, "http://example.org/ü", FORGED_WARC_HEADERS),
    *((100 + i, "http://example.org/hot", "hot " * 50) for i in range(200)),
]


def test_archived_pages_match_reference_sql(
    spark, sample, no_corpus, tmp_path, assert_states
):
    edge_case_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA)
    )
    edge_case_df.write.parquet(f"{tmp_path}/pages.parquet")
    for corpus_dir in (sample, str(tmp_path), no_corpus):
        assert_states(ARCHIVED_PAGES, archived_pages(spark, corpus_dir), corpus_dir)


def test_payloads_round_trip_through_deduplicated_archives(spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        (None, "http://example.org/", "é" * 50),
        (50, None, "long " * 3_500_000),
    ]
    records_df = deduplicate_records(
        build_response_records(spark.createDataFrame(rows, PAGE_SCHEMA))
    )
    write_archives(records_df, f"{tmp_path}/archives", records_per_file=40)
    archive_bytes = b"".join(
        gzip.decompress(p.read_bytes()) for p in tmp_path.glob("archives/*.warc.gz")
    )
    assert archive_bytes.count(b"hot " * 50) == 1
    restored_df = resolve_revisit_records(
        read_archives(spark, f"{tmp_path}/archives"), "payload"
    )
    expected = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert_same_rows(restored_df.select("page_id", "payload"), expected)


def test_revisit_record_is_separate_gzip_member_with_new_headers(spark, tmp_path):
    records_df = build_response_records(
        spark.createDataFrame(EDGE_CASE_PAGES[:2], PAGE_SCHEMA), "2026-05-02T00:00:00Z"
    )
    single_partition_df = (
        deduplicate_records(records_df).coalesce(1).sortWithinPartitions("page_id")
    )
    write_archives(single_partition_df, f"{tmp_path}/archives")
    (path,) = tmp_path.glob("archives/*.warc.gz")
    decompressor = zlib.decompressobj(wbits=31)
    response = decompressor.decompress(path.read_bytes()).decode()
    header_text, block = (
        gzip.decompress(decompressor.unused_data).decode().split("\r\n\r\n", 1)
    )
    version, *header_lines = header_text.split("\r\n")
    headers = dict(line.split(": ", 1) for line in header_lines)
    assert (version, headers["WARC-Type"]) == ("WARC/1.1", "revisit")
    assert f"WARC-Record-ID: {headers['WARC-Refers-To']}\r\n" in response
    assert headers["WARC-Record-ID"] not in response
    assert headers["WARC-Refers-To-Target-URI"] == "http://example.org/first"
    assert headers["WARC-Refers-To-Date"] == "2026-05-02T00:00:00Z"
    assert headers["WARC-Profile"].endswith("identical-payload-digest")
    assert int(headers["Content-Length"]) == len(block) - 4 and "é" not in block


def test_deduplicates_third_party_archive_and_rejects_truncated_archive(
    spark, tmp_path
):
    def make_record(
        warc_type: str, record_id: str, year: int, digest: str, block: str
    ) -> str:
        return (
            f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n"
            f"WARC-Date: {year}-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        )

    # Synthetic crawl with placeholder digests.
    response = "HTTP/1.1 200 OK\r\n\r\n" + "x" * 100
    crawl = make_record("response", "a", 2021, "X", response) + make_record(
        "response", "b", 2020, "X", response
    )
    (tmp_path / "whole.warc").write_bytes(
        (crawl + make_record("revisit", "c", 2022, "Y", "")).encode()
    )
    (tmp_path / "cut.warc").write_bytes(crawl[:-20].encode())
    records_df = deduplicate_records(read_archives(spark, f"{tmp_path}/whole.warc"))
    assert_same_rows(
        resolve_revisit_records(records_df, "payload").select(
            "record_id", "refers_to_record", "payload"
        ),
        [
            ("<urn:a>", "<urn:b>", b"x" * 100),
            ("<urn:b>", None, b"x" * 100),
            ("<urn:c>", None, None),
        ],
    )
    with pytest.raises(Exception, match="cut.warc is no valid web archive"):
        read_archives(spark, f"{tmp_path}/cut.warc").collect()
