"""WARC reader and writer tests. All pages and URLs in this module are synthetic."""

import gzip
import hashlib
import zlib
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from roadrisk.llm import queries
from roadrisk.llm.warc import read_archives, resolve_revisits, write_archives
from tests.frames import (
    assert_same_rows,
    make_df,
    collect_dicts,
    read_stored_rows,
    collect_tuples,
)
from tests.llm.texts import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def expected_records(pages):
    ids_by_html = defaultdict(list)
    for page_id, _, html in pages:
        ids_by_html[html].append(page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        max_id = max(
            (other_id for other_id in ids_by_html[html] if other_id is not None),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != max_id
        yield page_id, payload, hashlib.sha1(payload).hexdigest(), *(
            ("revisit", max_id) if is_revisit else ("response", None)
        )


def iter_gzip_members(archive):
    while archive:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(archive)
        assert decompressor.eof
        archive = decompressor.unused_data


def test_edge_case_rows_round_trip(spark, tmp_path, either_join):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 40
    pages = [
        *((n, f"http://example.org/{n}", "<p>hot</p>" * 200) for n in range(100, 400)),
        *[
            (1, None, at_threshold),
            (2, "http://example.org/a b\r\nX: é", at_threshold),
            (-3, "", at_threshold),
            (None, "u", at_threshold),
        ],
        *[
            (4, "u", below_threshold),
            (5, "u", below_threshold),
            (6, "u", None),
            (7, "u", ""),
            (None, None, None),
        ],
        *[
            (8, "u", fake_headers),
            (8, "u", fake_headers),
            (9, "u", fake_headers),
            (9, "u", fake_headers),
            (8, "u", "other " * 300),
        ],
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, pages), "payload", "digest", "original", "page"
    )
    write_archives(pages_df, tmp_path / "first", archive_bytes=4000)
    records_df = read_archives(spark, tmp_path / "first")
    resolved_df = resolve_revisits(records_df)
    columns = ["page_id", "payload", "payload_digest", "record_type", "refers_to"]
    assert_same_rows(
        collect_tuples(resolved_df, *columns), list(expected_records(pages))
    )
    assert collect_tuples(
        records_df.filter("page_id IN (1, 2)").orderBy("page_id"), "url"
    ) == [
        ("about:blank",),
        ("http://example.org/a%20b%0D%0AX:%20é",),
    ]
    page_id_by_record_id = dict(
        collect_tuples(
            records_df.filter("record_type = 'response'"), "record_id", "page_id"
        )
    )
    assert all(
        page_id_by_record_id[row["refers_to_record"]] == row["refers_to"]
        for row in collect_dicts(resolved_df.dropna(subset="refers_to"))
    )

    write_archives(
        resolved_df.withColumnRenamed("payload", "html"), tmp_path / "second"
    )
    assert_same_rows(
        collect_tuples(
            resolve_revisits(read_archives(spark, tmp_path / "second")), *columns
        ),
        collect_tuples(resolved_df, *columns),
    )


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, tmp_path):
    html = "<p>stored once</p>" * 100
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, f"http://example.org/{n}", html) for n in range(40)]
    )
    write_archives(
        pages_df, tmp_path / "out", datetime(2025, 1, 2, tzinfo=UTC), archive_bytes=2000
    )
    archives = [path.read_bytes() for path in (tmp_path / "out").glob("part-*.warc.gz")]
    records = [member for archive in archives for member in iter_gzip_members(archive)]
    assert len(records) == 40 and max(map(len, archives)) < 3000
    assert sum(html.encode() in record for record in records) == 1
    assert (
        sum(
            b"\r\nWARC-Refers-To-Target-URI: http://example.org/39\r\n" in record
            for record in records
        )
        == 39
    )
    for record in records:
        header, _, body = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        ) and body.endswith(b"\r\n\r\n")


def test_large_page_is_not_truncated(spark, tmp_path):
    pages_df = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('x', 17000000 + id) AS html"
    )
    write_archives(pages_df, tmp_path / "out")
    assert collect_tuples(
        read_archives(spark, tmp_path / "out").selectExpr("length(payload)")
    ) == [(17_000_000,)]


def test_stored_pages_round_trip(spark, data_dir):
    pages = [tuple(row.values()) for row in read_stored_rows(data_dir, "pages")]
    expected = [
        (page_id, len(payload), *rest)
        for page_id, payload, *rest in expected_records(pages)
    ]
    assert_same_rows(collect_tuples(queries.archived_pages(spark, data_dir)), expected)


def test_orphaned_revisit_stays_unresolved_and_truncated_archive_raises(
    spark, tmp_path
):
    record = (
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:%b\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
        % (b"AB" * 20)
    )
    (tmp_path / "whole.warc").write_bytes(record)
    resolved_df = resolve_revisits(read_archives(spark, tmp_path))
    assert collect_tuples(resolved_df, "payload_digest", "payload", "refers_to") == [
        ("ab" * 20, None, None)
    ]

    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record[:-1]))
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, tmp_path).collect()


def test_handles_empty_input(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), tmp_path / "out")
    assert resolve_revisits(read_archives(spark, tmp_path / "out")).isEmpty()
