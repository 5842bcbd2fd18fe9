"""Read and write deduplicated WARC archives. Large payloads are stored once, and duplicates become revisit records.

Only headers are shuffled by payload digest. A revisit record is built from its own headers and those of the original,
and a response is written by the task that reads its page, so payloads are rarely shuffled.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadrisk.folders import StoragePath
from roadrisk.llm import warc_records
from roadrisk.llm.batches import with_bounded_batches
from roadrisk.llm.joins import (
    row_key,
    bloom_prefilter,
    with_group_totals,
    bloom_anti_join,
)
from roadrisk.session import checkpoint
from roadrisk.skew import salted_join

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20

_PAGE_ID = "X-Page-ID"
_RECORDS_PER_BATCH = 256
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f<>]")
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 4,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to ``*.warc.gz`` files in a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    and the others as revisit records. Every record gets new headers dated ``captured_at`` (default: now) and is
    compressed as a separate gzip member. Files roll over after the record that reaches ``archive_bytes``.

    The payload is ``html`` (string or binary), with null treated as empty. Null ids sort lowest. Rows tied for the
    highest id are all written as responses, and identical rows share a record id. A null URL becomes ``about:blank``,
    and characters that would break a header are percent-encoded. Other columns are ignored, and empty input produces
    no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages_df = with_bounded_batches(
        pages_df.select(col("page_id").cast("bigint"), "url", payload)
    )
    page_key = row_key("page_id", "payload")
    headers_df = pages_df.where(F.length("payload") >= min_revisit_bytes).select(
        page_key.alias("page"),
        "url",
        sha1("payload").alias("digest"),
        F.length("payload").alias("length"),
    )
    headers_df = checkpoint(headers_df.withColumn("row", monotonically_increasing_id()))
    original = F.max(struct("page.page_id", "url"))
    duplicates_df = with_group_totals(
        headers_df, ["digest"], ["row"], having=count("*") > 1, original=original
    )
    revisits_df = checkpoint(
        duplicates_df.where(~col("page.page_id").eqNullSafe(col("original.page_id")))
    )
    responses_df = bloom_anti_join(pages_df, page_key, revisits_df.select("page"))
    revisits_df = revisits_df.select(
        "page.page_id", "url", "digest", "length", "original"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = bytearray()
        for row in _iter_rows(batches):
            archive += zlib.compress(
                _row_to_record(row, date), compression_level, wbits=31
            )
            if len(archive) >= archive_bytes:
                yield _to_text_writer_batch(archive)
                archive = bytearray()
        if archive:
            yield _to_text_writer_batch(archive)

    archives_df = responses_df.unionByName(
        revisits_df, allowMissingColumns=True
    ).mapInArrow(build_archives, "archive binary")
    lines_df = archives_df.select(col("archive").cast("string"))
    lines_df.write.option("maxRecordsPerFile", 1).text(
        str(output_dir), compression="none", lineSep="\0"
    )
    for part_file in StoragePath(
        pages_df.sparkSession, f"{output_dir}/part-*.txt"
    ).matches():
        part_file.rename(f"{str(part_file).removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the ``.warc`` and ``.warc.gz`` files at ``path``.

    Each file is read by a single task. ``payload_digest`` is a lowercase hex SHA-1, computed from ``payload`` for
    responses and read from the header for revisits, whose payload is null. A corrupt archive raises an error.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            content.as_py() for batch in batches for content in batch["content"]
        )
        records = (
            record
            for archive in archives
            for record in warc_records.decode_records(archive)
        )
        rows = (
            _record_to_row(*record)
            for record in records
            if record[0].get("warc-type") in ("response", "revisit")
        )
        while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _RECORD_SCHEMA)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(str(path))
    )
    return files_df.select("content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records_df: DataFrame, inherit: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join revisits to responses by digest, copying the ``inherit`` columns and adding the page id as ``refers_to``.

    If several responses match, the one with the highest ``page_id`` is used. Unmatched revisits get nulls, and
    ``refers_to`` is null for responses. An existing ``refers_to`` column is replaced. Unreferenced responses are
    filtered out before the shuffle. To deduplicate existing archives, resolve them and pass the result to
    :func:`write_archives`.
    """
    records_df = checkpoint(records_df.drop("refers_to"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    digest = col("payload_digest")
    responses_df = records_df.where(~is_revisit)
    revisits_df = records_df.where(is_revisit)
    candidates_df = bloom_prefilter(responses_df, digest, revisits_df.select(digest))
    originals_df = candidates_df.groupBy(digest).agg(
        F.max(struct("page_id", *inherit)).alias("original")
    )
    joined_df = salted_join(
        revisits_df.select(digest, struct("*").alias("own")),
        originals_df,
        ["payload_digest"],
        "left",
    )
    resolved_df = joined_df.select(
        *(
            col("original" if name in inherit else "own")[name].alias(name)
            for name in records_df.columns
        ),
        col("original.page_id").alias("refers_to"),
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()


def _to_text_writer_batch(archive: bytearray) -> pa.RecordBatch:
    """Wrap an archive as a single row for Spark's text writer, which commits files safely on any file system.

    The writer appends a line separator, configured here as a zero byte. Every gzip member under 16 MiB uncompressed
    ends with a zero byte, so the archive's last byte is dropped and the writer restores it. If a larger member ends
    with a nonzero byte, an empty member is appended first.
    """
    if archive[-1]:
        archive += zlib.compress(b"", wbits=31)
    return pa.record_batch(
        {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
    )


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id, so revisits can derive their original's id and task retries reproduce it."""
    name = " ".join([_escape_uri(page["url"]), str(page["page_id"]), digest, date])
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _row_to_record(row: dict, date: str) -> bytes:
    original = row["original"]
    payload = row["payload"] or b""
    digest, length = (
        (row["digest"], row["length"])
        if original
        else (hashlib.sha1(payload).hexdigest(), len(payload))
    )
    block = warc_records.http_response(payload, length)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(row["url"]),
        "WARC-Payload-Digest": warc_records.format_warc_digest(digest),
        "WARC-Block-Digest": warc_records.format_warc_digest(
            hashlib.sha1(block).hexdigest()
        ),
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID: row["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": warc_records.REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return warc_records.encode_record(headers, block)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    payload = (
        warc_records.extract_http_payload(block)
        if headers["warc-type"] == "response"
        else None
    )
    digest_header = headers.get("warc-payload-digest")
    page_id = headers.get(_PAGE_ID.lower())
    return {
        "page_id": None if page_id is None else int(page_id),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": (
            warc_records.parse_warc_digest(digest_header)
            if payload is None
            else hashlib.sha1(payload).hexdigest()
        ),
        "payload": payload,
    }
