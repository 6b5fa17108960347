"""Read and write web archives (WARC 1.1, ISO 28500) with payload deduplication.

Records are rows that follow :data:`RECORD_SCHEMA`. A record that duplicates an earlier payload
becomes a ``revisit``, which has only headers and references the original ``response``.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visitflow import files
from visitflow.llm.corpus import read_table, materialize_shared
from visitflow.llm.ragged import SLICE_BYTES, split_batches
from visitflow.operators.joins import lookup_join
from visitflow.workspace import new_temp_path

MIN_REVISIT_BYTES = 100
DEFAULT_WARC_DATE = "1970-01-01T00:00:00Z"

# Maps column names to WARC header field names.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
_PAGE_ID_FIELD = "X-Page-ID"
RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        *((name, pa.string()) for name in _HEADER_FIELDS),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)
_HTML_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(payload, 256))


def build_response_records(
    pages: DataFrame, date: str = DEFAULT_WARC_DATE
) -> DataFrame:
    """Build a response record for each (page_id, url, html) row; other columns are ignored.

    The payload is the UTF-8 encoded HTML (empty if null), and a null url becomes ``about:blank``.
    Record ids are derived from the row, so task retries and duplicate rows produce the same ids.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    row_hash = F.md5(
        F.to_json(F.struct("page_id", "url", F.lit(date), F.xxhash64(payload)))
    )
    uuid = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    columns = {
        "page_id": F.col("page_id").cast("long"),
        "record_type": F.lit("response"),
        "record_id": uuid,
        "date": F.lit(date),
        "url": F.coalesce("url", F.lit("about:blank")),
        "payload_digest": _digest(payload),
        "content_type": F.lit("application/http;msgtype=response"),
        "http_head": F.lit(_HTML_RESPONSE_HEADERS),
        "payload": payload,
    }
    null_string = F.lit(None).cast("string")
    return pages.select(
        *(columns.get(name, null_string).alias(name) for name in RECORD_SCHEMA.names)
    )


def deduplicate_records(
    records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Convert responses to revisits when an earlier response has the same ``payload_digest``.

    The original is the first response ordered by page id (nulls last), date and record id. Exact
    duplicates of the original remain responses, as do payloads smaller than ``min_bytes`` and
    responses without a digest. Only headers are shuffled by digest.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.octet_length("payload") >= min_bytes
    )
    header = F.struct(F.col("page_id").isNull(), "page_id", "date", "record_id", "url")
    headers = materialize_shared(
        records.where(is_eligible).select("payload_digest", header.alias("header"))
    )
    originals = (
        headers.groupBy("payload_digest")
        .agg(F.min("header").alias("original"), F.count("*").alias("copies"))
        .where(F.col("payload_digest").isNotNull() & (F.col("copies") > 1))
    )
    revisits = materialize_shared(
        lookup_join(headers, originals, ["payload_digest"])
        .where(F.col("header.record_id") != F.col("original.record_id"))
        .select("header.record_id", "payload_digest", "original")
        .distinct()
    )
    is_revisit = F.col("original").isNotNull()
    revisit_values = {
        "record_type": F.lit("revisit"),
        "refers_to_record": F.col("original.record_id"),
        "refers_to_url": F.col("original.url"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(b""),
    }
    updates = {
        name: F.when(is_revisit, value).otherwise(F.col(name))
        for name, value in revisit_values.items()
    }
    join_keys = ["record_id", "payload_digest"]
    joined = lookup_join(
        records.select(*RECORD_SCHEMA.names), revisits, join_keys, "left"
    )
    return joined.withColumns(updates).select(*RECORD_SCHEMA.names)


def resolve_revisit_records(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns``, such as ``payload``, from its original response.

    Adds ``refers_to``, the page id of that response. Responses are joined by digest, so revisits
    resolve across archives and after repeated deduplication. If several responses match, the
    smallest page id is used. Unmatched revisits get nulls.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit)
    revisit_digests = revisits.select("payload_digest").dropna().distinct()
    responses = records.where(F.col("record_type") == "response")
    originals = (
        lookup_join(responses, revisit_digests, ["payload_digest"], "left_semi")
        .groupBy("payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            *(F.first(name).alias(name) for name in columns),
        )
    )
    resolved = lookup_join(
        revisits.drop("refers_to", *columns), originals, ["payload_digest"], "left"
    )
    non_revisits = records.where(~is_revisit.eqNullSafe(True))
    return non_revisits.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )


def _serialize_record(record: dict) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {field: record[name] for name, field in _HEADER_FIELDS.items()}
    fields["WARC-Profile"] = (
        _REVISIT_PROFILE if record["record_type"] == "revisit" else None
    )
    fields |= {_PAGE_ID_FIELD: record["page_id"], "Content-Length": len(block)}
    lines = [
        f"{field}: {value}" for field, value in fields.items() if value is not None
    ]
    escaped_lines = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    )
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


def write_archives(
    records: DataFrame, output_dir: str, records_per_file: int = 5_000
) -> None:
    """Write ``.warc.gz`` files to a new directory, with one gzip member per record.

    Uses Spark's text writer, which supports any file system and commits each task once, even with
    retries. Control characters in header values are percent-encoded. The reader loads each
    compressed file into memory, so choose ``records_per_file`` based on page size.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            members = [
                zlib.compress(_serialize_record(record), 1, wbits=31)
                for record in batch.to_pylist()
            ]
            # The writer appends a NUL separator to each row, which replaces the member's last byte.
            # That is the high byte of the uncompressed size, which is zero below 16 MiB. Larger
            # members get an empty member appended so that they also end in zero.
            terminated = (
                member + zlib.compress(b"", wbits=31) if member[-1] else member
                for member in members
            )
            yield pa.record_batch(
                {"value": pa.array([member[:-1] for member in terminated], pa.binary())}
            )

    members = records.select(*RECORD_SCHEMA.names).mapInArrow(compress, "value binary")
    writer = members.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    for name in files.list_names(records.sparkSession, output_dir):
        fs, part_path = files.resolve_hadoop_path(
            records.sparkSession, f"{output_dir}/{name}"
        )
        archive_path = f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        fs.rename(
            part_path, files.resolve_hadoop_path(records.sparkSession, archive_path)[1]
        )


def _parse_records(archive: BinaryIO) -> Iterator[dict]:
    for version in archive:
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:40]!r}")
        raw_headers = b"".join(iter(lambda: archive.readline() or b"\r\n", b"\r\n"))
        unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
        header_parts = (line.partition(":") for line in unfolded.split("\r\n"))
        fields = {field.lower(): value.strip(" \t") for field, _, value in header_parts}
        block = archive.read(size := int(fields["content-length"]))
        if len(block) != size:
            raise ValueError("the last record is cut off")
        record = {
            name: fields.get(field.lower()) for name, field in _HEADER_FIELDS.items()
        }
        http_head, payload = b"", block
        if (record["content_type"] or "").startswith("application/http"):
            http_headers, blank_line, payload = block.partition(b"\r\n\r\n")
            http_head = http_headers + blank_line
        page_id = fields.get(_PAGE_ID_FIELD.lower())
        record["page_id"] = int(page_id) if page_id else None
        yield record | {"http_head": http_head, "payload": payload}


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all WARC files in a directory, gzipped or not. A corrupt archive fails the job."""

    def parse_archive(path: str, content: bytes) -> Iterator[dict]:
        stream = io.BytesIO(content)
        try:
            yield from _parse_records(
                gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
            )
        except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
            raise ValueError(f"{path} is no valid web archive: {error!r}") from error

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for record in parse_archive(path.as_py(), content.as_py()):
                    records.append(record)
                    if (
                        buffered_bytes := buffered_bytes + len(record["payload"]) + 500
                    ) > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return files.mapInArrow(parse_files, from_arrow_schema(RECORD_SCHEMA))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated archives, read them back and return per-record metadata.

    The archives remain in ``output_dir``, by default a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_temp_path(spark, "archives")
    write_archives(
        deduplicate_records(
            build_response_records(read_table(spark, data_dir, "pages"))
        ),
        output_dir,
    )
    response_digest = F.when(
        F.col("record_type") == "response", _digest(F.col("payload"))
    )
    headers = read_archives(spark, output_dir).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        response_digest.otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
    )
    resolved = resolve_revisit_records(materialize_shared(headers), "payload_bytes")
    return resolved.withColumn(
        "payload_digest", F.substring_index("payload_digest", ":", -1)
    )
