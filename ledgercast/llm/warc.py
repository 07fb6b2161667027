"""Read WARC (ISO 28500) web archives into a DataFrame with one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgercast.llm.arrays import CHUNK_BYTES

# Maps output column names to WARC header fields.
_WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_WARC_HEADER_FIELDS, pa.string())
    | {
        "status": pa.int32(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_HTTP_HEAD_PATTERN = re.compile(
    rb"HTTP/[\d.]+ +(\d{3})[^\n]*\n((?:[^\r\n][^\n]*\n?)*+)(?:\r?\n)?"
)
_ROW_BYTES = 1_000


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the WARC files under ``path``. Each file is read by one task and is limited to 2 GB."""
    return parse_archives(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse each plain or gzipped ``content`` value into records. Null or empty content yields no rows.

    Each record has the columns in ``_WARC_HEADER_FIELDS``. HTTP responses also have ``status``, ``http_headers`` as
    text and the body as ``payload``; for other records, the payload is the whole content block. Unparseable dates
    become null. A corrupt archive yields the records before the error, plus one row with only ``problem`` set.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in (
            record
            for batch in batches
            for content in batch["content"]
            for record in _iter_records(content.as_py())
        ):
            rows.append(record)
            buffered_bytes += len(record.get("payload", b"")) + _ROW_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    records = archives.select("content").mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("date", F.col("date").try_cast("timestamp"))


def _iter_records(archive: bytes | None) -> Iterator[dict]:
    stream = io.BytesIO(archive or b"")
    if archive and archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("a record does not start with WARC/")
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": str(error)}


def _parse_record(stream: BinaryIO) -> dict:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    length = int(fields["content-length"])
    if len(block := stream.read(length)) < length:
        raise ValueError("a record is cut off")
    record = {
        column: fields.get(field) for column, field in _WARC_HEADER_FIELDS.items()
    }
    if http_match := _HTTP_HEAD_PATTERN.match(block):
        headers = http_match[2].decode("latin-1")
        return record | {
            "status": int(http_match[1]),
            "http_headers": headers,
            "payload": block[http_match.end() :],
        }
    return record | {"payload": block}
