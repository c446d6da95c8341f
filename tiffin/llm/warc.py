"""Read and write WARC archives (ISO 28500).

A set of archives is represented as a DataFrame with their URIs in the `archive` column. Each archive is streamed
record by record by a single task. Each record is written as a separate gzip member, as web archive tools expect.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.files import repartition_file_listing, open_stream, publish
from tiffin.llm.tasks import SLICE_BYTES, prepare_session, slice_by_bytes
from tiffin.session import materialize
from tiffin.storage.files import Folder

PAGE_ID_HEADER = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 4096
_HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to_record": "WARC-Refers-To",
    "page_id": PAGE_ID_HEADER,
}


@dataclass(frozen=True)
class Record:
    """A WARC record. `fields` maps lowercase header names to (original name, values); `block` holds the content."""

    fields: dict[str, tuple[str, list[str]]]
    block: bytes

    def get(self, name: str) -> str | None:
        entry = self.fields.get(name.lower())
        return entry[1][0] if entry else None

    def changed(
        self, fields: dict[str, str | list[str] | None], block: bytes | None = None
    ) -> "Record":
        """Return a copy with the given fields set, or removed if None. A new block updates the length and digest."""
        if block is not None:
            fields = fields | {
                "WARC-Block-Digest": format_warc_digest(sha1_hex(block)),
                "Content-Length": str(len(block)),
            }
        updates = {
            name.lower(): (name, [value] if isinstance(value, str) else value)
            for name, value in fields.items()
        }
        merged = {
            key: entry for key, entry in (self.fields | updates).items() if entry[1]
        }
        return Record(merged, self.block if block is None else block)

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP head (status line and headers) and payload. The head is empty if not HTTP."""
        if not (self.get("Content-Type") or "").lower().startswith("application/http"):
            return b"", self.block
        head_end = (
            match.end()
            if (match := _END_OF_HTTP_HEAD.search(self.block))
            else len(self.block)
        )
        return self.block[:head_end], self.block[head_end:]

    def declared_sha1(self) -> str | None:
        """Return the WARC-Payload-Digest header as hex, or None if it is not a valid SHA-1."""
        algorithm, _, value = (
            (self.get("WARC-Payload-Digest") or "").lower().partition(":")
        )
        if algorithm == "sha1" and re.fullmatch("[a-z2-7]{32}", value):
            return base64.b32decode(value.upper()).hex()
        return (
            value
            if algorithm == "sha1" and re.fullmatch("[0-9a-f]{40}", value)
            else None
        )

    def to_bytes(self) -> bytes:
        lines = (
            f"{name}: {value}"
            for name, values in self.fields.values()
            for value in values
        )
        return (
            "\r\n".join(["WARC/1.1", *lines]).encode()
            + _BLANK_LINE
            + self.block
            + _BLANK_LINE
        )


def sha1_hex(content: bytes) -> str:
    return hashlib.sha1(content).hexdigest()


def format_warc_digest(sha1: str) -> str:
    """Convert a hex SHA-1 to the `sha1:<base32>` format used in WARC headers."""
    return f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"


def record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def iter_records(archive: str) -> Iterator[Record]:
    """Yield the records of a plain or compressed archive. Corrupt input raises ValueError, or OSError from gzip."""
    with io.BufferedReader(open_stream(archive), 1 << 20) as stream:
        for version in filter(bytes.strip, stream):
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{archive} has {version[:40]!r} where a record should begin"
                )
            fields: dict[str, tuple[str, list[str]]] = {}
            values = [""]
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t":
                    values[-1] += " " + line.strip(" \t")
                else:
                    name, _, value = line.partition(":")
                    values = fields.setdefault(name.lower(), (name, []))[1]
                    values.append(value.strip(" \t"))
            length = Record(fields, b"").get("Content-Length") or ""
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise ValueError(
                    f"{archive} has a record that is cut off or has no length"
                )
            yield Record(fields, block)


def write_archive(
    folder_uri: str, stem: str, records: Iterable[Record], level: int
) -> pa.RecordBatch:
    """Write one archive at the given gzip level and return a single-row batch with its URI."""
    members = (zlib.compress(record.to_bytes(), level, wbits=31) for record in records)
    return pa.record_batch(
        {"archive": [f"{folder_uri}/{publish(folder_uri, stem, '.warc.gz', members)}"]}
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the WARC archives under `path`."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("archive"))


def read_records(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """Return each record's `archive`, index (`place`), main headers, `payload_bytes` and `payload_digest`.

    The digest is the hex SHA-1 of the payload. Revisit records have no payload, so they use the declared digest
    and a null size. The `payload` column is only included if `payloads` is True.
    """
    schema = pa.schema(
        {"archive": pa.string(), "place": pa.int64()}
        | dict.fromkeys([*_HEADER_COLUMNS, "payload_digest"], pa.string())
        | {"payload_bytes": pa.int64()}
        | ({"payload": pa.binary()} if payloads else {})
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            archive for batch in batches for archive in batch["archive"].to_pylist()
        ):
            for index, record in enumerate(iter_records(archive)):
                rows.append(
                    {"archive": archive, "place": index, **_record_to_row(record)}
                )
                buffered_bytes += len(record.block)
                if buffered_bytes >= SLICE_BYTES or len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    prepare_session(archives.sparkSession)
    records = repartition_file_listing(archives.select("archive")).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def _record_to_row(record: Record) -> dict:
    row = {column: record.get(header) for column, header in _HEADER_COLUMNS.items()}
    if row["record_type"] == "revisit":
        return row | {"payload_digest": record.declared_sha1()}
    _, payload = record.head_and_payload()
    return row | {
        "payload_digest": sha1_hex(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def write_pages(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = 256 << 20,
    level: int = 6,
) -> DataFrame:
    """Write a response record for each (`page_id`, `url`, `html`) row and return the archive URIs.

    A null html becomes an empty payload, a null url becomes `about:blank`, and a null page_id omits the header.
    Spaces and control characters in a url are percent-encoded. Rows are not deduplicated. Output rolls over to a
    new archive after the record that reaches `archive_bytes` before compression. Other columns are ignored, and
    empty input produces no archives.
    """
    folder = Folder(pages.sparkSession, path).uri()
    date = f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = f"part-{TaskContext.get().partitionId():06d}"
        rows = (
            row
            for batch in batches
            for chunk in slice_by_bytes(batch)
            for row in chunk.to_pylist()
        )
        records = (
            _build_response_record(f"{folder}/{prefix}/{index}", date, **row)
            for index, row in enumerate(rows)
        )
        for file_index, first in enumerate(records):
            yield write_archive(
                folder,
                f"{prefix}-{file_index:04d}",
                _take_up_to_bytes(chain([first], records), archive_bytes),
                level,
            )

    prepare_session(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    page_payloads = pages.select(F.col("page_id").cast("string"), "url", payload)
    return materialize(page_payloads.mapInArrow(write_partition, "archive string"))


def _take_up_to_bytes(
    records: Iterator[Record], remaining_bytes: int
) -> Iterator[Record]:
    for record in records:
        yield record
        remaining_bytes -= len(record.block)
        if remaining_bytes <= 0:
            return


def _build_response_record(
    name: str, date: str, page_id: str | None, url: str | None, payload: bytes
) -> Record:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(f"{name}/{date}"),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": format_warc_digest(sha1_hex(payload)),
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return Record({}, b"").changed(fields, http_head.encode() + _BLANK_LINE + payload)
