"""WARC payload deduplication: duplicate captures become revisit records that reference the original.

Only headers are shuffled, keyed by payload digest. The resulting revisits are grouped by archive, and a single
task rewrites each archive as a stream. Payloads are never shuffled, and nothing is broadcast.
"""

from collections.abc import Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import warc
from tiffin.llm.frames import get_shuffle_partitions
from tiffin.llm.warc import Record
from tiffin.operators.joins import lookup
from tiffin.operators.ordering import first_per_key
from tiffin.session import materialize, make_scratch_path
from tiffin.storage.files import Folder

MIN_BYTES = 1000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID_FIELDS = (
    "warc-record-id",
    "warc-refers-to",
    "warc-concurrent-to",
    "warc-warcinfo-id",
)


def archive_pages(pages: DataFrame, path: str, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Write pages to deduplicated archives and return the archives. See `warc.write_pages` and `deduplicate`."""
    raw_archives = warc.write_pages(
        pages, make_scratch_path(pages.sparkSession, "captures"), level=1
    )
    return deduplicate(raw_archives, path, min_bytes)


def deduplicate(
    archives: DataFrame,
    path: str,
    min_bytes: int = MIN_BYTES,
    compression_level: int = 6,
) -> DataFrame:
    """Deduplicate payloads of at least `min_bytes`, writing the archives to a new folder and returning them.

    The response with the highest page_id (nulls last) is kept, with ties broken by archive and record order.
    Existing revisits are redirected to it; those without a SHA-1 inherit the digest of the response they
    reference. All records get new ids, and cross-references are updated to match. A revisit whose payload
    is not in any of the archives keeps its existing reference.
    """
    archives = archives.select("archive").distinct()
    output_uri = Folder(archives.sparkSession, path).uri()
    records = _with_original(materialize(warc.read_records(archives)))
    is_original = (F.col("archive") == F.col("original.archive")) & (
        F.col("place") == F.col("original.place")
    )
    is_duplicate = (
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_bytes)
        & ~is_original
    )
    is_resolved = (F.col("record_type") == "revisit") & F.col("original").isNotNull()
    revisits = records.filter(is_duplicate | is_resolved).select(
        "archive", "place", "original"
    )

    def rewrite_archive(
        key: tuple[pa.Scalar, ...], archive_revisits: pa.Table
    ) -> pa.Table:
        archive = key[0].as_py()
        originals = dict(
            zip(archive_revisits["place"].to_pylist(), archive_revisits["original"])
        )
        stem = PurePosixPath(archive).name.partition(".warc")[0]
        return pa.table(
            warc.write_archive(
                output_uri,
                stem,
                _rewrite_records(archive, originals),
                compression_level,
            )
        )

    # An explicit partition count stops Spark from coalescing these partitions, which are small but expensive to process.
    rewrite_plan = revisits.unionByName(archives, allowMissingColumns=True)
    by_archive = rewrite_plan.repartition(
        4 * get_shuffle_partitions(archives.sparkSession), "archive"
    ).groupBy("archive")
    return materialize(by_archive.applyInArrow(rewrite_archive, "archive string"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate `payload_bytes` and `refers_to` for each revisit in the output of `warc.read_records`.

    These are the original response's payload size and page_id. Both are null if no response has the payload.
    """
    is_revisit = F.col("record_type") == "revisit"
    resolved_cols = {
        "payload_bytes": F.when(is_revisit, F.col("original.payload_bytes")).otherwise(
            F.col("payload_bytes")
        ),
        "refers_to": F.when(is_revisit, F.col("original.page_id")),
    }
    return (
        _with_original(materialize(records)).withColumns(resolved_cols).drop("original")
    )


def _with_original(records: DataFrame) -> DataFrame:
    """Add the header of the response that holds each record's payload. Each task shuffles one candidate per digest."""
    responses = records.filter(F.col("record_type") == "response")
    originals = first_per_key(
        responses,
        ["payload_digest"],
        [F.desc_nulls_last("page_id"), "archive", "place"],
    )
    header = F.struct(
        "archive",
        "place",
        "record_id",
        "url",
        "date",
        "page_id",
        "payload_digest",
        "payload_bytes",
    )
    with_digests = _with_named_digests(records, responses)
    return lookup(
        with_digests,
        originals.select("payload_digest", header.alias("original")),
        "payload_digest",
    )


def _with_named_digests(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill in the referenced response's SHA-1 for revisits with a missing or non-SHA-1 digest."""
    missing_digest = records.filter("payload_digest IS NULL").drop("payload_digest")
    if missing_digest.isEmpty():
        return records
    by_id = responses.groupBy(F.col("record_id").alias("refers_to_record"))
    backfilled = lookup(
        missing_digest,
        by_id.agg(F.min("payload_digest").alias("payload_digest")),
        "refers_to_record",
    )
    return records.filter("payload_digest IS NOT NULL").unionByName(backfilled)


def _rewrite_records(
    archive: str, originals: dict[int, pa.StructScalar]
) -> Iterator[Record]:
    for position, record in enumerate(warc.iter_records(archive)):
        is_dangling = record.get("WARC-Type") == "revisit" and position not in originals
        if position in originals:
            record = _as_revisit(record, originals[position].as_py())
        keys = (
            key
            for key in _RECORD_ID_FIELDS
            if not (is_dangling and key == "warc-refers-to")
        )
        id_fields = filter(None, map(record.fields.get, keys))
        yield record.changed(
            {
                name: [warc.record_id(old_id) for old_id in values]
                for name, values in id_fields
            }
        )


def _as_revisit(record: Record, original: dict) -> Record:
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": record.get("WARC-Profile") or _PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": warc.format_warc_digest(original["payload_digest"]),
    }
    return record.changed(fields, block=record.head_and_payload()[0])
