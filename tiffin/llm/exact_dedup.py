"""Exact deduplication by Grace hashing.

Texts are hash-partitioned into buckets, and each bucket is loaded into an open-addressing hash table. Overflow
is spilled to files and repartitioned with a new seed until none remains. Hashes only identify candidates:
duplicates are confirmed by a byte-for-byte comparison.

To handle skew, each input batch is first pre-aggregated with the same kind of table. Even a text that makes up a
third of the corpus is shuffled only once per batch; its other rows join to the result on a key of bounded frequency.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.frames import get_shuffle_partitions, spilled, text_size, pack_row
from tiffin.llm.tasks import apply_arrow_udf, slice_by_bytes
from tiffin.operators.frames import union_all
from tiffin.operators.joins import broadcast_if_small, lookup

Normaliser = Callable[[pa.Array], pa.Array]

BUCKET_BYTES = 32 << 20

# A record represents the rows with equal text in one input batch. It takes its row number and doc_id from the
# row with the largest doc_id.
_RECORD_FIELDS = dict.fromkeys(
    ["record", "doc_id", "copies", "hash", "size"], pa.int64()
) | {"text": pa.string()}
_DEDUP_RESULT_FIELDS = dict.fromkeys(
    ["record", "keep_record", "keep_id", "group_size"], pa.int64()
) | {"text_sha256": pa.string()}
_OUTPUT_SCHEMA = pa.schema(_RECORD_FIELDS | _DEDUP_RESULT_FIELDS)
# Memory overhead per record, excluding its text.
_RECORD_BYTES = 128
_EMPTY_SLOT = -1


def build_exact_duplicate_report(
    docs: DataFrame,
    normalise: Normaliser = pc.ascii_lower,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` flag and the `text_sha256` of its normalised text.

    Texts are duplicates if they are identical after `normalise`; null is treated as empty. Exactly one row is kept
    per group: the one with the largest doc_id, with nulls last and ties broken arbitrarily. Other columns are
    ignored, and empty input yields empty output. Each hash table accepts new texts until it holds `bucket_bytes`,
    and always accepts at least one text regardless of size.
    """
    rows, dedup_results = _find_duplicates(
        docs.select("doc_id", "text"), normalise, bucket_bytes
    )
    return lookup(
        rows.select("row.doc_id", "number", "record"), dedup_results, "record", "inner"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("number") == F.col("keep_record")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = pc.ascii_lower,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the rows that `build_exact_duplicate_report` marks as kept, with all their columns."""
    rows, dedup_results = _find_duplicates(docs, normalise, bucket_bytes)
    duplicates = broadcast_if_small(
        dedup_results.where("record != keep_record").select("record")
    )
    return lookup(rows.where("number = record"), duplicates, "record", "anti").select(
        "row.*"
    )


def find_first_occurrences(hashes: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return the index of each text's first occurrence.

    Uses a linear-probing hash table with a load factor of at most 0.5. Each probe step is vectorised across texts.
    """
    slots = np.full(1 << (2 * len(hashes)).bit_length(), _EMPTY_SLOT)
    first_indices = np.arange(len(hashes))
    pending = first_indices.copy()
    probes = hashes % len(slots)
    while len(pending):
        is_empty = slots[probes] == _EMPTY_SLOT
        insert_slots, insert_indices = np.unique(probes[is_empty], return_index=True)
        slots[insert_slots] = pending[is_empty][insert_indices]
        candidates = slots[probes]
        is_resolved = candidates == pending
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[candidates] == hashes[pending])
        )
        is_resolved[hash_matches] = pc.equal(
            texts.take(candidates[hash_matches]), texts.take(pending[hash_matches])
        )
        first_indices[pending[is_resolved]] = candidates[is_resolved]
        pending = pending[~is_resolved]
        probes = (probes[~is_resolved] + 1) % len(slots)
    return first_indices


def _find_duplicates(
    docs: DataFrame, normalise: Normaliser, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each `row` with its `number` and `record` ids, and the deduplication result for each record.

    The rows are materialised so that the generated ids stay stable.
    """
    numbered = docs.select(
        pack_row(),
        F.monotonically_increasing_id().alias("number"),
        (text_size() + _RECORD_BYTES).alias("size"),
    )
    doc_id = F.col("row.doc_id").cast("bigint").alias("doc_id")
    batch_record = apply_arrow_udf(
        partial(_preaggregate_batch, normalise),
        F.struct("number", doc_id, F.col("row.text").alias("text")),
        "record bigint, copies bigint, hash bigint",
        bucket_bytes,
    )
    rows = spilled(
        numbered.withColumn("own", batch_record).select(*numbered.columns, "own.*"),
        "dedup-rows",
    )
    records = rows.where("number = record").select(
        "record", doc_id, "copies", "hash", "size", "row.text"
    )
    return rows, _resolve_records(records, normalise, bucket_bytes)


def _resolve_records(
    records: DataFrame, normalise: Normaliser, bucket_bytes: int
) -> DataFrame:
    """Deduplicate records by hash bucket, repartitioning the overflow until every record is resolved."""
    spark = records.sparkSession

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _resolve_bucket(batches, normalise, bucket_bytes)

    pass_outputs = [
        spark.createDataFrame([], from_arrow_schema(_OUTPUT_SCHEMA)).limit(0)
    ]
    while pending_bytes := records.agg(F.sum("size")).first()[0]:
        # Target half-full buckets, with many buckets per task to balance the load.
        num_buckets = max(
            math.ceil(2 * pending_bytes / bucket_bytes),
            16 * get_shuffle_partitions(spark),
        )
        bucketed = records.withColumn(
            "bucket", F.pmod(F.xxhash64("hash", F.lit(len(pass_outputs))), num_buckets)
        )
        pass_outputs.append(
            spilled(
                bucketed.groupBy("bucket").applyInArrow(
                    resolve, pass_outputs[0].schema
                ),
                "dedup-buckets",
            )
        )
        records = pass_outputs[-1].where("group_size IS NULL").select(*_RECORD_FIELDS)
    return (
        union_all(pass_outputs)
        .where("group_size IS NOT NULL")
        .select(*_DEDUP_RESULT_FIELDS)
    )


def _preaggregate_batch(normalise: Normaliser, rows: pa.StructArray) -> pa.StructArray:
    texts = normalise(rows.field("text").fill_null(""))
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text_bytes), np.uint64).view(
        np.int64
    )
    _, group_ids, group_sizes = np.unique(
        find_first_occurrences(hashes, texts), return_inverse=True, return_counts=True
    )
    record_ids = rows.field("number").take(
        _argmax_per_group(group_ids, rows.field("doc_id"))[group_ids]
    )
    return pa.StructArray.from_arrays(
        [record_ids, group_sizes[group_ids], hashes], ["record", "copies", "hash"]
    )


def _argmax_per_group(group_ids: np.ndarray, doc_ids: pa.Array) -> np.ndarray:
    """Return the index of the largest doc_id in each group. Group ids must be contiguous and start at 0."""
    sorted_indices = pc.array_sort_indices(
        doc_ids, order="descending", null_placement="at_end"
    ).to_numpy()
    return sorted_indices[np.unique(group_ids[sorted_indices], return_index=True)[1]]


def _resolve_bucket(
    batches: Iterable[pa.RecordBatch], normalise: Normaliser, bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield deduplication results for records whose text fits in the hash table, and overflow records unchanged."""
    hashes, texts = np.empty(0, np.int64), pa.array([], pa.large_string())
    resolved_batches = []
    for batch in (
        chunk
        for input_batch in batches
        for chunk in slice_by_bytes(
            input_batch.drop_columns("bucket"), bucket_bytes // 4
        )
    ):
        num_entries = len(texts)
        is_full = (
            texts.nbytes + _RECORD_BYTES * len(texts) > bucket_bytes and len(texts) > 0
        )
        hashes = np.concatenate([hashes, batch["hash"].to_numpy()])
        texts = pa.concat_arrays(
            [texts, normalise(batch["text"].fill_null("")).cast(texts.type)]
        )
        unique_indices, entry_ids = np.unique(
            find_first_occurrences(hashes, texts), return_inverse=True
        )
        unique_indices = unique_indices[:num_entries] if is_full else unique_indices
        entry_ids = entry_ids[num_entries:]
        hashes, texts = hashes[unique_indices], texts.take(unique_indices)

        in_table = entry_ids < len(unique_indices)
        resolved_batches.append(
            batch.select(["record", "doc_id", "copies"])
            .append_column("entry", entry_ids)
            .filter(in_table)
        )
        if not in_table.all():
            yield _to_output_batch(batch.filter(~in_table))

    records = pa.concat_batches(resolved_batches)
    entry_ids = records["entry"].to_numpy()
    canonical_records = records.take(
        _argmax_per_group(entry_ids, records["doc_id"])[entry_ids]
    )
    digests = pa.array(hashlib.sha256(text.as_buffer()).hexdigest() for text in texts)
    dedup_results = {
        "record": records["record"],
        "keep_record": canonical_records["record"],
        "keep_id": canonical_records["doc_id"],
        "group_size": np.bincount(entry_ids, records["copies"]).astype(np.int64)[
            entry_ids
        ],
        "text_sha256": digests.take(entry_ids),
    }
    yield _to_output_batch(pa.record_batch(dedup_results))


def _to_output_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = dict(zip(rows.column_names, rows.columns))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(rows), field.type))
            for field in _OUTPUT_SCHEMA
        ],
        _OUTPUT_SCHEMA,
    )
