"""Corpus shuffling and sharding using a two-pass external shuffle.

The first pass distributes rows uniformly into buckets that fit in memory. The second shuffles each bucket
with Fisher-Yates and writes it. Concatenating the buckets gives a uniformly random permutation of the
corpus (Rao, 1961; Sandelius, 1962), and the shards are equal-sized contiguous ranges of that permutation.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.frames import get_shuffle_partitions, unpack_row
from tiffin.llm.scatter import assign_random_buckets
from tiffin.llm.tasks import prepare_session, iter_groups

# Gives enough parallelism even for a small corpus. Fixed because the output order depends on it.
_MIN_BUCKETS = 1024


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to `shard=N` partitions under a new path and read it back.

    Reading a shard's Parquet files in filename order yields its rows in slot order.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Assign each row a `shard` and a consecutive, zero-based `slot` within it. Shard sizes differ by at most one row.

    The order depends only on the rows, the seed and `bucket_bytes`. Every row gets its own slot, including
    duplicates and rows with nulls; an oversized text just enlarges its bucket. Existing shard or slot
    columns are overwritten, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    prepare_session(docs.sparkSession)
    bucketed = assign_random_buckets(docs, seed, bucket_bytes, _MIN_BUCKETS)

    # Each partition holds a contiguous range of buckets, so per-partition row counts determine the global offsets.
    num_buckets = bucketed.buckets
    num_partitions = min(get_shuffle_partitions(docs.sparkSession), bucketed.buckets)
    partition_id = F.expr(f"int(bucket * {num_partitions} div {num_buckets})")
    partition_sizes = dict(
        bucketed.counts.groupBy(partition_id).agg(F.sum("copies")).collect()
    )
    *partition_offsets, total_rows = accumulate(
        (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=0
    )
    shard_offsets = np.array(
        [-(-shard * total_rows // num_shards) for shard in range(num_shards)]
    )

    def shuffle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_emitted = 0
        for bucket, rows in iter_groups(batches, "bucket"):
            positions = (
                partition_offsets[bucket * num_partitions // num_buckets]
                + rows_emitted
                + np.arange(len(rows))
            )
            shard_ids = np.searchsorted(shard_offsets, positions, side="right") - 1
            shuffled = rows["row"].take(fisher_yates(len(rows), (seed % 2**64, bucket)))
            yield pa.record_batch(
                {
                    "row": shuffled,
                    "shard": shard_ids.astype("i4"),
                    "slot": positions - shard_offsets[shard_ids],
                }
            )
            rows_emitted += len(rows)

    sorted_rows = bucketed.rows.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("bucket", "draw")
    output_schema = (
        sorted_rows.select("row").schema.add("shard", "integer").add("slot", "long")
    )
    return unpack_row(
        sorted_rows.mapInArrow(shuffle_buckets, output_schema),
        shard=F.col("shard"),
        slot=F.col("slot"),
    )


def fisher_yates(count: int, seed: tuple[int, ...]) -> list[int]:
    """Return a uniformly random permutation of `range(count)`. Uses raw bits, which are stable across NumPy versions."""
    permutation = list(range(count))
    for i, bits in zip(
        range(count - 1, 0, -1), np.random.PCG64(seed).random_raw(count).tolist()
    ):
        j = bits * (i + 1) >> 64
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation
