"""Random assignment of rows to buckets that fit in task memory, reproducible across runs and clusters."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from tiffin.llm.frames import text_size, pack_row
from tiffin.operators.frames import repeat_rows
from tiffin.operators.joins import broadcast_if_small, lookup
from tiffin.session import materialize

# Per-row memory overhead, excluding the text.
_ROW_BYTES = 64
# Identical rows are salted once they exceed this fraction of a bucket.
_HOT_KEY_FRACTION = 1 / 16


@dataclass(frozen=True)
class BucketedRows:
    """`rows` holds each input `row` with its hash (`draw`) and `bucket`. `counts` holds `bucket` and `copies` per hash."""

    rows: DataFrame
    counts: DataFrame
    buckets: int


def assign_random_buckets(
    docs: DataFrame, seed: int, bucket_bytes: int, min_buckets: int = 1
) -> BucketedRows:
    """Assign each row to a random bucket, using enough buckets to average `bucket_bytes` of text each.

    Assignment uses a seeded hash of the whole row, so it is independent of input order and partitioning and
    stable across task retries. Identical rows share a hash, which can cause skew. Each hot key is therefore
    collapsed to one row and a count, then expanded again with a salted hash per copy.
    """
    hashed = docs.select(pack_row(), (text_size() + _ROW_BYTES).alias("size"))
    hashed = hashed.withColumn("draw", _hash_row(docs, seed))
    key_stats = materialize(
        hashed.groupBy("draw").agg(
            F.count("*").alias("copies"), F.sum("size").alias("size")
        )
    )
    total_bytes, max_duplicate_bytes = key_stats.agg(
        F.sum("size"), F.max(F.when(F.col("copies") > 1, F.col("size")))
    ).first()
    num_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), min_buckets)
    hot_key_threshold = _HOT_KEY_FRACTION * (total_bytes or 0) / num_buckets

    rows = hashed.select("row", "draw")
    counts = key_stats.select("draw", "copies")
    if (max_duplicate_bytes or 0) > hot_key_threshold:
        is_hot_key = (F.col("copies") > 1) & (F.col("size") > hot_key_threshold)
        hot_keys = broadcast_if_small(
            key_stats.filter(is_hot_key).select(*counts.columns)
        )
        distinct_hot_rows = lookup(rows, hot_keys, "draw", "inner").dropDuplicates(
            ["draw"]
        )
        rows = lookup(rows, hot_keys, "draw", "anti").union(
            _salt_duplicates(distinct_hot_rows).select(*rows.columns)
        )
        counts = (
            key_stats.filter(~is_hot_key)
            .select(*counts.columns)
            .union(_salt_duplicates(hot_keys).select("draw", F.lit(1)))
        )
    bucket = F.pmod("draw", num_buckets)
    return BucketedRows(
        rows.withColumn("bucket", bucket),
        counts.select(bucket.alias("bucket"), "copies"),
        num_buckets,
    )


def _salt_duplicates(hot_keys: DataFrame) -> DataFrame:
    return repeat_rows(hot_keys, F.col("copies"), "copy", ["draw"]).withColumn(
        "draw", F.xxhash64("draw", "copy")
    )


def _hash_row(docs: DataFrame, seed: int) -> Column:
    """Hash the row using null flags and JSON-encoded nested values, since Spark's hash skips nulls and rejects maps."""
    hash_inputs = [F.lit(seed).cast("bigint")]
    for field in docs.schema:
        value = F.col("row")[field.name]
        is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        )
        hash_inputs += [
            value.isNull(),
            value if is_primitive else F.to_json(F.array(value)),
        ]
    return F.xxhash64(*hash_inputs)
