"""Helpers for creating, combining, repartitioning and expanding DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_STEPS_PER_CHUNK = 4096


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can prune joins and unions with it."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive processing. Large scans are unchanged.

    Only a small scan has at most one split per core, and most of those splits may contain no row group.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def repeat_rows(
    df: DataFrame,
    count: Column,
    index_col: str,
    partition_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Repeat each row `count` times, with a zero-based index in `index_col`.

    Long sequences are chunked and repartitioned first, so a row that spans centuries because of a
    mistyped year causes neither a huge array nor a straggler task. Chunks are partitioned by
    `partition_cols` (all columns by default) and their starting index.
    """
    last_index = (count - 1).cast("bigint")
    chunks_df = df.filter(count > 0).select(
        "*",
        last_index.alias("_last"),
        F.explode(F.sequence(F.lit(0), last_index, F.lit(_STEPS_PER_CHUNK))).alias(
            "_first"
        ),
    )
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism,
        *(partition_cols or df.columns),
        "_first",
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (_STEPS_PER_CHUNK - 1), F.col("_last"))
    )
    return repartitioned_df.withColumn(index_col, F.explode(indices)).drop(
        "_first", "_last"
    )
