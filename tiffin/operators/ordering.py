"""Skew-tolerant ranking, row numbering and running aggregates.

A plain window function sends a whole group to one task. These operators stay distributed, so
use them whenever group size is unbounded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import materialize

_BLOCK_COLUMN = "_block"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark plans this pattern as a window group limit on both sides of the shuffle: each task sends at
    most `n` rows per key, so hot keys are pruned before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_per_key(df, key_cols, [F.desc(name) for name in order_by])


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers ordered by `order_by`, which must have no ties.

    Each range partition is numbered independently. Only the row count of each partition is
    collected to the driver, to compute the partition offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        .withColumn(
            output_col,
            F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK),
        )
    )
    row_counts = dict(partitioned_df.groupBy(_BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    return partitioned_df.withColumn(
        output_col, F.lit(list(offsets))[F.col(_BLOCK_COLUMN)] + F.col(output_col)
    ).drop(_BLOCK_COLUMN)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the strictly preceding or following rows in a group; null if there are none."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, group_cols: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*group_cols).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per group, ordered by `order_by`, which must have no ties within a group.

    Rows are split into range partitions of similar size by (`group_cols`, `order_by`), so a skewed group
    spans many partitions. Each partition is aggregated locally, then combined with the group's carry-over
    from other partitions, which is computed from one partial aggregate per group and partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
    )
    subgroup_cols = [*group_cols, _BLOCK_COLUMN]

    partial_aggs_df = partitioned_df.groupBy(*subgroup_cols).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover_df = partial_aggs_df.select(
        F.struct(*subgroup_cols).alias("_piece"),
        F.count("*").over(Window.partitionBy(*group_cols)).alias("_pieces"),
        F.struct(
            *(
                agg.over(F.col(name), group_cols, [_BLOCK_COLUMN]).alias(name)
                for name, agg in aggregates.items()
            )
        ).alias("_carried"),
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    spanning_df = F.broadcast(carryover_df.filter(F.col("_pieces") > 1))

    local_aggs_df = partitioned_df.withColumns(
        {
            name: agg.over(agg.value, subgroup_cols, order_by)
            for name, agg in aggregates.items()
        }
    )
    combined_cols = {
        name: agg.combine(F.col(name), F.col("_carried")[name])
        for name, agg in aggregates.items()
    }
    joined_df = local_aggs_df.join(
        spanning_df, F.struct(*subgroup_cols) == F.col("_piece"), "left"
    )
    return joined_df.withColumns(combined_cols).drop(
        _BLOCK_COLUMN, *spanning_df.columns
    )
