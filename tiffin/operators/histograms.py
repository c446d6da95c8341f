"""Compute exact percentiles and ranks from value counts.

Pre-aggregating leaves one row per distinct value in a group, such as one per whole minute,
so the window partition stays small even if the group holds most of the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each value's count (`rows`), cumulative count (`rows_up_to`) and group total (`rows_in_group`).

    Any `extra_aggs` are also computed per group and value.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("rows"), *extra_aggs
    )
    group_window = Window.partitionBy(*group_cols)
    return counts_df.withColumns(
        {
            "rows_up_to": F.sum("rows").over(group_window.orderBy(value_col)),
            "rows_in_group": F.sum("rows").over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile of a histogram group, with `percent` from 0 to 100."""
    return F.min(
        F.when(
            F.col("rows_up_to") * 100 >= F.col("rows_in_group") * percent,
            F.col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Return the median of a histogram group, averaging the two middle values if the row count is even."""
    upper_median = F.min(
        F.when(F.col("rows_up_to") * 2 > F.col("rows_in_group"), F.col(value_col))
    )
    return (percentile(value_col, 50) + upper_median) / 2


def mean(value_col: str) -> Column:
    """Return the mean of a histogram group, weighted by row count."""
    return F.sum(F.col(value_col).cast("double") * F.col("rows")) / F.sum("rows")
