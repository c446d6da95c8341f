"""Mergeable quantile sketches stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, VLDB 2019): a histogram with logarithmically spaced bins that bounds
the relative error of every quantile. Sketches merge by summing counts, so Spark's partial aggregation builds
one per task and merges them, and the result is independent of partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Smaller values are treated as zero. At 0.5% relative error, a sketch of values up to 1e9 has under 3,500 bins.
_MIN_VALUE = 1e-6


def build_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str, relative_error: float = 0.005
) -> DataFrame:
    """Sketch a non-negative column per key as rows of `bin` (center value) and `weight` (count). Nulls are skipped."""
    gamma = (1 + relative_error) / (1 - relative_error)
    upper_edge = F.pow(F.lit(gamma), F.ceil(F.ln(value_col) / math.log(gamma)))
    bin_center = F.when(F.col(value_col) < _MIN_VALUE, 0.0).otherwise(
        upper_edge * (1 - relative_error)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bin_center.alias("bin"))
        .agg(F.count("*").alias("weight"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys`, for example across crawls or across a language's sources."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("weight").alias("weight"))


def compute_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Merge sketches by `keys` and return the total `weight` and one quantile column per named probability."""
    quantile_cols = (
        F.percentile("bin", probability, F.col("weight")).alias(name)
        for name, probability in probabilities.items()
    )
    return sketches.groupBy(*keys).agg(F.sum("weight").alias("weight"), *quantile_cols)
