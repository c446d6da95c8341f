"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.session import materialize

BROADCAST_SETTING = "spark.tiffin.broadcast.maxBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df` on shared key columns, and on `condition` if given.

    No broadcast hint is added: Spark broadcasts `lookup_df` if it is small, and otherwise splits skewed
    partitions. Skew join optimization only applies when both sides are shuffled for this join alone,
    which is not the case if `lookup_df` was just grouped by the same key or the result is about to be.
    Also joining on the key's hash gives the join its own partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_parent_{key}" for key in join_keys}
    conditions = [
        F.expr(f"{key} {'<=>' if nulls_match else '='} {alias}")
        for key, alias in key_aliases.items()
    ]
    conditions.append(F.hash(*join_keys) == F.hash(*key_aliases.values()))
    if condition is not None:
        conditions.append(condition)
    _require_same_types(df, lookup_df, join_keys)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup_as_of(
    df: DataFrame, versions_df: DataFrame, on: str | Sequence[str], as_of_date: Column
) -> DataFrame:
    """Left-join each row to the SCD2 version that was valid on `as_of_date`.

    `start_date` and `end_date` are inclusive, and `end_date` is null for open versions. A key has
    at most one version per snapshot date, which bounds the candidate matches per row.
    """
    is_effective = (F.col("start_date") <= as_of_date) & F.coalesce(
        as_of_date <= F.col("end_date"), F.lit(True)
    )
    return lookup(df, versions_df, on, condition=is_effective).drop(
        "start_date", "end_date"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it is small, to avoid shuffling the other side.

    Above `spark.tiffin.broadcast.maxBytes`, Spark chooses the join strategy. The result is the same.
    """
    df = materialize(df)
    estimated_bytes = (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def _require_same_types(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> None:
    """Raise if join key types differ, since equal numbers would hash differently and silently fail to match."""
    for key in join_keys:
        left_type = df.schema[key].dataType
        right_type = lookup_df.schema[key].dataType
        if left_type != right_type:
            raise TypeError(
                f"Cannot look up {key}: {left_type.simpleString()} against {right_type.simpleString()}"
            )
