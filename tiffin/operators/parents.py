"""Referential integrity checks for foreign keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.model.fields import BATCH_DATE, Field, Source
from tiffin.operators.joins import lookup
from tiffin.operators.validation import validation_results_by_key, reject_rows

UNKNOWN_PARENT = "unknown_parent"


def key_history(df: DataFrame, source: Source) -> DataFrame:
    """Return, per key, the folders of its first and last clean rows (null if none) and of its latest row."""
    clean_folder = F.when(F.col("is_clean"), F.col(source.folder))
    return (
        validation_results_by_key(df.filter(F.isnotnull(source.key)), source)
        .groupBy(source.key)
        .agg(
            F.min(clean_folder).alias("known_from"),
            F.max(clean_folder).alias("last_clean"),
            F.max(source.folder).alias("last_seen"),
        )
    )


def known_keys(df: DataFrame, source: Source) -> DataFrame:
    """Return the keys that have a clean row, with the folder of the first one as `known_from`."""
    return (
        key_history(df, source)
        .select(source.key, "known_from")
        .filter(F.isnotnull("known_from"))
    )


def reject_unknown_parents(
    validated_df: DataFrame,
    fk_field: Field,
    parent_keys_df: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Reject clean snapshot rows whose parent key is missing or has a `known_from` after their batch date.

    Adds `parent_known_from`, the earliest date on which the row could have been loaded.
    """
    join_keys = [*scope, fk_field.name]
    parent_keys_df = parent_keys_df.select(
        *join_keys, F.col("known_from").alias("parent_known_from")
    )
    is_parent_unknown = F.coalesce(
        F.col(BATCH_DATE) < F.col("parent_known_from"), F.lit(True)
    )
    joined_df = lookup(
        validated_df.drop("parent_known_from"), parent_keys_df, join_keys
    )
    return reject_rows(
        joined_df,
        is_parent_unknown,
        UNKNOWN_PARENT,
        f"{UNKNOWN_PARENT}:{fk_field.name}",
    )
