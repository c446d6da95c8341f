"""Change history of dimension members, derived from snapshots."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.model.fields import BATCH_DATE, Field, FieldKind, Source
from tiffin.operators.casting import normalize_for_comparison
from tiffin.operators.parents import key_history


def tracked_changes(clean_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per tracked column that changed between consecutive clean rows with the same key."""
    values = F.struct(
        BATCH_DATE,
        *(
            normalize_for_comparison(field).alias(field.name)
            for field in source.tracked
        ),
    )
    previous_values = F.lag("now").over(
        Window.partitionBy(source.key).orderBy(BATCH_DATE)
    )
    pairs = clean_df.select(source.key, BATCH_DATE, values.alias("now")).withColumn(
        "before", previous_values
    )
    comparisons = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col("before")[BATCH_DATE].alias("previous_date"),
            F.col("before")[field.name].cast("string").alias("old_value"),
            F.col("now")[field.name].cast("string").alias("new_value"),
        )
        for field in source.tracked
    ]
    unpivoted = pairs.filter(F.isnotnull("before")).select(
        F.lit(source.name).alias("source"),
        F.col(source.key).alias("record_key"),
        BATCH_DATE,
        F.inline(F.array(*comparisons)),
    )
    return unpivoted.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def stale_members(df: DataFrame, source: Source) -> DataFrame:
    """Return previously valid members that are rejected in, or absent from, the latest snapshot."""
    latest_batch_date = df.agg(F.max(BATCH_DATE)).scalar()
    members = key_history(df, source).withColumn("newest", latest_batch_date)
    return members.filter(F.col("last_clean") < F.col("newest")).select(
        F.lit(source.name).alias("source"),
        F.col(source.key).alias("record_key"),
        F.when(F.col("last_seen") == F.col("newest"), "rejected")
        .otherwise("absent")
        .alias("cause"),
        F.col("last_clean").alias("last_clean_date"),
        F.col("last_seen").alias("last_seen_date"),
        F.datediff("newest", "last_clean").alias("stale_days"),
    )


def surrogate_key_lineage(versions: DataFrame, source: Source) -> DataFrame:
    """Return each version's surrogate key along with that of the previous version."""
    previous_sk = F.lag(source.surrogate_key).over(
        Window.partitionBy(source.key).orderBy("start_date")
    )
    return versions.select(
        source.surrogate_key, source.key, "start_date", previous_sk.alias("previous_sk")
    )


def diff_versions(before: DataFrame, after: DataFrame, source: Source) -> DataFrame:
    """Return the versions that differ between two states of a dimension, as `added`, `removed` or `end_moved`."""
    join_keys = [source.key, "start_date"]

    def label_side(versions: DataFrame, side: str) -> DataFrame:
        return versions.select(
            *join_keys,
            F.col("end_date").alias(f"end_date_{side}"),
            F.lit(True).alias(side),
        )

    change_kind = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .when(
            ~F.col("end_date_before").eqNullSafe(F.col("end_date_after")), "end_moved"
        )
    )
    joined = label_side(before, "before").join(
        label_side(after, "after"), join_keys, "full"
    )
    changes = joined.select(
        *join_keys,
        change_kind.alias("change_kind"),
        "end_date_before",
        "end_date_after",
    )
    return changes.filter(F.isnotnull("change_kind"))


def to_code_list_entries(members: DataFrame, source: Source) -> DataFrame:
    """Project a small dimension onto the common code list schema, filling missing columns with null."""

    def first_or_null(fields: Iterable[Field], dtype: str) -> Column:
        return next((F.col(field.name) for field in fields), F.lit(None)).cast(dtype)

    key_column, name_column = source.columns[:2]
    return members.select(
        F.lit(source.name).alias("source"),
        F.col(key_column).alias("code_id"),
        F.col(name_column).alias("code_name"),
        first_or_null(source.foreign_keys, "bigint").alias("parent_id"),
        first_or_null((f for f in source.fields if f.is_decimal), "decimal(8,2)").alias(
            "decimal_value"
        ),
        first_or_null(
            (f for f in source.fields if f.kind == FieldKind.FLAG), "boolean"
        ).alias("priority_support"),
        "inserted_on",
    )
