"""Quarantine rejected rows and files idempotently, and restore rows for reprocessing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import as_date, timestamp_literal, utc_now
from tiffin.model.fields import FOLDER_TYPES, Source
from tiffin.model.tables import BAD_FILES, BAD_ROWS, Table
from tiffin.operators.casting import unparsed_columns
from tiffin.operators.joins import lookup
from tiffin.operators.validation import is_clean, is_missing
from tiffin.storage.warehouse import TableChange, Snapshot


def with_payload(validated_df: DataFrame, source: Source) -> DataFrame:
    """Serialize each rejected row's raw values to a JSON `payload`, so that all sources can share one table.

    Missing values are omitted, since JSON cannot represent NaN.
    """
    unparsed = unparsed_columns(validated_df, source)
    payload_columns = (
        (
            F.when(~is_missing(field, unparsed), F.col(field.name)).alias(field.name)
            if field.is_decimal
            else field.name
        )
        for field in source.fields
    )
    return validated_df.withColumn(
        "payload", F.when(~is_clean(), F.to_json(F.struct(*payload_columns)))
    )


def build_quarantine_rows(
    validated_df: DataFrame,
    source: Source,
    scope: Sequence[str] = (),
    folder_column: str | None = None,
) -> DataFrame:
    """Convert the rejected rows of a validated DataFrame to the quarantine schema."""
    folder_column = folder_column or source.folder
    rejected_df = validated_df.filter(~is_clean())
    if "payload" not in rejected_df.columns:
        rejected_df = with_payload(rejected_df, source)
    return rejected_df.select(
        *scope,
        F.lit(source.name).alias("source"),
        as_date(folder_column).alias("run_date"),
        F.col(folder_column).cast("timestamp_ntz").alias("folder"),
        "seq_no",
        F.col(source.key).cast("string").alias("record_key"),
        "first_rule",
        F.concat(F.lit(f"[{source.name}] "), "reasons").alias("rejection_reason"),
        "payload",
    )


def restore_quarantined_rows(
    quarantined_df: DataFrame, source: Source, scope: Sequence[str] = ()
) -> DataFrame:
    """Parse a source's quarantined payloads back into string columns for revalidation."""
    parsed_payload = F.from_json(
        "payload", ", ".join(f"{name} string" for name in source.columns)
    )
    folder_column = (
        F.col("folder").cast(FOLDER_TYPES[source.folder]).alias(source.folder)
    )
    parsed_df = quarantined_df.filter(F.col("source") == source.name).withColumn(
        "values", parsed_payload
    )
    # JSON has no numeric infinity, so it is written as "Infinity", which would make a negative amount look unparseable.
    decimal_columns = [field.name for field in source.fields if field.is_decimal]
    normalized_columns = {
        name: F.replace(name, F.lit("Infinity"), F.lit("1e999"))
        for name in decimal_columns
    }
    return parsed_df.select(*scope, "seq_no", folder_column, "values.*").withColumns(
        normalized_columns
    )


def add_bad_rows(snapshot: Snapshot, rejected_df: DataFrame) -> TableChange:
    """Return a change that appends rows from `build_quarantine_rows`, skipping those already quarantined."""
    return _append_new_rows(
        snapshot,
        BAD_ROWS,
        rejected_df,
        [*snapshot.scope, "source", "folder", "seq_no", "record_key"],
    )


def add_bad_files(snapshot: Snapshot, bad_files_df: DataFrame) -> TableChange:
    """Return a change that appends bad files, skipping those already quarantined for the same reason."""
    return _append_new_rows(
        snapshot, BAD_FILES, bad_files_df, ["path", "rejection_reason"]
    )


def _append_new_rows(
    snapshot: Snapshot, table: Table, df: DataFrame, dedup_keys: list[str]
) -> TableChange:
    if not snapshot.is_empty(table):
        # Prune partitions: duplicates can only exist within the date range of the incoming rows.
        min_date, max_date = df.agg(F.min("run_date"), F.max("run_date")).first()
        existing_df = (
            snapshot.read(table)
            .filter(F.col("run_date").between(min_date, max_date))
            .select(*dedup_keys)
        )
        df = lookup(df, existing_df, dedup_keys, "left_anti", nulls_match=True)
    return TableChange(
        table, df.withColumn("rejected_at", timestamp_literal(utc_now()))
    )
