"""Merge clean snapshot rows into the dimension tables and the PII vault, and extend the date dimension.

Each merge reads one warehouse snapshot and returns the changes to publish, so that a caller can
commit several of them atomically. Merges accept the rows of one date or of a whole backlog, and are
idempotent. Pass a late-arriving date together with the later dates already merged, and set `repair_from`
to that date; the result then matches in-order processing, except for surrogate keys.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.model.fields import BATCH_DATE, Source
from tiffin.model.tables import (
    DAILY_LOG,
    DIM_DATE,
    MERGED_SNAPSHOTS,
    Table,
    dimension_table,
    member_table,
    vault,
    versions,
)
from tiffin.operators import scd
from tiffin.operators.calendar import build_date_dimension, get_extension_range
from tiffin.operators.ledger import distinct_dates
from tiffin.operators.ordering import number_rows
from tiffin.operators.repeats import prefilter_by_keys
from tiffin.operators.validation import filter_clean_rows
from tiffin.session import map_concurrently, materialize
from tiffin.sources.delivery import OK
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import TableChange, Snapshot, Warehouse


def load_dimensions(
    warehouse: Warehouse,
    raw: RawTables,
    sources: Sequence[Source],
    date_filter: Column | None = None,
    overwrite: bool = False,
) -> Snapshot:
    """Merge the archived snapshots not yet merged, optionally only those whose batch_date matches `date_filter`.

    This is the part of the daily job that facts depend on, without the quarantine, vault and ledger. If there
    are no new snapshots, it reads only the dates and writes nothing.
    """

    def load_source(source: Source) -> None:
        snapshot = warehouse.snapshot()
        archived = raw.rows(source)
        repair_from = None
        input_df = new_df = (
            archived if date_filter is None else archived.filter(date_filter)
        )
        if merged_dates := _get_merged_dates(snapshot, source):
            if not (
                pending := sorted(set(distinct_dates(new_df)).difference(merged_dates))
            ):
                return
            later = [day for day in merged_dates if day > pending[0]]
            new_df, input_df = (
                archived.filter(F.col(BATCH_DATE).isin(days))
                for days in (pending, pending + later)
            )
            repair_from = pending[0] if later else None
        entries = new_df.select(
            F.lit(source.name).alias("source"), BATCH_DATE
        ).distinct()
        changes = merge_dimension(
            snapshot,
            source,
            filter_clean_rows(input_df, source),
            overwrite,
            repair_from,
        )
        warehouse.publish(*changes, TableChange(MERGED_SNAPSHOTS, entries))

    map_concurrently(warehouse.spark, load_source, sources)
    return warehouse.snapshot()


def _get_merged_dates(snapshot: Snapshot, source: Source) -> list[date]:
    if snapshot.is_empty(member_table(source)):
        return []
    entries = snapshot.read(MERGED_SNAPSHOTS, DAILY_LOG).filter(
        F.col("source") == source.name
    )
    return distinct_dates(entries.filter(F.coalesce("outcome", F.lit(OK)) == OK))


def merge_dimension(
    snapshot: Snapshot,
    source: Source,
    clean: DataFrame,
    overwrite: bool = False,
    repair_from: date | None = None,
) -> list[TableChange]:
    """Merge as SCD Type 2 if the source has tracked columns, else as an upsert (with `overwrite`) or insert-only."""
    if source.is_versioned:
        return merge_scd2_versions(snapshot, source, clean, repair_from)
    if overwrite:
        return upsert_members(snapshot, source, clean)
    return insert_members(snapshot, source, clean, repair_from)


def insert_members(
    snapshot: Snapshot, source: Source, clean: DataFrame, repair_from: date | None
) -> list[TableChange]:
    """Insert the earliest row for each key and ignore later changes (SCD Type 0)."""
    table = dimension_table(source)
    key_cols = [*snapshot.scope, source.key]
    existing = snapshot.read(table).select(*key_cols, "inserted_on")
    audit_cols = dict.fromkeys(
        ("inserted_on", "changed_on", "last_seen_on"), F.col(BATCH_DATE)
    )
    changes = [
        TableChange(
            table,
            scd.find_new_members(existing, clean, key_cols).withColumns(audit_cols),
        )
    ]
    if repair_from:
        newer = existing.filter(F.col("inserted_on") > repair_from)
        late_arrivals = materialize(
            scd.find_late_arriving_members(newer, clean, key_cols, "inserted_on").drop(
                *source.personal_columns
            )
        )
        changes.append(
            snapshot.exchanging(
                table,
                late_arrivals.select(*key_cols),
                late_arrivals.withColumns(audit_cols),
            )
        )
    return changes


def upsert_members(
    snapshot: Snapshot, source: Source, clean: DataFrame
) -> list[TableChange]:
    """Insert new keys and update existing ones with their latest values (SCD Type 1)."""
    table = dimension_table(source)
    return [
        snapshot.replacing(
            table,
            scd.overwrite_members(snapshot.read(table), clean, source, snapshot.scope),
        )
    ]


def merge_scd2_versions(
    snapshot: Snapshot,
    source: Source,
    clean: DataFrame,
    repair_from: date | None = None,
) -> list[TableChange]:
    """Insert new versions and close the ones they supersede (SCD Type 2).

    A repair also re-merges closed versions that end on or after the day before `repair_from`, rewriting any that change.
    """
    current_table, history_table = versions(source)
    existing = snapshot.read(current_table)
    if repair_from:
        reopened = snapshot.read(history_table).filter(
            F.col("end_date") >= F.date_sub(F.lit(repair_from), 1)
        )
        existing = existing.union(reopened)
    next_key = (
        _get_max_value(snapshot, source.surrogate_key, current_table, history_table)
        or 0
    ) + 1
    merged = scd.merge_versions(
        existing, clean, source, snapshot.scope, repair=bool(repair_from)
    )
    keyed = scd.with_surrogate_keys(merged, source, next_key, snapshot.scope)
    closed = keyed.filter(~F.col("is_current")).select(*existing.columns)
    history_change = TableChange(history_table, closed)
    if repair_from:
        changed_keys = reopened.exceptAll(closed).select(source.surrogate_key)
        history_change = snapshot.exchanging(
            history_table, changed_keys, closed.exceptAll(reopened)
        )
    return [
        snapshot.replacing(current_table, keyed.filter("is_current")),
        history_change,
    ]


def store_pii_in_vault(
    snapshot: Snapshot,
    source: Source,
    clean: DataFrame,
    raw_df: DataFrame,
    repair_from: date | None = None,
) -> list[TableChange]:
    """Store the PII columns of each person's earliest clean row, if the source has any.

    Rows are selected and assigned surrogate keys using only their key columns, then joined to the PII in `raw_df`.
    This way PII is written directly to the vault and is never materialized in the shared folder.
    """
    if not source.personal:
        return []
    table = vault(source)
    key_cols = [*snapshot.scope, source.key]
    join_keys = [BATCH_DATE, *snapshot.scope, "seq_no"]
    existing = snapshot.read(table).select(*key_cols, "pii_sk", "stored_on")
    incoming = clean.select(source.key, *join_keys)

    def with_pii(df: DataFrame) -> DataFrame:
        pii_df = prefilter_by_keys(
            raw_df.select(*join_keys, *source.personal_columns), df, join_keys
        )
        return pii_df.join(df, join_keys).withColumnRenamed(BATCH_DATE, "stored_on")

    next_key = (_get_max_value(snapshot, "pii_sk", table) or 0) + 1
    changes = [
        TableChange(
            table,
            with_pii(
                number_rows(
                    scd.find_new_members(existing, incoming, key_cols),
                    join_keys,
                    "pii_sk",
                    next_key,
                )
            ),
        )
    ]
    if repair_from:
        newer = existing.filter(F.col("stored_on") > repair_from)
        late_arrivals = materialize(
            scd.find_late_arriving_members(newer, incoming, key_cols, "stored_on")
        )
        changes.append(
            snapshot.exchanging(
                table, late_arrivals.select("pii_sk"), with_pii(late_arrivals)
            )
        )
    return changes


def extend_calendar(
    snapshot: Snapshot, batch_dates: Iterable[date]
) -> list[TableChange]:
    """Extend the date dimension to cover the given batches. Existing dates are never rewritten."""
    date_range = get_extension_range(
        _get_max_value(snapshot, "full_date", DIM_DATE), batch_dates
    )
    return (
        [
            TableChange(
                DIM_DATE, build_date_dimension(snapshot.warehouse.spark, *date_range)
            )
        ]
        if date_range
        else []
    )


def _get_max_value(snapshot: Snapshot, column: str, *tables: Table):
    """Return the maximum value of a column across the tables, or None if they are empty."""
    return (
        None
        if snapshot.is_empty(*tables)
        else snapshot.read(*tables).agg(F.max(column)).first()[0]
    )
