"""Merge-on-read upserts for keyed tables. Write cost scales with the size of the update, not the table.

An upsert appends rows with a revision number, and readers keep the highest revision for each key.
Once enough updates have accumulated, the next upsert compacts them into a single part.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.model.tables import Table
from tiffin.operators.ordering import last_per_key
from tiffin.storage.warehouse import TableChange, Progress, Warehouse

COMPACT_AFTER_UPDATES = 100


def upsert(
    warehouse: Warehouse,
    table: Table,
    updates_df: DataFrame,
    *extra_changes: TableChange,
    progress: Progress | None = None,
    fold_after: int = COMPACT_AFTER_UPDATES,
) -> None:
    """Insert or replace rows by key. The operation is idempotent and expects one row per key."""
    versioned_table = _with_revision(table)
    snapshot = warehouse.snapshot()
    versioned_df = updates_df.withColumn(
        "revision", F.lit(snapshot.version + 1)
    ).select(*versioned_table.columns)
    if len(snapshot.parts_of(versioned_table)) < fold_after:
        change = TableChange(versioned_table, versioned_df)
    else:
        compacted_df = last_per_key(
            snapshot.read(versioned_table).unionByName(versioned_df),
            table.key,
            ["revision"],
        )
        change = snapshot.replacing(versioned_table, compacted_df)
    warehouse.publish(change, *extra_changes, progress=progress)


def read_current_rows(
    warehouse: Warehouse, table: Table, matching: DataFrame | None = None
) -> DataFrame:
    """Return the latest row for each key. Bucketed tables can be filtered with `matching`; see `Snapshot.matching`."""
    versioned_table = _with_revision(table)
    snapshot = warehouse.snapshot()
    df = (
        snapshot.read(versioned_table)
        if matching is None
        else snapshot.matching(versioned_table, matching)
    )
    if len(snapshot.parts_of(versioned_table)) > 1:
        df = last_per_key(df, table.key, ["revision"])
    return df.drop("revision")


def _with_revision(table: Table) -> Table:
    if not table.key:
        raise ValueError(f"{table.name} has no key to update by")
    return replace(table, columns={**table.columns, "revision": "bigint"})
