"""Standalone staging steps that run on a source's clean rows.

Each step writes the rows that pass to the source's staging table, typed and without PII
columns. The table is overwritten, so each step is idempotent.
"""

from pyspark.sql import DataFrame

from tiffin.jobs.dimensions import store_pii_in_vault
from tiffin.jobs.quarantine import add_bad_rows, build_quarantine_rows
from tiffin.model.fields import Field, Source
from tiffin.model.tables import staged, vault
from tiffin.operators.casting import (
    split_type_violations,
    to_stored_types,
    with_type_violations,
)
from tiffin.operators.ledger import distinct_dates
from tiffin.operators.parents import reject_unknown_parents
from tiffin.operators.validation import mark_as_valid, split
from tiffin.session import materialize
from tiffin.storage.warehouse import Warehouse


def quarantine_orphans(
    warehouse: Warehouse,
    source: Source,
    clean_df: DataFrame,
    field: Field,
    parents_df: DataFrame,
) -> DataFrame:
    """Quarantine and return rows whose `field` references a parent unknown on their date, based on `known_from`."""
    snapshot = warehouse.snapshot()
    validated_df = materialize(
        reject_unknown_parents(mark_as_valid(clean_df), field, parents_df)
    )
    valid_df, orphans_df = split(validated_df)
    staging_change = snapshot.replacing(
        staged(source), to_stored_types(valid_df, source)
    )
    warehouse.publish(
        staging_change,
        add_bad_rows(snapshot, build_quarantine_rows(validated_df, source)),
    )
    return orphans_df


def cast_and_report_type_errors(
    warehouse: Warehouse, source: Source, clean_df: DataFrame
) -> DataFrame:
    """Cast and stage the rows that conform to the warehouse types, and return one row per type violation."""
    validated_df = with_type_violations(clean_df, source).select(
        *staged(source).columns, "violations"
    )
    valid_df, violations_df = split_type_violations(materialize(validated_df))
    warehouse.publish(warehouse.snapshot().replacing(staged(source), valid_df))
    return violations_df


def extract_pii_to_vault(
    warehouse: Warehouse, source: Source, clean_df: DataFrame
) -> DataFrame:
    """Insert each person's first row into the vault if not already present, and return the source's vault table."""
    snapshot = warehouse.snapshot()
    non_pii_df = materialize(clean_df.drop(*source.personal_columns))
    repair_from = (
        None
        if snapshot.is_empty(vault(source))
        else min(distinct_dates(non_pii_df), default=None)
    )
    vault_changes = store_pii_in_vault(
        snapshot, source, non_pii_df, clean_df, repair_from
    )
    return warehouse.publish(
        *vault_changes, snapshot.replacing(staged(source), non_pii_df)
    ).read(vault(source))
