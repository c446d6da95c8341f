"""Apply source corrections to the fact tables.

A source system corrects an order or ticket by resending it. The hourly job quarantines the resent record as a
duplicate, so corrections can be read from the quarantine without rescanning all deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.jobs.quarantine import restore_quarantined_rows
from tiffin.model.fields import FOLDER_HOUR, Source
from tiffin.model.registry import ORDERS, TICKETS
from tiffin.model.tables import BAD_ROWS, FACT_TABLES, RESTATEMENTS
from tiffin.operators.casting import to_stored_types
from tiffin.operators.joins import lookup
from tiffin.operators.ordering import last_per_key
from tiffin.operators.repeats import REPEATED, prefilter_by_keys
from tiffin.session import map_concurrently, materialize
from tiffin.storage.warehouse import TableChange, Snapshot, Warehouse

# Amendable fields per source, each mapped to (source column, fact column).
_AMENDABLE_COLUMNS = {
    ORDERS: {
        "amount": ("total_amount", "order_amount"),
        "status": ("order_status", "status"),
    },
    TICKETS: {
        "amount": ("refund_amount", "refund_amount"),
        "status": ("status", "status"),
    },
}


def amend_facts(warehouse: Warehouse) -> Snapshot:
    """Update each fact's amount and status from its latest valid resent record, and log the restatements.

    The facts and the log are committed atomically, and only parts containing an amended fact are rewritten. Orphaned
    rows are skipped until they are loaded. Nothing is written if there are no amendments.
    """
    snapshot = warehouse.snapshot()
    per_source = map_concurrently(
        warehouse.spark,
        lambda source: _build_amendments(snapshot, source),
        list(_AMENDABLE_COLUMNS),
    )
    changes = [change for source_changes in per_source for change in source_changes]
    return warehouse.publish(*changes) if changes else snapshot


def get_net_restatements(snapshot: Snapshot) -> DataFrame:
    """Return the original and current values of each amended fact, excluding facts with no net change."""
    aggregations = (
        agg_func(f"{name}_{suffix}", "amended_in").alias(f"{name}_{suffix}")
        for name in ("amount", "status")
        for suffix, agg_func in (("before", F.min_by), ("after", F.max_by))
    )
    by_fact = snapshot.read(RESTATEMENTS).groupBy(
        *snapshot.scope, "source", "fact_id", "date_id"
    )
    return _filter_changed(
        by_fact.agg(F.max("amended_in").alias("amended_in"), *aggregations)
    )


def _filter_changed(df: DataFrame) -> DataFrame:
    return df.filter(
        "NOT (amount_before <=> amount_after AND status_before <=> status_after)"
    )


def _build_amendments(snapshot: Snapshot, source: Source) -> list[TableChange]:
    table = FACT_TABLES[source]
    key_cols = [*snapshot.scope, source.key]
    columns = _AMENDABLE_COLUMNS[source]
    duplicates = restore_quarantined_rows(
        snapshot.read(BAD_ROWS).filter(F.col("first_rule") == REPEATED),
        source,
        snapshot.scope,
    )
    latest = last_per_key(
        to_stored_types(duplicates, source), key_cols, source.arrival_order
    )
    after_cols = (
        F.col(source_col).alias(f"{name}_after")
        for name, (source_col, _) in columns.items()
    )
    corrections = materialize(
        latest.select(*key_cols, F.col(FOLDER_HOUR).alias("amended_in"), *after_cols)
    )

    facts = prefilter_by_keys(snapshot.read(table), corrections, key_cols)
    facts = facts.withColumns(
        {f"{name}_before": F.col(fact_col) for name, (_, fact_col) in columns.items()}
    )
    sent_later = F.col("amended_in") > F.col(FOLDER_HOUR)
    changed = materialize(
        _filter_changed(lookup(facts, corrections, key_cols, "inner", sent_later))
    )
    if changed.isEmpty():
        return []
    amended = changed.withColumns(
        {fact_col: F.col(f"{name}_after") for name, (_, fact_col) in columns.items()}
    )
    log_cols = {
        "source": F.lit(source.name),
        "fact_id": F.col(source.key),
        "date_id": F.col(table.partition_by[0]),
    }
    return [
        snapshot.exchanging(table, changed.select(*key_cols), amended),
        TableChange(RESTATEMENTS, changed.withColumns(log_cols)),
    ]
