"""Maintenance between loads: compact small parts and reprocess quarantined rows."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from tiffin.jobs.hourly import HourlyJob, VisibilityPolicy
from tiffin.jobs.quarantine import restore_quarantined_rows
from tiffin.model import tables
from tiffin.model.fields import Source
from tiffin.operators.repeats import REPEATED
from tiffin.operators.rules import RELAXED_RULES, RuleSet
from tiffin.operators.validation import duplicate_reason, passes_row_checks
from tiffin.session import materialize
from tiffin.sources.delivery import Delivery
from tiffin.storage.warehouse import TableChange, Snapshot, Warehouse

# Tables that gain a new part on every hourly run.
HOURLY_TABLES = (
    *tables.FACT_TABLES.values(),
    *tables.SEEN_KEYS.values(),
    *tables.COUNTED_KEYS.values(),
    tables.CLOCK_MARKS,
    tables.HOT_TICKETS,
    tables.BAD_ROWS,
    tables.BAD_FILES,
    tables.HOURLY_LOG,
)
_COMPACTED = "folded"


def compact(
    warehouse: Warehouse, target_tables: Sequence[tables.Table] = HOURLY_TABLES
) -> Snapshot:
    """Merge the parts added to each table since its last compaction into one, to reduce file listing on read."""
    snapshot, changes = warehouse.snapshot(), []
    for table in target_tables:
        new_parts = tuple(
            part for part in snapshot.parts_of(table) if not part.startswith(_COMPACTED)
        )
        if len(new_parts) > 1:
            df = Snapshot(
                warehouse, snapshot.scope, parts={table.name: new_parts}
            ).read(table)
            changes.append(TableChange(table, df, replaces=new_parts, label=_COMPACTED))
    return warehouse.publish(*changes) if changes else snapshot


def reload_quarantined(
    warehouse: Warehouse, source: Source, rules: RuleSet = RELAXED_RULES
) -> None:
    """Load an hourly source's quarantined rows that pass `rules`, unless their key is already stored.

    Duplicates and redelivered rows are not reprocessed. All rows stay in the quarantine as an audit
    trail, and reloading is idempotent.
    """
    is_duplicate = F.col("rejection_reason").contains(duplicate_reason(source)) | (
        F.col("first_rule") == REPEATED
    )
    restored_df = materialize(
        restore_quarantined_rows(
            warehouse.read(tables.BAD_ROWS).filter(~is_duplicate),
            source,
            warehouse.scope,
        )
    )
    valid_df = restored_df.filter(passes_row_checks(restored_df, source, rules))
    HourlyJob(warehouse, VisibilityPolicy.ALL_AT_ONCE, rules).load(
        Delivery([source], lambda _: valid_df, has_whole_files=False)
    )
