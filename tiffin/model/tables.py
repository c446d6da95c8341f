"""Table definitions for the galaxy schema, PII vault, orphan tables, quarantine and logs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from tiffin.model.fields import FOLDER_TYPES, Field, Source
from tiffin.model.registry import HOURLY_SOURCES, ORDERS, TICKETS

# Storage areas are separate folders, so that each can have its own location and permissions.
WAREHOUSE = "warehouse"
VAULT = "vault"
ORPHANS = "orphans"
QUARANTINE = "quarantine"
LOGS = "logs"
MONITORS = "monitors"
STAGING = "staging"


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    Attributes:
        columns: Name and Spark type of each column; rows are cast to these on write.
        key: The primary key columns, for tables that are upserted.
        bucket_by: The bucketing column, for tables that every run queries by key.
        scoped: Whether each row belongs to one site when the warehouse is scoped by site.
    """

    name: str
    area: str
    columns: dict[str, str] = field(compare=False)
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    scoped: bool = True

    def columns_in(self, scope: Sequence[str]) -> dict[str, str]:
        """Return column names and types, with the scope columns first if the table is scoped."""
        return dict.fromkeys(scope if self.scoped else (), "string") | self.columns

    def schema_in(self, scope: Sequence[str] = ()) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns_in(scope).items()
        )


class Scd2Tables(NamedTuple):
    """The tables of an SCD Type 2 dimension. Every merge overwrites `current` but only appends to `closed`."""

    current: Table
    closed: Table


def _stored_types(fields: Iterable[Field]) -> dict[str, str]:
    return {source_field.name: source_field.stored_type for source_field in fields}


def dimension_table(source: Source) -> Table:
    """Define a dimension without history: one row per key. `last_seen_on` is the last date merged into it."""
    audit_columns = dict.fromkeys(("inserted_on", "changed_on", "last_seen_on"), "date")
    return Table(
        f"dim_{source.entity}",
        WAREHOUSE,
        {source.key: "bigint", **_stored_types(source.attributes), **audit_columns},
    )


def versions(source: Source) -> Scd2Tables:
    """Define SCD2 tables for a source with tracked columns. `inserted_on` is the start of a key's first version."""
    key_columns = {source.surrogate_key: "bigint", source.key: "bigint"}
    scd_columns = {
        "start_date": "date",
        "end_date": "date",
        "is_current": "boolean",
        "inserted_on": "date",
    }
    columns = {**key_columns, **_stored_types(source.attributes), **scd_columns}
    return Scd2Tables(
        *(
            Table(f"dim_{source.entity}_{state}", WAREHOUSE, columns)
            for state in Scd2Tables._fields
        )
    )


def member_table(source: Source) -> Table:
    """Return the dimension table that has one row for each known key of a source."""
    return versions(source).current if source.is_versioned else dimension_table(source)


def vault(source: Source) -> Table:
    """Define the table for a source's PII columns, with one row per person."""
    columns = {
        "pii_sk": "bigint",
        source.key: "bigint",
        **_stored_types(source.personal),
        "stored_on": "date",
    }
    return Table(f"dim_{source.entity}_pii", VAULT, columns)


def staged(source: Source) -> Table:
    """Define the staging table for a source's validated, typed rows, excluding PII columns."""
    lineage_columns = {"seq_no": "bigint", source.folder: FOLDER_TYPES[source.folder]}
    return Table(
        f"staged_{source.name}",
        STAGING,
        {**lineage_columns, **_stored_types([source.fields[0], *source.attributes])},
    )


DIM_DATE = Table(
    "dim_date",
    WAREHOUSE,
    {
        "date_id": "int",
        "full_date": "date",
        "day_of_week": "string",
        "day_of_month": "int",
        "week": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
    },
    scoped=False,
)

# Order and ticket columns before foreign key lookups.
ORDER_COLUMNS = {
    "order_id": "string",
    "folder_hour": "timestamp_ntz",
    "order_date_id": "int",
    "customer_id": "bigint",
    "restaurant_id": "bigint",
    "driver_id": "bigint",
    "region_id": "bigint",
    "order_time": "timestamp_ntz",
    "delivery_time": "timestamp_ntz",
    "order_amount": "decimal(12,2)",
    "status": "string",
    "delivery_duration_min": "bigint",
    "is_on_time": "boolean",
}
TICKET_COLUMNS = {
    "ticket_id": "string",
    "folder_hour": "timestamp_ntz",
    "order_id": "string",
    "created_date_id": "int",
    "customer_id": "bigint",
    "restaurant_id": "bigint",
    "driver_id": "bigint",
    "agent_id": "bigint",
    "reason_id": "bigint",
    "priority_id": "bigint",
    "channel_id": "bigint",
    "ticket_create_time": "timestamp_ntz",
    "sla_first_due_at": "timestamp_ntz",
    "sla_resolve_due_at": "timestamp_ntz",
    "first_response_at": "timestamp_ntz",
    "resolved_at": "timestamp_ntz",
    "status": "string",
    "refund_amount": "decimal(12,2)",
    "resolved_on_time": "boolean",
    "resolve_from_creating_min": "bigint",
    "resolve_from_response_min": "bigint",
    "delay_of_resolving": "bigint",
}

# promoted_on is the date of the batch that promoted the row from the orphan table, null if it loaded on arrival.
_FACT_AUDIT_COLUMNS = {"promoted_on": "date", "row_timestamp": "timestamp_ntz"}
_ORPHAN_AUDIT_COLUMNS = {
    "unmatched_fk_count": "int",
    "rejection_reason": "string",
    "rejected_at": "timestamp_ntz",
}

FACT_ORDERS = Table(
    "fact_orders",
    WAREHOUSE,
    {
        **ORDER_COLUMNS,
        "customer_sk": "bigint",
        "driver_sk": "bigint",
        **_FACT_AUDIT_COLUMNS,
    },
    partition_by=("order_date_id",),
)
FACT_TICKETS = Table(
    "fact_tickets",
    WAREHOUSE,
    {
        **TICKET_COLUMNS,
        "region_id": "bigint",
        "agent_sk": "bigint",
        "customer_sk": "bigint",
        "driver_sk": "bigint",
        **_FACT_AUDIT_COLUMNS,
    },
    partition_by=("created_date_id",),
)
FACT_TICKET_EVENTS = Table(
    "fact_ticket_events",
    WAREHOUSE,
    {
        "ticket_id": "string",
        "step": "int",
        "event_id": "string",
        "status": "string",
        "entered_at": "timestamp_ntz",
        "left_at": "timestamp_ntz",
        "seconds_in_status": "bigint",
        "chain_broken": "boolean",
    },
)
SLA_BREACHES = Table(
    "sla_breaches",
    WAREHOUSE,
    {
        "sla": "string",
        "fact_id": "string",
        "due_at": "timestamp_ntz",
        "met_at": "timestamp_ntz",
        "minutes_late": "bigint",
        "owner_id": "bigint",
    },
)
CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    WAREHOUSE,
    {
        "region_id": "bigint",
        "order_date": "date",
        "orders": "bigint",
        "customers": "binary",
    },
)

ORPHAN_ORDERS = Table(
    "orphan_fact_orders",
    ORPHANS,
    {
        **ORDER_COLUMNS,
        "is_customer_sk_orphan": "boolean",
        "is_restaurant_sk_orphan": "boolean",
        "is_driver_sk_orphan": "boolean",
        **_ORPHAN_AUDIT_COLUMNS,
    },
)
ORPHAN_TICKETS = Table(
    "orphan_fact_tickets",
    ORPHANS,
    {
        **TICKET_COLUMNS,
        "is_order_id_orphan": "boolean",
        "is_agent_sk_orphan": "boolean",
        **_ORPHAN_AUDIT_COLUMNS,
    },
)

# Orders come first because tickets reference them.
FACT_TABLES = {ORDERS: FACT_ORDERS, TICKETS: FACT_TICKETS}
ORPHAN_TABLES = {ORDERS: ORPHAN_ORDERS, TICKETS: ORPHAN_TICKETS}

BAD_ROWS = Table(
    "bad_rows",
    QUARANTINE,
    {
        "source": "string",
        "run_date": "date",
        "folder": "timestamp_ntz",
        "seq_no": "bigint",
        "record_key": "string",
        "first_rule": "string",
        "rejection_reason": "string",
        "payload": "string",
        "rejected_at": "timestamp_ntz",
    },
    partition_by=("run_date", "source"),
)
BAD_FILES = Table(
    "bad_files",
    QUARANTINE,
    {
        "path": "string",
        "run_date": "date",
        "source": "string",
        "rejection_reason": "string",
        "rows_rejected": "bigint",
        "content": "string",
        "rejected_at": "timestamp_ntz",
    },
    partition_by=("run_date",),
    scoped=False,
)


def seen_keys_table(
    name: str, area: str, source: Source, **extra_columns: str
) -> Table:
    """Define a narrow table of an hourly source's ingested keys and their folder hours, used for deduplication."""
    return Table(
        name,
        area,
        {source.key: "string", "folder_hour": "timestamp_ntz", **extra_columns},
        bucket_by=source.key,
    )


# Also used to look up a ticket's order, so an orphaned order gets a second row when it is later loaded.
SEEN_ORDERS = seen_keys_table(
    "seen_orders",
    LOGS,
    ORDERS,
    is_loaded="boolean",
    region_id="bigint",
    promoted_on="date",
)
SEEN_KEYS = {
    source: seen_keys_table(f"seen_{source.name}", LOGS, source)
    for source in HOURLY_SOURCES
} | {ORDERS: SEEN_ORDERS}
# The monitors run independently of the hourly job, so they keep their own deduplication state.
COUNTED_KEYS = {
    source: seen_keys_table(f"counted_{source.name}", MONITORS, source)
    for source in HOURLY_SOURCES
}

RESTATEMENTS = Table(
    "restatements",
    LOGS,
    {
        "source": "string",
        "fact_id": "string",
        "date_id": "int",
        "amended_in": "timestamp_ntz",
        "amount_before": "decimal(12,2)",
        "amount_after": "decimal(12,2)",
        "status_before": "string",
        "status_after": "string",
    },
)
ERASURES = Table(
    "erasures",
    LOGS,
    {"source": "string", "person_id": "bigint", "rows_erased": "bigint"},
)
INCIDENTS = Table(
    "incidents",
    LOGS,
    {
        "site": "string",
        "job": "string",
        "folder_time": "timestamp_ntz",
        "source": "string",
        "seq_no": "bigint",
        "incident": "string",
        "detail": "string",
    },
    key=("site", "job", "folder_time", "source", "seq_no"),
    scoped=False,
)

# Snapshots merged into a dimension outside the daily job. The daily job uses the ledger and its own log instead.
MERGED_SNAPSHOTS = Table(
    "merged_snapshots", LOGS, {"source": "string", "batch_date": "date"}
)
LEDGER = Table(
    "batch_ledger",
    LOGS,
    {"seq_no": "bigint", "batch_date": "date", "status": "string", "reason": "string"},
)
# Both file logs have one row per load attempt. `marts.operations` reduces them to one row per file.
DAILY_LOG = Table(
    "daily_file_log",
    LOGS,
    {
        "batch_date": "date",
        "source": "string",
        "outcome": "string",
        "rows_read": "bigint",
        "rows_clean": "bigint",
        "rows_quarantined": "bigint",
        "keys_added": "bigint",
        "versions_closed": "bigint",
        "started_at": "timestamp_ntz",
    },
)
HOURLY_LOG = Table(
    "hourly_file_log",
    LOGS,
    {
        "folder_hour": "timestamp_ntz",
        "source": "string",
        "outcome": "string",
        "rows_in": "bigint",
        "rows_clean": "bigint",
        "rows_rejected": "bigint",
        "rows_repeated": "bigint",
        "rows_loaded": "bigint",
        "rows_parked": "bigint",
        "rows_new": "bigint",
        "is_whole_file": "boolean",
        "started_at": "timestamp_ntz",
    },
)
RUNS = Table(
    "runs",
    LOGS,
    {
        "job": "string",
        "started_at": "timestamp_ntz",
        "seconds": "double",
        "error": "string",
    },
)

HOUR_FOLDERS = Table(
    "hour_folders",
    MONITORS,
    {
        "site": "string",
        "folder_hour": "timestamp_ntz",
        "created_at": "timestamp_ntz",
        "ready_at": "timestamp_ntz",
        "files": "bigint",
        "total_bytes": "bigint",
    },
    key=("site", "folder_hour"),
    scoped=False,
)
HOURLY_REVENUE = Table(
    "hourly_revenue",
    MONITORS,
    {
        "window_start": "timestamp_ntz",
        "region_id": "bigint",
        "orders": "bigint",
        "revenue": "decimal(22,2)",
        "too_late_orders": "bigint",
    },
    key=("window_start", "region_id"),
)
DELIVERY_ALERTS = Table(
    "delivery_alerts",
    MONITORS,
    {
        "region_id": "bigint",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "orders": "bigint",
        "late_orders": "bigint",
        "late_rate": "double",
        "worst_minutes": "bigint",
        "is_raised": "boolean",
    },
    key=("region_id", "window_start"),
)
TICKET_STATUSES = Table(
    "ticket_statuses",
    MONITORS,
    {
        "ticket_id": "string",
        "status": "string",
        "agent_id": "bigint",
        "status_since": "timestamp_ntz",
        "first_event_at": "timestamp_ntz",
        "events": "bigint",
        "reopenings": "bigint",
        "is_open": "boolean",
        # Arrival order of the current event, used as a tiebreaker against later arrivals.
        "folder_hour": "timestamp_ntz",
        "seq_no": "bigint",
    },
    key=("ticket_id",),
    bucket_by="ticket_id",
)
ORDER_MATCHES = Table(
    "order_matches",
    MONITORS,
    {
        "ticket_id": "string",
        "order_id": "string",
        "matched": "boolean",
        "region_id": "bigint",
        "order_amount": "decimal(12,2)",
        "wait_hours": "int",
        "minutes_to_complaint": "bigint",
    },
    key=("ticket_id",),
)
RESOLUTION_CLOCKS = Table(
    "resolution_clocks",
    MONITORS,
    {
        "event_id": "string",
        "ticket_id": "string",
        "started_by": "string",
        "due_at": "timestamp_ntz",
        "stopped_at": "timestamp_ntz",
    },
    key=("event_id",),
)
# `lane` is a salted ticket key. A ticket with too many events for one bucket has several and is listed in HOT_TICKETS.
CLOCK_MARKS = Table(
    "clock_marks",
    MONITORS,
    {
        "event_id": "string",
        "ticket_id": "string",
        "event_ts": "timestamp_ntz",
        "new_status": "string",
        "lane": "string",
    },
    bucket_by="lane",
)
HOT_TICKETS = Table(
    "crowded_tickets", MONITORS, {"ticket_id": "string", "lanes": "bigint"}
)
LATEST_EVENT = Table("latest_event", MONITORS, {"event_ts": "timestamp_ntz"})
HOURLY_QUALITY = Table(
    "hourly_quality",
    MONITORS,
    {
        "source": "string",
        "hour_start": "timestamp_ntz",
        "rows_in": "bigint",
        "rows_rejected": "bigint",
    },
)
QUALITY_ALERTS = Table(
    "quality_alerts",
    MONITORS,
    {
        "source": "string",
        "hour_start": "timestamp_ntz",
        "alert": "string",
        "rows_in": "bigint",
        "rows_rejected": "bigint",
        "baseline_rate": "double",
    },
)
