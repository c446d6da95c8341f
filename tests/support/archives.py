"""Small archives of delivered data. Every name, address, phone and id in them is made up for the tests."""

import itertools
import os
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tiffin.model.registry import SITE_SOURCES
from tiffin.sources.landing import FILES_SCHEMA
from tiffin.sources.raw import LEDGER_SCHEMA, LOOKUPS_SCHEMA

SCHEMAS = {
    **{f"raw_{source.name}": source.delivered_schema for source in SITE_SOURCES},
    "raw_lookups": LOOKUPS_SCHEMA,
    "landing_files": FILES_SCHEMA,
    "batch_ledger": LEDGER_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_RECORD_TIMES = {
    "created_at": "2025-01-01 08:00:00",
    "updated_at": "2025-06-01 08:00:00",
}

# One valid row per source.
VALID_ROWS = {
    "orders": {
        "order_id": "o1",
        "customer_id": 1,
        "restaurant_id": 1,
        "driver_id": 1,
        "region_id": 1,
        "order_amount": 90.0,
        "delivery_fee": 15.0,
        "discount_amount": 5.0,
        "total_amount": 100.0,
        "order_status": "Delivered",
        "payment_method": "card",
        "order_created_at": "2026-03-01 10:05:00",
        "delivered_at": "2026-03-01 10:35:00",
    },
    "tickets": {
        "ticket_id": "t1",
        "order_id": "o1",
        "customer_id": 1,
        "driver_id": 1,
        "restaurant_id": 1,
        "agent_id": 1,
        "reason_id": 1,
        "priority_id": 1,
        "channel_id": 1,
        "status": "Resolved",
        "refund_amount": 10.0,
        "created_at": "2026-03-01 10:40:00",
        "first_response_at": "2026-03-01 10:40:30",
        "resolved_at": "2026-03-01 10:50:00",
        "sla_first_due_at": "2026-03-01 10:41:00",
        "sla_resolve_due_at": "2026-03-01 10:55:00",
    },
    "ticket_events": {
        "event_id": "e1",
        "ticket_id": "t1",
        "agent_id": 1,
        "event_ts": "2026-03-01 10:41:00",
        "old_status": "Open",
        "new_status": "InProgress",
        "notes": "Looking into it",
    },
    "customers": {
        "customer_id": 1,
        "full_name": "Test Customer",
        "email": "customer@mail.example",
        "phone": "01000000001",
        "region_id": 1,
        "segment_id": 1,
        "signup_date": "2025-01-01",
        "gender": "female",
        **_RECORD_TIMES,
    },
    "drivers": {
        "driver_id": 1,
        "driver_name": "Test Courier",
        "driver_phone": "01100000001",
        "national_id": "00000000000001",
        "region_id": 1,
        "shift": "morning",
        "vehicle_type": "bike",
        "hire_date": "2025-01-01",
        "rating_avg": 4.5,
        "on_time_rate": 0.9,
        "cancel_rate": 0.02,
        "completed_deliveries": 10,
        "is_active": "True",
        **_RECORD_TIMES,
    },
    "agents": {
        "agent_id": 1,
        "agent_name": "Test Agent",
        "agent_email": "agent@support.example",
        "agent_phone": "1200000001",
        "team_id": 1,
        "skill_level": "Junior",
        "hire_date": "2025-01-01",
        "avg_handle_time_min": "12",
        "resolution_rate": 0.8,
        "csat_score": 4.2,
        "is_active": "True",
        **_RECORD_TIMES,
    },
    "restaurants": {
        "restaurant_id": 1,
        "restaurant_name": "Test Kitchen",
        "region_id": 1,
        "category_id": 1,
        "price_tier": "Mid",
        "rating_avg": 4.0,
        "prep_time_avg_min": "20",
        "is_active": "True",
        **_RECORD_TIMES,
    },
    "regions": {
        "region_id": 1,
        "region_name": "North",
        "city_id": 1,
        "delivery_base_fee": 15.0,
    },
    "reasons": {
        "reason_id": 1,
        "reason_name": "Cold food",
        "reason_category_id": 1,
        "severity_level": 2,
        "typical_refund_pct": 0.2,
    },
    "lookups": {"list_name": "teams", "code_id": 1, "code_name": "First line"},
}

_seq_nos = itertools.count(1)


def day(day_of_month: int) -> date:
    """Return the given day of March 2026."""
    return date(2026, 3, day_of_month)


def hour(day_of_month: int, hours: float) -> datetime:
    return datetime(2026, 3, day_of_month) + timedelta(hours=hours)


def row(source: str, folder: date | datetime, **overrides) -> dict:
    """Build a row from valid defaults and the given overrides. Sequence numbers follow creation order."""
    folder_column = "folder_hour" if isinstance(folder, datetime) else "batch_date"
    return {
        "seq_no": next(_seq_nos),
        folder_column: folder,
        **VALID_ROWS[source],
        **overrides,
    }


class Archive:
    """A directory of raw Parquet tables that tests can append to."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        for table in SCHEMAS:
            self.add_to(table, [])

    def add(self, **rows_by_source: Iterable[Mapping]) -> "Archive":
        for source, rows in rows_by_source.items():
            self.add_to(f"raw_{source}", rows)
        return self

    def add_to(self, table: str, rows: Iterable[Mapping]) -> None:
        columns = (column.split() for column in SCHEMAS[table].split(", "))
        schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
        table_dir = Path(self.path, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), table_dir / "_incoming"
        )
        (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")

    def back_date(self, table: str, days: int) -> None:
        """Backdate the most recently added file to simulate a backfill copied with its timestamps preserved."""
        latest_file = max(
            Path(self.path, f"{table}.parquet").glob("*.parquet"),
            key=lambda file: file.stat().st_ctime_ns,
        )
        os.utime(latest_file, (latest_file.stat().st_mtime - days * 86_400,) * 2)
