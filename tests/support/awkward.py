"""An archive with few keys, many collisions and values on every boundary. All of it is made up for the tests."""

import json
import math
import random
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.archives import VALID_ROWS, Archive, day, hour
from tiffin.model.registry import (
    CODE_LISTS,
    HOURLY_SOURCES,
    SITE_DAILY_SOURCES,
    SITE_SOURCES,
)

DAYS = (1, 2, 3, 5, 8, 9, 10)

BAD_TIMES = (
    "",
    "N/A",
    "2026-02-30",
    "2026-03-01 24:00:00",
    " 2026-03-01",
    "2026-3-1",
    "0000-01-01",
    "2026-03-01\n",
)
STATUSES = ("Open", "InProgress", "Resolved", "Closed", "Reopened", "resolved")
NOTES = (
    "",
    "Write to a.b+c@mail.example. Or to x@y.example@z.example",
    "Call 01012345678, 01512345678x or 0101234567890\nbut not 901012345678",
    "01012345678@mail.example é 😀 @ a@b",
)
# (valid values, invalid values), keyed by column name or suffix.
COLUMN_VALUE_POOLS = {
    "email": (
        [f"{name}{n}@Mail.example" for name in ("user", "USER") for n in range(60)],
        ["a@b", "a@b.c\n", ""],
    ),
    "phone": (
        [f"0100000{n:04d}" for n in range(90)] + ["01111111111"] * 40,
        ["1000000001", "01300000000", ""],
    ),
    "_name": (["Ann", " Ann ", "Zoë 😀", "😀" * 255, "x" * 256, ""], []),
    "gender": (["female", "male", "y" * 21], []),
    "shift": (["night"] * 8 + [" night\t", "Night"], []),
    "vehicle_type": (["bike"] * 6 + ["bike\r\n", "car", "Car"], []),
    "skill_level": (["Junior"] * 8 + [" Junior", "s" * 51], []),
    "is_active": (
        ["True", "1", "YES"] * 4 + ["false", "No"],
        ["maybe", " true", "1.0", ""],
    ),
    "rating_avg": (
        [4.445, 4.45, 4.4549] * 3 + [4.444, 0.0, 5.0],
        [5.001, -0.01, math.inf],
    ),
    "_rate": ([0.90005, 0.9001] * 6 + [0.0, 1.0], [1.00001, -0.5]),
    "csat_score": ([4.2] * 8 + [9.994, 9.995, 87.0, -1.0, math.inf], []),
    "_time_min": (
        ["12", " 12.004 ", "1.2e1", "+12."] * 3 + ["999999.995", "1e999"],
        ["5d", "", "0x10", "NaN"],
    ),
    "_avg_min": (["20", "20.0", ".5", "999.994", "999.995"], ["fast", "1,5"]),
    "_amount": (
        [
            0.0,
            -0.0,
            1.005,
            2.675,
            19.99,
            45.5,
            80.0,
            120.25,
            9999999999.994,
            1e10,
            math.inf,
        ],
        [-0.001, -5.0],
    ),
    "_fee": ([0.0, 12.5, 1e7], []),
    "_pct": ([0.1, 0.255, 1.0, 1000.0], []),
    "order_status": (
        ["Delivered"] * 5 + ["Cancelled", "Refunded", "cancelled", "d" * 51],
        [],
    ),
    "_status": (STATUSES, []),
    "notes": (NOTES, []),
    "_date": (
        [
            "2025-01-01",
            "2024-02-29T23:59:59.999999",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
        ],
        BAD_TIMES,
    ),
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self, upper_bound: int) -> int:
        """Sample a skewed key, with about a third of the rows assigned to one hot key."""
        return 1 if self.sometimes(1 / 3) else self.random.randrange(-1, upper_bound)

    def time(self, timestamp: datetime) -> str:
        if self.sometimes(0.02):
            return self.random.choice(BAD_TIMES)
        return (
            timestamp.isoformat(self.random.choice(" T"))
            if self.sometimes(0.98)
            else str(timestamp.date())
        )

    def later(self, timestamp: datetime, *minute_offsets: float) -> datetime:
        return timestamp + timedelta(
            minutes=self.random.choice(minute_offsets),
            microseconds=self.random.choice((-1, 0, 0, 1)),
        )

    def record(self, source: str, **overrides) -> dict:
        record = dict(VALID_ROWS[source])
        for name in record:
            valid, invalid = next(
                (
                    COLUMN_VALUE_POOLS[suffix]
                    for suffix in COLUMN_VALUE_POOLS
                    if name.endswith(suffix)
                ),
                ([record[name]], []),
            )
            record[name] = self.random.choice(
                invalid if invalid and self.sometimes(0.03) else valid
            )
            if name.endswith("_id") and isinstance(record[name], int):
                record[name] = self.key(
                    {"customer_id": 45, "driver_id": 14, "restaurant_id": 16}.get(
                        name, 7
                    )
                )
        record.update(overrides)
        if self.sometimes(0.08):
            name = self.random.choice(list(record))
            record[name] = (
                math.nan
                if isinstance(record[name], float) and self.sometimes(0.5)
                else None
            )
        return record

    def hourly(self, source: str, folder_hour: datetime) -> dict:
        created_at = self.later(
            folder_hour, 0, 10, 30, 59, 70, -200, -24 * 60, -25 * 60
        )
        order_id = f"o{self.key(400)}"
        ticket_id = f"t{self.key(300)}"
        if source == "orders":
            delivered_at = self.time(
                self.later(created_at, -1, 0, 20, 31, 45, 46, 46, 61, 91)
            )
            timestamps = {
                "order_created_at": self.time(created_at),
                "delivered_at": None if self.sometimes(0.1) else delivered_at,
            }
            return self.record(source, order_id=order_id, **timestamps)
        if source == "ticket_events":
            ids = {"event_id": f"e{self.key(900)}", "ticket_id": f"t{self.key(40)}"}
            old_status = self.random.choice((None, *STATUSES))
            event_ts = self.time(
                self.later(
                    created_at if self.sometimes(0.3) else hour(3, 9), 0, 0, 15, 30
                )
            )
            return self.record(source, **ids, event_ts=event_ts, old_status=old_status)
        timestamps = {
            "created_at": created_at,
            "first_response_at": self.later(created_at, 0.5, 1, 60),
            "resolved_at": self.later(created_at, -5, 0, 10, 15, 15.5, 60, 300),
            "sla_first_due_at": created_at + timedelta(minutes=1),
            "sla_resolve_due_at": self.later(created_at, 15, 60),
        }
        formatted_timestamps = {
            name: self.time(timestamp) for name, timestamp in timestamps.items()
        }
        return self.record(
            source, ticket_id=ticket_id, order_id=order_id, **formatted_timestamps
        )

    def code(self) -> dict:
        attributes = {
            "country": "Egypt",
            "timezone": "Africa/Cairo",
            "discount_pct": 0.125,
            "priority_support": "yes",
        }
        attributes |= {
            "priority_code": "P1",
            "sla_first_response_min": 1,
            "sla_resolution_min": 15,
        }
        list_name = self.random.choice(
            [source.name for source in CODE_LISTS] + ["orders"]
        )
        return self.record("lookups", **attributes) | {"list_name": list_name}

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Assign unique random sequence numbers, independent of folder and storage order."""
        seq_nos = self.random.sample(range(-len(rows), 4 * len(rows)), len(rows))
        return [{"seq_no": seq_no, **row} for seq_no, row in zip(seq_nos, rows)]

    def file_content(self, file_name: str, folder_hour: datetime) -> str:
        source, _, file_format = file_name.partition(".")
        is_hourly = source in [hourly_source.name for hourly_source in HOURLY_SOURCES]
        count = self.random.choice((0, 3, 6, 9, 12, 12))
        records = [
            self.hourly(source, folder_hour) if is_hourly else self.record(source)
            for _ in range(count)
        ]
        columns = self.random.sample(list(VALID_ROWS[source]), len(VALID_ROWS[source]))
        columns = columns[self.sometimes(0.08) :] + self.random.choice(
            ([], [], ["Extra"], [columns[0].upper()])
        )
        for record in records:
            name = self.random.choice(list(record))
            if isinstance(record[name], (int, float)) and self.sometimes(0.5):
                record[name] = self.random.choice(
                    (1.0, "1.9", " 2 ", "5d", "1e1", 2**63, "-0.5", "N/A", True)
                )
        content = (
            self.json_file(records, columns)
            if file_format == "json"
            else self.csv_file(records, columns)
        )
        return (
            content[: self.random.choice((0, len(content) // 2))].rstrip("\r")
            if self.sometimes(0.1)
            else content
        )

    def json_file(self, records: list[dict], columns: list[str]) -> str:
        objects = [
            {name: record.get(name, 'a "NaN", {b}') for name in columns}
            for record in records
        ]
        text = json.dumps(
            objects,
            indent=self.random.choice((None, 1)),
            ensure_ascii=self.sometimes(0.5),
        )
        text = text.replace("Infinity", "1e999")
        return self.random.choice(
            [text] * 25
            + [text + "x", text[1:-1], '[{"a": [1]}]', "[1]", "[{}]", "null"]
        )

    def csv_file(self, records: list[dict], columns: list[str]) -> str:
        def format_field(value) -> str:
            text = (
                self.random.choice(("", "NULL", "None"))
                if value is None
                else str(value)
            )
            needs_quotes = any(char in text for char in ",\r\n") or self.sometimes(0.2)
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        lines = [",".join(map(format_field, columns))]
        lines += [
            ",".join(format_field(record.get(name, 'say "hi"')) for name in columns)
            for record in records
        ]
        lines += self.random.choice(
            [[]] * 15 + [[""], ["", "short"], ['"a"b'], ["," * len(columns)]]
        )
        return self.random.choice(("", "\ufeff", "\n")) + self.random.choice(
            ("\n", "\r\n")
        ).join(lines)

    def landing_files(self) -> list[dict]:
        files = {
            path: "stray"
            for path in (
                "a/batch/2026-02-30/regions.csv",
                "a/stream/2026-03-01/24/orders.json",
            )
        }
        files |= {
            "/batch/2026-03-01/regions.csv": "",
            "a/stream/2026-03-01/05/x/orders.json": "[]",
        }
        files |= {
            "c/stream/2026-03-01/05/Orders.json": "é",
            "c/batch/2026-03-01/notes.txt": "",
        }
        for site in ("a", "A", "site b"):
            for day_of_month in DAYS[:4]:
                sources_by_folder = {f"batch/{day(day_of_month)}": SITE_DAILY_SOURCES}
                sources_by_folder |= {
                    f"stream/{day(day_of_month)}/{hour_of_day:02d}": HOURLY_SOURCES
                    for hour_of_day in (0, 23)
                }
                for folder, sources in sources_by_folder.items():
                    for source in (*sources, self.random.choice(SITE_SOURCES)):
                        if self.sometimes(0.9):
                            content = self.file_content(
                                source.file_name, hour(day_of_month, 0)
                            )
                            files[f"{site}/{folder}/{source.file_name}"] = content
        return [
            {
                "path": path,
                "content": content,
                "modified_at": self.later(datetime(2026, 1, 29), 0, 5, 900),
            }
            for path, content in files.items()
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    choice = generator.random.choice
    folder_hours = [
        hour(day_of_month, hour_of_day)
        for day_of_month in (*DAYS, 4, 11)
        for hour_of_day in (0, 2, 5, 6, 6.5, 7, 23)
    ]
    tables = {}
    for source, count in {"orders": 1200, "tickets": 600, "ticket_events": 500}.items():
        sampled_hours = [choice(folder_hours) for _ in range(count)]
        tables[f"raw_{source}"] = [
            {"folder_hour": folder_hour, **generator.hourly(source, folder_hour)}
            for folder_hour in sampled_hours
        ]
    row_counts = {
        "customers": 220,
        "drivers": 90,
        "agents": 40,
        "restaurants": 80,
        "regions": 20,
        "reasons": 20,
    }
    for source, count in row_counts.items():
        days = (
            DAYS[:-1]
            if source == "restaurants"
            else (*DAYS, 4) if source == "agents" else DAYS
        )
        tables[f"raw_{source}"] = [
            {"batch_date": day(choice(days)), **generator.record(source)}
            for _ in range(count)
        ]
    tables["raw_lookups"] = [
        {"batch_date": day(choice(DAYS)), **generator.code()} for _ in range(160)
    ]
    tables["batch_ledger"] = [
        {
            "site": choice(("a", "A", "gone")),
            "batch_date": day(choice(DAYS[:4])),
            "status": choice(("complete", "failed", "Complete")),
            "reason": choice((None, "disk full")),
        }
        for _ in range(20)
    ]
    return {name: generator.numbered(rows) for name, rows in tables.items()} | {
        "landing_files": generator.landing_files()
    }


def build_edge_case_archive(data_dir: Path, seed: int = 1) -> Archive:
    archive = Archive(data_dir)
    for table, rows in generate_edge_case_tables(seed).items():
        archive.add_to(table, rows[::2])
        archive.add_to(table, rows[1::2])
    return archive


def deliver_incrementally(archive: Archive, *cutoff_hours: datetime) -> Iterator[int]:
    """Append one batch per inclusive folder-hour cutoff, then the remaining rows, yielding each batch index."""
    tables = generate_edge_case_tables(seed=1)
    for batch_index in range(len(cutoff_hours) + 1):
        for table, rows in tables.items():
            batch_indices = (
                bisect_left(cutoff_hours, row.get("folder_hour", datetime.min))
                for row in rows
            )
            archive.add_to(
                table,
                [
                    row
                    for row, row_batch_index in zip(rows, batch_indices)
                    if row_batch_index == batch_index
                ],
            )
        yield batch_index
