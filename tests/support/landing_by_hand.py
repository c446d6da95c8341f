"""Pure-Python reference implementation of landing zone parsing and ingestion, processing files sequentially."""

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support.archives import VALID_ROWS
from tests.support.compare import fetch_sql_rows

DAILY_FILES = (
    "customers.csv",
    "drivers.csv",
    "agents.csv",
    "restaurants.json",
    "regions.csv",
    "reasons.csv",
)
HOURLY_FILES = ("orders.json", "tickets.csv", "ticket_events.json")
NULL_MARKERS = ("", "NULL", "null", "None", "NaN", "nan")

ParsedFile = tuple[list[str], list[dict]]


def parse_csv(content: str) -> ParsedFile:
    """Parse CSV content into columns and records. Raise ValueError if it is malformed."""
    text = content.removeprefix("\ufeff") + "\n"
    rows, fields, value, state = [], [], "", "new"
    for offset, char in enumerate(text):
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif text.startswith("\r\n", offset):
            continue
        elif char == '"' and state in ("new", "closed"):
            state, value = "quoted", value + '"' * (state == "closed")
        elif char in ",\n":
            if char == "," or fields or state != "new":
                fields.append(value)
            if char == "\n" and fields:
                rows, fields = [*rows, fields], []
            value, state = "", "new"
        elif state == "closed":
            raise ValueError("text after a closing quote")
        else:
            state, value = "bare", value + char
    if state == "quoted" or not rows or max(map(len, rows)) > len(rows[0]):
        raise ValueError("open quote, no header, or too many fields")
    header, *data_rows = rows
    padded_rows = (row + [""] * len(header) for row in data_rows)
    records = [
        {name: row[header.index(name)] for name in header} for row in padded_rows
    ]
    return header, [
        {
            name: None if value in NULL_MARKERS else value
            for name, value in record.items()
        }
        for record in records
    ]


def parse_json(content: str) -> ParsedFile:
    """Parse JSON content into columns and records. Raise ValueError unless it is an array of flat objects."""

    def parse_constant(name: str) -> None:
        if name != "NaN":
            raise ValueError(name)

    def parse_flat_object(pairs: list[tuple]) -> dict:
        if any(isinstance(value, (list, dict)) for _, value in pairs):
            raise ValueError("nested value")
        return {
            name: json.dumps(value) if isinstance(value, bool) else value
            for name, value in pairs
        }

    records = json.loads(
        content,
        parse_int=str,
        parse_float=str,
        parse_constant=parse_constant,
        object_pairs_hook=parse_flat_object,
    )
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise ValueError("not an array of objects")
    return list({name: None for record in records for name in record}), records


def number(text: str | None) -> Decimal | None:
    is_numeric = text is not None and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return Decimal(text) if is_numeric else None


def whole(text: str | None) -> int | None:
    value = number(text)
    return int(value) if value is not None and -(2**63) - 1 < value < 2**63 else None


def cents(text: str | None) -> Decimal | None:
    value = number(text)
    if value is None or abs(value) >= Decimal("9999999999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def moment(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?", text, re.ASCII
    ):
        return None
    try:
        return None if text[11:13] == "24" else datetime.fromisoformat(text)
    except ValueError:
        return None


def required(source: str) -> list[str]:
    return [name for name in VALID_ROWS[source] if name != "completed_deliveries"]


def _is_valid(source: str, column: str, text: str | None) -> bool:
    if text is None:
        return False
    if isinstance(VALID_ROWS[source][column], int):
        return whole(text) is not None
    if column.endswith("_min"):
        return number(text) is not None
    if column == "is_active":
        return text.lower() in ("true", "1", "yes", "false", "0", "no")
    if column.endswith(("_at", "_ts", "_date")) and column != "updated_at":
        return moment(text) is not None
    if column.endswith("email"):
        return bool(
            re.fullmatch(r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+", text)
        )
    if column.endswith("phone"):
        return bool(
            re.fullmatch(
                "0?1[0125][0-9]{8}" if source == "agents" else "01[0125][0-9]{8}", text
            )
        )
    value = float(number(text) or 0)
    if column == "rating_avg" or column.endswith("_rate"):
        return 0 <= value <= (5 if column == "rating_avg" else 1)
    return value >= 0 or not column.endswith(("_amount", "delivery_fee"))


@dataclass
class File:
    path: str
    content: str
    site: str = ""
    batch_date: date | None = None
    folder_hour: datetime | None = None
    source: str | None = None
    file_class: str = "BAD_PATH"
    columns: list[str] = field(default_factory=list)
    records: list[dict] = field(default_factory=list)

    def __post_init__(self):
        self.site, *dir_parts, file_name = (
            self.path.split("/") if "/" in self.path else ("", self.path)
        )
        if self.site and file_name and len(dir_parts) == 2 and dir_parts[0] == "batch":
            self.batch_date = (
                midnight := moment(f"{dir_parts[1]} 00:00:00")
            ) and midnight.date()
        if self.site and file_name and len(dir_parts) == 3 and dir_parts[0] == "stream":
            self.folder_hour = moment(f"{dir_parts[1]} {dir_parts[2]}:00:00")
        if self.run_date:
            self.file_class = (
                self._read(file_name)
                if file_name in DAILY_FILES + HOURLY_FILES
                else "SCHEMA_NOT_FOUND"
            )

    def _read(self, file_name: str) -> str:
        self.source, file_format = file_name.split(".")
        try:
            self.columns, self.records = (
                parse_csv if file_format == "csv" else parse_json
            )(self.content)
        except ValueError:
            return "FAILED_TO_READ"
        return (
            "EMPTY_FILE"
            if not self.records
            else "MISSING_COLUMNS" if self.missing else "OK"
        )

    @property
    def run_date(self) -> date | None:
        return self.folder_hour.date() if self.folder_hour else self.batch_date

    @property
    def missing(self) -> list[str]:
        return [name for name in required(self.source) if name not in self.columns]

    @property
    def clean(self) -> list[dict]:
        if self.file_class != "OK":
            return []
        required_columns = required(self.source)
        first_by_key = {}
        for record in self.records:
            first_by_key.setdefault(record.get(required_columns[0]), record)
        return [
            record
            for record in first_by_key.values()
            if all(
                _is_valid(self.source, name, record.get(name))
                for name in required_columns
            )
        ]


def _files(data_dir: str) -> list[File]:
    return [
        File(*row)
        for row in fetch_sql_rows(data_dir, "SELECT path, content FROM landing_files")
    ]


def _group_files_by_folder(
    data_dir: str, kind: str
) -> list[tuple[tuple, dict[str, File]]]:
    files_by_folder = defaultdict(dict)
    for file in _files(data_dir):
        if getattr(file, kind):
            files_by_folder[file.site, getattr(file, kind)].update(
                {file.source: file} if file.source else {}
            )
    return sorted(files_by_folder.items())


def _hourly_records(data_dir: str, source: str):
    for file in _files(data_dir):
        if file.folder_hour and file.source == source:
            yield from (
                (file, row_number, record)
                for row_number, record in enumerate(file.records, 1)
            )


def triage_landing_files(data_dir: str):
    for file in _files(data_dir):
        record_count = (
            len(file.records)
            if file.file_class in ("EMPTY_FILE", "MISSING_COLUMNS", "OK")
            else None
        )
        missing_columns = (
            ", ".join(file.missing) if file.file_class == "MISSING_COLUMNS" else None
        )
        yield file.path, file.file_class, file.source, record_count, missing_columns


def read_ticket_csv_files(data_dir: str):
    for file, row_number, record in _hourly_records(data_dir, "tickets"):
        yield file.path, row_number, file.site, file.folder_hour, *map(
            record.get, VALID_ROWS["tickets"]
        )


def read_order_json_files(data_dir: str):
    parsers = {
        name: {int: whole, float: cents}.get(type(value))
        for name, value in VALID_ROWS["orders"].items()
    }
    parsers |= {"order_created_at": moment, "delivered_at": moment}
    for file, row_number, record in _hourly_records(data_dir, "orders"):
        values = (
            parse(record.get(name)) if parse else record.get(name)
            for name, parse in parsers.items()
        )
        yield file.path, row_number, *values


def quarantine_bad_files(data_dir: str):
    details = {"FAILED_TO_READ": "Could not read file", "EMPTY_FILE": "File is empty"}
    for file in _files(data_dir):
        if file.source and file.file_class != "OK":
            detail = (
                details.get(file.file_class) or f"Missing: {', '.join(file.missing)}"
            )
            reason = f"[{file.source}][{file.file_class}] {detail}"
            yield file.path, file.run_date, file.source, reason, len(
                file.records
            ), file.content


def schema_drift_report(data_dir: str):
    files = [file for file in _files(data_dir) if file.records]
    file_counts = Counter(file.source for file in files)
    files_by_drift = defaultdict(list)
    for file in files:
        for name in set(file.columns) ^ set(required(file.source)):
            files_by_drift[
                file.source, name, "extra" if name in file.columns else "missing"
            ].append(file)
    for drift, affected_files in files_by_drift.items():
        dates = [file.run_date for file in affected_files]
        sites = {file.site for file in affected_files}
        yield *drift, len(affected_files), len(sites), min(dates), max(dates), len(
            affected_files
        ) / file_counts[drift[0]]


def ingest_batch_folders(data_dir: str):
    entries = fetch_sql_rows(
        data_dir, "SELECT site, batch_date, status FROM batch_ledger ORDER BY seq_no"
    )
    latest_statuses = {
        (site, batch_date): status for site, batch_date, status in entries
    }
    seen_keys = defaultdict(set)
    for (site, batch_date), files in _group_files_by_folder(data_dir, "batch_date"):
        if latest_statuses.get((site, batch_date)) == "complete":
            continue
        for source in (name.split(".")[0] for name in DAILY_FILES):
            file = files.get(source) or File("", "", file_class="NOT_FOUND")
            new_keys = {
                whole(record[required(source)[0]]) for record in file.clean
            } - seen_keys[site, source]
            seen_keys[site, source] |= new_keys
            read_count = len(file.records)
            valid_count = len(file.clean)
            yield site, batch_date, source, file.file_class, read_count, valid_count, read_count - valid_count, len(
                new_keys
            )


def _loaded_hours(data_dir: str, excluded_folders=frozenset()):
    """Yield each hourly folder with its files and its valid orders and tickets as (record, is_loaded) pairs."""
    parent_keys, loaded_order_keys = (
        set(fetch_sql_rows(data_dir, "SELECT source, parent_id FROM known_parents")),
        set(),
    )

    def has_valid_foreign_keys(record: dict, *parents: str) -> bool:
        return all(
            (f"{parent}s", whole(record[f"{parent}_id"])) in parent_keys
            for parent in parents
        )

    for (site, folder_hour), files in _group_files_by_folder(data_dir, "folder_hour"):
        if (site, folder_hour) not in excluded_folders:
            orders, tickets = (
                files[source].clean if source in files else []
                for source in ("orders", "tickets")
            )
            orders = [
                (
                    order,
                    has_valid_foreign_keys(order, "customer", "restaurant", "driver"),
                )
                for order in orders
            ]
            loaded_order_keys |= {
                (site, order["order_id"]) for order, is_loaded in orders if is_loaded
            }
            tickets = [
                (
                    ticket,
                    has_valid_foreign_keys(ticket, "agent")
                    and (site, ticket["order_id"]) in loaded_order_keys,
                )
                for ticket in tickets
            ]
            yield site, folder_hour, files, orders, tickets


def ingest_hour_folders(data_dir: str):
    for site, folder_hour, files, *facts in _loaded_hours(data_dir):
        read_count, valid_count = (
            sum(len(getattr(file, attr)) for file in files.values())
            for attr in ("records", "clean")
        )
        yield (
            *(site, folder_hour, len(files)),
            sum(file.file_class != "OK" for file in files.values()),
            sum(name.split(".")[0] not in files for name in HOURLY_FILES),
            *(read_count, valid_count, read_count - valid_count),
            *(
                sum(is_loaded == load_outcome for _, is_loaded in rows)
                for rows in facts
                for load_outcome in (True, False)
            ),
        )


def watch_and_load_new_hours(data_dir: str):
    paths = fetch_sql_rows(
        data_dir, "SELECT path FROM landing_files WHERE modified_at < '2026-01-29'"
    )
    existing_files = [File(path, "") for (path,) in paths]
    for site, folder_hour, _, orders, tickets in _loaded_hours(
        data_dir, {(f.site, f.folder_hour) for f in existing_files}
    ):
        for source, rows, timestamp_columns in (
            ("order", orders, ("order_created_at", "delivered_at")),
            ("ticket", tickets, ("created_at", "resolved_at", "sla_resolve_due_at")),
        ):
            for record, is_loaded in rows:
                start, end, *due = (moment(record[name]) for name in timestamp_columns)
                on_time = end <= due[0] if due else end - start < timedelta(minutes=46)
                fact = (
                    f"{source}s",
                    record[f"{source}_id"],
                    "loaded" if is_loaded else "parked",
                )
                yield site, folder_hour, *fact, *(
                    ts.isoformat(" ", "seconds") for ts in (start, end)
                ), str(on_time)


def operator_incidents(data_dir: str):
    entries = fetch_sql_rows(
        data_dir,
        "SELECT site, batch_date::TIMESTAMP, seq_no, status, reason FROM batch_ledger",
    )
    latest_seq_nos = {
        (site, batch_ts): seq_no for site, batch_ts, seq_no, *_ in sorted(entries)
    }
    for site, batch_ts, seq_no, status, reason in entries:
        if status == "failed":
            kind = (
                "BATCH_FAILED"
                if seq_no == latest_seq_nos[site, batch_ts]
                else "RUN_FAILED"
            )
            yield site, "daily", batch_ts, None, seq_no, kind, reason

    for job, kind, expected_files in (
        ("daily", "batch_date", DAILY_FILES),
        ("hourly", "folder_hour", HOURLY_FILES),
    ):
        for (site, folder), files in _group_files_by_folder(data_dir, kind):
            folder_key = site, job, datetime.fromisoformat(str(folder))
            for source in {
                name.split(".")[0] for name in expected_files
            } - files.keys():
                yield *folder_key, source, None, "NOT_FOUND", None
            for source, file in files.items():
                if file.file_class != "OK":
                    detail = (
                        ", ".join(file.missing)
                        if file.file_class == "MISSING_COLUMNS"
                        else None
                    )
                    yield *folder_key, source, None, file.file_class, detail
