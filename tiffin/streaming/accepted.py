"""The first stage of the monitors: deduplicate hourly folders into a log with one row per key.

Spark's streaming deduplication keeps an arbitrary duplicate within a micro-batch, but the monitors need
the first valid one. Each batch is therefore deduplicated against a bucketed table of previously seen keys.
There is one log per source, which all monitors of a warehouse read as an append-only stream.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import hours_interval, timestamp_literal
from tiffin.model.fields import FOLDER_HOUR, Source
from tiffin.model.registry import ORDERS, TICKET_EVENTS, TICKETS
from tiffin.model.tables import COUNTED_KEYS, MONITORS
from tiffin.operators.events import usable_events
from tiffin.operators.validation import accepted_rows
from tiffin.sources.delivery import Delivery
from tiffin.sources.raw import RawTables
from tiffin.storage.journal import Journal
from tiffin.storage.warehouse import TableChange, Progress, Warehouse
from tiffin.streaming.intake import consume_in_steps, watch_archive
from tiffin.streaming.queries import get_active_query


@dataclass(frozen=True)
class SourceSelection:
    """Defines how a source's rows are filtered, deduplicated and cast, and which columns are logged."""

    source: Source
    choose: Callable[[DataFrame], DataFrame]
    values: tuple[str, ...]

    @property
    def columns(self) -> dict[str, str]:
        types = {field.name: field.stored_type for field in self.source.fields}
        logged_columns = {name: types[name] for name in (self.source.key, *self.values)}
        return {FOLDER_HOUR: "timestamp_ntz", "seq_no": "bigint", **logged_columns}

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


ACCEPTED_ORDERS = SourceSelection(
    ORDERS,
    partial(accepted_rows, source=ORDERS),
    ("region_id", "total_amount", "order_created_at", "delivered_at"),
)
ACCEPTED_TICKETS = SourceSelection(
    TICKETS, partial(accepted_rows, source=TICKETS), ("order_id", "created_at")
)
USABLE_EVENTS = SourceSelection(
    TICKET_EVENTS, usable_events, ("ticket_id", "agent_id", "event_ts", "new_status")
)


class AcceptedLog(Journal):
    """A log of one source's accepted rows for the monitors, with one entry per micro-batch step.

    Entries are named `<step>_<first folder>_<last folder>`, so readers can prune them by time range.
    """

    def __init__(self, warehouse: Warehouse, selection: SourceSelection):
        self._warehouse = warehouse
        self._selection = selection
        self._name = f"accepted_{selection.source.name}"
        super().__init__(
            warehouse.spark,
            f"{warehouse.root}/{MONITORS}/{self._name}",
            selection.schema,
        )

    def follow(self, raw: RawTables, every: str | None) -> StreamingQuery:
        """Start the query that populates the log from the archive, or reuse it if another monitor is running it."""
        query = get_active_query(self._warehouse, self._name)
        sources = [self._selection.source]
        return query or watch_archive(
            raw,
            sources,
            self._warehouse,
            consume_in_steps(self._add),
            self._name,
            every,
        )

    def read_around(
        self, start: datetime, end: datetime, margin_hours: int
    ) -> DataFrame:
        """Read rows with a folder hour from `start` to `end` inclusive, extended by `margin_hours` on each side."""

        def can_prune(entry: str) -> bool:
            bounds = [datetime.fromisoformat(hour) for hour in entry.split("_")[1:]]
            return bool(bounds) and max(
                bounds[0] - end, start - bounds[-1]
            ) > timedelta(hours=margin_hours)

        names = ",".join(name for name in self.entries() if not can_prune(name))
        margin = hours_interval(margin_hours)
        in_range = F.col(FOLDER_HOUR).between(
            timestamp_literal(start) - margin, timestamp_literal(end) + margin
        )
        return self.read(f"{{{names}}}").filter(in_range)

    def _add(self, delivery: Delivery, progress: Progress) -> None:
        """Append the delivery's rows with unseen keys, then record those keys. Idempotent on replay."""
        source = self._selection.source
        snapshot = self._warehouse.snapshot()
        if snapshot.has_reached(progress) or source not in delivery.sources:
            return
        step_id = f"{progress.batch_id:032d}"
        df = delivery.rows(source)
        keys_table = COUNTED_KEYS[source]
        if not self.entries(f"{step_id}*"):
            new_df = self._selection.choose(df).join(
                snapshot.matching(keys_table, df), source.key, "left_anti"
            )
            # Hadoop does not allow colons in file names.
            bounds = (
                hour.isoformat().replace(":", "")
                for hour in get_folder_hour_range(df) or ()
            )
            self.append(
                "_".join([step_id, *bounds]), new_df.select(*self._selection.columns)
            )
        self._warehouse.publish(
            TableChange(keys_table, self.read(f"{step_id}*")), progress=progress
        )


def get_folder_hour_range(df: DataFrame) -> tuple[datetime, datetime] | None:
    """Return the earliest and latest folder hour, or None if `df` is empty."""
    min_hour, max_hour = df.agg(F.min(FOLDER_HOUR), F.max(FOLDER_HOUR)).first()
    return min_hour and (min_hour, max_hour)
