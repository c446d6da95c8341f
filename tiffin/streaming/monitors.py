"""Live monitors on the hourly streams.

Each monitor updates a table as folders arrive, stores its state and progress in the warehouse, and
produces the same result regardless of micro-batch boundaries. None uses a watermark: late-arriving
rows must be included or counted as late, never silently dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import (
    hours_interval,
    start_of_hour,
    hours_between,
    minutes_between,
)
from tiffin.marts import alerts, lifecycle
from tiffin.model import tables
from tiffin.model.fields import FOLDER_HOUR
from tiffin.model.registry import ORDERS, TICKETS
from tiffin.operators.events import clock_marks, resolution_clocks
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.operators.validation import count_rows_per_file
from tiffin.session import materialize
from tiffin.sources.delivery import Delivery
from tiffin.sources.raw import RawTables
from tiffin.storage.upserts import read_current_rows, upsert
from tiffin.storage.warehouse import TableChange, Progress, Snapshot, Warehouse
from tiffin.streaming.accepted import (
    ACCEPTED_ORDERS,
    ACCEPTED_TICKETS,
    USABLE_EVENTS,
    AcceptedLog,
    SourceSelection,
    get_folder_hour_range,
)
from tiffin.streaming.intake import watch_archive
from tiffin.streaming.queries import (
    start_upsert_query,
    get_stateful_session,
    start_query,
)

# A ticket matches its order only if their folders are at most this many hours apart.
MATCH_HOURS = 24
# Approximate maximum number of clock markers per salted ticket key (lane) in a micro-batch, to limit bucket skew.
LANE_MARKS = 100_000


class Monitor(ABC):
    """Watches the archive for new hourly folders and keeps `table` up to date."""

    table: tables.Table

    def __init__(self, warehouse: Warehouse, raw: RawTables):
        self.warehouse = warehouse
        self.raw = raw

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        active_run_ids = {query.runId for query in self.warehouse.spark.streams.active}
        for query in self._stages(every=None):
            # A log query started by another monitor keeps running, so only wait for it to catch up.
            wait = (
                query.processAllAvailable
                if query.runId in active_run_ids
                else query.awaitTermination
            )
            wait()

    def start(self, every: str) -> list[StreamingQuery]:
        """Start long-running queries that poll for new folders at a trigger interval such as "1 minute"."""
        return list(self._stages(every))

    def result(self) -> DataFrame:
        """Return the current rows of the monitor's table."""
        return read_current_rows(self.warehouse, self.table)

    @abstractmethod
    def _stages(self, every: str | None) -> Iterator[StreamingQuery]:
        """Start the monitor's queries in dependency order."""


class DeduplicatingMonitor(Monitor):
    """A monitor that reads the shared logs of its `selections`, which are deduplicated by key across all history."""

    selections: Sequence[SourceSelection]

    def __init__(self, warehouse: Warehouse, raw: RawTables):
        super().__init__(warehouse, raw)
        self.logs = [AcceptedLog(warehouse, selection) for selection in self.selections]

    def _stages(self, every: str | None) -> Iterator[StreamingQuery]:
        yield from [log.follow(self.raw, every) for log in self.logs]
        yield self._count(every)

    @abstractmethod
    def _count(self, every: str | None) -> StreamingQuery:
        """Start the query that updates the table from the logs."""


class AggregatingMonitor(DeduplicatingMonitor):
    """A monitor that runs one streaming aggregation over the accepted rows, backed by Spark's state store."""

    @staticmethod
    @abstractmethod
    def aggregate(rows: DataFrame) -> DataFrame:
        """Aggregate the input into rows of `table`, grouped by its key."""

    def _count(self, every: str | None) -> StreamingQuery:
        (log,) = self.logs
        aggregated_df = self.aggregate(
            log.read_stream(get_stateful_session(self.warehouse.spark))
        )
        return start_upsert_query(aggregated_df, self.warehouse, self.table, every)


class MergingMonitor(DeduplicatingMonitor):
    """A monitor with one row per ticket. Each micro-batch is merged into its table, which is its only state."""

    @abstractmethod
    def _merge(self, batch_df: DataFrame, progress: Progress) -> None:
        """Merge newly accepted rows into the table and record the progress in the same commit."""

    def _count(self, every: str | None) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, progress: Progress) -> None:
            if not self.warehouse.snapshot().has_reached(progress):
                self._merge(batch_df, progress)

        accepted_df = union_all(
            log.read_stream(self.warehouse.spark) for log in self.logs
        )
        return start_query(
            accepted_df, self.warehouse, self.table.name, process_batch, every
        )


class HourlyRevenue(AggregatingMonitor):
    """Revenue per region and hour."""

    table = tables.HOURLY_REVENUE
    selections = (ACCEPTED_ORDERS,)
    aggregate = staticmethod(alerts.hourly_revenue)


class DeliveryAlerts(AggregatingMonitor):
    """Regions whose recent orders are mostly late. An alert is withdrawn if later orders clear it."""

    table = tables.DELIVERY_ALERTS
    selections = (ACCEPTED_ORDERS,)
    aggregate = staticmethod(alerts.delivery_windows)

    def result(self) -> DataFrame:
        return super().result().filter("is_raised").drop("is_raised")


class TicketStatuses(MergingMonitor):
    """Each ticket's current status."""

    table = tables.TICKET_STATUSES
    selections = (USABLE_EVENTS,)

    def _merge(self, batch_df: DataFrame, progress: Progress) -> None:
        existing_df = read_current_rows(self.warehouse, self.table, matching=batch_df)
        upsert(
            self.warehouse,
            self.table,
            lifecycle.current_statuses(batch_df, existing_df),
            progress=progress,
        )

    def result(self) -> DataFrame:
        return super().result().drop(FOLDER_HOUR, "seq_no")


class OrderMatches(MergingMonitor):
    """Joins each ticket to its order, regardless of which arrives first.

    A stream-stream join would buffer an unmatched ticket until its join window expires, and put all tickets
    of one order in one partition. Here a ticket is visible immediately and is updated when its order arrives.
    """

    table = tables.ORDER_MATCHES
    selections = (ACCEPTED_ORDERS, ACCEPTED_TICKETS)

    def _merge(self, batch_df: DataFrame, progress: Progress) -> None:
        if not (bounds := get_folder_hour_range(batch_df)):
            return
        # A ticket changes only if it or its order is new, and it can only match orders within its own join window.
        (order_log, ticket_log), keys_df = (
            self.logs,
            batch_df.select("order_id").distinct(),
        )
        affected_df = lookup(
            ticket_log.read_around(*bounds, MATCH_HOURS),
            keys_df,
            "order_id",
            "semi",
            nulls_match=True,
        )
        matches_df = _match_tickets_to_orders(
            affected_df, order_log.read_around(*bounds, 2 * MATCH_HOURS)
        )
        upsert(self.warehouse, self.table, matches_df, progress=progress)


def _match_tickets_to_orders(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    ticket_hour = F.col(FOLDER_HOUR)
    order_hour = F.col("order_came")
    in_window = order_hour.between(
        ticket_hour - hours_interval(MATCH_HOURS),
        ticket_hour + hours_interval(MATCH_HOURS),
    )
    orders = orders.drop("seq_no").withColumnRenamed(FOLDER_HOUR, "order_came")
    is_matched = order_hour.isNotNull()
    return lookup(tickets, orders, "order_id", condition=in_window).withColumns(
        {
            "matched": is_matched,
            "order_amount": F.col("total_amount"),
            "wait_hours": F.when(
                is_matched, F.greatest(hours_between(ticket_hour, order_hour), F.lit(0))
            ),
            "minutes_to_complaint": minutes_between("order_created_at", "created_at"),
        }
    )


class OverdueTickets(MergingMonitor):
    """Ticket openings and reopenings that missed their resolution deadline, as of the latest event time seen.

    A late-arriving event can stop any of its ticket's resolution clocks, so clocks are recomputed for every ticket
    affected by a micro-batch. Earlier markers are read from a bucketed table to avoid shuffling unaffected tickets.
    """

    table = tables.RESOLUTION_CLOCKS
    selections = (USABLE_EVENTS,)

    def _merge(self, batch_df: DataFrame, progress: Progress) -> None:
        snapshot = self.warehouse.snapshot()
        markers_df = clock_marks(batch_df)
        affected_df = materialize(
            markers_df.groupBy("ticket_id").agg(
                F.ceil(F.count("*") / LANE_MARKS).alias("lanes")
            )
        )
        history_df = materialize(
            _read_stored_markers(snapshot, affected_df).unionByName(markers_df)
        )

        salted_df = lookup(markers_df, affected_df, "ticket_id").select(
            "*", _lane_key(F.pmod(F.xxhash64("event_id"), "lanes"))
        )
        event_times_df = snapshot.read(tables.LATEST_EVENT).union(
            batch_df.select("event_ts")
        )
        state_changes = (
            TableChange(tables.CLOCK_MARKS, salted_df),
            TableChange(tables.HOT_TICKETS, affected_df.filter("lanes > 1")),
            snapshot.replacing(
                tables.LATEST_EVENT,
                event_times_df.agg(F.max("event_ts").alias("event_ts")),
            ),
        )
        upsert(
            self.warehouse,
            self.table,
            resolution_clocks(history_df),
            *state_changes,
            progress=progress,
        )

    def result(self) -> DataFrame:
        latest_event_ts = self.warehouse.read(tables.LATEST_EVENT).scalar()
        return (
            super()
            .result()
            .filter(F.coalesce("stopped_at", latest_event_ts) > F.col("due_at"))
        )


def _read_stored_markers(snapshot: Snapshot, tickets_df: DataFrame) -> DataFrame:
    """Read the stored clock markers for the given tickets, across every salted key each has ever used."""
    hot_tickets_df = lookup(
        snapshot.read(tables.HOT_TICKETS),
        tickets_df.select("ticket_id"),
        "ticket_id",
        "semi",
    )
    salts_df = tickets_df.unionByName(hot_tickets_df).withColumn(
        "number", F.expr("explode(sequence(0L, lanes - 1))")
    )
    return snapshot.matching(
        tables.CLOCK_MARKS, salts_df.select(_lane_key(F.col("number")))
    ).drop("lane")


def _lane_key(salt: Column) -> Column:
    return F.concat_ws("/", salt, "ticket_id").alias("lane")


class QualityAlerts(Monitor):
    """Hours in which a source sent no data, or far more invalid rows than usual."""

    table = tables.QUALITY_ALERTS

    def _stages(self, every: str | None) -> Iterator[StreamingQuery]:
        yield watch_archive(
            self.raw,
            (ORDERS, TICKETS),
            self.warehouse,
            self._consume,
            self.table.name,
            every,
        )

    def _consume(self, delivery: Delivery, progress: Progress) -> None:
        snapshot = self.warehouse.snapshot()
        if snapshot.has_reached(progress) or not delivery.sources:
            return
        per_file_df = union_all(
            count_rows_per_file(delivery.rows(source), source)
            for source in delivery.sources
        )
        new_df = per_file_df.select(
            "source",
            start_of_hour(FOLDER_HOUR),
            "rows_in",
            F.col("rows_in") - F.col("rows_clean"),
        )
        by_hour = (
            snapshot.read(tables.HOURLY_QUALITY)
            .union(new_df)
            .groupBy("source", "hour_start")
        )
        counts_df = materialize(
            by_hour.agg(
                *(F.sum(name).alias(name) for name in ("rows_in", "rows_rejected"))
            )
        )
        self.warehouse.publish(
            snapshot.replacing(tables.HOURLY_QUALITY, counts_df),
            snapshot.replacing(self.table, alerts.quality_alerts(counts_df)),
            progress=progress,
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(self.table)
