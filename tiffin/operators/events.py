"""Filter and deduplicate ticket lifecycle events, and derive resolution SLA clocks from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import (
    FINAL_STATUSES,
    OPENING_STATUSES,
    RESOLUTION_SLA_MINUTES,
)
from tiffin.functions.times import minutes
from tiffin.model.registry import TICKET_EVENTS
from tiffin.operators.casting import to_stored_types
from tiffin.operators.ordering import first_per_key, min_after, with_running_aggregates


def usable_events(rows: DataFrame) -> DataFrame:
    """Drop events with nulls in essential columns, then deduplicate by event id, keeping the first arrival.

    This is less strict than validation, which rejects every opening event because it has no `old_status`.
    """
    usable_df = to_stored_types(rows, TICKET_EVENTS).dropna(
        subset=["event_id", "ticket_id", "new_status", "event_ts"]
    )
    return first_per_key(usable_df, [TICKET_EVENTS.key], TICKET_EVENTS.arrival_order)


def clock_marks(events_df: DataFrame) -> DataFrame:
    """Select the events that start or stop an SLA clock, with the columns that `resolution_clocks` needs."""
    is_clock_event = F.col("new_status").isin(*OPENING_STATUSES, *FINAL_STATUSES)
    return events_df.filter(is_clock_event).select(
        "event_id", "ticket_id", "event_ts", "new_status"
    )


def resolution_clocks(events_df: DataFrame) -> DataFrame:
    """Return one SLA clock per opening or reopening, with `due_at` and `stopped_at` (null if still running)."""
    status = F.col("new_status")
    clock_events_df = clock_marks(events_df).withColumn(
        "stops", status.isin(*FINAL_STATUSES)
    )
    # Start events sort first on ties, so that a resolution with the same timestamp stops the clock.
    next_stop = min_after(F.when(F.col("stops"), F.col("event_ts")))
    clocks_df = with_running_aggregates(
        clock_events_df,
        ["ticket_id"],
        ["event_ts", "stops", "event_id"],
        stopped_at=next_stop,
    )
    return clocks_df.filter(~F.col("stops")).select(
        "event_id",
        "ticket_id",
        status.alias("started_by"),
        (F.col("event_ts") + minutes(RESOLUTION_SLA_MINUTES)).alias("due_at"),
        "stopped_at",
    )
