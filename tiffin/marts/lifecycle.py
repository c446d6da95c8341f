"""Ticket lifecycle reports, built from valid ticket events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import FINAL_STATUSES, REOPENED, sum_counts, safe_divide
from tiffin.functions.times import minutes_between, seconds_between
from tiffin.model.registry import TICKET_EVENTS
from tiffin.operators.ordering import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)

_EVENT_ORDER = ["event_ts", *TICKET_EVENTS.arrival_order]


def status_periods(events: DataFrame) -> DataFrame:
    """Return one row per event with the time spent in its status. `chain_broken` flags gaps left by missing events."""
    sequenced_events = with_running_aggregates(
        events.select(
            "ticket_id", "event_id", "old_status", "new_status", *_EVENT_ORDER
        ),
        ["ticket_id"],
        _EVENT_ORDER,
        earlier=sum_before(F.lit(1)),
        previous=max_before(F.struct(*_EVENT_ORDER, "new_status")),
        left_at=min_after(F.col("event_ts")),
    )
    return sequenced_events.select(
        "ticket_id",
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("step"),
        "event_id",
        F.col("new_status").alias("status"),
        F.col("event_ts").alias("entered_at"),
        "left_at",
        seconds_between("event_ts", "left_at").alias("seconds_in_status"),
        (~F.col("old_status").eqNullSafe(F.col("previous.new_status"))).alias(
            "chain_broken"
        ),
    )


def current_statuses(events: DataFrame, previous_statuses: DataFrame) -> DataFrame:
    """Update each ticket's latest status and totals by merging new events into this function's previous output."""
    updates = events.select(
        "ticket_id",
        F.col("new_status").alias("status"),
        "agent_id",
        *(F.col("event_ts").alias(name) for name in ("status_since", "first_event_at")),
        F.lit(1).alias("events"),
        (F.col("new_status") == REOPENED).cast("int").alias("reopenings"),
        *TICKET_EVENTS.arrival_order,
    )
    by_ticket = updates.union(previous_statuses.select(*updates.columns)).groupBy(
        "ticket_id"
    )
    totals = by_ticket.agg(
        F.max(
            F.struct("status_since", *TICKET_EVENTS.arrival_order, "status", "agent_id")
        ).alias("latest"),
        F.min("first_event_at").alias("first_event_at"),
        *(F.sum(name).alias(name) for name in ("events", "reopenings")),
    )
    is_open = ~F.col("latest.status").isin(*FINAL_STATUSES)
    return totals.select("*", "latest.*", is_open.alias("is_open")).drop("latest")


def reopen_rates(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the ticket reopen rate and average time to final resolution per complaint reason."""
    status = F.col("new_status")
    ticket_stats = events.groupBy("ticket_id").agg(
        F.count_if(status == REOPENED).alias("reopenings"),
        F.max(F.when(status.isin(*FINAL_STATUSES), F.col("event_ts"))).alias(
            "settled_at"
        ),
    )
    reopened_count = F.count_if(F.col("reopenings") > 0)
    return (
        tickets.join(ticket_stats, "ticket_id", "left")
        .groupBy("reason_id")
        .agg(
            F.count("*").alias("tickets"),
            reopened_count.alias("reopened_tickets"),
            sum_counts("reopenings").alias("reopen_events"),
            safe_divide(reopened_count, F.count("*")).alias("reopen_rate"),
            F.avg(minutes_between("created_at", "settled_at")).alias(
                "avg_final_minutes"
            ),
        )
    )
