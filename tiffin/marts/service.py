"""Delivery and support SLA reports built from accepted orders and tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import (
    DELIVERY_SLA_MINUTES,
    sum_counts,
    delivered_on_time,
    delivery_minutes,
    sum_money,
    safe_divide,
    resolution_breached,
    resolve_minutes,
    response_breached,
)
from tiffin.functions.parsing import trim_whitespace
from tiffin.functions.times import (
    as_date,
    ceil_to_hour,
    hours_interval,
    minutes,
    start_of_hour,
    hours_between,
    minutes_between,
)
from tiffin.marts.complaints import with_ticket_totals
from tiffin.operators import histograms
from tiffin.operators.frames import repeat_rows
from tiffin.operators.joins import lookup, lookup_as_of
from tiffin.operators.scd import build_validity_periods
from tiffin.session import materialize


def deliveries_by_region_hour(orders: DataFrame) -> DataFrame:
    """Return delivery SLA metrics by region and hour of day, with exact duration percentiles."""
    group_cols = ["region_id", "hour_of_day"]
    with_duration = orders.withColumns(
        {"hour_of_day": F.hour("order_created_at"), "minutes": delivery_minutes()}
    )
    duration_histogram = histograms.histogram(
        with_duration,
        group_cols,
        "minutes",
        F.count_if(delivered_on_time()).alias("on_time"),
    )
    return duration_histogram.groupBy(*group_cols).agg(
        F.sum("rows").alias("orders"),
        (F.sum("rows") - F.sum("on_time")).alias("late_orders"),
        safe_divide(F.sum("on_time"), F.sum("rows")).alias("on_time_rate"),
        histograms.mean("minutes").alias("avg_minutes"),
        histograms.percentile("minutes", 50).alias("p50_minutes"),
        histograms.percentile("minutes", 90).alias("p90_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def driver_scorecard(
    orders: DataFrame, tickets: DataFrame, latest_drivers: DataFrame
) -> DataFrame:
    """Compare each driver's observed and stated on-time rates, ranking by observed rate within vehicle type."""
    observed = (
        with_ticket_totals(orders, tickets)
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("orders"),
            safe_divide(F.count_if(delivered_on_time()), F.count("*")).alias(
                "observed_on_time_rate"
            ),
            F.avg(delivery_minutes()).alias("avg_minutes"),
            sum_counts("tickets").alias("tickets"),
        )
    )
    stated = latest_drivers.select(
        "driver_id",
        trim_whitespace("vehicle_type").alias("vehicle_type"),
        F.col("on_time_rate").alias("stated_on_time_rate"),
    )
    scorecards = materialize(
        stated.join(observed, "driver_id", "left").fillna(0, ["orders", "tickets"])
    )

    rank_keys = ["vehicle_type", "observed_on_time_rate"]
    rate_histogram = histograms.histogram(
        scorecards.filter(F.col("orders") > 0), rank_keys[:1], rank_keys[1]
    )
    rank = (
        (F.col("rows_in_group") - F.col("rows_up_to") + 1)
        .cast("int")
        .alias("punctuality_rank")
    )
    return lookup(scorecards, rate_histogram.select(*rank_keys, rank), rank_keys)


def tickets_by_priority_channel(tickets: DataFrame) -> DataFrame:
    """Return first-response and resolution SLA metrics by day, priority and channel."""
    delay = minutes_between("sla_resolve_due_at", "resolved_at")
    is_compliant = ~(response_breached() | resolution_breached())
    return tickets.groupBy(
        as_date("created_at").alias("created_date"), "priority_id", "channel_id"
    ).agg(
        F.count("*").alias("tickets"),
        F.count_if(response_breached()).alias("response_breaches"),
        F.count_if(resolution_breached()).alias("resolution_breaches"),
        safe_divide(F.count_if(is_compliant), F.count("*")).alias("compliance_rate"),
        F.avg(resolve_minutes()).alias("avg_resolve_min"),
        F.avg(F.when(resolution_breached(), delay)).alias("avg_delay_min"),
    )


def agent_scorecard(tickets: DataFrame, clean_agents: DataFrame) -> DataFrame:
    """Return SLA compliance, median resolution time and refunds by agent and their team as of ticket creation."""
    group_cols = ["team_id", "agent_id"]
    team_history = build_validity_periods(
        clean_agents, "agent_id", team_id=F.col("team_id")
    )
    with_team = lookup_as_of(
        tickets, team_history, "agent_id", as_date("created_at")
    ).filter(F.isnotnull("team_id"))
    duration_histogram = histograms.histogram(
        with_team.withColumn("minutes", resolve_minutes()),
        group_cols,
        "minutes",
        F.count_if(~resolution_breached()).alias("on_time"),
        sum_money("refund_amount").alias("refunds"),
    )
    scorecards = materialize(
        duration_histogram.groupBy(*group_cols).agg(
            F.sum("rows").alias("tickets"),
            F.sum("on_time").alias("on_time"),
            histograms.median("minutes").alias("median_resolve_min"),
            sum_money("refunds").alias("refunds"),
        )
    )
    team_rates = scorecards.groupBy("team_id").agg(
        safe_divide(F.sum("on_time"), F.sum("tickets")).alias("team_on_time_rate")
    )
    return lookup(scorecards, team_rates, "team_id").select(
        *group_cols,
        "tickets",
        safe_divide("on_time", "tickets").alias("on_time_rate"),
        "team_on_time_rate",
        "median_resolve_min",
        "refunds",
    )


def breaches(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per delivery, first-response or resolution SLA breach."""

    def build_sla_struct(
        sla: str, is_breached: Column, due_at: Column, met_at_col: str
    ) -> Column:
        fields = {
            "sla": F.lit(sla),
            "missed": is_breached,
            "due_at": due_at,
            "met_at": F.col(met_at_col),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def explode_slas(
        facts: DataFrame, id_col: str, owner_col: str, *sla_structs: Column
    ) -> DataFrame:
        return facts.select(
            F.col(id_col).alias("fact_id"),
            F.col(owner_col).alias("owner_id"),
            F.inline(F.array(*sla_structs)),
        )

    delivery_due_at = F.col("order_created_at") + minutes(DELIVERY_SLA_MINUTES)
    delivery = build_sla_struct(
        "delivery", ~delivered_on_time(), delivery_due_at, "delivered_at"
    )
    response = build_sla_struct(
        "first_response",
        response_breached(),
        F.col("sla_first_due_at"),
        "first_response_at",
    )
    resolution = build_sla_struct(
        "resolution", resolution_breached(), F.col("sla_resolve_due_at"), "resolved_at"
    )
    order_slas = explode_slas(orders, "order_id", "driver_id", delivery)
    ticket_slas = explode_slas(tickets, "ticket_id", "agent_id", response, resolution)
    minutes_late = minutes_between("due_at", "met_at").alias("minutes_late")
    breached = order_slas.union(ticket_slas).filter("missed")
    return breached.select(
        "sla", "fact_id", "due_at", "met_at", minutes_late, "owner_id"
    )


def open_tickets_by_hour(tickets: DataFrame) -> DataFrame:
    """Count open, overdue and unanswered tickets by priority at the start of each hour.

    Tickets with the same priority and hourly state boundaries are pre-aggregated before being
    expanded to one row per hour.
    """
    ticket_groups = tickets.groupBy(
        "priority_id",
        ceil_to_hour("created_at").alias("open_from"),
        ceil_to_hour("resolved_at").alias("closed_from"),
        ceil_to_hour("first_response_at").alias("answered_from"),
        start_of_hour("sla_resolve_due_at").alias("due_in_hour"),
    ).agg(F.count("*").alias("tickets"), F.min("created_at").alias("oldest"))
    expanded = repeat_rows(
        ticket_groups, hours_between("open_from", "closed_from"), "hour"
    )
    as_of = F.col("as_of")
    ticket_count = F.col("tickets")
    return (
        expanded.withColumn(
            "as_of", F.col("open_from") + hours_interval(1) * F.col("hour")
        )
        .groupBy("priority_id", "as_of")
        .agg(
            F.sum(ticket_count).alias("open_tickets"),
            sum_counts(F.when(as_of > F.col("due_in_hour"), ticket_count)).alias(
                "overdue_tickets"
            ),
            sum_counts(F.when(as_of < F.col("answered_from"), ticket_count)).alias(
                "unanswered_tickets"
            ),
            minutes_between(F.min("oldest"), as_of).alias("oldest_minutes"),
        )
    )
