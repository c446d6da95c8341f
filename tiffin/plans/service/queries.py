"""Queries that measure delivery and ticket SLA compliance."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.marts import complaints, estimates, lifecycle, service
from tiffin.model.registry import AGENTS, DRIVERS, ORDERS, TICKET_EVENTS, TICKETS
from tiffin.model.tables import FACT_TICKET_EVENTS, SLA_BREACHES
from tiffin.operators.events import usable_events
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Warehouse


def delivery_sla_by_region_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery SLA compliance by region and hour of day, with exact percentiles."""
    return service.deliveries_by_region_hour(
        RawTables(spark, data_dir).accepted(ORDERS)
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each restaurant's delivery times."""
    return estimates.delivery_percentiles(RawTables(spark, data_dir).accepted(ORDERS))


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's observed on-time rate and complaints with their stated on-time rate."""
    raw = RawTables(spark, data_dir)
    return service.driver_scorecard(
        raw.accepted(ORDERS), raw.accepted(TICKETS), raw.latest(DRIVERS)
    )


def late_delivery_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report complaints and refunds by delivery duration."""
    raw = RawTables(spark, data_dir)
    return complaints.complaints_by_delivery_time(
        raw.accepted(ORDERS), raw.accepted(TICKETS)
    )


def ticket_sla_by_priority_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-response and resolution SLA compliance per day, priority and channel."""
    return service.tickets_by_priority_channel(
        RawTables(spark, data_dir).accepted(TICKETS)
    )


def agent_team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score support agents within their teams, using point-in-time team membership."""
    raw = RawTables(spark, data_dir)
    return service.agent_scorecard(raw.accepted(TICKETS), raw.clean(AGENTS))


def open_ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, overdue and unanswered tickets per priority at each hour boundary."""
    return service.open_tickets_by_hour(RawTables(spark, data_dir).accepted(TICKETS))


def sla_breach_list(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all delivery, first-response and resolution SLA breaches to one table for alerting."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    breaches_df = service.breaches(raw.accepted(ORDERS), raw.accepted(TICKETS))
    return warehouse.publish(
        warehouse.snapshot().replacing(SLA_BREACHES, breaches_df)
    ).read(SLA_BREACHES)


def ticket_status_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each ticket's status periods to a fact table, flagging missing events."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    periods_df = lifecycle.status_periods(usable_events(raw.rows(TICKET_EVENTS)))
    return warehouse.publish(
        warehouse.snapshot().replacing(FACT_TICKET_EVENTS, periods_df)
    ).read(FACT_TICKET_EVENTS)


def ticket_reopen_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ticket reopen rate and actual resolution time per complaint reason."""
    raw = RawTables(spark, data_dir)
    return lifecycle.reopen_rates(
        raw.accepted(TICKETS), usable_events(raw.rows(TICKET_EVENTS))
    )
