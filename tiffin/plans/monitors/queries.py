"""Queries that run each monitor over all hour folders. Reusing a root resumes from the previous run."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import monitors


def _run_monitor(
    monitor_cls: type[monitors.Monitor],
    spark: SparkSession,
    data_dir: str,
    root: str | None,
) -> DataFrame:
    monitor = monitor_cls(Warehouse(spark, root), RawTables(spark, data_dir))
    monitor.catch_up()
    return monitor.result()


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly revenue per region, deduplicating orders and counting very late arrivals separately."""
    return _run_monitor(monitors.HourlyRevenue, spark, data_dir, root)


def stream_delivery_sla_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert when at least half of a region's recent orders breach the delivery SLA."""
    return _run_monitor(monitors.DeliveryAlerts, spark, data_dir, root)


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert when an hour has no file or far more rejected rows than usual."""
    return _run_monitor(monitors.QualityAlerts, spark, data_dir, root)


def stream_order_ticket_match(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match tickets to orders regardless of which arrives first, and report tickets that time out unmatched."""
    return _run_monitor(monitors.OrderMatches, spark, data_dir, root)


def stream_ticket_status(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each ticket's current status, tolerating duplicate and out-of-order events."""
    return _run_monitor(monitors.TicketStatuses, spark, data_dir, root)


def stream_overdue_ticket_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Alert on each opened or reopened ticket that is not resolved in time."""
    return _run_monitor(monitors.OverdueTickets, spark, data_dir, root)
