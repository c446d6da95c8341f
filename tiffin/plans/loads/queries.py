"""End-to-end runs of the daily and hourly jobs, each returning its load report."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs.daily import DailyJob
from tiffin.jobs.dimensions import load_dimensions
from tiffin.jobs.hourly import HourlyJob, VisibilityPolicy
from tiffin.jobs.incidents import DAILY_RUN, HOURLY_RUN
from tiffin.jobs.runs import read_run_history
from tiffin.jobs.sites import prepare_site_job
from tiffin.jobs.watch import JobScheduler
from tiffin.marts import galaxy, landing, operations
from tiffin.model.registry import (
    ENTITIES,
    HOURLY_SOURCES,
    ORDERS,
    SITE_DAILY_SOURCES,
    TICKETS,
)
from tiffin.plans.landing.queries import WATCH_START_TIME
from tiffin.session import materialize
from tiffin.sources.delivery import OK
from tiffin.sources.landing import LandingBatches, get_folders_created_before
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import SITE_PARTITION_COLUMNS, Warehouse
from tiffin.streaming.intake import (
    consume_in_steps,
    plan_steps_by_row_count,
    watch_archive,
    watch_landing,
)


def daily_batch_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply all pending snapshots to the dimensions, PII vault and calendar, and return a per-file report."""
    warehouse = Warehouse(spark, root)
    DailyJob(warehouse, RawTables(spark, data_dir)).run()
    return (
        operations.daily_files(warehouse.snapshot())
        .filter(F.col("outcome") == OK)
        .drop("outcome")
    )


def hourly_stream_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream hour folders into the fact, orphan and quarantine tables, and return a per-file report."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    load_dimensions(warehouse, raw, ENTITIES)
    watch_archive(
        raw, HOURLY_SOURCES, warehouse, consume_in_steps(HourlyJob(warehouse).load)
    ).awaitTermination()
    return operations.hourly_files(warehouse.snapshot()).drop("outcome")


def warehouse_watch_replay(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Replay the full history through both jobs, with retries, and report when each order and ticket was loaded."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    daily_job = DailyJob(warehouse, raw, ENTITIES, replay=True)
    hourly_job = HourlyJob(warehouse, VisibilityPolicy.AS_IT_HAPPENED)
    JobScheduler(
        daily_job,
        partial(
            watch_archive,
            raw,
            (ORDERS, TICKETS),
            warehouse,
            consume_in_steps(hourly_job.load),
        ),
    ).catch_up()
    return operations.fact_outcomes(warehouse.snapshot())


def ingest_batch_folders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load CSV and JSON files from the sites' pending batch folders, and report on each expected file."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root, SITE_PARTITION_COLUMNS)
    DailyJob(
        warehouse,
        LandingBatches(raw.landing_files(), raw.site_ledger()),
        SITE_DAILY_SOURCES,
    ).run()
    return operations.daily_files(warehouse.snapshot()).drop("versions_closed")


def ingest_hour_folders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the sites' hourly CSV and JSON files into the fact tables, and return per-folder totals.

    The sites have their own facts but share the central customer, restaurant, driver and agent dimensions.
    """
    raw = RawTables(spark, data_dir)
    job = prepare_site_job(raw, root)
    watch_landing(
        raw.landing_stream(), job.warehouse, consume_in_steps(job.load)
    ).awaitTermination()
    return landing.hour_folder_totals(operations.hourly_files(job.warehouse.snapshot()))


def watch_and_load_new_hours(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = WATCH_START_TIME,
) -> DataFrame:
    """Load only the sites' hour folders created from `since` onward, and return their facts formatted as strings."""
    raw = RawTables(spark, data_dir)
    job = prepare_site_job(raw, root)
    excluded_folders_df = materialize(
        get_folders_created_before(raw.landing_files(), since)
    )
    watch_landing(
        raw.landing_stream(),
        job.warehouse,
        consume_in_steps(job.load),
        excluded_folders_df,
    ).awaitTermination()
    timings_df = galaxy.fact_timings(job.warehouse.snapshot())
    return galaxy.format_as_text(timings_df, ["start_time", "end_time", "on_time"])


def run_throughput_log(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    live_hours: int = 6,
    hourly_budget_seconds: float = 300,
    daily_budget_seconds: float = 3600,
) -> DataFrame:
    """Run both jobs and report each run's wall time, rows per second and whether it exceeded its time budget.

    Older history is backfilled in bulk. The last snapshot and the last `live_hours` hour folders are then loaded
    in separate runs, as in production, to measure incremental throughput with the full history in place.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)

    def plan_backfill_and_live_steps(
        backlog: Sequence[tuple[datetime, int]],
    ) -> list[datetime]:
        return [
            *plan_steps_by_row_count()(backlog),
            *(hour for hour, _ in backlog[max(len(backlog) - live_hours, 0) :]),
        ]

    DailyJob(warehouse, raw, ENTITIES, keep_going=True).run(
        dates_per_pass=max(len(raw.batch_dates(ENTITIES)) - 1, 1)
    )
    watch_archive(
        raw,
        HOURLY_SOURCES,
        warehouse,
        consume_in_steps(HourlyJob(warehouse).load, plan_backfill_and_live_steps),
    ).awaitTermination()
    budgets = {HOURLY_RUN: hourly_budget_seconds, DAILY_RUN: daily_budget_seconds}
    return operations.throughput(
        warehouse.snapshot(), read_run_history(warehouse), budgets
    )
