"""Ingest newly arrived files as deliveries, processing each file once."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, datetime
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import utc_now
from tiffin.jobs.quarantine import add_bad_files
from tiffin.model.fields import Source
from tiffin.model.registry import SOURCES
from tiffin.model.tables import HOURLY_LOG
from tiffin.operators.frames import repartition_if_small
from tiffin.operators.joins import lookup
from tiffin.sources import landing
from tiffin.sources.delivery import FAILED_TO_READ, OK, Delivery
from tiffin.sources.directory import LandingDirectory
from tiffin.sources.raw import RawTables, get_source_for_path
from tiffin.storage.warehouse import Progress, Warehouse
from tiffin.streaming.queries import start_query

log = logging.getLogger(__name__)

Consumer = Callable[[Delivery, Progress], None]
# Takes a backlog as (hour, row count) pairs and returns the hours at which a new step starts.
StepPlanner = Callable[[Sequence[tuple[datetime, int]]], Iterable[datetime]]

ROWS_PER_STEP = 200_000_000
# Copy the remaining backlog once it shrinks to this fraction, so all copies total at most a third of the original.
_MIN_COPY_FRACTION = 0.25


def watch_archive(
    raw: RawTables,
    sources: Sequence[Source],
    warehouse: Warehouse,
    consume: Consumer,
    name: str = "hourly",
    every: str | None = None,
) -> StreamingQuery:
    """Stream newly archived hourly folders to `consume`.

    The stream contains only the file listing, and each micro-batch reads its files with their sources'
    declared schemas. This enables column pruning, gives the planner size statistics, and lets unreadable
    files be quarantined without blocking the rest. Any other failure stops the stream, which retries
    the same files on restart.
    """

    def process_batch(listing_df: DataFrame, progress: Progress) -> None:
        # These are the paths that the file source has just logged, one per new file.
        paths = sorted(row.path for row in listing_df.collect())
        load_skipping_corrupt_files(
            raw,
            raw.delivery_of_files(paths),
            warehouse,
            lambda delivery: consume(delivery, progress),
        )

    return start_query(raw.arrivals(sources), warehouse, name, process_batch, every)


def load_skipping_corrupt_files(
    raw: RawTables,
    delivery: Delivery,
    warehouse: Warehouse,
    load: Callable[[Delivery], None],
) -> None:
    """Load archived files. If any are unreadable, quarantine them and retry with the remaining files."""
    try:
        load(delivery)
    except (PySparkException, Py4JJavaError):
        paths = sorted(
            unquote(uri)
            for source in delivery.sources
            for uri in delivery.rows(source).inputFiles()
        )
        unreadable_paths = _find_unreadable_files(raw, paths)
        if not unreadable_paths:
            raise
        _set_aside(warehouse, unreadable_paths)
        load(raw.delivery_of_files(sorted(set(paths) - set(unreadable_paths))))


def watch_landing(
    files_df: DataFrame,
    warehouse: Warehouse,
    consume: Consumer,
    ignored_folders_df: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream hourly folders to `consume`. Each row of `files_df` holds a whole CSV or JSON file."""

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        if ignored_folders_df is not None:
            batch_df = lookup(
                landing.filter_hourly_files(batch_df),
                ignored_folders_df,
                landing.HOUR_FOLDER_KEYS,
                "anti",
            )
        consume(landing.build_hourly_delivery(repartition_if_small(batch_df)), progress)

    return start_query(files_df, warehouse, "hourly", process_batch, every)


def watch_directory(
    directory: LandingDirectory,
    warehouse: Warehouse,
    consume: Consumer,
    run_date: date | None = None,
    since: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream hourly folders from a landing directory to the hourly job, optionally for a single date.

    A new file triggers a load of its folder. After a settling delay, every file that is not marked as loaded in
    the hourly log is read, including previously empty or corrupt files. If `since` is set, folders that had a
    file before that time are skipped, even if they receive new files.
    """

    def filter_pending_files(df: DataFrame) -> DataFrame:
        if since is not None:
            df = lookup(
                df,
                landing.get_folders_created_before(df, since),
                landing.HOUR_FOLDER_KEYS,
                "anti",
            )
        loaded_df = warehouse.read(HOURLY_LOG).filter(F.col("outcome") == OK)
        with_source_df = df.withColumn("source", landing.resolve_source_name(SOURCES))
        return with_source_df.join(
            loaded_df, [*landing.HOUR_FOLDER_KEYS, "source"], "anti"
        )

    def process_batch(listing_df: DataFrame, progress: Progress) -> None:
        by_folder = listing_df.groupBy(F.substring_index("path", "/", 4))
        mtime_by_folder = dict(
            by_folder.agg(F.max(F.unix_millis("modificationTime")) / 1000).collect()
        )
        if not mtime_by_folder:
            return
        age_seconds = max(time.time() - max(mtime_by_folder.values()), 0)
        time.sleep(max(landing.SETTLING_SECONDS - age_seconds, 0))
        consume(
            directory.open_hours(list(mtime_by_folder), filter_pending_files), progress
        )

    return start_query(
        directory.arrivals(run_date),
        warehouse,
        stream_name(run_date),
        process_batch,
        every,
    )


def stream_name(run_date: date | None) -> str:
    """Return the stream name. A single-date stream has its own checkpoint, so the folders it skips are not lost."""
    return f"hourly-{run_date}" if run_date else "hourly"


def on_date(consume: Consumer, run_date: date) -> Consumer:
    """Wrap `consume` so that it receives only the folders for `run_date`."""
    return lambda delivery, progress: consume(delivery.on_date(run_date), progress)


def plan_steps_by_row_count(max_rows: int = ROWS_PER_STEP) -> StepPlanner:
    """Return a planner that groups whole hours into steps of up to `max_rows`, with at least one hour per step."""

    def iter_step_starts(backlog: Sequence[tuple[datetime, int]]) -> Iterator[datetime]:
        rows_in_step = 0
        for hour, row_count in backlog:
            rows_in_step += row_count
            if rows_in_step > max_rows:
                yield hour
                rows_in_step = row_count

    return iter_step_starts


def halves(backlog: Sequence[tuple[datetime, int]]) -> list[datetime]:
    return [backlog[len(backlog) // 2][0]]


def consume_in_steps(
    consume: Consumer, planner: StepPlanner = plan_steps_by_row_count()
) -> Consumer:
    """Wrap `consume` to process a backlog in steps of whole folders, oldest first. A failure loses at most one step.

    Spark cannot prune Parquet row groups on TIMESTAMP_NTZ columns, so each step scans every file of an unpartitioned
    backlog. Once the remainder is small enough, it is materialized and reused by the remaining steps.
    """

    def consume_steps(delivery: Delivery, progress: Progress) -> None:
        if not (backlog := delivery.rows_per_hour()):
            return
        hours = [hour for hour, _ in backlog]
        step_starts = set(planner(backlog))
        start_hour = hours[0]
        rows_per_scan = remaining_rows = sum(row_count for _, row_count in backlog)
        for (end_hour, row_count), next_hour in zip(backlog, [*hours[1:], None]):
            remaining_rows -= row_count
            if next_hour is None or next_hour in step_starts:
                consume(
                    delivery.between(start_hour, end_hour), progress.up_to(end_hour)
                )
                start_hour = next_hour
                if 0 < remaining_rows <= rows_per_scan * _MIN_COPY_FRACTION:
                    delivery = delivery.between(start_hour, hours[-1]).read_once()
                    rows_per_scan = remaining_rows

    return consume_steps


def _find_unreadable_files(raw: RawTables, paths: Sequence[str]) -> list[str]:
    """Bisect `paths` to find the files that Spark cannot read. Any other error is re-raised."""
    delivery = raw.delivery_of_files(paths)
    try:
        for source in delivery.sources:
            delivery.rows(source).write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        mid = len(paths) // 2
        return (
            _find_unreadable_files(raw, paths[:mid])
            + _find_unreadable_files(raw, paths[mid:])
            if mid
            else list(paths)
        )
    return []


def _set_aside(warehouse: Warehouse, paths: Sequence[str]) -> None:
    """Record the files as quarantined. They are binary, so they are left in place rather than copied."""
    log.error("Could not read %s", ", ".join(paths))
    files_df = warehouse.spark.createDataFrame(
        [
            (path, get_source_for_path(path).name, utc_now().date(), 0, None)
            for path in paths
        ],
        "path string, source string, run_date date, rows_rejected bigint, content string",
    )
    reason = landing.file_rejection_reason(
        F.col("source"), F.lit(FAILED_TO_READ), F.array()
    )
    warehouse.publish(
        add_bad_files(
            warehouse.snapshot(), files_df.withColumn("rejection_reason", reason)
        )
    )
