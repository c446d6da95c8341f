"""Drills that prove, on real input and real storage, that the jobs survive stops, reruns and each other."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.measures import sum_money
from tiffin.functions.times import as_date
from tiffin.jobs.daily import DailyJob
from tiffin.jobs.dimensions import load_dimensions
from tiffin.jobs.hourly import HourlyJob
from tiffin.jobs.integrity import audit
from tiffin.jobs.retry import OrphanRetry
from tiffin.marts import operations
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR, Source
from tiffin.model.registry import (
    CUSTOMERS,
    DRIVERS,
    ENTITIES,
    ORDER_PARENTS,
    ORDERS,
    RESTAURANTS,
    TICKETS,
    VERSIONED_SOURCES,
)
from tiffin.model.tables import FACT_ORDERS
from tiffin.operators.frames import union_all
from tiffin.operators.ledger import distinct_dates
from tiffin.session import run_concurrently
from tiffin.sources.delivery import (
    NOT_FOUND,
    BatchFolders,
    FolderSelector,
    Delivery,
    SnapshotFeed,
    all_of_them,
)
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Progress, Snapshot, Warehouse
from tiffin.streaming.intake import halves, consume_in_steps, watch_archive


class PlannedStop(RuntimeError):
    """The failure that a drill causes on purpose."""


@dataclass(frozen=True)
class _FeedOutage:
    """A feed in which the files of one source cannot be reached."""

    feed: SnapshotFeed
    unreachable: Source

    def batch_folders(
        self, sources: Sequence[Source], choose: FolderSelector = all_of_them
    ) -> DataFrame:
        return self.feed.batch_folders(sources, choose)

    def open_batches(
        self, folders: BatchFolders, sources: Sequence[Source]
    ) -> Delivery:
        delivery = self.feed.open_batches(folders, sources)

        def rows(source: Source) -> DataFrame:
            if source == self.unreachable:
                raise PlannedStop(f"Drill: stopped before {source.file_name}")
            return delivery.rows(source)

        return replace(delivery, rows=rows)


@dataclass(frozen=True)
class _DelayedFiles:
    """An archive that offers every date on which anything came, but lacks some sources' files of one day."""

    raw: RawTables
    delayed: Sequence[Source]
    day: date | None

    def batch_folders(
        self, sources: Sequence[Source], choose: FolderSelector = all_of_them
    ) -> DataFrame:
        return choose(self.raw.all_batch_folders())

    def open_batches(
        self, folders: BatchFolders, sources: Sequence[Source]
    ) -> Delivery:
        delivery = self.raw.open_batches(folders, sources)

        def rows(source: Source) -> DataFrame:
            is_there = (
                F.col(BATCH_DATE) != self.day if source in self.delayed else F.lit(True)
            )
            return delivery.rows(source).filter(is_there)

        return replace(delivery, rows=rows)


def redo_incomplete_batches(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    redo_date: date | None = None,
) -> DataFrame:
    """Complete a date without its customers and restaurants, redo it once they have come, and report each file.

    By default that is the middle date. The counts are of the dimension rows that start on each date.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    dates = distinct_dates(raw.all_batch_folders())
    redo_date = redo_date or (dates[(len(dates) - 1) // 2] if dates else None)
    DailyJob(warehouse, _DelayedFiles(raw, (CUSTOMERS, RESTAURANTS), redo_date)).run()
    before = warehouse.snapshot()
    DailyJob(warehouse, _DelayedFiles(raw, (), redo_date)).redo(redo_date)

    def files(snapshot: Snapshot, moment: str) -> DataFrame:
        started = (F.col("keys_added") + F.col("versions_closed")).alias(
            f"started_{moment}"
        )
        return operations.daily_files(snapshot).select(
            BATCH_DATE, "source", F.col("outcome").alias(moment), started
        )

    came = F.when(F.col("before") == NOT_FOUND, "LATE").otherwise("ON_TIME")
    state = F.when(F.col("after") == NOT_FOUND, NOT_FOUND).otherwise(came)
    compared = files(before, "before").join(
        files(warehouse.snapshot(), "after"), [BATCH_DATE, "source"]
    )
    return compared.select(
        BATCH_DATE,
        "source",
        state.alias("file_state"),
        "started_before",
        "started_after",
    )


def daily_batch_resume(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Let the second date fail between its customers and its drivers, restart, and count what is stored."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    DailyJob(warehouse, raw, VERSIONED_SOURCES).run(
        until=min(raw.batch_dates(VERSIONED_SOURCES), default=None)
    )
    with suppress(PlannedStop):
        DailyJob(warehouse, _FeedOutage(raw, DRIVERS), VERSIONED_SOURCES).run(
            dates_per_pass=1
        )

    reopened = Warehouse(spark, warehouse.root)
    DailyJob(reopened, raw, VERSIONED_SOURCES).run()
    return operations.versions_by_start(reopened.snapshot(), VERSIONED_SOURCES)


def hourly_stream_restart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stop the order stream half-way, before it has checkpointed, restart it twice, and count what is stored."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    load_dimensions(warehouse, raw, ORDER_PARENTS)
    job = HourlyJob(warehouse)

    def load_and_stop(delivery: Delivery, progress: Progress) -> None:
        job.load(delivery, progress)
        raise PlannedStop("Drill: stopped before the stream recorded its progress")

    for load in (load_and_stop, job.load, job.load):
        try:
            watch_archive(
                raw, [ORDERS], warehouse, consume_in_steps(load, halves)
            ).awaitTermination()
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
    return operations.order_stores_by_date(warehouse.snapshot())


def rerun_one_date(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Load the orders of one date twice, by default the busiest, and count the facts of each folder."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    run_date = run_date or _busiest_date(raw.rows(ORDERS))
    if run_date is not None:
        load_dimensions(warehouse, raw, ORDER_PARENTS, F.col(BATCH_DATE) <= run_date)
        for _ in range(2):
            HourlyJob(warehouse).load(raw.delivery([ORDERS]).on_date(run_date))
    by_folder = warehouse.read(FACT_ORDERS).groupBy(FOLDER_HOUR, "order_date_id")
    return by_folder.agg(
        F.count("*").alias("orders"), sum_money("order_amount").alias("revenue")
    )


def _busiest_date(rows: DataFrame) -> date | None:
    days = rows.groupBy(as_date(FOLDER_HOUR).alias("day")).count()
    busiest = days.orderBy(F.desc("count"), "day").first()
    return busiest and busiest.day


def concurrent_batch_and_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the daily job while the stream is loading, and audit what a reader saw along the way.

    The warehouse starts with the first snapshot only, so the stream parks rows that the daily job
    then promotes. In every row of the report the doubled, lost and dangling rows must be 0.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    dates = raw.batch_dates(ENTITIES)
    load_dimensions(warehouse, raw, ENTITIES, F.col(BATCH_DATE).isin(dates[:1]))
    seen = {}

    def load_hours(delivery: Delivery, progress: Progress) -> None:
        HourlyJob(warehouse).load(delivery, progress)
        seen.setdefault("after the first hourly run", warehouse.snapshot())

    def load_days() -> None:
        DailyJob(warehouse, raw, ENTITIES).run()
        seen["after the daily run"] = warehouse.snapshot()

    stream = watch_archive(
        raw, (ORDERS, TICKETS), warehouse, consume_in_steps(load_hours, halves)
    )
    run_concurrently(spark, load_days, stream.awaitTermination)
    OrphanRetry(warehouse, dates[-1:]).run()
    seen["at rest"] = warehouse.snapshot()
    return union_all(
        audit(snapshot).select(F.lit(moment).alias("moment"), "*")
        for moment, snapshot in seen.items()
    )
