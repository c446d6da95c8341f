"""Tests for the hourly job across multiple runs: restarts, reruns, duplicates and corrupt files."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.archives import day, hour, row
from tests.support.awkward import deliver_incrementally
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    physical_plan,
    fetch_sql_rows,
)
from tiffin.jobs.daily import DailyJob
from tiffin.jobs.dimensions import load_dimensions
from tiffin.jobs.hourly import HourlyJob
from tiffin.jobs.integrity import VIOLATION_COLUMNS, audit
from tiffin.jobs.retry import OrphanRetry
from tiffin.jobs.upkeep import reload_quarantined
from tiffin.jobs.watch import JobScheduler
from tiffin.marts import operations
from tiffin.marts.galaxy import format_as_text
from tiffin.model import tables
from tiffin.model.registry import CUSTOMERS, ENTITIES, HOURLY_SOURCES, ORDERS
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import TableChange, Progress, Warehouse
from tiffin.streaming.intake import (
    consume_in_steps,
    plan_steps_by_row_count,
    watch_archive,
)

OUTPUT_TABLES = (
    *tables.FACT_TABLES.values(),
    *tables.ORPHAN_TABLES.values(),
    tables.BAD_ROWS,
)


@pytest.fixture
def stocked(archive, raw, warehouse):
    """Return a warehouse seeded with one customer, restaurant, driver and agent, each with ID 1."""
    archive.add(**{source.name: [row(source.name, day(1))] for source in ENTITIES})
    load_dimensions(warehouse, raw, ENTITIES)
    return warehouse


def catch_up(raw, warehouse):
    reopened = Warehouse(warehouse.spark, warehouse.root)
    watch_archive(
        raw, HOURLY_SOURCES, reopened, HourlyJob(reopened).load
    ).awaitTermination()


def file_counts(warehouse):
    return operations.hourly_files(warehouse.snapshot()).drop("outcome")


def test_restarted_stream_logs_match_single_run(archive, raw, warehouse):
    for run_index in deliver_incrementally(archive, hour(3, 6), hour(8, 2)):
        if run_index == 0:
            load_dimensions(warehouse, raw, ENTITIES)
        catch_up(raw, warehouse)
    assert_matches_reference_sql(
        file_counts(warehouse), "hourly_stream_load", archive.path
    )
    quarantined_df = (
        warehouse.read(tables.BAD_ROWS)
        .filter("first_rule <> 'repeated'")
        .select("seq_no", "rejection_reason")
    )
    rejected_sql = """
        SELECT seq_no, '[' || source || '] ' || reasons FROM row_verdicts
        WHERE NOT is_clean AND source IN ('orders', 'tickets', 'ticket_events')"""
    assert_same_rows(quarantined_df, fetch_sql_rows(archive.path, rejected_sql))

    before = warehouse.snapshot()
    HourlyJob(warehouse).load(raw.delivery(HOURLY_SOURCES))
    assert all(
        warehouse.snapshot().parts_of(table) == before.parts_of(table)
        for table in OUTPUT_TABLES
    )
    assert_matches_reference_sql(
        file_counts(warehouse), "hourly_stream_load", archive.path
    )
    assert_same_rows(
        audit(warehouse.snapshot()).select(*VIOLATION_COLUMNS), [(0, 0, 0)] * 2
    )


def test_incremental_runs_match_full_replay(archive, raw, warehouse):
    def run_hourly(**rows_by_source):
        archive.add(**rows_by_source)
        catch_up(raw, warehouse)

    def run_daily(**rows_by_source):
        archive.add(**rows_by_source)
        DailyJob(
            warehouse,
            raw,
            [source for source in ENTITIES if source.name in rows_by_source],
        ).run()

    run_daily(
        **{
            source: [row(source, day(1))]
            for source in ("customers", "restaurants", "drivers", "agents")
        }
    )
    run_hourly(
        orders=[
            row("orders", hour(1, 10)),
            row("orders", hour(2, 5), order_id="o2", customer_id=2),
        ],
        tickets=[
            row("tickets", hour(1, 9)),
            row("tickets", hour(2, 5), ticket_id="t2", order_id="o3"),
        ],
    )
    run_daily(customers=[row("customers", day(2), customer_id=2)])
    run_hourly(
        orders=[row("orders", hour(2, 6), order_id="o3", customer_id=2)],
        tickets=[row("tickets", hour(2, 6), ticket_id="t3", order_id="o2")],
    )
    outcomes_df = operations.fact_outcomes(warehouse.snapshot())
    expected = {
        "o1": "direct",
        "o2": "retried",
        "o3": "direct",
        "t1": "retried",
        "t2": "parked",
        "t3": "direct",
    }
    assert_same_rows(outcomes_df.select("fact_id", "outcome"), expected.items())
    assert_matches_reference_sql(outcomes_df, "warehouse_watch_replay", archive.path)


def test_fact_tables_include_derived_measures(archive, raw, stocked):
    times = {
        "created_at": "15:32:05",
        "first_response_at": "15:32:55",
        "resolved_at": "16:06:05",
    }
    times = {
        name: f"2026-03-01 {time}"
        for name, time in {**times, "sla_resolve_due_at": "15:47:05"}.items()
    }
    delivery_times = {"o1": "2026-03-01 10:50:59", "o2": "2026-03-01 11:20:00"}
    archive.add(
        orders=[
            row("orders", hour(1, 10), order_id=key, delivered_at=ts)
            for key, ts in delivery_times.items()
        ],
        tickets=[row("tickets", hour(1, 16), customer_id=9, **times)],
    )
    catch_up(raw, stocked)
    orders_df = format_as_text(stocked.read(tables.FACT_ORDERS)).select(
        "delivery_time", "delivery_duration_min", "is_on_time"
    )
    assert_same_rows(
        orders_df,
        [(delivery_times["o1"], 45, "True"), (delivery_times["o2"], 75, "False")],
    )
    measures = [
        "resolve_from_creating_min",
        "resolve_from_response_min",
        "delay_of_resolving",
        "resolved_on_time",
    ]
    assert_same_rows(
        stocked.read(tables.FACT_TICKETS).select(*measures, "customer_sk"),
        [(34, 33, 19, False, None)],
    )


def test_unreadable_file_is_quarantined_without_blocking_other_files(
    archive, raw, stocked
):
    archive.add(
        orders=[row("orders", hour(1, 10))], tickets=[row("tickets", hour(1, 10))]
    )
    Path(archive.path, "raw_orders.parquet", "cut [off].parquet").write_bytes(
        b"made-up bytes, not Parquet"
    )
    catch_up(raw, stocked)
    assert [stocked.read(table).count() for table in tables.FACT_TABLES.values()] == [
        1,
        1,
    ]
    (bad_file,) = stocked.read(tables.BAD_FILES).collect()
    assert bad_file.path.endswith("cut [off].parquet")
    assert bad_file.rejection_reason == "[orders][FAILED_TO_READ] Could not read file"


def test_partitioned_source_supports_streaming_and_partition_pruning(
    spark, archive, raw, stocked, tmp_path
):
    archive.add(
        orders=[
            row("orders", hour(day_num, 10), order_id=f"o{day_num}")
            for day_num in (1, 2)
        ]
    )
    partitioned = RawTables(spark, str(tmp_path / "partitioned"))
    raw.rows(ORDERS).write.partitionBy("folder_hour").parquet(
        f"{partitioned.folder}/raw_orders.parquet"
    )
    catch_up(partitioned, stocked)
    assert_same_rows(
        stocked.read(tables.FACT_ORDERS).select("folder_hour"),
        [(hour(1, 10),), (hour(2, 10),)],
    )
    single_date_df = partitioned.delivery([ORDERS]).on_date(day(2)).rows(ORDERS)
    assert "PartitionFilters: [isnotnull(folder_hour" in physical_plan(single_date_df)


def test_duplicates_of_any_age_are_quarantined_or_flagged_by_audit(
    archive, raw, stocked
):
    years_later = hour(1, 10).replace(year=2036)
    for folder_hour in (hour(1, 10), years_later):
        archive.add(orders=[row("orders", folder_hour)])
        catch_up(raw, stocked)
    assert_same_rows(
        stocked.read(tables.FACT_ORDERS).select("folder_hour"), [(hour(1, 10),)]
    )
    assert_same_rows(
        stocked.read(tables.BAD_ROWS).select("folder", "first_rule"),
        [(years_later, "repeated")],
    )

    HourlyJob(stocked, drop_repeats=False).load(raw.delivery([ORDERS]))
    assert [
        audit(stocked.snapshot(), deduplicate).first().doubled_rows
        for deduplicate in (True, False)
    ] == [1, 0]


def test_backlog_commits_in_bounded_steps_and_resumes_after_failure(
    archive, raw, stocked
):
    archive.add(
        orders=[
            row("orders", hour(1, hour_num), order_id=f"o{n}")
            for n, hour_num in enumerate((1, 2, 3, 3, 3, 4))
        ]
    )
    job = HourlyJob(stocked)
    failure_flags = [False, True]

    def flaky_load(delivery, progress):
        if failure_flags and failure_flags.pop(0):
            raise OSError("made-up stop")
        job.load(delivery, progress)

    with pytest.raises(StreamingQueryException):
        watch_archive(
            raw,
            [ORDERS],
            stocked,
            consume_in_steps(flaky_load, plan_steps_by_row_count(2)),
        ).awaitTermination()
    assert stocked.read(tables.FACT_ORDERS).count() == 2
    watch_archive(
        raw, [ORDERS], stocked, consume_in_steps(flaky_load, plan_steps_by_row_count(2))
    ).awaitTermination()
    step_counts_df = (
        stocked.read(tables.HOURLY_LOG).groupBy("started_at").sum("rows_loaded")
    )
    assert [rows_loaded for _, rows_loaded in sorted(step_counts_df.collect())] == [
        2,
        3,
        1,
    ]


def test_small_steps_after_large_step_do_not_rescan_backlog(archive, raw):
    hours = [1] * 12 + [2, 3, 4]
    archive.add(
        orders=[
            row("orders", hour(1, hour_num), order_id=f"o{n}")
            for n, hour_num in enumerate(hours)
        ]
    )
    steps = []

    def record_step(delivery, progress):
        orders_df = delivery.rows(ORDERS)
        steps.append(
            (
                {order.order_id for order in orders_df.collect()},
                "FileScan" in physical_plan(orders_df),
            )
        )

    consume_in_steps(record_step, plan_steps_by_row_count(1))(
        raw.delivery([ORDERS]), Progress("hourly", 0)
    )
    assert steps == [
        ({f"o{n}" for n in range(12)}, True),
        ({"o12"}, False),
        ({"o13"}, False),
        ({"o14"}, False),
    ]


def test_orphan_retry_is_atomic_and_idempotent(archive, raw, stocked, monkeypatch):
    archive.add(
        orders=[row("orders", hour(1, 10), customer_id=2)],
        customers=[row("customers", day(2), customer_id=2)],
    )
    catch_up(raw, stocked)
    load_dimensions(stocked, raw, [CUSTOMERS])
    retry = OrphanRetry(stocked, [day(2)])

    def fail_commit(*_):
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stocked, "commit", fail_commit)
        retry.run()
    assert [
        fact.outcome for fact in operations.fact_outcomes(stocked.snapshot()).collect()
    ] == ["parked"]
    retry.run()
    retry.run()
    assert [
        fact.outcome for fact in operations.fact_outcomes(stocked.snapshot()).collect()
    ] == ["retried"]


def test_undelivered_order_reloads_from_quarantine_exactly_once(archive, raw, stocked):
    archive.add(
        orders=[
            row("orders", hour(1, 10), order_status="Cancelled", delivered_at=None)
            for _ in range(2)
        ]
    )
    catch_up(raw, stocked)
    for _ in range(2):
        reload_quarantined(stocked, ORDERS)
    assert_same_rows(
        stocked.read(tables.FACT_ORDERS).select("status", "is_on_time"),
        [("Cancelled", None)],
    )
    expected_counts = [(hour(1, 10), "orders", 2, 1, 1, 0, 1, 0)]
    assert_same_rows(file_counts(stocked), expected_counts)
    HourlyJob(stocked).rerun(raw.delivery([ORDERS]))
    assert_same_rows(file_counts(stocked), expected_counts)


def test_audit_detects_duplicates_dangling_keys_and_missing_facts(
    archive, raw, stocked
):
    archive.add(
        orders=[row("orders", hour(1, 10), order_id=key) for key in ("o1", "o2")]
    )
    catch_up(raw, stocked)
    snapshot = stocked.snapshot()
    order_df = snapshot.read(tables.FACT_ORDERS).filter("order_id = 'o1'")
    invalid_changes = snapshot.replacing(tables.FACT_ORDERS, order_df), TableChange(
        tables.FACT_ORDERS, order_df.replace(1, 7, "driver_sk")
    )
    assert_same_rows(
        audit(stocked.publish(*invalid_changes)).select(*VIOLATION_COLUMNS),
        [(1, 1, 1), (0, 0, 0)],
    )


def test_scheduler_loads_daily_snapshot_at_scheduled_time(archive, raw, warehouse):
    archive.add(customers=[row("customers", day(day_num)) for day_num in (1, 2, 3)])
    poll_times = iter(
        [
            datetime(2026, 3, 2, 5, 58),
            datetime(2026, 3, 2, 5, 59),
            datetime(2026, 3, 2, 6),
        ]
    )
    ledger_counts = []

    def fake_clock() -> datetime:
        ledger_counts.append(warehouse.read(tables.LEDGER).count())
        return next(poll_times)

    start_hourly = partial(
        watch_archive, raw, [ORDERS], warehouse, lambda delivery, progress: None
    )
    with pytest.raises(StopIteration):
        JobScheduler(DailyJob(warehouse, raw, [CUSTOMERS]), start_hourly).run(
            poll_seconds=1, clock=fake_clock
        )
    assert ledger_counts == [0, 1, 1, 2]
    assert not warehouse.spark.streams.active
