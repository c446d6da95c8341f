"""Test that streaming monitors give the same results when folders arrive incrementally across restarts."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import landing_by_hand
from tests.support.archives import hour, row
from tests.support.awkward import generate_edge_case_tables, deliver_incrementally
from tests.support.compare import assert_matches_reference_sql, assert_same_rows
from tiffin.jobs.upkeep import compact
from tiffin.model.tables import CLOCK_MARKS, ORDER_MATCHES
from tiffin.plans.catalog import discover_plans
from tiffin.streaming import monitors
from tiffin.streaming.accepted import AcceptedLog
from tiffin.streaming.monitors import DeliveryAlerts, HourlyRevenue
from tiffin.streaming.queries import STATE_PARTITIONS_SETTING, get_stateful_session

PLANS = discover_plans()


@pytest.mark.parametrize("name", [name for name in PLANS if name.startswith("stream_")])
def test_state_survives_restarts(spark, archive, warehouse, name):
    for _ in deliver_incrementally(archive, hour(3, 5), hour(9, 0)):
        assert_matches_reference_sql(
            PLANS[name](spark, archive.path, warehouse.root), name, archive.path
        )
    version = warehouse.snapshot().version
    PLANS[name](spark, archive.path, warehouse.root)
    assert warehouse.snapshot().version == version


def test_folder_discovery_handles_out_of_order_files(spark, archive, warehouse):
    files = generate_edge_case_tables(seed=1)["landing_files"]
    for batch in (files[1::2], files[::2]):
        archive.add_to("landing_files", batch)
        folders_df = PLANS["discover_hour_folders"](spark, archive.path, warehouse.root)
        assert_matches_reference_sql(folders_df, "discover_hour_folders", archive.path)


def test_site_folders_are_loaded_once_across_restarts(spark, archive, warehouse):
    tables = generate_edge_case_tables(seed=1)
    files = sorted(
        tables.pop("landing_files"), key=lambda file: file["path"].split("/")[1:]
    )
    for table, rows in tables.items():
        archive.add_to(table, rows)
    for batch in (files[:-40], files[-40:]):
        archive.add_to("landing_files", batch)
        totals_df = PLANS["ingest_hour_folders"](spark, archive.path, warehouse.root)
    assert_same_rows(totals_df, landing_by_hand.ingest_hour_folders(archive.path))


@pytest.mark.parametrize(
    "name",
    [
        "discover_hour_folders",
        "ingest_hour_folders",
        "hourly_stream_load",
        "stream_hourly_revenue",
    ],
)
def test_files_of_any_age_are_read_after_a_restart(spark, archive, warehouse, name):
    for batch in ({1: 0}, {2: 8, 3: 5 * 365}):
        for day, days_old in batch.items():
            file = {"path": f"a/stream/2026-03-0{day}/10/orders.json", "content": "[]"}
            archive.add_to(
                "landing_files", [file | {"modified_at": datetime(2026, 3, 9)}]
            )
            archive.add(
                orders=[row("orders", hour(day, 10), order_id=f"o{day}", region_id=day)]
            )
            for table in ("landing_files", "raw_orders"):
                archive.back_date(table, days_old)
        result_df = PLANS[name](spark, archive.path, warehouse.root)
    assert result_df.count() == 3


def test_monitors_share_one_log_and_deduplicate_records_of_any_age(
    archive, raw, warehouse
):
    for folder in (hour(1, 10), hour(1, 10).replace(year=2036)):
        archive.add(orders=[row("orders", folder)])
        DeliveryAlerts(warehouse, raw).catch_up()
    revenue_monitor = HourlyRevenue(warehouse, raw)
    revenue_monitor.catch_up()
    assert_same_rows(
        revenue_monitor.result().select("orders", "too_late_orders"), [(1, 0)]
    )
    assert [log.name for log in Path(warehouse.root).glob("monitors/*accepted*")] == [
        "accepted_orders"
    ]


def test_failure_between_log_append_and_key_commit_does_not_double_count(
    archive, raw, warehouse, monkeypatch
):
    def fail_publish(*_, **__):
        raise ConnectionError("This failure is made up for the test")

    archive.add(orders=[row("orders", hour(1, 10))])
    monitor = HourlyRevenue(warehouse, raw)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(warehouse, "publish", fail_publish)
        monitor.catch_up()
    monitor.catch_up()
    assert len(monitor.logs[0].entries()) == 1
    assert_same_rows(monitor.result().select("orders"), [(1,)])


def test_matching_prunes_log_entries_and_rewrites_only_affected_tickets(
    spark, archive, warehouse
):
    def ingest_and_count_matches(folder, order_id, *ticket_order_ids):
        tickets = [
            row("tickets", folder, ticket_id=f"{folder.day}-{key}", order_id=key)
            for key in ticket_order_ids
        ]
        archive.add(orders=[row("orders", folder, order_id=order_id)], tickets=tickets)
        matches_df = PLANS["stream_order_ticket_match"](
            spark, archive.path, warehouse.root
        )
        assert_matches_reference_sql(
            matches_df, "stream_order_ticket_match", archive.path
        )
        return matches_df.filter("matched").count()

    assert ingest_and_count_matches(hour(1, 10), "old", "old") == 1
    for file in Path(warehouse.root).glob("monitors/accepted_*/*/rows/*.parquet"):
        file.write_text("This damage is made up for the test")
    assert (
        ingest_and_count_matches(hour(20, 10), "prompt", "prompt", "late", "absent")
        == 2
    )
    assert ingest_and_count_matches(hour(21, 10), "late", "old") == 3
    # Of the five tickets, only the one with a late-arriving order was written twice.
    assert warehouse.read(ORDER_MATCHES).count() == 6


def test_overdue_alerts_split_skewed_ticket_without_full_log_scan(
    spark, archive, warehouse, monkeypatch
):
    original_read = AcceptedLog.read
    monkeypatch.setattr(
        AcceptedLog, "read", lambda log, entry: original_read(log, entry)
    )
    monkeypatch.setattr(monitors, "LANE_MARKS", 5)

    def ingest_and_count_alerts(folder, *status_changes) -> int:
        events = [
            {
                "event_id": f"{ticket_id}-{status}-{minute}",
                "ticket_id": ticket_id,
                "new_status": status,
            }
            | {"event_ts": f"2026-03-01 10:{minute:02}:00"}
            for ticket_id, status, minute in status_changes
        ]
        archive.add(
            ticket_events=[row("ticket_events", folder, **event) for event in events]
        )
        alerts_df = PLANS["stream_overdue_ticket_alerts"](
            spark, archive.path, warehouse.root
        )
        assert_matches_reference_sql(
            alerts_df, "stream_overdue_ticket_alerts", archive.path
        )
        compact(warehouse)
        return alerts_df.count()

    reopenings = [("hot", "Reopened", minute) for minute in range(30)]
    assert (
        ingest_and_count_alerts(
            hour(1, 10), *reopenings, ("calm", "Open", 0), ("new", "Open", 59)
        )
        == 31
    )
    assert (
        warehouse.read(CLOCK_MARKS)
        .filter("ticket_id = 'hot'")
        .select("lane")
        .distinct()
        .count()
        > 3
    )
    assert ingest_and_count_alerts(hour(1, 11), ("hot", "Closed", 30)) == 16
    assert (
        ingest_and_count_alerts(
            hour(1, 12), ("hot", "Resolved", 14), ("calm", "Resolved", 15)
        )
        == 0
    )


def test_stateful_session_uses_configured_partition_count(spark):
    batch_session = spark.newSession()
    batch_session.conf.set("spark.sql.shuffle.partitions", 20_000)
    batch_session.conf.set("spark.sql.session.timeZone", "Africa/Cairo")
    assert (
        get_stateful_session(batch_session).conf.get("spark.sql.shuffle.partitions")
        == "20000"
    )

    batch_session.conf.set(STATE_PARTITIONS_SETTING, 64)
    stateful_conf = get_stateful_session(batch_session).conf
    assert stateful_conf.get("spark.sql.shuffle.partitions") == "64"
    assert stateful_conf.get("spark.sql.session.timeZone") == "Africa/Cairo"
    assert batch_session.conf.get("spark.sql.shuffle.partitions") == "20000"


def test_running_monitor_retracts_alerts_cleared_by_later_orders(
    archive, raw, warehouse
):
    monitor = DeliveryAlerts(warehouse, raw)
    queries = monitor.start(every="200 milliseconds")

    def ingest_and_count_alerts(num_orders: int, folder, delivered_at: str) -> int:
        order_ids = (f"{folder}-{i}" for i in range(num_orders))
        archive.add(
            orders=[
                row("orders", folder, order_id=key, delivered_at=delivered_at)
                for key in order_ids
            ]
        )
        for query in queries:
            # The first call may return based on a file listing taken before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        return monitor.result().count()

    try:
        assert ingest_and_count_alerts(5, hour(1, 11), "2026-03-01 11:00:00") == 3
        assert ingest_and_count_alerts(6, hour(1, 12), "2026-03-01 10:20:00") == 0
    finally:
        for query in queries:
            query.stop()
