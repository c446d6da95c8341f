"""Test that jobs shuffle few full rows and write the same output under every deduplication strategy."""

import random
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.archives import day, hour, row
from tests.support.awkward import deliver_incrementally
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    fetch_sql_rows,
)
from tiffin.jobs import hourly
from tiffin.jobs.daily import DailyJob
from tiffin.jobs.dimensions import load_dimensions
from tiffin.jobs.hourly import HourlyJob
from tiffin.jobs.integrity import VIOLATION_COLUMNS, audit
from tiffin.marts import operations
from tiffin.model import tables
from tiffin.model.registry import CUSTOMERS, ENTITIES, HOURLY_SOURCES, ORDERS
from tiffin.operators import repeats
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Warehouse

PADDING_BYTES = 20_000


def generate_padding(seed: int) -> str:
    """Generate random text that compresses poorly, so it measurably inflates any shuffle that includes it."""
    return random.Random(seed).randbytes(PADDING_BYTES // 2).hex()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total size in bytes of the shuffle files it leaves on local disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


@pytest.fixture
def session(spark, monkeypatch) -> SparkSession:
    """Return a session with auto-broadcast disabled, and make the hourly job treat every batch as large."""
    monkeypatch.setattr(hourly, "MOST_SHUFFLED_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def raw(session, archive) -> RawTables:
    return RawTables(session, archive.path)


@pytest.fixture
def warehouse(session, tmp_path) -> Warehouse:
    return Warehouse(session, str(tmp_path / "warehouse"))


def test_deduplication_does_not_shuffle_unique_orders(session, archive, raw, warehouse):
    orders = [
        row("orders", hour(1, 10), order_id=f"o{n}", payment_method=generate_padding(n))
        for n in range(200)
    ]
    archive.add(
        orders=[
            *orders,
            row("orders", hour(1, 10), order_id="o1"),
            row("orders", hour(1, 11), order_id="o2"),
        ]
    )
    shuffle_bytes = measure_shuffle_bytes(
        session, lambda: HourlyJob(warehouse).load(raw.delivery([ORDERS]))
    )
    rejected_df = warehouse.read(tables.BAD_ROWS).select("record_key", "first_rule")
    assert_same_rows(rejected_df, [("o1", "duplicate"), ("o2", "repeated")])
    assert warehouse.read(tables.ORPHAN_ORDERS).count() == len(orders)
    assert shuffle_bytes < len(orders) * PADDING_BYTES / 4


def test_only_pii_written_to_the_vault_is_shuffled(session, archive, raw, warehouse):
    customers = [
        row(
            "customers", day(n // 10), customer_id=n % 10, full_name=generate_padding(n)
        )
        for n in range(10, 210)
    ]
    archive.add(customers=[*customers, row("customers", day(1), customer_id=1)])
    shuffle_bytes = measure_shuffle_bytes(
        session, DailyJob(warehouse, raw, [CUSTOMERS]).run
    )
    vault_df = warehouse.read(tables.vault(CUSTOMERS)).select(
        "customer_id", "full_name"
    )
    assert_same_rows(vault_df, [(key, generate_padding(10 + key)) for key in range(10)])
    assert_same_rows(
        warehouse.read(tables.BAD_ROWS).select("record_key", "first_rule"),
        [("1", "duplicate")],
    )
    assert shuffle_bytes < len(customers) * PADDING_BYTES / 4


@pytest.mark.parametrize("most_broadcast", [repeats.MOST_BROADCAST_ROWS, 0])
def test_large_batch_validation_matches_reference_sql(
    archive, raw, warehouse, monkeypatch, most_broadcast
):
    monkeypatch.setattr(repeats, "MOST_BROADCAST_ROWS", most_broadcast)
    for batch_index in deliver_incrementally(archive, hour(3, 6)):
        if batch_index == 0:
            load_dimensions(warehouse, raw, ENTITIES)
        HourlyJob(warehouse).load(raw.delivery(HOURLY_SOURCES))
    snapshot = warehouse.snapshot()
    assert_matches_reference_sql(
        operations.hourly_files(snapshot).drop("outcome"),
        "hourly_stream_load",
        archive.path,
    )
    quarantined_df = (
        snapshot.read(tables.BAD_ROWS)
        .filter("first_rule <> 'repeated'")
        .select("seq_no", "rejection_reason")
    )
    rejected_sql = """
        SELECT seq_no, '[' || source || '] ' || reasons FROM row_verdicts
        WHERE NOT is_clean AND source IN ('orders', 'tickets', 'ticket_events')"""
    assert_same_rows(quarantined_df, fetch_sql_rows(archive.path, rejected_sql))
    assert_same_rows(audit(snapshot).select(*VIOLATION_COLUMNS), [(0, 0, 0)] * 2)
