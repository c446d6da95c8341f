"""Test the invariants and error bounds of plans that have no single exact expected result."""

import hashlib
import hmac
import json
import math
import threading
from bisect import bisect_left, bisect_right

import pytest

from tests.support.compare import assert_same_rows, fetch_sql_rows
from tiffin.jobs.integrity import VIOLATION_COLUMNS, audit
from tiffin.jobs.runs import recorded_run
from tiffin.model.registry import CUSTOMERS
from tiffin.model.tables import FACT_ORDERS, vault
from tiffin.plans.drills.queries import concurrent_batch_and_stream
from tiffin.plans.loads.queries import run_throughput_log
from tiffin.plans.privacy.queries import mask_customer_pii
from tiffin.plans.quality.queries import (
    LARGE_SOURCES,
    approx_source_profile,
    quarantine_invalid_rows,
)
from tiffin.plans.revenue.queries import approx_active_customers
from tiffin.plans.service.queries import approx_delivery_percentiles
from tiffin.session import map_concurrently
from tiffin.storage.warehouse import Warehouse


def assert_approx_rows(actual_df, expected_rows, num_exact_columns: int):
    """Assert that the leading columns match exactly and the rest are within 5% or an absolute tolerance of 3."""
    actual_by_key = {
        tuple(row[:num_exact_columns]): row[num_exact_columns:]
        for row in actual_df.collect()
    }
    expected_by_key = {
        tuple(row[:num_exact_columns]): row[num_exact_columns:] for row in expected_rows
    }
    assert actual_by_key.keys() == expected_by_key.keys()
    for key, expected in expected_by_key.items():
        assert actual_by_key[key] == pytest.approx(expected, rel=0.05, abs=3)


def test_approx_active_customers_are_within_tolerance(spark, on_every_archive):
    weekly_sql = "SELECT count(DISTINCT customer_id) FROM accepted_orders w WHERE o.order_date - w.order_date BETWEEN 0 AND 6"
    exact_sql = f"""
        SELECT region_id, order_date, count(*), count(DISTINCT customer_id),
            ({weekly_sql} AND w.region_id = o.region_id), ({weekly_sql})
        FROM accepted_orders o GROUP BY 1, 2"""
    on_every_archive(
        lambda data_dir: assert_approx_rows(
            approx_active_customers(spark, data_dir),
            fetch_sql_rows(data_dir, exact_sql),
            3,
        )
    )


def test_approx_source_profile_is_within_tolerance(spark, on_every_archive):
    exact_sql = """
        SELECT source, folder::DATE, column_name, count(*), count(*) - count(cell), count(DISTINCT cell)
        FROM required_cells WHERE source IN ('orders', 'tickets', 'ticket_events') GROUP BY ALL"""
    on_every_archive(
        lambda data_dir: assert_approx_rows(
            approx_source_profile(spark, data_dir),
            fetch_sql_rows(data_dir, exact_sql),
            5,
        )
    )


def test_approx_delivery_percentiles_are_within_rank_tolerance(spark, on_every_archive):
    exact_sql = """
        SELECT restaurant_id, list_sort(list(date_sub('second', order_created_at, delivered_at)))
        FROM accepted_orders GROUP BY 1"""

    def check_percentiles(data_dir):
        durations = dict(fetch_sql_rows(data_dir, exact_sql))
        rows = approx_delivery_percentiles(spark, data_dir).collect()
        assert {row.restaurant_id: row.orders for row in rows} == {
            key: len(values) for key, values in durations.items()
        }
        for restaurant_id, count, *estimates in rows:
            assert estimates == sorted(estimates)
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                assert estimate in durations[restaurant_id]
                assert (
                    bisect_left(durations[restaurant_id], estimate)
                    <= (quantile + 0.005) * count + 1
                )
                assert (
                    bisect_right(durations[restaurant_id], estimate)
                    >= (quantile - 0.005) * count - 1
                )

    on_every_archive(check_percentiles)


def test_quarantine_stores_each_rejected_row_once_with_its_payload(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        quarantined_rows = quarantine_invalid_rows(
            spark, awkward_dir, warehouse.root
        ).collect()
    source_names = tuple(source.name for source in LARGE_SOURCES)
    expected_sql = f"""
        SELECT source, seq_no, folder::DATE, record_key, first_rule, '[' || source || '] ' || reasons
        FROM row_verdicts WHERE NOT is_clean AND source IN {source_names}"""
    assert_same_rows(
        [row[:-1] for row in quarantined_rows],
        fetch_sql_rows(awkward_dir, expected_sql),
    )

    for source in LARGE_SOURCES:
        raw_by_seq_no = dict(
            fetch_sql_rows(awkward_dir, f"SELECT seq_no, t FROM raw_{source.name} t")
        )
        for row in (row for row in quarantined_rows if row.source == source.name):
            payload = json.loads(row.payload)
            for column in source.columns:
                value = raw_by_seq_no[row.seq_no][column]
                if isinstance(value, float):
                    assert (
                        column not in payload
                        if math.isnan(value)
                        else float(payload[column]) == value
                    )
                else:
                    assert payload.get(column) == value


def test_customer_pii_is_masked_and_tokenized_with_hmac(spark, awkward_dir):
    secret = "made up for this test"

    def tokenize(text: str) -> str:
        digest = hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
        return digest.translate(str.maketrans("0123456789", "ghijklmnop"))

    latest_customers_sql = """
        SELECT customer_id, segment_id, lower(email), phone FROM clean_customers
        QUALIFY batch_date = max(batch_date) OVER (PARTITION BY customer_id)"""
    expected = [
        (
            *ids,
            email.split("@")[1],
            f"{phone[:3]}******{phone[-2:]}",
            tokenize(f"email:{email}"),
            tokenize(f"phone:{phone}"),
        )
        for *ids, email, phone in fetch_sql_rows(awkward_dir, latest_customers_sql)
    ]
    assert_same_rows(mask_customer_pii(spark, awkward_dir, secret), expected)
    with pytest.raises(ValueError, match="secret"):
        mask_customer_pii(spark, awkward_dir)


def test_throughput_log_accounts_for_every_row_and_every_run(
    spark, awkward_dir, warehouse
):
    with pytest.raises(OSError), recorded_run(warehouse, "daily"):
        raise OSError("made-up outage")
    log_df = run_throughput_log(
        spark, awkward_dir, warehouse.root, live_hours=2, hourly_budget_seconds=0.001
    )
    failed_run, *runs = log_df.orderBy("started_at").collect()
    assert (failed_run.error, failed_run.rows_in) == ("made-up outage", 0)
    single_folder_flags = [
        (run.job, run.first_folder == run.last_folder) for run in runs
    ]
    assert single_folder_flags == [
        ("daily", False),
        ("daily", True),
        ("hourly", False),
        ("hourly", True),
        ("hourly", True),
    ]
    hourly_count_sql = "SELECT count(*) FROM delivered_rows WHERE source IN ('orders', 'tickets', 'ticket_events')"
    assert [
        (sum(run.rows_in for run in runs if run.job == "hourly"),)
    ] == fetch_sql_rows(awkward_dir, hourly_count_sql)
    for run in runs:
        assert run.rows_per_second == pytest.approx(run.rows_in / run.seconds)
        assert run.error is None and run.is_behind == (run.job == "hourly")


def test_snapshots_stay_consistent_during_concurrent_jobs(
    spark, sample_dir, monkeypatch
):
    original_commit, snapshots = Warehouse.commit, []
    # Force a commit race: each job writes from its own snapshot, then waits until the other is ready to commit.
    barrier = threading.Barrier(2, timeout=600)
    pending_tables = {FACT_ORDERS, vault(CUSTOMERS)}

    def commit_with_barrier(warehouse, written, progress=None):
        if first_commit_tables := pending_tables & {write.table for write in written}:
            pending_tables.difference_update(first_commit_tables)
            barrier.wait()
        snapshots.append(snapshot := original_commit(warehouse, written, progress))
        return snapshot

    monkeypatch.setattr(Warehouse, "commit", commit_with_barrier)
    audit_rows = concurrent_batch_and_stream(spark, sample_dir).collect()
    assert not pending_tables
    for violations in map_concurrently(
        spark,
        lambda snapshot: audit(snapshot).select(*VIOLATION_COLUMNS).collect(),
        snapshots,
    ):
        assert_same_rows(violations, [(0, 0, 0)] * 2)
    assert len(audit_rows) == 6
    assert not any(row[column] for row in audit_rows for column in VIOLATION_COLUMNS)
    expected_counts_sql = """
        SELECT source, count(*) FILTER (loads), count(*) FILTER (NOT loads) FROM (
            SELECT 'orders' AS source, ready_at IS NOT NULL AS loads FROM parented_orders
            UNION ALL SELECT 'tickets', agent_at IS NOT NULL AND order_ready_at IS NOT NULL FROM parented_tickets
        ) GROUP BY 1"""
    final_counts = [
        (row.source, row.fact_rows, row.parked_rows)
        for row in audit_rows
        if row.moment == "at rest"
    ]
    assert_same_rows(final_counts, fetch_sql_rows(sample_dir, expected_counts_sql))
