"""End-to-end CLI tests, from CSV and JSON landing files to SQL queries on the warehouse."""

import csv
import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from tests.support.archives import VALID_ROWS, day, hour, row
from tests.support.compare import assert_matches_reference_sql, assert_same_rows
from tiffin.cli import main
from tiffin.learning.regression import Regression
from tiffin.marts.operations import hourly_files
from tiffin.model.tables import ORPHAN_ORDERS
from tiffin.storage.warehouse import Warehouse


@pytest.fixture
def deliver(tmp_path):
    """Return a writer of landing files, backdated to look complete, for a site name with special characters."""

    def write(path: str, *overrides: dict) -> Path:
        file = tmp_path / "landing" / "north [1] 5%+" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        records = [VALID_ROWS[file.stem] | override for override in overrides]
        with file.open("w", newline="") as handle:
            if records and file.suffix == ".json":
                json.dump(records, handle)
            elif records:
                csv.writer(handle).writerows(
                    [records[0], *(record.values() for record in records)]
                )
        os.utime(file, (file.stat().st_mtime - 60,) * 2)
        return file

    return write


def test_landing_files_are_ingested_and_queryable_with_sql(spark, tmp_path, deliver):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    ingest_args = [*warehouse_args, "--landing", str(tmp_path / "landing")]

    def run_and_read_output(*arguments: str):
        output_path = str(tmp_path / f"output-{arguments[0]}")
        assert main([*arguments, *warehouse_args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    for name in ("customers.csv", "drivers.csv", "agents.csv", "restaurants.json"):
        deliver(f"batch/2026-03-01/{name}", {})
    cancelled = {"order_id": "o2", "order_status": "Cancelled", "delivered_at": None}
    deliver(
        "stream/2026-03-01/10/orders.json",
        {},
        cancelled,
        {"order_id": "o3", "customer_id": 2},
    )
    deliver("stream/2026-03-01/10/ticket_events.json")
    assert main(["daily", *ingest_args]) == main(["hourly", *ingest_args]) == 0

    deliver("stream/2026-03-01/10/tickets.csv", {})
    deliver("batch/2026-03-02/customers.csv", {"customer_id": 2, "segment_id": 7})
    assert main(["hourly", *ingest_args]) == main(["daily", *ingest_args]) == 0
    assert [
        main([command, *warehouse_args])
        for command in ("retry", "release", "amend", "compact", "audit")
    ] == [0] * 5

    star_query = """
        SELECT o.order_id, segment_id, ticket_id FROM fact_orders o
        JOIN dim_customer USING (customer_sk) LEFT JOIN fact_tickets USING (order_id)"""
    assert_same_rows(
        run_and_read_output("sql", star_query),
        [("o1", 1, "t1"), ("o2", 1, None), ("o3", 7, None)],
    )
    incidents_df = run_and_read_output("incidents").filter("hour(moment) = 10")
    assert_same_rows(
        incidents_df,
        [("FAILED_TO_READ", hour(1, 10), "ticket_events", "north [1] 5%+")],
    )


def test_date_filter_leaves_other_dates_pending(archive, warehouse):
    archive.add(
        orders=[
            row("orders", hour(day_num, 23), order_id=f"o{day_num}")
            for day_num in (1, 2)
        ]
    )
    command = ["hourly", "--archive", archive.path, "--warehouse", warehouse.root]
    main([*command, "--date", "2026-03-02"])
    assert_same_rows(warehouse.read(ORPHAN_ORDERS).select("order_id"), [("o2",)])
    main(command)
    assert_same_rows(
        warehouse.read(ORPHAN_ORDERS).select("order_id"), [("o1",), ("o2",)]
    )


@pytest.mark.parametrize("feed", ["landing", "archive"])
def test_corrupt_file_loads_exactly_once_after_replacement(
    spark, tmp_path, archive, deliver, feed
):
    archive.add(orders=[row("orders", hour(1, 10))])
    archive_file = max(
        Path(archive.path).glob("raw_orders.parquet/*"), key=os.path.getsize
    )
    file = (
        deliver("stream/2026-03-01/10/orders.json", {})
        if feed == "landing"
        else archive_file
    )
    command = [
        "hourly",
        f"--{feed}",
        str(tmp_path / feed),
        "--warehouse",
        str(tmp_path / "dwh"),
    ]
    original_bytes = file.read_bytes()
    file.write_bytes(original_bytes[:40])
    main(command)
    assert Warehouse(spark, command[-1]).read(ORPHAN_ORDERS).isEmpty()

    file.write_bytes(original_bytes)
    main([*command, "--date", "2026-03-01", "--hour", "10"])
    main([*command, "--date", "2026-03-01"])
    snapshot = Warehouse(spark, command[-1]).snapshot()
    assert snapshot.read(ORPHAN_ORDERS).count() == 1
    log_df = (
        hourly_files(snapshot)
        .filter("source = 'orders'")
        .select("outcome", "rows_in", "rows_parked")
    )
    assert_same_rows(log_df, [("OK", 1, 1)])


def test_hourly_skips_folders_before_since_and_reads_settings_file(
    spark, tmp_path, deliver
):
    os.utime(
        deliver("stream/2026-03-01/09/tickets.csv", {}),
        (datetime(2020, 1, 1).timestamp(),) * 2,
    )
    for hour_dir in ("09", "10"):
        deliver(
            f"stream/2026-03-01/{hour_dir}/orders.json",
            {"order_id": hour_dir, "discount_amount": -1},
        )
    (tmp_path / "rules.toml").write_text("promise_minutes = 29\nmin_amount = -1")
    ingest_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--warehouse",
        str(tmp_path / "dwh"),
    ]
    main(
        [
            "hourly",
            *ingest_args,
            "--since",
            "2021-01-01T00:00",
            "--settings",
            str(tmp_path / "rules.toml"),
        ]
    )
    assert_same_rows(
        Warehouse(spark, ingest_args[-1])
        .read(ORPHAN_ORDERS)
        .select("order_id", "is_on_time"),
        [("10", False)],
    )


def test_purge_reuses_previously_configured_vault_path(archive, tmp_path, capsys):
    archive.add(
        customers=[
            row("customers", day(day_num), customer_id=day_num) for day_num in (1, 2)
        ]
    )
    ingest_args = ["--archive", archive.path, "--warehouse", str(tmp_path / "dwh")]
    assert (
        main(["daily", *ingest_args, "--vault", str(tmp_path / "locked")])
        == main(["purge", *ingest_args])
        == 0
    )
    assert main(["purge", *ingest_args, "--absent-days", "1"]) == 1
    assert capsys.readouterr().out.startswith(
        f"file:{tmp_path}/locked/dim_customer_pii/part="
    )


def test_plan_accepts_named_parameters_and_rejects_unknown_ones(
    spark, archive, tmp_path
):
    command = [
        "run",
        "predict_delivery_minutes",
        "--archive",
        archive.path,
        "--set",
        "longest_minutes=60",
    ]
    main([*command, "--set", f"model_dir={tmp_path}/model"])
    assert Regression.load(spark, f"{tmp_path}/model").fallback == 45
    with pytest.raises(SystemExit, match="takes no colour"):
        main([*command, "--set", "colour=red"])


def test_plans_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["plans"])
    assert "sla_breach_list" in capsys.readouterr().out
    main(
        [
            "run",
            "sla_breach_list",
            "--archive",
            awkward_dir,
            "--output",
            str(tmp_path / "breaches"),
        ]
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "breaches")), "sla_breach_list", awkward_dir
    )
