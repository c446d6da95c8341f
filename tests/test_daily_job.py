"""Tests for the daily job across multiple runs: backfills, failures, and late or corrected snapshots."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.archives import VALID_ROWS, day, hour, row
from tests.support.compare import assert_same_rows
from tiffin.jobs import dimensions, erasure
from tiffin.jobs.daily import DailyJob
from tiffin.jobs.hourly import HourlyJob
from tiffin.jobs.runs import read_run_history
from tiffin.marts import galaxy, operations
from tiffin.model import tables
from tiffin.model.registry import (
    CUSTOMERS,
    DRIVERS,
    ENTITIES,
    ORDERS,
    RESTAURANTS,
    SEGMENTS,
    TICKETS,
)
from tiffin.session import run_concurrently
from tiffin.sources.landing import LandingBatches
from tiffin.sources.raw import RawTables
from tiffin.storage.upserts import read_current_rows
from tiffin.storage.warehouse import SITE_PARTITION_COLUMNS, Warehouse


class FlakyFeed(RawTables):
    """An archive reader that always raises when reading the drivers snapshot for 2 March."""

    def open_batches(self, folders, sources):
        delivery = super().open_batches(folders, sources)

        def read_rows(source):
            if source == DRIVERS and day(2) in folders.dates:
                raise OSError("made-up outage\nwith details")
            return delivery.rows(source)

        return replace(delivery, rows=read_rows)


def read_version_history(warehouse, source, *columns):
    return (
        warehouse.snapshot()
        .read(*tables.versions(source))
        .select(source.surrogate_key, *columns)
    )


def test_single_pass_and_incremental_backfills_match(spark, awkward_dir, tmp_path):
    raw = RawTables(spark, awkward_dir)
    sources = [DRIVERS, RESTAURANTS]
    single_pass, incremental = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at_once", "stepwise")
    )
    DailyJob(single_pass, raw, sources, overwrite=True).run()
    job = DailyJob(incremental, raw, sources, overwrite=True)
    assert job.run(until=day(2), dates_per_pass=1).complete == [day(1), day(2)]
    job.run(dates_per_pass=3)

    dim_tables = [
        *tables.versions(DRIVERS),
        tables.vault(DRIVERS),
        tables.dimension_table(RESTAURANTS),
    ]
    for table in (*dim_tables, tables.DIM_DATE, tables.DAILY_LOG, tables.BAD_ROWS):
        assert_same_rows(
            *(
                dwh.read(table).drop("started_at", "rejected_at")
                for dwh in (single_pass, incremental)
            )
        )
    version = incremental.snapshot().version
    assert job.run() == ([], []) and incremental.snapshot().version == version


def test_failed_date_is_recorded_and_retry_repairs_scd2_history(
    spark, archive, raw, warehouse
):
    shifts = {1: "morning", 2: "night", 3: "night"}
    archive.add(
        customers=[
            row("customers", day(day_num), segment_id=day_num) for day_num in shifts
        ],
        drivers=[
            row("drivers", day(day_num), shift=shift)
            for day_num, shift in shifts.items()
        ],
    )
    sources = [CUSTOMERS, DRIVERS]
    outcome = DailyJob(
        warehouse, FlakyFeed(spark, archive.path), sources, keep_going=True
    ).run()
    assert outcome == ([day(1), day(3)], [day(2)])
    incidents_df = operations.incidents(
        warehouse.snapshot(), read_run_history(warehouse)
    )
    assert_same_rows(
        incidents_df.filter("incident = 'BATCH_FAILED'"),
        [("BATCH_FAILED", hour(2, 0), "made-up outage")],
    )
    assert_same_rows(
        read_version_history(warehouse, DRIVERS, "start_date"),
        [(1, day(1)), (2, day(3))],
    )

    assert DailyJob(Warehouse(spark, warehouse.root), raw, sources).run() == (
        [day(2)],
        [],
    )
    # The night-shift version starts a day earlier but keeps its surrogate key, which facts may already reference.
    assert_same_rows(
        read_version_history(warehouse, DRIVERS, "start_date", "end_date"),
        [(1, day(1), day(1)), (2, day(2), None)],
    )
    assert_same_rows(
        read_version_history(warehouse, CUSTOMERS, "segment_id"),
        [(1, 1), (2, 2), (3, 3)],
    )


def test_failure_aborts_run_by_default(spark, archive, warehouse):
    archive.add(
        customers=[row("customers", day(day_num)) for day_num in (2, 3)],
        drivers=[row("drivers", day(2))],
    )
    with pytest.raises(OSError, match="outage"):
        DailyJob(warehouse, FlakyFeed(spark, archive.path), [CUSTOMERS, DRIVERS]).run(
            dates_per_pass=1
        )
    assert_same_rows(
        warehouse.read(tables.LEDGER).select("batch_date", "status"),
        [(day(2), "failed")],
    )
    incidents_df = read_current_rows(warehouse, tables.INCIDENTS).select(
        "job", "incident", "detail"
    )
    assert_same_rows(incidents_df, [("daily", "RUN_FAILED", "made-up outage")])
    assert (
        read_version_history(warehouse, CUSTOMERS).count(),
        read_version_history(warehouse, DRIVERS).count(),
    ) == (1, 0)


def generate_change_combinations(
    source: str, key: str, column: str, day_num: int, values: tuple
) -> list[dict]:
    """Return one day's snapshot for 27 members covering every three-day sequence of absence and the two values."""
    states = ((member, member // 3 ** (day_num - 1) % 3) for member in range(27))
    return [
        row(source, day(day_num), **{key: member, column: values[state - 1]})
        for member, state in states
        if state
    ]


@pytest.mark.parametrize("overwrite", [False, True])
@pytest.mark.parametrize("whole_job", [False, True])
def test_late_arriving_snapshot_matches_in_order_load(
    spark, archive, raw, tmp_path, whole_job, overwrite
):
    sources = [RESTAURANTS] if overwrite else [RESTAURANTS, DRIVERS]
    out_of_order, in_order = (
        Warehouse(spark, str(tmp_path / name)) for name in ("late", "in_order")
    )

    def add_snapshots(day_num):
        archive.add(
            restaurants=generate_change_combinations(
                "restaurants", "restaurant_id", "restaurant_name", day_num, ("A", "B")
            )
        )
        archive.add(
            drivers=generate_change_combinations(
                "drivers", "driver_id", "shift", day_num, ("am", "pm")
            )
        )

    def load(warehouse):
        if whole_job:
            DailyJob(warehouse, raw, sources, overwrite=overwrite).run()
        else:
            dimensions.load_dimensions(warehouse, raw, sources, overwrite=overwrite)
        return warehouse.snapshot()

    add_snapshots(1)
    add_snapshots(3)
    load(out_of_order)
    add_snapshots(2)
    snapshots = run_concurrently(
        spark, lambda: load(out_of_order), lambda: load(in_order)
    )
    for dim_tables in (
        [tables.dimension_table(RESTAURANTS)],
        tables.versions(DRIVERS),
        [tables.vault(DRIVERS)],
    ):
        assert_same_rows(
            *(
                snapshot.read(*dim_tables).drop("driver_sk", "pii_sk")
                for snapshot in snapshots
            )
        )
    assert_same_rows(*map(operations.daily_files, snapshots))
    assert load(out_of_order).version == snapshots[0].version


def test_upserting_stale_snapshot_does_not_overwrite_newer_values(
    archive, raw, warehouse
):
    archive.add(
        restaurants=[
            row("restaurants", day(n), restaurant_name=name)
            for n, name in enumerate("ABA", 1)
        ]
    )
    for date_filter in ("day(batch_date) <> 2", "day(batch_date) = 2"):
        clean_df = raw.clean(RESTAURANTS).filter(date_filter)
        warehouse.publish(
            *dimensions.upsert_members(warehouse.snapshot(), RESTAURANTS, clean_df)
        )
    assert (
        warehouse.read(tables.dimension_table(RESTAURANTS)).first().restaurant_name
        == "A"
    )


def test_missing_file_incident_clears_after_date_is_reprocessed(
    archive, raw, warehouse
):
    def read_incidents():
        return operations.incidents(warehouse.snapshot(), read_run_history(warehouse))

    archive.add(customers=[row("customers", day(1))])
    job = DailyJob(warehouse, raw, [CUSTOMERS, DRIVERS])
    job.run()
    assert_same_rows(read_incidents(), [("NOT_FOUND", hour(1, 0), "drivers")])
    archive.add(drivers=[row("drivers", day(1))])
    assert [job.redo(day(1)).complete for _ in range(2)] == [[day(1)]] * 2
    assert read_incidents().isEmpty()
    assert_same_rows(
        read_version_history(warehouse, DRIVERS).union(
            read_version_history(warehouse, CUSTOMERS)
        ),
        [(1,), (1,)],
    )


def test_late_folder_does_not_read_or_rewrite_other_site_partitions(
    spark, archive, raw, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "sites"), SITE_PARTITION_COLUMNS)
    opened_folders = []

    class LandingBatchesSpy(LandingBatches):
        def open_batches(self, folders, sources):
            opened_folders.append(
                sorted((site, date.day) for site, date in folders.rows.collect())
            )
            return super().open_batches(folders, sources)

    def ingest_folders(*folders):
        for site, day_num in folders:
            record = VALID_ROWS["customers"] | {"segment_id": day_num}
            content = "\n".join(
                ",".join(map(str, line)) for line in (record, record.values())
            )
            archive.add_to(
                "landing_files",
                [
                    {
                        "path": f"{site}/batch/{day(day_num)}/customers.csv",
                        "content": content,
                    }
                ],
            )
        DailyJob(warehouse, LandingBatchesSpy(raw.landing_files()), [CUSTOMERS]).run()
        return set(warehouse.snapshot().parts_of(tables.versions(CUSTOMERS).closed))

    site_a_parts = ingest_folders(("a", 2), ("a", 3), ("a", 5))
    assert site_a_parts < ingest_folders(("b", 1), ("b", 3))
    assert site_a_parts < ingest_folders(("b", 2))
    assert opened_folders[1:] == [[("b", 1), ("b", 3)], [("b", 2), ("b", 3)]]
    site_b_df = (
        read_version_history(warehouse, CUSTOMERS, "site", "end_date")
        .filter("site = 'b'")
        .drop("site")
    )
    assert_same_rows(site_b_df, [(4, day(1)), (6, day(2)), (5, None)])


@pytest.mark.parametrize("same_run", [True, False])
def test_erased_pii_remains_only_in_reported_paths(
    spark, archive, raw, warehouse, monkeypatch, same_run
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    checkpointed_columns = set()
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.update(df.columns) or checkpoint(df),
    )
    departed_rows = [
        row("customers", day(1), customer_id=2, full_name="Made-up Leaver")
        for _ in range(2)
    ]
    archive.add(
        customers=[
            *departed_rows,
            *(row("customers", day(day_num)) for day_num in (1, 1, 4)),
        ]
    )
    DailyJob(warehouse, raw, [CUSTOMERS]).run()

    departed_df = erasure.detect_departures(raw.rows(CUSTOMERS), CUSTOMERS).filter(
        "departed"
    )
    remaining_paths = erasure.erase_people(
        warehouse if same_run else Warehouse(spark, warehouse.root),
        departed_df,
        [CUSTOMERS],
    )
    files = (file for file in Path(warehouse.root).rglob("*.parquet"))
    files_with_pii = [
        f"file:{file}"
        for file in files
        if "Leaver" in str(pq.ParquetFile(file).read().to_pylist())
    ]
    assert len(files_with_pii) == len(remaining_paths) == (0 if same_run else 2)
    assert all(file.startswith(tuple(remaining_paths)) for file in files_with_pii)
    assert not checkpointed_columns & {*CUSTOMERS.personal_columns, "payload"}
    assert [
        warehouse.read(table).count()
        for table in (tables.vault(CUSTOMERS), tables.BAD_ROWS)
    ] == [1, 1]


def test_scd2_version_requires_change_at_stored_decimal_scale(archive, raw, warehouse):
    ratings = {1: 4.444, 2: 4.4449, 3: 4.445, 4: 4.45, 6: 4.44}
    archive.add(
        drivers=[
            row("drivers", day(day_num), rating_avg=rating)
            for day_num, rating in ratings.items()
        ]
    )
    dimensions.load_dimensions(warehouse, raw, [DRIVERS])
    expected = [
        (1, Decimal("4.44"), day(2)),
        (2, Decimal("4.45"), day(5)),
        (3, Decimal("4.44"), None),
    ]
    assert_same_rows(
        read_version_history(warehouse, DRIVERS, "rating_avg", "end_date"), expected
    )


def test_corrected_snapshot_updates_scd2_version_in_place(archive, raw, warehouse):
    archive.add(customers=[row("customers", day(1))])
    snapshot = dimensions.load_dimensions(warehouse, raw, [CUSTOMERS])
    corrected_df = raw.clean(CUSTOMERS).replace(1, 2, "segment_id")
    warehouse.publish(
        *dimensions.merge_scd2_versions(snapshot, CUSTOMERS, corrected_df)
    )
    assert_same_rows(
        read_version_history(warehouse, CUSTOMERS, "segment_id", "end_date"),
        [(1, 2, None)],
    )


def test_foreign_key_enforcement_quarantines_rows_with_missing_parents(
    archive, raw, warehouse
):
    segment = row(
        "lookups", day(2), list_name="segments", discount_pct=0.0, priority_support="no"
    )
    archive.add(
        lookups=[segment],
        customers=[row("customers", day(day_num)) for day_num in (1, 2)],
    )
    DailyJob(warehouse, raw, [CUSTOMERS, SEGMENTS], enforce_parents=True).run()
    quarantined_df = warehouse.read(tables.BAD_ROWS).select(
        "run_date", "rejection_reason"
    )
    assert_same_rows(
        quarantined_df, [(day(1), "[customers] unknown_parent:segment_id")]
    )
    assert_same_rows(
        read_version_history(warehouse, CUSTOMERS, "start_date"), [(1, day(2))]
    )


def test_orphan_facts_are_promoted_when_missing_dimensions_arrive(
    archive, raw, warehouse
):
    archive.add(
        orders=[
            row("orders", hour(1, 0)),
            row("orders", hour(1, 0), order_id="o2", driver_id=9),
        ],
        tickets=[row("tickets", hour(1, 0))],
        customers=[
            row("customers", day(day_num), segment_id=day_num) for day_num in (2, 3)
        ],
        **{
            source: [row(source, day(1))]
            for source in ("restaurants", "drivers", "agents")
        },
    )
    HourlyJob(warehouse).load(raw.delivery([ORDERS, TICKETS]))
    DailyJob(warehouse, raw, ENTITIES).run()

    for table in tables.FACT_TABLES.values():
        assert_same_rows(
            warehouse.read(table).select("order_id", "promoted_on", "customer_sk"),
            [("o1", day(2), 1)],
        )
    assert_same_rows(
        warehouse.read(tables.ORPHAN_ORDERS).select("order_id", "rejection_reason"),
        [("o2", "Driv")],
    )
    assert warehouse.snapshot().is_empty(tables.ORPHAN_TICKETS)


def test_analyst_tables_exclude_pii_columns():
    pii_columns = {field.name for source in ENTITIES for field in source.personal}
    analyst_tables = [
        *(table for view_tables in galaxy.VIEWS.values() for table in view_tables),
        *map(tables.staged, ENTITIES),
    ]
    assert not pii_columns & {
        name for table in analyst_tables for name in table.columns
    }
