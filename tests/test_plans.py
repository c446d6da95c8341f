"""Test every plan that has an exact expected result against its SQL or Python reference implementation."""

import re

import pytest

from tests.support import landing_by_hand
from tests.support.archives import day, row
from tests.support.compare import (
    assert_matches_sql,
    assert_matches_reference_sql,
    assert_same_rows,
    physical_plan,
)
from tiffin.plans import twins
from tiffin.plans.catalog import discover_plans, get_plan_summary
from tiffin.storage.warehouse import Warehouse

PLANS = discover_plans()
PLANS_WITH_PYTHON_REFERENCE = [name for name in PLANS if hasattr(landing_by_hand, name)]

# Physical operators that do not scale: cross and nested loop joins, row-wise Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"


@pytest.fixture(autouse=True)
def written_frames_scale(spark, monkeypatch):
    """Check every DataFrame that is checkpointed or written to a warehouse for unscalable physical operators."""
    dataframe_cls = type(spark.range(0))
    original_write = Warehouse.write
    original_checkpoint = dataframe_cls.checkpoint

    def assert_scalable(df):
        assert not re.search(UNSCALABLE_PLAN_PATTERN, physical_plan(df))
        return df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(assert_scalable(df))
    )
    monkeypatch.setattr(
        Warehouse,
        "write",
        lambda self, *changes: original_write(
            self, *(c._replace(rows=assert_scalable(c.rows)) for c in changes)
        ),
    )


@pytest.mark.parametrize("name", twins.names())
def test_plan_matches_reference_sql(spark, on_every_archive, name):
    def check_plan(data_dir):
        result_df = PLANS[name](spark, data_dir)
        assert not re.search(UNSCALABLE_PLAN_PATTERN, physical_plan(result_df))
        assert_matches_reference_sql(result_df, name, data_dir)

    on_every_archive(check_plan)


@pytest.mark.parametrize("name", PLANS_WITH_PYTHON_REFERENCE)
def test_plan_matches_python_reference(spark, on_every_archive, name):
    reference_impl = getattr(landing_by_hand, name)
    on_every_archive(
        lambda data_dir: assert_same_rows(
            PLANS[name](spark, data_dir), reference_impl(data_dir)
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "scd2_drivers",
        "scd1_insert_restaurants",
        "scd1_upsert_restaurants",
        "load_lookup_dimensions",
        "load_pii_vault",
        "build_dim_date",
        "apply_amended_facts",
        "purge_departed_pii",
    ],
)
def test_rerun_on_same_warehouse_is_idempotent(spark, awkward_dir, warehouse, name):
    PLANS[name](spark, awkward_dir, warehouse.root)
    assert_matches_reference_sql(
        PLANS[name](spark, awkward_dir, warehouse.root), name, awkward_dir
    )


@pytest.mark.parametrize("name", ["scd2_customers", "load_pii_vault"])
def test_late_arriving_snapshot_matches_in_order_load(spark, archive, warehouse, name):
    for day_number, segment_id in ((3, 1), (2, 2)):
        archive.add(
            customers=[
                row(
                    "customers",
                    day(day_number),
                    segment_id=segment_id,
                    full_name=f"Name {day_number}",
                )
            ]
        )
        result_df = PLANS[name](spark, archive.path, warehouse.root)
    expected_sql = f"SELECT COLUMNS(lambda name: NOT ends_with(name, '_sk')) FROM ({twins.statement(name)})"
    assert_matches_sql(
        result_df.drop("customer_sk", "pii_sk"), expected_sql, archive.path
    )


@pytest.mark.parametrize("name", ["quarantine_bad_files", "operator_incidents"])
def test_bad_files_are_stored_once(spark, awkward_dir, warehouse, name):
    for _ in range(2):
        stored_df = PLANS[name](spark, awkward_dir, warehouse.root)
    assert_same_rows(stored_df, getattr(landing_by_hand, name)(awkward_dir))
    assert [len(parts) for parts in warehouse.snapshot().parts.values()] == [1]


def test_validation_scans_source_table_at_most_twice(spark, awkward_dir):
    assert (
        physical_plan(PLANS["validate_orders"](spark, awkward_dir)).count("FileScan")
        <= 2
    )


def test_every_plan_has_a_summary():
    assert all(get_plan_summary(plan).endswith(".") for plan in PLANS.values())
