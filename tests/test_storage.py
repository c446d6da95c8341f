"""Test atomic multi-table commits and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, physical_plan
from tiffin.jobs.upkeep import compact
from tiffin.model.tables import VAULT, WAREHOUSE, Table
from tiffin.operators.joins import BROADCAST_SETTING
from tiffin.session import (
    CHECKPOINT_SETTING,
    map_concurrently,
    make_scratch_path,
    get_checkpoint_dir,
)
from tiffin.storage.journal import Journal
from tiffin.storage.upserts import read_current_rows, upsert
from tiffin.storage.warehouse import (
    SITE_PARTITION_COLUMNS,
    TableChange,
    ConcurrentWriteError,
    Progress,
    Warehouse,
)

WAREHOUSE_TABLE = Table("open", WAREHOUSE, {"id": "bigint"})
VAULT_TABLE = Table("secret", VAULT, {"id": "bigint"})
KEYED_TABLE = Table("keyed", WAREHOUSE, {"id": "bigint", "value": "int"}, key=("id",))
BUCKETED_TABLE = Table("bucketed", WAREHOUSE, {"id": "bigint"}, bucket_by="id")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_publish_is_atomic_when_a_write_fails(spark, warehouse):
    failing_df = spark.range(3).select(
        F.raise_error("made-up failure").cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException):
        warehouse.publish(
            TableChange(WAREHOUSE_TABLE, spark.range(3)),
            TableChange(VAULT_TABLE, failing_df),
            progress=Progress("test", 0),
        )
    snapshot = Warehouse(spark, warehouse.root).snapshot()
    assert snapshot.is_empty(WAREHOUSE_TABLE, VAULT_TABLE) and not snapshot.has_reached(
        Progress("test", 0)
    )


def test_snapshot_is_isolated_from_later_commits(spark, warehouse):
    snapshot = warehouse.publish(TableChange(WAREHOUSE_TABLE, spark.range(2)))
    warehouse.publish(snapshot.replacing(WAREHOUSE_TABLE, spark.range(5, 6)))
    assert (
        ids(snapshot.read(WAREHOUSE_TABLE)),
        ids(warehouse.read(WAREHOUSE_TABLE)),
    ) == ([0, 1], [5])


def test_replace_keeps_concurrent_appends_and_conflicts_with_another_replace(
    spark, warehouse
):
    base_snapshot = warehouse.publish(TableChange(WAREHOUSE_TABLE, spark.range(1)))
    Warehouse(spark, warehouse.root).publish(
        TableChange(WAREHOUSE_TABLE, spark.range(1, 2))
    )
    warehouse.publish(base_snapshot.replacing(WAREHOUSE_TABLE, spark.range(7, 8)))
    with pytest.raises(ConcurrentWriteError):
        warehouse.publish(base_snapshot.replacing(WAREHOUSE_TABLE, spark.range(9, 10)))
    assert ids(warehouse.read(WAREHOUSE_TABLE)) == [1, 7]


def test_concurrent_appends_all_commit_and_can_be_compacted(spark, warehouse):
    def append_row(row_id: int) -> None:
        Warehouse(spark, warehouse.root).publish(
            TableChange(WAREHOUSE_TABLE, spark.range(row_id, row_id + 1))
        )

    map_concurrently(spark, append_row, range(8))
    assert len(compact(warehouse, [WAREHOUSE_TABLE]).parts_of(WAREHOUSE_TABLE)) == 1
    map_concurrently(spark, append_row, range(8, 10))
    assert len(compact(warehouse, [WAREHOUSE_TABLE]).parts_of(WAREHOUSE_TABLE)) == 2
    assert ids(warehouse.read(WAREHOUSE_TABLE)) == list(range(10))


def test_storage_area_supports_external_location(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "root"), locations={VAULT: str(tmp_path / "locked")}
    )
    assert ids(
        warehouse.publish(TableChange(VAULT_TABLE, spark.range(2))).read(VAULT_TABLE)
    ) == [0, 1]
    assert not list(Path(warehouse.root).rglob("*.parquet"))
    assert ids(Warehouse(spark, warehouse.root).read(VAULT_TABLE)) == [0, 1]
    with pytest.raises(ValueError, match="locations"):
        Warehouse(spark, warehouse.root, locations={VAULT: str(tmp_path / "elsewhere")})


def test_bucketed_table_lookup_shuffles_only_the_lookup_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse = Warehouse(session, str(tmp_path / "it's 100% here"))
    for start in (0, 100, 200):
        warehouse.publish(
            TableChange(BUCKETED_TABLE, session.range(start, start + 100))
        )
    session.conf.set("spark.sql.shuffle.partitions", 50)

    for snapshot in (warehouse.snapshot(), compact(warehouse, [BUCKETED_TABLE])):
        matched_df = snapshot.matching(BUCKETED_TABLE, session.range(50, 1000, 100))
        assert ids(matched_df) == [50, 150, 250]
        plan_prefix, _, plan_suffix = physical_plan(matched_df).partition(
            "FileScan parquet"
        )
        assert (
            "Exchange" not in plan_prefix
            and "Sort" not in plan_prefix
            and "Bucketed: true" in plan_suffix
        )


def test_row_replacement_rewrites_only_affected_parts(spark, warehouse):
    for start in (0, 2):
        before = warehouse.publish(
            TableChange(WAREHOUSE_TABLE, spark.range(start, start + 2))
        )
    after = warehouse.publish(
        before.exchanging(WAREHOUSE_TABLE, spark.range(3, 4), spark.range(9, 10))
    )
    assert ids(after.read(WAREHOUSE_TABLE)) == [0, 1, 2, 9]
    assert set(before.parts_of(WAREHOUSE_TABLE)) & set(
        after.parts_of(WAREHOUSE_TABLE)
    ) == {before.parts_of(WAREHOUSE_TABLE)[0]}


def test_warehouse_scope_is_persisted_and_immutable(spark, tmp_path):
    Warehouse(spark, str(tmp_path), SITE_PARTITION_COLUMNS).publish(
        TableChange(WAREHOUSE_TABLE, spark.range(1).withColumn("site", F.lit("a")))
    )
    assert_same_rows(Warehouse(spark, str(tmp_path)).read(WAREHOUSE_TABLE), [("a", 0)])
    with pytest.raises(ValueError, match="scope"):
        Warehouse(spark, str(tmp_path), scope=())


def test_small_row_replacement_does_not_shuffle_the_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    snapshot = Warehouse(session, str(tmp_path)).publish(
        TableChange(WAREHOUSE_TABLE, session.range(5))
    )
    for broadcast_limit, is_shuffled in ((1000, False), (0, True)):
        session.conf.set(BROADCAST_SETTING, broadcast_limit)
        remaining_df = snapshot.exchanging(WAREHOUSE_TABLE, session.range(2)).rows
        assert (
            "Exchange hashpartitioning" in physical_plan(remaining_df),
            ids(remaining_df),
        ) == (is_shuffled, [2, 3, 4])


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, warehouse):
    for value in range(4):
        upsert(
            warehouse,
            KEYED_TABLE,
            spark.range(value, 4).withColumn("value", F.lit(value)),
            fold_after=2,
        )
    assert_same_rows(
        read_current_rows(warehouse, KEYED_TABLE), [(i, i) for i in range(4)]
    )


def test_journal_append_is_idempotent(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), "id bigint")
    for entry, num_rows in (("first", 1), ("first", 5), ("second", 2)):
        journal.append(entry, spark.range(num_rows))
    assert [ids(journal.read(entry)) for entry in ("*", "second", "third")] == [
        [0, 0, 1],
        [0, 1],
        [],
    ]


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert make_scratch_path(spark, "test").startswith(
        spark.conf.get(CHECKPOINT_SETTING, None) or get_checkpoint_dir(spark)
    )


def test_cluster_requires_configured_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
