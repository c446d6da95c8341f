"""Plans that merge snapshots into individual dimensions and report on their change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs import dimensions
from tiffin.jobs.daily import DailyJob
from tiffin.marts import history
from tiffin.model.fields import BATCH_DATE, Source
from tiffin.model.registry import (
    AGENTS,
    CUSTOMERS,
    DRIVERS,
    ENTITIES,
    LOOKUPS,
    RESTAURANTS,
    VERSIONED_SOURCES,
)
from tiffin.model.tables import DIM_DATE, dimension_table, versions
from tiffin.operators.frames import union_all
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Warehouse


def _versions(
    spark: SparkSession, data_dir: str, root: str | None, source: Source
) -> DataFrame:
    snapshot = dimensions.load_dimensions(
        Warehouse(spark, root), RawTables(spark, data_dir), [source]
    )
    attributes = [field.name for field in source.attributes]
    stored = snapshot.read(*versions(source))
    return stored.select(
        source.key,
        "start_date",
        source.surrogate_key,
        *attributes,
        "end_date",
        "is_current"
    )


def scd2_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each customer's segment as SCD Type 2 history."""
    return _versions(spark, data_dir, root, CUSTOMERS).select(
        "customer_id",
        "start_date",
        "customer_sk",
        "segment_id",
        "gender",
        "signup_date",
        "end_date",
        "is_current",
    )


def scd2_drivers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each driver's shift, vehicle and metrics as SCD Type 2 history, ignoring changes below the stored scale."""
    return _versions(spark, data_dir, root, DRIVERS)


def scd2_agents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each support agent's team, skill and metrics as SCD Type 2 history."""
    return _versions(spark, data_dir, root, AGENTS)


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign consecutive surrogate keys to customer versions in arrival order, and list each with its predecessor."""
    return history.surrogate_key_lineage(
        _versions(spark, data_dir, root, CUSTOMERS), CUSTOMERS
    )


def scd2_late_snapshot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the middle driver snapshot last to simulate a late arrival, and list the repaired versions."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    dates = raw.batch_dates([DRIVERS])
    late_date = F.lit(dates[(len(dates) - 1) // 2] if dates else None)
    before = dimensions.load_dimensions(
        warehouse, raw, [DRIVERS], F.col(BATCH_DATE) != late_date
    )
    after = dimensions.load_dimensions(warehouse, raw, [DRIVERS])
    return history.diff_versions(
        before.read(*versions(DRIVERS)), after.read(*versions(DRIVERS)), DRIVERS
    )


def scd1_insert_restaurants(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new restaurants into the dimension and leave existing ones unchanged."""
    snapshot = dimensions.load_dimensions(
        Warehouse(spark, root), RawTables(spark, data_dir), [RESTAURANTS]
    )
    return snapshot.read(dimension_table(RESTAURANTS)).drop(
        "changed_on", "last_seen_on"
    )


def scd1_upsert_restaurants(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert restaurants into the dimension using their latest valid values."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    snapshot = dimensions.load_dimensions(warehouse, raw, [RESTAURANTS], overwrite=True)
    return snapshot.read(dimension_table(RESTAURANTS)).drop("last_seen_on")


def load_lookup_dimensions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the nine lookup dimensions, quarantine rejected rows, and return the union of the loaded entries."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    repair_from = (
        min(raw.batch_dates(LOOKUPS), default=None)
        if warehouse.snapshot().version
        else None
    )
    DailyJob(warehouse, raw).load(raw.delivery(LOOKUPS), repair_from)
    snapshot = warehouse.snapshot()
    return union_all(
        history.to_code_list_entries(snapshot.read(dimension_table(source)), source)
        for source in LOOKUPS
    )


def build_dim_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the date dimension five years ahead, and extend it when a batch date falls past its end."""
    warehouse = Warehouse(spark, root)
    dates = RawTables(spark, data_dir).batch_dates([CUSTOMERS])
    return warehouse.publish(
        *dimensions.extend_calendar(warehouse.snapshot(), dates)
    ).read(DIM_DATE)


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a tracked column with its old and new value."""
    raw = RawTables(spark, data_dir)
    return union_all(
        history.tracked_changes(raw.clean(source), source)
        for source in VERSIONED_SOURCES
    )


def stale_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that are still current but have no valid row in the latest snapshot."""
    raw = RawTables(spark, data_dir)
    return union_all(
        history.stale_members(raw.rows(source), source) for source in ENTITIES
    )
