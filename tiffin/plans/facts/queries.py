"""Plans that load orders and tickets, store and retry orphan rows, and join facts to their dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs.amendments import amend_facts, get_net_restatements
from tiffin.jobs.dimensions import extend_calendar, load_dimensions
from tiffin.jobs.hourly import HourlyJob, VisibilityPolicy
from tiffin.jobs.retry import OrphanRetry
from tiffin.jobs.upkeep import reload_quarantined
from tiffin.marts import galaxy, loading, operations, stars
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR, Source
from tiffin.model.registry import (
    AGENTS,
    CITIES,
    CUSTOMERS,
    DRIVERS,
    ENTITIES,
    ORDER_PARENTS,
    ORDERS,
    REGIONS,
    SEGMENTS,
    TICKETS,
)
from tiffin.model.tables import FACT_ORDERS, FACT_TICKETS, ORPHAN_ORDERS, ORPHAN_TICKETS
from tiffin.session import run_concurrently
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Snapshot, Warehouse


def _get_parent_sources(fact_sources: Sequence[Source]) -> Sequence[Source]:
    return ENTITIES if TICKETS in fact_sources else ORDER_PARENTS


def _load(
    raw: RawTables,
    warehouse: Warehouse,
    fact_sources: Sequence[Source],
    visibility: VisibilityPolicy,
) -> Snapshot:
    """Load all parent dimension snapshots, then all hourly fact folders."""
    load_dimensions(warehouse, raw, _get_parent_sources(fact_sources))
    HourlyJob(warehouse, visibility).load(raw.delivery(fact_sources))
    return warehouse.snapshot()


def _load_and_retry_orphans(
    raw: RawTables, warehouse: Warehouse, fact_sources: Sequence[Source]
) -> tuple[Snapshot, Snapshot]:
    """Load facts against only the first dimension snapshot, apply the remaining snapshots, and retry the orphans.

    Returns the warehouse snapshots from before and after the retry.
    """
    parent_sources = _get_parent_sources(fact_sources)
    dates = raw.batch_dates(parent_sources)
    is_first_batch = F.col(BATCH_DATE).isin(dates[:1])
    load_dimensions(warehouse, raw, parent_sources, is_first_batch)
    HourlyJob(warehouse, VisibilityPolicy.ALL_AT_ONCE).load(raw.delivery(fact_sources))
    before = load_dimensions(warehouse, raw, parent_sources, ~is_first_batch)
    OrphanRetry(warehouse, dates[-1:]).run()
    return before, warehouse.snapshot()


def load_fact_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load valid orders into the fact table with surrogate keys, delivery time and the on-time flag."""
    snapshot = _load(
        RawTables(spark, data_dir),
        Warehouse(spark, root),
        [ORDERS],
        VisibilityPolicy.ALL_AT_ONCE,
    )
    return snapshot.read(FACT_ORDERS).select(
        "order_id",
        "order_date_id",
        "customer_id",
        "customer_sk",
        "restaurant_id",
        "driver_id",
        "driver_sk",
        "region_id",
        "order_time",
        "delivery_time",
        "order_amount",
        "status",
        "delivery_duration_min",
        "is_on_time",
    )


def load_fact_tickets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load valid tickets into the fact table with their order's region, surrogate keys and resolution metrics."""
    snapshot = _load(
        RawTables(spark, data_dir),
        Warehouse(spark, root),
        [ORDERS, TICKETS],
        VisibilityPolicy.ALL_AT_ONCE,
    )
    return snapshot.read(FACT_TICKETS).select(
        "ticket_id",
        "order_id",
        "created_date_id",
        "region_id",
        "restaurant_id",
        "agent_id",
        "reason_id",
        "priority_id",
        "channel_id",
        "agent_sk",
        "customer_sk",
        "driver_sk",
        "status",
        "refund_amount",
        "resolved_on_time",
        "resolve_from_creating_min",
        "resolve_from_response_min",
        "delay_of_resolving",
    )


def park_orphan_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store orders as orphans if their customer, restaurant or driver was unknown in the hour they arrived."""
    snapshot = _load(
        RawTables(spark, data_dir),
        Warehouse(spark, root),
        [ORDERS],
        VisibilityPolicy.AS_IT_HAPPENED,
    )
    return snapshot.read(ORPHAN_ORDERS).select(
        "order_id",
        FOLDER_HOUR,
        "customer_id",
        "restaurant_id",
        "driver_id",
        "order_amount",
        "is_customer_sk_orphan",
        "is_restaurant_sk_orphan",
        "is_driver_sk_orphan",
        "unmatched_fk_count",
        "rejection_reason",
    )


def park_orphan_tickets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store tickets as orphans if their agent is unknown or their order was not loaded by the hour they arrived."""
    snapshot = _load(
        RawTables(spark, data_dir),
        Warehouse(spark, root),
        [ORDERS, TICKETS],
        VisibilityPolicy.FOLDER_BY_FOLDER,
    )
    return snapshot.read(ORPHAN_TICKETS).select(
        "ticket_id",
        "order_id",
        "agent_id",
        FOLDER_HOUR,
        "is_order_id_orphan",
        "is_agent_sk_orphan",
        "unmatched_fk_count",
        "rejection_reason",
    )


def retry_orphan_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Retry orders orphaned under the first snapshot after loading the remaining snapshots, and report each outcome."""
    before, after = _load_and_retry_orphans(
        RawTables(spark, data_dir), Warehouse(spark, root), [ORDERS]
    )
    return operations.retried_orders(before, after)


def retry_orphan_tickets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Retry tickets orphaned under the first snapshot after retrying their orders, and report each outcome."""
    before, after = _load_and_retry_orphans(
        RawTables(spark, data_dir), Warehouse(spark, root), [ORDERS, TICKETS]
    )
    return operations.retried_tickets(before, after)


def reload_quarantined_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reload the undelivered orders quarantined by a strict load, and list the newly added orders."""
    warehouse = Warehouse(spark, root)
    before = _load(
        RawTables(spark, data_dir), warehouse, [ORDERS], VisibilityPolicy.ALL_AT_ONCE
    )
    reload_quarantined(warehouse, ORDERS)
    return operations.orders_added(before, warehouse.snapshot())


def apply_amended_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update facts with the amounts and statuses of redelivered rows, and list the net restatements."""
    warehouse = Warehouse(spark, root)
    _load(
        RawTables(spark, data_dir),
        warehouse,
        [ORDERS, TICKETS],
        VisibilityPolicy.ALL_AT_ONCE,
    )
    return get_net_restatements(amend_facts(warehouse))


def warehouse_daily_kpis(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the warehouse, then report sales and support KPIs by day, city and segment using only the stored tables."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    run_concurrently(
        spark,
        lambda: _load(raw, warehouse, [ORDERS, TICKETS], VisibilityPolicy.ALL_AT_ONCE),
        lambda: load_dimensions(warehouse, raw, [REGIONS, CITIES, SEGMENTS]),
        lambda: warehouse.publish(
            *extend_calendar(warehouse.snapshot(), raw.batch_dates([CUSTOMERS]))
        ),
    )
    return galaxy.daily_kpis(warehouse.snapshot())


def orphan_backlog_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many orphan orders each batch retries, resolves and leaves in the backlog."""
    raw = RawTables(spark, data_dir)
    return loading.orphan_backlog(
        raw.accepted(ORDERS), raw.parent_histories(), raw.batch_dates(ORDER_PARENTS)
    )


def blocking_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing parent keys that block orders from loading, with the affected revenue."""
    raw = RawTables(spark, data_dir)
    return loading.blocking_parents(raw.accepted(ORDERS), raw.parent_histories())


def order_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its dimensions as of the order date."""
    raw = RawTables(spark, data_dir)
    lookups = {source: raw.accepted(source) for source in stars.ORDER_LOOKUPS}
    return stars.order_star(
        raw.accepted(ORDERS), raw.clean(CUSTOMERS), raw.clean(DRIVERS), lookups
    )


def ticket_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticket to its order, agent, team, reason, priority and channel."""
    raw = RawTables(spark, data_dir)
    lookups = {source: raw.accepted(source) for source in stars.TICKET_LOOKUPS}
    return stars.ticket_star(
        raw.accepted(TICKETS), raw.accepted(ORDERS), raw.clean(AGENTS), lookups
    )
