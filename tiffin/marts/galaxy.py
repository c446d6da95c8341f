"""Analyst-facing views of the galaxy schema: two fact tables with conformed dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import sum_money, safe_divide
from tiffin.functions.times import start_of_second
from tiffin.model import tables
from tiffin.model.registry import CUSTOMERS, ORDERS, SNAPSHOTS, TICKETS
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.storage.warehouse import Snapshot

# Maps each view to its underlying tables. The vault and quarantine tables contain PII, so they have no views.
VIEWS = {
    f"dim_{source.entity}": (
        tables.versions(source)
        if source.is_versioned
        else [tables.dimension_table(source)]
    )
    for source in SNAPSHOTS
} | {
    table.name: [table]
    for table in (
        tables.DIM_DATE,
        *tables.FACT_TABLES.values(),
        *tables.ORPHAN_TABLES.values(),
    )
}


def view(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a view by name, such as `fact_orders`. Versioned dimensions such as `dim_customer` include all versions."""
    return snapshot.read(*VIEWS[name])


def register_views(snapshot: Snapshot) -> None:
    """Register all views as temp views for `spark.sql`. They stay pinned to this snapshot during later loads."""
    for name in VIEWS:
        view(snapshot, name).createOrReplaceTempView(name)
    for table in tables.FACT_TABLES.values():
        format_as_text(snapshot.read(table)).createOrReplaceTempView(
            f"{table.name}_as_text"
        )


def format_as_text(facts: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Facts for consumers that take times as `2026-03-01 10:05:00`, and flags as `True` and `False`."""
    formatters = {
        "timestamp_ntz": lambda value: start_of_second(value).cast("string"),
        "boolean": lambda value: F.initcap(value.cast("string")),
    }
    dtypes = facts.select(*columns).dtypes
    return facts.withColumns(
        {
            name: formatters[dtype](F.col(name))
            for name, dtype in dtypes
            if dtype in formatters
        }
    )


def fact_timings(snapshot: Snapshot) -> DataFrame:
    """Return the start time, end time and on-time flag of every stored order and ticket, including orphans."""
    columns = {
        ORDERS: (
            "order_time AS start_time",
            "delivery_time AS end_time",
            "is_on_time AS on_time",
        ),
        TICKETS: (
            "ticket_create_time AS start_time",
            "resolved_at AS end_time",
            "resolved_on_time AS on_time",
        ),
    }
    return union_all(
        snapshot.read(tables_by_source[source]).selectExpr(
            *snapshot.scope,
            "folder_hour",
            f"'{source.name}' AS source",
            f"{source.key} AS fact_id",
            f"'{outcome}' AS outcome",
            *columns[source],
        )
        for source in columns
        for outcome, tables_by_source in (
            ("loaded", tables.FACT_TABLES),
            ("parked", tables.ORPHAN_TABLES),
        )
    )


def late_delivery_contacts(snapshot: Snapshot) -> DataFrame:
    """Return contact details of customers with late deliveries. This is the only report that reads the PII vault."""
    join_keys = [*snapshot.scope, CUSTOMERS.key]
    late_by_customer = (
        snapshot.read(tables.FACT_ORDERS)
        .filter(~F.col("is_on_time"))
        .groupBy(*join_keys)
    )
    totals = late_by_customer.agg(
        F.count("*").alias("late_orders"),
        sum_money("order_amount").alias("late_amount"),
        F.max("delivery_duration_min").alias("worst_minutes"),
    )
    contacts = snapshot.read(tables.vault(CUSTOMERS)).select(
        *join_keys, *CUSTOMERS.personal_columns
    )
    segments = snapshot.read(tables.member_table(CUSTOMERS)).select(
        *join_keys, "segment_id"
    )
    return contacts.join(segments.join(totals, join_keys), join_keys)


def daily_kpis(snapshot: Snapshot) -> DataFrame:
    """Compute sales and support KPIs per day, city and segment, joining dimensions on each fact's stored keys."""
    scope = snapshot.scope

    def join_dim(df: DataFrame, dim_name: str, key: str, *columns: str) -> DataFrame:
        return lookup(
            df, view(snapshot, dim_name).select(*scope, key, *columns), [*scope, key]
        )

    def read_fact(fact_name: str, date_column: str, *measures: str) -> DataFrame:
        keys = [*scope, F.col(date_column).alias("date_id"), "region_id", "customer_sk"]
        return view(snapshot, fact_name).select(
            *keys, F.lit(fact_name == "fact_orders").alias("is_order"), *measures
        )

    orders = read_fact("fact_orders", "order_date_id", "order_amount", "is_on_time")
    tickets = read_fact(
        "fact_tickets", "created_date_id", "refund_amount", "resolved_on_time"
    )
    facts = join_dim(
        union_all([orders, tickets]), "dim_customer", "customer_sk", "segment_id"
    )
    facts = join_dim(facts, "dim_region", "region_id", "city_id")
    totals = facts.groupBy(*scope, "date_id", "city_id", "segment_id").agg(
        F.count_if("is_order").alias("orders"),
        sum_money("order_amount").alias("revenue"),
        safe_divide(F.count_if("is_on_time"), F.count("is_on_time")).alias(
            "delivered_on_time_rate"
        ),
        F.count_if(~F.col("is_order")).alias("tickets"),
        sum_money("refund_amount").alias("refunds"),
        safe_divide(F.count_if("resolved_on_time"), F.count("resolved_on_time")).alias(
            "resolved_on_time_rate"
        ),
    )
    kpis = join_dim(
        join_dim(totals, "dim_city", "city_id", "city_name"),
        "dim_segment",
        "segment_id",
        "segment_name",
    )
    return lookup(
        kpis, view(snapshot, "dim_date").select("date_id", "day_of_week"), "date_id"
    )
