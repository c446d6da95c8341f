"""Build fact rows from clean orders and tickets, and flag rows with unmatched foreign keys as orphans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import (
    DELIVERY_SLA_MINUTES,
    delivered_on_time,
    delivery_minutes,
    resolution_breached,
    resolve_minutes,
)
from tiffin.functions.times import batch_time, date_id, start_of_second, minutes_between

# Labels for unmatched foreign keys, listed in this order in an orphaned order's rejection reason.
ORDER_PARENT_LABELS = {
    "customer_sk": "Cust",
    "restaurant_sk": "Rest",
    "driver_sk": "Driv",
}
MISSING_ORDER = "Missing Order"
MISSING_AGENT = "Missing Agent"


def build_order_facts(
    orders_df: DataFrame, sla_minutes: int = DELIVERY_SLA_MINUTES
) -> DataFrame:
    """Add the fact columns to typed orders. `order_amount` is the total, including fee and discount."""
    derived_cols = {
        "order_date_id": date_id("order_created_at"),
        "order_time": start_of_second("order_created_at"),
        "delivery_time": start_of_second("delivered_at"),
        "order_amount": F.col("total_amount"),
        "status": F.col("order_status"),
        "delivery_duration_min": delivery_minutes(),
        "is_on_time": delivered_on_time(sla_minutes),
    }
    return orders_df.withColumns(derived_cols)


def build_ticket_facts(tickets_df: DataFrame) -> DataFrame:
    """Add the fact columns to typed tickets. Measures are computed before timestamps are truncated to seconds."""
    timestamp_cols = (
        "sla_first_due_at",
        "sla_resolve_due_at",
        "first_response_at",
        "resolved_at",
    )
    derived_cols = {
        "created_date_id": date_id("created_at"),
        "ticket_create_time": start_of_second("created_at"),
        **{name: start_of_second(name) for name in timestamp_cols},
        "resolved_on_time": ~resolution_breached(),
        "resolve_from_creating_min": resolve_minutes(),
        "resolve_from_response_min": minutes_between(
            "first_response_at", "resolved_at"
        ),
        "delay_of_resolving": F.greatest(
            minutes_between("sla_resolve_due_at", "resolved_at"), F.lit(0)
        ),
    }
    return tickets_df.withColumns(derived_cols)


def _with_orphan_flags(
    df: DataFrame, flags: dict[str, Column], reason: Column
) -> DataFrame:
    unmatched_count = sum(flag.cast("int") for flag in flags.values())
    return df.withColumns(
        {**flags, "unmatched_fk_count": unmatched_count, "rejection_reason": reason}
    )


def flag_orphan_orders(orders_df: DataFrame) -> DataFrame:
    """Flag null customer, restaurant and driver surrogate keys on each order."""
    flags = {f"is_{key}_orphan": F.isnull(key) for key in ORDER_PARENT_LABELS}
    labels = (
        F.when(F.isnull(key), label) for key, label in ORDER_PARENT_LABELS.items()
    )
    return _with_orphan_flags(orders_df, flags, F.concat_ws(", ", *labels))


def flag_orphan_tickets(tickets_df: DataFrame, order_is_loaded: Column) -> DataFrame:
    """Flag tickets whose order or agent is missing. An unmatched customer or driver is allowed."""
    missing_order = ~F.coalesce(order_is_loaded, F.lit(False))
    missing_agent = F.isnull("agent_sk")
    flags = {"is_order_id_orphan": missing_order, "is_agent_sk_orphan": missing_agent}
    return _with_orphan_flags(
        tickets_df,
        flags,
        F.when(missing_order, MISSING_ORDER).when(missing_agent, MISSING_AGENT),
    )


def is_orphan() -> Column:
    return F.col("unmatched_fk_count") > 0


def loaded_at() -> Column:
    """Return a fact's load time: the batch time of its promotion if it was an orphan, otherwise its folder hour."""
    return F.coalesce(batch_time("promoted_on"), F.col("folder_hour"))
