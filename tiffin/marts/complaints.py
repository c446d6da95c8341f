"""Reports on complaint costs and causes, built by joining validated orders and tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_counts,
    delivery_minutes,
    sum_money,
    order_date,
    safe_divide,
)
from tiffin.operators.joins import lookup

# Inclusive upper bound of each delivery duration band, in minutes.
DURATION_BANDS = {"negative": -1, "0-30": 30, "31-45": 45, "46-60": 60, "61-90": 90}
LAST_BAND = "over 90"


def with_ticket_totals(
    orders: DataFrame, tickets: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each order's `tickets` count and total `refunds`. Pre-aggregating keeps the join one-to-one."""
    totals = tickets.groupBy("order_id").agg(
        F.count("*").alias("tickets"), sum_money("refund_amount").alias("refunds")
    )
    return orders.join(totals, "order_id", how)


def _complaint_aggregates() -> list[Column]:
    return [
        sum_counts("tickets").alias("tickets"),
        F.count("tickets").alias("orders_with_ticket"),
        sum_money("refunds").alias("refunds"),
    ]


def net_revenue(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute each restaurant's daily revenue, net of refunds on that day's orders."""
    daily = with_ticket_totals(orders, tickets).groupBy(
        "restaurant_id", order_date().alias("order_date")
    )
    totals = daily.agg(
        F.count("*").alias("orders"),
        sum_money("total_amount").alias("gross_revenue"),
        *_complaint_aggregates(),
    )
    return totals.withColumn(
        "net_revenue",
        (F.col("gross_revenue") - F.col("refunds")).cast(MONEY_TOTAL_TYPE),
    )


def complaints_by_delivery_time(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute the complaint rate and refund cost for each delivery duration band."""
    bands = (
        F.when(delivery_minutes() <= max_minutes, name)
        for name, max_minutes in DURATION_BANDS.items()
    )
    by_band = with_ticket_totals(orders, tickets).groupBy(
        F.coalesce(*bands, F.lit(LAST_BAND)).alias("duration_band")
    )
    return by_band.agg(F.count("*").alias("orders"), *_complaint_aggregates()).select(
        "duration_band",
        "orders",
        "orders_with_ticket",
        "tickets",
        safe_divide("orders_with_ticket", "orders").alias("complaint_rate"),
        "refunds",
        safe_divide("refunds", "orders").alias("refund_per_order"),
    )


def refunds_by_reason(
    orders: DataFrame, tickets: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Aggregate refunds by complaint reason and compare them with the reason's typical refund percentage."""
    reasons = reasons.select(
        "reason_id", "reason_name", "reason_category_id", "typical_refund_pct"
    )
    tickets_with_order_total = lookup(
        tickets, orders.select("order_id", "total_amount"), "order_id", "inner"
    )
    refund = F.col("refund_amount")
    total = F.col("total_amount")
    is_refunded = refund > 0
    return (
        lookup(tickets_with_order_total, reasons, "reason_id")
        .groupBy(*reasons.columns)
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(is_refunded).alias("refunded_tickets"),
            sum_money(refund).alias("refunds"),
            safe_divide(sum_money(refund), sum_money(F.when(is_refunded, total))).alias(
                "actual_refund_pct"
            ),
            F.count_if(
                is_refunded & (refund > F.col("typical_refund_pct") * total)
            ).alias("above_typical"),
        )
    )


def find_ticket_order_mismatches(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return tickets that are inconsistent with their order, or whose order's refunds exceed its total."""
    entities = ("customer", "driver", "restaurant")
    order_details = with_ticket_totals(orders, tickets, "inner").select(
        "order_id",
        *(F.col(f"{entity}_id").alias(f"order_{entity}_id") for entity in entities),
        "order_created_at",
        "total_amount",
        "refunds",
    )
    checks = {
        f"{entity}_differs": F.col(f"{entity}_id") != F.col(f"order_{entity}_id")
        for entity in entities
    }
    checks["before_order"] = F.col("created_at") < F.col("order_created_at")
    flagged = lookup(tickets, order_details, "order_id", "inner").select(
        "ticket_id",
        "order_id",
        *(condition.alias(name) for name, condition in checks.items()),
        F.col("refunds").alias("order_refunds"),
        F.coalesce(F.col("refunds") > F.col("total_amount"), F.lit(False)).alias(
            "over_refunded"
        ),
    )
    return flagged.filter(F.greatest(*checks, "over_refunded"))
