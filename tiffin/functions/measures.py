"""Business metric definitions shared by facts, reports and monitors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.functions.times import as_date, minutes_between

DELIVERY_SLA_MINUTES = 45
RESOLUTION_SLA_MINUTES = 15

CANCELLED = "Cancelled"
REFUNDED = "Refunded"
OPEN = "Open"
REOPENED = "Reopened"
OPENING_STATUSES = (OPEN, REOPENED)
FINAL_STATUSES = ("Resolved", "Closed")

MONEY_TOTAL_TYPE = "decimal(22,2)"


def order_date() -> Column:
    return as_date("order_created_at")


def delivery_minutes() -> Column:
    return minutes_between("order_created_at", "delivered_at")


def delivered_on_time(sla_minutes: int = DELIVERY_SLA_MINUTES) -> Column:
    """Check the delivery SLA in whole minutes, so 45 minutes and 59 seconds meets a 45-minute SLA."""
    return delivery_minutes() <= sla_minutes


def resolve_minutes() -> Column:
    return minutes_between("created_at", "resolved_at")


def response_breached() -> Column:
    return F.col("first_response_at") > F.col("sla_first_due_at")


def resolution_breached() -> Column:
    return F.col("resolved_at") > F.col("sla_resolve_due_at")


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_counts(count: Column | str) -> Column:
    """Sum counts, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null when the denominator is 0."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
